"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from landfall.llm import queries
from landfall.llm.components import EDGE_SCHEMA, connected_components
from landfall.llm.simhash import (
    PigeonringFilter,
    drop_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    corpus,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df


def reference_fingerprint(text):
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance=4):
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= max_distance and groups[left] is not groups[
            right
        ]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def flip_random_bits(rng, value, n_bits, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))


def test_fingerprints_and_components_match_reference(spark, tmp_path):
    original = prose(1, 900)
    variants = [original.replace(word, "changed", 1) for word in original.split()[::90]]
    rows = make_edge_case_rows(
        original, original.upper(), *variants, *map(prose, range(2, 20))
    )
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints)
    expected = []
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in groups[fingerprint]
        ]
        expected.append(
            (
                doc_id,
                f"{fingerprint:016x}",
                min(set(member_ids) - {None}),
                len(member_ids),
            )
        )

    assert max(map(len, groups.values())) > 3
    assert_rows(queries.near_duplicates(spark, corpus(tmp_path, rows)), expected)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_pigeonring_filter_has_no_false_negatives(max_distance):
    ring_filter = PigeonringFilter(max_distance)
    rng = random.Random(0)
    prefixes = ring_filter.prefixes()
    for head_length in {ring_filter.head_length(10**power) for power in range(14)}:
        keys = ring_filter.keys(head_length)
        for _ in range(500):
            diff_bits = flip_random_bits(rng, 0, max_distance)
            assert any(
                all(
                    (diff_bits & int(masks[start])).bit_count() <= threshold
                    for masks, threshold in prefixes
                )
                for start, mask in keys
                if not diff_bits & mask
            )


def test_prefix_thresholds_prune_random_key_collisions():
    ring_filter = PigeonringFilter(4)
    rng = random.Random(0)
    start, mask = ring_filter.keys(2)[0]
    diff_bits = np.array([rng.getrandbits(64) & ~mask for _ in range(2000)], np.uint64)
    for masks, threshold in ring_filter.prefixes():
        diff_bits = diff_bits[np.bitwise_count(diff_bits & masks[start]) <= threshold]
    assert len(diff_bits) == 0


def test_skewed_buckets_are_split_into_blocks_without_losing_edges(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(63)
    fingerprints = {
        flip_random_bits(rng, centre, rng.randint(1, 9), range(30)) for _ in range(500)
    }
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    groups = reference_groups(fingerprints)

    assert 20 < len({min(group) for group in groups.values()}) < 400
    linked_df = link_fingerprints(
        fingerprints_df, PigeonringFilter(4), head_length=2, block_size=16
    )
    assert_rows(
        linked_df.select("fingerprint", "node"),
        [(f, min(groups[f])) for f in fingerprints],
    )


def test_connected_components_handles_long_paths_and_hubs_across_tasks(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    path = random.Random(1).sample(range(-60, 60), 120)
    pairs = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(900, 1100) if leaf != 1000),
    ]
    edges = make_df(spark, EDGE_SCHEMA, [(max(pair), min(pair)) for pair in pairs * 2])
    expected = [(node, -60) for node in range(-59, 60)] + [
        (node, 900) for node in range(901, 1100)
    ]
    assert_rows(connected_components(edges), expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    first, second, third = map(prose, range(3))
    unique_rows = [(1, first), (1, second), (None, third), (4, None)]
    duplicate_rows = [
        (1, first),
        (None, first),
        (7, f" {first}\n"),
        (None, third),
        (5, ""),
        (6, " "),
    ]
    assert_rows(
        drop_near_duplicates(documents(spark, duplicate_rows + unique_rows)),
        with_clashing_columns(unique_rows),
    )
