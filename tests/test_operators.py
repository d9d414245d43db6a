"""Operators compared with brute-force results on small inputs that cover edge cases."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from landfall.functions.times import EPOCH, floor_div
from landfall.operators import keyed, versions
from landfall.operators.links import roll_up, trace_to_origin
from landfall.operators.ordered import (
    apply_window_lookups,
    max_before,
    next_row,
    previous_row,
    sum_before,
)
from landfall.operators.proximity import count_nearby
from landfall.operators.snapshots import diff_snapshots, join_snapshot_as_of
from landfall.operators.validation import ForeignKeyRule, split_by_rules
from tests.support import MICROSECOND, assert_rows, day, make_df

FEED_SCHEMA = """
    rec_id bigint, rec_version bigint, note string, is_deleted boolean,
    modified_at timestamp_ntz, landed_at timestamp_ntz
"""


def test_blockwise_window_lookups_match_plain_window(spark):
    rng = random.Random(2)
    rows = [
        (key, position, rng.choice([None, None, rng.randrange(-9, 9)]))
        for key in ("a", "b", None)
        for position in [None, *rng.sample(range(-60, 60), 35)]
    ]
    df = make_df(spark, "key string, place bigint, value bigint", rows)
    lookups = {
        "before": previous_row("value"),
        "after": next_row("place", "value"),
        "greatest": max_before("value"),
        "total": sum_before("value"),
    }
    blockwise_df = apply_window_lookups(
        df, ["key"], "place", floor_div(col("place"), 7), **lookups
    )
    assert_rows(
        blockwise_df, apply_window_lookups(df, ["key"], "place", None, **lookups)
    )


@pytest.fixture(params=["no busy record", "one busy record", "many busy records"])
def history(request, spark, monkeypatch):
    if request.param == "one busy record":
        monkeypatch.setattr(versions, "VERSIONS_PER_BLOCK", 4)
    elif request.param == "many busy records":
        monkeypatch.setattr(versions, "VERSIONS_PER_BLOCK", 2)
        monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", 0)
    rows = [
        (1, 1, "a", None, day(5), day(6)),
        (1, 1, "resent", None, day(1), day(30)),
        (1, 2, "", False, day(3), day(4)),
        (1, 3, None, True, EPOCH, day(8)),
        (1, 7, None, None, day(9), day(20)),
        (2, 3, "b", None, None, day(2)),
        (2, 4, None, True, day(3), day(1)),
    ]
    return make_df(spark, FEED_SCHEMA, rows)


def test_newer_version_restores_deleted_record(history):
    assert_rows(
        versions.get_current_records(history).select("rec_id", "rec_version"), [(1, 7)]
    )


def test_validity_intervals_never_overlap(history):
    intervals_df = versions.add_validity_intervals(history)
    assert_rows(
        intervals_df.select(
            "rec_id", "rec_version", "valid_from", "valid_to", "is_current"
        ),
        [
            (1, 1, day(5), day(5), False),
            (1, 2, day(5), day(8), False),
            (1, 7, day(9), None, True),
            (2, 3, day(2), day(3), False),
        ],
    )


def test_column_changes_distinguish_null_from_empty_and_skip_deletions(history):
    expected = [(1, 2, "note", 1, "a", ""), (1, 7, "note", 2, "", None)]
    assert_rows(versions.get_column_changes(history, ["note"]), expected)


def test_finds_version_gaps(history):
    assert_rows(
        versions.find_version_gaps(history), [(1, 4, 6, day(20)), (2, 1, 2, day(2))]
    )


def test_snapshot_diff_detects_inserts_updates_and_deletes(spark):
    rows = [
        *[(1, [], None, day(1))] * 2,
        (2, ["x", None], {"city": None}, day(1)),
        (1, None, {"city": None}, day(2)),
        (1, None, {"city": None}, day(3)),
        (2, ["x", None], {"city": None}, day(3)),
    ]
    schema = "id int, tags array<string>, address struct<city: string>, landed_at timestamp_ntz"
    assert_rows(
        diff_snapshots(make_df(spark, schema, rows), "id"),
        [
            (day(1), 1, "insert", None),
            (day(1), 2, "insert", None),
            (day(2), 1, "update", "tags,address"),
            (day(2), 2, "delete", None),
            (day(3), 2, "insert", None),
        ],
    )


def test_as_of_join_selects_snapshot_with_microsecond_precision(spark):
    snapshot_rows = [
        (1, "a", day(2.25)),
        (1, "a", day(2.25)),
        (2, "b", day(2.5)),
        (1, "c", day(9.5)),
    ]
    expected = [
        (None, None, False, None),
        (day(2.25) - MICROSECOND, None, False, None),
        (day(2.25), day(2.25), True, "a"),
        (day(5), day(2.5), False, None),
        (day(9.25), day(2.5), False, None),
        (day(9000), day(9.5), True, "c"),
    ]
    joined_df = join_snapshot_as_of(
        make_df(spark, "id int, time timestamp_ntz", [(1, row[0]) for row in expected]),
        make_df(spark, "id int, name string, landed_at timestamp_ntz", snapshot_rows),
        "id",
        "time",
    )
    assert_rows(joined_df.select("time", "export_at", "found", "name"), expected)


def make_edge_case_links():
    """Build a long chain, a broken chain, a self-loop, a long cycle with a tail, and random edges."""
    rng = random.Random(3)
    links = {node: node - 1 for node in range(1, 70)} | {
        0: None,
        100: 999,
        101: 100,
        110: 110,
    }
    links |= {200 + n: 200 + (n + 1) % 19 for n in range(19)}
    links |= {n: n + 1 for n in range(160, 200)}
    return links | {node: rng.randrange(300, 370) for node in range(300, 360)}


def follow_links(links, node):
    path = [node]
    while links[path[-1]] in links and links[path[-1]] not in path:
        path.append(links[path[-1]])
    return path


@pytest.mark.parametrize(
    "links", [make_edge_case_links(), {1: None, 2: 1}, {1: 2, 2: 1}, {}]
)
def test_trace_to_origin_matches_naive_traversal(spark, links):
    expected = []
    for node in (node for node in links if links[node] is not None):
        *hops, last_node = follow_links(links, node)
        if links[last_node] in links:
            expected.append((node, "loop", None, None))
        else:
            expected.append(
                (
                    node,
                    "rooted" if links[last_node] is None else "broken",
                    last_node,
                    len(hops),
                )
            )
    assert_rows(
        trace_to_origin(make_df(spark, "node bigint, link bigint", links.items())),
        expected,
    )


@pytest.mark.parametrize(
    "links", [make_edge_case_links(), {n: (n + 1) % 9 for n in range(9)}, {1: 7}]
)
def test_roll_up_counts_each_node_once(spark, links):
    totals = dict.fromkeys(links, 0)
    for node in links:
        for ancestor in follow_links(links, node):
            totals[ancestor] += node + 1
    rows = [(node, link, node + 1) for node, link in links.items()]
    nodes_df = make_df(spark, "node bigint, link bigint, weight bigint", rows)
    assert_rows(roll_up(nodes_df, ["weight"]), totals.items())


def test_count_nearby_matches_range_join(spark):
    rng = random.Random(4)
    events = [
        (rng.choice("ab"), rng.randrange(-80, 80), rng.randrange(4)) for _ in range(60)
    ]
    probes = [(key, time) for key in "abc" for time in range(-90, 90)] + [("a", 0)]
    expected = []
    for key, time in probes:
        matches = [
            (t, value) for k, t, value in events if k == key and abs(t - time) <= 5
        ]
        earliest_time = min((t for t, _ in matches), default=None)
        expected.append(
            (key, time, len({value for _, value in matches}), earliest_time)
        )
    counts_df = count_nearby(
        make_df(spark, "key string, time bigint", probes),
        make_df(spark, "key string, time bigint, value int", events),
        "key",
        "time",
        "value",
        timedelta(microseconds=5),
    )
    assert_rows(counts_df, expected)


@pytest.mark.parametrize(
    "limit", [0, keyed.MAX_BROADCAST_BYTES], ids=["shuffled", "broadcast"]
)
def test_key_set_matches_null_and_timestamp_keys(spark, monkeypatch, limit):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", limit)
    schema = "hour timestamp_ntz, kind string"
    matched = [(None, "a"), (day(2), None), (day(3), "b")]
    unmatched = [(day(1), "a"), (day(2), "a"), (None, None)]
    existing_df = make_df(spark, schema, matched + unmatched)
    changes_df = make_df(spark, schema, [*matched, *matched, (day(2.5), "new")])
    changed_keys = keyed.KeySet(changes_df, ["hour", "kind"])
    assert changed_keys.are_few == bool(limit)
    assert_rows(changed_keys.found_in(existing_df), matched)
    assert_rows(changed_keys.removed_from(existing_df), unmatched)
    assert_rows(
        keyed.KeySet(changes_df.limit(0), ["hour", "kind"]).found_in(existing_df), []
    )


def test_foreign_key_rule_supports_reference_table_with_same_column_names(spark):
    reference_df = make_df(spark, "id int", [(1,), (None,)])
    df = make_df(spark, "id int", [(1,), (2,), (None,)])
    rules = {"unknown": ForeignKeyRule("id", reference_df, "id"), "big": "id > 1"}
    valid_df, invalid_df = split_by_rules(df, rules)
    assert_rows(valid_df, [(1,)])
    assert_rows(invalid_df, [(2, "unknown,big"), (None, "unknown")])
