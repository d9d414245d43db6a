"""Batch and streaming upserts into keyed tables, with rows arriving in any order."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from landfall import EntitySpec
from landfall.jobs.merge import apply_new_files, get_current_records, merge_versions
from landfall.ledger.balances import update_balances
from landfall.operators import keyed
from landfall.streaming.monitors import (
    read_file_registry,
    track_bursts,
    track_files,
    track_hourly_volume,
)
from landfall.streaming.versions import append_distinct_versions, keep_current_records
from landfall.streaming.vouchers import match_vouchers, read_voucher_matches
from tests.support import MICROSECOND, assert_rows, day, make_df

POSTING_SCHEMA = """
    rec_id bigint, rec_version bigint, landed_at timestamp_ntz, is_deleted boolean,
    account_id bigint, accounting_date date, amount decimal(18,2)
"""
STORAGE_LOG_SCHEMA = "file_id bigint, path string, size_bytes bigint, checksum string, landed_at timestamp_ntz"
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


@pytest.fixture
def table(lake):
    return lake.zone.table("result")


@pytest.fixture
def feed(lake, table):
    """Land each batch, then restart the streaming job from the same checkpoint."""

    def run(job, schema, *batches):
        for rows in batches:
            lake.land("e", rows, schema)
            job(lake.rows_stream("e", schema), table, lake.zone.checkpoint("result"))

    return run


def shuffled_postings():
    rng = random.Random(5)
    rows = [
        (
            rng.randrange(25),
            rng.randrange(1, 5),
            day(1) + i * HOUR,
            rng.choice([None, False, True]),
            rng.choice([None, 1, 2]),
            rng.choice([None, date(2024, 1, 31), date(2024, 2, 1)]),
            rng.choice(
                [None, Decimal("0.00"), Decimal(rng.randrange(-999, 999)) / 100]
            ),
        )
        for i in range(90)
    ]
    rows += rows[:15]
    rng.shuffle(rows)
    return rows[:35], rows[35:70], rows[70:]


def live(rows):
    latest = {
        row[0]: row
        for row in sorted(rows, key=lambda row: (-row[1], row[2]), reverse=True)
    }
    return [row for row in latest.values() if not row[3]]


@pytest.fixture(
    params=[0, keyed.MAX_BROADCAST_BYTES], ids=["many changes", "few changes"]
)
def many_files(request, monkeypatch, configure):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", request.param)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.usefixtures("many_files")
def test_current_records_are_independent_of_arrival_order(feed, table):
    batches = shuffled_postings()
    feed(keep_current_records, POSTING_SCHEMA, *batches)
    rows = [row for batch in batches for row in batch]
    expected = [(*row, min(r[2] for r in rows if r[0] == row[0])) for row in live(rows)]
    assert_rows(get_current_records(table).drop("last_load_id"), expected)


@pytest.mark.usefixtures("many_files")
def test_balances_match_full_recompute_after_every_run(lake, table):
    landed_rows = []
    for rows in shuffled_postings():
        lake.land("e", rows, POSTING_SCHEMA)
        apply_new_files(lake.raw, EntitySpec("e"), table, update_balances)
        landed_rows += rows
        groups = defaultdict(list)
        for *_, account_id, accounting_date, amount in live(landed_rows):
            groups[
                accounting_date and accounting_date.replace(day=1), account_id
            ].append(amount or 0)
        expected = [
            (*key, len(amounts), sum(amounts)) for key, amounts in groups.items()
        ]
        assert_rows(table.read(), expected)
    assert apply_new_files(lake.raw, EntitySpec("e"), table, update_balances) is None


def test_merge_rewrites_only_affected_files_and_evolves_schema(spark, table, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    schema = "rec_id bigint, rec_version bigint, landed_at timestamp_ntz"
    initial_df = make_df(spark, schema, [(i, 1, day(1)) for i in range(800)])
    table.update("merge", lambda load: merge_versions(load, initial_df))
    files_before = set(table.read().inputFiles())
    updates_df = make_df(
        spark, f"{schema}, x string", [(n, 2, day(2), "new") for n in range(790, 810)]
    )
    table.update("merge", lambda load: merge_versions(load, updates_df))

    assert len(files_before) == 8
    assert len(files_before - set(table.read().inputFiles())) == 1
    counts_df = get_current_records(table).groupBy("rec_version", "x").count()
    assert_rows(counts_df, [(1, None, 790), (2, "new", 20)])


def test_merge_supports_mixed_case_and_dotted_column_names(lake, table):
    for version, key_col in enumerate(["REC_ID", "Rec_Id"], start=1):
        schema = (
            f"{key_col} bigint, REC_VERSION bigint, landed_at timestamp_ntz, `a.b` int"
        )
        lake.land("e", [(1, version, day(version), version)], schema)
        apply_new_files(lake.raw, EntitySpec("e"), table, merge_versions)
    assert_rows(get_current_records(table).select("rec_id", "`a.b`"), [(1, 2)])


def test_versions_are_deduplicated_across_restarts(feed, table):
    schema = "rec_id bigint, rec_version bigint, landed_at timestamp_ntz"
    initial = [(1, 1, day(2)), (1, 1, day(1))]
    redelivered = [(1, 1, day(400)), (1, 2, day(400))]
    feed(append_distinct_versions, schema, initial, [], redelivered)
    assert_rows(table.read(), [(1, 1, day(1)), (1, 2, day(400))])


def test_late_rows_update_earlier_hourly_aggregates(spark, feed, table):
    accounts_df = make_df(
        spark, "account_id bigint, account_type string", [(1, "asset")]
    )
    schema = """account_id bigint, amount decimal(18,2), is_deleted boolean,
        modified_at timestamp_ntz, landed_at timestamp_ntz"""
    on_time = [(1, Decimal(-2), None, day(1), day(2)), (9, None, True, day(1), day(1))]
    late = [
        (None, Decimal(3), None, day(1) + 59 * MINUTE, day(90)),
        (1, None, None, None, day(90)),
    ]
    feed(
        lambda df, *sink_args: track_hourly_volume(df, accounts_df, *sink_args),
        schema,
        on_time,
        late,
    )
    assert_rows(
        table.read(), [(day(1), "asset", 1, 0, 0, 2), (day(1), None, 2, 1, 1, 3)]
    )


def test_file_registry_finds_first_write_in_out_of_order_log(feed, table):
    later = [
        (3, "e/a", 1, "x", day(3)),
        (4, "e/a", 1, "y", day(4)),
        (5, "e/b", 1, "y", day(5)),
    ]
    earlier = [
        (1, "e/a", 1, None, day(1)),
        (2, "e/b", 1, "x", day(2)),
        (6, "e/_x", 1, "", day(1)),
    ]
    feed(track_files, STORAGE_LOG_SCHEMA, later, earlier)
    expected = [("e/a", "e", 1, day(1), 2, False), ("e/b", "e", 2, day(2), 1, True)]
    assert_rows(read_file_registry(table), expected)


def test_late_write_merges_two_bursts_at_exact_gap_boundary(feed, table):
    start = day(1)
    after_gap = day(1) + 90 * MINUTE + MICROSECOND

    def make_writes(*timestamps):
        return [(0, "e/f", 10, None, ts) for ts in timestamps]

    on_time = make_writes(start, start, start + HOUR, after_gap)
    late = make_writes(start + 30 * MINUTE)
    feed(track_bursts, STORAGE_LOG_SCHEMA, on_time, [], late)
    assert_rows(
        table.read(),
        [("e", start, start + HOUR, 4, 40), ("e", after_gap, after_gap, 1, 10)],
    )


def test_voucher_match_tolerates_lag_in_either_stream(lake, table):
    schema = (
        "rec_id bigint, rec_version bigint, landed_at timestamp_ntz, voucher string"
    )
    matched = (1, 1, day(2), "v")
    unmatched = (2, 1, day(9), "v")
    late = (3, 1, day(2) - HOUR, "v")
    batches = [
        ([matched, unmatched, (4, 1, day(2), None)], [(10, 1, day(2) - HOUR, "v")]),
        (
            [matched],
            [(10, 2, day(2), "v"), (11, 1, day(2) + HOUR, "v"), (12, 1, day(2), "V")],
        ),
        ([late], [(13, 1, day(2) + HOUR + MICROSECOND, "v")]),
    ]
    for lines, postings in batches:
        lake.land("lines", lines, schema)
        lake.land("postings", postings, schema)
        streams = [lake.rows_stream(entity, schema) for entity in ("lines", "postings")]
        match_vouchers(*streams, table, lake.zone.checkpoint("result"))
    assert_rows(
        read_voucher_matches(table),
        [
            (*matched, 2, day(2) - HOUR),
            (*unmatched, 0, None),
            (*late, 1, day(2) - HOUR),
        ],
    )
