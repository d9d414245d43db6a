"""Tests for the streaming ingestion job and the shared streaming sink."""

import os

import pytest
from pyspark.sql.types import StructType

from landfall import EntitySpec, load_stream
from landfall.functions.times import EPOCH
from landfall.streaming.ingest import migrate_to_streaming
from landfall.streaming.sink import apply_batch_once, run_available_now, stream_to_table
from tests.support import BASIC_SCHEMA, assert_rows, day


def test_loads_each_file_once_regardless_of_timestamps_or_new_columns(lake):
    lake.land("e", [(1, day(9)), (1, day(9)), (2, None)])
    lake.stream(day(10))
    os.utime(
        lake.land("e/later", [(3, day(1), "new")], f"{BASIC_SCHEMA}, note string"),
        (1000, 1000),
    )
    lake.stream(day(11))
    idle_result = lake.stream(day(12))["e"]

    assert_rows(
        lake.zone.table("e").read().select("id", "processing_time", "note"),
        [
            (1, day(10), None),
            (1, day(10), None),
            (2, day(10), None),
            (3, day(11), "new"),
        ],
    )
    assert (idle_result.status, idle_result.n_rows, idle_result.previous_watermark) == (
        "no_new_data",
        0,
        day(11),
    )
    assert lake.watermarks() == {"e": day(12)}


def test_failed_entity_is_isolated_and_recovers_once_fixed(lake):
    lake.land("carrier's [fees]", [(1, day(1))])
    lake.land_text("empty/_SUCCESS", "done")
    # Simulate a corrupt Parquet file.
    lake.land_text("corrupt/part.parquet", "broken")
    report = lake.stream(day(2))

    assert {name: (row.status, row.last_watermark) for name, row in report.items()} == {
        "carrier's [fees]": ("loaded", day(2)),
        "empty": ("skipped", EPOCH),
        "corrupt": ("failed", EPOCH),
    }
    assert lake.watermarks() == {"carrier's [fees]": day(2)}

    lake.land("corrupt", [(7, None)], name="part.parquet")
    assert lake.stream(day(3))["corrupt"].n_rows == 1


def test_stream_resumes_after_archiving_loaded_and_rejected_files(lake, tmp_path):
    loaded_file = lake.land("e", [(1, None)])
    lake.stream(day(1))
    lake.land("e", [(2, None)])
    rejected_file = lake.land("e", [("3",)], "id string")
    assert lake.stream(day(2))["e"].status == "failed"

    for file in (loaded_file, rejected_file):
        file.rename(tmp_path / file.name)
    assert lake.stream(day(3))["e"].status == "loaded"
    assert lake.ids("e") == [1, 2]


def test_detects_lost_checkpoint_instead_of_reloading_all_files(lake, tmp_path):
    spec = EntitySpec("e")
    lake.land("e", [(1, None)])
    lake.stream(day(1))
    lake.zone.checkpoint = lambda *_: str(tmp_path / "empty checkpoint")
    assert (
        "another checkpoint" in load_stream(lake.raw, lake.zone, [spec]).first().error
    )

    migrate_to_streaming(lake.raw, lake.zone, spec, checkpoint_lost=True)
    lake.land("e", [(2, None)])
    load_stream(lake.raw, lake.zone, [spec])
    assert lake.ids("e") == [1, 2]


def test_interrupted_run_keeps_committed_batches(lake):
    for record_id in range(4):
        lake.land("e", [(record_id, None)])
    batches = []

    def interrupt_second_batch(df):
        batches.append(df)
        if len(batches) == 2:
            raise InterruptedError("stopped by the test")
        return df

    report = lake.stream(
        day(1), EntitySpec("e", mapping=interrupt_second_batch), files_per_batch=2
    )
    assert (report["e"].status, report["e"].n_rows) == ("failed", 2)
    assert "stopped by the test" in report["e"].error
    assert lake.stream(day(2))["e"].n_rows == 2
    assert lake.ids("e") == [0, 1, 2, 3]


def test_batch_replay_is_idempotent(lake):
    lake.land("e", [(1, None)])
    table = lake.zone.table("e")
    checkpoint = lake.zone.checkpoint("e")

    def append(load, df):
        load.append(df)

    def commit_then_fail(batch_df, batch_id):
        apply_batch_once(table, batch_df, batch_id, append)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_available_now(
            lake.rows_stream("e", BASIC_SCHEMA), checkpoint, commit_then_fail
        )
    lake.land("e", [(2, None)])
    stream_to_table(lake.rows_stream("e", BASIC_SCHEMA), table, checkpoint, append)
    assert lake.ids("e") == [1, 2]


def test_switching_table_from_batch_to_streaming_requires_migration(lake):
    lake.land("e", [(1, day(5)), (9, None)])
    lake.batch()
    assert "batch loads" in lake.stream(day(6))["e"].error

    migrate_to_streaming(lake.raw, lake.zone, EntitySpec("e"))
    lake.land("e", [(2, day(1)), (3, day(7))])
    assert "stream loads" in lake.batch()["e"].error
    lake.stream(day(8))
    assert_rows(
        lake.zone.table("e").read().select("id", "processing_time"),
        [(1, None), (2, day(8)), (3, day(8))],
    )
