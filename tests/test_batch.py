"""Tests for the batch ingestion job."""

import json
import os
import time
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.types import StructType

from landfall import EntitySpec, Lookback, run_batch
from landfall.functions.times import EPOCH
from landfall.jobs import intake
from landfall.jobs.recovery import set_watermark
from landfall.jobs.slices import load_in_slices
from landfall.operators.validation import ForeignKeyRule
from landfall.sources.formats import RESCUED_TEXT, FileSet
from tests.support import MICROSECOND, BASIC_SCHEMA, assert_rows, column, day, make_df


def test_loads_only_rows_strictly_after_watermark(lake):
    invalid_time_rows = [(7, None), (8, EPOCH), (9, datetime(1900, 1, 1))]
    lake.land("e", [(1, day(5)), (1, day(5)), *invalid_time_rows])
    first_run = lake.batch()["e"]
    lake.land("e", [(2, day(5) - MICROSECOND), (3, day(5)), (1, day(5) + MICROSECOND)])
    second_run = lake.batch()["e"]

    assert (first_run.status, first_run.n_rows, first_run.previous_watermark) == (
        "loaded",
        2,
        EPOCH,
    )
    assert (second_run.n_rows, second_run.previous_watermark) == (1, day(5))
    assert lake.ids("e") == [1, 1, 1]
    assert lake.watermarks() == {"e": day(5) + MICROSECOND}

    lake.land("e", [(4, day(2))])
    paths_before = sorted(lake.curated_path.rglob("*"))
    assert lake.batch()["e"].status == "no_new_data"
    assert sorted(lake.curated_path.rglob("*")) == paths_before


def test_skips_processed_files_unless_overwritten(lake):
    processed_file = lake.land("e", [(1, day(1))])
    lake.land("e", [(2, day(2))], name="rolling.parquet")
    lake.batch()
    # Corrupt the file but preserve its size and mtime, so any attempt to reread it fails.
    file_stat = processed_file.stat()
    processed_file.write_bytes(b"x" * file_stat.st_size)
    os.utime(processed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    lake.land("e", [(2, day(2)), (3, day(3))], name="rolling.parquet")
    os.utime(lake.land("e", [(4, day(4))]), (1000, 1000))

    assert lake.batch()["e"].status == "loaded"
    assert lake.ids("e") == [1, 2, 3, 4]


def test_compacts_small_files_on_load(lake, monkeypatch):
    monkeypatch.setattr(intake, "_MAX_LIST_PARTS", 1)
    for row_ids in (range(400), range(400, 440)):
        for row_id in row_ids:
            schema = (
                BASIC_SCHEMA if row_id >= 100 else "id int, modified_at timestamp_ntz"
            )
            lake.land(
                "e/day=1", [(row_id, day(row_id + 1))], schema, f"{row_id:03}.parquet"
            )
        lake.batch()

    table = lake.zone.table("e")
    assert lake.ids("e") == list(range(440))
    assert (
        len(table.read(as_of=1).inputFiles())
        <= lake.spark.sparkContext.defaultParallelism
    )
    assert table.read(intake.READ_FILES).count() == 440
    assert len(table.head().paths[intake.READ_FILES]) == 1


def test_file_arriving_after_listing_is_deferred_to_next_run(lake, monkeypatch):
    for row_id in range(40):
        lake.land("e/today", [(row_id, day(1))])
    original_read = FileSet.read

    def land_file_then_read(file_set, file_format):
        lake.land("e/today", [(99, day(2))], name="straggler.parquet")
        return original_read(file_set, file_format)

    monkeypatch.setattr(FileSet, "read", land_file_then_read)
    assert [lake.stream(day(3))["e"].n_rows for _ in range(2)] == [40, 1]


def test_entity_failures_are_isolated(lake):
    special_char_name = "o'quell [50%] maß"
    lake.land(special_char_name, [(1, day(1))])
    lake.land("untimed", [(1, "2024-01-01")], "id bigint, modified_at string")
    lake.land("all_old", [(1, None)])
    # Simulate a corrupt Parquet file.
    lake.land_text("corrupt/part.parquet", "broken")
    lake.land_text("empty/_SUCCESS", "done")
    lake.land_text("schemas/readme.txt", "not an entity")
    lake.land(".", [(1, day(1))], name="loose.parquet")

    report = lake.batch()

    assert {
        name: (row.status, row.error is not None) for name, row in report.items()
    } == {
        special_char_name: ("loaded", False),
        "untimed": ("failed", True),
        "all_old": ("no_new_data", False),
        "corrupt": ("failed", True),
        "empty": ("skipped", False),
    }
    assert lake.watermarks() == {special_char_name: day(1)}
    assert lake.zone.entities() == [special_char_name]
    assert len(list(lake.curated_path.iterdir())) == 2


def test_missing_raw_zone_raises(spark, tmp_path):
    with pytest.raises(Exception, match="does not exist"):
        run_batch(spark, str(tmp_path / "nowhere"), str(tmp_path / "curated"))


def test_schema_file_takes_precedence_unless_invalid(lake):
    declared_schema = StructType.fromDDL(
        "ID bigint, MODIFIED_AT timestamp_ntz, absent string not null"
    )
    schema_json_by_entity = {
        "pretty": json.dumps(declared_schema.jsonValue(), indent=2),
        "cut_off": declared_schema.json()[:40],
        "no_fields": '{"type": "struct", "fields": []}',
    }
    for entity, schema_json in schema_json_by_entity.items():
        lake.land_text(f"schemas/{entity}_schema.json", schema_json)
        lake.land(
            entity,
            [(1, day(1), "x")],
            "id int, modified_at timestamp_ntz, extra string",
        )
    lake.batch()

    assert_rows(lake.zone.table("pretty").read(), [(1, day(1), None)])
    assert_rows(lake.zone.table("cut_off").read(), [(1, day(1), "x")])
    assert_rows(lake.zone.table("no_fields").read(), [(1, day(1), "x")])


def test_evolves_schema_but_rejects_incompatible_types(lake):
    lake.land(
        "e", [(1, day(1), "a")], "id int, modified_at timestamp_ntz, early string"
    )
    lake.land("e", [(2, day(2), "b")], f"{BASIC_SCHEMA}, other string")
    lake.batch()
    lake.land("e", [(2**40, day(3), "c")], f"{BASIC_SCHEMA}, late string")
    lake.batch()
    lake.land("e", [("4", day(4))], "id string, modified_at timestamp_ntz")
    failed_run = lake.batch()["e"]

    assert (failed_run.status, failed_run.last_watermark) == ("failed", day(3))
    assert "column id" in failed_run.error
    assert_rows(
        lake.zone.table("e").read().select("id", "early", "other", "late"),
        [(1, "a", None, None), (2, None, "b", None), (2**40, None, None, "c")],
    )


def test_loads_partitioned_nested_and_mixed_layouts(lake):
    lake.land("by_day/day=2024-01-05", [(1, day(1))])
    lake.land("nested/2024/01", [(1, day(1))])
    lake.land("nested/_temporary", [(2, day(1))])
    lake.land("mixed/day=2024-01-05", [(1, day(1))])
    lake.land("mixed", [(2, day(1))])
    lake.batch()

    assert_rows(lake.zone.table("by_day").read(), [(1, day(1), "2024-01-05")])
    assert (lake.ids("nested"), lake.ids("mixed")) == ([1], [1, 2])


@pytest.fixture
def far_from_utc(monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Kolkata")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_watermark_is_independent_of_time_zone(lake, far_from_utc):
    base_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    for timestamps in ([base_time], [base_time, base_time + MICROSECOND]):
        lake.land("naive", enumerate(timestamps))
        utc_timestamps = [ts.replace(tzinfo=timezone.utc) for ts in timestamps]
        lake.land(
            "zoned", enumerate(utc_timestamps), "id bigint, modified_at timestamp"
        )
        lake.batch()

    assert lake.watermarks() == {
        "naive": base_time + MICROSECOND,
        "zoned": base_time + MICROSECOND,
    }
    assert lake.ids("naive") == lake.ids("zoned") == [0, 1]


def test_mapping_can_rename_time_field(lake):
    lake.land("e", [(1, day(1)), (2, day(2))])
    lake.batch(
        EntitySpec("e", mapping={"key": "id * 10", "changed on": "date(modified_at)"})
    )
    assert_rows(
        lake.zone.table("e").read(), [(10, date(2024, 1, 1)), (20, date(2024, 1, 2))]
    )
    assert lake.watermarks() == {"e": day(2)}


def test_lookback_loads_late_rows_and_deduplicates_by_key(lake):
    spec = EntitySpec(
        "e", lookback=Lookback(timedelta(days=7), ["id"], earliest_by="modified_at")
    )
    lake.land("e", [(1, day(20)), (1, day(21))])
    lake.batch(spec)
    lake.land(
        "e", [(1, day(25)), (2, day(20)), (3, day(13) + MICROSECOND), (4, day(13))]
    )
    lake.batch(spec)

    assert lake.batch(spec)["e"].status == "no_new_data"
    assert (lake.ids("e"), lake.watermarks()) == ([1, 2, 3], {"e": day(20)})


def test_full_refresh_overwrites_table_and_can_switch_to_incremental(lake):
    spec = EntitySpec("e", incremental=False)
    set_watermark(lake.zone, "e", "2023-01-01")
    lake.land("e", [(1, "gone")], "id bigint, note string", name="export.parquet")
    lake.batch(spec)
    lake.land("e", [(2, None), (3, day(3))], name="export.parquet")
    refresh_run = lake.batch(spec)["e"]

    assert (refresh_run.mode, refresh_run.n_rows, refresh_run.last_watermark) == (
        "full",
        2,
        None,
    )
    assert_rows(lake.zone.table("e").read(), [(2, None), (3, day(3))])
    assert lake.watermarks() == {"e": datetime(2023, 1, 1)}

    lake.land("e", [(4, day(4))])
    lake.batch()
    assert lake.ids("e") == [2, 3, 4]


def test_json_inference_preserves_nested_values_and_rescues_case_mismatches(lake):
    lake.land_text("j/1.json", '{"id": 1, "box": {"a": 1}}')
    lake.stream(day(1))
    lake.land_text("j/2.json", '{"id": 2, "box": [{"b": "x"}]}\n{"ID": 3}')
    lake.stream(day(2))
    assert_rows(
        lake.zone.table("j")
        .read()
        .selectExpr("id", "to_json(box) AS box", RESCUED_TEXT),
        [(1, '{"a":1}', None), (2, '[{"b":"x"}]', None), (None, None, '{"ID": 3}')],
    )


def test_sliced_csv_load_uses_one_schema_and_applies_foreign_key_rules(lake):
    lookup_df = make_df(lake.spark, "id bigint", [(1,), (2,)])
    spec = EntitySpec("e", rules={"unknown": ForeignKeyRule("id", lookup_df, "id")})
    lake.land_text("e/old one.csv", "id,rate,modified_at\n9,1,2023-12-01 00:00:00")
    lake.land_text("e/1.csv", "id,rate,modified_at\n1,1,2024-01-01 00:00:00")
    lake.land_text("e/2.csv", "id,rate,modified_at\n2,1.5,2024-02-01 00:00:00")

    assert column(load_in_slices(lake.raw, lake.zone, spec), "n_rows") == [1, 1]
    assert column(lake.zone.table("e").read(), "rate") == [1.0, 1.5]


def test_sliced_load_handles_max_date(lake):
    max_timestamp = datetime(9999, 12, 31, 23, 59, 59)
    lake.land("e", [(1, day(1)), (2, max_timestamp)])
    report_df = load_in_slices(lake.raw, lake.zone, EntitySpec("e"))
    assert (column(report_df, "last_watermark"), lake.ids("e")) == (
        [day(1), max_timestamp],
        [1, 2],
    )


def test_lookback_rereads_only_files_overlapping_window(lake, monkeypatch):
    spec = EntitySpec(
        "e", lookback=Lookback(timedelta(days=7), ["id"], earliest_by="modified_at")
    )
    for month in range(20):
        lake.land("e", [(month, day(30 * month))], name=f"50% [+] maß {month}.parquet")
    lake.batch(spec)
    files_read, original_read = [], FileSet.read

    def spy_on_read(file_set, file_format):
        files_read.extend(
            path.rpartition(" ")[2]
            for paths in file_set.files.paths()
            for path in paths
        )
        return original_read(file_set, file_format)

    monkeypatch.setattr(FileSet, "read", spy_on_read)
    assert lake.batch(spec)["e"].status == "no_new_data"
    assert files_read == ["19.parquet"]
