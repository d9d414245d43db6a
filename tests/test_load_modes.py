"""Switching between full and incremental loads, and querying the results by catalog name."""

import pytest

from landfall import EntitySpec, Target
from landfall.jobs.maintenance import reload_period
from landfall.jobs.recovery import roll_back, set_watermark
from landfall.storage import names
from tests.support import BASIC_SCHEMA, assert_rows, column, day, make_df, land

FULL_LOAD_SPEC = EntitySpec("e", incremental=False)
CUSTOM_TIME_FIELD_SCHEMA = "id bigint, changed timestamp_ntz"


def test_full_load_is_rejected_on_table_owned_by_other_job_type(lake):
    lake.land("e", [(1, day(1))])
    lake.stream(day(2))
    lake.land("e", [(2, day(1))])
    lake.land("b", [(1, day(1))])

    assert "stream loads" in lake.batch(FULL_LOAD_SPEC)["e"].error
    report = lake.stream(day(3), EntitySpec("b", incremental=False))
    assert "batch loads" in report["b"].error
    assert (report["e"].n_rows, lake.ids("e")) == (1, [1, 2])


def test_stream_switches_load_modes_without_data_loss_or_duplicates(lake):
    for i, is_full in enumerate([True, False, False, True, True, False]):
        lake.land("e", [(i, None)])
        result = lake.stream(day(i + 1), *[FULL_LOAD_SPEC] * is_full)["e"]
        assert result.n_rows == (i + 1 if is_full else 1)
        assert lake.ids("e") == list(range(i + 1))


def test_catalog_tables_expose_only_latest_committed_state(lake, monkeypatch):
    monkeypatch.setattr(names, "_PATHS_PER_TABLE", 2)
    spec = EntitySpec("e", Target("Books", "postings"))

    def read_catalog_state():
        watermarks = dict(lake.spark.sql("SELECT * FROM incremental_control").collect())
        return column(lake.spark.table("books.postings"), "id"), watermarks

    for i in (1, 2, 3):
        lake.land("e", [(i, day(i), "x")], f"{BASIC_SCHEMA}, `new, in {i}` string")
        lake.batch(spec)
        assert read_catalog_state() == (list(range(1, i + 1)), {"e": day(i)})
    assert_rows(lake.spark.table("books.postings"), lake.zone.read_target(spec.target))

    with lake.zone.table("e", spec.target).begin() as uncommitted_load:
        uncommitted_load.append(make_df(lake.spark, BASIC_SCHEMA, [(9, None)]))
        roll_back(lake.zone, "e", spec.target)
        assert read_catalog_state() == ([1, 2], {"e": day(2)})
    for _ in range(2):
        roll_back(lake.zone, "e", spec.target)
    assert not lake.spark.catalog.tableExists("books.postings")


def test_adopted_and_rewritten_files_are_readable_with_special_characters_in_names(
    lake, tmp_path
):
    target = Target("..", "a/b [1]")
    legacy_dir = tmp_path / "old {table}"
    for i in (1, 2, 3, 4):
        land(legacy_dir, BASIC_SCHEMA, [(i, day(i))], f"part,{i}.parquet")
    table = lake.zone.table("e", target)
    table.adopt(str(legacy_dir))
    reload_period(
        table, make_df(lake.spark, BASIC_SCHEMA, [(5, day(2))]), day(2), day(3)
    )
    lake.zone.publish_all()

    assert column(lake.spark.table(target.sql_name), "id") == [1, 3, 4, 5]
    assert lake.spark.table("incremental_control").collect() == []
