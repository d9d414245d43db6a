"""Crash recovery, concurrent runs, rollbacks and watermark repair."""

from threading import Barrier

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from landfall import EntitySpec, load_batch
from landfall.concurrency import run_in_parallel
from landfall.functions.times import EPOCH
from landfall.jobs.recovery import (
    NothingToRollBackError,
    recover_watermarks,
    roll_back,
    set_watermark,
)
from landfall.storage.control import WatermarkTable
from tests.support import BASIC_SCHEMA, day, make_df


class SimulatedCrash(BaseException):
    """Raised to simulate a process crash."""


def die(*_):
    raise SimulatedCrash


@pytest.fixture
def lake(lake):
    """Return a lake with row 1 loaded and row 2 pending in the raw zone."""
    lake.land("e", [(1, day(10))])
    lake.batch()
    lake.land("e", [(2, day(20))])
    return lake


def test_crash_before_watermark_update_creates_no_duplicates(lake, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(WatermarkTable, "catch_up", die)
        lake.batch()
    lake.land("e", [(2, day(20))])

    assert lake.batch()["e"].status == "no_new_data"
    assert (lake.ids("e"), lake.watermarks()) == ([1, 2], {"e": day(20)})


def test_failed_write_task_is_retried_without_double_counting(lake):
    @udf("bigint", useArrow=False)
    def fail_first_attempt(value):
        if value == 2900 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")
        return value

    lake.land("e", [(i, day(21)) for i in range(3, 3000)])
    result = lake.batch(EntitySpec("e", mapping={"id": fail_first_attempt("id")}))["e"]
    assert (result.n_rows, result.last_watermark) == (2998, day(21))
    assert lake.ids("e") == list(range(1, 3000))


def test_concurrent_runs_append_exactly_once(lake):
    write_barrier = Barrier(2, timeout=120)

    def wait_at_barrier(df):
        write_barrier.wait()
        return df

    reports = run_in_parallel(
        lake.spark,
        lambda _: lake.batch(EntitySpec("e", mapping=wait_at_barrier)),
        range(2),
    )
    assert sorted(report["e"].status for report in reports) == ["loaded", "no_new_data"]
    assert (lake.ids("e"), lake.watermarks()) == ([1, 2], {"e": day(20)})


def test_run_does_not_overwrite_concurrent_watermark_reset(lake):
    def reset_watermark(df):
        assert set_watermark(lake.zone, "e", "2024-01-05T01:00:00+01:00") == day(5)
        return df

    lake.batch(EntitySpec("e", mapping=reset_watermark))
    assert lake.watermarks() == {"e": day(5)}
    lake.batch()
    assert (lake.ids("e"), lake.watermarks()) == ([1, 1, 2, 2], {"e": day(20)})
    with pytest.raises(ValueError, match="not a date"):
        set_watermark(lake.zone, "e", "2024-02-30")


def test_runs_can_be_rolled_back_sequentially_and_reloaded(lake):
    lake.batch()
    assert roll_back(lake.zone, "e") == 2
    assert (lake.ids("e"), lake.watermarks()) == ([1], {"e": day(10)})
    assert roll_back(lake.zone, "e") == 1
    assert (lake.zone.entities(), lake.watermarks()) == ([], {"e": EPOCH})
    with pytest.raises(NothingToRollBackError):
        roll_back(lake.zone, "e")

    lake.batch()
    assert (lake.ids("e"), lake.watermarks()) == ([1, 2], {"e": day(20)})


def test_rollback_of_first_run_resets_schema(lake):
    lake.land(
        "typed", [("1", day(1))], "id string, modified_at timestamp_ntz", "all.parquet"
    )
    lake.batch()
    roll_back(lake.zone, "typed")
    lake.land("typed", [(1, day(1))], name="all.parquet")
    lake.batch()
    assert lake.ids("typed") == [1]


def test_rollback_is_rejected_after_later_changes(lake):
    lake.zone.table("e").append(make_df(lake.spark, BASIC_SCHEMA, [(5, day(1))]))
    with pytest.raises(NothingToRollBackError, match="changed since"):
        roll_back(lake.zone, "e")


def test_watermarks_are_rebuilt_from_curated_rows(lake, tmp_path):
    lake.zone.table("copied").append(
        make_df(lake.spark, BASIC_SCHEMA, [(1, day(7)), (2, None)])
    )
    lake.land("copied", [(1, day(7)), (3, day(8))])
    specs = [EntitySpec(name) for name in ("e", "copied", "never_loaded")]
    lake.zone.watermarks = WatermarkTable(lake.spark, str(tmp_path / "new watermarks"))

    recover_watermarks(lake.zone, specs)
    assert lake.watermarks() == {"e": day(10), "copied": day(7), "never_loaded": EPOCH}
    load_batch(lake.raw, lake.zone, specs)
    assert (lake.ids("e"), lake.ids("copied")) == ([1, 2], [1, 2, 3])


def test_recovery_uses_mappings_and_continues_after_entity_without_timestamp_column(
    lake, tmp_path
):
    specs = [
        EntitySpec("timeless", mapping={"id": "id"}),
        EntitySpec("renamed", mapping={"changed_at": "modified_at"}),
        EntitySpec(
            "derived", mapping={"t": "nvl(modified_at, NULL)"}, curated_time_field="t"
        ),
    ]
    for spec in specs:
        lake.land(spec.name, [(1, day(7))])
    load_batch(lake.raw, lake.zone, specs)
    lake.zone.watermarks = WatermarkTable(lake.spark, str(tmp_path / "new watermarks"))

    report_df = recover_watermarks(lake.zone, specs)
    assert [row.status for row in report_df.collect()] == [
        "failed",
        "recovered",
        "recovered",
    ]
    assert lake.watermarks() == {"renamed": day(7), "derived": day(7)}
