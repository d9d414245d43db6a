"""Tests for erasing records from stored tables."""

import pyarrow.parquet as pq
import pytest

from landfall import EntitySpec
from landfall.jobs.erasure import erase, find_files_with_erased_records
from landfall.jobs.maintenance import reload_period
from landfall.jobs.recovery import roll_back, set_watermark
from landfall.streaming.sink import stream_to_table
from tests.support import BASIC_SCHEMA, column, day, make_df, land


def requests(lake, *ids):
    return make_df(lake.spark, "id bigint", [(row_id,) for row_id in ids])


def test_later_loads_do_not_reingest_erased_records(lake):
    batch_table = lake.zone.table("e")
    stream_table = lake.zone.table("streamed")
    for table in (batch_table, stream_table):
        erase(table, requests(lake, 1))
    rows = [(1, day(1)), (2, day(2))]
    lake.land("e", rows)

    lake.batch()
    set_watermark(lake.zone, "e", "2023-01-01")
    lake.batch()
    assert lake.ids("e") == [2, 2]
    lake.batch(EntitySpec("e", incremental=False))
    assert lake.ids("e") == [2]
    reload_period(batch_table, make_df(lake.spark, BASIC_SCHEMA, rows), day(1), day(9))
    stream_df = lake.rows_stream("e", BASIC_SCHEMA)
    checkpoint = lake.zone.checkpoint("streamed")
    stream_to_table(
        stream_df,
        stream_table,
        checkpoint,
        lambda load, batch_df: load.append(batch_df),
    )
    assert lake.ids("e") == lake.ids("streamed") == [2]


def test_erasure_reports_adopted_files_without_deleting_them(lake, tmp_path):
    files = [
        land(tmp_path / "legacy table", "id bigint", [(row_id,)]) for row_id in range(3)
    ]
    table = lake.zone.table("e")
    table.adopt(str(tmp_path / "legacy table"))
    with pytest.raises(ValueError, match="no columns other"):
        erase(table, requests(lake, 1).toDF("other"))
    erase(table, requests(lake, 1))

    assert lake.ids("e") == [0, 2]
    assert column(find_files_with_erased_records(table), "path") == [f"file:{files[1]}"]
    assert all(file.exists() for file in files)
