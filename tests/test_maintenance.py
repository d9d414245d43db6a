"""Curated table maintenance: backfill, reload, deduplication, purge and compaction."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull, lit
from landfall.jobs.maintenance import (
    backfill,
    compact,
    purge_superseded,
    read_compacted,
    reload_period,
    remove_duplicates,
)
from tests.support import MICROSECOND, assert_rows, column, day, make_df

VERSION_SCHEMA = "rec_id bigint, rec_version bigint, modified_at timestamp_ntz"
CURATED_SCHEMA = f"{VERSION_SCHEMA}, processing_time timestamp_ntz"
RAW_SCHEMA = f"{VERSION_SCHEMA}, landed_at timestamp_ntz"


@pytest.fixture
def table(lake):
    return lake.zone.table("e")


def test_backfill_adds_each_missing_version_once(spark, table):
    table.append(make_df(spark, CURATED_SCHEMA, [(1, 1, day(1), None)]))
    raw_df = make_df(
        spark,
        RAW_SCHEMA,
        [(1, 1, day(7), day(1)), (1, 2, day(5), day(3)), (1, 2, None, day(2))],
    )
    assert_rows(backfill(table, raw_df, day(9)), [(1, 2, None, day(9))])
    assert_rows(backfill(table, raw_df, day(10)), [])
    assert table.head().load_id == 2


def test_reload_period_is_idempotent(spark, table):
    retained = [
        (1, 1, None, None),
        (2, 1, day(5) - MICROSECOND, None),
        (3, 1, day(8), None),
    ]
    table.append(make_df(spark, CURATED_SCHEMA, [*retained, (4, 1, day(5), None)]))
    raw_df = make_df(
        spark, RAW_SCHEMA, [(5, 1, day(5), day(1))] * 2 + [(6, 1, day(8), day(1))]
    )
    for _ in range(2):
        reload_period(table, raw_df, day(5), day(8), day(9))
        assert_rows(table.read(), retained + [(5, 1, day(5), day(9))] * 2)


def test_deduplication_preserves_distinct_rows(spark, table):
    schema = "id int, place struct<site: string>, processing_time timestamp_ntz"
    null_site = {"site": None}
    table.append(
        make_df(
            spark, schema, [(1, None, day(1)), (1, None, None), (1, null_site, day(2))]
        )
    )
    assert_rows(
        remove_duplicates(table), [(1, None, None, 1), (1, null_site, day(2), 0)]
    )
    assert column(remove_duplicates(table), "n_removed") == [0, 0]
    assert_rows(table.read(), [(1, None, None), (1, null_site, day(2))])


def test_deduplicates_table_without_processing_time(spark, table):
    table.append(make_df(spark, "id int", [(1,), (1,), (None,)]))
    assert_rows(remove_duplicates(table), [(1, 1), (None, 0)])


def test_deduplicates_table_with_nested_json(lake, table):
    lake.land_text(
        "e/1.json", '{"box": {"a": 1, "b": 2}}\n{"box": {"b": 2, "a": 1}}\n{"box": {}}'
    )
    lake.stream(day(1))
    deduplicated_df = remove_duplicates(table).selectExpr(
        "to_json(box) AS box", "n_removed"
    )
    assert_rows(deduplicated_df, [('{"a":1,"b":2}', 1), ("{}", 0)])


def test_purge_retains_versions_current_at_cutoff(spark, table):
    retained = [
        (1, 2, None, day(2)),
        (1, 2, None, day(9)),
        (1, 3, None, day(5)),
        (2, 1, None, day(9)),
    ]
    table.append(
        make_df(
            spark, RAW_SCHEMA, [*retained, (1, 1, None, day(1)), (1, 1, None, day(9))]
        )
    )
    for _ in range(2):
        purge_superseded(table, day(5))
        assert_rows(table.read(), retained)


def test_compaction_merges_small_files_and_splits_partition_of_identical_rows(
    lake, table
):
    df = lake.spark.range(0, 4000, 1, 10).selectExpr("if(id % 40 = 0, NULL, 7) AS kind")
    table.append(df)
    compact(table, "part", col("kind"), rows_per_file=500)

    assert_rows(table.read(), df)
    (load_dir,) = (lake.curated_path / "e" / "rows").glob("load-2-*")
    row_counts = [
        pq.read_metadata(file).num_rows for file in load_dir.glob("part=7/*.parquet")
    ]
    assert len(row_counts) == 7 and max(row_counts) < 700
    assert len(table.read().inputFiles()) == len(row_counts) + 1


def test_compaction_sorts_within_files(lake, table):
    table.append(
        lake.spark.range(0, 3000, 1, 5).selectExpr(
            "id % 2 AS kind", "hash(id) AS value"
        )
    )
    compact(table, "part", col("kind"), sort_by=["value"])
    files = list((lake.curated_path / "e" / "rows").glob("load-2-*/part=*/*.parquet"))
    assert len(files) == 2
    for file in files:
        values = pq.ParquetFile(file).read()["value"].to_pylist()
        assert values == sorted(values)


def count_files_scanned(df):
    fresh_df = df.select("*")
    fresh_df.collect()
    scan = fresh_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def test_date_range_read_scans_only_matching_partitions_and_later_loads(spark, table):
    table.append(make_df(spark, VERSION_SCHEMA, [(n, 1, day(n)) for n in range(1, 11)]))
    date_expr = col("modified_at").cast("date")
    compact(table, "day", date_expr)
    table.append(
        make_df(spark, VERSION_SCHEMA, [(11, 1, day(4)), (12, 1, day(9))]).coalesce(1)
    )

    df = read_compacted(
        table, "day", date_expr, lambda d: d.between(day(3).date(), day(4).date())
    )
    assert_rows(df, [(3, 1, day(3)), (4, 1, day(4)), (11, 1, day(4))])
    assert count_files_scanned(df) == 3
    with pytest.raises(ValueError, match="folder's name"):
        read_compacted(table, "day", col("modified_at"), isnull)


def test_partition_pruning_handles_null_empty_and_escaped_values(spark, table):
    kinds = [None, "", "a b", "a+b", "a/b=c:d", "100%", "%41", "A"]
    table.append(make_df(spark, "kind string", zip(kinds)))
    compact(table, "part", col("kind"))
    for kind in kinds:
        df = read_compacted(table, "part", col("kind"), lit(kind).eqNullSafe)
        assert_rows(df, [(kind,)])
        assert count_files_scanned(df) == len({None, "", kind})


def test_incremental_load_continues_after_compaction(lake, table):
    lake.land("e", [(1, day(1))])
    lake.batch()
    compact(table, "day", col("modified_at").cast("date"))
    lake.land("e", [(2, day(2))])
    lake.batch()
    assert lake.ids("e") == [1, 2]
