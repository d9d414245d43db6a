"""Physical plan properties that jobs need in order to scale to large, skewed data."""

from datetime import timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from landfall import EntitySpec, RawZone
from landfall.audits import queries as audits
from landfall.ledger import queries as ledger
from landfall.operators import queries as operators
from landfall.operators.increments import filter_after_watermark
from landfall.operators.keyed import lookup
from landfall.operators.versions import get_oldest_versions_to_keep, split_superseded
from landfall.session import FORCE_SKEW_SPLIT
from landfall.sources import file_list
from tests.support import (
    BASIC_SCHEMA,
    Lake,
    make_arrow_table,
    counted_jobs,
    day,
    executed_plan,
    export_dir,
)


def test_incremental_read_skips_row_groups_below_watermark(lake):
    rows = [(n, day(1 + n / 100).replace(tzinfo=timezone.utc)) for n in range(2000)]
    path = lake.land("e", [])
    pq.write_table(
        make_arrow_table("id bigint, modified_at timestamp", rows),
        path,
        row_group_size=100,
    )
    incremental_df = filter_after_watermark(
        lake.raw.scan(EntitySpec("e")).rows, "modified_at", day(19.5)
    )

    assert len(incremental_df.collect()) == 149
    scan = incremental_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 200


def test_small_files_are_packed_into_tasks_in_user_provided_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    lake = Lake(session, tmp_path)
    parallelism = max(200, spark.sparkContext.defaultParallelism)
    for i in range(2 * parallelism):
        lake.land_text(f"c/{i}.csv", f"id,modified_at\n{i},{day(1)}")
    lake.land_text("c/large.csv", "modified_at,id\n" + f"{day(1)},-1\n" * 10_000)
    with counted_jobs(session) as jobs:
        lake.batch(EntitySpec("c", schema=StructType.fromDDL(BASIC_SCHEMA)))

    tracker = spark.sparkContext.statusTracker()
    stages = [
        tracker.getStageInfo(id_)
        for job in jobs
        for id_ in tracker.getJobInfo(job).stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 2 * parallelism
    assert lake.ids("c") == [-1] * 10_000 + list(range(2 * parallelism))


def test_load_does_not_repeat_file_listing_per_chunk(lake, monkeypatch):
    listed_file_count = lake.spark.sparkContext.accumulator(0)
    original_listing = RawZone.listing

    def count_files(batches):
        for batch in batches:
            listed_file_count.add(batch.num_rows)
            yield batch

    def spy_listing(raw_zone, spec):
        files_df = original_listing(raw_zone, spec)
        return files_df.coalesce(1).mapInArrow(count_files, files_df.schema)

    monkeypatch.setattr(file_list, "FILES_PER_CHUNK", 2)
    monkeypatch.setattr(RawZone, "listing", spy_listing)
    for i in range(8):
        lake.land_text(f"c/{i}.csv", f"id,modified_at\n{i},{day(1)}")
    lake.batch(EntitySpec("c", schema=StructType.fromDDL(BASIC_SCHEMA)))

    assert lake.ids("c") == list(range(8))
    assert listed_file_count.value <= 2 * 8


def test_csv_header_join_does_not_broadcast_records(lake):
    lake.land_text("c/1.csv", f"id,modified_at\n1,{day(1)}")
    plan = executed_plan(
        lake.raw.scan(EntitySpec("c", schema=StructType.fromDDL(BASIC_SCHEMA))).rows
    )
    assert "LeftOuter, BuildRight" in plan and "BuildLeft" not in plan


def test_versions_are_reduced_before_shuffle_and_unused_columns_are_pruned(spark):
    plan = executed_plan(operators.current_records(spark, export_dir("sf0.001")))
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle
    assert "dimensions" not in plan


def test_split_superseded_uses_skew_join_for_hot_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    history_df = spark.range(0, 60_000, 1, 8).select(
        when(col("id") % 20 == 0, col("id")).otherwise(-1).alias("rec_id"),
        col("id").alias("rec_version"),
        expr("TIMESTAMP_NTZ '2024-01-01'").alias("landed_at"),
    )
    retained_df, _ = split_superseded(
        history_df, get_oldest_versions_to_keep(history_df, day(2))
    )
    assert "skew=true" in executed_plan(retained_df)


@pytest.mark.parametrize(("own", "in_force"), [(None, "true"), ("false", "false")])
def test_lookup_forces_skew_split_unless_disabled_in_session(spark, own, in_force):
    session = spark.newSession()
    session.conf.unset(FORCE_SKEW_SPLIT)
    if own:
        session.conf.set(FORCE_SKEW_SPLIT, own)
    lookup(session.range(3), session.range(2), ["id"])
    assert session.conf.get(FORCE_SKEW_SPLIT) == in_force


@pytest.mark.parametrize(
    "query",
    [
        operators.lines_with_debtor_as_of,
        audits.missed_rows_audit,
        audits.orphan_references,
        audits.curated_load_history,
        audits.redelivered_files,
        ledger.audit_sample,
    ],
)
def test_joins_require_no_broadcast_or_cartesian_product(spark, configure, query):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = executed_plan(query(spark, export_dir("sf0.001")))
    assert "Broadcast" not in plan and "Cartesian" not in plan
