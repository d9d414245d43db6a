"""Curated tables, control tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from landfall import Target
from landfall.storage.scratch import materialize, new_scratch_path, stores_result
from tests.support import column, day, make_df, land


def ids(spark, *values):
    return make_df(spark, "id bigint", [(value,) for value in values]).coalesce(1)


def test_watermark_table_is_created_once_and_upserted_by_exact_name(lake):
    assert lake.watermarks() == {}
    lake.zone.watermarks.set({"a": day(5), "o'x": day(6)})
    lake.zone.watermarks.set({"a": day(1), "A": day(2)})
    head = lake.zone.watermarks.table.head()
    lake.zone.watermarks.create_if_missing()
    assert lake.zone.watermarks.table.head() == head
    assert lake.watermarks() == {"a": day(1), "A": day(2), "o'x": day(6)}


@pytest.mark.parametrize(
    "name", ["..", "../../elsewhere", "_watermarks", "s3://bucket"]
)
def test_untrusted_table_names_resolve_under_zone_root(lake, name):
    for table in (lake.zone.table(name), lake.zone.table("e", Target(name, name))):
        assert table.location.startswith(f"{lake.zone.root}/")
        assert table.location != lake.zone.watermarks.table.location


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "x")


def test_stores_result_cleans_up_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))

    @stores_result
    def doubled(df):
        return materialize(df, "pass").union(materialize(df, "pass"))

    assert column(doubled(ids(spark, 1)), "id") == [1, 1]
    assert [
        path.name.split("-")[0]
        for path in set(checkpoint_dir.glob("*/*")) - paths_before
    ] == ["doubled"]
