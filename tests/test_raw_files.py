"""Load results must not depend on file count or directory layout."""

import pytest
from pyspark.sql.types import StructType

from landfall import EntitySpec
from landfall.jobs.intake import READ_FILES
from landfall.sources import file_list, formats
from tests.support import BASIC_SCHEMA, Lake, assert_rows, column, counted_jobs, day


def run(lake, job, *specs):
    return lake.batch(*specs) if job == "batch" else lake.stream(day(99), *specs)


@pytest.mark.parametrize("job", ["batch", "stream"])
def test_zero_byte_file_is_skipped_regardless_of_file_count(lake, job):
    file_counts = (1, 32, 33, 1001)
    for n_files in file_counts:
        lake.land_text(f"e{n_files}/part/empty.parquet", "")
        content = lake.land(
            f"e{n_files}/part", [(n_files, day(1))], name="0.parquet"
        ).read_bytes()
        for i in range(1, n_files):
            (lake.raw_path / f"e{n_files}/part/{i}.parquet").write_bytes(content)
    report = run(lake, job)

    for n_files in file_counts:
        assert (report[f"e{n_files}"].status, report[f"e{n_files}"].n_rows) == (
            "loaded",
            n_files,
        )
        assert (
            job == "stream"
            or lake.raw.scan(EntitySpec(f"e{n_files}")).rows.count() == n_files
        )


def test_paths_are_fetched_in_bounded_chunks_and_loaded_with_merged_schema(
    lake, monkeypatch
):
    monkeypatch.setattr(file_list, "FILES_PER_CHUNK", 2)
    chunk_sizes, original_load = [], formats._load

    def spy_load(reader, paths):
        chunk_sizes.append(len(paths))
        return original_load(reader, paths)

    monkeypatch.setattr(formats, "_load", spy_load)
    for i in range(4):
        lake.land(
            "p", [(i, day(1))], "id int, modified_at timestamp_ntz", f"{i}.parquet"
        )
        lake.land_text(f"j/{i}.json", f'{{"id": {i}, "modified_at": "{day(1)}"}}')
    lake.land("p", [(2**40, day(1))], name="last.parquet")
    lake.land_text("j/last.json", f'{{"id": 4.5, "modified_at": "{day(1)}"}}')
    report = lake.batch()

    assert (lake.ids("p"), lake.ids("j")) == ([0, 1, 2, 3, 2**40], [0, 1, 2, 3, 4.5])
    assert max(chunk_sizes) == 2 and report["p"].load_id == 1
    assert lake.zone.table("p").read(READ_FILES).count() == 5


def test_merging_alternating_int_and_bigint_schemas_runs_few_spark_jobs(lake):
    for i in range(64):
        lake.land("e", [(i,)], f"id {('int', 'bigint')[i % 2]}", f"{i:02}.parquet")
    lake.land("e", [(64, "x")], "id int, rare string", "32b.parquet")
    with counted_jobs(lake.spark) as jobs:
        df = lake.raw.scan(EntitySpec("e")).rows

    assert len(jobs) <= 8
    assert df.dtypes == [("id", "bigint"), ("rare", "string")]
    assert column(df, "id") == list(range(65))


@pytest.mark.parametrize("job", ["batch", "stream"])
def test_partition_values_are_independent_of_file_batching(spark, tmp_path, job):
    values_by_dir = {
        "co=007": "007",
        "co=usmf": "usmf",
        ".": None,
        "2024/co=a+b %2F 100%25/late": "a+b / 100%",
        "co=__HIVE_DEFAULT_PARTITION__": None,
    }
    for batch_ends in ({4}, {0, 2, 4}):
        lake = Lake(spark, tmp_path / f"run={len(batch_ends)}")
        for i, directory in enumerate(values_by_dir):
            lake.land(f"e/{directory}", [(i, day(i + 1))])
            if i in batch_ends:
                run(lake, job)
        assert_rows(
            lake.zone.table("e").read().select("id", "co"),
            enumerate(values_by_dir.values()),
        )


@pytest.mark.parametrize("job", ["batch", "stream"])
def test_partition_discovery_supports_text_files_and_declared_schemas(lake, job):
    schema = StructType.fromDDL(f"{BASIC_SCHEMA}, co int")
    lake.land_text("j/co=007/1.json", f'{{"id": 1, "modified_at": "{day(1)}"}}')
    lake.land_text("j/2.json", f'{{"id": 2, "modified_at": "{day(1)}", "co": "own"}}')
    lake.land_text("c/co=007/1.csv", f"id,modified_at\n1,{day(1)}")
    lake.land_text("c/2.csv", f"id,modified_at,co\n2,{day(1)},own")
    lake.land("typed/co=007/other=x", [(1, day(1))])
    lake.land("unfit/co=usmf", [(1, day(1))])
    report = run(
        lake, job, *(EntitySpec(name, schema=schema) for name in ("typed", "unfit"))
    )

    for entity in "jc":
        assert_rows(
            lake.zone.table(entity).read().select("id", "co"), [(1, "007"), (2, "own")]
        )
    assert_rows(
        lake.zone.table("typed").read().drop("processing_time"), [(1, day(1), 7)]
    )
    assert "co=usmf" in report["unfit"].error


@pytest.mark.parametrize("job", ["batch", "stream"])
def test_hidden_directories_are_loaded_or_reported(lake, job):
    for directory in ("_legacy", "e", "e/_2024", "e/_temporary/0", "deep/a/b/.upload"):
        lake.land(directory, [(1, day(1))])
    report = run(lake, job)

    assert {name: (row.n_rows, row.hidden_folders) for name, row in report.items()} == {
        "_legacy": (1, None),
        "e": (1, ["_2024"]),
        "deep": (0, ["a/b/.upload"]),
    }
    assert column(lake.raw.inventory(), "entity") == ["_legacy", "e"]


def test_json_exceeding_inferred_field_limit_requires_declared_schema(
    lake, monkeypatch
):
    monkeypatch.setattr(formats, "MAX_INFERRED_FIELDS", 3)
    lake.land_text("j/1.json", "\n".join(f'{{"{i}": true}}' for i in range(4)))
    assert "declare a schema" in lake.stream(day(1))["j"].error
