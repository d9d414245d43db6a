"""Tests for the configuration table, settings files and the CLI."""

import json
from datetime import datetime, timedelta

import pytest

from landfall import (
    EntitySpec,
    Lookback,
    Target,
    run_configured_batch,
    run_configured_stream,
)
from landfall.cli import main
from landfall.jobs.queries import configured_batch_load
from landfall.jobs.report import LoadFailed
from landfall.plans.config import get_due_settings
from landfall.plans.settings_file import parse_settings
from tests.odd_export import CONFIG_SCHEMA
from tests.support import (
    MICROSECOND,
    assert_rows,
    collect_by_entity,
    column,
    day,
    make_df,
    land,
    land_text,
)


def row(
    name, frequency="daily", last_run=None, active=True, incremental=True, table=None
):
    return name, "books", table or name, frequency, last_run, active, incremental, None


def test_selects_only_due_entities(spark):
    now = datetime(2024, 2, 29, 10)
    an_hour_ago = now - timedelta(hours=1)
    config = [
        row("on_the_boundary", " Hourly ", an_hour_ago),
        row("on_the_boundary", " Hourly ", an_hour_ago),
        row("just_too_early", "hourly", an_hour_ago + MICROSECOND),
        row("short_month", "monthly", datetime(2024, 1, 31, 10)),
        row("never_run", None),
        row("unknown_period", "fortnightly", day(1)),
        row("inactive", active=None),
        row("conflict"),
        row("conflict", incremental=None),
        row(None),
    ]
    assert_rows(
        get_due_settings(make_df(spark, CONFIG_SCHEMA, config), now).select(
            "entity", "due_at"
        ),
        [("on_the_boundary", now), ("short_month", now), ("never_run", None)],
    )


@pytest.mark.parametrize("run", [run_configured_batch, run_configured_stream])
def test_configured_runs_route_entities_and_persist_last_run_time(lake, run):
    config = [
        row("a", "hourly", table="shared"),
        row("b", incremental=False, table="shared"),
        row("no_folder"),
        row("empty"),
    ]
    (lake.raw_path / "empty").mkdir()
    for row_id, entity in enumerate(("a", "b", "unconfigured")):
        lake.land(entity, [(row_id, day(1)), (-1, day(1))])
    specs = [EntitySpec(name, rules={"negative": "id < 0"}) for name in ("a", "b")]

    def run_and_get_statuses(clock):
        report_df = run(
            lake.raw,
            lake.zone,
            make_df(lake.spark, CONFIG_SCHEMA, config),
            clock,
            specs,
        )
        return {
            name: result.status for name, result in collect_by_entity(report_df).items()
        }

    expected_first_run = {
        "a": "loaded",
        "b": "loaded",
        "no_folder": "skipped",
        "empty": "skipped",
    }
    assert run_and_get_statuses(day(2)) == expected_first_run
    assert run_and_get_statuses(day(2.5)) == {
        "a": "no_new_data",
        "no_folder": "skipped",
    }
    assert run_and_get_statuses(day(3))["b"] == "loaded"
    assert column(lake.spark.table("books.shared"), "id") == [0, 1]


def test_configured_load_fails_when_due_entity_is_unreadable(spark, tmp_path):
    land(tmp_path, CONFIG_SCHEMA, [row("stock_moves")], "entity_config.parquet")
    # Simulate a corrupt Parquet file.
    land_text(tmp_path / "stock_moves.parquet", "broken")
    with pytest.raises(LoadFailed, match="stock_moves"):
        configured_batch_load(spark, str(tmp_path))


@pytest.mark.usefixtures("spark")
def test_parses_valid_settings_and_rejects_invalid_settings():
    settings_json = '{"e": {"target": "a.b", "schema": "id int", "lookback": {"days": 2, "keys": ["id"]}}}'
    (spec,) = parse_settings(settings_json)
    assert (spec.target, spec.schema.names) == (Target("a", "b"), ["id"])
    assert spec.lookback == Lookback(timedelta(days=2), ["id"])
    for invalid_settings in (
        '{"e": {"time_feld": "t"}}',
        '{"e": {"target": "no_schema"}}',
    ):
        with pytest.raises(ValueError, match="bad settings for e"):
            parse_settings(invalid_settings)


@pytest.fixture
def call(capsys):
    """Provide a function that runs a CLI command and returns its exit code and output rows."""

    def run_cli(*args):
        exit_code = main([str(arg) for arg in args])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


def test_cli_load_and_recovery_commands(lake, tmp_path, call):
    raw = lake.raw.root
    curated = lake.zone.root
    settings_path = tmp_path / "settings.json"
    lake.land("e", [(1, day(2))], "id bigint, changed timestamp_ntz")
    land_text(settings_path, '{"e": {"time_field": "changed"}}')

    assert call("inventory", raw)[1][0]["n_files"] == 1
    assert call("batch", raw, curated)[0] == 1
    exit_code, (result,) = call("batch", raw, curated, "--settings", str(settings_path))
    assert (exit_code, result["last_watermark"]) == (0, "2024-01-02 00:00:00")
    history = call("roll-back", curated, "e")[1]
    assert [load["operation"] for load in history] == ["incremental", "rollback"]
    assert call("set-watermark", curated, "e", "2023-05-01") == (
        0,
        [{"entity": "e", "last_watermark": "2023-05-01 00:00:00"}],
    )


def test_cli_table_lifecycle_from_sliced_load_to_streaming(lake, tmp_path, call):
    raw, curated = lake.raw.root, lake.zone.root
    strict_path = tmp_path / "strict.json"
    lenient_path = tmp_path / "lenient.json"
    land_text(strict_path, '{"e": {"rules": {"even": "id % 2 = 0"}}}')
    land_text(lenient_path, '{"e": {}}')
    lake.land("e", [(1, day(1)), (2, day(2)), (3, day(40))])

    assert len(call("slices", raw, curated, "e", "--settings", strict_path)[1]) == 2
    with pytest.raises(SystemExit, match="needs --settings"):
        call("release", curated, "e")
    call("release", curated, "e", "--settings", lenient_path)
    call("compact", curated, "e", "modified_at")
    assert len(call("obsolete", curated, "e", "--keep-loads", 1)[1]) == 4
    assert call("recover-watermarks", curated, "e")[1][0]["last_watermark"] == str(
        day(40)
    )
    call("hand-over", raw, curated, "e")
    lake.land("e", [(4, None)])
    assert call("stream", raw, curated, "--clock", "2024-03-01T01:00:00+01:00")[0] == 0
    assert (lake.ids("e"), lake.watermarks()) == (
        [1, 2, 3, 4],
        {"e": datetime(2024, 3, 1)},
    )


def test_cli_lists_and_runs_builtin_queries(spark, odd_export, tmp_path, call):
    assert all(query["purpose"].endswith(".") for query in call("queries")[1])
    _, (result,) = call("query", "version_gaps", odd_export, tmp_path / "gaps")
    assert result["n_rows"] == spark.read.parquet(result["output"]).count() > 0


def test_cli_queries_accept_parameters_and_default_to_current_time(
    spark, odd_export, tmp_path, call
):
    def run_query(name, *options):
        output_path = tmp_path / str(len(list(tmp_path.iterdir())))
        call("query", name, odd_export, output_path, *options)
        return spark.read.parquet(str(output_path))

    def get_last_landed_at(*options):
        return (
            run_query("entity_freshness", *options)
            .agg({"last_landed_at": "max"})
            .first()[0]
        )

    assert (
        get_last_landed_at("--as-of", "2024-02-01")
        < day(32)
        < day(92)
        < get_last_landed_at()
    )
    assert set(column(run_query("audit_sample", "--set", "size=2"), "position")) == {
        1,
        2,
    }
    with pytest.raises(ValueError, match="takes"):
        run_query("audit_sample", "--set", "sise=2")


def test_cli_erases_records_and_queries_target_by_name(lake, tmp_path, call):
    curated = lake.zone.root
    settings_path = tmp_path / "settings.json"
    land_text(settings_path, '{"e": {"target": "shop.orders"}}')
    lake.land("e", [(1, day(1)), (2, day(2))])
    requests_path = land(tmp_path / "requests", "id bigint", [(1,)])
    call("batch", lake.raw.root, curated, "--settings", settings_path)

    assert (
        len(
            call(
                "erase", curated, "e", requests_path, "id", "--settings", settings_path
            )[1]
        )
        == 1
    )
    lake.spark.sql("DROP VIEW shop.orders")
    assert call("sql", curated, "SELECT id FROM shop.orders") == (0, [{"id": 2}])
