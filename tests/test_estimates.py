"""Tests that validate sketches against exact results and models against held-out data."""

from datetime import date, timedelta

import pandas as pd
import pytest

from landfall.audits import queries as audits
from landfall.models import queries as models
from landfall.models.deliveries import flag_anomalous_days, compute_row_metrics
from landfall.models.lateness import LatenessModel
from landfall.models.renames import suggest_renames
from landfall.models.volume import forecast
from tests.support import assert_rows, day, export_dir, make_df, run_sql

FEEDS_SQL = """(
    SELECT 'ledger_postings' AS entity, rec_id, modified_at, landed_at, account_id::VARCHAR AS key
    FROM ledger_postings
    UNION ALL
    SELECT 'journal_lines', rec_id, modifieddatetime, landed_at, debtor_id::VARCHAR
    FROM journal_lines
    UNION ALL
    SELECT 'stock_moves', rec_id, modified_at, landed_at, item_no FROM stock_moves
)"""


@pytest.fixture(params=["large", "odd"])
def data_dir(request, odd_export):
    """Return the edge-case export or, since sketches are exact on small inputs, the largest one."""
    return odd_export if request.param == "odd" else export_dir("sf0.1")


def run_exact_query(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas()


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    periods_sql = (
        "unnest([strftime(landed_at, '%Y-%m-%d'), strftime(landed_at, '%Y-%m'), 'all'])"
    )
    exact = run_exact_query(
        f"""SELECT entity, period, count(*) AS n_rows, count(DISTINCT rec_id) AS n
        FROM (SELECT *, {periods_sql} AS period FROM {FEEDS_SQL}) GROUP BY ALL""",
        data_dir,
    )
    merged = (
        audits.approx_changed_records(spark, data_dir)
        .toPandas()
        .merge(exact, how="outer")
    )
    assert (
        (merged.approx_records - merged.n).abs() <= (0.05 * merged.n).clip(lower=2)
    ).all()


def test_approx_lag_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    exact = run_exact_query(
        f"""SELECT entity, floor((epoch_us(landed_at) - epoch_us(modified_at)) / 1e6) AS lag
        FROM {FEEDS_SQL} WHERE modified_at > '1970-01-01'""",
        data_dir,
    )
    rows = audits.approx_lag_quantiles(spark, data_dir).collect()
    assert len(rows) == 12
    for row in rows:
        lags = exact.lag[exact.entity == row.entity]
        assert row.n_rows == len(lags) and (lags == row.lag_seconds).any()
        assert 100 * (lags < row.lag_seconds).mean() <= row.percentile + 0.2
        assert 100 * (lags <= row.lag_seconds).mean() >= row.percentile - 0.2


def test_approx_hot_keys_include_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    exact = run_exact_query(
        f"""SELECT entity, key AS key_value,
            count(*) / sum(count(*)) OVER (PARTITION BY entity) AS share
        FROM {FEEDS_SQL} GROUP BY entity, key QUALIFY key IS NOT NULL""",
        data_dir,
    )
    merged = (
        audits.approx_hot_keys(spark, data_dir).toPandas().merge(exact, how="outer")
    )
    reported = merged[merged.approx_rows.notna()]
    assert (merged[merged.approx_rows.isna()].share < 0.01).all()
    assert (reported.share >= 0.005).all()
    assert (
        (reported.approx_rows / reported.total_rows - reported.share).abs() <= 0.0025
    ).all()


@pytest.mark.parametrize("export", ["sf0.01", "sf0.1"])
def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(spark, export):
    data_dir = export_dir(export)
    baseline = run_exact_query(
        f"""SELECT entity, isodow(landed_at) - 1 AS weekday, count(*) / 11 AS weekday_mean
        FROM {FEEDS_SQL} WHERE landed_at < '2024-03-18' GROUP BY ALL""",
        data_dir,
    )
    forecasts = models.volume_forecast(spark, data_dir).toPandas()
    forecasts = forecasts.assign(
        weekday=pd.to_datetime(forecasts.day).dt.weekday
    ).merge(baseline)
    assert len(forecasts) == 3 * 14
    for _, group in forecasts.groupby("entity"):
        mae = (group.predicted_rows - group.actual_rows).abs().mean()
        assert mae <= 1.25 * (group.weekday_mean - group.actual_rows).abs().mean()


def test_forecast_follows_trend_and_ignores_outages_and_holdout_period(spark):
    def get_expected_volume(day_offset):
        return (1000 + 5 * day_offset) * (1 if day_offset % 7 < 5 else 3)

    days = [date(2024, 1, 1) + timedelta(days=day_offset) for day_offset in range(84)]
    rows = [
        ("e", d, 0 if n in (40, 41) or n >= 70 else get_expected_volume(n))
        for n, d in enumerate(days)
    ]
    rows += [("silent", d, 0) for d in days]
    volumes_df = make_df(spark, "entity string, day date, actual_rows bigint", rows)
    for row in forecast(volumes_df, days[70]).collect():
        expected = get_expected_volume(days.index(row.day)) if row.entity == "e" else 0
        assert row.predicted_rows == pytest.approx(expected, rel=0.03)


def area_under_curve(scores, labels):
    n_late = labels.sum()
    return (scores.rank()[labels].sum() - n_late * (n_late + 1) / 2) / (
        n_late * (~labels).sum()
    )


def test_lateness_model_outperforms_posting_type_baseline(spark):
    data_dir = export_dir("sf0.1")
    holdout = run_exact_query(
        """SELECT rec_id, rec_version, is_late,
            avg(is_late::INT) FILTER (landed_at < '2024-03-01') OVER (PARTITION BY posting_type)
                AS by_type
        FROM (SELECT *, landed_at > modified_at + INTERVAL 24 HOUR AS is_late FROM ledger_postings
              QUALIFY row_number() OVER (PARTITION BY rec_id, rec_version ORDER BY landed_at) = 1)
        WHERE modified_at > '1970-01-01'
        QUALIFY landed_at >= '2024-03-01'""",
        data_dir,
    )
    merged = (
        models.late_row_model(spark, data_dir).toPandas().merge(holdout, how="outer")
    )
    assert len(merged) == len(holdout) and merged.score.between(0, 1).all()
    assert area_under_curve(merged.score, merged.is_late) > area_under_curve(
        merged.by_type, merged.is_late
    )


def test_lateness_model_scores_null_and_unseen_values(spark):
    schema = "kind string, is_late boolean"
    labelled_df = make_df(spark, schema, [(None, True), ("a", False)] * 50)
    model = LatenessModel.fit(labelled_df, {"k": "kind"})
    unlabelled_df = make_df(spark, "kind string", [(None,), ("a",), ("unseen",)])
    scores = dict(model.score(unlabelled_df).collect())
    assert scores["a"] < scores["unseen"] == 0.5 < scores[None]

    untrained_model = LatenessModel.fit(make_df(spark, schema, []), {"k": "kind"})
    assert set(dict(untrained_model.score(unlabelled_df).collect()).values()) == {0.5}


def test_flags_anomalous_days_but_not_low_volume_weekends(spark):
    rows = []
    for day_number in range(1, 60):
        n_rows = (
            0
            if day_number == 37
            else (40 if day(day_number).weekday() >= 5 else 150 + day_number % 9)
        )
        modified_at = day(day_number - 3 if day_number == 51 else day_number)
        rows += [
            (None if day_number == 44 else "x", modified_at, day(day_number))
        ] * n_rows
    schema = "note string, modified_at timestamp_ntz, landed_at timestamp_ntz"
    scores_df = flag_anomalous_days(
        compute_row_metrics("e", make_df(spark, schema, rows), "modified_at")
    )
    assert_rows(
        scores_df.where("is_unusual").select("day", "reasons"),
        [
            (day(37).date(), "n_rows"),
            (day(44).date(), "null_share:note"),
            (day(51).date(), "late_share"),
        ],
    )


def test_scores_weekly_feeds_and_month_ends_and_leaves_unscored_days_null(spark):
    metrics = []
    for day_number in range(1, 92):
        metric_date = day(day_number).date()
        n_rows = {31: 250, 60: 100_000, 91: 280}.get(day_number, 100)
        metrics.append(("daily", metric_date, "n_rows", float(n_rows), None))
        if day_number % 7 == 1 and day_number != 78:
            n_rows = 100_000 if day_number == 50 else 100
            metrics.append(("weekly", metric_date, "n_rows", float(n_rows), None))
            metrics.append(
                (
                    "weekly",
                    metric_date,
                    "null_share:note",
                    float(day_number == 50),
                    n_rows,
                )
            )
    schema = "entity string, day date, metric string, value double, n bigint"
    scores_df = flag_anomalous_days(make_df(spark, schema, metrics))
    assert_rows(
        scores_df.where("is_unusual").select("entity", "day", "reasons"),
        [
            ("daily", date(2024, 2, 29), "n_rows"),
            ("weekly", day(50).date(), "n_rows,null_share:note"),
            ("weekly", day(78).date(), "n_rows"),
        ],
    )
    unscored_df = scores_df.where("entity = 'daily' AND is_unusual IS NULL").select(
        "day"
    )
    assert_rows(
        unscored_df, [(day(day_number).date(),) for day_number in (1, 2, 3, 6, 7, 13)]
    )


def test_flags_february_outage_with_low_overall_anomaly_rate(spark):
    data_dir = export_dir("sf0.1")
    scores = (
        models.unusual_deliveries(spark, data_dir)
        .fillna({"is_unusual": False})
        .toPandas()
    )
    flagged_entities = set(
        scores[scores.is_unusual & (scores.day == date(2024, 2, 14))].entity
    )
    assert {"ledger_postings", "journal_lines", "stock_moves"} <= flagged_entities
    assert scores.is_unusual.mean() < 0.03


def test_distinguishes_renames_from_added_and_dropped_fields(spark):
    field_values = []
    for day_number in range(1, 41):
        before = {
            "cust_no": f"C-{day_number}",
            "colour": "red",
            "fax": f"{day_number}",
            "once": None,
        }
        after = {
            "CustomerNo": f"C-{day_number}",
            "tint": "red",
            "weight": f"{day_number}",
        }
        record = {"id": str(day_number)} | (before if day_number <= 20 else after)
        field_values += [
            ("e", day(day_number), name, value) for name, value in record.items()
        ]
    schema = "entity string, landed_at timestamp_ntz, field_name string, value string"
    assert_rows(
        suggest_renames(make_df(spark, schema, field_values)).select(
            "old_field", "mapping"
        ),
        [
            ("cust_no", "coalesce(`CustomerNo`, `cust_no`)"),
            ("colour", "coalesce(`tint`, `colour`)"),
        ],
    )


def test_detects_renames_despite_long_gaps_or_overlaps(spark):
    day_ranges_by_entity = {
        "pause": (range(1, 21), range(111, 131)),
        "overlap": (range(1, 61), range(30, 91)),
        "quarterly": ([1], [92]),
    }
    field_values = [
        (entity, day(day_number), name, f"C-{day_number % 7}")
        for entity, day_ranges in day_ranges_by_entity.items()
        for name, day_range in zip(("cust_no", "cust_number"), day_ranges)
        for day_number in day_range
    ]
    schema = "entity string, landed_at timestamp_ntz, field_name string, value string"
    renames_df = suggest_renames(make_df(spark, schema, field_values)).select(
        "entity", "old_field", "new_field"
    )
    assert_rows(
        renames_df,
        [(entity, "cust_no", "cust_number") for entity in day_ranges_by_entity],
    )


def test_detects_rename_in_sample_export(spark):
    data_dir = export_dir("sf0.1")
    renames_df = models.suggest_column_renames(spark, data_dir)
    expected = [("carrier's fees", "route", "route_code")]
    assert_rows(renames_df.select("entity", "old_field", "new_field"), expected)


def test_model_outputs_are_bounded_on_edge_case_export(spark, odd_export):
    assert (
        models.volume_forecast(spark, odd_export)
        .toPandas()
        .predicted_rows.between(0, 400)
        .all()
    )
    assert models.late_row_model(spark, odd_export).toPandas().score.between(0, 1).all()
    scores = models.unusual_deliveries(spark, odd_export).toPandas()
    assert scores.score.dropna().between(0, 99).all()
