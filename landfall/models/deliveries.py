"""Anomaly detection on each entity's daily deliveries, against a rolling baseline.

Daily metrics are in long format: ``entity``, ``day``, ``metric``, ``value`` and, for share metrics,
the sample size ``n``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    asin,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    every,
    explode,
    greatest,
    inline,
    least,
    lit,
    nullif,
    percentile,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
)

from landfall.functions.frames import quoted
from landfall.functions.times import truncate_to_day
from landfall.operators.validation import is_future_dated
from landfall.operators.versions import LANDED_AT, is_late
from landfall.sources.storage_log import get_data_file_writes

# Maximum number of comparable days in a baseline. A metric is scored once it has the minimum number
# of samples, with a wider tolerance until it reaches FULL_BASELINE_SAMPLES.
BASELINE_DAYS = 20
MIN_BASELINE_SAMPLES = 3
FULL_BASELINE_SAMPLES = 6
# In robust standard deviations. Set high because each day is tested on many metrics.
ANOMALY_SCORE_THRESHOLD = 4.5

_BASELINE_WEEKS = 8
_BASELINE_MONTHS = 12
# The allowed month-end uplift is the past year's largest times a margin, subject to a minimum.
# Historical ratios above the maximum are treated as faults and capped.
_MONTH_END_MARGIN = 1.5
_MIN_MONTH_END_RISE = 3
_MAX_MONTH_END_RATIO = 20
_CLOCK_SKEW_TOLERANCE = timedelta(hours=1)
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_row_metrics(entity: str, df: DataFrame, time_field: str) -> DataFrame:
    """Compute an entity's daily row count, late and future shares, and per-column null shares."""
    conditions = {
        "late_share": is_late(time_field),
        "future_share": is_future_dated(time_field, LANDED_AT, _CLOCK_SKEW_TOLERANCE),
        **{f"null_share:{name}": col(quoted(name)).isNull() for name in df.columns},
    }
    n = count("*")
    shares = (
        _metric_struct(name, count_if(cond) / n, n) for name, cond in conditions.items()
    )
    return (
        df.groupBy(truncate_to_day(LANDED_AT).alias("day"))
        .agg(array(_metric_struct("n_rows", n), *shares).alias("metrics"))
        .select(lit(entity).alias("entity"), "day", inline("metrics"))
    )


def compute_file_metrics(storage_log: DataFrame) -> DataFrame:
    """Compute the daily data file count and empty-file share for each entity in the log."""
    n = count("*")
    empty_share = _metric_struct(
        "empty_file_share", count_if(col("size_bytes") == 0) / n, n
    )
    return (
        get_data_file_writes(storage_log)
        .groupBy("entity", truncate_to_day(LANDED_AT).alias("day"))
        .agg(array(_metric_struct("n_files", n), empty_share).alias("metrics"))
        .select("entity", "day", inline("metrics"))
    )


def flag_anomalous_days(
    metrics: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Return one row per entity and day with its most anomalous metric and an ``is_unusual`` flag.

    Each delivery is compared with the median and quartiles of the entity's most recent deliveries,
    regardless of the gaps between them, so past outages do not distort the baseline and it adapts
    quickly to level shifts. Counts have separate baselines for working days and weekends. On the
    last day of a month they are allowed an uplift learned from earlier month ends. A day with no
    delivery is compared with recent days of the same type and of the same day of the week.
    ``reasons`` lists all metrics that reach the threshold. If there are none, but some metric has
    too little history to be scored, ``is_unusual`` is null.
    """
    value = col("value")
    is_count = col("n").isNull()
    is_missing = is_count & (value == 0)
    is_weekend = is_count & (weekday("day") >= 5)
    is_month_end = is_count & (col("day") == F.last_day("day"))
    # Variance-stabilizing transforms give a known sampling error, used as a floor on the spread.
    scaled = when(is_count, sqrt(value)).otherwise(asin(sqrt(value)))
    sampling_error = 0.5 / sqrt(coalesce("n", lit(1)))

    def trailing_window(n_days: int, *partition_cols: Column) -> Window:
        window = Window.partitionBy("entity", "metric", *partition_cols).orderBy("day")
        return window.rowsBetween(-n_days, -1)

    def compute_baseline(window: Window) -> Column:
        return struct(
            percentile(scaled, [0.25, 0.5, 0.75]).over(window).alias("quartiles"),
            percentile(value, 0.5).over(window).alias("expected"),
            count("*").over(window).alias("n_days"),
        )

    def score_against(baseline_col: str, uplift: Column) -> Column:
        baseline = col(baseline_col)
        q1, median, q3 = (baseline["quartiles"][index] for index in range(3))
        small_sample_factor = (
            greatest(FULL_BASELINE_SAMPLES / baseline["n_days"], lit(1)) ** 2
        )
        spread = greatest((q3 - q1) / _NORMAL_IQR, sampling_error) * small_sample_factor
        score = (
            greatest(median - scaled, scaled / sqrt(uplift) - median, lit(0)) / spread
        )
        return when(
            baseline["n_days"] >= MIN_BASELINE_SAMPLES,
            array(score, baseline["expected"]),
        )

    ratio = least(try_divide(value, "deliveries.expected"), lit(_MAX_MONTH_END_RATIO))
    ratio = when(col("deliveries.n_days") >= MIN_BASELINE_SAMPLES, ratio)
    peak_ratio = F.max(ratio).over(
        trailing_window(_BASELINE_MONTHS, is_month_end & ~is_missing)
    )
    allowed_uplift = greatest(peak_ratio * _MONTH_END_MARGIN, lit(_MIN_MONTH_END_RISE))
    no_uplift = lit(1)
    scored = (
        _fill_missing_days(metrics)
        .withColumns(
            {
                "deliveries": compute_baseline(
                    trailing_window(BASELINE_DAYS, is_weekend, is_missing)
                ),
                "days": compute_baseline(trailing_window(BASELINE_DAYS, is_weekend)),
                "weekdays": compute_baseline(
                    trailing_window(_BASELINE_WEEKS, weekday("day"))
                ),
            }
        )
        .withColumn("uplift", when(is_month_end, allowed_uplift).otherwise(no_uplift))
        .withColumn(
            "verdict",
            when(
                is_missing,
                greatest(
                    score_against("days", no_uplift),
                    score_against("weekdays", no_uplift),
                ),
            ).otherwise(score_against("deliveries", col("uplift"))),
        )
        .withColumns({"score": col("verdict")[0], "expected": col("verdict")[1]})
    )

    metric_result = struct("score", "metric", value.alias("observed"), "expected")
    reasons = array_sort(collect_list(when(col("score") >= threshold, col("metric"))))
    is_unusual = when(size("reasons") > 0, True).when(col("is_judged"), False)
    return (
        scored.groupBy("entity", "day")
        .agg(
            F.max(when(col("score").isNotNull(), metric_result)).alias("worst"),
            reasons.alias("reasons"),
            every(col("score").isNotNull()).alias("is_judged"),
        )
        .select(
            "entity",
            "day",
            is_unusual.alias("is_unusual"),
            "worst.*",
            nullif(array_join("reasons", ","), lit("")).alias("reasons"),
        )
    )


def _metric_struct(name: str, value: Column, n: Column | None = None) -> Column:
    n = lit(None).cast("bigint") if n is None else n
    return struct(
        lit(name).alias("metric"), value.cast("double").alias("value"), n.alias("n")
    )


def _fill_missing_days(metrics: DataFrame) -> DataFrame:
    """Add a count of 0 for each day without a delivery, up to the last day of any entity."""
    last_day = metrics.select(F.max("day")).scalar()
    expected_days = (
        metrics.filter(col("n").isNull())
        .groupBy("entity", "metric")
        .agg(F.min("day").alias("first_day"))
        .withColumn("days", sequence("first_day", last_day))
        .select("entity", "metric", explode("days").alias("day"))
    )
    return metrics.join(expected_days, ["entity", "metric", "day"], "full").fillna(
        0.0, "value"
    )
