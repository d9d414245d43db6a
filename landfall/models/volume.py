"""Daily row volume forecasting per entity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    explode,
    greatest,
    last_day,
    lit,
    median,
    regr_avgx,
    regr_r2,
    regr_slope,
    sequence,
    try_divide,
    variance,
    when,
)

from landfall.functions.times import truncate_to_day

# Days below this fraction of their weekday's median count as outages and are excluded from the fit.
_OUTAGE_THRESHOLD = 0.2
# Effects within this many standard errors of zero are treated as noise.
_MIN_STANDARD_ERRORS = 2


def compute_daily_volumes(
    df: DataFrame, entities: DataFrame, start: date, end: date
) -> DataFrame:
    """Count ``actual_rows`` per entity and day in an inclusive date range, filling gaps with 0."""
    date_spine = entities.withColumn("day", explode(sequence(lit(start), lit(end))))
    daily_counts = df.groupBy("entity", truncate_to_day("landed_at").alias("day")).agg(
        count("*").alias("actual_rows")
    )
    return date_spine.join(daily_counts, ["entity", "day"], "left").fillna(
        0, "actual_rows"
    )


def forecast(volumes: DataFrame, forecast_start: date) -> DataFrame:
    """Return the days from ``forecast_start`` with ``predicted_rows``, fitted only on earlier days.

    The prediction is the product of a day-of-week baseline, a linear trend and an uplift on the
    last day of a month. Trend and uplift are shrunk towards zero where the evidence is weak.
    """
    by_entity = Window.partitionBy("entity")
    by_weekday = Window.partitionBy("entity", dayofweek("day"))
    days_ahead = datediff("day", lit(forecast_start))
    is_month_end = col("day") == last_day("day")
    observed = when(days_ahead < 0, col("actual_rows"))

    is_baseline_day = ~is_month_end & (
        observed >= _OUTAGE_THRESHOLD * median(observed).over(by_weekday)
    )
    baselines = (
        volumes.withColumn("ordinary", when(is_baseline_day, observed))
        .withColumn("usual", avg("ordinary").over(by_weekday))
        .withColumn("relative", try_divide("ordinary", "usual"))
    )
    r2 = regr_r2("relative", days_ahead).over(by_entity)
    dof = greatest(count("relative").over(by_entity) - 2, lit(0))
    slope = _shrink_effect(
        regr_slope("relative", days_ahead).over(by_entity), 1 - r2, r2 * dof
    )
    trend = 1 + slope * (days_ahead - regr_avgx("relative", days_ahead).over(by_entity))
    with_trend = baselines.withColumn(
        "expected", col("usual") * coalesce(trend, lit(1))
    )

    excess = when(is_month_end, try_divide(observed, "expected") - 1)
    mean_excess = avg(excess).over(by_entity)
    signal = mean_excess * mean_excess * count(excess).over(by_entity)
    daily_variance = variance("relative").over(by_entity)
    uplift = when(is_month_end, _shrink_effect(mean_excess, daily_variance, signal))
    predicted = greatest(col("expected") * (1 + coalesce(uplift, lit(0))), lit(0.0))
    predictions = with_trend.select(*volumes.columns, predicted.alias("predicted_rows"))
    return predictions.filter(days_ahead >= 0)


def _shrink_effect(effect: Column, noise: Column, signal: Column) -> Column:
    """Shrink an effect towards zero based on its squared t-statistic, ``signal / noise``."""
    shrinkage_factor = 1 - _MIN_STANDARD_ERRORS**2 * try_divide(noise, signal)
    return effect * greatest(shrinkage_factor, lit(0.0))
