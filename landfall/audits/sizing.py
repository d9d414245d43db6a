"""Estimates for sizing a load. Each takes one scan and shuffles only fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    substring_index,
)

from landfall.functions.times import EPOCH, at, truncate_to_day, seconds_between

# 2^14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# This many counters keep the error in a key's count below 0.1% of the total row count.
_MAX_TRACKED_KEYS = 4_096


def estimate_records_per_period(df: DataFrame) -> DataFrame:
    """Estimate each ``entity``'s distinct records per day, per month and overall (``all``).

    Only the daily HLL sketches are built from the rows; longer periods merge those sketches.
    """
    day = col("day").cast("string")
    periods = array(day, substring_index(day, "-", 2), lit("all"))
    return (
        df.groupBy("entity", truncate_to_day("landed_at").alias("day"))
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("rec_id", _HLL_REGISTER_BITS).alias("ids"),
        )
        .withColumn("period", explode(periods))
        .groupBy("entity", "period")
        .agg(
            F.sum("n").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_records"),
        )
    )


def estimate_lag_quantiles(df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of the lag in seconds from modification to landing, per ``entity``."""
    lag_seconds = seconds_between(col("modified_at"), col("landed_at"))
    lag_quantiles = percentile_approx(
        lag_seconds, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    lag_by_percentile = map_from_arrays(lit(list(percentiles)), "lags")
    return (
        df.filter(col("modified_at") > at(EPOCH))
        .groupBy("entity")
        .agg(count("*").alias("n_rows"), lag_quantiles.alias("lags"))
        .select(
            "entity",
            "n_rows",
            explode(lag_by_percentile).alias("percentile", "lag_seconds"),
        )
        .select("entity", "percentile", "n_rows", "lag_seconds")
    )


def find_hot_keys(df: DataFrame, key: str, min_fraction: float = 0.01) -> DataFrame:
    """Find the non-null values of ``key`` that appear in at least ``min_fraction`` of the rows.

    The threshold is lowered by 25% so that sketch error cannot exclude a borderline value.
    """
    threshold = 0.75 * min_fraction
    candidates = call_function(
        "approx_top_k",
        col(key),
        lit(int(2 / min_fraction)),
        lit(max(_MAX_TRACKED_KEYS, int(40 / min_fraction))),
    )
    return (
        df.agg(count("*").alias("total_rows"), candidates.alias("candidates"))
        .select(inline("candidates").alias("key_value", "approx_rows"), "total_rows")
        .filter(
            col("key_value").isNotNull()
            & (col("approx_rows") >= threshold * col("total_rows"))
        )
        .withColumn("key_value", col("key_value").cast("string"))
    )
