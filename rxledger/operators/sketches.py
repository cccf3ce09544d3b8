"""Approximate aggregations over the whole archive using fixed-size, mergeable sketches."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    to_date,
    trunc,
    unix_date,
)

from rxledger.functions.dates import parse_feed_date
from rxledger.functions.status import active_age_days, is_active
from rxledger.functions.text import canonical_name

# 2^14 registers: a standard error of 0.8% in 16 KB.
_HLL_BITS = 14
# Parallelism for merging the per-partition frequent-items sketches.
_MERGE_BUCKETS = 256


def age_percentiles(records: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p90 and p99 age of active notices at fetch time, per month and category."""
    percentiles = (50, 90, 99)
    fetch_date = to_date("fetched_at")
    ages = (
        records.filter(is_active())
        .withColumn("initial_posting_date", parse_feed_date("initial_posting_date"))
        .select(
            trunc(fetch_date, "month").alias("month_start"),
            "therapeutic_category",
            active_age_days(fetch_date).alias("age"),
        )
    )
    quantiles = percentile_approx(
        "age", [p / 100 for p in percentiles], ceil(1 / rank_error)
    )
    return (
        ages.groupBy("month_start", "therapeutic_category")
        .agg(count("age").alias("age_count"), quantiles.alias("quantiles"))
        .filter("age_count > 0")
        .withColumns(
            {f"p{p}_days": get("quantiles", i) for i, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def daily_key_sketches(records: DataFrame) -> DataFrame:
    """Return the record count and a HyperLogLog sketch of the keys for each ``run_date``."""
    return records.groupBy(to_date("fetched_at").alias("run_date")).agg(
        count("*").alias("record_count"),
        hll_sketch_agg("shortage_key", _HLL_BITS).alias("key_sketch"),
    )


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct keys from ``daily_key_sketches``."""
    date_window = Window.orderBy(unix_date("run_date"))
    windows = {
        "keys_30d": date_window.rangeBetween(-29, 0),
        "keys_to_date": date_window,
    }
    return sketches.select(
        "run_date",
        "record_count",
        hll_sketch_estimate("key_sketch").alias("keys_day"),
        *(
            hll_sketch_estimate(hll_union_agg("key_sketch").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )


def estimate_frequent_drugs(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all drugs with at least ``min_share`` of the named records, and none below half that.

    A frequent-items sketch with n counters has an error of at most 3.5 / n of the total. It is
    sized to keep the error below ``0.25 * min_share``, and the cutoff is ``0.75 * min_share``.
    """
    num_counters = ceil(16 / min_share)
    top_k = ceil(2 / min_share)
    partial_sketches = (
        records.select(
            canonical_name("generic_name").alias("drug"),
            (spark_partition_id() % _MERGE_BUCKETS).alias("lane"),
        )
        .dropna()
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(drug, {num_counters}) AS sketch"),
            count("*").alias("records"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant yields no rows for empty input.
    combine_expr = f"approx_top_k_combine(sketch, {num_counters})"
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_estimate({combine_expr}, {top_k}) AS top"),
        F.sum("records").alias("total_count"),
    )
    return merged.selectExpr(
        "inline(top) AS (drug, estimated_count)", "total_count"
    ).filter(col("estimated_count") >= 0.75 * min_share * col("total_count"))
