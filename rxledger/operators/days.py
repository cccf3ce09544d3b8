"""Helpers for daily series, date ranges and partitioning by day.

However large a table grows, its distinct days are bounded by the calendar: a few thousand in ten
years. Lists of days are therefore safe to collect, broadcast or process in an unpartitioned window.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_sub,
    explode,
    greatest,
    ifnull,
    lead,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_date,
    zeroifnull,
)

from rxledger.functions.dates import array_literal, date_array_literal

ONE_DAY = timedelta(days=1)

# Days per block. After exploding, a write task sorts up to this many times its input rows.
_BLOCK_DAYS = 4

# Limits for skipping the shuffle: a task writes one file per day and sorts its entire partition.
_MAX_DAYS_IN_PLACE = 31
_MAX_BYTES_IN_PLACE = 512 << 20


def distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct non-null dates of a date or timestamp column, oldest first."""
    days = df.select(to_date(column).alias("day")).dropna().distinct()
    return sorted(row.day for row in days.collect())


def calendar_days(df: DataFrame, column: str) -> list[date]:
    """Return every day from the earliest to the latest value of a date or timestamp column."""
    [(first, last)] = df.agg(to_date(F.min(column)), to_date(F.max(column))).collect()
    return (
        [first + n * ONE_DAY for n in range((last - first).days + 1)] if first else []
    )


def include_previous_days(days: Sequence[date]) -> list[date]:
    """Return ``days`` plus the day before each, sorted and deduplicated."""
    return sorted({*days, *(day - ONE_DAY for day in days)})


def latest_day(df: DataFrame, column: str) -> Column:
    """Return the maximum date of a column as a scalar subquery."""
    return df.agg(to_date(F.max(column))).scalar()


def create_days_df(spark: SparkSession, days: Sequence[date], name: str) -> DataFrame:
    """Create a DataFrame with one row per day in column ``name``."""
    return spark.range(0, 1, numPartitions=1).select(
        explode(date_array_literal(days)).alias(name)
    )


def forward_fill_days(daily: DataFrame, column: str) -> DataFrame:
    """Forward-fill missing dates in a DataFrame that has one row per day.

    Each missing day copies the previous row and has ``is_filled`` set.
    """
    day = col(column)
    fill_until = coalesce(date_sub(lead(day).over(Window.orderBy(day)), 1), day)
    return (
        daily.withColumn("covered", sequence(day, fill_until))
        .withColumn("covered", explode("covered"))
        .withColumns({column: col("covered"), "is_filled": col("covered") != day})
        .drop("covered")
    )


def fill_zeros(
    counts: DataFrame, group_col: str, day: str, count_col: str, days: Sequence[date]
) -> DataFrame:
    """Zero-fill each group's counts over ``days``. Expects at most one row per group and day."""
    counts_by_day = map_from_entries(collect_list(struct(day, count_col)))
    return (
        counts.groupBy(group_col)
        .agg(counts_by_day.alias("by_day"))
        .withColumn(day, explode(date_array_literal(days)))
        .selectExpr(
            day, group_col, f"coalesce(try_element_at(by_day, {day}), 0) AS {count_col}"
        )
    )


def expand_ranges(ranges: DataFrame, days: Sequence[date], name: str) -> DataFrame:
    """Explode each range into one row per covered day of the sorted ``days``, as column ``name``.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, or null for an open range. Both bounds
    must be in ``days``.
    """
    day_array = date_array_literal(days)
    start = array_position(day_array, col("valid_from"))
    stop = coalesce(array_position(day_array, col("valid_to")), lit(len(days) + 1))
    covered_days = F.slice(day_array, start.cast("int"), (stop - start).cast("int"))
    return ranges.withColumn(name, explode(covered_days))


def count_open_ranges(
    ranges: DataFrame, keys: Sequence[str], days: Sequence[date], name: str
) -> DataFrame:
    """Count the ranges that cover each day, grouped by ``keys``, as ``key_count``.

    Equivalent to ``expand_ranges`` followed by a count, but avoids a row per range and day. Each
    range contributes +1 at its start and -1 at its end, and only the per-group running totals are
    expanded to daily rows.
    """
    deltas = ranges.selectExpr(
        *keys, "stack(2, valid_from, 1, valid_to, -1) AS (day, step)"
    )
    net = (
        deltas.filter("day IS NOT NULL")
        .groupBy(*keys, "day")
        .agg(F.sum("step").alias("step"))
    )
    if keys:
        # Repartition explicitly: AQE would size these partitions before the explode to daily rows.
        net = net.repartition(_get_shuffle_partitions(net), *keys)
    window = Window.partitionBy(*keys).orderBy("day")
    totals = net.select(
        *keys,
        col("day").alias("valid_from"),
        lead("day").over(window).alias("valid_to"),
        F.sum("step").over(window).alias("key_count"),
    )
    return expand_ranges(totals.filter("key_count > 0"), days, name).select(
        name, *keys, "key_count"
    )


def repartition_by_day(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by day so that a write produces few files per day but still splits large days."""
    return df.hint("rebalance", column)


def repartition_by_day_if_needed(df: DataFrame, column: str) -> DataFrame:
    """Apply ``repartition_by_day`` to stored rows unless every partition is small and has few days.

    The check costs an extra scan, whereas the shuffle would write every row again.
    """
    sizes = (
        zeroifnull(octet_length(name)) if dtype == "string" else lit(0)
        for name, dtype in df.dtypes
    )
    stats = df.groupBy(spark_partition_id()).agg(
        count_distinct(column).alias("days"),
        F.sum(sum(8 + size for size in sizes)).alias("size"),
    )
    oversized = stats.filter(
        f"days > {_MAX_DAYS_IN_PLACE} OR size > {_MAX_BYTES_IN_PLACE}"
    )
    return df if oversized.isEmpty() else repartition_by_day(df, column)


def arrange_ranges(
    ranges: DataFrame,
    days: Sequence[date],
    name: str,
    only: Sequence[date] | None = None,
) -> DataFrame:
    """Like ``expand_ranges``, but partitioned for writing and optionally limited to ``only`` days.

    Each range is shuffled once per block of adjacent days, then exploded to daily rows.
    """
    targets = sorted(days if only is None else only)
    indices = array_literal((str(bisect_left(targets, day)) for day in days), "int")
    index = map_from_arrays(date_array_literal(days), indices)
    start = index[col("valid_from")]
    stop = ifnull(index[col("valid_to")], lit(len(targets)))
    block_starts = sequence(start - start % _BLOCK_DAYS, stop - 1, lit(_BLOCK_DAYS))
    blocks = ranges.filter(start < stop).withColumn("block", explode(block_starts))
    first = greatest(start, "block")
    end = least(stop, col("block") + _BLOCK_DAYS)
    covered_days = F.slice(date_array_literal(targets), first + 1, end - first)
    return (
        blocks.hint("rebalance", "block")
        .withColumn(name, explode(covered_days))
        .drop("block")
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
