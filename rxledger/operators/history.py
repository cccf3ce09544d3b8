"""Version history and change tracking for shortages.

Most operators here take daily records (``records.get_latest_daily_records``): one row per key and
day. Even a key with millions of records is thus reduced to one row per day before any window runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    lead,
    percentile,
    row_number,
    struct,
    to_date,
    trunc,
)

from rxledger.functions.status import is_active
from rxledger.operators.days import count_open_ranges
from rxledger.operators.records import (
    repartition_by_size,
    keep_last_per_group,
    normalize,
    record_hash,
)
from rxledger.tables import FIELDS


def key_history_window(order_col: str = "run_date") -> WindowSpec:
    """Return a window partitioned by shortage key and ordered oldest first."""
    return Window.partitionBy("shortage_key").orderBy(order_col)


def build_version_history(daily: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, where ``valid_to`` is the next version's first day.

    Content is compared field by field, so only the first record of each version is hashed.
    """
    window = key_history_window()
    content = struct(*FIELDS)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = daily.withColumns(
        {
            "repeats": lag(content).over(window).eqNullSafe(content),
            "days_before": row_number().over(window) - 1,
            "day_before": lag("run_date").over(window),
            "all_days": count("*").over(full_window),
            "final_day": F.max("run_date").over(full_window),
        }
    ).filter("NOT repeats")
    cumulative_days = coalesce(lead("days_before").over(window), "all_days")
    return version_starts.select(
        "shortage_key",
        row_number().over(window).cast("bigint").alias("version_no"),
        col("run_date").alias("valid_from"),
        lead("run_date").over(window).alias("valid_to"),
        coalesce(lead("day_before").over(window), "final_day").alias("last_seen"),
        (cumulative_days - col("days_before")).alias("days_seen"),
        record_hash().alias("record_hash"),
        "status",
    )


def month_end_states(records: DataFrame, end_date: Column) -> DataFrame:
    """Return each key's last known state at every month end, through the month of ``end_date``."""
    monthly = keep_last_per_group(
        repartition_by_size(records).withColumn(
            "month", trunc(to_date("fetched_at"), "month")
        ),
        ["shortage_key", "month"],
    )
    valid_through = coalesce(
        add_months(lead("month").over(key_history_window("month")), -1), end_date
    )
    return (
        normalize(monthly)
        .withColumn("held_until", valid_through)
        .withColumn(
            "month", expr("explode(sequence(month, held_until, INTERVAL 1 MONTH))")
        )
        .selectExpr(
            "last_day(month) AS month_end",
            "shortage_key",
            "status",
            "update_date",
            "record_hash",
            "to_date(fetched_at) AS last_seen",
        )
    )


def field_changes(daily: DataFrame) -> DataFrame:
    """Return the old and new value of each field changed since the key's previous daily record."""
    content = struct(*FIELDS)
    changed = daily.withColumn("old", lag(content).over(key_history_window())).filter(
        col("old") != content
    )
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string({name})" for name in FIELDS
    )
    return changed.selectExpr(
        "shortage_key",
        "run_date AS seen_date",
        f"stack({len(FIELDS)}, {stack_args}) AS (field, old_value, new_value)",
    ).filter("old_value IS DISTINCT FROM new_value")


def status_transitions(daily: DataFrame) -> DataFrame:
    """Count the occurrences and distinct keys of each status transition per month."""
    window = key_history_window()
    transitions = daily.select(
        "shortage_key",
        trunc("run_date", "month").alias("month_start"),
        lag("status").over(window).alias("from_status"),
        col("status").alias("to_status"),
        lag("run_date").over(window).alias("previous_day"),
    ).filter("previous_day IS NOT NULL AND from_status IS DISTINCT FROM to_status")
    return transitions.groupBy("month_start", "from_status", "to_status").agg(
        count("*").alias("transition_count"),
        count_distinct("shortage_key").alias("key_count"),
    )


def find_stale_overwrites(daily: DataFrame) -> DataFrame:
    """Find daily records whose ``update_date`` is older than one previously seen for the key."""
    max_update_date = F.max("update_date").over(key_history_window())
    return (
        daily.withColumn("newest_known", max_update_date)
        .filter("update_date < newest_known")
        .selectExpr(
            "shortage_key",
            "run_date",
            "status",
            "update_date",
            "newest_known",
            "bigint(datediff(newest_known, update_date)) AS days_behind",
        )
    )


def reporting_lag(daily: DataFrame) -> DataFrame:
    """Summarize, per month, the days between an update's date and its first appearance in the feed.

    An update is a daily record whose ``update_date`` is later than any previously seen for the key.
    """
    previous_max = F.max("update_date").over(
        key_history_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    lag_days = datediff("run_date", "update_date").cast("bigint")
    return (
        daily.withColumn("known", previous_max)
        .filter("update_date > known AND update_date <= run_date")
        .groupBy(trunc("run_date", "month").alias("month_start"))
        .agg(
            count("*").alias("update_count"),
            percentile(lag_days, 0.5).alias("median_lag_days"),
            percentile(lag_days, 0.9).alias("p90_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def active_by_category(daily: DataFrame, days: Sequence[date]) -> DataFrame:
    """Count active keys per therapeutic category and day. ``days`` must include every run date."""
    active_intervals = daily.withColumns(
        {
            "valid_from": col("run_date"),
            "valid_to": lead("run_date").over(key_history_window()),
        }
    ).filter(is_active())
    counts = count_open_ranges(
        active_intervals, ["therapeutic_category"], days, "state_date"
    )
    return counts.withColumnRenamed("key_count", "active_shortages")
