"""Daily snapshots: taking them, comparing them and packing them into ranges.

A key has at most one row per day, so the windows over one key are bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    expr,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from rxledger.functions.dates import date_map_literal, is_in_dates
from rxledger.functions.status import change_type
from rxledger.operators.days import include_previous_days

SNAPSHOT_VALUES = ("record_hash", "status", "update_date")
UNCHANGED = "UNCHANGED"


def take_snapshot(clean: DataFrame, day: date) -> DataFrame:
    """Every clean key with its fingerprint, status and update date, under ``day``."""
    return clean.select(
        lit(day).alias("snapshot_date"), "shortage_key", *SNAPSHOT_VALUES
    )


def get_snapshot(snapshots: DataFrame, day: date | None) -> DataFrame:
    """The rows of one day; none for ``None``."""
    return snapshots.filter(col("snapshot_date") == lit(day))


def diff_snapshots(
    snapshots: DataFrame, earlier: date | None, later: date | None
) -> DataFrame:
    """Every key of the later day, with its old and new values and its ``net_change``."""
    old = get_snapshot(snapshots, earlier).selectExpr(
        "shortage_key", *(f"{name} AS old_{name}" for name in SNAPSHOT_VALUES)
    )
    change = change_type(col("old_record_hash"), col("old_status"))
    return (
        get_snapshot(snapshots, later)
        .join(old, "shortage_key", "left")
        .select(
            "shortage_key",
            "old_status",
            col("status").alias("new_status"),
            "old_update_date",
            col("update_date").alias("new_update_date"),
            coalesce(change, lit(UNCHANGED)).alias("net_change"),
        )
    )


def changes_between(
    snapshots: DataFrame, baseline: date | None, day: date
) -> DataFrame:
    """The change-log rows of ``day``. If ``baseline`` has no snapshot, every key is new."""
    changed = diff_snapshots(snapshots, baseline, day).filter(
        col("net_change") != UNCHANGED
    )
    return changed.select(
        lit(day).alias("change_date"),
        "shortage_key",
        col("net_change").alias("change_type"),
    )


def changes_since_yesterday(snapshots: DataFrame, days: Sequence[date]) -> DataFrame:
    """The change-log rows of many days, each against the calendar day before, in one shuffle."""
    relevant = snapshots.filter(
        is_in_dates("snapshot_date", include_previous_days(days))
    )
    changes = _detect_changes(
        relevant.withColumn("baseline_date", date_sub("snapshot_date", 1))
    )
    return changes.filter(is_in_dates("change_date", days))


def changes_since_baselines(
    snapshots: DataFrame, baselines: Mapping[date, date]
) -> DataFrame:
    """The change-log rows of many days, each against its baseline. No day may lie between them."""
    relevant = snapshots.filter(
        is_in_dates("snapshot_date", {*baselines, *baselines.values()})
    )
    dated = relevant.withColumn(
        "baseline_date", date_map_literal(baselines)[col("snapshot_date")]
    )
    return _detect_changes(dated).filter(is_in_dates("change_date", baselines))


def changes_since_previous(snapshots: DataFrame) -> DataFrame:
    """The changes of each snapshot against the one taken before it, however long ago that was."""
    dated = snapshots.join(broadcast(snapshot_calendar(snapshots)), "snapshot_date")
    return _detect_changes(dated).filter("baseline_date IS NOT NULL")


def snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """One row per ``snapshot_date``: its ``snapshot_no`` and the ``baseline_date`` before it.

    Its size depends on the days kept and not on the keys, so it is always safe to broadcast.
    """
    in_time = Window.orderBy("snapshot_date")
    return (
        snapshots.select("snapshot_date")
        .distinct()
        .withColumns(
            {
                "snapshot_no": row_number().over(in_time),
                "baseline_date": lag("snapshot_date").over(in_time),
            }
        )
    )


def compact(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Merge each key's equal rows on neighbouring dates of the calendar into ranges."""
    in_time = _key_history_window()
    values = struct(*SNAPSHOT_VALUES)
    continues = (lag("snapshot_date").over(in_time) == col("baseline_date")) & (
        lag(values).over(in_time) == values
    )
    return (
        snapshots.join(broadcast(calendar), "snapshot_date")
        .withColumn("starts", when(continues, 0).otherwise(1))
        .withColumn("range_no", F.sum("starts").over(in_time))
        .groupBy("shortage_key", "range_no", *SNAPSHOT_VALUES)
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").alias("snapshot_count"),
        )
        .select(
            "shortage_key",
            "first_date",
            "last_date",
            "snapshot_count",
            *SNAPSHOT_VALUES,
        )
    )


def expand_ranges(ranges: DataFrame, calendar: DataFrame) -> DataFrame:
    """The inverse of ``compact``."""
    firsts = calendar.selectExpr(
        "snapshot_date AS first_date", "snapshot_no AS first_no"
    )
    numbers = expr("explode(sequence(first_no, first_no + int(snapshot_count) - 1))")
    return (
        ranges.join(broadcast(firsts), "first_date")
        .withColumn("snapshot_no", numbers)
        .join(broadcast(calendar), "snapshot_no")
        .select("snapshot_date", "shortage_key", *SNAPSHOT_VALUES)
    )


def _key_history_window() -> WindowSpec:
    return Window.partitionBy("shortage_key").orderBy("snapshot_date")


def _detect_changes(snapshots: DataFrame) -> DataFrame:
    """Compare each row with the key's previous one, if that lies on the row's ``baseline_date``."""
    in_time = _key_history_window()
    on_baseline = lag("snapshot_date").over(in_time) == col("baseline_date")
    compared = snapshots.withColumns(
        {
            "old_hash": when(on_baseline, lag("record_hash").over(in_time)),
            "old_status": when(on_baseline, lag("status").over(in_time)),
        }
    )
    return compared.select(
        col("snapshot_date").alias("change_date"),
        "shortage_key",
        change_type(col("old_hash"), col("old_status")).alias("change_type"),
        "baseline_date",
        "old_status",
        col("status").alias("new_status"),
    ).filter("change_type IS NOT NULL")
