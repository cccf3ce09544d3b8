"""Data quality checks for the stored tables: skipped stages, stale keys and daily anomalies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    lag,
    lit,
    row_number,
    stddev_samp,
    to_date,
    when,
)

from rxledger.functions.dates import is_in_dates
from rxledger.functions.status import NEW, UPDATED, is_active, is_resolved
from rxledger.operators.days import (
    distinct_days,
    forward_fill_days,
    fill_zeros,
    latest_day,
)
from rxledger.operators.records import extract_page_records, record_hash
from rxledger.operators.snapshots import (
    changes_since_yesterday,
    get_snapshot,
    take_snapshot,
)


def find_active_missing_from_feed(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Find active shortages missing from ``raw``. Keys never expire, so these stay active."""
    feed_keys = extract_page_records(raw).select("shortage_key").distinct()
    last_seen = to_date("ingested_at")
    days_unseen = datediff(latest_day(raw, "run_date"), last_seen).cast("bigint")
    return (
        clean.filter(is_active())
        .join(feed_keys, "shortage_key", "left_anti")
        .select(
            "shortage_key",
            "generic_name",
            "company_name",
            last_seen.alias("last_seen"),
            days_unseen.alias("days_unseen"),
        )
    )


def check_fingerprint_integrity(clean: DataFrame) -> DataFrame:
    """Count, per load date, the clean rows whose stored hash does not match their content.

    A mismatch indicates a manual edit or faulty import, and breaks change detection for the key's
    next record.
    """
    checked = clean.withColumn("broken", col("record_hash") != record_hash())
    return checked.groupBy(to_date("ingested_at").alias("load_date")).agg(
        count("*").alias("row_count"),
        count_if("broken").alias("broken_rows"),
        F.min(when(col("broken"), col("shortage_key"))).alias("first_broken_key"),
    )


def reconcile_new_counts(changes: DataFrame, kpis: DataFrame) -> DataFrame:
    """Compare reported new shortages with first-time keys for each date in the change log.

    After a skipped run, every key is logged as new again. A key counts as first-time only on its
    earliest date in the log.
    """
    daily_changes = changes.groupBy("shortage_key", "change_date").agg(
        bool_or(col("change_type") == NEW).alias("logged_new")
    )
    first_day = F.min("change_date").over(Window.partitionBy("shortage_key"))
    reported = kpis.selectExpr(
        "kpi_date AS change_date", "new_shortages AS reported_new"
    )
    return (
        daily_changes.withColumn("first_day", first_day)
        .groupBy("change_date")
        .agg(
            expr("count_if(logged_new AND change_date = first_day) AS first_time_keys"),
            expr("count_if(logged_new AND change_date > first_day) AS relisted_keys"),
        )
        .join(reported, "change_date", "left")
    )


def stage_coverage(
    raw: DataFrame, snapshots: DataFrame, changes: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Count each stage's rows per calendar day and flag snapshots with no previous-day baseline."""
    stages = {
        "raw_pages": (raw, "run_date"),
        "snapshot_rows": (snapshots, "snapshot_date"),
        "change_rows": (changes, "change_date"),
        "kpi_rows": (kpis, "kpi_date"),
    }
    tagged = (
        df.select(col(date_col).alias("run_date"), lit(stage).alias("stage"))
        for stage, (df, date_col) in stages.items()
    )
    counts = (
        reduce(DataFrame.union, tagged)
        .groupBy("run_date")
        .agg(*(count_if(col("stage") == stage).alias(stage) for stage in stages))
    )
    filled_counts = forward_fill_days(counts, "run_date").selectExpr(
        "run_date", *(f"IF(is_filled, 0, {stage}) AS {stage}" for stage in stages)
    )
    baseline_rows = lag("snapshot_rows", default=0).over(Window.orderBy("run_date"))
    return filled_counts.withColumns(
        {
            "has_kpis": col("kpi_rows") > 0,
            "baseline_missing": (col("snapshot_rows") > 0) & (baseline_rows == 0),
        }
    ).drop("kpi_rows")


def detect_update_spikes(
    changes: DataFrame,
    clean: DataFrame,
    baseline_days: int = 28,
    num_stddevs: float = 3,
    min_updates: int = 5,
) -> DataFrame:
    """Flag daily update spikes per category against the previous ``baseline_days`` logged days."""
    counts = (
        changes.filter(col("change_type") == UPDATED)
        .groupBy("shortage_key", "change_date")
        .count()
        .join(
            clean.select("shortage_key", "therapeutic_category"), "shortage_key", "left"
        )
        .groupBy("therapeutic_category", "change_date")
        .agg(F.sum("count").alias("update_count"))
    )
    days = distinct_days(changes, "change_date")
    filled_counts = fill_zeros(
        counts, "therapeutic_category", "change_date", "update_count", days
    )
    window = Window.partitionBy("therapeutic_category").orderBy("change_date")
    baseline_window = window.rowsBetween(-baseline_days, -1)
    update_count = col("update_count")
    threshold = col("baseline_mean") + num_stddevs * col("baseline_sd")
    return (
        filled_counts.withColumns(
            {
                "day_no": row_number().over(window),
                "baseline_mean": avg(update_count).over(baseline_window),
                "baseline_sd": stddev_samp(update_count).over(baseline_window),
            }
        )
        .filter(col("day_no") > baseline_days)
        .withColumn(
            "is_spike", (update_count >= min_updates) & (update_count > threshold)
        )
        .drop("day_no")
    )


def find_discrepancies(
    clean: DataFrame, snapshots: DataFrame, changes: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Find stored values that are missing, duplicated or inconsistent with their sources.

    Reconciles the latest snapshot with the clean table, each day's logged changes with the
    snapshots, and each snapshot's status counts with that day's KPIs.
    """
    days = distinct_days(snapshots, "snapshot_date")
    latest_date = max(days, default=None)
    count_cols = ["active_shortages", "resolved_shortages"]
    expected_kpis = snapshots.groupBy("snapshot_date").agg(
        count_if(is_active()).alias(count_cols[0]),
        count_if(is_resolved()).alias(count_cols[1]),
    )
    stored_kpis = kpis.filter(is_in_dates("kpi_date", days))
    snapshot_cols = "snapshot_date", "shortage_key", "record_hash"
    change_cols = "change_date", "shortage_key", "change_type"
    checks = {
        "snapshot": (
            get_snapshot(snapshots, latest_date).select(*snapshot_cols),
            get_snapshot(take_snapshot(clean, latest_date), latest_date).select(
                *snapshot_cols
            ),
        ),
        "changes": (
            changes.filter(is_in_dates("change_date", days[1:])).select(*change_cols),
            changes_since_yesterday(snapshots, days[1:]).select(*change_cols),
        ),
        "kpis": (
            stored_kpis.unpivot("kpi_date", count_cols, "item", "value"),
            expected_kpis.unpivot("snapshot_date", count_cols, "item", "value"),
        ),
    }
    comparison_dfs = (
        df.toDF("day", "item", "value").selectExpr(
            f"'{check}' AS check_name",
            "date(day) AS check_date",
            "item",
            f"string(value) AS {side}",
        )
        for check, sides in checks.items()
        for side, df in zip(("stored", "expected"), sides)
    )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            comparison_dfs,
        )
        .groupBy("check_name", "check_date", "item")
        .agg(
            F.min("stored").alias("stored_value"),
            F.min("expected").alias("expected_value"),
            count("stored").alias("stored_rows"),
        )
        .filter("stored_value IS DISTINCT FROM expected_value OR stored_rows > 1")
    )
