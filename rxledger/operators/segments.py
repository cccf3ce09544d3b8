"""KPIs broken down by therapeutic category, dosage form and week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lag,
    lit,
    row_number,
    trunc,
    when,
)

from rxledger.functions.status import CHANGE_TYPES, active_age_days, is_active
from rxledger.operators.days import forward_fill_days
from rxledger.operators.kpis import COHORT, standing_metrics, with_cohort

# Bounded age buckets for the aging report, in days. Both bounds are inclusive.
AGE_BUCKETS = ((0, 30), (31, 90), (91, 365), (366, 1095))


def segment_kpis(clean: DataFrame, as_of: date) -> DataFrame:
    """Compute point-in-time KPIs per category and dosage form, with subtotals and a grand total."""
    segment_cols = ("therapeutic_category", "dosage_form")
    cohorts = (
        with_cohort(clean)
        .groupBy(*segment_cols, *COHORT)
        .agg(count("*").alias("key_count"))
    )
    # A cube over empty input has no grand total row, so always add a zero-count cohort.
    empty_cohort = clean.sparkSession.sql("SELECT 0L AS key_count")
    level = expr(
        "array('category_form', 'category', 'form', 'total')[int(grouping_id())]"
    )
    cube = (
        cohorts.unionByName(empty_cohort, allowMissingColumns=True)
        .cube(*segment_cols)
        .agg(
            level.alias("level"),
            F.sum("key_count").alias("shortage_count"),
            *standing_metrics(as_of),
        )
        .filter("shortage_count > 0 OR level = 'total'")
    )
    return cube.select("level", *(name for name in cube.columns if name != "level"))


def active_with_age(clean: DataFrame, as_of: date) -> DataFrame:
    """Return active shortages posted by ``as_of``, with their age as ``duration_days``."""
    active = clean.filter(is_active() & (col("initial_posting_date") <= lit(as_of)))
    return active.withColumn("duration_days", active_age_days(as_of))


def age_buckets(clean: DataFrame, as_of: date) -> DataFrame:
    """Count active shortages by dosage form and age bucket."""
    age = col("age")
    max_bucket_age = AGE_BUCKETS[-1][1]
    return (
        clean.filter(is_active())
        .withColumn("age", active_age_days(as_of))
        .groupBy("dosage_form")
        .agg(
            *(
                count_if(age.between(lo, hi)).alias(f"days_{lo}_{hi}")
                for lo, hi in AGE_BUCKETS
            ),
            count_if(age > max_bucket_age).alias(f"days_over_{max_bucket_age}"),
            count_if(isnull(age)).alias("no_age"),
            count("*").alias("active_shortages"),
        )
    )


def get_oldest_active(clean: DataFrame, as_of: date, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` oldest active shortages in each category.

    Each input partition is limited to ``top_n`` rows per category before the shuffle.
    """
    window = Window.partitionBy("therapeutic_category").orderBy(
        desc("duration_days"), "shortage_key"
    )
    return (
        active_with_age(clean, as_of)
        .withColumn("sort_order", row_number().over(window))
        .filter(col("sort_order") <= top_n)
        .selectExpr(
            "therapeutic_category",
            "bigint(sort_order) AS sort_order",
            "shortage_key",
            "generic_name",
            "company_name",
            "duration_days",
        )
    )


def category_exposure(latest_records: DataFrame) -> DataFrame:
    """Count each key under all of its ``categories``, not just the primary (first) one."""
    exploded = latest_records.select(
        is_active().alias("active"),
        col("therapeutic_category").alias("main"),
        explode(array_distinct("categories")).alias("therapeutic_category"),
    )
    is_primary = col("main").eqNullSafe(col("therapeutic_category"))
    return (
        exploded.filter("therapeutic_category IS NOT NULL")
        .groupBy("therapeutic_category")
        .agg(
            count("*").alias("shortage_count"),
            count_if("active").alias("active_shortages"),
            count_if(col("active") & is_primary).alias("active_as_primary"),
            count_if(col("active") & ~is_primary).alias("active_as_secondary"),
        )
    )


def weekly_changes(changes: DataFrame, clean: DataFrame) -> DataFrame:
    """Count distinct keys for each change type, per category and week (starting Monday)."""
    change_cols = {
        f"{change_type.lower()}_keys": change_type for change_type in CHANGE_TYPES
    }
    week_start = trunc("change_date", "week").alias("week_start")
    weekly_flags = changes.groupBy("shortage_key", week_start).agg(
        *(
            bool_or(col("change_type") == change_type).alias(name)
            for name, change_type in change_cols.items()
        )
    )
    return (
        weekly_flags.join(
            clean.select("shortage_key", "therapeutic_category"), "shortage_key", "left"
        )
        .groupBy("week_start", "therapeutic_category")
        .agg(
            *(count_if(name).alias(name) for name in change_cols),
            count("*").alias("changed_keys"),
        )
    )


def rolling_trend(kpis: DataFrame) -> DataFrame:
    """Forward-fill gaps in the KPI history and add a 7-day moving average and 7-day change."""
    window = Window.orderBy("kpi_date")
    active_count = col("active_shortages")
    return forward_fill_days(kpis, "kpi_date").select(
        "kpi_date",
        "is_filled",
        when(~col("is_filled"), col("new_shortages")).alias("new_shortages"),
        active_count,
        avg(active_count).over(window.rowsBetween(-6, 0)).alias("active_avg_7d"),
        (active_count - lag(active_count, 7).over(window)).alias("active_change_7d"),
    )
