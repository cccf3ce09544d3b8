"""Build the datasets for the dashboard panels.

Stored rows are unordered, so each list includes a ``sort_order`` column. Only aggregated rows are
numbered: days, change types and drop-down options.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit, row_number

from rxledger.functions.status import ACTIVE_STATUS, format_duration
from rxledger.operators.days import latest_day
from rxledger.tables import KPI_COUNTS, KPI_METRICS


def global_row_number(*order_by: Column | str) -> Column:
    """Return a 1-based row number by ``order_by``. Small inputs only: it sorts in a single task."""
    return row_number().over(Window.orderBy(*order_by)).cast("bigint")


def refresh_status(raw: DataFrame) -> DataFrame:
    """Return the feed's last fetch time and the number of stored pages."""
    return raw.agg(
        F.max("fetched_at").alias("last_refreshed"), count("*").alias("raw_pages")
    )


def latest_kpis(kpis: DataFrame) -> DataFrame:
    """Return the latest KPI row, if there is one."""
    return kpis.select("kpi_date", *KPI_METRICS).orderBy(desc("kpi_date")).limit(1)


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """Return the latest KPI row with display labels for the average and median durations."""
    return latest_kpis(kpis).withColumns(
        {
            "avg_label": format_duration(col("avg_active_duration_days")),
            "median_label": format_duration(col("median_active_duration_days")),
        }
    )


def kpi_series(kpis: DataFrame) -> DataFrame:
    """Return the three KPI counts per stored day, numbered oldest first. Gaps are not filled."""
    return kpis.select(
        "kpi_date", *KPI_COUNTS, global_row_number("kpi_date").alias("day_number")
    )


def kpi_trend(kpis: DataFrame) -> DataFrame:
    """Unpivot ``kpi_series`` to long format for charting, with one row per day and metric."""
    melted = kpi_series(kpis).unpivot(
        ["kpi_date", "day_number"], KPI_COUNTS, "variable", "value"
    )
    return melted.select("kpi_date", "variable", "value", "day_number")


def change_dates(changes: DataFrame) -> DataFrame:
    """Return the distinct dates in the change log, numbered newest first."""
    days = changes.select("change_date").distinct()
    return days.withColumn("sort_order", global_row_number(desc("change_date")))


def change_counts(changes: DataFrame, day: date | None = None) -> DataFrame:
    """Count changes by type on ``day``, which defaults to the latest day in the log."""
    target_day = lit(day) if day else latest_day(changes, "change_date")
    return (
        changes.filter(col("change_date") == target_day)
        .groupBy("change_date", "change_type")
        .agg(count("*").alias("change_count"))
        .withColumn("sort_order", global_row_number("change_type"))
    )


def filter_options(clean: DataFrame) -> DataFrame:
    """Return the explorer's status and dosage form options, flagging the default."""
    options = clean.unpivot(
        [], ["status", "dosage_form"], "filter_name", "option_value"
    )
    window = Window.partitionBy("filter_name").orderBy("option_value")
    is_default = (col("filter_name") == "status") & (
        col("option_value") == ACTIVE_STATUS
    )
    return (
        options.dropna()
        .distinct()
        .withColumns(
            {
                "sort_order": row_number().over(window).cast("bigint"),
                "is_default": is_default,
            }
        )
    )


def status_counts(clean: DataFrame) -> DataFrame:
    """Count shortages by status, including null, and number the groups largest first."""
    counts = clean.groupBy("status").agg(count("*").alias("shortage_count"))
    sort_order = global_row_number(desc("shortage_count"), asc_nulls_last("status"))
    return counts.withColumn("sort_order", sort_order)
