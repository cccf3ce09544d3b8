"""Derive active shortage episodes, their alerts and their duration statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    isnull,
    lag,
    lead,
    percentile,
    product,
    when,
)

from rxledger.functions.status import is_active, is_resolved
from rxledger.operators.history import key_history_window


def find_active_transitions(daily: DataFrame) -> DataFrame:
    """Return the daily records where a key became active or inactive. Keys start inactive."""
    flagged = daily.withColumn("active", is_active())
    was_active = lag("active", default=False).over(key_history_window())
    return flagged.withColumn("was_active", was_active).filter("active != was_active")


def build_episodes(daily: DataFrame, last_day: Column) -> DataFrame:
    """Build one row per continuous active period. Open episodes are measured up to ``last_day``.

    ``recurs`` indicates whether the key has a later episode.
    """
    window = key_history_window()
    transitions = find_active_transitions(daily).select(
        "shortage_key",
        count_if("active").over(window).alias("episode_no"),
        col("run_date").alias("start_date"),
        lead("run_date").over(window).alias("end_date"),
        lead("status").over(window).alias("end_status"),
        lead("active", 2, default=False).over(window).alias("recurs"),
        "therapeutic_category",
        "active",
    )
    duration = datediff(coalesce("end_date", last_day), "start_date").cast("bigint")
    return transitions.filter("active").select(
        "shortage_key",
        "episode_no",
        "start_date",
        "end_date",
        "end_status",
        duration.alias("duration_days"),
        "therapeutic_category",
        "recurs",
    )


def new_alerts(daily: DataFrame, raised: DataFrame) -> DataFrame:
    """Return the ``OPENED``, ``CLOSED`` and ``REOPENED`` alerts after those already ``raised``.

    The latest alert is the only state needed per key. Daily records up to that alert are ignored,
    so reprocessing the same days is idempotent.
    """
    existing = raised.selectExpr(
        "shortage_key", "alert_date AS run_date", "status", "alert_date"
    )
    combined = daily.select("shortage_key", "run_date", "status").unionByName(
        existing, allowMissingColumns=True
    )
    last_alert = F.max("alert_date").over(Window.partitionBy("shortage_key"))
    since_last_alert = combined.withColumn("last_alert", last_alert).filter(
        "last_alert IS NULL OR alert_date = last_alert OR run_date > last_alert"
    )
    transitions = find_active_transitions(since_last_alert).withColumn(
        "previous_alert",
        coalesce(lag("run_date").over(key_history_window()), "last_alert"),
    )
    alert_type = (
        when(~col("active"), "CLOSED")
        .when(isnull("previous_alert"), "OPENED")
        .otherwise("REOPENED")
    )
    return transitions.filter("alert_date IS NULL").select(
        "shortage_key",
        col("run_date").alias("alert_date"),
        alert_type.alias("alert"),
        "status",
        datediff("run_date", "previous_alert")
        .cast("bigint")
        .alias("days_since_previous"),
    )


def resolution_times(episodes: DataFrame) -> DataFrame:
    """Compute duration statistics and reopen counts for resolved episodes, per category.

    The exact percentiles keep one counter per distinct duration, not one value per episode.
    """
    return (
        episodes.filter(is_resolved("end_status"))
        .groupBy("therapeutic_category")
        .agg(
            count("*").alias("episode_count"),
            avg("duration_days").alias("avg_days"),
            percentile("duration_days", 0.5).alias("median_days"),
            percentile("duration_days", 0.9).alias("p90_days"),
            count_if("recurs").alias("reopened_count"),
        )
    )


def survival_curves(episodes: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of episode durations for each category.

    Episodes that are still open, or ended without being resolved, are right-censored.
    """
    duration_counts = episodes.groupBy("therapeutic_category", "duration_days").agg(
        count("*").alias("ended"),
        count_if(is_resolved("end_status")).alias("resolved_count"),
    )
    category_window = Window.partitionBy("therapeutic_category")
    at_risk = F.sum("ended").over(category_window.orderBy(desc("duration_days")))
    survival = product(expr("1 - resolved_count / at_risk")).over(
        category_window.orderBy("duration_days")
    )
    return (
        duration_counts.withColumn("at_risk", at_risk)
        .filter("resolved_count > 0")
        .select(
            "therapeutic_category",
            "duration_days",
            "at_risk",
            "resolved_count",
            survival.alias("survival"),
        )
    )
