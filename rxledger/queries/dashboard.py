"""Queries for the dashboard panels, the explorer and ad-hoc SQL."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxledger.functions.status import RESOLVED
from rxledger.operators import dashboard, explorer
from rxledger.plans.publish import compute_control_totals, publish_dashboard
from rxledger.queries.inputs import (
    REPORT_DAY,
    read_input,
    create_scratch_store,
    store_to_read,
)
from rxledger.sources.sql import run_sql
from rxledger.tables import CHANGES, CLEAN, KPIS, RAW, SAVED_FILTERS

# Pre-aggregate the change log to one row per key so that hot keys cannot skew the join.
CHANGES_BY_COMPANY = """
    WITH per_key AS (
        SELECT shortage_key, count(*) AS changes, max(change_date) AS last_change
        FROM shortage_changes
        WHERE change_type = :kind AND change_date <= :until
        GROUP BY shortage_key
    )
    SELECT company_name, sum(changes) AS change_count, count(*) AS key_count,
           max(last_change) AS last_change_date
    FROM per_key JOIN shortages_clean USING (shortage_key)
    GROUP BY company_name
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every panel as a table and return the row counts and control totals."""
    store = store_to_read(spark, data_dir, RAW, CLEAN, CHANGES, KPIS)
    return compute_control_totals(
        publish_dashboard(store, target=create_scratch_store(spark, data_dir))
    )


def query_tables(
    spark: SparkSession, data_dir: str, kind: str = RESOLVED, until: date = REPORT_DAY
) -> DataFrame:
    """Count each company's changes of type ``kind`` through ``until``, using parameterized SQL."""
    store = store_to_read(spark, data_dir, CHANGES, CLEAN)
    return run_sql(store, CHANGES_BY_COMPANY, {"kind": kind, "until": until})


def refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's last fetch time and the number of stored raw pages."""
    return dashboard.refresh_status(read_input(spark, data_dir, RAW))


def latest_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest KPIs, with durations formatted in days and years."""
    return dashboard.kpi_cards(read_input(spark, data_dir, KPIS))


def kpi_trend_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily new, active and resolved counts in long format."""
    return dashboard.kpi_trend(read_input(spark, data_dir, KPIS))


def change_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates that have logged changes, newest first."""
    return dashboard.change_dates(read_input(spark, data_dir, CHANGES))


def change_counts(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Count changes by type for ``day``, which defaults to the latest day."""
    return dashboard.change_counts(read_input(spark, data_dir, CHANGES), day)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statuses and dosage forms available as explorer filters."""
    return dashboard.filter_options(read_input(spark, data_dir, CLEAN))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all shortages by status, largest group first."""
    return dashboard.status_counts(read_input(spark, data_dir, CLEAN))


def explorer_filter(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] | None = ("Current", "Resolved"),
    dosage_forms: Sequence[str] = ("Injection", "Tablet", "Capsule"),
    search: str | None = " O_E ",
) -> DataFrame:
    """Return all shortages that match the selected statuses, dosage forms and name search."""
    return explorer.search(
        read_input(spark, data_dir, CLEAN), statuses, dosage_forms, search
    )


def explorer_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested shortages that match the explorer's default filters."""
    return explorer.get_most_recent_rows(
        explorer.search(read_input(spark, data_dir, CLEAN))
    )


def explorer_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and top match for each saved filter."""
    clean, saved_filters = (
        read_input(spark, data_dir, table) for table in (CLEAN, SAVED_FILTERS)
    )
    return explorer.saved_filter_counts(clean, saved_filters)
