"""Data quality checks for the feed and the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from rxledger.operators import feed_quality, ledger_quality
from rxledger.operators.constraints import constraint_report
from rxledger.operators.records import normalize, extract_page_records
from rxledger.plans.curate import quarantine
from rxledger.queries.inputs import (
    read_keyed_archive,
    loadable_pages,
    read_raw_pages,
    read_input,
    create_scratch_store,
)
from rxledger.tables import (
    CHANGES,
    CLEAN,
    KPIS,
    LEDGER_TABLES,
    RAW,
    RESPONSES,
    SNAPSHOTS,
    Table,
)

# Normalized records staged for the clean table, before deduplication by key.
PENDING_BATCH = Table(
    "pending_batch", CLEAN.columns, CLEAN.key, required=("record_hash",)
)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored tables and the raw log's records for duplicate keys and missing values."""
    reports = [
        constraint_report(read_input(spark, data_dir, table), table)
        for table in LEDGER_TABLES
    ]
    pending = normalize(extract_page_records(loadable_pages(spark, data_dir)))
    return reduce(
        DataFrame.union, [*reports, constraint_report(pending, PENDING_BATCH)]
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attempts, failures and delay for each offset of the recorded fetch."""
    return feed_quality.fetch_health(read_input(spark, data_dir, RESPONSES))


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's missing, duplicate and empty pages, and the lag of the feed's own date."""
    return feed_quality.run_completeness(read_raw_pages(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List record fields and their JSON types, with when each was first and last seen."""
    return feed_quality.detect_schema_drift(read_raw_pages(spark, data_dir))


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that cannot be loaded correctly, and list each rejection reason."""
    _, quarantined = quarantine(
        create_scratch_store(spark, data_dir), read_raw_pages(spark, data_dir)
    )
    return quarantined.select("page_id", "pos", explode("reasons").alias("reason"))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting records on one day, where deduplication keeps only the last."""
    return feed_quality.find_key_conflicts(read_keyed_archive(spark, data_dir))


def vanished_active_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shortages that are still counted as active but no longer appear in the feed."""
    clean = read_input(spark, data_dir, CLEAN)
    return ledger_quality.find_active_missing_from_feed(
        clean, loadable_pages(spark, data_dir)
    )


def fingerprint_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per load date, the clean rows whose content no longer matches their fingerprint."""
    return ledger_quality.check_fingerprint_integrity(
        read_input(spark, data_dir, CLEAN)
    )


def genuinely_new_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's reported new shortages with the first-time and relisted counts."""
    changes, kpis = (read_input(spark, data_dir, table) for table in (CHANGES, KPIS))
    return ledger_quality.reconcile_new_counts(changes, kpis)


def reconcile_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot, change and KPI rows that are inconsistent with their source data."""
    tables = (
        read_input(spark, data_dir, table)
        for table in (CLEAN, SNAPSHOTS, CHANGES, KPIS)
    )
    return ledger_quality.find_discrepancies(*tables)


def stage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stages produced output for each calendar day."""
    tables = (
        read_input(spark, data_dir, table) for table in (RAW, SNAPSHOTS, CHANGES, KPIS)
    )
    return ledger_quality.stage_coverage(*tables)


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's daily update count with its recent history and flag spikes."""
    changes, clean = (read_input(spark, data_dir, table) for table in (CHANGES, CLEAN))
    return ledger_quality.detect_update_spikes(changes, clean)
