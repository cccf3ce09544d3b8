"""The daily run, its individual stages and the table maintenance jobs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rxledger.functions.dates import utc_now
from rxledger.plans import backfill, daily
from rxledger.plans.fetch import ingest
from rxledger.plans.migrate import bucket_by_key, migrate
from rxledger.plans.retention import vacuum_tables
from rxledger.queries.inputs import (
    REPORT_DAY,
    REPORT_TIME,
    copied_store,
    read_keyed_archive,
    read_input,
    load_recorded_feed,
    create_scratch_store,
    store_to_read,
)
from rxledger.tables import (
    CHANGES,
    CLEAN,
    KPI_METRICS,
    KPIS,
    LEDGER_TABLES,
    LEGACY_KPIS,
    RAW,
    SNAPSHOTS,
)

NEXT_RUN_TIME = datetime(2025, 4, 1, 7)
CHANGE_COLUMNS = ("change_date", "shortage_key", "change_type")


def ingest_feed_pages(
    spark: SparkSession, data_dir: str, max_records: int | None = None
) -> DataFrame:
    """Ingest the recorded fetch into the raw log and return the appended pages."""
    store = create_scratch_store(spark, data_dir, RAW)
    return ingest(store, load_recorded_feed(data_dir), max_records).pages.select(
        "response_id",
        "page_offset",
        "fetched_at",
        "meta_last_updated",
        "element_count",
        "id",
    )


def transform_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pages of the latest run and return the clean table."""
    store = create_scratch_store(spark, data_dir, RAW, CLEAN)
    daily.load_latest(store, "run")
    return store.read(CLEAN)


def transform_latest_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the most recently fetched page and return the clean table."""
    store = create_scratch_store(spark, data_dir, RAW, CLEAN)
    daily.load_latest(store, "page")
    return store.read(CLEAN)


def daily_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Write the snapshot for ``as_of`` and return the snapshot table."""
    store = create_scratch_store(spark, data_dir, CLEAN, SNAPSHOTS)
    daily.take_snapshot(store, as_of)
    return store.read(SNAPSHOTS)


def detect_daily_changes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Detect and overwrite the changes for ``as_of``, then return the change log."""
    store = create_scratch_store(spark, data_dir, SNAPSHOTS, CHANGES)
    daily.detect_changes(store, as_of, utc_now())
    return store.read(CHANGES).select(*CHANGE_COLUMNS)


def bucketed_daily_changes(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the snapshots by key, then compute the changes for ``as_of`` without a shuffle."""
    store = create_scratch_store(spark, data_dir, SNAPSHOTS)
    bucket_by_key(store, buckets or spark.sparkContext.defaultParallelism)
    return daily.compare_snapshots(store, as_of - timedelta(days=1), as_of)


def upsert_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    run_time: datetime = REPORT_TIME,
) -> DataFrame:
    """Recompute and upsert the KPI row for ``as_of``, then return the KPI table."""
    store = create_scratch_store(spark, data_dir, CLEAN, CHANGES, KPIS)
    daily.update_kpis(store, as_of, run_time)
    return store.read(KPIS)


def daily_run(
    spark: SparkSession, data_dir: str, run_time: datetime = NEXT_RUN_TIME
) -> DataFrame:
    """Run all five stages on the recorded fetch and return a one-row summary."""
    store = create_scratch_store(spark, data_dir, *LEDGER_TABLES)
    as_of = run_time.date()
    stage_counts = daily.run_daily(
        store, load_recorded_feed(data_dir), as_of, run_time, max_records=None
    )
    return daily.summarize_runs(store, [as_of]).select(
        "kpi_date",
        *KPI_METRICS,
        lit(stage_counts["ingest"]).cast("bigint").alias("pages_landed"),
        lit(stage_counts["transform"]).cast("bigint").alias("records_loaded"),
        "snapshot_rows",
        "new_changes",
        "resolved_changes",
        "updated_changes",
    )


def daily_run_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = NEXT_RUN_TIME
) -> DataFrame:
    """Stop a run after the snapshot stage, rerun it two hours later and return each key's state."""
    store = create_scratch_store(spark, data_dir, CLEAN, SNAPSHOTS, CHANGES, KPIS)
    feed = load_recorded_feed(data_dir)
    as_of = run_time.date()
    daily.run_daily(
        store, feed, as_of, run_time, max_records=None, stop_after="snapshot"
    )
    daily.run_daily(store, feed, as_of, run_time + timedelta(hours=2), max_records=None)
    snapshot_df, changes_df = (
        store.read(table, [as_of]) for table in (SNAPSHOTS, CHANGES)
    )
    hashes_df = snapshot_df.selectExpr("shortage_key", "record_hash AS snapshot_hash")
    return (
        store.read(CLEAN)
        .select("shortage_key", "status", "record_hash", "ingested_at")
        .join(hashes_df, "shortage_key", "left")
        .join(changes_df.select("shortage_key", "change_type"), "shortage_key", "left")
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all pending runs in the raw log and return a summary per run date."""
    store = create_scratch_store(spark, data_dir, *LEDGER_TABLES)
    return daily.summarize_runs(
        store, backfill.backfill(store, utc_now(), all_waiting=True)
    )


def backfill_across_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill without marking keys as new after a skipped or held day, and return the changes."""
    store = create_scratch_store(spark, data_dir, *LEDGER_TABLES)
    run_dates = backfill.backfill(
        store, utc_now(), all_waiting=True, baseline="previous"
    )
    return store.read(CHANGES, run_dates).select(*CHANGE_COLUMNS)


def trace_changes_to_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each change in the pending runs to its raw record and the key's previous record."""
    return backfill.trace_pending_runs(
        store_to_read(spark, data_dir, RAW, CLEAN, SNAPSHOTS)
    )


def expire_replaced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the tables, vacuum the superseded data and report what is retained."""
    store = copied_store(spark, data_dir, *LEDGER_TABLES)
    backfill.backfill(store, utc_now(), all_waiting=True)
    return vacuum_tables(store)


def backfill_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store the changes for all retained snapshots."""
    store = create_scratch_store(spark, data_dir, SNAPSHOTS, CHANGES)
    return backfill.backfill_changes(store, utc_now()).rows.select(*CHANGE_COLUMNS)


def rebuild_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the change log and KPIs from the archive and return a summary per run date."""
    store = create_scratch_store(spark, data_dir)
    return backfill.rebuild_history(
        store, read_keyed_archive(spark, data_dir), utc_now()
    )


def last_record_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table from the archive, keeping the last record received for each key."""
    store = create_scratch_store(spark, data_dir)
    return backfill.rebuild_clean(store, read_keyed_archive(spark, data_dir)).rows


def upsert_newest_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw log by update date instead of arrival order and return the clean table."""
    return backfill.merge_raw_log(
        create_scratch_store(spark, data_dir, RAW, CLEAN)
    ).rows


def migrate_kpi_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy KPI history, which predates the median column, and return the KPI table."""
    store = create_scratch_store(spark, data_dir, KPIS)
    migrate(store, read_input(spark, data_dir, LEGACY_KPIS))
    return store.read(KPIS)
