"""Streaming jobs, each run by replaying a stored table in batches with a restart between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rxledger.operators.days import distinct_days
from rxledger.operators.records import extract_archive_records, extract_page_records
from rxledger.plans.daily import summarize_runs
from rxledger.plans.fetch import ingest
from rxledger.plans.increments import age_histogram
from rxledger.queries.inputs import (
    read_archive,
    loadable_pages,
    read_input,
    load_recorded_feed,
    create_scratch_store,
)
from rxledger.sources.store import TableStore
from rxledger.streaming import landing, ledger, monitor, notices, release
from rxledger.streaming.batches import run_streams
from rxledger.streaming.replay import StreamReplay
from rxledger.tables import (
    ARCHIVE,
    CHANGES,
    CLEAN,
    KPIS,
    RAW,
    RESPONSES,
    SAVED_FILTERS,
    SNAPSHOTS,
)


def stream_land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of feed responses and return the outcome of each."""
    store = create_scratch_store(spark, data_dir)
    replay = StreamReplay.shuffled(
        read_input(spark, data_dir, RESPONSES), "response_id"
    )
    replay.play(landing.land_responses(replay.stream, store, replay.checkpoint))
    return landing.response_outcomes(store)


def stream_released_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records released for alerting from the raw log and, if complete, the recorded fetch."""
    store = create_scratch_store(spark, data_dir, RAW)
    writers = release.watch_raw_log(store, f"{store.root}/checkpoint")
    run_streams(writers)
    ingest(store, load_recorded_feed(data_dir), max_records=None)
    run_streams(writers)
    return store.read(release.RELEASED).drop("page_id")


def stream_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records from an out-of-order stream of raw pages and return the clean table."""
    store = create_scratch_store(spark, data_dir, CLEAN)
    replay = StreamReplay.shuffled(loadable_pages(spark, data_dir), "id")
    replay.play(
        ledger.maintain_clean(
            extract_page_records(replay.stream), store, replay.checkpoint
        )
    )
    return store.read(CLEAN)


def stream_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all derived tables from a stream of raw pages and return a summary per run date."""
    store = create_scratch_store(spark, data_dir, CLEAN, SNAPSHOTS, CHANGES, KPIS)
    raw_df = loadable_pages(spark, data_dir)
    replay = StreamReplay.with_stragglers(raw_df, "fetched_at", "id")
    replay.play(_build_daily_runs_writer(replay, store))
    return summarize_runs(store, distinct_days(raw_df, "run_date"))


def stream_restart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a stream with run dates partially loaded, resume it and return the logged changes."""
    store = create_scratch_store(spark, data_dir, CLEAN, SNAPSHOTS, CHANGES)
    raw_df = loadable_pages(spark, data_dir)
    replay = StreamReplay.with_stragglers(raw_df, "fetched_at", "id", batches=2)
    replay.play(_build_daily_runs_writer(replay, store), batches=1)
    replay.play(_build_daily_runs_writer(replay, store))
    changes_df = store.read(CHANGES, distinct_days(raw_df, "run_date"))
    return changes_df.select("change_date", "shortage_key", "change_type")


def stream_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an age histogram of active shortages per run date from the stream's incremental counts."""
    store = create_scratch_store(spark, data_dir, CLEAN)
    raw_df = loadable_pages(spark, data_dir)
    replay = StreamReplay.shuffled(raw_df, "id", batches=2)
    replay.play(_build_daily_runs_writer(replay, store))
    index = ledger.open_stream_index(store, replay.checkpoint)
    return age_histogram(index, distinct_days(raw_df, "run_date"))


def stream_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised as shortages open, close and reopen in a record stream."""
    store = create_scratch_store(spark, data_dir)
    replay = StreamReplay.in_order(read_archive(spark, data_dir), "fetched_at")
    records_df = extract_archive_records(replay.stream)
    replay.play(notices.raise_status_alerts(records_df, store, replay.checkpoint))
    return store.read(notices.ALERTS)


def stream_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a record stream to one row per distinct shortage version."""
    store = create_scratch_store(spark, data_dir)
    replay = StreamReplay.shuffled(read_archive(spark, data_dir), "page_id")
    replay.play(
        notices.pass_new_versions(
            extract_archive_records(replay.stream), store, replay.checkpoint
        )
    )
    return store.read(notices.VERSIONS)


def stream_weekly_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and data quality metrics for a record stream over sliding seven-day windows."""
    store = create_scratch_store(spark, data_dir)
    records_df = read_input(spark, data_dir, ARCHIVE).select(
        "fetched_at", "status", "package_ndc"
    )
    replay = StreamReplay.shuffled(records_df, "fetched_at")
    replay.play(monitor.monitor_feed(replay.stream, store, replay.checkpoint))
    return store.read(monitor.WEEKLY_COUNTS)


def stream_watchlist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed changes against saved filters and summarize the matches per filter and day."""
    store = create_scratch_store(spark, data_dir)
    clean_df, filters_df = (
        read_input(spark, data_dir, table) for table in (CLEAN, SAVED_FILTERS)
    )
    replay = StreamReplay.shuffled(read_input(spark, data_dir, CHANGES), "id")
    replay.play(
        notices.notify_watchlists(
            replay.stream, clean_df, filters_df, store, replay.checkpoint
        )
    )
    return notices.notification_digest(store.read(notices.NOTIFICATIONS))


def _build_daily_runs_writer(
    replay: StreamReplay, store: TableStore
) -> DataStreamWriter:
    return ledger.maintain_daily_runs(
        replay.stream, store, replay.checkpoint, all_waiting=True
    )
