"""Shortage history queries over the snapshot and archive tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators import episodes, history, snapshots
from rxledger.operators.days import calendar_days, latest_day
from rxledger.operators.records import get_latest_daily_records, repartition_by_size
from rxledger.plans import curate
from rxledger.queries.inputs import read_keyed_archive, read_input, create_scratch_store
from rxledger.tables import ARCHIVE, SNAPSHOTS


def changes_since_previous_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each snapshot against the previous available one, so date gaps do not mark keys as new."""
    return snapshots.changes_since_previous(read_input(spark, data_dir, SNAPSHOTS))


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    earlier: date | None = None,
    later: date | None = None,
) -> DataFrame:
    """Return the net change per key between two snapshots (by default, the earliest and latest)."""
    snapshots_df = read_input(spark, data_dir, SNAPSHOTS)
    if not (earlier and later):
        [(min_date, max_date)] = snapshots_df.agg(
            F.min("snapshot_date"), F.max("snapshot_date")
        ).collect()
        earlier = earlier or min_date
        later = later or max_date
    return snapshots.diff_snapshots(snapshots_df, earlier, later)


def compact_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the snapshot table into validity ranges and return the stored result."""
    ranges_df, _ = curate.compact_snapshots(
        create_scratch_store(spark, data_dir, SNAPSHOTS)
    )
    return ranges_df


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return every version of each shortage with its validity date range."""
    versions_df = history.build_version_history(
        _read_repartitioned_daily_records(spark, data_dir)
    )
    return create_scratch_store(spark, data_dir).save("version_history", versions_df)


def month_end_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known state of each shortage as of each month end."""
    return history.month_end_states(
        read_keyed_archive(spark, data_dir), _last_archive_day(spark, data_dir)
    )


def field_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields changed by each update, with their old and new values."""
    return history.field_changes(_read_repartitioned_daily_records(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions by month."""
    return history.status_transitions(_read_daily_records(spark, data_dir))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a stale, late-arriving record overwrote newer data."""
    return history.find_stale_overwrites(_read_daily_records(spark, data_dir))


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, by month, the lag in days between an update and its arrival in the feed."""
    return history.reporting_lag(_read_daily_records(spark, data_dir))


def daily_active_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active shortages per therapeutic category for each day the archive spans."""
    calendar_df = calendar_days(read_input(spark, data_dir, ARCHIVE), "fetched_at")
    return history.active_by_category(_read_daily_records(spark, data_dir), calendar_df)


def shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode of active shortage with its duration and outcome."""
    return _build_episodes(spark, data_dir).drop("recurs")


def time_to_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duration and recurrence of resolved shortages by category."""
    return episodes.resolution_times(_build_episodes(spark, data_dir))


def resolution_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per category, the probability that a shortage is still unresolved after N days."""
    return episodes.survival_curves(_build_episodes(spark, data_dir))


def _read_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_daily_records(read_keyed_archive(spark, data_dir))


def _read_repartitioned_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_daily_records(
        repartition_by_size(read_keyed_archive(spark, data_dir))
    )


def _last_archive_day(spark: SparkSession, data_dir: str) -> Column:
    return latest_day(read_input(spark, data_dir, ARCHIVE), "fetched_at")


def _build_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.build_episodes(
        _read_daily_records(spark, data_dir), _last_archive_day(spark, data_dir)
    )
