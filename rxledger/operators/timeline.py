"""Process multiple daily runs in one batch.

A *timeline* is an SCD Type 2 history of the clean table over a series of runs. Each row version has
the run days ``valid_from`` (inclusive) and ``valid_to`` (exclusive, null for the current version).
Snapshots, changes and KPIs for all those days are derived from it without replaying each day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from rxledger.functions.dates import date_array_literal, date_map_literal, is_in_dates
from rxledger.functions.status import NEW, change_type
from rxledger.operators.days import ONE_DAY, distinct_days, expand_ranges


def build_timeline(
    updates: DataFrame, days: Sequence[date], clean: DataFrame | None = None
) -> DataFrame:
    """Build the timeline of keys loaded on ``days``, with ``clean`` as the optional initial state.

    ``updates`` holds the clean rows that the runs upsert, one per key and ``run_date``. Each output
    row has a ``change_type`` describing how it differs from the previous version.
    """
    versions = updates
    if clean is not None:
        existing = clean.join(updates, "shortage_key", "left_semi")
        versions = updates.select("run_date", *clean.columns)
        versions = versions.unionByName(existing, allowMissingColumns=True)
    key_window = Window.partitionBy("shortage_key").orderBy(asc_nulls_first("run_date"))
    previous_hash, previous_status = (
        lag(c).over(key_window) for c in ("record_hash", "status")
    )
    return versions.select(
        *(name for name in versions.columns if name != "run_date"),
        coalesce("run_date", lit(min(days, default=None))).alias("valid_from"),
        lead("run_date").over(key_window).alias("valid_to"),
        change_type(previous_hash, previous_status).alias("change_type"),
    )


def add_untouched_keys(
    timeline: DataFrame, clean: DataFrame, first_day: date
) -> DataFrame:
    """Add the clean rows whose keys no run loads, valid from ``first_day`` with no end date."""
    untouched = clean.join(timeline, "shortage_key", "left_anti")
    carried_forward = untouched.withColumn("valid_from", lit(first_day))
    return timeline.unionByName(carried_forward, allowMissingColumns=True)


def find_orphan_snapshot_rows(timeline: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return snapshot rows no run overwrites, as their keys are not in the clean table that day."""
    first_seen = timeline.groupBy(col("shortage_key").alias("known_key")).agg(
        F.min("valid_from").alias("known_from")
    )
    is_overwritten = expr("known_key = shortage_key AND known_from <= snapshot_date")
    return snapshots.join(first_seen, is_overwritten, "left_anti")


def changes_against_stored(
    timeline: DataFrame,
    baselines: Mapping[date, date],
    orphans: DataFrame,
    stored_baselines: DataFrame,
) -> DataFrame:
    """Return the change log for each run day, relative to its day in ``baselines``.

    The timeline already records changes between consecutive runs. Only rows whose baseline it lacks
    are compared with stored snapshots: ``orphans`` for run days, ``stored_baselines`` for the rest.
    """
    days = sorted(baselines)
    days_after_gap = [day for day in days if baselines[day] not in baselines]
    incremental = timeline.filter(~is_in_dates("valid_from", days_after_gap))
    incremental = incremental.withColumn("snapshot_date", col("valid_from"))
    is_new = col("change_type") == NEW
    to_compare = orphans
    daily_rows = expand_ranges(timeline, days, "snapshot_date")
    for df in (
        daily_rows.filter(is_in_dates("snapshot_date", days_after_gap)),
        incremental.filter(is_new),
    ):
        to_compare = to_compare.union(df.select(*orphans.columns))
    run_by_baseline = date_map_literal(
        {baseline: day for day, baseline in baselines.items()}
    )
    baseline_rows = stored_baselines.union(orphans).select(
        run_by_baseline[col("snapshot_date")].alias("snapshot_date"),
        "shortage_key",
        col("record_hash").alias("old_hash"),
        col("status").alias("old_status"),
    )
    # All keys are new on a day with no baseline rows, so null their hashes to avoid shuffling them.
    has_baseline = is_in_dates(
        "snapshot_date", distinct_days(baseline_rows, "snapshot_date")
    )
    to_compare = to_compare.withColumn(
        "record_hash", when(has_baseline, col("record_hash"))
    )
    classified = to_compare.join(
        baseline_rows, ["snapshot_date", "shortage_key"], "left"
    ).withColumn("change_type", change_type(col("old_hash"), col("old_status")))
    change_cols = "snapshot_date AS change_date", "shortage_key", "change_type"
    return (
        classified.selectExpr(*change_cols)
        .union(incremental.filter(~is_new).selectExpr(*change_cols))
        .dropna()
    )


def timeline_changes(timeline: DataFrame, days: Sequence[date]) -> DataFrame:
    """Derive the change log from a timeline with no initial state, without building snapshots.

    If there was no run on the previous day, a run has no baseline and logs every known key as new.
    """
    days_after_gap = _days_without_baseline(days)
    incremental = timeline.filter("change_type IS NOT NULL").filter(
        ~is_in_dates("valid_from", days_after_gap)
    )
    days_in_range = F.filter(
        date_array_literal(days_after_gap),
        lambda day: (day >= col("valid_from"))
        & (isnull("valid_to") | (day < col("valid_to"))),
    )
    new_key_changes = timeline.select(
        explode(days_in_range).alias("change_date"),
        "shortage_key",
        lit(NEW).alias("change_type"),
    )
    return new_key_changes.union(
        incremental.select("valid_from", "shortage_key", "change_type")
    )


def _days_without_baseline(days: Sequence[date]) -> list[date]:
    """Return the run days with no run on the previous day."""
    return sorted(set(days) - {day + ONE_DAY for day in days})
