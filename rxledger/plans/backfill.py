"""Jobs that rebuild or backfill multiple days in one batch."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    map_from_arrays,
    struct,
    to_date,
    when,
)

from rxledger.functions.dates import (
    array_literal,
    date_array_literal,
    is_in_dates,
    is_in_date_range,
)
from rxledger.operators import kpis, lineage
from rxledger.operators.days import (
    repartition_by_day,
    arrange_ranges,
    count_open_ranges,
    distinct_days,
)
from rxledger.operators.merge import upsert_latest_records
from rxledger.operators.records import (
    get_latest_daily_records,
    repartition_by_size,
    keep_last_per_group,
    deduplicate_daily,
    normalize,
    extract_page_records,
    record_hash,
    with_parsed_dates,
)
from rxledger.operators.snapshots import SNAPSHOT_VALUES, changes_since_yesterday
from rxledger.operators.timeline import (
    build_timeline,
    changes_against_stored,
    find_orphan_snapshot_rows,
    timeline_changes,
    add_untouched_keys,
)
from rxledger.parallel import in_parallel
from rxledger.plans.daily import (
    Baseline,
    baseline_days,
    store_changes,
    store_kpis,
    store_snapshots,
)
from rxledger.scratch import materialize
from rxledger.sources.journal import FetchJournal
from rxledger.sources.parquet import empty_table
from rxledger.sources.store import TableStore, WriteResult
from rxledger.tables import ARRIVAL_ORDER, CHANGES, CLEAN, FIELDS, RAW, SNAPSHOTS

log = logging.getLogger(__name__)


def get_last_fetch_times(pages: DataFrame) -> dict[date, datetime]:
    """Return the last fetch time for each run day in the raw pages."""
    return dict(pages.groupBy("run_date").agg(F.max("fetched_at")).collect())


def with_ingested_at(
    daily_records: DataFrame, runs: Mapping[date, datetime]
) -> DataFrame:
    """Add ``ingested_at``, the time of each record's run from ``get_last_fetch_times``."""
    fetch_times = array_literal(
        (ts.isoformat() for ts in runs.values()), "timestamp_ntz"
    )
    fetch_time_by_day = map_from_arrays(date_array_literal(runs), fetch_times)
    return daily_records.withColumn("ingested_at", fetch_time_by_day[col("run_date")])


def last_loaded_day(clean: DataFrame) -> date:
    """Return the latest run day in the clean table. Earlier runs are no longer pending."""
    return clean.agg(to_date(F.max("ingested_at"))).first()[0] or date.min


def filter_pending_runs(
    runs: Mapping[date, datetime], first_day: date
) -> dict[date, datetime]:
    """Keep runs from ``first_day`` on. Replaying an earlier day would leak later keys into it."""
    if skipped_days := sorted(day.isoformat() for day in runs if day < first_day):
        log.warning(
            "skipped the runs of %s: the tables stand at %s",
            ", ".join(skipped_days),
            first_day,
        )
    return {day: ts for day, ts in runs.items() if day >= first_day}


def backfill(
    store: TableStore,
    run_time: datetime,
    since: date | None = None,
    all_waiting: bool = False,
    baseline: Baseline = "yesterday",
    new_fallback: bool = True,
) -> list[date]:
    """Process the pending runs in the raw log, optionally from ``since`` on, and return their days.

    The result matches running the daily stages for each of those days in order. Days before the
    clean table's last load are skipped, making a backfill safe to rerun, unless ``all_waiting``
    declares that none of the runs has been loaded. Held pages are excluded and add no run day.
    ``baseline`` and ``new_fallback`` have the same meaning as in the daily run.
    """
    requested_days = [day for day in store.days(RAW) if day >= since] if since else None
    pages = FetchJournal(store).loadable_pages(requested_days)
    clean = store.read(CLEAN)
    runs = get_last_fetch_times(pages)
    days = sorted(
        runs if all_waiting else filter_pending_runs(runs, last_loaded_day(clean))
    )
    if days:
        is_pending = is_in_dates(RAW.day, days) & is_in_date_range(
            "fetched_at", days[0], days[-1]
        )
        updates = with_ingested_at(
            with_parsed_dates(
                deduplicate_daily(extract_page_records(pages.filter(is_pending)))
            ),
            runs,
        )
        baselines = baseline_days(store, days, baseline)
        replay_runs(store, clean, updates, baselines, run_time, new_fallback)
    return days


def replay_runs(
    store: TableStore,
    clean: DataFrame,
    updates: DataFrame,
    baselines: Mapping[date, date],
    run_time: datetime,
    new_fallback: bool = True,
) -> None:
    """Replay the run days in ``baselines``, starting from ``clean``, and write all their outputs.

    ``updates`` are hashed here, after the shuffle, because hashes do not compress. The clean table
    is written last, so a failed job restarts from the same state.
    """
    days = sorted(baselines)
    updates = updates.select("run_date", "shortage_key", *FIELDS, "ingested_at")
    partitioned = updates.unionByName(clean, allowMissingColumns=True).repartition(
        "shortage_key"
    )
    is_load = isnotnull("run_date")
    hash_col = when(is_load, record_hash()).otherwise(col("record_hash"))
    versions = partitioned.withColumns({"record_hash": hash_col, "is_load": is_load})
    timeline = materialize(build_timeline(versions, days), "timeline")
    orphans, changes = reconcile_with_stored_snapshots(store, timeline, baselines)

    def write_snapshots() -> None:
        snapshots = arrange_ranges(timeline, days, SNAPSHOTS.day).select(
            *orphans.columns
        )
        store_snapshots(
            store, snapshots.union(repartition_by_day(orphans, SNAPSHOTS.day)), days
        )

    def write_changes_and_kpis() -> None:
        stored_changes = store_changes(
            store, repartition_by_day(changes, CHANGES.day), days, run_time
        ).rows
        kpi_rows = kpis.daily_kpis(
            kpis.timeline_cohorts(timeline, days), stored_changes, days, new_fallback
        )
        store_kpis(store, kpi_rows, days, run_time)

    in_parallel(store.spark, [write_snapshots, write_changes_and_kpis])
    store.upsert(CLEAN, timeline.filter("is_load AND valid_to IS NULL"))


def trace_pending_runs(store: TableStore) -> DataFrame:
    """Return the changes a backfill of the whole raw log would produce, with record lineage.

    No table is written, and each page is parsed once.
    """
    pages = FetchJournal(store).loadable_pages()
    clean = store.read(CLEAN)
    days = distinct_days(pages, RAW.day)
    changes = empty_table(store.spark, CHANGES)
    compare_cols = ("shortage_key", *SNAPSHOT_VALUES)
    source_records = normalize(
        lineage.daily_deliveries(extract_page_records(pages), FIELDS)
    )
    source_records = source_records.select(
        "run_date", *compare_cols, *ARRIVAL_ORDER, "delivered_count"
    )
    source_records = materialize(source_records, "deliveries")
    clean = clean.select(*compare_cols)
    if days:
        loaded_timeline = materialize(
            build_timeline(source_records, days, clean), "timeline"
        )
        timeline = add_untouched_keys(loaded_timeline, clean, days[0])
        _, changes = reconcile_with_stored_snapshots(
            store, timeline, baseline_days(store, days)
        )
    return lineage.trace_changes(changes, source_records)


def trace_logged_changes(store: TableStore, day: date) -> DataFrame:
    """Trace the changes logged on ``day`` to their source records in the raw log up to that day."""
    pages = FetchJournal(store).loadable_pages(
        [run_day for run_day in store.days(RAW) if run_day <= day]
    )
    source_records = lineage.daily_deliveries(extract_page_records(pages))
    return lineage.trace_changes(store.read(CHANGES, [day]), source_records)


def backfill_changes(store: TableStore, run_time: datetime) -> WriteResult:
    """Recompute the changes for every stored snapshot except the oldest, which has no baseline."""
    days = store.days(SNAPSHOTS)[1:]
    changes = changes_since_yesterday(store.read(SNAPSHOTS), days)
    return store_changes(
        store, repartition_by_day(changes, CHANGES.day), days, run_time
    )


def rebuild_history(
    store: TableStore, records: DataFrame, run_time: datetime
) -> DataFrame:
    """Recompute the change log and KPIs from scratch using an archive of records.

    No snapshots are built, so the cost scales with the archive size rather than keys times days.
    Returns a summary for each run day.
    """
    days = distinct_days(records, "fetched_at")
    # Record hashes are only compared here, never stored, so a struct of the fields is sufficient.
    updates = get_latest_daily_records(repartition_by_size(records)).select(
        "run_date",
        "shortage_key",
        struct(*FIELDS).alias("record_hash"),
        col("fetched_at").alias("ingested_at"),
        *kpis.COHORT,
    )
    timeline = materialize(
        build_timeline(updates, days).drop("record_hash"), "timeline"
    )
    changes = timeline_changes(timeline, days)
    kpi_rows = kpis.daily_kpis(kpis.timeline_cohorts(timeline, days), changes, days)
    writes = [
        partial(
            store_changes,
            store,
            repartition_by_day(changes, CHANGES.day),
            days,
            run_time,
        ),
        partial(store_kpis, store, kpi_rows, days, run_time),
    ]
    changes_result, kpis_result = in_parallel(store.spark, writes)
    return kpis.run_summary(
        kpis_result.rows.filter(is_in_dates("kpi_date", days)),
        count_open_ranges(timeline, [], days, "kpi_date"),
        changes_result.rows,
    )


def rebuild_clean(store: TableStore, records: DataFrame) -> WriteResult:
    """Overwrite the clean table with the last record received for each key in ``records``."""
    latest = normalize(keep_last_per_group(repartition_by_size(records), CLEAN.key))
    return store.replace(CLEAN, latest.withColumnRenamed("fetched_at", "ingested_at"))


def merge_raw_log(store: TableStore) -> WriteResult:
    """Upsert all loadable pages into the clean table, never replacing a row with an older one."""
    pages = FetchJournal(store).loadable_pages()
    merged = upsert_latest_records(
        store.read(CLEAN), with_parsed_dates(extract_page_records(pages))
    )
    # Only the upserted records lack a hash, so no other rows are hashed.
    hashed = merged.withColumn("record_hash", coalesce("record_hash", record_hash()))
    return store.replace(CLEAN, hashed)


def reconcile_with_stored_snapshots(
    store: TableStore, timeline: DataFrame, baselines: Mapping[date, date]
) -> tuple[DataFrame, DataFrame]:
    """Return the orphan snapshot rows that the runs do not overwrite, and the runs' changes.

    A key-only join finds the days with orphans. Only those days are joined in full, and only once.
    """
    orphan_query = find_orphan_snapshot_rows(
        timeline, store.read(SNAPSHOTS, baselines.keys())
    )
    orphans = empty_table(store.spark, SNAPSHOTS)
    if days := distinct_days(orphan_query, SNAPSHOTS.day):
        orphans = materialize(
            find_orphan_snapshot_rows(timeline, store.read(SNAPSHOTS, days)), "strays"
        )
    stored_baselines = store.read(SNAPSHOTS, set(baselines.values()) - baselines.keys())
    return orphans, changes_against_stored(
        timeline, baselines, orphans, stored_baselines
    )
