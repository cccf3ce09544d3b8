"""Daily pipeline: ingest the feed, load it, take a snapshot, detect changes and store the KPIs.

Each stage persists its output before the next one starts and is safe to rerun. To recover from a
partial run, run the pipeline again.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date, datetime
from functools import partial, reduce
from itertools import pairwise
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from rxledger.functions.dates import is_in_dates, utc_literal
from rxledger.operators import kpis, snapshots
from rxledger.operators.days import ONE_DAY
from rxledger.operators.merge import upsert
from rxledger.operators.records import extract_page_records, get_latest_records
from rxledger.plans import fetch
from rxledger.scratch import materialize
from rxledger.sources.feed import DEFAULT_MAX_RECORDS, Feed
from rxledger.sources.journal import FetchJournal
from rxledger.sources.layout import repartition_by_bucket
from rxledger.sources.store import TableStore, WriteResult
from rxledger.tables import CHANGES, CLEAN, KPIS, LEDGER_TABLES, RAW, SNAPSHOTS

log = logging.getLogger(__name__)

Scope = Literal["run", "page"]
Baseline = Literal["yesterday", "previous"]
SCOPES = get_args(Scope)
BASELINES = get_args(Baseline)
STAGES = ("ingest", "transform", "snapshot", "changes", "kpis")

# Above either limit, merging the clean table's patches on read costs more than rewriting it once.
_MAX_PATCHED_KEYS = 100_000
_MAX_PATCHED_SHARE = 1 / 8


def select_pages_in_scope(pages: DataFrame, scope: Scope) -> DataFrame:
    """Return all pages of a run, or only the last fetched one if ``scope`` is ``page``."""
    if scope == "page":
        last_id = pages.agg(max_by("id", struct("fetched_at", "id"))).scalar()
        return pages.filter(col("id") == last_id)
    return pages


def load_pages(
    store: TableStore, pages: DataFrame, run_time: datetime, scope: Scope = "run"
) -> int:
    """Upsert in-scope records into the clean table and return their count before deduplication.

    The last record for a key replaces the entire row, regardless of its update date. Keys are never
    deleted. A single page, or a run with few keys, is written as a patch and does not supersede the
    existing copy of the table. Any other run rewrites the table, which compacts the patches. A
    bucketed table is rewritten on every run to preserve bucketing: the batch is repartitioned by
    bucket, so existing rows are not shuffled.
    """
    latest_records = materialize(
        get_latest_records(extract_page_records(select_pages_in_scope(pages, scope))),
        "batch",
    )
    [(record_count, key_count)] = latest_records.selectExpr(
        "coalesce(sum(deliveries), 0)", "count(*)"
    ).collect()
    batch = latest_records.withColumn("ingested_at", utc_literal(run_time))
    if record_count and (scope == "page" or _is_within_patch_limit(store, key_count)):
        store.upsert(CLEAN, batch)
    elif record_count:
        clean = store.read(CLEAN)
        if num_buckets := store.buckets(CLEAN):
            # A broadcast join would scan by file, adding a file to each bucket on every load.
            clean = clean.hint("merge")
            batch = repartition_by_bucket(batch, num_buckets)
        store.replace(CLEAN, upsert(clean, batch, CLEAN.key))
    log.info("loaded %d records", record_count)
    return record_count


def _is_within_patch_limit(store: TableStore, key_count: int) -> bool:
    patched_count = store.patched_rows(CLEAN) + key_count
    if store.buckets(CLEAN) or patched_count > _MAX_PATCHED_KEYS:
        return False
    return patched_count <= _MAX_PATCHED_SHARE * store.read(CLEAN).count()


def load_latest(store: TableStore, scope: Scope = "run") -> int:
    """Load the latest run or page that is not on hold, using its fetch time as the run time."""
    for day in reversed(store.days(RAW)):
        pages = FetchJournal(store).loadable_pages([day])
        [(fetched_at,)] = pages.agg(F.max("fetched_at")).collect()
        if fetched_at:
            return load_pages(store, pages, fetched_at, scope)
    return 0


def take_snapshot(store: TableStore, as_of: date) -> int:
    """Upsert every key in the clean table into the ``as_of`` snapshot and return its row count."""
    snapshot = snapshots.take_snapshot(store.read(CLEAN), as_of)
    rows = upsert(store.read(SNAPSHOTS, [as_of]), snapshot, SNAPSHOTS.key)
    return store_snapshots(store, rows, [as_of]).row_count


def compare_snapshots(store: TableStore, baseline_day: date, day: date) -> DataFrame:
    """Return the changes for ``day``. Days are read separately so bucketed ones avoid a shuffle."""
    both_snapshots = store.read(SNAPSHOTS, [baseline_day]).union(
        store.read(SNAPSHOTS, [day])
    )
    return snapshots.changes_between(both_snapshots, baseline_day, day)


def baseline_days(
    store: TableStore, days: Collection[date], baseline: Baseline = "yesterday"
) -> dict[date, date]:
    """Map each run date to the date of its baseline snapshot.

    After a skipped or held day, the ``yesterday`` baseline classifies every key as new, whereas
    ``previous`` uses the latest earlier snapshot, whether already stored or taken by these runs.
    """
    if baseline not in BASELINES:
        raise ValueError(f"{baseline!r} is not one of {BASELINES}")
    snapshot_days = (
        sorted({*days, *store.days(SNAPSHOTS)}) if baseline == "previous" else []
    )
    previous_days = {later: earlier for earlier, later in pairwise(snapshot_days)}
    return {day: previous_days.get(day, day - ONE_DAY) for day in days}


def detect_changes(
    store: TableStore, as_of: date, run_time: datetime, baseline: Baseline = "yesterday"
) -> int:
    """Overwrite the changes for ``as_of`` and return their count; see ``baseline_days``."""
    changes = compare_snapshots(
        store, baseline_days(store, [as_of], baseline)[as_of], as_of
    )
    return store_changes(store, changes, [as_of], run_time).row_count


def update_kpis(
    store: TableStore, as_of: date, run_time: datetime, new_fallback: bool = True
) -> int:
    """Overwrite the KPI row for ``as_of`` and return the number of days in the KPI table."""
    cohorts = kpis.clean_cohorts(store.read(CLEAN), as_of)
    kpi_row = kpis.daily_kpis(
        cohorts, store.read(CHANGES, [as_of]), [as_of], new_fallback
    )
    return store_kpis(store, kpi_row, [as_of], run_time).row_count


def run_daily(
    store: TableStore,
    feed: Feed,
    as_of: date,
    run_time: datetime,
    *,
    max_records: int | None = DEFAULT_MAX_RECORDS,
    scope: Scope = "run",
    baseline: Baseline = "yesterday",
    new_fallback: bool = True,
    stop_after: str = STAGES[-1],
    resume: bool = False,
) -> dict[str, int]:
    """Run ``STAGES`` through ``stop_after`` and return the count reported by each stage.

    All stages share ``as_of`` and ``run_time``, so a run that crosses midnight keeps the same date.
    On a feed outage, the fetched pages are kept and ``FeedOutage`` is raised before any are loaded.
    ``resume`` continues the latest fetch with its original ``max_records`` instead of starting over.
    """
    for value, allowed in (
        (scope, SCOPES),
        (baseline, BASELINES),
        (stop_after, STAGES),
    ):
        if value not in allowed:
            raise ValueError(f"{value!r} is not one of {allowed}")
    for table in LEDGER_TABLES:
        store.create(table)
    fetch_result = (
        fetch.resume(store, feed) if resume else fetch.ingest(store, feed, max_records)
    )
    if fetch_result.feed_died:
        raise fetch.FeedOutage(fetch_result)
    stages = {
        "ingest": lambda: fetch_result.page_count,
        "transform": lambda: load_pages(store, fetch_result.pages, run_time, scope),
        "snapshot": lambda: take_snapshot(store, as_of),
        "changes": lambda: detect_changes(store, as_of, run_time, baseline),
        "kpis": lambda: update_kpis(store, as_of, run_time, new_fallback),
    }
    return {stage: stages[stage]() for stage in STAGES[: STAGES.index(stop_after) + 1]}


def summarize_runs(store: TableStore, days: Collection[date]) -> DataFrame:
    """Return the stored KPIs, snapshot size and change counts by type for each of ``days``."""
    snapshot_rows = store.read(SNAPSHOTS, days)
    return kpis.run_summary(
        store.read(KPIS).filter(is_in_dates("kpi_date", days)),
        snapshot_rows.selectExpr("snapshot_date AS kpi_date", "1L AS key_count"),
        store.read(CHANGES, days),
    )


def summarize_pages(store: TableStore) -> DataFrame:
    """Count pages, held pages, snapshot rows, changes and active shortages per raw log date."""
    pages = FetchJournal(store).marked_pages()
    days = store.days(RAW)
    indicators = [
        pages.selectExpr("run_date", "1 AS raw_pages", "int(is_held) AS held_pages"),
        store.read(SNAPSHOTS, days).selectExpr(
            "snapshot_date AS run_date", "1 AS snapshot_rows"
        ),
        store.read(CHANGES, days).selectExpr(
            "change_date AS run_date", "1 AS change_rows"
        ),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), indicators
    )
    counts = combined.groupBy("run_date").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:])
    )
    active_counts = store.read(KPIS).selectExpr(
        "kpi_date AS run_date", "active_shortages"
    )
    return counts.join(active_counts, "run_date", "left")


def store_snapshots(
    store: TableStore, rows: DataFrame, days: Collection[date]
) -> WriteResult:
    """Overwrite the snapshot partitions for ``days``."""
    result = store.replace_days(SNAPSHOTS, rows, days)
    log.info("stored %d snapshot rows", result.row_count)
    return result


def store_changes(
    store: TableStore, rows: DataFrame, days: Collection[date], run_time: datetime
) -> WriteResult:
    """Overwrite the changes for ``days``. New IDs exceed all stored IDs and are not consecutive."""
    changes = rows.withColumns(
        {
            "id": monotonically_increasing_id() + store.next_id(CHANGES),
            "created_at": utc_literal(run_time),
        }
    )
    result = store.replace_days(CHANGES, changes, days)
    log.info("logged %d changes", result.row_count)
    return result


def store_kpis(
    store: TableStore, rows: DataFrame, days: Collection[date], run_time: datetime
) -> WriteResult:
    """Overwrite the KPI rows for ``days``. The table has one row per day and is fully rewritten."""
    retained_rows = store.read(KPIS).filter(~is_in_dates("kpi_date", days))
    new_rows = rows.withColumn("created_at", utc_literal(run_time))
    return store.replace(KPIS, retained_rows.unionByName(new_rows).hint("rebalance"))
