"""Incremental updates to the stored tables from raw pages, which may arrive out of order."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from rxledger.functions.dates import is_in_dates, utc_now
from rxledger.operators.records import get_latest_records
from rxledger.plans.backfill import get_last_fetch_times, filter_pending_runs
from rxledger.plans.daily import Baseline
from rxledger.plans.increments import (
    IncrementalBatch,
    NewChangeCounts,
    initialize_index,
    clear_batch_retry_state,
)
from rxledger.plans.retention import GarbageCollector
from rxledger.sources.files import FileSystem
from rxledger.sources.journal import FetchJournal
from rxledger.sources.parquet import conform_to_schema
from rxledger.sources.store import TableStore
from rxledger.tables import CLEAN, RAW


def maintain_clean(
    records: DataFrame, store: TableStore, checkpoint: str
) -> DataStreamWriter:
    """Upsert the latest streamed record for each key into the clean table.

    That record is kept in streaming state, so a late page cannot overwrite a newer one. Each batch
    writes only its own keys and does not read the table. All input records are loaded; the
    ``release`` module supplies records from complete fetches only.
    """

    def upsert_batch(latest_df: DataFrame, _: int) -> None:
        store.upsert(CLEAN, latest_df.withColumn("ingested_at", col("fetched_at")))

    writer = get_latest_records(records).writeStream.outputMode("update")
    return writer.foreachBatch(upsert_batch).option("checkpointLocation", checkpoint)


def maintain_daily_runs(
    pages: DataFrame,
    store: TableStore,
    checkpoint: str,
    clock: Callable[[], datetime] = utc_now,
    all_waiting: bool = False,
    since: date = date.min,
    baseline: Baseline = "yesterday",
    new_fallback: bool = True,
    expire_after: timedelta | None = None,
) -> DataStreamWriter:
    """Update the clean, snapshot, change and KPI tables to match a backfill of the pages so far.

    A batch may contain several runs, a partial run or late pages from an old run; see
    ``plans.increments`` for the cost. Pages of a fetch in the store's journal are loaded together
    once the fetch completes. Runs before ``since`` are skipped. As in a backfill, so are runs older
    than the clean table that the stream started from, unless ``all_waiting`` is set.

    ``baseline`` and ``new_fallback`` are daily run options and must not change across restarts.
    With ``expire_after``, each batch deletes files that this job wrote and superseded at least that
    long ago.
    """
    journal = FetchJournal(store)
    index = open_stream_index(store, checkpoint)
    fs = FileSystem(store.spark, checkpoint)
    garbage_collector = GarbageCollector(store)

    def state_path(batch_id: int) -> str:
        return f"{index.root}/progress/{batch_id}.json"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not fs.exists(state_path(0)):
            fs.create_text(
                state_path(0), _StreamState(initialize_index(store, index), {}).dumps()
            )
        if not fs.exists(state_path(batch_id + 1)):
            state = _StreamState.loads(fs.read_text(state_path(batch_id)))
            released_df = journal.released_pages(batch_df, since)
            start_date = date.min if all_waiting else state.indexed_at.date()
            if pending_runs := filter_pending_runs(
                get_last_fetch_times(released_df), start_date
            ):
                increment = IncrementalBatch(
                    store, index, state.runs, pending_runs, baseline, new_fallback
                )
                pending_df = released_df.filter(is_in_dates(RAW.day, pending_runs))
                counts = increment.apply(
                    pending_df, state.indexed_at, clock(), state.new_counts
                )
                state = _StreamState(state.indexed_at, increment.runs, counts)
            fs.create_text(state_path(batch_id + 1), state.dumps())
        clear_batch_retry_state(index)
        if expire_after is not None:
            garbage_collector.sweep(clock(), expire_after)

    writer = journal.with_completions(conform_to_schema(pages, RAW)).writeStream
    return writer.foreachBatch(process_batch).option("checkpointLocation", checkpoint)


def open_stream_index(store: TableStore, checkpoint: str) -> TableStore:
    """Open the ``plans.increments`` index tables stored under a daily-run stream's checkpoint."""
    return TableStore(store.spark, f"{checkpoint}/index")


@dataclass(frozen=True)
class _StreamState:
    """Stream state at the start of a batch, persisted per batch so replays see the same state."""

    indexed_at: datetime
    runs: dict[date, datetime]
    new_counts: NewChangeCounts = field(default_factory=NewChangeCounts)

    def dumps(self) -> str:
        return json.dumps(
            {
                "indexed_at": self.indexed_at.isoformat(),
                "runs": [run_ts.isoformat() for run_ts in self.runs.values()],
                "changes_version": self.new_counts.version,
                "new_counts": {
                    day.isoformat(): n for day, n in self.new_counts.by_day.items()
                },
            }
        )

    @classmethod
    def loads(cls, text: str) -> _StreamState:
        payload = json.loads(text)
        runs = {
            run_ts.date(): run_ts
            for run_ts in map(datetime.fromisoformat, payload["runs"])
        }
        by_day = {
            date.fromisoformat(day): n
            for day, n in payload.get("new_counts", {}).items()
        }
        counts = NewChangeCounts(payload.get("changes_version", 0), by_day)
        return cls(datetime.fromisoformat(payload["indexed_at"]), runs, counts)
