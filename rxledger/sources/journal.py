"""An append-only journal that tracks whether each fetch is complete and its pages can be loaded.

Each page in the raw log carries the ID of the fetch that ingested it. One journal entry is written
before a fetch stores pages, and another when an attempt ends::

    <store>/feed_fetches/<fetch id>.<entry number>.<state>.json

Pages are *held* (excluded from loading) until their fetch's latest entry has the state ``whole``.
A killed fetch never writes that entry, so no failure detection is needed. Pages with no journaled
fetch, such as those registered in place, imported or streamed, are never held. The journal grows
with the number of fetches, not with their size.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, max_by, struct

from rxledger.functions.dates import utc_now
from rxledger.sources.files import FileSystem
from rxledger.sources.store import TableStore
from rxledger.tables import RAW

RUNNING = "running"
BROKEN = "broken"
WHOLE = "whole"

_ENTRY_SCHEMA = (
    "fetch_id string, attempt_no int, state string, page_count bigint, run_dates array<date>, "
    "max_records bigint, entry_no int, recorded_at timestamp_ntz"
)


@dataclass(frozen=True)
class FetchEntry:
    """A journal entry for a fetch.

    ``page_count`` covers only finished attempts. ``run_dates`` is recorded before the pages for
    those dates are written.
    """

    fetch_id: str
    max_records: int | None
    state: str = RUNNING
    attempt_no: int = 1
    page_count: int = 0
    run_dates: tuple[date, ...] = ()
    entry_no: int = 0


class FetchJournal:
    """Tracks the state of each fetch in a table store."""

    def __init__(self, store: TableStore):
        self._store = store
        self._files = FileSystem(store.spark, store.root)
        self._home = f"{store.root}/feed_fetches"

    def begin(self, max_records: int | None) -> FetchEntry:
        """Record a new fetch as running. Fetch IDs sort in start order."""
        return self.record(
            FetchEntry(f"{len(self.states()) + 1:08d}-{uuid4().hex[:12]}", max_records)
        )

    def record(self, fetch: FetchEntry, **changes: object) -> FetchEntry:
        """Append and return the next entry for ``fetch``, with ``changes`` applied."""
        entry = replace(fetch, entry_no=fetch.entry_no + 1, **changes)
        entry_json = json.dumps(
            asdict(entry) | {"recorded_at": utc_now().isoformat()}, default=str
        )
        filename = f"{entry.fetch_id}.{entry.entry_no:06d}.{entry.state}.json"
        self._files.create_text(f"{self._home}/{filename}", entry_json)
        return entry

    def states(self) -> dict[str, str]:
        """Return the current state of each fetch by ID, oldest fetch first."""
        return {
            filename.split(".")[0]: filename.split(".")[2] for filename in self._names()
        }

    def latest(self) -> FetchEntry | None:
        """Return the latest entry of the most recent fetch, or ``None`` if the journal is empty."""
        if not (filenames := self._names()):
            return None
        fields = json.loads(self._files.read_text(f"{self._home}/{filenames[-1]}"))
        del fields["recorded_at"]
        return FetchEntry(
            **fields
            | {"run_dates": tuple(map(date.fromisoformat, fields["run_dates"]))}
        )

    def attempts(self) -> DataFrame:
        """Return the latest entry for each attempt. Killed attempts remain ``running``."""
        self._files.make_folder(self._home)
        entries_df = self._store.spark.read.json(
            self._home, _ENTRY_SCHEMA, pathGlobFilter="*.json"
        )
        latest_entry = max_by(struct(*entries_df.columns), "entry_no").alias("last")
        return (
            entries_df.groupBy("fetch_id", "attempt_no")
            .agg(latest_entry)
            .select("last.*")
            .drop("entry_no")
        )

    def pages_of(self, fetch: FetchEntry) -> DataFrame:
        """Read the pages stored by all attempts of ``fetch``."""
        return self._store.read(RAW, fetch.run_dates).filter(
            col("fetch_id") == fetch.fetch_id
        )

    def marked_pages(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the raw log, optionally limited to ``days``, and add an ``is_held`` flag."""
        # A fetch that completes during the read stays held, since the read may miss its last pages.
        completed_ids = {
            fetch_id for fetch_id, state in self.states().items() if state == WHOLE
        }
        pages_df = self._store.read(RAW, days)
        return pages_df.withColumn(
            "is_held", _matches_fetch_ids(self.states().keys() - completed_ids)
        )

    def loadable_pages(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the raw log, optionally limited to ``days``, excluding held pages."""
        return self.marked_pages(days).filter("NOT is_held").drop("is_held")

    def with_completions(self, pages_df: DataFrame) -> DataFrame:
        """Add completion markers to a page stream: one null-``id`` row per completed fetch and day."""
        self._files.make_folder(self._home)
        reader = pages_df.sparkSession.readStream.option(
            "pathGlobFilter", f"*.{WHOLE}.json"
        )
        run_date = explode("run_dates").alias("run_date")
        completions_df = reader.json(self._home, _ENTRY_SCHEMA).select(
            "fetch_id", run_date
        )
        return pages_df.unionByName(completions_df, allowMissingColumns=True)

    def released_pages(self, batch_df: DataFrame, since: date) -> DataFrame:
        """Return the pages, from ``since`` onward, made loadable by a ``with_completions`` batch.

        Pages of a journaled fetch are skipped on arrival, then read from the raw log when its
        completion marker arrives. The stream therefore keeps no state for them, and a replay
        returns the same pages.
        """
        batch_df = batch_df.filter(f"run_date >= DATE '{since}'")
        fetch_states = self.states()
        if not fetch_states:
            return batch_df
        batch_fetches = (
            batch_df.select("fetch_id", "run_date", isnull("id")).distinct().collect()
        )
        completed = [
            (fetch_id, day)
            for fetch_id, day, is_completion in batch_fetches
            if is_completion
        ]
        untracked_df = batch_df.filter(
            ~_matches_fetch_ids(
                fetch_states.keys() & {row.fetch_id for row in batch_fetches}
            )
        )
        raw_df = self._store.read(RAW, {day for _, day in completed})
        return untracked_df.unionByName(
            raw_df.filter(_matches_fetch_ids({fetch_id for fetch_id, _ in completed}))
        )

    def copy_to(self, target: FetchJournal) -> None:
        """Copy all entries to ``target``, the empty journal of a store with a copy of the raw log."""
        for filename in self._names():
            entry_json = self._files.read_text(f"{self._home}/{filename}")
            target._files.create_text(f"{target._home}/{filename}", entry_json)

    def _names(self) -> list[str]:
        return [
            filename
            for filename in self._files.names(self._home)
            if filename.endswith(".json")
        ]


def _matches_fetch_ids(fetch_ids: Collection[str]) -> Column:
    is_match = isnotnull("fetch_id") & col("fetch_id").isin(sorted(fetch_ids))
    return is_match if fetch_ids else lit(False)
