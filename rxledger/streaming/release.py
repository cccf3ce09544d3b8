"""Publishes records from complete fetches to downstream jobs that cannot retract their output.

An emitted alert or version cannot be retracted if its fetch later fails, so these jobs do not read
the raw log directly. One stream parses each loadable page once and appends its records to
``RELEASED``, with all records of a fetch in a single write. Downstream jobs consume that table.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rxledger.operators.records import extract_page_records
from rxledger.sources.journal import FetchJournal
from rxledger.sources.parquet import conform_to_schema
from rxledger.sources.store import TableStore
from rxledger.streaming.batches import BatchTag, foreach_batch
from rxledger.streaming.ledger import maintain_clean
from rxledger.streaming.monitor import monitor_feed
from rxledger.streaming.notices import pass_new_versions, raise_status_alerts
from rxledger.tables import FEED_FIELDS, RAW, Table

RELEASED = Table(
    "released_records",
    {
        "page_id": "bigint",
        "pos": "int",
        "fetched_at": "timestamp_ntz",
        **dict.fromkeys(("shortage_key", *FEED_FIELDS), "string"),
    },
)

WATCHERS = {
    "alerts": raise_status_alerts,
    "versions": pass_new_versions,
    "volume": monitor_feed,
    "clean": maintain_clean,
}


def release_records(
    pages: DataFrame, store: TableStore, checkpoint: str, since: date = date.min
) -> DataStreamWriter:
    """Append the keyed records from a stream of raw pages to ``RELEASED``, exactly once.

    Pages of a fetch in the store's journal are deferred until the fetch completes. They use no
    streaming state, so they can be deferred indefinitely. Pages fetched before ``since`` are
    skipped.
    """
    journal = FetchJournal(store)

    def write_batch(batch_df: DataFrame, batch_tag: BatchTag) -> None:
        store.append(
            RELEASED,
            extract_page_records(journal.released_pages(batch_df, since)),
            batch_tag,
        )

    return foreach_batch(
        journal.with_completions(conform_to_schema(pages, RAW)), checkpoint, write_batch
    )


def watch_raw_log(
    store: TableStore,
    checkpoint: str,
    watchers: Iterable[str] = (),
    since: date = date.min,
) -> list[DataStreamWriter]:
    """Return the writer for the raw log's release job, followed by the named ``WATCHERS``.

    Each job has its own checkpoint under ``checkpoint``, so one added later catches up
    independently.
    """
    release_writer = release_records(
        store.stream(RAW), store, f"{checkpoint}/release", since
    )
    records = store.stream(RELEASED)
    names = dict.fromkeys(watchers)
    return [
        release_writer,
        *(WATCHERS[name](records, store, f"{checkpoint}/{name}") for name in names),
    ]
