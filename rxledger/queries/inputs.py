"""Input readers and default dates shared by the built-in queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators.days import repartition_by_day_if_needed
from rxledger.operators.records import extract_archive_records
from rxledger.scratch import scratch_folder
from rxledger.sources.feed import RecordedFeed
from rxledger.sources.journal import FetchJournal
from rxledger.sources.parquet import read_table, small_splits, table_path
from rxledger.sources.store import TableStore
from rxledger.tables import ARCHIVE, CLEAN, RAW, RESPONSES, Table

# Default as-of date and time for reports.
REPORT_DAY = date(2025, 3, 31)
REPORT_TIME = datetime(2025, 3, 31, 23)


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``table`` from ``data_dir``, either a table store or a directory of exported tables."""
    store = TableStore(spark, data_dir)
    return (
        store.read(table)
        if store.version(table)
        else read_table(spark, data_dir, table)
    )


def store_to_read(spark: SparkSession, data_dir: str, *tables: Table) -> TableStore:
    """Open the store in ``data_dir``, or create one that reads the exported ``tables`` in place."""
    store = TableStore(spark, data_dir)
    if not store.version(CLEAN):
        store = TableStore(spark, scratch_folder(spark, "store"))
        for table in tables:
            store.create(table, adopt=table_path(data_dir, table))
    return store


def copied_store(spark: SparkSession, data_dir: str, *tables: Table) -> TableStore:
    """Create a scratch store with its own copy of ``tables``."""
    store = TableStore(spark, scratch_folder(spark, "store"))
    with small_splits(spark):
        for table in tables:
            df = read_input(spark, data_dir, table)
            store.replace(
                table, repartition_by_day_if_needed(df, table.day) if table.day else df
            )
    if RAW in tables:
        FetchJournal(TableStore(spark, data_dir)).copy_to(FetchJournal(store))
    return store


def create_scratch_store(
    spark: SparkSession, data_dir: str, *tables: Table
) -> TableStore:
    """Create a writable store seeded with ``tables``, copying them only if the source is a live store."""
    is_live = TableStore(spark, data_dir).version(CLEAN)
    return (copied_store if is_live else store_to_read)(spark, data_dir, *tables)


def load_recorded_feed(data_dir: str) -> RecordedFeed:
    """Return a feed that replays the responses recorded in ``data_dir``."""
    return RecordedFeed(table_path(data_dir, RESPONSES))


def read_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all pages of the raw log."""
    return read_input(spark, data_dir, RAW)


def loadable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log, excluding pages that a store holds because their fetch is incomplete."""
    store = TableStore(spark, data_dir)
    return (
        FetchJournal(store).loadable_pages()
        if store.version(RAW)
        else read_raw_pages(spark, data_dir)
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived records."""
    return read_input(spark, data_dir, ARCHIVE)


def read_keyed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived records and add their shortage keys."""
    return extract_archive_records(read_archive(spark, data_dir))
