"""Reclaim the storage used by superseded rows.

A job deletes only its own writes. Data left by earlier jobs is identified from the store's version
files alone and measured here, but deleting it is left to the owner's retention tool.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
)

from rxledger.sources.store import TableStore
from rxledger.tables import CHANGES, CLEAN, KPIS, LEDGER_TABLES, SNAPSHOTS, Table

log = logging.getLogger(__name__)

# Matches the data files that the store writes through Spark under a table's folder.
_MANAGED_FILE_PATTERN = (
    r"/write=w[0-9a-f]{32}[^/]*/(?:\w+=[^/]+/)?part-\d+-[0-9a-f-]{36}[^/]*\.parquet$"
)


class GarbageCollector:
    """Mark-and-sweep cleanup for a long-running job whose tables have concurrent readers.

    A folder is marked when it is first found to be unused. Any read of it must have started before
    then, so it is safe to delete once the maximum read duration has elapsed.
    """

    def __init__(self, store: TableStore):
        self._store = store
        self._marks: dict[str, datetime] = {}

    def sweep(self, now: datetime, grace: timedelta) -> int:
        """Delete this job's writes that have been unused for ``grace``; return the bytes freed."""
        previous_marks, self._marks, freed_bytes = self._marks, {}, 0
        for table in (CLEAN, SNAPSHOTS, CHANGES, KPIS):
            marks = {
                path: previous_marks.get(path, now)
                for path in self._store.unused_folders(table)
            }
            retained_paths = {
                path for path, marked_at in marks.items() if now - marked_at < grace
            }
            freed_bytes += self._store.expire(table, spared=retained_paths)
            self._marks |= marks
        log.info("freed %d bytes of replaced rows", freed_bytes)
        return freed_bytes


def vacuum_tables(store: TableStore) -> DataFrame:
    """Compact the ledger tables and delete the data that ``store`` wrote and no longer needs.

    Returns each table's ``live_rows``, ``held_rows`` (rows still in its folder) and
    ``freed_bytes``. Only unused folders are deleted, so tables stay readable if this is interrupted,
    and versions pinned by a stream are retained. Data written by earlier runs is not deleted; see
    ``find_reclaimable_folders``.
    """

    def vacuum_table(table: Table) -> DataFrame:
        store.compact(table)
        freed_bytes = store.expire(table)
        return (
            store.read(table)
            .agg(count("*").alias("live_rows"))
            .select(
                lit(table.name).alias("table_name"),
                "live_rows",
                store.held_rows(table).agg(count("*")).scalar().alias("held_rows"),
                lit(freed_bytes).cast("bigint").alias("freed_bytes"),
            )
        )

    return reduce(DataFrame.union, map(vacuum_table, LEDGER_TABLES))


def find_reclaimable_folders(store: TableStore) -> DataFrame:
    """List each ledger ``folder``, from any job, that no current or pinned version references.

    Each row has the ``table_name``, ``data_bytes`` and ``foreign_files``, the number of files that
    the store cannot have written. A folder with no foreign files is safe to delete while no job is
    writing. Files starting with a dot or an underscore are Spark metadata and are not counted.
    """
    table_by_folder = {
        folder: table.name
        for table in LEDGER_TABLES
        for folder in store.unused_folders(table)
    }
    folders = store.spark.createDataFrame(
        pa.table(
            {
                "table_name": list(table_by_folder.values()),
                "folder": list(table_by_folder),
            }
        ),
        "table_name string, folder string",
    )
    reader = store.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    write_folder, partition_folder = (
        regexp_extract("path", f"^.*/write=[^/]*{suffix}", 0)
        for suffix in ("", "/[^/]*")
    )
    files = reader.load(list(table_by_folder)).select(
        explode(array(write_folder, partition_folder)).alias("folder"), "path", "length"
    )
    sizes = files.groupBy("folder").agg(
        F.sum("length").alias("data_bytes"),
        count_if(~col("path").rlike(_MANAGED_FILE_PATTERN)).alias("foreign_files"),
    )
    return folders.join(sizes, "folder", "left").fillna(0)
