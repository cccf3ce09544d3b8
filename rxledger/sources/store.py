"""Versioned Parquet tables with atomic appends and replacements.

Overwriting a Parquet folder deletes it before the new data exists, so nothing is overwritten in
place. Each write is staged in a new folder, validated against the table's key and required columns,
and only then committed through a manifest that lists the table's folders::

    <root>/<table>/write=<id>/[<day column>=<day>/]part-*.parquet
    <root>/<table>/_versions/7.json

A failed write leaves the table unchanged, and a DataFrame keeps reading the version it was created
from. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from rxledger.functions.dates import is_in_dates, is_in_date_range
from rxledger.operators.constraints import enforce_constraints
from rxledger.operators.days import distinct_days
from rxledger.operators.merge import upsert
from rxledger.sources.files import FileSystem
from rxledger.sources.layout import KeyLookup, read_buckets, write_files
from rxledger.sources.parquet import conform_to_schema, empty_table, read_parquet
from rxledger.tables import Table

# Spark skips folders whose names start with an underscore.
_PENDING = "_waiting"
# Precedes the bucket count in the folder name of a bucketed write.
_BUCKETS_MARKER = "-buckets-"


@dataclass(frozen=True)
class WriteResult:
    """The written rows, read back from storage. They are counted only for keyed tables."""

    rows: DataFrame
    row_count: int | None = None


@dataclass
class _Manifest:
    """The data folders and metadata of one table version.

    ``patches`` holds (row count, folders) pairs, whose rows override older rows with the same key.
    ``arriving`` names a committed append that may still be in the staging folder. ``restamps`` maps
    an ingestion timestamp to the start of the range of stored timestamps that it overrides.
    """

    version: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    patches: list[tuple[int, list[str]]] = field(default_factory=list)
    arriving: str | None = None
    adopted_path: str | None = None
    replaced_adopted_days: list[str] = field(default_factory=list)
    highest_id: int | None = 0
    last_batches: dict[str, int] = field(default_factory=dict)
    holds: dict[str, int] = field(default_factory=dict)
    restamps: dict[str, str] = field(default_factory=dict)
    buckets: int | None = None

    def all_folders(self) -> list[str]:
        return [
            *self.folders,
            *(folder for _, folders in self.patches for folder in folders),
        ]

    def drop_days(self, gone: Collection[date]) -> None:
        for folders in (self.folders, *(folders for _, folders in self.patches)):
            folders[:] = [
                folder
                for folder in folders
                if _parse_partition_date(folder) not in gone
            ]
        self.patches = [(count, folders) for count, folders in self.patches if folders]


class TableStore:
    """Manages the tables under ``root``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._own_writes: set[str] = set()

    # Reading

    def version(self, table: Table) -> int:
        """Return the table's current version number, or 0 if the table does not exist."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._version_file(table, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def read(
        self,
        table: Table,
        days: Collection[date] | None = None,
        version: int | None = None,
        keys: KeyLookup | None = None,
    ) -> DataFrame:
        """Read the table at its current or an earlier version. A missing table reads as empty.

        ``days`` prunes partitions before their files are listed. ``keys`` filters to the given
        shortages as each file is scanned.
        """
        manifest = self._contents(table, version)
        if days is not None:
            manifest.drop_days(
                set(map(_parse_partition_date, manifest.all_folders())) - set(days)
            )
        df = self._scan(table, manifest.folders)
        adopted_df = self._adopted(table, manifest, days)
        if adopted_df is not None:
            df = adopted_df.union(df) if manifest.folders else adopted_df
        layers = [df, *(self._scan(table, folders) for _, folders in manifest.patches)]
        if keys is not None:
            layers = [keys.find(layer) for layer in layers]
        df = reduce(
            lambda base_df, patch_df: upsert(base_df, patch_df, table.key), layers
        )
        if manifest.patches and table.withdrawn_if_null:
            df = df.filter(isnotnull(table.withdrawn_if_null))
        return _override_ingested_at(df, manifest.restamps) if manifest.restamps else df

    def days(self, table: Table) -> list[date]:
        """Return the dates of the table's non-empty partitions, in ascending order."""
        manifest = self._contents(table)
        adopted_df = self._adopted(table, manifest)
        adopted_days = (
            [] if adopted_df is None else distinct_days(adopted_df, table.day)
        )
        return sorted(
            {*adopted_days, *map(_parse_partition_date, manifest.all_folders())}
        )

    def buckets(self, table: Table) -> int | None:
        """Return the table's bucket count, or None if it is not bucketed."""
        return self._contents(table).buckets

    def patched_rows(self, table: Table) -> int:
        """Return the number of upserted rows that must be merged on read."""
        return sum(count for count, _ in self._contents(table).patches)

    def stream(self, table: Table) -> DataFrame:
        """Read the adopted and appended rows of an append-only table as a file stream."""
        self._files.make_folder(self._home(table))
        paths = [self._home(table)]
        if adopted_path := self._contents(table).adopted_path:
            # The file stream source accepts a single file only as a glob pattern.
            paths.append(f"{adopted_path[:-1]}[{adopted_path[-1]}]")
        reader = self.spark.readStream.schema(table.ddl).option(
            "recursiveFileLookup", True
        )
        return conform_to_schema(
            reduce(DataFrame.union, map(reader.parquet, paths)), table
        )

    def load(self, name: str) -> DataFrame:
        """Read the current version of a table written by ``save``."""
        manifest = self._contents(Table(name, {}))
        if not manifest.columns:
            raise FileNotFoundError(f"{self.root} has no table {name}")
        return self._scan(Table(name, manifest.columns), manifest.folders)

    def held_rows(self, table: Table) -> DataFrame:
        """Read all completed writes that are still in storage, whether current or not."""
        reader = self.spark.read.schema(table.ddl).option("recursiveFileLookup", True)
        write_dirs = self._writes(table)
        return (
            reader.parquet(*write_dirs)
            if write_dirs
            else empty_table(self.spark, table)
        )

    # Writing

    def create(self, table: Table, adopt: str | None = None) -> bool:
        """Create the table if it does not exist, and return whether it was created.

        The table starts empty unless ``adopt`` points to external Parquet files. Adopted files are
        read in place and never copied or modified.
        """
        if self.version(table):
            return False
        manifest = _Manifest()
        if adopt:
            manifest.adopted_path = FileSystem(self.spark, adopt).qualified(adopt)
            manifest.highest_id = None
        self._publish(table, manifest)
        return True

    def next_id(self, table: Table) -> int:
        """Return an ``id`` greater than any in the table. Only the first call may need a scan."""
        manifest = self._contents(table)
        if manifest.highest_id is None:
            [(manifest.highest_id,)] = (
                self.read(table).selectExpr("coalesce(max(id), 0)").collect()
            )
            self._publish(table, manifest)
        return manifest.highest_id + 1

    def replace(self, table: Table, df: DataFrame) -> WriteResult:
        """Replace the whole table with ``df``, which may be derived from the table itself."""
        prev = self._contents(table)
        metadata = {
            "last_batches": prev.last_batches,
            "holds": prev.holds,
            "buckets": prev.buckets,
        }
        return self._add(table, _Manifest(prev.version, **metadata), df)

    def upsert(self, table: Table, df: DataFrame) -> WriteResult:
        """Upsert ``df`` by key without rewriting or revalidating the whole table.

        The rows are stored as a merge-on-read patch. Patches of similar size are compacted, so the
        patch count and write amplification grow logarithmically with the number of upserted rows.
        """
        manifest = self._contents(table)
        table = replace(
            table, required=tuple(set(table.required) - {table.withdrawn_if_null})
        )
        folders, result = self._write(table, manifest, df)
        row_count = result.row_count
        while manifest.patches and manifest.patches[-1][0] < 2 * row_count:
            older = self._scan(table, manifest.patches.pop()[1])
            newer = self._scan(table, folders)
            folders, merge_result = self._write(
                table, manifest, upsert(older, newer, table.key)
            )
            row_count = merge_result.row_count
        if row_count:
            manifest.patches.append((row_count, folders))
            self._publish(table, manifest)
        return result

    def restamp(self, table: Table, old: datetime, new: datetime) -> None:
        """Override ``ingested_at`` values in ``[old, new]`` with ``new``, in metadata only."""
        manifest = self._contents(table)
        old = old.isoformat()
        new = new.isoformat()
        earliest = manifest.restamps.pop(old, old)
        manifest.restamps[new] = min(earliest, manifest.restamps.get(new, new))
        self._publish(table, manifest)

    def bucket(self, table: Table, buckets: int | None) -> None:
        """Set the number of key buckets for future partition and full-table replacements."""
        self._publish(table, replace(self._contents(table), buckets=buckets))

    def save(self, name: str, df: DataFrame, split_by: str | None = None) -> DataFrame:
        """Replace an unkeyed report table, using the schema of ``df``, and read it back.

        ``split_by`` names an optional partition column.
        """
        return self.replace(Table(name, dict(df.dtypes), day=split_by), df).rows

    def withdraw(self, name: str) -> None:
        """Logically drop a table written by ``save``."""
        placeholder = Table(name, {})
        manifest = self._contents(placeholder)
        if manifest.columns:
            self._publish(placeholder, _Manifest(manifest.version))

    def append(
        self, table: Table, df: DataFrame, batch_tag: tuple[str, int] | None = None
    ) -> WriteResult:
        """Append ``df``. The caller must ensure that its keys are not already in the table.

        ``batch_tag`` is a (query ID, batch ID) pair; a batch that was already appended is skipped.
        """
        manifest = self._contents(table)
        if batch_tag:
            query_id, batch_id = batch_tag
            if batch_id <= manifest.last_batches.get(query_id, -1):
                return WriteResult(empty_table(self.spark, table), 0)
            manifest.last_batches[query_id] = batch_id
        # File streams watch the table's folder, so stage the files until they are committed.
        manifest.arriving = write_dir = _new_write_folder()
        folders, result = self._write(table, manifest, df, f"{_PENDING}/{write_dir}")
        folders = [folder.removeprefix(f"{_PENDING}/") for folder in folders]
        manifest.folders += folders
        self._publish(table, manifest)
        self._finish_append(table, manifest)
        return WriteResult(self._scan(table, folders), result.row_count)

    def replace_days(
        self, table: Table, df: DataFrame, days: Collection[date]
    ) -> WriteResult:
        """Replace the partitions for ``days`` with ``df``, clearing any that get no new rows."""
        manifest, days = self._contents(table), set(days)
        manifest.drop_days(days)
        if manifest.adopted_path:
            replaced_days = {
                *manifest.replaced_adopted_days,
                *map(date.isoformat, days),
            }
            manifest.replaced_adopted_days = sorted(replaced_days)
        return self._add(table, manifest, df, days)

    # Retention and compaction

    def hold(self, table: Table, holder: str) -> int:
        """Pin and return the current version until ``release``, or reuse the holder's pin."""
        manifest = self._contents(table)
        if holder not in manifest.holds:
            manifest.holds[holder] = manifest.version
            self._publish(table, manifest)
        return manifest.holds[holder]

    def release(self, table: Table, holder: str) -> None:
        manifest = self._contents(table)
        if manifest.holds.pop(holder, None) is not None:
            self._publish(table, manifest)

    def compact(self, table: Table) -> None:
        """Merge patches into the base data so that no current file contains a superseded row."""
        patch_dirs = [
            folder for _, folders in self._contents(table).patches for folder in folders
        ]
        if patch_dirs and table.day:
            days = set(map(_parse_partition_date, patch_dirs))
            self.replace_days(table, self.read(table, days), days)
        elif patch_dirs:
            self.replace(table, self.read(table))

    def unused_folders(self, table: Table) -> list[str]:
        """List superseded or failed writes and partitions not in a current or pinned version."""
        manifest = self._contents(table)
        table_dir = self._home(table)
        manifests = [
            manifest,
            *(self._contents(table, v) for v in manifest.holds.values()),
        ]
        referenced = {
            f"{table_dir}/{folder}" for m in manifests for folder in m.all_folders()
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        folder_groups = (
            (
                self._day_folders(table, write_dir)
                if write_dir in referenced_parents
                else [write_dir]
            )
            for write_dir in self._writes(table)
        )
        return [
            folder
            for group in folder_groups
            for folder in group
            if folder not in referenced
        ]

    def expire(self, table: Table, spared: Collection[str] = ()) -> int:
        """Delete unreferenced folders written by this instance, and return the bytes freed.

        Adopted files, writes from earlier runs and folders in ``spared`` are never deleted.
        DataFrames created from superseded versions become unreadable.
        """
        owned = (
            path
            for path in self.unused_folders(table)
            if self._own_writes & {*path.split("/")}
        )
        return sum(self._files.remove(path) for path in owned if path not in spared)

    def _add(
        self,
        table: Table,
        manifest: _Manifest,
        df: DataFrame,
        days: set[date] | None = None,
    ) -> WriteResult:
        """Write ``df``, add its folders to ``manifest`` and commit the new version."""
        folders, result = self._write(
            table, manifest, df, _new_write_folder(manifest.buckets)
        )
        if days is not None and not days.issuperset(
            map(_parse_partition_date, folders)
        ):
            raise ValueError(
                f"{table.name}: there are rows for days that are not being replaced"
            )
        manifest.folders += folders
        self._publish(table, manifest)
        return result

    def _write(
        self,
        table: Table,
        manifest: _Manifest,
        df: DataFrame,
        write_dir: str | None = None,
    ) -> tuple[list[str], WriteResult]:
        """Stage ``df`` in new folders, validate it and update the manifest's highest ID."""
        table_dir = self._home(table)
        write_dir = write_dir or _new_write_folder()
        self._own_writes.add(write_dir.rpartition("/")[2])
        write_files(
            conform_to_schema(df, table),
            table,
            f"{table_dir}/{write_dir}",
            _parse_bucket_count(write_dir),
        )
        paths = (
            self._day_folders(table, f"{table_dir}/{write_dir}")
            if table.day
            else [write_dir]
        )
        folders = [path.removeprefix(f"{table_dir}/") for path in paths]
        staged_df = self._scan(table, folders)
        row_count = None
        if table.key:
            row_count, max_key = enforce_constraints(staged_df, table)
            if table.key == ("id",) and row_count and manifest.highest_id is not None:
                manifest.highest_id = max(manifest.highest_id, max_key)
        return folders, WriteResult(staged_df, row_count)

    def _finish_append(self, table: Table, manifest: _Manifest) -> None:
        """Move a committed append out of staging. If the writer crashed, the next reader does."""
        table_dir = self._home(table)
        write_dir = manifest.arriving
        if write_dir and self._files.exists(f"{table_dir}/{_PENDING}/{write_dir}"):
            self._files.rename(
                f"{table_dir}/{_PENDING}/{write_dir}",
                f"{table_dir}/{write_dir}",
                done_ok=True,
            )
        manifest.arriving = None

    def _writes(self, table: Table) -> list[str]:
        roots = self._home(table), f"{self._home(table)}/{_PENDING}"
        return [
            f"{root}/{name}"
            for root in roots
            for name in self._files.names(root, "write=")
        ]

    def _day_folders(self, table: Table, path: str) -> list[str]:
        return [f"{path}/{name}" for name in self._files.names(path, f"{table.day}=")]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table)
        table_dir = self._home(table)
        if len(folders) == 1 and (buckets := _parse_bucket_count(folders[0])):
            df = read_buckets(self.spark, table, f"{table_dir}/{folders[0]}", buckets)
            day_expr = (
                f"try_cast('{folders[0].rpartition('=')[2]}' AS date) AS {table.day}"
            )
            return df.selectExpr(
                *(day_expr if col == table.day else col for col in table.columns)
            )
        reader = self.spark.read.schema(table.ddl).option("basePath", table_dir)
        return reader.parquet(*(f"{table_dir}/{name}" for name in folders)).selectExpr(
            *table.columns
        )

    def _adopted(
        self, table: Table, manifest: _Manifest, days: Collection[date] | None = None
    ) -> DataFrame | None:
        replaced_days = set(map(date.fromisoformat, manifest.replaced_adopted_days))
        if not manifest.adopted_path or (
            days is not None and replaced_days.issuperset(days)
        ):
            return None
        df = read_parquet(self.spark, manifest.adopted_path, table)
        if days is not None:
            df = df.filter(is_in_dates(table.day, days))
        if days and table.day_from:
            # Predicate pushdown works on the source column but not on the date derived from it.
            df = df.filter(is_in_date_range(table.day_from, min(days), max(days)))
        return (
            df.filter(~is_in_dates(table.day, replaced_days)) if replaced_days else df
        )

    def _contents(self, table: Table, version: int | None = None) -> _Manifest:
        version = self.version(table) if version is None else version
        if not version:
            return _Manifest()
        payload = json.loads(self._files.read_text(self._version_file(table, version)))
        self._finish_append(table, manifest := _Manifest(**payload))
        return manifest

    def _publish(self, table: Table, manifest: _Manifest) -> None:
        """Commit the next version; raise ``FileExistsError`` on a concurrent write conflict."""
        manifest.version += 1
        manifest.columns = dict(table.columns)
        manifest_path = self._version_file(table, manifest.version)
        self._files.create_text(manifest_path, json.dumps(asdict(manifest)))

    def _home(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _version_file(self, table: Table, version: int) -> str:
        return f"{self._home(table)}/_versions/{version}.json"


def _new_write_folder(buckets: int | None = None) -> str:
    return f"write=w{uuid4().hex}" + (f"{_BUCKETS_MARKER}{buckets}" if buckets else "")


def _parse_bucket_count(folder: str) -> int:
    return int(folder.partition(_BUCKETS_MARKER)[2].partition("/")[0] or 0)


def _override_ingested_at(df: DataFrame, overrides: dict[str, str]) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN ingested_at BETWEEN TIMESTAMP_NTZ '{earliest}' AND TIMESTAMP_NTZ '{latest}' "
        f"THEN TIMESTAMP_NTZ '{latest}'"
        for latest, earliest in overrides.items()
    )
    return df.withColumn(
        "ingested_at", expr(f"CASE {when_clauses} ELSE ingested_at END")
    )


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
