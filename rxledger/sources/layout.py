"""Physical table layout for data skipping and shuffle-free joins.

*Clustering* sorts each file by the columns that queries filter on. Parquet stores min/max
statistics for every page, so a pushed-down filter reads only the pages that can match. In a table
clustered by key, those statistics act as an index; see ``KeyLookup``.

*Bucketing* writes each hash bucket of ``shortage_key`` to its own file. Spark then knows that equal
keys are co-located, and joins or groups by them without a shuffle. Spark keeps bucketing metadata
only in its catalog, so the files are registered there just long enough to plan a read or finish a
write.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rxledger.tables import Table

BUCKET_KEY = "shortage_key"

# Record hashes dominate file size. Zstandard halves these hex strings; Snappy does not shrink them.
COMPRESSION = "zstd"

# A tenth of Parquet's default, since a page is the smallest unit that a reader can skip.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

# Slightly more than one feed page. Many more keys would match most Parquet pages in a file anyway.
_MAX_PUSHDOWN_KEYS = 128
# Covers a typical key in full, but truncates keys with arbitrarily long package codes.
_PUSHDOWN_PREFIX_LENGTH = 48


class KeyLookup:
    """Filters any table to the rows whose shortage key is in ``keys_df``.

    A semi join does the exact matching. With at most ``_MAX_PUSHDOWN_KEYS`` keys, a prefix filter
    is also pushed down to the scan, so files clustered by key skip the pages that cannot match.
    """

    def __init__(self, keys_df: DataFrame):
        self._keys = keys_df.select(BUCKET_KEY).dropna()
        prefixes_df = self._keys.selectExpr(
            f"hex(left({BUCKET_KEY}, {_PUSHDOWN_PREFIX_LENGTH}))"
        )
        prefixes = prefixes_df.take(_MAX_PUSHDOWN_KEYS + 1)
        # With an IN list, Parquet would read every page between the list's min and max values.
        predicates = sorted(
            {f"startswith({BUCKET_KEY}, string(X'{prefix}'))" for (prefix,) in prefixes}
        )
        self._pushed = (
            " OR ".join(["false", *predicates])
            if len(prefixes) <= _MAX_PUSHDOWN_KEYS
            else "true"
        )

    def find(self, rows: DataFrame) -> DataFrame:
        candidates_df = rows.filter(self._pushed)
        return candidates_df.join(self._keys, BUCKET_KEY, "left_semi").select(
            *rows.columns
        )


def repartition_by_bucket(rows: DataFrame, buckets: int | None) -> DataFrame:
    """Repartition to one partition per bucket, if any. Input partitioned that way is not reshuffled."""
    return rows.repartition(buckets, BUCKET_KEY) if buckets else rows


def write_files(
    rows: DataFrame, table: Table, folder: str, buckets: int | None = None
) -> None:
    """Write ``rows`` to a new ``folder`` with the clustering and date partitioning of ``table``."""
    options = {"compression": COMPRESSION} | (
        _SMALL_PAGE_OPTIONS if table.clustered_by else {}
    )
    if buckets:
        writer = repartition_by_bucket(rows, buckets).write.bucketBy(
            buckets, BUCKET_KEY
        )
        with _temporary_table_name(rows.sparkSession) as table_name:
            writer.sortBy(*dict.fromkeys([*table.clustered_by, BUCKET_KEY]))
            writer.options(path=folder, **options)
            writer.saveAsTable(table_name, format="parquet", partitionBy=table.day)
    else:
        if table.clustered_by:
            # Sort by the partition column first, or the writer would re-sort and lose the clustering.
            rows = rows.sortWithinPartitions(
                *filter(None, [table.day, *table.clustered_by])
            )
        rows.write.options(**options).parquet(folder, partitionBy=table.day)


def read_buckets(
    spark: SparkSession, table: Table, folder: str, buckets: int
) -> DataFrame:
    """Read one directory of bucketed files. The caller adds the date partition column, if any."""
    schema_ddl = ", ".join(
        f"{c} {dtype}" for c, dtype in table.columns.items() if c != table.day
    )
    escaped_path = folder.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({BUCKET_KEY}) INTO {buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table_name = f"rxledger_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
