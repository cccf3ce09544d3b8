"""Helpers for reading Parquet with an explicit schema and conforming DataFrames to a schema."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rxledger.tables import Table

_SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
# A quarter of Spark's default, since raw pages decompress to over ten times their size on disk.
_SMALL_SPLIT_BYTES = 32 << 20


def table_path(export_dir: str, table: Table) -> str:
    """Return the Parquet path of ``table`` in a directory of exported tables."""
    return f"{export_dir.rstrip('/')}/{table.name}.parquet"


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet files with the table's schema. Columns missing from older files are null."""
    df = spark.read.schema(table.ddl).parquet(path)
    return conform_to_schema(df, table) if table.day_from else df


def read_table(spark: SparkSession, export_dir: str, table: Table) -> DataFrame:
    """Read ``table`` from a directory of exported tables."""
    return read_parquet(spark, table_path(export_dir, table), table)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that a task can sort its split without spilling."""
    original_size = spark.conf.get(_SPLIT_SIZE_CONF)
    size, unit = re.search(r"(\d+)([kmgtp]?)", original_size.lower()).groups()
    spark.conf.set(
        _SPLIT_SIZE_CONF,
        min(int(size) * 1024 ** "bkmgtp".index(unit), _SMALL_SPLIT_BYTES),
    )
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SIZE_CONF, original_size)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table's schema; missing columns become null."""
    source_columns = {name: name for name in df.columns}
    if table.day_from in source_columns:
        source_columns[table.day] = table.day_from
    return df.selectExpr(
        *(
            f"CAST({source_columns.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        )
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return conform_to_schema(spark.range(1).limit(0), table)
