"""Materialization and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave the setting unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rxledger-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to shared storage and reading them back.

    Unlike ``checkpoint()``, this gives the optimizer the actual size of the result. With iterative
    joins, size estimates would otherwise multiply on every iteration.
    """
    path = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache one fetch or micro-batch for the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
