"""What counts as a document, and how array code is run over texts in bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, "np.ndarray | pa.Array | list"]

# Array code needs some tens of bytes per byte of text; this much stays close to the CPU's caches.
CHUNK_BYTES = 1 << 18
# Spark's default batch of 64 MB costs each task several times that outside the JVM's heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """One row per non-null ``doc_id``, with all columns.

    Of rows that share an id, the one with the greatest text stays, and the other columns break
    ties. Ids are checked first, on their own, so that a sound table's texts are not shuffled.
    """
    docs = docs.where(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    packed = docs.select("doc_id", struct("*").alias("row"))
    greatest = max_by("row", struct("row.text", to_json("row")))
    return packed.groupBy("doc_id").agg(greatest.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """The ``doc_id`` and the never-null ``text`` of every document."""
    return deduplicate_by_doc_id(docs.select("doc_id", "text")).selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose ``doc_id`` is not among the rejected."""
    kept = deduplicate_by_doc_id(docs).alias("kept")
    gone = rejected.select("doc_id").alias("gone")
    return kept.join(gone, col("kept.doc_id") == col("gone.doc_id"), "left_anti")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark free the shuffle files of each action in the block as soon as that action ends."""
    before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        # Where blocks overlap, only the one that turned the setting on turns it off.
        if before.lower() != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes, apart from that of the first item, sum to under ``limit``."""
    if len(sizes):
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        yield from (slice(*ends) for ends in pairwise([0, *cuts.tolist(), len(sizes)]))


def iter_text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of whole texts, of about ``size`` bytes each."""
    return slice_by_size(pc.binary_length(column).to_numpy(), size)


def map_batches(
    rows: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    ddl: str,
) -> DataFrame:
    """``mapInArrow`` for a task that yields its columns by name, as arrays or lists.

    The session's Arrow batches are limited to 4 MB, unless it has been given a limit of its own.
    """
    if rows.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        rows.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in task(batch for batch in batches if len(batch)):
            arrays = [pa.array(columns[field.name], field.type) for field in schema]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)
        # The worker lives on, idle, while later stages need the memory.
        pa.default_memory_pool().release_unused()

    run.__name__ = task.__name__
    return rows.mapInArrow(run, ddl)


def map_texts(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``kernel`` to chunks of rows whose ``text`` is never null. Nothing is shuffled."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                kernel(batch[chunk]) for chunk in iter_text_chunks(batch["text"])
            )

    task.__name__ = kernel.__name__
    return map_batches(rows, task, ddl)
