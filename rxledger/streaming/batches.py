"""Helpers for running streaming queries and processing micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter

from rxledger.scratch import cached

# (query ID, batch ID): the idempotency key that lets the store detect a replayed append.
BatchTag = tuple[str, int]
BatchHandler = Callable[[DataFrame, BatchTag], None]


def run_streams(
    writers: Sequence[DataStreamWriter], trigger_interval: str | None = None
) -> None:
    """Run queries sequentially on the available data, or concurrently at ``trigger_interval``.

    If one query fails or is stopped, the others are stopped too, and any failure is raised.
    """
    if trigger_interval is None:
        for writer in writers:
            writer.trigger(availableNow=True).start().awaitTermination()
        return
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.trigger(processingTime=trigger_interval).start())
            stack.callback(queries[-1].stop)
        while queries and not any(query.awaitTermination(1) for query in queries):
            pass


def foreach_batch(
    df: DataFrame, checkpoint: str, handler: BatchHandler
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and its ``BatchTag``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID and its batch IDs are stable for the lifetime of the checkpoint.
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, (query_id or checkpoint, batch_id))

    return df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def foreach_deduplicated_batch(
    df: DataFrame, checkpoint: str, handler: BatchHandler
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch, deduplicated within and across batches.

    Uses a stateful aggregation which, unlike ``dropDuplicates``, combines hot keys map-side. A
    replayed batch keeps its timestamp, so it identifies the same rows as new.
    """
    timestamped_df = df.withColumn("batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*df.columns).agg(
        expr("min(batch_time) = max(batch_time) AS is_new")
    )

    def process_new_rows(batch_df: DataFrame, batch_tag: BatchTag) -> None:
        with cached(batch_df.filter("is_new").drop("is_new")) as new_df:
            # State is only saved when the batch is evaluated; force it in case the handler doesn't.
            new_df.count()
            handler(new_df, batch_tag)

    return foreach_batch(flagged_df, checkpoint, process_new_rows).outputMode("update")
