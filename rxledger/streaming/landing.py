"""Streaming ingestion of feed responses into the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from rxledger.operators.pages import LANDED, to_raw_pages, classify_responses
from rxledger.scratch import cached
from rxledger.sources.store import TableStore
from rxledger.streaming.batches import BatchTag, foreach_batch
from rxledger.tables import RAW, RESPONSES, Table

REJECTED = Table("rejected_responses", {**RESPONSES.columns, "outcome": "string"})


def land_responses(
    responses: DataFrame, store: TableStore, checkpoint: str
) -> DataStreamWriter:
    """Append valid pages to the raw log, and all other responses to ``REJECTED``.

    The stream is unbounded, so unlike a single fetch it keeps ingesting after an empty page.
    """

    def write_batch(batch_df: DataFrame, batch_tag: BatchTag) -> None:
        is_valid = col("outcome") == LANDED
        with cached(batch_df):
            store.append(
                RAW,
                to_raw_pages(batch_df.filter(is_valid), store.next_id(RAW)),
                batch_tag,
            )
            store.append(REJECTED, batch_df.filter(~is_valid), batch_tag)

    return foreach_batch(classify_responses(responses), checkpoint, write_batch)


def response_outcomes(store: TableStore) -> DataFrame:
    """Return the ingestion outcome of every response in the raw log and ``REJECTED``."""
    landed_df = store.read(RAW).filter("response_id IS NOT NULL")
    return landed_df.select(
        "response_id",
        lit(LANDED).alias("outcome"),
        "meta_last_updated",
        "element_count",
    ).unionByName(
        store.read(REJECTED).select("response_id", "outcome"), allowMissingColumns=True
    )
