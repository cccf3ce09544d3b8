"""Token totals, length quantiles and truncation losses, computed from an exact length histogram."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from rxledger.llm.corpus import Columns, map_texts, select_texts
from rxledger.llm.offsets import with_offsets
from rxledger.llm.tokens import Vocabulary
from rxledger.scratch import materialize


def token_lengths(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's ``length`` in tokens.

    Null text is treated as empty. Rows with a null id are dropped, documents are deduplicated by
    id, and other columns are not read.
    """
    encode = vocabulary.encoder(docs.sparkSession)

    def count_tokens(chunk: pa.RecordBatch) -> Columns:
        return {"doc_id": chunk["doc_id"], "length": encode(chunk["text"])[1]}

    return map_texts(select_texts(docs), count_tokens, "doc_id long, length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct non-null ``length``, with ``n_docs`` and cumulative totals.

    ``docs_at_least`` and ``tokens_at_least`` cover the documents of that length or more.
    ``quantile`` is the fraction of documents of that length or less, and ``truncated_tokens`` is
    how many of ``total_tokens`` remain after truncating to that length. A corpus of T tokens has
    at most sqrt(2T) + 1 distinct lengths; an empty corpus produces no rows.
    """
    counts = (
        lengths.dropna(subset="length")
        .groupBy("length")
        .agg(count("*").alias("n_docs"))
    )
    counts = materialize(counts, "lengths")
    n_docs = col("n_docs")
    n_tokens = col("length") * col("n_docs")
    total_docs, total_tokens = (
        lit(total).cast("long")
        for total in counts.agg(F.sum(n_docs), F.sum(n_tokens)).first()
    )
    cumulative = with_offsets(
        counts, [desc("length")], longer_docs=n_docs, longer_tokens=n_tokens
    )
    longer_docs = col("longer_docs")
    longer_tokens = col("longer_tokens")
    return cumulative.select(
        "length",
        "n_docs",
        (longer_docs + n_docs).alias("docs_at_least"),
        (longer_tokens + n_tokens).alias("tokens_at_least"),
        ((total_docs - longer_docs) / total_docs).alias("quantile"),
        (total_tokens - longer_tokens + longer_docs * col("length")).alias(
            "truncated_tokens"
        ),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``length`` covering each ``share`` of documents, or null if none does."""
    quantiles = (
        struct(
            lit(float(probability)).alias("share"),
            F.min(when(col("quantile") >= probability, col("length"))).alias("length"),
        )
        for probability in probabilities
    )
    return histogram.agg(array(*quantiles).alias("answers")).select(inline("answers"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and the tokens kept and lost for each context ``limit``."""
    limit_stats = []
    for limit in limits:
        longer_docs, longer_tokens = (
            zeroifnull(F.max(when(col("length") > limit, col(suffix_sum))))
            for suffix_sum in ("docs_at_least", "tokens_at_least")
        )
        tokens_lost = longer_tokens - longer_docs * limit
        limit_stats.append(
            struct(
                lit(limit).cast("long").alias("limit"),
                longer_docs.alias("docs_cut"),
                (zeroifnull(F.max("total_tokens")) - tokens_lost).alias("tokens_kept"),
                tokens_lost.alias("tokens_lost"),
            )
        )
    return histogram.agg(array(*limit_stats).alias("answers")).select(inline("answers"))
