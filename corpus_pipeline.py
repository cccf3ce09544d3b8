"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input
columns, regardless of name. Every stage drops rows with a null ``doc_id``, deduplicates by
``doc_id``, treats null text as empty, reads text without truncation, and returns an empty result
for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from rxledger.llm import (
    decontamination,
    packing,
    queries,
    simhash,
    substrings,
    toxicity,
)
from rxledger.llm.corpus import read, deduplicate_by_doc_id
from rxledger.scratch import scratch_folder
from rxledger.sources.files import FileSystem


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on the labelled documents and drop those classified as toxic."""
    model = queries.train_toxicity_model(docs, read(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per SimHash cluster. All texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents that lose all words.

    ``n_chars``, if present, is recomputed for modified texts. Other rows are unchanged.
    """
    # Replace the original text with a not-null flag to avoid shuffling it again.
    original_df = (
        deduplicate_by_doc_id(docs).withColumn("text", isnotnull("text")).alias("old")
    )
    deduped_df = substrings.remove_repeats(docs).alias("new")
    is_changed = col("new.n_removed") > 0
    row = struct("old.*").withField("text", when(col("old.text"), col("new.text")))
    if "n_chars" in docs.columns:
        length = F.length("new.text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("old.n_chars"))
        )
    joined_df = original_df.join(deduped_df, col("old.doc_id") == col("new.doc_id"))
    all_words_removed = is_changed & (col("new.n_removed") == col("new.n_words"))
    return joined_df.filter(~all_words_removed).select(row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and its position in a training sequence."""
    return packing.pack_pieces(
        queries.compute_piece_checksums(docs), queries.CONTEXT_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is written as Parquet to the shared scratch directory and deleted once the
    next stage's output has been written.
    """
    docs = read(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        output_dir = scratch_folder(spark, name)
        result_df.write.parquet(output_dir)
        if previous_dir:
            FileSystem(spark, previous_dir).remove(previous_dir)
        docs = spark.read.schema(result_df.schema).parquet(output_dir)
        previous_dir = output_dir
    return docs
