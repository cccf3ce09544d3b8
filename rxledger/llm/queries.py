"""Queries that run each corpus operator with production settings on the tables in a folder."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    regexp_replace,
    sha2,
    to_json,
    transform,
    trim,
)

from rxledger.llm import (
    boilerplate,
    chat,
    decontamination,
    merkle,
    packing,
    prefix_forest,
    sharding,
    simhash,
    substrings,
    token_counts,
    token_shards,
    toxicity,
    whitening,
)
from rxledger.llm.corpus import read
from rxledger.llm.text_statistics import compute_text_statistics
from rxledger.llm.tokens import Vocabulary
from rxledger.llm.words import WHITESPACE_CHAR_CLASS
from rxledger.scratch import materialize, scratch_folder

CONTEXT_TOKENS = 4096
NUM_SHARDS = 16
TOXICITY_THRESHOLD = 0.3
NUM_NEIGHBOURS = 5
WHITENED_COMPONENTS = 4
_QUERY_ID_MODULUS = 50
_GRID_STEPS = 256
_PACKING_SEPARATOR_ID = 1
_END_OF_TEXT_ID = 49407


def load_word_vocabulary(
    end_id: int | None = None, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the word-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary(path, end_id, by_word=True)


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model, excluding the held-out labels."""
    return toxicity.train(docs, labels.filter(~is_held_out()))


def compute_piece_checksums(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit the context window and add a CRC-32 of the token ids."""
    pieces = packing.tokenize_and_split(
        docs, load_word_vocabulary(_PACKING_SEPARATOR_ID), CONTEXT_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed from the formatted output."""
    template = chat.ChatTemplate(train_when_rejected=True)
    lines = transform(
        chat.parse_turns(col("text"), template),
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    parsed_columns = {
        "lines": lines,
        "trained": chat.extract_loss_text(col("segments")),
    }
    return (
        chat.format_conversations(turns, template)
        .withColumns(parsed_columns)
        .selectExpr(
            "conv_id",
            "bigint(size(lines)) AS n_turns",
            "sha2(array_join(lines, ''), 256) AS turns_sha256",
            "bigint(length(trained)) AS loss_chars",
            "sha2(trained, 256) AS loss_sha256",
            "bigint(length(text)) AS formatted_chars",
            "rejected_at",
            "complete",
        )
    )


def compute_proof_digests(
    manifest_docs: DataFrame, current_docs: DataFrame
) -> DataFrame:
    """Check ``current_docs`` against a Merkle manifest of ``manifest_docs`` and hash each proof."""
    proofs = merkle.build_proofs(merkle.build_manifest(manifest_docs), current_docs)
    digest = sha2(array_join("proof.siblings", ""), 256)
    return proofs.withColumn("proof", digest).withColumnRenamed("proof", "proof_sha256")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    groups = simhash.find_near_duplicates(read(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards balanced by byte size.

    Changing the shard count recomputes all boundaries, so ``grown_shard`` is always null.
    """
    return sharding.assign_shards(
        read(spark, folder, "documents"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the match position."""
    docs = read(spark, folder, "documents")
    benchmark = read(spark, folder, "benchmark")
    return decontamination.find_leaks(docs, benchmark)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position."""
    pieces = compute_piece_checksums(read(spark, folder, "documents"))
    return packing.pack_pieces(pieces.drop("ids"), CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each document as ``kept`` unless too short, too repetitive or mostly boilerplate."""
    docs = read(spark, folder, "documents")
    base_failed = "(n_words < 20 OR 100 * n_repeat_words > 30 * n_words)"
    text_stats = compute_text_statistics(docs)
    return text_stats.join(boilerplate.detect_boilerplate(docs), "doc_id").selectExpr(
        *text_stats.columns,
        f"{base_failed} AS base_failed",
        f"NOT ({base_failed} OR depleted) AS kept",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "line_chars",
        "chars_left",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on labelled documents and return every document's toxicity score and toxic spans."""
    docs = read(spark, folder, "documents")
    scored = toxicity.score_documents(
        docs, train_toxicity_model(docs, read(spark, folder, "labels"))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        to_json("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and the kept text's hash."""
    normalized_text = trim(regexp_replace("text", f"[{WHITESPACE_CHAR_CLASS}]+", " "))
    deduplicated = substrings.remove_repeats(read(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def training_order_index(
    spark: SparkSession, folder: str, key: str = "epoch-0"
) -> DataFrame:
    """Write shuffled binary token shards to the shared scratch folder and return the slot index.

    Special token strings are encoded as plain text, so a document cannot inject an end-of-text id.
    """
    docs = read(spark, folder, "documents")
    output_dir = scratch_folder(spark, "token-shards")
    vocabulary = replace(load_word_vocabulary(_END_OF_TEXT_ID), literal_specials=True)
    return token_shards.write_training_shards(
        docs, vocabulary, output_dir, key, CONTEXT_TOKENS
    )


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents by token length, with the quantile and truncated total at each length."""
    lengths = token_counts.token_lengths(
        read(spark, folder, "documents"), load_word_vocabulary()
    )
    return token_counts.length_histogram(lengths)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each ``vec_id`` divisible by 50."""
    embeddings = read(spark, folder, "embeddings")
    query_embeddings = embeddings.filter(col("vec_id") % _QUERY_ID_MODULUS == 0)
    return prefix_forest.find_nearest_neighbours(
        embeddings, query_embeddings, NUM_NEIGHBOURS
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first four whitened components of each finite embedding.

    The whitener is fitted on the distinct quantized vectors. ``n`` is their count, ``deviation`` is
    the row's squared distance from their mean times ``n`` squared, and ``identity_error`` is
    measured on them after whitening.

    Duplicate rows and rows with a null id are whitened as usual, and vectors with a mismatched
    dimension get nulls. Other columns are not read. A table with zero variance returns no rows.
    """
    quantized = whitening.quantize_embeddings(
        read(spark, folder, "embeddings"), _GRID_STEPS
    )
    distinct_vectors = materialize(quantized.select("vector").distinct(), "grid-points")
    whitener = whitening.fit(distinct_vectors, WHITENED_COMPONENTS)
    deviation = whitening.grid_deviation(distinct_vectors, whitener.moments)
    whitened = whitening.whiten(quantized.withColumn("deviation", deviation), whitener)
    explained = lit(whitener.explained.tolist()).cast("array<double>")
    return whitened.select("*", posexplode(explained)).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(whitener.moments.count).cast("long").alias("n"),
        "deviation",
        get("whitened", "pos").alias("whitened"),
        col("col").alias("explained"),
        lit(whitening.identity_error(distinct_vectors, whitener)).alias(
            "identity_error"
        ),
    )
