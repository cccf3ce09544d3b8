"""Quality filtering by line frequency: remove lines repeated across many pages of a host."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from rxledger.llm.corpus import deduplicate_by_doc_id
from rxledger.operators.joins import skew_aware_join
from rxledger.scratch import materialize

_WHITESPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for flagging boilerplate lines and documents with too little remaining content.

    A line is removed if it occurs in more than ``max_documents`` of its host's documents. To cover
    small hosts, it is also removed if it occurs in more than ``max_share`` of them and in at least
    ``min_documents``. A document is flagged as ``depleted`` if no characters remain or the
    remaining fraction is below ``min_left``.
    """

    max_documents: int = 20
    max_share: float = 0.1
    min_documents: int = 4
    min_left: float = 0.5


def detect_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Return each document's boilerplate line numbers (``removed_lines``) and ``depleted`` flag.

    Lines are compared after lowercasing, removing punctuation and whitespace, and normalizing all
    numbers to one value. Lines with no letters or digits are only trimmed. ``n_lines``,
    ``line_chars`` and ``chars_left`` exclude blank lines, which are never removed, and leading and
    trailing whitespace. A line counts once per document. Only line hashes are shuffled, after
    map-side aggregation, and the join back handles skew from very frequent lines.

    Null and empty texts are flagged as depleted. Documents with a null host are grouped as one
    host. Rows with a null id are dropped, ids are deduplicated, and other columns are not read.
    """
    return _detect_boilerplate(_prepare_pages(docs, host_col), limits)


def strip_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove boilerplate lines and return ``doc_id`` and ``text`` for non-depleted documents."""
    pages_df = _prepare_pages(docs, host_col)
    retained_df = pages_df.join(
        _detect_boilerplate(pages_df, limits).filter("NOT depleted"), "doc_id"
    )
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    return retained_df.withColumn("lines", split("text", "\n")).select(
        "doc_id", text.alias("text")
    )


def _prepare_pages(docs: DataFrame, host_col: str) -> DataFrame:
    pages_df = deduplicate_by_doc_id(
        docs.select("doc_id", "text", col(host_col).alias("host"))
    )
    return pages_df.selectExpr(
        "doc_id", "coalesce(string(text), '') AS text", "xxhash64(string(host)) AS host"
    )


def _normalize_line(line: Column) -> Column:
    alphanumeric = regexp_replace(lower(line), r"[^\p{L}\p{N}]+", "")
    normalized = regexp_replace(alphanumeric, "[0-9]+", "0")
    return coalesce(nullif(normalized, lit("")), btrim(line, lit(_WHITESPACE)))


def _detect_boilerplate(
    pages_df: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    lines_df = pages_df.select(
        "doc_id", "host", posexplode(split("text", "\n")).alias("number", "raw")
    )
    lines_df = lines_df.select(
        "doc_id",
        "host",
        "number",
        length(btrim("raw", lit(_WHITESPACE))).alias("chars"),
        xxhash64("host", _normalize_line(col("raw"))).alias("line"),
    )
    lines_df = materialize(lines_df, "lines")

    host_counts_df = (
        lines_df.filter("number = 0").groupBy("host").agg(count("*").alias("pages"))
    )
    doc_freq_df = (
        lines_df.filter("chars > 0")
        .groupBy("host", "line")
        .agg(count_distinct("doc_id").alias("documents"))
    )
    doc_count = col("documents")
    candidates_df = doc_freq_df.filter(
        doc_count >= min(limits.min_documents, limits.max_documents + 1)
    )
    frequent_df = skew_aware_join(candidates_df, host_counts_df, "host").filter(
        (doc_count > limits.max_documents)
        | (doc_count > limits.max_share * col("pages"))
    )
    frequent_df = materialize(
        frequent_df.select("line", lit(True).alias("frequent")), "boilerplate"
    )

    is_boilerplate = col("frequent").isNotNull() & (col("chars") > 0)
    doc_stats_df = (
        skew_aware_join(lines_df, frequent_df, "line", "left")
        .groupBy("doc_id")
        .agg(
            count_if(col("chars") > 0).alias("n_lines"),
            sort_array(collect_list(when(is_boilerplate, col("number")))).alias(
                "removed_lines"
            ),
            F.sum("chars").alias("line_chars"),
            F.sum(when(is_boilerplate, 0).otherwise(col("chars"))).alias("chars_left"),
        )
    )
    remaining_chars = col("chars_left")
    is_depleted = (remaining_chars == 0) | (
        remaining_chars < limits.min_left * col("line_chars")
    )
    return doc_stats_df.withColumn("depleted", is_depleted)
