"""Search the clean table by status, dosage form and generic name.

A filter is disabled when its list is empty or its search text is blank. ``search`` applies one set
of filters with predicate pushdown; ``match_saved_filters`` evaluates a table of them in one join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    isnull,
    least,
    like,
    lit,
    lower,
    regexp_extract,
    struct,
    when,
)

from rxledger.functions.status import ACTIVE_STATUS, is_active
from rxledger.functions.text import char_ngrams, build_like_pattern
from rxledger.operators.dashboard import global_row_number

DISPLAY_ROW_LIMIT = 500


def default_statuses(clean: DataFrame) -> list[str]:
    """Return the default status filter: the active status if any row has it, otherwise empty."""
    return [] if clean.filter(is_active()).isEmpty() else [ACTIVE_STATUS]


def filter_values(clean: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose ``column`` is in ``values``, or all rows if ``values`` is empty."""
    return clean.filter(col(column).isin(*values)) if values else clean


def filter_name(clean: DataFrame, search_text: str | None) -> DataFrame:
    """Filter by a case-insensitive substring of the generic name; ``%`` and ``_`` are wildcards."""
    if not search_text:
        return clean
    pattern = build_like_pattern(lit(search_text))
    return clean.filter(isnull(pattern) | like(lower("generic_name"), pattern))


def search(
    clean: DataFrame,
    statuses: Sequence[str] | None = None,
    dosage_forms: Sequence[str] = (),
    search_text: str | None = None,
) -> DataFrame:
    """Return the rows that match all three filters. ``statuses=None`` uses ``default_statuses``."""
    statuses = default_statuses(clean) if statuses is None else statuses
    filtered = filter_values(clean, "status", statuses)
    return filter_name(
        filter_values(filtered, "dosage_form", dosage_forms), search_text
    )


def get_most_recent_rows(df: DataFrame, limit: int = DISPLAY_ROW_LIMIT) -> DataFrame:
    """Return the ``limit`` most recently ingested rows for display, breaking ties by key."""
    order = (desc("ingested_at"), "shortage_key")
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("sort_order", global_row_number(*order))
    )


def match_saved_filters(
    df: DataFrame, saved: DataFrame, defaults: Sequence[str]
) -> DataFrame:
    """Return each row once per saved filter that it matches, with that filter's ``request_id``.

    To avoid a cross join, each filter is indexed by a *term* that its matches must have: a trigram
    of its search text, falling back to a dosage form and then a status. Rows are exploded into
    their terms, an equi-join finds candidate pairs and the full predicate verifies them. A row has
    one status and one dosage form, so the join produces no duplicate pairs.
    """
    empty_array = array().cast("array<string>")
    indexed_filters = saved.select(
        "request_id",
        coalesce("statuses", lit(list(defaults)).cast("array<string>")).alias(
            "statuses"
        ),
        coalesce("dosage_forms", empty_array).alias("dosage_forms"),
        build_like_pattern("search_text").alias("pattern"),
    ).select(
        "*",
        # A non-literal LIKE pattern is recompiled for every row; plain substring searches skip it.
        expr(r"pattern RLIKE r'\A%*[^%_\\]*%*\z' AS is_plain"),
        expr("btrim(pattern, '%') AS plain_text"),
        explode(array_distinct(_filter_terms())).alias("term"),
    )
    return (
        df.withColumn("name", lower("generic_name"))
        .withColumn("term", explode(array_distinct(_row_terms())))
        .join(indexed_filters, "term")
        .filter(
            """(size(statuses) = 0 OR array_contains(statuses, status))
            AND (size(dosage_forms) = 0 OR array_contains(dosage_forms, dosage_form))
            AND (pattern IS NULL OR IF(is_plain, contains(name, plain_text), name LIKE pattern))"""
        )
        .select("request_id", *df.columns)
    )


def saved_filter_counts(clean: DataFrame, saved: DataFrame) -> DataFrame:
    """Return the match count, displayed row count and first displayed key for each saved filter."""
    staleness = expr("TIMESTAMP_NTZ '1970-01-01' - ingested_at AS staleness")
    preaggregated = clean.groupBy("status", "dosage_form", "generic_name").agg(
        count("*").alias("matches"),
        F.min(struct(staleness, "shortage_key")).alias("top"),
    )
    totals = (
        match_saved_filters(preaggregated, saved, default_statuses(clean))
        .unionByName(
            saved.selectExpr("request_id", "0L AS matches"), allowMissingColumns=True
        )
        .groupBy("request_id")
        .agg(F.sum("matches").alias("match_count"), F.min("top").alias("top"))
    )
    return totals.select(
        "request_id",
        "match_count",
        least("match_count", lit(DISPLAY_ROW_LIMIT)).alias("shown_count"),
        col("top.shortage_key").alias("top_key"),
    )


def _filter_terms() -> Column:
    trigram = regexp_extract("pattern", r"[^%_\\]{3}", 0)
    return when(trigram != "", array(trigram)).otherwise(expr("""CASE
                WHEN size(dosage_forms) > 0 THEN transform(dosage_forms, v -> 'form:' || v)
                WHEN size(statuses) > 0 THEN transform(statuses, v -> 'status:' || v)
                ELSE array('anything')
            END"""))


def _row_terms() -> Column:
    fallback_terms = expr(
        "array('form:' || dosage_form, 'status:' || status, 'anything')"
    )
    return concat(char_ngrams(coalesce("name", lit("")), 3), fallback_terms)
