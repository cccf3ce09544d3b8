"""Convert feed responses to raw pages and explode pages into their elements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    try_variant_get,
    when,
)

from rxledger.functions.dates import parse_iso_date
from rxledger.functions.variants import as_text, is_object, parse_json_column
from rxledger.tables import FEED_FIELDS

# Possible response outcomes.
LANDED = "landed"
FAILURE_OUTCOMES = HTTP_ERROR, BAD_BODY, BAD_META = "http_error", "bad_body", "bad_meta"

_MAX_ID_SPAN = 1 << 40
# Schema of the page fields that are loaded.
_PAGE_SCHEMA = f"struct<results array<struct<{', '.join(f'{name} string' for name in FEED_FIELDS)}>>>"


def with_parsed_page(df: DataFrame, json_col: str, exact: bool = True) -> DataFrame:
    """Parse a JSON string column into the variant column ``page``; invalid JSON becomes null.

    JSON objects may contain duplicate keys, in which case the last value is used. By default Spark
    would drop the whole page, and this can only be changed through a session setting. Callers that
    do not read record values can pass ``exact=False`` to skip preserving exact numbers.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return parse_json_column(df, json_col, "page", _PAGE_SCHEMA, exact)


def page_results(element_type: str) -> Column:
    """Return the ``results`` array of ``page``, or null. Elements that fail the cast are null."""
    return try_variant_get("page", "$.results", f"array<{element_type}>")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome``: ``http_error``, ``bad_body``, ``bad_meta`` or ``landed``.

    Landed responses also get ``meta_last_updated`` (the feed's own date) and ``element_count``.
    """
    parsed = with_parsed_page(responses, "body", exact=False).select(
        *responses.columns,
        is_object("page").alias("is_page"),
        as_text("page", "$.meta.last_updated").alias("feed_date"),
        coalesce(array_size(page_results("struct<>")), lit(0)).alias("elements"),
    )
    feed_date = parse_iso_date("feed_date")
    outcome = (
        when(expr("http_status IS DISTINCT FROM 200"), HTTP_ERROR)
        .when(~col("is_page"), BAD_BODY)
        .when(isnotnull("feed_date") & isnull(feed_date), BAD_META)
        .otherwise(LANDED)
    )
    is_landed = col("outcome") == LANDED
    return parsed.withColumn("outcome", outcome).select(
        *responses.columns,
        "outcome",
        when(is_landed, feed_date).alias("meta_last_updated"),
        when(is_landed, col("elements").cast("bigint")).alias("element_count"),
    )


def to_raw_pages(landed: DataFrame, first_id: int) -> DataFrame:
    """Convert landed responses to raw log rows, with ids starting at ``first_id``.

    The ids may have gaps but preserve response order, which breaks ties in fetch time. Each id is
    ``response_id`` plus a constant, so payloads are not shuffled. Falls back to a sort if response
    ids are duplicated or span a range wide enough to exhaust the log's id space.
    """
    response_id = col("response_id")
    min_id, max_id, is_unique = (
        landed.agg(
            F.min(response_id),
            F.max(response_id),
            count_distinct(response_id) == count("*"),
        )
        .fillna(0)
        .first()
    )
    if is_unique and max_id - min_id < _MAX_ID_SPAN:
        id_offset = response_id - min_id
    else:
        landed = landed.orderBy(response_id)
        id_offset = monotonically_increasing_id()
    return landed.withColumns(
        {
            "id": id_offset + first_id,
            "fetched_at": col("requested_at"),
            "payload": col("body"),
        }
    )


def explode_elements(pages: DataFrame, element_type: str = "variant") -> DataFrame:
    """Explode page results to one row per ``element``, with ``page_id``, ``pos`` and fetch time."""
    return with_parsed_page(pages, "payload").select(
        col("id").alias("page_id"),
        "fetched_at",
        posexplode(page_results(element_type)).alias("pos", "element"),
    )
