"""Feed data quality checks: missing pages, schema drift, invalid and conflicting records."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    schema_of_variant,
    struct,
    timestamp_diff,
    to_date,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

from rxledger.functions.dates import (
    is_unparseable_date,
    parse_feed_date,
    parse_iso_date,
)
from rxledger.functions.variants import (
    as_text,
    restore_number_text,
    is_object,
    json_type,
    restore_number_types,
)
from rxledger.operators.joins import sieve
from rxledger.operators.pages import (
    FAILURE_OUTCOMES,
    LANDED,
    classify_responses,
    explode_elements,
    page_results,
    with_parsed_page,
)
from rxledger.operators.records import normalize
from rxledger.tables import ARRIVAL_ORDER, DATE_FIELDS, FEED_FIELDS, PAGE_SIZE


def fetch_health(responses: DataFrame) -> DataFrame:
    """Summarize attempts, failures by type and retry delay for each page offset of a fetch.

    An offset with no successful response has a null delay and needs to be fetched again.
    """
    is_landed = col("outcome") == LANDED
    first_success_at = F.min(when(is_landed, col("requested_at")))
    return (
        classify_responses(responses)
        .groupBy("page_offset")
        .agg(
            count("*").alias("tries"),
            *(
                count_if(col("outcome") == name).alias(name)
                for name in (*FAILURE_OUTCOMES, LANDED)
            ),
            timestamp_diff("SECOND", F.min("requested_at"), first_success_at).alias(
                "delay_seconds"
            ),
        )
    )


def page_metadata(raw: DataFrame) -> DataFrame:
    """Extract ``feed_date``, ``page_offset`` and ``record_count`` from each page's payload.

    The offset is ``meta.skip`` if that is a non-negative multiple of the page size, otherwise null.
    """
    record_count = array_size(array_compact(page_results("struct<>")))
    pages = with_parsed_page(raw, "payload", exact=False).select(
        col("id").alias("page_id"),
        "run_date",
        "meta_last_updated",
        parse_iso_date(as_text("page", "$.meta.last_updated")).alias("feed_date"),
        coalesce(record_count, lit(0)).cast("bigint").alias("record_count"),
        try_variant_get("page", "$.meta.skip", "variant").alias("skip"),
    )
    skip = when(schema_of_variant("skip") == "BIGINT", col("skip").try_cast("bigint"))
    offset = when((skip >= 0) & (skip % PAGE_SIZE == 0), skip)
    return pages.withColumn("page_offset", offset).drop("skip")


def run_completeness(raw: DataFrame) -> DataFrame:
    """Count pages and records per run date, plus empty, offset-less, duplicate and missing pages."""
    metrics = {
        "page_count": "count(*)",
        "record_count": "sum(record_count)",
        "empty_pages": "count_if(record_count = 0)",
        "unplaced_pages": "count_if(page_offset IS NULL)",
        "repeated_pages": "count(page_offset) - count(DISTINCT page_offset)",
        "missing_offsets": (
            f"coalesce(max(page_offset) DIV {PAGE_SIZE} + 1, 0) - count(DISTINCT page_offset)"
        ),
        "feed_lag_days": "bigint(datediff(run_date, max(meta_last_updated)))",
    }
    return (
        page_metadata(raw)
        .groupBy("run_date")
        .agg(*(expr(sql_expr).alias(name) for name, sql_expr in metrics.items()))
    )


def detect_schema_drift(raw: DataFrame) -> DataFrame:
    """List every field name and JSON type in the records, with first and last seen dates."""
    fields = explode_elements(raw, "map<string, variant>").select(
        to_date("fetched_at").alias("day"),
        explode("element").alias("member_name", "value"),
    )
    return (
        fields.groupBy("member_name", json_type("value").alias("json_type"))
        .agg(
            count("*").alias("record_count"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
        .withColumn("is_known", col("member_name").isin(*FEED_FIELDS))
    )


def validate_elements(raw: DataFrame) -> DataFrame:
    """Return every page element as ``element_json``, with any validation failure ``reasons``."""
    record_schema = (
        "struct<" + ", ".join(f"{name}: variant" for name in FEED_FIELDS) + ">"
    )
    elements = explode_elements(raw).withColumn("spelled", to_json("element"))
    fields = try_variant_get(
        restore_number_types("element", "spelled"), "$", record_schema
    )
    with_types = elements.withColumn("member", fields).selectExpr(
        *elements.columns,
        *(f"string(member.{name}) AS {name}" for name in FEED_FIELDS),
        *(f"schema_of_variant(member.{name}) AS {name}_type" for name in FEED_FIELDS),
    )
    failures = array_compact(
        array(
            *(when(check, name) for name, check in _build_validation_checks().items())
        )
    )
    return with_types.select(
        "page_id",
        "pos",
        "fetched_at",
        restore_number_text("spelled").alias("element_json"),
        when(is_object("element"), failures)
        .otherwise(lit(["not_object"]))
        .alias("reasons"),
    )


def _build_validation_checks() -> dict[str, Column]:
    allowed_types = dict.fromkeys(FEED_FIELDS, "'STRING', 'VOID'")
    allowed_types["therapeutic_category"] += ", 'ARRAY<STRING>', 'ARRAY<VOID>'"
    type_errors = (
        f"{name}_type NOT IN ({types})" for name, types in allowed_types.items()
    )
    date_errors = (
        expr(f"{n}_type = 'STRING'") & is_unparseable_date(n) for n in DATE_FIELDS
    )
    return {
        "no_identity": expr("concat_ws('', package_ndc, generic_name) = ''"),
        "wrong_type": expr(" OR ".join(type_errors)),
        "bad_date": reduce(or_, date_errors),
    }


def profile_date_strings(records: DataFrame) -> DataFrame:
    """Return the count and parsed value of each distinct string in the four date fields."""
    date_strings = records.unpivot([], DATE_FIELDS, "field", "raw_text").dropna()
    return (
        date_strings.groupBy("field", "raw_text")
        .agg(count("*").alias("value_count"))
        .select(
            "field",
            "raw_text",
            parse_feed_date("raw_text").alias("parsed_date"),
            is_unparseable_date("raw_text").alias("failed"),
            "value_count",
        )
    )


def find_key_conflicts(records: DataFrame) -> DataFrame:
    """Find keys with conflicting content on the same day, and count the superseded records.

    Most keys appear once a day and are filtered out before any record is shuffled or normalized.
    The prefilter's few false positives have a single version and are dropped at the end. All later
    steps are aggregations, so a hot key is partially aggregated before each of their shuffles.
    """
    dated = records.withColumn("run_date", to_date("fetched_at"))
    dated = dated.withColumn("slot", xxhash64("shortage_key", "run_date"))
    duplicate_hashes = dated.groupBy("slot").count().filter("count > 1")
    candidates = normalize(sieve(dated, duplicate_hashes, "slot"))
    version_cols = ("run_date", "shortage_key", "record_hash", "status")
    versions = (
        candidates.select(*version_cols, *ARRIVAL_ORDER)
        .distinct()
        .groupBy(*version_cols)
        .agg(count("*").alias("copies"), F.max(struct(*ARRIVAL_ORDER)).alias("arrival"))
    )
    return (
        versions.groupBy("run_date", "shortage_key")
        .agg(
            F.sum("copies").alias("record_count"),
            count("*").alias("version_count"),
            count_distinct(struct("status")).alias("status_count"),
            max_by("record_hash", "arrival").alias("winning_hash"),
            (F.sum("copies") - max_by("copies", "arrival")).alias("overruled_count"),
        )
        .filter("version_count > 1")
    )
