"""Key generation, deduplication, normalization and hashing of feed records.

Key generation is cheap and normalization is expensive, so jobs assign keys to all records,
deduplicate them and normalize only the remaining rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    get,
    is_variant_null,
    max_by,
    row_number,
    struct,
    to_date,
    when,
    xxhash64,
)

from rxledger.functions.dates import parse_feed_date
from rxledger.functions.identity import DESCRIPTIVE_FIELDS, fingerprint, shortage_key
from rxledger.functions.variants import (
    as_text,
    restore_number_text,
    first_element_or_scalar,
)
from rxledger.operators.pages import explode_elements
from rxledger.tables import ARRIVAL_ORDER, DATE_FIELDS, FEED_FIELDS, FIELDS

# Represents an explicit JSON null in a key. A missing field contributes nothing to the key.
_NULL_KEY_PLACEHOLDER = "none"

# Session config key for pipe-separated Spark date patterns, such as "MMM d, yyyy|d.M.yyyy".
EXTRA_DATE_PATTERNS_CONF = "spark.rxledger.datePatterns"


def extract_page_records(pages: DataFrame) -> DataFrame:
    """Extract JSON objects from raw pages, with origin, ``shortage_key`` and fields as strings."""
    field_types = dict.fromkeys(FEED_FIELDS, "string")
    field_types.update(
        dict.fromkeys((*DESCRIPTIVE_FIELDS, "therapeutic_category"), "variant")
    )
    fields_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in field_types.items())
    records = explode_elements(pages, f"struct<{fields_ddl}>").filter(
        "element IS NOT NULL"
    )

    text_exprs = {name: as_text(name) for name in DESCRIPTIVE_FIELDS}
    key_parts = [
        when(is_variant_null(name), _NULL_KEY_PLACEHOLDER).otherwise(text_expr)
        for name, text_expr in text_exprs.items()
    ]
    return records.select("page_id", "pos", "fetched_at", "element.*").withColumns(
        {
            **{
                name: restore_number_text(name)
                for name, dtype in field_types.items()
                if dtype == "string"
            },
            **text_exprs,
            "therapeutic_category": first_element_or_scalar("therapeutic_category"),
            "shortage_key": shortage_key(restore_number_text("package_ndc"), key_parts),
        }
    )


def extract_archive_records(archive: DataFrame) -> DataFrame:
    """Conform archived rows to ``extract_page_records`` output, plus the full ``categories`` list."""
    key_parts = [col(name) for name in DESCRIPTIVE_FIELDS]
    return archive.withColumns(
        {
            "categories": col("therapeutic_category"),
            "therapeutic_category": get("therapeutic_category", 0),
            "shortage_key": shortage_key(col("package_ndc"), key_parts),
        }
    )


def with_parsed_dates(records: DataFrame) -> DataFrame:
    """Parse the date fields using the default patterns and any in ``EXTRA_DATE_PATTERNS_CONF``."""
    conf_value = records.sparkSession.conf.get(EXTRA_DATE_PATTERNS_CONF, "")
    extra_patterns = list(filter(None, conf_value.split("|")))
    return records.withColumns(
        {name: parse_feed_date(name, extra_patterns) for name in DATE_FIELDS}
    )


def normalize(records: DataFrame) -> DataFrame:
    """Parse the dates of keyed records and add ``record_hash``. No record is rejected."""
    return with_parsed_dates(records).withColumn("record_hash", record_hash())


def record_hash() -> Column:
    """Return the content hash of a normalized row."""
    return fingerprint({"shortage_key": "string", **FIELDS})


def repartition_by_size(records: DataFrame) -> DataFrame:
    """Rebalance into bounded-size partitions before running ``keep_last_per_group`` on full records.

    An archive file split decompresses to about twenty times its size, all of which would be sorted
    in one task. Adaptive query execution (AQE) sizes these partitions by shuffle bytes instead.
    Partitioning by the key's hash rather than the key lets AQE still split skewed partitions.
    """
    hashed = records.withColumn("portion", xxhash64("shortage_key"))
    return hashed.hint("rebalance", "portion").drop("portion")


def keep_last_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the last row of each group by ``order_cols``, with nulls ranking lowest.

    Spark also applies the rank limit before the shuffle, so each input partition emits one row per
    group, even for a hot key. This requires sorting the partition; see ``repartition_by_size``.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        *(desc(name) for name in order_cols)
    )
    ranked = df.withColumn("recency", row_number().over(window))
    return ranked.filter("recency = 1").drop("recency")


def deduplicate_daily(records: DataFrame) -> DataFrame:
    """Keep the latest record per key and ``run_date``, as a daily run would."""
    dated = records.withColumn("run_date", to_date("fetched_at"))
    return keep_last_per_group(dated, ["shortage_key", "run_date"])


def get_latest_daily_records(records: DataFrame) -> DataFrame:
    """Return the normalized output of ``deduplicate_daily``."""
    return normalize(deduplicate_daily(records))


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each key's latest record, normalized, with the key's record count as ``deliveries``.

    This is an aggregation, so it also runs on a stream, where it keeps one record per key as state.
    """
    latest_record = max_by(struct("fetched_at", *FIELDS), struct(*ARRIVAL_ORDER))
    latest_per_key = records.groupBy("shortage_key").agg(
        latest_record.alias("last"), count("*").alias("deliveries")
    )
    return normalize(latest_per_key.select("shortage_key", "last.*", "deliveries"))
