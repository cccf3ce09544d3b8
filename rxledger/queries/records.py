"""The transformation steps from raw page to normalized record, each run over a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import feed_quality
from rxledger.operators.records import normalize, extract_page_records
from rxledger.queries.inputs import read_keyed_archive, read_raw_pages, read_input
from rxledger.tables import ARCHIVE, FEED_FIELDS, FIELDS


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw page's stored feed date, payload feed date, size and offset."""
    return feed_quality.page_metadata(read_raw_pages(spark, data_dir))


def explode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode raw pages into one row per record, with its position and its fields as strings."""
    records_df = extract_page_records(read_raw_pages(spark, data_dir))
    return records_df.select("page_id", "pos", "fetched_at", *FEED_FIELDS)


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the stable shortage key for each record in the raw log."""
    return extract_page_records(read_raw_pages(spark, data_dir)).select(
        "page_id", "pos", "shortage_key"
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the archive with its parsed value and frequency."""
    return feed_quality.profile_date_strings(read_input(spark, data_dir, ARCHIVE))


def fingerprint_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and content hash of each archived record, dropping duplicate rows."""
    records_df = normalize(read_keyed_archive(spark, data_dir))
    return records_df.select("page_id", "pos", "shortage_key", "record_hash").distinct()


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record in the raw log with its key, typed fields and content hash."""
    records_df = normalize(extract_page_records(read_raw_pages(spark, data_dir)))
    return records_df.select(
        "page_id", "pos", "fetched_at", "shortage_key", *FIELDS, "record_hash"
    )
