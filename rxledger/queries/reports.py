"""Reports by age, category, dosage form, drug and supplier."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxledger.functions.status import format_duration
from rxledger.operators import linkage, segments, sketches, suppliers
from rxledger.operators.records import keep_last_per_group
from rxledger.queries.inputs import (
    REPORT_DAY,
    read_keyed_archive,
    read_input,
    create_scratch_store,
)
from rxledger.tables import ARCHIVE, CHANGES, CLEAN, KPIS


def active_durations(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the age of each active shortage, in days and as a formatted label."""
    return segments.active_with_age(read_input(spark, data_dir, CLEAN), as_of).select(
        "shortage_key",
        "initial_posting_date",
        "duration_days",
        format_duration(col("duration_days")).alias("duration_label"),
    )


def kpis_by_segment(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute the headline KPIs per category and dosage form, with subtotals and a grand total."""
    return segments.segment_kpis(read_input(spark, data_dir, CLEAN), as_of)


def active_age_buckets(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Build an aging report of active shortages per dosage form."""
    return segments.age_buckets(read_input(spark, data_dir, CLEAN), as_of)


def longest_active_per_category(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the ten longest-running active shortages in each category."""
    return segments.get_oldest_active(read_input(spark, data_dir, CLEAN), as_of)


def category_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shortages under every category they list, not just the first."""
    return segments.category_exposure(
        keep_last_per_group(read_keyed_archive(spark, data_dir), CLEAN.key)
    )


def weekly_changes_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize new, resolved and updated shortages by week and category."""
    changes_df, clean_df = (
        read_input(spark, data_dir, table) for table in (CHANGES, CLEAN)
    )
    return segments.weekly_changes(changes_df, clean_df)


def kpi_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI history as a gap-filled daily series with seven-day rolling metrics."""
    return segments.rolling_trend(read_input(spark, data_dir, KPIS))


def company_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Summarize each supplier's active shortages, their age, affected drugs and recent resolutions."""
    clean_df, changes_df = (
        read_input(spark, data_dir, table) for table in (CLEAN, CHANGES)
    )
    return suppliers.build_scorecard(clean_df, changes_df, as_of)


def drug_supply_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the affected suppliers of each drug in shortage and report whether any supplier remains."""
    return suppliers.supply_risk(read_input(spark, data_dir, CLEAN))


def upcoming_discontinuations(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """List drugs with package discontinuations due within six months, with remaining supplier counts."""
    return suppliers.discontinuations(read_input(spark, data_dir, CLEAN), as_of)


def supply_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the supplier-drug graph of active shortages."""
    return suppliers.supply_components(read_input(spark, data_dir, CLEAN))


def supplier_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score suppliers by centrality in the supplier-drug graph of active shortages."""
    return suppliers.compute_criticality(read_input(spark, data_dir, CLEAN))


def link_shortage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link archive keys that refer to the same real-world shortage (entity resolution)."""
    return linkage.link_keys(read_keyed_archive(spark, data_dir))


def similar_drug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of generic names that are likely misspellings of each other."""
    return linkage.find_similar_names(read_input(spark, data_dir, CLEAN))


def approx_age_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail age of active notices per month and category."""
    return sketches.age_percentiles(read_keyed_archive(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 30-day and cumulative distinct shortage counts from stored sketches."""
    sketches_df = sketches.daily_key_sketches(read_keyed_archive(spark, data_dir))
    return sketches.estimate_distinct_keys(
        create_scratch_store(spark, data_dir).save("daily_key_sketches", sketches_df)
    )


def approx_frequent_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent drugs in the feed, with approximate counts."""
    return sketches.estimate_frequent_drugs(read_input(spark, data_dir, ARCHIVE))
