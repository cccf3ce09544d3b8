"""Trace logged changes back to their source records in the feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, to_date, unix_date

from rxledger.tables import ARRIVAL_ORDER


def daily_deliveries(records: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Count records per key and ``run_date``, keeping the latest arrival columns and ``fields``."""
    latest_record = max_by(struct(*ARRIVAL_ORDER, *fields), struct(*ARRIVAL_ORDER))
    daily = records.groupBy(
        "shortage_key", to_date("fetched_at").alias("run_date")
    ).agg(latest_record.alias("last"), count("*").alias("delivered_count"))
    return daily.select("shortage_key", "run_date", "last.*", "delivered_count")


def trace_changes(changes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """As-of join each change to its key's latest record through that date, and the latest before it.

    Either is null if ``daily_deliveries`` has no such record. Both inputs are already reduced to
    about one row per key and day, so they are combined in one shuffle however often a key appeared.
    """
    source_records = deliveries.select(
        col("run_date").alias("change_date"),
        "shortage_key",
        struct(*ARRIVAL_ORDER).alias("place"),
        "delivered_count",
    )
    change_log = changes.select("change_date", "shortage_key", "change_type")
    window = Window.partitionBy("shortage_key").orderBy("day")
    as_of_window, prior_window = (
        window.rangeBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    traced = (
        change_log.unionByName(source_records, allowMissingColumns=True)
        .withColumn("day", unix_date("change_date"))
        .select(
            *change_log.columns,
            F.max("place").over(as_of_window).alias("last"),
            F.max("place").over(prior_window).alias("previous"),
            F.sum("delivered_count")
            .over(window.rangeBetween(0, 0))
            .alias("delivered_count"),
        )
    )
    return traced.filter("change_type IS NOT NULL").selectExpr(
        *change_log.columns,
        "last.page_id",
        "last.pos",
        "last.fetched_at",
        "previous.page_id AS previous_page_id",
        "previous.pos AS previous_pos",
        "coalesce(delivered_count, 0) AS delivered_count",
    )
