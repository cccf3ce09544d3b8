"""Feed volume and data quality metrics over sliding seven-day windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, to_date, window
from pyspark.sql.streaming import DataStreamWriter

from rxledger.functions.status import is_active, is_resolved
from rxledger.sources.store import TableStore
from rxledger.tables import Table

_COUNT_COLUMNS = ("record_count", "current_count", "resolved_count", "uncoded_count")

WEEKLY_COUNTS = Table(
    "weekly_feed_counts",
    {
        "window_start": "date",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        "last_fetched_at": "timestamp_ntz",
    },
)


def monitor_feed(
    records: DataFrame, store: TableStore, checkpoint: str
) -> DataStreamWriter:
    """Maintain ``WEEKLY_COUNTS``: one row per seven-day window, starting every midnight.

    Streaming state is one row per day, small enough to need no watermark, so late records are never
    dropped. Windows are summed from the daily counts to avoid copying each record into seven.
    """
    daily_counts = records.groupBy(to_date("fetched_at").alias("day")).agg(
        count("*").alias("record_count"),
        count_if(is_active()).alias("current_count"),
        count_if(is_resolved()).alias("resolved_count"),
        expr("count_if(coalesce(package_ndc, '') = '') AS uncoded_count"),
        F.max("fetched_at").alias("last_fetched_at"),
    )

    def write_weekly_counts(daily_df: DataFrame, _: int) -> None:
        weekly_df = daily_df.groupBy(window("last_fetched_at", "7 days", "1 day")).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
        store.replace(
            WEEKLY_COUNTS, weekly_df.withColumn("window_start", to_date("window.start"))
        )

    writer = daily_counts.writeStream.outputMode("complete")
    return writer.foreachBatch(write_weekly_counts).option(
        "checkpointLocation", checkpoint
    )
