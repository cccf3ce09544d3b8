"""Jobs that build derived tables from the raw log and the snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from rxledger.operators.feed_quality import validate_elements
from rxledger.operators.snapshots import compact, snapshot_calendar
from rxledger.sources.store import TableStore
from rxledger.tables import SNAPSHOTS


def quarantine(store: TableStore, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write page elements to ``validated_elements`` and return the accepted and quarantined rows.

    Both keep each element's origin and JSON text. A single write partitions them by ``verdict``.
    """
    elements = validate_elements(pages).withColumn(
        "verdict", when(size("reasons") == 0, "accepted").otherwise("quarantined")
    )
    stored = store.save("validated_elements", elements, split_by="verdict")
    is_accepted = col("verdict") == "accepted"
    return stored.filter(is_accepted).drop("reasons"), stored.filter(~is_accepted)


def compact_snapshots(store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Write and return ``snapshot_ranges`` and ``snapshot_dates``, a lossless compaction."""
    snapshots = store.read(SNAPSHOTS)
    calendar = store.save("snapshot_dates", snapshot_calendar(snapshots))
    return store.save("snapshot_ranges", compact(snapshots, calendar)), calendar
