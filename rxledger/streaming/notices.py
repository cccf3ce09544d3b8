"""Exactly-once notification streams for new versions, status alerts and watchlist matches.

Their state never expires, and none of them reads its own past output. Appends are tagged with the
batch ID, so a replayed batch adds no duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from rxledger.operators.episodes import new_alerts
from rxledger.operators.explorer import default_statuses, match_saved_filters
from rxledger.operators.records import (
    repartition_by_size,
    keep_last_per_group,
    deduplicate_daily,
    record_hash,
    with_parsed_dates,
)
from rxledger.scratch import cached
from rxledger.sources.store import TableStore
from rxledger.streaming.batches import (
    BatchTag,
    foreach_batch,
    foreach_deduplicated_batch,
)
from rxledger.tables import ARRIVAL_ORDER, FIELDS, Table

VERSIONS = Table(
    "shortage_versions", {"shortage_key": "string", **FIELDS, "record_hash": "string"}
)

ALERTS = Table(
    "status_alerts",
    {
        "shortage_key": "string",
        "alert_date": "date",
        "alert": "string",
        "status": "string",
        "days_since_previous": "bigint",
    },
)
LAST_ALERTS = Table("last_status_alerts", ALERTS.columns, key=("shortage_key",))

NOTIFICATIONS = Table(
    "watchlist_notifications",
    {
        "request_id": "bigint",
        "change_date": "date",
        "shortage_key": "string",
        "change_type": "string",
    },
)


def pass_new_versions(
    records: DataFrame, store: TableStore, checkpoint: str
) -> DataStreamWriter:
    """Append each distinct version of a shortage to ``VERSIONS`` the first time it is seen."""

    def append_versions(new_df: DataFrame, batch_tag: BatchTag) -> None:
        store.append(
            VERSIONS, new_df.withColumn("record_hash", record_hash()), batch_tag
        )

    versions_df = with_parsed_dates(records.select("shortage_key", *FIELDS))
    return foreach_deduplicated_batch(versions_df, checkpoint, append_versions)


def raise_status_alerts(
    records: DataFrame, store: TableStore, checkpoint: str
) -> DataStreamWriter:
    """Append to ``ALERTS`` when a shortage opens, closes or reopens.

    Each day's records must arrive together and in date order, because alerts are never retracted.
    """

    def process_batch(batch_df: DataFrame, batch_tag: BatchTag) -> None:
        with cached(deduplicate_daily(repartition_by_size(batch_df))) as daily_df:
            # Deduplicate first, or the semi join would broadcast each key once per day.
            batch_keys = daily_df.select("shortage_key").distinct()
            last_alerts = store.read(LAST_ALERTS).join(
                batch_keys, "shortage_key", "left_semi"
            )
            with cached(new_alerts(daily_df, last_alerts)) as alerts:
                store.append(ALERTS, alerts, batch_tag)
                store.upsert(
                    LAST_ALERTS,
                    keep_last_per_group(alerts, LAST_ALERTS.key, ["alert_date"]),
                )

    return foreach_batch(
        records.select("shortage_key", "status", *ARRIVAL_ORDER),
        checkpoint,
        process_batch,
    )


def notify_watchlists(
    changes: DataFrame,
    clean: DataFrame,
    saved_filters: DataFrame,
    store: TableStore,
    checkpoint: str,
) -> DataStreamWriter:
    """Append to ``NOTIFICATIONS`` for each saved filter that matches a changed shortage."""
    attributes_df = clean.select(
        "shortage_key", "status", "dosage_form", "generic_name"
    )
    status_defaults = default_statuses(clean)

    def append_notifications(new_df: DataFrame, batch_tag: BatchTag) -> None:
        enriched_df = new_df.join(attributes_df, "shortage_key")
        store.append(
            NOTIFICATIONS,
            match_saved_filters(enriched_df, saved_filters, status_defaults),
            batch_tag,
        )

    change_events = changes.select("change_date", "shortage_key", "change_type")
    return foreach_deduplicated_batch(change_events, checkpoint, append_notifications)


def notification_digest(notifications: DataFrame) -> DataFrame:
    """Count the affected shortages per saved filter, change date and change type."""
    return notifications.groupBy("request_id", "change_date", "change_type").agg(
        count("*").alias("key_count")
    )
