"""Migrate a store to the current schema and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rxledger.operators.merge import upsert
from rxledger.sources.store import TableStore
from rxledger.tables import CLEAN, KPIS, LEDGER_TABLES, SNAPSHOTS


def migrate(store: TableStore, legacy_kpis: DataFrame | None = None) -> None:
    """Create missing tables and import legacy KPI history that predates the median column.

    Legacy rows get a null median. If a date exists in both, the stored row takes precedence, so the
    migration is idempotent.
    """
    for table in LEDGER_TABLES:
        store.create(table)
    if legacy_kpis is not None:
        store.replace(KPIS, upsert(legacy_kpis, store.read(KPIS), KPIS.key))


def bucket_by_key(store: TableStore, num_buckets: int) -> None:
    """Bucket the clean table and each daily snapshot into ``num_buckets`` files by key hash.

    The daily comparison and key checks on these tables then need no shuffle by key. The clean table
    and the two latest snapshots (the baselines for the next run and for a rerun) are rewritten
    immediately. Choose enough buckets to keep each file under a few hundred megabytes.
    """
    if num_buckets < 1:
        raise ValueError("there must be at least one bucket")
    for table in (CLEAN, SNAPSHOTS):
        store.bucket(table, num_buckets)
    latest_days = store.days(SNAPSHOTS)[-2:]
    store.replace(CLEAN, store.read(CLEAN))
    store.replace_days(SNAPSHOTS, store.read(SNAPSHOTS, latest_days), latest_days)
