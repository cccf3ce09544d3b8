"""Ad-hoc SQL over the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rxledger.sources.store import TableStore
from rxledger.tables import LEDGER_TABLES


def run_sql(
    store: TableStore, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run ``sql`` with each ledger table registered as a temporary view of the same name.

    ``parameters`` are bound to the ``:name`` markers, never interpolated into the SQL text.
    """
    for table in LEDGER_TABLES:
        store.read(table).createOrReplaceTempView(table.name)
    try:
        return store.spark.sql(sql, args=dict(parameters or {}))
    finally:
        # The query plan is already resolved. Drop the views, which go stale on the next write.
        for table in LEDGER_TABLES:
            store.spark.catalog.dropTempView(table.name)
