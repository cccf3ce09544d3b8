"""Upserts into keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from rxledger.tables import ARRIVAL_ORDER, FIELDS


def upsert(target: DataFrame, batch: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Upsert all rows of ``batch`` into ``target`` on ``key_cols``, replacing matched rows in full.

    A column present on only one side is null in rows from the other side.
    """
    unmatched = target.join(
        batch.select(*key_cols), list(key_cols), "left_anti"
    ).select(*target.columns)
    return unmatched.unionByName(batch, allowMissingColumns=True)


def upsert_latest_records(clean: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert normalized records into the clean table so that ``update_date`` never decreases.

    Ties are broken by latest arrival. The stored row has null arrival columns, so any incoming
    record wins a tie with it. ``ingested_at`` becomes the last time the key was seen, regardless of
    which record is kept.
    """
    candidates = records.withColumn("ingested_at", col("fetched_at")).unionByName(
        clean, allowMissingColumns=True
    )
    latest = max_by(
        struct(*FIELDS, "record_hash"), struct("update_date", *ARRIVAL_ORDER)
    )
    latest_per_key = candidates.groupBy("shortage_key").agg(
        latest.alias("newest"), F.max("ingested_at").alias("ingested_at")
    )
    return latest_per_key.select("shortage_key", "newest.*", "ingested_at")
