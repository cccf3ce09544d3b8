"""Compute global running totals without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct

from rxledger.scratch import materialize


def with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each named amount. ``order_by`` must have no ties.

    Rows are range-partitioned by the full sort key, so even a heavily skewed value in its first
    column is split across partitions. Only the totals, one row per partition, are processed in a
    single task and broadcast. ``df`` is evaluated twice, once to sample the range boundaries.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    totals = partitioned.groupBy("_range").agg(
        *(F.sum(x).alias(name) for name, x in amounts.items())
    )
    global_window = Window.orderBy("_range")
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    base_offsets = struct(
        *(
            _exclusive_prefix_sum(col(name), global_window).alias(name)
            for name in amounts
        )
    )
    with_base = partitioned.join(
        broadcast(totals.select("_range", base_offsets.alias("_base"))), "_range"
    )
    offsets = {
        name: col("_base")[name] + _exclusive_prefix_sum(x, partition_window)
        for name, x in amounts.items()
    }
    return with_base.withColumns(offsets).drop("_range", "_base")


def _exclusive_prefix_sum(amount: Column, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(amount).over(cumulative_window) - amount
