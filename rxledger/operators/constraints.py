"""Validate primary key and not-null constraints, which Parquet itself does not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from rxledger.tables import Table


class ConstraintViolation(ValueError):
    """Raised when rows have duplicate keys or nulls in key or required columns."""


def constraint_report(df: DataFrame, table: Table) -> DataFrame:
    """Return a one-row summary of the constraint violations in ``df`` for a keyed table.

    ``duplicate_keys`` counts the fully non-null keys that occur more than once, and
    ``surplus_rows`` the rows beyond the first of each. Only the key and required columns are read.
    """
    return _count_violations(df, table).select(
        lit(table.name).alias("dataset"),
        "row_count",
        "null_rows",
        "duplicate_keys",
        "surplus_rows",
        expr("null_rows = 0 AND duplicate_keys = 0 AS passed"),
    )


def enforce_constraints(df: DataFrame, table: Table) -> tuple[int, Any]:
    """Raise ``ConstraintViolation`` if ``df`` violates a constraint.

    Otherwise return the row count and the maximum value of the first key column.
    """
    [stats] = _count_violations(df, table).collect()
    if stats.null_rows or stats.duplicate_keys:
        raise ConstraintViolation(
            f"{table.name}: {stats.duplicate_keys} repeated keys, "
            f"{stats.null_rows} rows without a required value"
        )
    return stats.row_count, stats.highest_key


def _count_violations(df: DataFrame, table: Table) -> DataFrame:
    key_counts = df.groupBy(*table.key).agg(
        expr("count(*) AS copies"),
        expr(f"count_if({_any_null(table.key + table.required)}) AS null_rows"),
    )
    is_duplicate = f"copies > 1 AND NOT ({_any_null(table.key)})"
    return key_counts.selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "coalesce(sum(null_rows), 0) AS null_rows",
        f"count_if({is_duplicate}) AS duplicate_keys",
        f"coalesce(sum(IF({is_duplicate}, copies - 1, 0)), 0) AS surplus_rows",
        f"max({table.key[0]}) AS highest_key",
    )


def _any_null(columns: Sequence[str]) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns)
