"""Status expressions for counts, shortage age and change log classification."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    datediff,
    format_number,
    isnull,
    lit,
    replace,
    when,
)

# Status values used in counts. Matching is case- and whitespace-sensitive.
ACTIVE_STATUS = "Current"
RESOLVED_STATUS = "Resolved"

# Change types recorded in the change log.
NEW = "NEW"
RESOLVED = "RESOLVED"
UPDATED = "UPDATED"
CHANGE_TYPES = (NEW, RESOLVED, UPDATED)

DAYS_PER_YEAR = 365.25


def is_active(status_col: str = "status") -> Column:
    """Return whether the shortage is active; never null."""
    return col(status_col).eqNullSafe(ACTIVE_STATUS)


def is_resolved(status_col: str = "status") -> Column:
    """Return whether the shortage is resolved; never null."""
    return col(status_col).eqNullSafe(RESOLVED_STATUS)


def active_age_days(as_of: Column | date) -> Column:
    """Return days since a shortage was first posted, or null if inactive or not yet posted."""
    age = datediff(lit(as_of), "initial_posting_date").cast("bigint")
    return when(is_active() & (age >= 0), age)


def change_type(old_hash: Column, old_status: Column) -> Column:
    """Classify a row's ``record_hash`` and ``status`` against its baseline; null if unchanged.

    A null ``old_hash`` means the key has no baseline. Resolution is matched more loosely than in
    the counts: any change to a status containing "resolved" (case-insensitive) qualifies.
    """
    status = col("status")
    return (
        when(isnull(old_hash), NEW)
        .when(~status.eqNullSafe(old_status) & status.ilike("%resolved%"), RESOLVED)
        .when(col("record_hash") != old_hash, UPDATED)
    )


def format_duration(days: Column) -> Column:
    """Format a day count as ``1,234.5 days (3.4 yrs)``, or as an em dash if null."""
    days = days.cast("double")
    years = replace(format_number(days / DAYS_PER_YEAR, 1), lit(","))
    label = concat(format_number(days, 1), lit(" days ("), years, lit(" yrs)"))
    return coalesce(label, lit("—"))
