"""Parsers for the feed's date formats, and helpers for date literals and filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    split,
    timestamp_add,
    try_to_date,
    unix_micros,
    when,
)

from rxledger.functions.text import strip

# Normalizes all numeric formats to year-month-day in one pass, since capture groups in unmatched
# alternatives are empty. The catch-all alternative turns other input into "--", an invalid date.
_NUMERIC_DATE_PATTERN = r"""(?sx) \A (?:
      (\d\d?) / (\d\d?) / ((?!0000)\d{4})                      # 3/4/2024
    | ((?!0000)\d{4}) (\d\d) (\d\d)                            # 20240304
    | ((?!0000)\d{4}) - (\d\d) - (\d\d) (?: [Tt\x20] .* )?     # 2024-03-04, 2024-03-04T23:30Z
    | .*
) \z"""
_YEAR_MONTH_DAY_REPLACEMENT = "$3$4$7-$1$5$8-$2$6$9"
_NAMED_MONTH_DATE_PATTERN = r"\A[A-Za-z]+ \d\d?, (?!0000)\d{4}\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_feed_date(text: Column | str, extra_formats: Iterable[str] = ()) -> Column:
    """Parse ``3/4/2024`` (month first), ``20240304``, ``2024-03-04`` or ``March 4, 2024``.

    The time after an ISO date is ignored, so a time zone never shifts the date. Invalid dates and
    other formats return null, unless a Spark datetime pattern in ``extra_formats`` parses them.
    """
    text = strip(text)
    return coalesce(
        regexp_replace(
            text, _NUMERIC_DATE_PATTERN, _YEAR_MONTH_DAY_REPLACEMENT
        ).try_cast("date"),
        when(text.rlike(_NAMED_MONTH_DATE_PATTERN), try_to_date(text, "MMMM d, yyyy")),
        *(try_to_date(text, fmt) for fmt in extra_formats),
    )


def is_unparseable_date(text: Column | str) -> Column:
    """Return whether the text is non-blank but cannot be parsed as a date; null for null input."""
    return (strip(text) != "") & isnull(parse_feed_date(text))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for anything else."""
    return regexp_extract(text, _ISO_DATE_PATTERN, 0).try_cast("date")


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, as stored in the tables."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def utc_literal(timestamp: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal. A naive ``timestamp`` is assumed to be in UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to UTC ``timestamp_ntz``. A cast would use the session time zone."""
    epoch = utc_literal(datetime(1970, 1, 1))
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def array_literal(values: Iterable[str], element_type: str) -> Column:
    """Build a date or timestamp array that is a single plan node regardless of its length."""
    joined = ",".join(values)
    return (split(lit(joined), ",") if joined else array()).cast(
        f"array<{element_type}>"
    )


def date_array_literal(days: Iterable[date]) -> Column:
    """Build an array literal from the given dates."""
    return array_literal((day.isoformat() for day in days), "date")


def date_map_literal(mapping: Mapping[date, date]) -> Column:
    """Build a date-to-date map literal."""
    return map_from_arrays(
        date_array_literal(mapping), date_array_literal(mapping.values())
    )


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """Build an IN predicate on a date column that supports partition pruning."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return expr(f"{column} IN ({date_literals})" if date_literals else "false")


def is_in_date_range(column: str, start_date: date, end_date: date) -> Column:
    """Build an inclusive date filter on a timestamp column that supports predicate pushdown."""
    start = datetime.combine(start_date, time.min)
    end = datetime.combine(end_date, time.max)
    return col(column).between(utc_literal(start), utc_literal(end))
