"""Normalization helpers for free-text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
)

# Every character with the Unicode White_Space property. Spark's trim removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text."""
    return lower(strip(text))


def canonical_name(text: Column | str) -> Column:
    """Return the grouping key for a name: trimmed, lowercased, and null if blank."""
    return nullif(normalize_text(text), lit(""))


def char_ngrams(text: Column | str, size: int) -> Column:
    """Extract all overlapping character n-grams of length ``size``."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1)


def build_like_pattern(search_term: Column | str) -> Column:
    """Build the LIKE pattern for a name search, or null if the search term is blank.

    ``%`` and ``_`` remain wildcards and a backslash escapes the next character. Spark rejects a
    backslash before an ordinary character, so those backslashes are dropped.
    """
    pattern = concat(lit("%"), canonical_name(search_term), lit("%"))
    return regexp_replace(pattern, r"(\\[%_\\])|\\", "$1")
