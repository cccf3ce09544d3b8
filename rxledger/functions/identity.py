"""Stable keys and content fingerprints for shortage records.

Both are stored and compared across years of history, so their byte-level form must never change.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    expr,
    lit,
    sha1,
    sha2,
    when,
)

from rxledger.functions.text import normalize_text

# Fields that identify a notice with no package code, in hashing order.
DESCRIPTIVE_FIELDS = (
    "generic_name",
    "dosage_form",
    "initial_posting_date",
    "company_name",
)

# Characters that need no JSON escaping: printable ASCII except the double quote and backslash.
_JSON_SAFE_CHAR_PATTERN = r"[ !#-\[\]-~]"

# Splits a string into runs of safe characters and single unsafe characters. An unsafe character
# gets its two-character JSON escape if it has one, or else four hex digits per UTF-16 code unit.
_JSON_ESCAPE_SQL = r"""array_join(transform(
    regexp_extract_all({text}, r'{plain}++|(?s).', 0),
    piece -> CASE
        WHEN piece IN ('"', '\\') THEN '\\' || piece
        WHEN piece >= ' ' AND ascii(piece) < 127 THEN piece
        ELSE CASE ascii(piece)
            WHEN 8 THEN r'\b' WHEN 9 THEN r'\t' WHEN 10 THEN r'\n'
            WHEN 12 THEN r'\f' WHEN 13 THEN r'\r'
            ELSE regexp_replace(lower(hex(encode(piece, 'UTF-16BE'))), '....', r'\\u$0')
        END
    END), '')"""


def shortage_key(package_code: Column, descriptive_cols: Sequence[Column]) -> Column:
    """Build the key ``ndc:<package code>``, falling back to ``hash:<digest of the description>``.

    ``descriptive_cols`` holds the raw text of ``DESCRIPTIVE_FIELDS``; nulls are treated as empty.
    """
    hash_input = normalize_text(
        array_join(array(*descriptive_cols), "|", null_replacement="")
    )
    # Spark knows that concat_ws is non-nullable, so a join on the key does not evaluate it twice.
    ndc_key = concat_ws(":", lit("ndc"), package_code)
    return when(package_code != "", ndc_key).otherwise(
        concat_ws(":", lit("hash"), sha1(hash_input))
    )


def fingerprint(columns: Mapping[str, str]) -> Column:
    """Return the SHA-256 of ``canonical_json``. Hashes match if and only if all columns match."""
    return sha2(canonical_json(columns), 256)


def canonical_json(columns: Mapping[str, str]) -> Column:
    """Serialize columns (a name-to-type mapping) as an ASCII JSON object of strings and nulls.

    The output matches Python's ``json.dumps(..., sort_keys=True, default=str)``.
    """
    members = (
        f"""'"{name}": ', {_json_value_sql(name, columns[name])}"""
        for name in sorted(columns)
    )
    return expr("concat('{', " + ", ', ', ".join(members) + ", '}')")


def _json_value_sql(name: str, data_type: str) -> str:
    value_sql = f"string({name})"
    if data_type == "string":
        # Most values need no escaping. An anchored match is much faster than an unsafe-char search.
        escaped_sql = _JSON_ESCAPE_SQL.format(text=name, plain=_JSON_SAFE_CHAR_PATTERN)
        value_sql = rf"IF({name} RLIKE r'\A{_JSON_SAFE_CHAR_PATTERN}*+\z', {name}, {escaped_sql})"
    return f"""coalesce(concat('"', {value_sql}, '"'), 'null')"""
