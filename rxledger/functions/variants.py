"""JSON parsing with Spark's variant type, which distinguishes missing fields from null ones."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    create_map,
    expr,
    isnotnull,
    lit,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_variant_get,
    when,
)

from rxledger.functions import json_scanner

# Maps Spark variant type names to JSON type names. All other variant types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
    "BOOLEAN": "boolean",
}

# The sentinel is randomly generated at import time so it cannot collide with input data.
_END_MARKER = uuid4().hex


def parse_json_column(
    df: DataFrame, text_column: str, name: str, required_schema: str, exact: bool = True
) -> DataFrame:
    """Parse a JSON string column into the variant column ``name``, which is null for invalid JSON.

    Spark stops parsing after the first value and would accept ``{} junk``. To reject this, the text
    is wrapped in an array with an end marker and accepted only if the marker is the second element.

    Text that the parser rejects or would round falls back to ``json_scanner``; everything else is
    parsed once. The scanner preserves numbers of any length, but omits strings over 20 million
    bytes, keys over 50,000 bytes, and nesting beyond 990 levels. If an omission affects the part of
    the document covered by ``required_schema``, the result is null. With ``exact=False``, long
    numbers may be rounded, which avoids a regex scan of every row.
    """

    def build_unclosed_array(text: str) -> str:
        return f"""concat('[', {text}, ',"{_END_MARKER}"')"""

    def close_and_parse(unclosed_array: str) -> str:
        return f"try_parse_json(concat({unclosed_array}, ']'))"

    sanitized = json_scanner.flatten_deep_nesting(
        build_unclosed_array(json_scanner.sanitize_tokens(text_column))
    )
    required_json = f"to_json(try_variant_get(shrunk, '$[0]', '{required_schema}'))"
    is_lossy = json_scanner.has_lossy_number(text_column) if exact else "false"
    envelope = f"""coalesce(
        IF({is_lossy}, NULL, {close_and_parse(build_unclosed_array(text_column))}),
        transform(
            array({close_and_parse(sanitized)}),
            shrunk -> IF(contains({required_json}, '{json_scanner.OMITTED}'), NULL, shrunk)
        )[0]
    )"""
    has_end_marker = try_variant_get(name, "$[1]", "string") == _END_MARKER
    document = when(has_end_marker, try_variant_get(name, "$[0]", "variant"))
    return df.withColumn(name, expr(envelope)).withColumn(name, document)


def is_object(value: Column | str) -> Column:
    """Return whether a variant is a JSON object, without reading its fields."""
    return isnotnull(try_variant_get(value, "$", "struct<>"))


def restore_number_types(value: str, text: str) -> Column:
    """Replace each string-encoded number in a variant with 0; ``text`` is its string form."""
    marker = json_scanner.NUMBER_MARK
    zeroed = (
        f"""parse_json(regexp_replace(to_json({value}), '"{marker}[^"]*+"', '0'))"""
    )
    return expr(f"IF(contains({text}, '{marker}'), {zeroed}, {value})")


def json_type(value: str) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_map = create_map(*(lit(name) for pair in _JSON_TYPES.items() for name in pair))
    typed_value = restore_number_types(
        value, f"try_variant_get({value}, '$', 'string')"
    )
    top_level_type = substring_index(schema_of_variant(typed_value), "<", 1)
    return coalesce(try_element_at(type_map, top_level_type), lit("number"))


def restore_number_text(text: str) -> Column:
    """Restore the original number literals in text extracted from a parsed document."""
    return expr(json_scanner.restore_numbers(text))


def as_text(value: str, path: str = "$") -> Column:
    """Extract strings unchanged and other values as compact JSON; null if null or missing."""
    return restore_number_text(f"try_variant_get({value}, '{path}', 'string')")


def first_element_or_scalar(value: str) -> Column:
    """Return an array's first element (null if empty), or a non-array value itself, as text."""
    is_array = isnotnull(try_variant_get(value, "$", "array<struct<>>"))
    return when(is_array, as_text(value, "$[0]")).otherwise(as_text(value))
