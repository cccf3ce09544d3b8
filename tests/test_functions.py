"""Tests that validate column expressions against Python's standard library."""

import hashlib
import json
from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from rxledger.functions.dates import parse_feed_date
from rxledger.functions.identity import canonical_json, fingerprint
from rxledger.functions.status import change_type, format_duration
from rxledger.functions.text import WHITESPACE, canonical_name
from rxledger.tables import Table
from tests.support import frame


def evaluate(spark, expression, schema, rows):
    input_df = frame(
        spark, Table("inputs", schema), (dict(zip(schema, row)) for row in rows)
    )
    return [value for (value,) in input_df.select(expression).collect()]


def test_whitespace_matches_python_except_ascii_separators():
    python_whitespace = {
        chr(code_point) for code_point in range(0x110000) if chr(code_point).isspace()
    }
    assert set(WHITESPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_canonical_name_strips_and_lowercases_by_unicode_rules(spark):
    names = [
        f"{WHITESPACE}A  B{WHITESPACE}",
        "İSTANBUL",
        "ΟΔΟΣ",
        "ÉPI",
        WHITESPACE,
        "",
        None,
    ]
    actual = evaluate(spark, canonical_name("name"), {"name": "string"}, zip(names))
    assert actual == [(name or "").strip().lower() or None for name in names]


def test_parse_feed_date_handles_valid_and_invalid_formats(spark):
    valid_inputs = [
        *(
            "03/04/2024",
            "3/4/2024",
            "2024-03-04",
            "20240304",
            "March 4, 2024",
            "mARCH 04, 2024",
        ),
        *(
            "2024-03-04T23:30:00-05:00",
            "2024-03-04t1",
            "2024-03-04 x\ny",
            "\t3/4/2024\xa0",
        ),
    ]
    invalid_inputs = [
        *(
            None,
            "",
            "TBD",
            "02/30/2024",
            "2023-02-29",
            "February 30, 2024",
            "13/04/2024",
            "3/4/24",
        ),
        *(
            "2024-3-4",
            "2024",
            "2024-03",
            "Mar 4, 2024",
            "03/04/2024 10:00",
            "2024-03-04x",
        ),
        *(
            "0000-01-01",
            "May 1, 0000",
            "202403041",
            "٣/٤/٢٠٢٤",
            "+2024-03-04",
            "3/4 /2024",
        ),
    ]
    expected = dict.fromkeys(valid_inputs, date(2024, 3, 4)) | dict.fromkeys(
        invalid_inputs
    )
    expected |= {
        "1/1/0001": date.min,
        "99991231": date.max,
        "October 10, 1582": date(1582, 10, 10),
    }
    actual = evaluate(spark, parse_feed_date("text"), {"text": "string"}, zip(expected))
    assert dict(zip(expected, actual)) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.none() | st.text(), st.none() | st.dates()), min_size=30))
@example(
    [("".join(map(chr, range(300))), None), ("😀 \\u00E9 ￿", date.min), ("x\n", None)]
)
def test_fingerprint_matches_sha256_of_python_sorted_json(spark, rows):
    schema = {"text": "string", "day": "date"}
    json_and_hash = array(canonical_json(schema), fingerprint(schema))
    json_strings = [
        json.dumps(dict(zip(schema, row)), sort_keys=True, default=str) for row in rows
    ]
    expected = [
        [text, hashlib.sha256(text.encode()).hexdigest()] for text in json_strings
    ]
    assert evaluate(spark, json_and_hash, schema, rows) == expected


def test_format_duration_matches_python_rounding(spark):
    days = [0.0, 0.05, 0.15, 0.25, 0.35, 1234.45, 1234.5, 91.3125, 999.96, 1e6, None]
    expected = [
        "—" if d is None else f"{d:,.1f} days ({d / 365.25:.1f} yrs)" for d in days
    ]
    assert (
        evaluate(spark, format_duration(col("d")), {"d": "double"}, zip(days))
        == expected
    )


@pytest.mark.parametrize(
    "old_hash, old_status, status, expected",
    [
        (None, None, "Resolved", "NEW"),
        ("other", "Current", "Resolved", "RESOLVED"),
        ("other", None, "resolved", "RESOLVED"),
        ("other", "Current", "Unresolved", "RESOLVED"),
        ("other", "Resolved", "RESOLVED", "RESOLVED"),
        ("other", "Resolved", "Resolved", "UPDATED"),
        ("other", "Resolved", "Current", "UPDATED"),
        ("other", "Current", None, "UPDATED"),
        ("same", "Current", "Current", None),
    ],
)
def test_classify_change(spark, old_hash, old_status, status, expected):
    schema = dict.fromkeys(
        ("old_hash", "old_status", "status", "record_hash"), "string"
    )
    change_expr = change_type(col("old_hash"), col("old_status"))
    assert evaluate(
        spark, change_expr, schema, [(old_hash, old_status, status, "same")]
    ) == [expected]
