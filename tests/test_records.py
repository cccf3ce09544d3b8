"""Tests for key derivation, page parsing and stored row fingerprints."""

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from rxledger.functions import json_scanner
from rxledger.operators.feed_quality import detect_schema_drift, validate_elements
from rxledger.operators.ledger_quality import check_fingerprint_integrity
from rxledger.operators.pages import classify_responses
from rxledger.operators.records import extract_page_records
from rxledger.sources.parquet import read_table
from rxledger.tables import CLEAN, RAW, RESPONSES
from tests.support import frame, make_raw_page, make_response, collect_sorted_rows


def collect_column_values(spark, results, column):
    records_df = extract_page_records(
        frame(spark, RAW, [make_raw_page(1, "2024-03-01", results)])
    )
    return [value for _, value in collect_sorted_rows(records_df, "pos", column)]


def test_keys_distinguish_null_fields_from_missing_fields(spark):
    heparin = {"package_ndc": "", "generic_name": " Heparin", "company_name": "Acme "}
    results = [heparin | {"dosage_form": None}, heparin, {}]
    results += [{"package_ndc": " aB"}, {"package_ndc": 7}]
    assert collect_column_values(spark, results, "shortage_key") == [
        "hash:a0e26414afb0570415624fe88fb42e7b3dc47ce4",
        "hash:8c288286d520f74f4d4b7e7ef8349d86591cccfb",
        "hash:98c4b7d37a4c63c3f69f7a0f794fb8a9187549ef",
        "ndc: aB",
        "ndc:7",
    ]


def test_category_is_first_array_element_or_scalar(spark):
    values = [["x", "y"], "x", [], [None, "y"], '["x"]', None, [["x"]]]
    results = [{"therapeutic_category": value} for value in values]
    expected = ["x", "x", None, None, '["x"]', None, '["x"]']
    assert collect_column_values(spark, results, "therapeutic_category") == expected


def test_positions_count_skipped_elements(spark):
    assert collect_column_values(spark, [None, {}, "{}", [{}], {}], "pos") == [1, 4]


def test_duplicate_json_keys_use_last_value(spark):
    payload = '{"results": [{"status": "Current", "status": "Resolved"}]}'
    raw_df = frame(
        spark, RAW, [{"id": 1, "fetched_at": datetime(2024, 3, 1), "payload": payload}]
    )
    assert collect_sorted_rows(extract_page_records(raw_df), "status") == [
        ("Resolved",)
    ]


def collect_response_outcomes(spark, bodies):
    responses_df = frame(
        spark, RESPONSES, (make_response(n, 0, body) for n, body in enumerate(bodies))
    )
    return [
        outcome
        for _, outcome in collect_sorted_rows(
            classify_responses(responses_df), "response_id", "outcome"
        )
    ]


def test_rejects_trailing_content_after_json_object(spark):
    # Synthetic pages, deliberately corrupted for this test.
    suffixes = [',"x":1', "}]<html>502", "]", ",1", ',"x"]', "{}", " \n"]
    assert collect_response_outcomes(
        spark, ['{"results": [{}]}' + suffix for suffix in suffixes]
    ) == ["bad_body"] * 6 + ["landed"]


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@given(st.text('{}[],:"\\ 0-.e\n', max_size=3), st.integers(0, 2))
@settings(deadline=None, max_examples=25)
def test_mutated_page_lands_iff_it_is_valid_json_object(
    spark, inserted_text, removed_count
):
    page = '{"results": [{"a": "b\\"", "c": -10.5e1}, null], "d": {}}'
    bodies = [
        page[:pos] + inserted_text + page[pos + removed_count :]
        for pos in range(len(page) + 1)
    ]
    assert [
        outcome == "landed" for outcome in collect_response_outcomes(spark, bodies)
    ] == list(map(is_json_object, bodies))


def test_scanner_does_not_change_json_validity(spark, monkeypatch):
    monkeypatch.setattr(json_scanner, "_LAYER_DEPTH", 3)
    monkeypatch.setattr(json_scanner, "_MAX_NAME", 6)
    monkeypatch.setattr(json_scanner, "_MAX_STRING", 6)
    page = '{"a": [1.0, {"b]\\"[[": [[[2.0], "long \\n"], {}], "c": [[[[[3e400]]]]]}], "d": [[0]]}'
    # Synthetic pages, deliberately corrupted for this test.
    insertions = [*'{}[],:"\\ 0e\n', "", "1.0", "[]", "][", "1.0:", '"x":']
    bodies = [
        page[:pos] + inserted_text + page[pos + removed_count :]
        for pos in range(len(page) + 1)
        for inserted_text in insertions
        for removed_count in (0, 1, 3)
    ]
    landed_flags = [
        outcome == "landed" for outcome in collect_response_outcomes(spark, bodies)
    ]
    assert landed_flags == list(map(is_json_object, bodies)) and sum(landed_flags) > 200


def make_raw_page_df(spark, payload):
    return frame(
        spark, RAW, [{"id": 1, "fetched_at": datetime(2024, 3, 1), "payload": payload}]
    )


def test_json_numbers_preserve_precision_and_type(spark):
    numbers = [
        "1" * 38,
        "1" * 39,
        "1" * 400,
        "-" + "1" * 1200,
        "0." + "3" * 60,
        "1e400",
        "10.0",
    ]
    records = (
        f'{{"package_ndc": {n} , "generic_name": ["{n}", {n}]}}' for n in numbers
    )
    raw_df = make_raw_page_df(spark, f'{{"results": [{", ".join(records)}]}}')
    assert collect_sorted_rows(
        extract_page_records(raw_df),
        "pos",
        "shortage_key",
        "package_ndc",
        "generic_name",
    ) == [(pos, f"ndc:{n}", n, f'["{n}",{n}]') for pos, n in enumerate(numbers)]
    assert collect_sorted_rows(
        detect_schema_drift(raw_df), "json_type", "record_count"
    ) == [("array", 7), ("number", 7)]
    assert collect_sorted_rows(
        validate_elements(raw_df), "pos", "element_json", "reasons"
    ) == [
        (pos, f'{{"generic_name":["{n}",{n}],"package_ndc":{n}}}', ["wrong_type"])
        for pos, n in enumerate(numbers)
    ]


def test_rejects_page_when_feed_field_exceeds_nesting_limit(spark):
    payload = '{"results": [{"status": ' + "[" * 2000 + "]" * 2000 + "}]}"
    assert collect_response_outcomes(spark, [payload]) == ["bad_body"]


OVERSIZED_JSON_FIELDS = {
    "number": '"n": 1' + "0" * 1200,
    "name": '"' + 'n\\"' * 30_000 + '" : 1',
    "string": '"n": "' + "x" * 21_000_000 + '"',
    "nesting": '"n": ' + '[{"n": ' * 20_000 + "1" + "}]" * 20_000,
}


@pytest.mark.parametrize("kind", OVERSIZED_JSON_FIELDS)
def test_oversized_unknown_field_does_not_invalidate_page(spark, kind):
    name = "7" * 20_000
    oversized_field = OVERSIZED_JSON_FIELDS[kind]
    payload = f'{{"results": [{{"generic_name": "{name}", {oversized_field}, "status": "Current"}}]}}'
    raw_df = frame(
        spark, RAW, [{"id": 1, "fetched_at": datetime(2024, 3, 1), "payload": payload}]
    )
    assert collect_sorted_rows(
        extract_page_records(raw_df), "generic_name", "status"
    ) == [(name, "Current")]
    assert collect_response_outcomes(spark, [payload, payload[:-1]]) == [
        "landed",
        "bad_body",
    ]


def test_fingerprint_check_flags_only_modified_row(spark, data_root):
    clean_df = read_table(spark, f"{data_root}/sf0.01", CLEAN)
    modified_key = clean_df.first().shortage_key
    status_col = when(col("shortage_key") == modified_key, "Edited").otherwise(
        col("status")
    )
    report_df = check_fingerprint_integrity(clean_df.withColumn("status", status_col))
    assert sum(row.row_count for row in report_df.collect()) == clean_df.count()
    mismatched_df = report_df.filter("broken_rows > 0")
    assert collect_sorted_rows(mismatched_df, "broken_rows", "first_broken_key") == [
        (1, modified_key)
    ]
