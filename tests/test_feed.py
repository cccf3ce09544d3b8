"""Tests for feed pagination, retries and landing. The live feed's HTTP call is stubbed."""

import json
import os

import pytest

from rxledger.operators.pages import to_raw_pages
from rxledger.plans.daily import run_daily
from rxledger.queries.runs import ingest_feed_pages
from rxledger.queries.sql import load_sql
from rxledger.tables import KPIS, RAW, RESPONSES
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    frame,
    get_executed_plan,
    make_response,
    collect_sorted_rows,
)

# Dummy key used only in tests.
API_KEY = "not-a-real-key"


def collect_landed_pages(landing):
    return collect_sorted_rows(landing.pages, "page_offset", "element_count")


def test_landing_does_not_shuffle_payloads(spark):
    responses_df = frame(
        spark,
        RESPONSES,
        [make_response(response_id, 0, {}) for response_id in (70, -5, 3)],
    )
    pages_df = to_raw_pages(responses_df, first_id=10)
    assert collect_sorted_rows(pages_df, "response_id", "id") == [
        (-5, 10),
        (3, 18),
        (70, 85),
    ]
    assert "Exchange" not in get_executed_plan(pages_df)


def test_recorded_fetch_ingests_valid_pages(spark, folder):
    pages_df = ingest_feed_pages(spark, folder)
    conn = connect_duckdb(folder)
    columns = "response_id, page_offset, requested_at, meta_last_updated, element_count"
    expected = conn.sql(
        f"SELECT {columns} FROM ({load_sql('fetched_pages')})"
    ).fetchall()
    assert_same_rows(pages_df.drop("id").collect(), expected)
    ids = (
        collect_sorted_rows(pages_df, "id")
        + conn.sql("SELECT id FROM raw_shortages").fetchall()
    )
    assert len(set(ids)) == len(ids)
