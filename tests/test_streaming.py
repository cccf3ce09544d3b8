"""Tests that streaming jobs are idempotent on replay and can be chained."""

import pytest
from pyspark.errors import StreamingQueryException

from rxledger.operators.records import extract_archive_records, extract_page_records
from rxledger.queries.sql import load_sql
from rxledger.sources.parquet import read_table
from rxledger.sources.store import TableStore
from rxledger.streaming import landing, ledger, notices
from rxledger.streaming.replay import StreamReplay
from rxledger.tables import ARCHIVE, CHANGES, CLEAN, RAW, RESPONSES, SAVED_FILTERS
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    frame,
    make_response,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(path, seed=1)
    return str(path)


def replay_with_crash_and_retry(replay, writer, store, monkeypatch):
    """Replay the stream, failing the second micro-batch after its first append and retrying it.

    Also assert that no batch reads the stream's previous output, which grows without bound.
    """

    def guarded_read(table, *args, **kwargs):
        assert table not in (notices.ALERTS, notices.VERSIONS, notices.NOTIFICATIONS)
        return TableStore.read(store, table, *args, **kwargs)

    def append_then_fail(*args, **kwargs):
        TableStore.append(store, *args, **kwargs)
        raise OSError("power cut")

    monkeypatch.setattr(store, "read", guarded_read)
    replay.play(writer, batches=1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(store, "append", append_then_fail)
        replay.play(writer, batches=1)
    replay.play(writer)
    monkeypatch.undo()


def assert_equals_sql(df, folder, name):
    assert_same_rows(
        df.collect(), connect_duckdb(folder).sql(load_sql(name)).fetchall()
    )


def test_retry_does_not_duplicate_landed_responses(spark, store, folder, monkeypatch):
    replay = StreamReplay.shuffled(read_table(spark, folder, RESPONSES), "response_id")
    writer = landing.land_responses(replay.stream, store, replay.checkpoint)
    replay_with_crash_and_retry(replay, writer, store, monkeypatch)
    assert_equals_sql(landing.response_outcomes(store), folder, "stream_land_pages")
    ids = collect_sorted_rows(store.read(RAW), "id")
    assert len(set(ids)) == len(ids)


def test_retry_does_not_duplicate_alerts(spark, store, folder, monkeypatch):
    replay = StreamReplay.in_order(
        read_table(spark, folder, ARCHIVE), "fetched_at", batches=15
    )
    writer = notices.raise_status_alerts(
        extract_archive_records(replay.stream), store, replay.checkpoint
    )
    replay_with_crash_and_retry(replay, writer, store, monkeypatch)
    assert_equals_sql(store.read(notices.ALERTS), folder, "stream_status_alerts")


def test_retry_does_not_duplicate_versions(spark, store, folder, monkeypatch):
    replay = StreamReplay.shuffled(read_table(spark, folder, ARCHIVE), "pos")
    writer = notices.pass_new_versions(
        extract_archive_records(replay.stream), store, replay.checkpoint
    )
    replay_with_crash_and_retry(replay, writer, store, monkeypatch)
    assert_equals_sql(store.read(notices.VERSIONS), folder, "stream_new_versions")


def test_retry_does_not_duplicate_notifications(spark, store, folder, monkeypatch):
    clean_df, saved_filters_df = (
        read_table(spark, folder, table) for table in (CLEAN, SAVED_FILTERS)
    )
    replay = StreamReplay.shuffled(read_table(spark, folder, CHANGES), "id")
    writer = notices.notify_watchlists(
        replay.stream, clean_df, saved_filters_df, store, replay.checkpoint
    )
    replay_with_crash_and_retry(replay, writer, store, monkeypatch)
    digest_df = notices.notification_digest(store.read(notices.NOTIFICATIONS))
    assert_equals_sql(digest_df, folder, "stream_watchlist_matches")


def test_raw_table_can_feed_downstream_streaming_job(spark, store, tmp_path):
    def make_status_response(response_id, status, timestamp):
        return make_response(
            response_id,
            0,
            {"results": [{"package_ndc": "A", "status": status}]},
            at=timestamp,
        )

    responses = [
        make_status_response(0, "Resolved", "2024-03-02"),
        make_status_response(1, "Current", "2024-03-01"),
    ]
    responses_df = frame(spark, RESPONSES, responses)
    replay = StreamReplay(responses_df, responses_df["response_id"])
    landing_writer = landing.land_responses(replay.stream, store, replay.checkpoint)
    clean_writer = ledger.maintain_clean(
        extract_page_records(store.stream(RAW)), store, f"{tmp_path}/checkpoint"
    )
    for _ in responses:
        replay.play(landing_writer, batches=1)
        clean_writer.trigger(availableNow=True).start().awaitTermination()
        assert collect_sorted_rows(store.read(CLEAN), "status") == [("Resolved",)]
