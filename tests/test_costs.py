"""Performance regression tests for shuffle volume, storage size and sort cost."""

from collections import Counter
from datetime import date, timedelta
from unittest.mock import patch

import pytest

from rxledger.operators.days import arrange_ranges, expand_ranges
from rxledger.operators.records import repartition_by_size, keep_last_per_group
from rxledger.plans import backfill
from rxledger.queries import audits, history, runs, streams
from rxledger.sources import store as stores
from rxledger.sources.layout import write_files
from rxledger.sources.store import TableStore
from rxledger.streaming import notices
from rxledger.streaming.ledger import maintain_daily_runs
from rxledger.tables import ARCHIVE, CHANGES, CLEAN, LEDGER_TABLES, RAW, SNAPSHOTS
from tests.scenario import NOW
from tests.support import (
    export_table,
    frame,
    read_ledger_state,
    sum_plan_metric,
    get_executed_plan,
    make_raw_page,
    collect_sorted_rows,
)
from tests.test_increments import (
    KEY_COUNT,
    run_backfill,
    make_batched_replay,
    make_listing_page,
    notice,
)


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffled(monkeypatch):
    """Count the records shuffled by writes, keyed by table name."""
    counts = Counter()

    def measure_and_write(df, table, *write_args):
        df.collect()
        counts[table.name] += sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")
        write_files(df, table, *write_args)

    monkeypatch.setattr(stores, "write_files", measure_and_write)
    return counts


def make_pages_with_empty_week():
    """Build eight daily pages: the first lists every key and the rest are empty."""
    return [
        make_listing_page(1, 1),
        *(make_raw_page(day, f"2024-03-0{day} 06:00", []) for day in range(2, 9)),
    ]


def test_stream_does_not_shuffle_all_keys_per_day(session, shuffled, tmp_path):
    store = TableStore(session, str(tmp_path))
    replay = make_batched_replay(session, make_pages_with_empty_week())
    replay.play(maintain_daily_runs(replay.stream, store, replay.checkpoint))
    assert store.read(SNAPSHOTS).count() == 8 * KEY_COUNT
    for table_name in ("batch_moves", "day_versions", CHANGES.name):
        assert 0 < shuffled[table_name] <= 3 * KEY_COUNT


def test_arrange_ranges_matches_expand_ranges(spark):
    days = [date(2024, 3, day) for day in range(1, 30, 3)]
    bounds = [
        (start, end)
        for start in days
        for end in [*days, None]
        if not end or start <= end
    ]
    ranges_df = spark.createDataFrame(bounds, "valid_from date, valid_to date")
    expanded_rows = collect_sorted_rows(expand_ranges(ranges_df, days, "day"))
    for selected_days in (days, days[1::2], days[-1:], []):
        expected = [row for row in expanded_rows if row[-1] in selected_days]
        assert (
            collect_sorted_rows(arrange_ranges(ranges_df, days, "day", selected_days))
            == expected
        )


def test_backfill_does_not_shuffle_all_keys_per_day(session, shuffled, tmp_path):
    store = TableStore(session, str(tmp_path))
    store.append(RAW, frame(session, RAW, make_pages_with_empty_week()))
    backfill.backfill(store, NOW)
    assert store.read(SNAPSHOTS).count() == 8 * KEY_COUNT
    assert 0 < shuffled[SNAPSHOTS.name] <= 3 * KEY_COUNT


def test_late_page_compares_only_changed_keys(spark, store, shuffled, tmp_path):
    relisted_records = [
        notice(code, "Resolved" if code == 7 else "Current")
        for code in range(KEY_COUNT)
    ]
    initial_pages = [make_listing_page(1, 1), make_listing_page(2, 2)]
    late_pages = [make_raw_page(3, "2024-03-01 23:00", relisted_records)]
    replay = make_batched_replay(spark, initial_pages, late_pages)
    job = maintain_daily_runs(replay.stream, store, replay.checkpoint)
    replay.play(job, batches=1)
    shuffled.clear()
    replay.play(job)
    assert 0 < shuffled[CHANGES.name] < KEY_COUNT / 10
    assert read_ledger_state(store) == run_backfill(
        spark, tmp_path, initial_pages + late_pages
    )


def test_stored_snapshot_row_is_smaller_than_hex_fingerprint(spark, store, tmp_path):
    snapshot_df = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "DATE '2024-03-01' AS snapshot_date",
        "'ndc:' || id AS shortage_key",
        "sha2(string(id), 256) AS record_hash",
    )
    store.replace(SNAPSHOTS, snapshot_df)
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 20_000 * 48
    )


def export_archive(folder, records):
    """Export the records, in order, as a single archived fetch and return the folder path."""
    fetch_metadata = (
        {"page_id": 1, "pos": pos, "fetched_at": NOW} for pos in range(len(records))
    )
    export_table(
        folder,
        ARCHIVE,
        (record | metadata for record, metadata in zip(records, fetch_metadata)),
    )
    return str(folder)


def capture_replay_write_plans(spark, query, folder):
    """Run the query and return its rows and the physical plans that staged its replay batches."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    start_time_ms = spark._jvm.System.currentTimeMillis()
    rows = query(spark, folder).collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        status_store.executionsList()
    )
    plans = (
        execution.physicalPlanDescription()
        for execution in executions
        if execution.submissionTime() >= start_time_ms
    )
    return rows, [plan for plan in plans if "/waiting" in plan]


def test_version_replay_stages_records_without_sorting(spark, tmp_path):
    folder = export_archive(tmp_path, [notice(1), notice(1), notice(1, "Resolved")])
    rows, plans = capture_replay_write_plans(spark, streams.stream_new_versions, folder)
    assert sorted(row.status for row in rows) == ["Current", "Resolved"]
    assert plans and not [plan for plan in plans if "Sort" in plan]


def test_alert_replay_stages_records_without_sorting(spark, tmp_path):
    folder = export_archive(tmp_path, [notice(1), notice(2, "Resolved")])
    rows, plans = capture_replay_write_plans(
        spark, streams.stream_status_alerts, folder
    )
    assert [(row.shortage_key, row.alert) for row in rows] == [("ndc:1", "OPENED")]
    assert plans and not [plan for plan in plans if "Sort" in plan]


def test_key_conflicts_does_not_shuffle_non_conflicting_records(session, tmp_path):
    records = [*map(notice, range(KEY_COUNT)), notice(7, "Resolved"), notice(8)]
    conflicts_df = audits.key_conflicts(session, export_archive(tmp_path, records))
    assert [
        (row.shortage_key, row.version_count) for row in conflicts_df.collect()
    ] == [("ndc:7", 2)]
    # Shuffle only one count per key, plus the records with duplicate keys.
    assert (
        sum_plan_metric(conflicts_df, "Exchange", "shuffleRecordsWritten")
        < KEY_COUNT + 50
    )


def test_expiry_after_backfill_does_not_shuffle_stored_keys_per_day(
    session, shuffled, tmp_path
):
    base_row = {"record_hash": "h", "ingested_at": NOW}
    clean_rows = [
        base_row | {"shortage_key": f"hash:{code}"} for code in range(KEY_COUNT)
    ]
    for table in LEDGER_TABLES:
        export_table(
            tmp_path,
            table,
            {RAW.name: make_pages_with_empty_week(), CLEAN.name: clean_rows}.get(
                table.name, []
            ),
        )
    report_df = runs.expire_replaced_rows(session, str(tmp_path)).drop("freed_bytes")
    assert (SNAPSHOTS.name, 16 * KEY_COUNT, 16 * KEY_COUNT) in collect_sorted_rows(
        report_df
    )
    assert 0 < shuffled[SNAPSHOTS.name] <= 6 * KEY_COUNT


def assert_sorts_only_bounded_partitions(df):
    """Assert that no sort runs between the file scan and the rebalance into bounded partitions."""
    _, rebalance_marker, upstream_plan = get_executed_plan(df).partition(
        "REBALANCE_PARTITIONS_BY_COL"
    )
    assert rebalance_marker and "Sort" not in upstream_plan.partition("FileScan")[0]


def test_field_changes_rebalance_before_sorting(spark, tmp_path):
    folder = export_archive(tmp_path, [notice(1)])
    assert_sorts_only_bounded_partitions(history.field_level_changes(spark, folder))


def test_hot_key_partitions_are_split(session):
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    skewed_df = session.range(0, 80_000, numPartitions=8).selectExpr(
        "'ndc:' || sign(id) AS shortage_key", "id"
    )
    latest_df = keep_last_per_group(
        repartition_by_size(skewed_df), ["shortage_key"], ["id"]
    )
    assert sorted(row.id for row in latest_df.collect()) == [0, 79_999]
    assert "skewed" in get_executed_plan(latest_df)


def test_clean_table_rebuild_rebalances_before_sorting(spark, tmp_path):
    folder = export_archive(tmp_path, [notice(1), notice(1, "Resolved")])
    with patch.object(stores, "write_files", wraps=write_files) as write_spy:
        assert collect_sorted_rows(
            runs.last_record_per_key(spark, folder), "status"
        ) == [("Resolved",)]
    assert_sorts_only_bounded_partitions(write_spy.call_args.args[0])


def test_month_end_states_rebalance_before_sorting(spark, tmp_path):
    folder = export_archive(tmp_path, [notice(1)])
    assert_sorts_only_bounded_partitions(history.month_end_states(spark, folder))


def test_kpi_rebuild_rebalances_before_sorting(spark, tmp_path):
    folder = export_archive(tmp_path, [notice(1), notice(2, "Resolved")])
    with patch.object(
        backfill, "materialize", wraps=backfill.materialize
    ) as materialize_spy:
        assert collect_sorted_rows(
            runs.rebuild_kpi_history(spark, folder), "active_shortages"
        ) == [(1,)]
    assert_sorts_only_bounded_partitions(materialize_spy.call_args.args[0])


def test_version_history_rebalances_before_sorting(spark, tmp_path):
    folder = export_archive(tmp_path, [notice(1), notice(1, "Resolved")])
    with patch.object(stores, "write_files", wraps=write_files) as write_spy:
        assert collect_sorted_rows(
            history.record_version_history(spark, folder), "status"
        ) == [("Resolved",)]
    assert_sorts_only_bounded_partitions(write_spy.call_args.args[0])


def test_status_alerts_rebalance_before_sorting(spark, tmp_path):
    folder = export_archive(tmp_path, [notice(1, "Resolved"), notice(1)])
    with patch.object(
        notices, "new_alerts", wraps=notices.new_alerts
    ) as new_alerts_spy:
        assert collect_sorted_rows(
            streams.stream_status_alerts(spark, folder), "alert"
        ) == [("OPENED",)]
    assert_sorts_only_bounded_partitions(new_alerts_spy.call_args.args[0])


def test_status_alerts_broadcast_each_key_once_across_days(spark, tmp_path):
    records = (
        notice(code)
        | {"page_id": day, "pos": code, "fetched_at": NOW + timedelta(days=day)}
        for day in range(9)
        for code in range(20)
    )
    export_table(tmp_path, ARCHIVE, records)
    with patch.object(
        notices, "new_alerts", wraps=notices.new_alerts
    ) as new_alerts_spy:
        alerts_df = streams.stream_status_alerts(spark, str(tmp_path))
    assert collect_sorted_rows(alerts_df, "alert") == [("OPENED",)] * 20
    state_df = new_alerts_spy.call_args.args[1]
    assert (
        len(state_df.collect())
        == sum_plan_metric(state_df, "BroadcastExchange", "numOutputRows")
        == 20
    )
