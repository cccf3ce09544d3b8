"""Tests that bucketing avoids shuffles and clustering enables data skipping."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from rxledger.operators import explorer
from rxledger.operators.constraints import ConstraintViolation, constraint_report
from rxledger.plans import daily
from rxledger.plans.migrate import bucket_by_key
from rxledger.queries.inputs import load_recorded_feed
from rxledger.queries.runs import NEXT_RUN_TIME
from rxledger.queries.sql import load_sql
from rxledger.sources import store as stores
from rxledger.sources.layout import KeyLookup, repartition_by_bucket, write_files
from rxledger.sources.parquet import table_path
from rxledger.sources.store import TableStore
from rxledger.tables import CHANGES, CLEAN, RAW, SNAPSHOTS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    frame,
    sum_plan_metric,
    get_executed_plan,
    make_raw_page,
    collect_sorted_rows,
)

TODAY = NEXT_RUN_TIME.date()


@pytest.fixture(scope="module")
def bucketed(spark, data_root, tmp_path_factory):
    """Return a bucketed store after one daily run, with automatic broadcast joins disabled."""
    session = spark.newSession()
    folder = f"{data_root}/sf0.001"
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = TableStore(session, str(tmp_path_factory.mktemp("it's bucketed")))
    for table in (CLEAN, SNAPSHOTS):
        store.create(table, adopt=table_path(folder, table))
    bucket_by_key(store, 3)
    daily.run_daily(
        store, load_recorded_feed(folder), TODAY, NEXT_RUN_TIME, max_records=None
    )
    return TableStore(session, store.root)


def test_bucketing_preserves_results_and_leaves_no_catalog_tables(bucketed, data_root):
    summary_query = f"SELECT * EXCLUDE (origin) FROM ({load_sql('run_summaries')}) WHERE origin = 'fetch'"
    expected = connect_duckdb(f"{data_root}/sf0.001").sql(summary_query).fetchall()
    assert_same_rows(daily.summarize_runs(bucketed, [TODAY]).collect(), expected)
    assert bucketed.spark.sql("SHOW TABLES LIKE 'rxledger_*'").isEmpty()


def test_snapshot_comparison_does_not_shuffle(bucketed):
    plan = get_executed_plan(
        daily.compare_snapshots(bucketed, date(2025, 3, 31), TODAY)
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_uniqueness_check_does_not_shuffle_keys(bucketed):
    for table, days in ((CLEAN, None), (SNAPSHOTS, [TODAY])):
        df = bucketed.read(table, days)
        assert len(df.inputFiles()) == 3
        assert "hashpartitioning" not in get_executed_plan(constraint_report(df, table))
    clean_df = bucketed.read(CLEAN)
    with pytest.raises(ConstraintViolation, match="1 repeated keys"):
        bucketed.replace(CLEAN, clean_df.union(clean_df.limit(1)))


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_load_shuffles_only_incoming_rows(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    def measure_and_write(df, table, folder, buckets):
        bucketed_df = repartition_by_bucket(df, buckets)
        row_count = len(bucketed_df.collect())
        write_metrics[table.name] = row_count, sum_plan_metric(
            bucketed_df, "Exchange", "shuffleRecordsWritten"
        )
        write_files(df, table, folder, buckets)

    store = TableStore(spark.newSession(), str(tmp_path))
    write_metrics = {}
    store.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    existing_df = store.spark.range(5000).selectExpr(
        "'ndc:' || id AS shortage_key",
        "'h' AS record_hash",
        "'2024-03-01' AS ingested_at",
    )
    store.bucket(CLEAN, 3)
    store.bucket(SNAPSHOTS, 3)
    store.replace(CLEAN, existing_df)
    page = make_raw_page(
        1, "2025-04-01", [{"package_ndc": str(code)} for code in range(4995, 5005)]
    )
    monkeypatch.setattr(stores, "write_files", measure_and_write)
    daily.load_pages(store, frame(store.spark, RAW, [page]), NEXT_RUN_TIME)
    daily.take_snapshot(store, TODAY)
    assert write_metrics == {CLEAN.name: (5005, 20), SNAPSHOTS.name: (5005, 0)}
    assert (
        len(store.read(CLEAN).inputFiles())
        == len(store.read(SNAPSHOTS).inputFiles())
        == 3
    )


@pytest.mark.parametrize("buckets", [None, 2])
def test_selective_search_scans_small_fraction_of_rows(spark, store, buckets):
    shortages_df = spark.range(0, 120_000, numPartitions=2).selectExpr(
        "string(id) AS shortage_key",
        "elt(int(1 + id % 3), 'Current', 'Resolved', 'Discontinued') AS status",
        "'form ' || id % 20 AS dosage_form",
        "'h' AS record_hash",
    )
    store.bucket(CLEAN, buckets)
    store.replace(CLEAN, shortages_df.withColumn("ingested_at", lit("2024-03-01")))
    result_df = explorer.search(
        store.read(CLEAN), statuses=["Current"], dosage_forms=["form 7"]
    )
    assert len(result_df.collect()) == 2000
    assert sum_plan_metric(result_df, "Scan parquet", "numOutputRows") <= 120_000 / 10


def make_shortages_df(spark, num_rows):
    """Build a DataFrame of clean-table rows with unsorted hash keys."""
    return spark.range(0, num_rows, numPartitions=2).selectExpr(
        "'hash:' || sha1(string(id)) AS shortage_key",
        "'h' AS record_hash",
        "'2024-03-01' AS ingested_at",
    )


@pytest.mark.parametrize("buckets", [None, 2])
def test_key_lookup_scans_small_fraction_of_daily_partition(spark, store, buckets):
    store.bucket(SNAPSHOTS, buckets)
    store.replace(CLEAN, make_shortages_df(spark, 400_000))
    daily.take_snapshot(store, TODAY)
    daily.detect_changes(store, TODAY, NEXT_RUN_TIME)
    lookup_df = make_shortages_df(spark, 2)
    for table in (SNAPSHOTS, CHANGES):
        result_df = store.read(table, [TODAY], keys=KeyLookup(lookup_df)).select(
            "shortage_key"
        )
        assert_same_rows(
            result_df.collect(), collect_sorted_rows(lookup_df, "shortage_key")
        )
        assert (
            sum_plan_metric(result_df, "Scan parquet", "numOutputRows") <= 400_000 / 10
        )


def test_key_lookup_is_exact_for_any_key_count_and_format(spark, store):
    edge_case_keys = [
        "",
        "ndc:1",
        "ndc:10",
        "it's \\ 100%_",
        "日本😀" * 30,
        "x" * 99 + "a",
        "x" * 99 + "b",
    ]
    stored_keys = [*edge_case_keys, *(f"ndc:2{code}" for code in range(300))]
    base_row = {"snapshot_date": TODAY, "record_hash": "h"}
    rows = [base_row | {"shortage_key": key} for key in stored_keys]
    store.replace(SNAPSHOTS, frame(spark, SNAPSHOTS, rows))
    for lookup_keys in (
        [],
        [None, "absent"],
        ["ndc:1", "ndc:1", *edge_case_keys[3:6]],
        [""],
        stored_keys[2:],
    ):
        lookup = KeyLookup(
            frame(spark, SNAPSHOTS, ({"shortage_key": key} for key in lookup_keys))
        )
        actual = collect_sorted_rows(store.read(SNAPSHOTS, keys=lookup), "shortage_key")
        assert actual == [(key,) for key in sorted({*lookup_keys} & {*stored_keys})]


def test_small_loads_defer_clean_table_rewrite_until_compaction_threshold(spark, store):
    def load_in_new_job(codes):
        job_store = TableStore(spark, store.root)
        page = make_raw_page(
            1, "2025-04-01", [{"package_ndc": str(code)} for code in codes]
        )
        daily.load_pages(job_store, frame(spark, RAW, [page]), NEXT_RUN_TIME)
        return (
            job_store.read(CLEAN).count(),
            job_store.patched_rows(CLEAN),
            job_store.held_rows(CLEAN).count(),
        )

    store.replace(CLEAN, make_shortages_df(spark, 1000))
    assert load_in_new_job(range(80)) == (1080, 80, 1080)
    assert load_in_new_job(range(70, 100)) == (1100, 110, 1110)
    assert load_in_new_job(range(90, 120)) == (1120, 0, 1110 + 1120)
