"""Test the CLI end to end, from importing exported tables to querying them."""

from datetime import date
from pathlib import Path

import pytest

from rxledger.cli import main
from rxledger.functions.dates import utc_now
from rxledger.plans.daily import summarize_runs
from rxledger.queries.sql import load_sql
from rxledger.sources.store import TableStore
from rxledger.tables import RAW, RESPONSES
from tests.scenario import PAGES, RUN_DAYS, EXPECTED_SUMMARIES
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    export_table,
    collect_sorted_rows,
)


def test_init_run_catch_up_dashboard_and_sql_end_to_end(
    spark, data_root, tmp_path, capsys
):
    data_dir = f"{data_root}/sf0.001"
    store_args = ["--store", str(tmp_path / "store")]
    main(["init", *store_args, "--adopt", data_dir])
    main(
        [
            "run",
            *store_args,
            "--responses",
            f"{data_dir}/feed_responses.parquet",
            "--as-of",
            "2025-04-01",
        ]
    )
    main(["catch-up", *store_args, "--since", "2025-04-02"])
    main(["dashboard", *store_args])
    stdout = capsys.readouterr().out
    assert (
        "2025-04-01" in stdout and "2025-04-08" in stdout and "explorer_top" in stdout
    )

    query = "SELECT count(*) AS days FROM daily_kpis WHERE kpi_date >= :first"
    main(
        [
            "sql",
            *store_args,
            query,
            "--param",
            "first=2025-04-01",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().days == 8


def test_streaming_raw_log_matches_batch_run(spark, data_root, tmp_path):
    fetch_args = [
        "--responses",
        f"{data_root}/sf0.001/feed_responses.parquet",
        "--as-of",
        "2025-04-01",
    ]
    batch_dir, stream_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("batch", "stream", "progress")
    )
    main(["run", "--store", batch_dir, *fetch_args])
    main(["run", "--store", stream_dir, *fetch_args, "--stop-after", "ingest"])
    main(
        [
            "follow",
            "--store",
            stream_dir,
            "--since",
            "2025-04-01",
            "--checkpoint",
            checkpoint_dir,
        ]
    )
    [batch_summary], [stream_summary] = (
        summarize_runs(TableStore(spark, root), [date(2025, 4, 1)]).collect()
        for root in (batch_dir, stream_dir)
    )
    assert stream_summary == batch_summary


def test_named_query_writes_to_output_path(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    output_dir = str(tmp_path / "out")
    main(["query", "status_counts", "--data", data_dir, "--output", output_dir])
    expected = connect_duckdb(data_dir).sql(load_sql("status_counts")).fetchall()
    assert_same_rows(spark.read.parquet(output_dir).collect(), expected)


@pytest.fixture(scope="module")
def followed(spark, tmp_path_factory):
    """Import and stream the scenario's raw log, then return the store's CLI arguments."""
    base_dir = tmp_path_factory.mktemp("followed")
    export_table(base_dir, RAW, PAGES)
    store_args = ["--store", str(base_dir / "store")]
    main(["init", *store_args, "--adopt", str(base_dir)])
    main(
        [
            "follow",
            *store_args,
            "--since",
            "2024-03-01",
            "--checkpoint",
            str(base_dir / "progress"),
        ]
    )
    return store_args


def test_follow_processes_imported_pages(spark, followed):
    assert (
        collect_sorted_rows(summarize_runs(TableStore(spark, followed[1]), RUN_DAYS))
        == EXPECTED_SUMMARIES
    )


def test_trace_links_changes_to_source_records(spark, followed, tmp_path):
    key_args = ["--key", "ndc:E", "--key", "ndc:F"]
    main(
        ["trace", *followed, "2024-03-02", *key_args, "--output", str(tmp_path / "out")]
    )
    lineage_df = spark.read.parquet(str(tmp_path / "out")).drop(
        "change_date", "fetched_at"
    )
    assert collect_sorted_rows(lineage_df) == [
        ("ndc:E", "RESOLVED", 3, 2, 2, 2, 1),
        ("ndc:F", "NEW", 3, 3, None, None, 1),
    ]


def test_unused_lists_directories_without_deleting_them(followed, capsys):
    main(["unused", *followed, "--compact"])
    unused_dirs = capsys.readouterr().out.split()
    assert unused_dirs and all(
        Path(uri.removeprefix("file:")).is_dir() for uri in unused_dirs
    )


@pytest.mark.parametrize(
    "name, parameters, columns, expected",
    [
        (
            "explorer_filter",
            ["statuses=Current|resolved", "dosage_forms=", "search=ph"],
            ["shortage_key"],
            [("ndc:E",)],
        ),
        (
            "change_counts",
            ["day=2024-03-02"],
            ["change_type", "change_count"],
            [("NEW", 1), ("RESOLVED", 2), ("UPDATED", 1)],
        ),
        (
            "active_durations",
            ["as_of=2024-02-10"],
            ["shortage_key", "duration_days"],
            [("ndc:B", 10)],
        ),
        ("reconcile_stored_tables", [], [], []),
    ],
)
def test_live_store_queries_accept_parameters(
    spark, followed, tmp_path, name, parameters, columns, expected
):
    param_args = [f"--param={parameter}" for parameter in parameters]
    main(["query", name, *followed, *param_args, "--output", str(tmp_path / "out")])
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")), *columns)
        == expected
    )


def test_live_store_as_of_date_defaults_to_today(spark, followed, tmp_path):
    min_expected_days = (utc_now().date() - date(2024, 1, 31)).days
    main(["query", "active_durations", *followed, "--output", str(tmp_path / "out")])
    assert max(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")), "duration_days")
    ) in [(min_expected_days,), (min_expected_days + 1,)]
    with pytest.raises(ValueError, match="as_of"):
        main(["query", "active_durations", *followed, "--param", "day=2024-01-01"])
