"""Tests that daily stream micro-batches process only their own keys and match a full backfill."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql.functions import col, create_map, lit

from rxledger.plans import backfill
from rxledger.plans.retention import GarbageCollector, vacuum_tables
from rxledger.sources import store as stores
from rxledger.sources.layout import write_files
from rxledger.sources.store import TableStore
from rxledger.streaming.ledger import maintain_daily_runs
from rxledger.streaming.replay import StreamReplay
from rxledger.tables import CHANGES, CLEAN, KPIS, RAW, SNAPSHOTS
from tests.scenario import NOW
from tests.support import (
    dying_after,
    frame,
    read_ledger_state,
    sum_plan_metric,
    make_raw_page,
    collect_sorted_rows,
)

KEY_COUNT = 600


def notice(code, status="Current"):
    posting_date = f"{1 + code % 12}/{1 + code % 28}/2023"
    return {
        "package_ndc": str(code),
        "status": status,
        "initial_posting_date": posting_date,
    }


def make_listing_page(page_id, day):
    return make_raw_page(
        page_id, f"2024-03-0{day} 06:00", [notice(code) for code in range(KEY_COUNT)]
    )


def make_batched_replay(spark, *batches):
    batch_by_page_id = {
        page["id"]: index for index, batch in enumerate(batches) for page in batch
    }
    batch_no = create_map(*(lit(x) for pair in batch_by_page_id.items() for x in pair))[
        col("id")
    ]
    return StreamReplay(frame(spark, RAW, sum(batches, [])), batch_no)


def run_backfill(spark, folder, pages, seed_store=lambda store: None):
    store = TableStore(spark, f"{folder}/backfilled")
    seed_store(store)
    store.append(RAW, frame(spark, RAW, pages))
    backfill.backfill(store, NOW, all_waiting=True)
    return read_ledger_state(store)


def test_late_record_writes_and_shuffles_few_rows_without_scanning_history(
    spark, store, tmp_path, monkeypatch
):
    initial_pages = [make_listing_page(day, day) for day in (1, 2, 3, 4, 5)]
    late_pages = [make_raw_page(6, "2024-03-04 23:00", [notice(7, "Resolved")])]
    late_pages += [make_raw_page(7, "2024-03-05 07:00", [])]
    replay = make_batched_replay(spark, initial_pages, late_pages)
    job = maintain_daily_runs(replay.stream, store, replay.checkpoint)
    replay.play(job, batches=1)
    write_counts = Counter()
    shuffle_counts = Counter()
    input_files = set()

    def measure_and_write(df, table, *write_args):
        write_counts[table.name] += len(df.collect())
        shuffle_counts[table.name] += sum_plan_metric(
            df, "Exchange", "shuffleRecordsWritten"
        )
        input_files.update(df.inputFiles())
        write_files(df, table, *write_args)

    with monkeypatch.context() as patch:
        patch.setattr(stores, "write_files", measure_and_write)
        replay.play(job)
    assert write_counts == Counter(
        batch_records=1,
        batch_moves=1,
        day_versions=1,
        day_cohorts=2,
        shortages_snapshot=1,
        shortage_changes=2,
        daily_kpis=2,
    )
    # Cohort rows are bounded by the number of distinct dates: here 84 posting dates on two days.
    assert shuffle_counts.pop("day_cohorts") < 200 and max(shuffle_counts.values()) < 20
    excluded_path_parts = (
        CLEAN.name,
        "=2024-03-01",
        "=2024-03-02",
        "run_date=2024-03-03",
    )
    assert not [
        path for path in input_files for part in excluded_path_parts if part in path
    ]
    assert read_ledger_state(store) == run_backfill(
        spark, tmp_path, initial_pages + late_pages
    )


def test_late_record_scans_small_fraction_of_affected_partitions(
    spark, store, monkeypatch
):
    existing_df = spark.range(400_000).selectExpr(
        "'hash:' || sha1(string(id)) AS shortage_key",
        "'h' AS record_hash",
        "'2024-02-29' AS ingested_at",
    )
    store.replace(CLEAN, existing_df)
    late_page = make_raw_page(3, "2024-03-01 23:00", [notice(7, "Resolved")])
    replay = make_batched_replay(
        spark, [make_listing_page(1, 1), make_listing_page(2, 2)], [late_page]
    )
    job = maintain_daily_runs(replay.stream, store, replay.checkpoint)
    replay.play(job, batches=1)
    scanned_row_counts = []
    original_collect = type(existing_df).collect

    def collect_and_measure(df):
        result = original_collect(df)
        scanned_row_counts.append(sum_plan_metric(df, "Scan parquet", "numOutputRows"))
        return result

    def measure_and_write(df, *write_args):
        collect_and_measure(df)
        write_files(df, *write_args)

    with monkeypatch.context() as patch:
        patch.setattr(stores, "write_files", measure_and_write)
        patch.setattr(type(existing_df), "collect", collect_and_measure)
        replay.play(job)
    assert 0 < sum(scanned_row_counts) <= 400_000 / 10
    changes_df = store.read(CHANGES).filter("shortage_key = 'ndc:7'")
    assert collect_sorted_rows(changes_df, "change_type") == [("NEW",), ("UPDATED",)]
    assert collect_sorted_rows(store.read(KPIS), "new_shortages") == [
        (KEY_COUNT,),
        (400_000 + KEY_COUNT,),
    ]


def test_new_shortage_counts_reflect_late_pages_and_external_writes(spark, store):
    def run_batch_and_get_counts():
        replay.play(job, batches=1)
        return [
            count
            for _, count in collect_sorted_rows(
                store.read(KPIS), "kpi_date", "new_shortages"
            )
        ]

    first_page = make_raw_page(1, "2024-03-01 06:00", [notice(1)])
    replay = make_batched_replay(
        spark,
        [first_page, make_raw_page(2, "2024-03-02 06:00", [notice(2), notice(3)])],
        [make_raw_page(3, "2024-03-01 07:00", [notice(2)])],
        [make_raw_page(4, "2024-03-01 08:00", [notice(4)])],
    )
    job = maintain_daily_runs(
        replay.stream, store, replay.checkpoint, new_fallback=False
    )
    assert run_batch_and_get_counts() == [1, 2]
    assert run_batch_and_get_counts() == [2, 1]
    store.replace_days(CHANGES, frame(spark, CHANGES, []), [date(2024, 3, 2)])
    assert run_batch_and_get_counts() == [3, 0]


def test_stream_matches_backfill_after_late_data_retractions_and_crash(
    spark, store, tmp_path
):
    def seed_store(store):
        """Seed key 8 at the first page's exact fetch time, and key 9 only in a stale snapshot."""
        base_row = {"shortage_key": "ndc:8", "status": "Current", "record_hash": "h"}
        orphan_row = base_row | {
            "shortage_key": "ndc:9",
            "snapshot_date": date(2024, 3, 2),
        }
        store.replace(
            CLEAN,
            frame(spark, CLEAN, [base_row | {"ingested_at": first_page["fetched_at"]}]),
        )
        store.replace(SNAPSHOTS, frame(spark, SNAPSHOTS, [orphan_row]))

    first_page = make_raw_page(1, "2024-03-01 06:00", [notice(1), notice(2), notice(3)])
    batches = [
        [
            first_page,
            make_raw_page(2, "2024-03-02 06:00", [notice(1, "Resolved"), notice(4)]),
            make_raw_page(3, "2024-03-04 06:00", [notice(5)]),
        ],
        [
            make_raw_page(4, "2024-03-01 07:00", [notice(2, "Resolved")]),
            make_raw_page(5, "2024-03-02 07:00", [notice(1)]),
            make_raw_page(6, "2024-03-02 05:00", [notice(4, "Overruled")]),
        ],
        [
            make_raw_page(7, "2024-03-03 06:00", [notice(5)]),
            make_raw_page(8, "2024-03-02 08:00", []),
        ],
    ]
    seed_store(store)
    replay = make_batched_replay(spark, *batches)
    job = maintain_daily_runs(replay.stream, store, replay.checkpoint)
    replay.play(job, batches=1)
    assert ("RESOLVED",) in collect_sorted_rows(store.read(CHANGES), "change_type")
    with dying_after(store, "upsert", CHANGES):
        replay.play(job, batches=1)
    replay.play(job)

    expected = run_backfill(spark, tmp_path, sum(batches, []), seed_store)
    assert read_ledger_state(store) == expected
    assert not [row for row in expected[CHANGES.name] if "RESOLVED" in row]
    assert all(
        live_count == stored_count
        for _, live_count, stored_count, _ in collect_sorted_rows(vacuum_tables(store))
    )
    assert read_ledger_state(store) == expected


def test_long_running_stream_expires_superseded_versions(spark, store, tmp_path):
    pages = [make_listing_page(day, day) for day in (1, 2, 3)]
    replay = make_batched_replay(spark, *([page] for page in pages))
    job = maintain_daily_runs(
        replay.stream, store, replay.checkpoint, expire_after=timedelta(0)
    )
    replay.play(job)
    assert store.held_rows(CLEAN).count() == KEY_COUNT
    assert read_ledger_state(store) == run_backfill(spark, tmp_path, pages)


def test_garbage_collection_retains_recent_pinned_and_earlier_job_versions(
    spark, store
):
    def replace_clean_table(target_store, key):
        row = {"shortage_key": key, "record_hash": "h", "ingested_at": NOW}
        return target_store.replace(CLEAN, frame(spark, CLEAN, [row])).rows

    def sweep_and_get_keys(hours):
        collector.sweep(NOW + timedelta(hours=hours), grace=timedelta(hours=2))
        return "".join(
            key
            for (key,) in collect_sorted_rows(store.held_rows(CLEAN), "shortage_key")
        )

    collector = GarbageCollector(store)
    replace_clean_table(TableStore(spark, store.root), "a")
    in_use_df = replace_clean_table(store, "b")
    replace_clean_table(store, "c")
    store.hold(CLEAN, "report")
    replace_clean_table(store, "d")
    assert sweep_and_get_keys(0) == "abcd"
    replace_clean_table(store, "e")
    assert sweep_and_get_keys(1) == "abcde" and in_use_df.count() == 1
    assert sweep_and_get_keys(2) == "acde"
    assert sweep_and_get_keys(3) == "ace"
