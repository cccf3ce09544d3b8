"""Tests that writes are atomic and leave the rest of the table unchanged."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error

from rxledger.operators.constraints import ConstraintViolation, constraint_report
from rxledger.plans.retention import find_reclaimable_folders
from rxledger.scratch import scratch_folder
from rxledger.sources.files import FileSystem
from rxledger.sources.sql import run_sql
from rxledger.sources.store import TableStore
from rxledger.tables import CHANGES, RAW, SNAPSHOTS
from tests.support import export_table, frame, make_raw_page, collect_sorted_rows

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def make_snapshot_records(*rows):
    return [dict(zip(SNAPSHOTS.columns, row)) for row in rows]


def make_snapshot_df(spark, *rows):
    return frame(spark, SNAPSHOTS, make_snapshot_records(*rows))


def read_snapshot_keys(store, version=None):
    return collect_sorted_rows(
        store.read(SNAPSHOTS, version=version), "snapshot_date", "shortage_key"
    )


def test_missing_table_reads_as_empty_with_declared_schema(store):
    assert read_snapshot_keys(store) == []
    assert store.read(SNAPSHOTS).dtypes == list(SNAPSHOTS.columns.items())
    assert store.create(SNAPSHOTS)
    assert not store.create(SNAPSHOTS)


def test_replace_days_does_not_modify_adopted_files(spark, store, tmp_path):
    path = export_table(
        tmp_path,
        SNAPSHOTS,
        make_snapshot_records((MONDAY, "a", "h"), (TUESDAY, "b", "h")),
    )
    original_bytes = Path(path).read_bytes()
    store.create(SNAPSHOTS, adopt=path)

    store.replace_days(
        SNAPSHOTS, make_snapshot_df(spark, (TUESDAY, "c", "h")), [TUESDAY]
    )
    assert read_snapshot_keys(TableStore(spark, store.root)) == [
        (MONDAY, "a"),
        (TUESDAY, "c"),
    ]

    store.replace_days(SNAPSHOTS, make_snapshot_df(spark), [TUESDAY])
    assert read_snapshot_keys(store) == [(MONDAY, "a")]
    assert read_snapshot_keys(store, version=1) == [(MONDAY, "a"), (TUESDAY, "b")]
    assert Path(path).read_bytes() == original_bytes


def test_read_by_date_prunes_other_partitions(spark, store, tmp_path):
    store.create(
        SNAPSHOTS,
        adopt=export_table(
            tmp_path, SNAPSHOTS, make_snapshot_records((date.min, "old", "h"))
        ),
    )
    store.append(
        SNAPSHOTS, make_snapshot_df(spark, (MONDAY, "a", "h"), (TUESDAY, "b", "h"))
    )
    assert store.days(SNAPSHOTS) == [date.min, MONDAY, TUESDAY]
    tuesday_df = store.read(SNAPSHOTS, [TUESDAY])
    assert collect_sorted_rows(tuesday_df, "shortage_key") == [("b",)]
    assert not any(str(MONDAY) in path for path in tuesday_df.inputFiles())
    assert store.read(SNAPSHOTS, []).isEmpty()


def test_next_id_exceeds_adopted_and_appended_ids(spark, store, tmp_path):
    def make_change(change_id):
        return dict(zip(CHANGES.columns, (change_id, MONDAY, "a", "NEW", datetime.min)))

    store.create(CHANGES, adopt=export_table(tmp_path, CHANGES, [make_change(40)]))
    for appended_id, expected_next_id in ((7, 41), (90, 91), (8, 91)):
        store.append(CHANGES, frame(spark, CHANGES, [make_change(appended_id)]))
        assert store.next_id(CHANGES) == expected_next_id


def test_replace_can_read_from_target_table(spark, store):
    store.replace(SNAPSHOTS, make_snapshot_df(spark, (MONDAY, "a", "h")))
    original_df = store.read(SNAPSHOTS)
    store.replace(SNAPSHOTS, original_df.withColumn("shortage_key", lit("b")))
    assert read_snapshot_keys(store) == [(MONDAY, "b")]
    assert collect_sorted_rows(original_df, "shortage_key") == [("a",)]
    [unused_folder] = store.unused_folders(SNAPSHOTS)
    assert Path(unused_folder).name in original_df.inputFiles()[0]


@pytest.mark.parametrize(
    "rows, error",
    [
        ([(MONDAY, "b", "h"), (MONDAY, "b", "i")], ConstraintViolation),
        ([(MONDAY, "b", None)], ConstraintViolation),
        ([(None, "b", "h")], ConstraintViolation),
        ([(TUESDAY, "b", "h")], ValueError),
    ],
)
def test_rejects_invalid_rows(spark, store, rows, error):
    store.append(SNAPSHOTS, make_snapshot_df(spark, (MONDAY, "a", "h")))
    with pytest.raises(error):
        store.replace_days(SNAPSHOTS, make_snapshot_df(spark, *rows), [MONDAY])
    assert read_snapshot_keys(store) == [(MONDAY, "a")]


def test_failed_write_leaves_table_readable(spark, store):
    store.append(SNAPSHOTS, make_snapshot_df(spark, (MONDAY, "a", "h")))
    failing_df = store.read(SNAPSHOTS).withColumn("status", raise_error("disk on fire"))
    with pytest.raises(Exception, match="disk on fire"):
        store.replace(SNAPSHOTS, failing_df)
    assert read_snapshot_keys(store) == [(MONDAY, "a")]


def test_upsert_writes_batch_without_rewriting_existing_files(spark, store):
    expected = {(day, str(n)): "old" for day in (MONDAY, TUESDAY) for n in range(50)}
    store.replace(
        SNAPSHOTS, make_snapshot_df(spark, *((*key, "old") for key in expected))
    )
    original_files = set(store.read(SNAPSHOTS).inputFiles())
    for step, key in enumerate(
        [(MONDAY, "1"), (TUESDAY, "x"), (MONDAY, "1"), (MONDAY, "2")]
    ):
        assert (
            store.upsert(
                SNAPSHOTS, make_snapshot_df(spark, (*key, str(step)))
            ).row_count
            == 1
        )
        expected[key] = str(step)
    assert {row[:2]: row[2] for row in store.read(SNAPSHOTS).collect()} == expected
    assert original_files < set(store.read(SNAPSHOTS).inputFiles())
    assert store.held_rows(SNAPSHOTS).count() <= 100 + 4 * 3

    store.replace_days(SNAPSHOTS, make_snapshot_df(spark), [MONDAY])
    assert (
        store.days(SNAPSHOTS) == [TUESDAY]
        and store.read(SNAPSHOTS, [TUESDAY]).count() == 51
    )


def test_expire_removes_only_unpinned_writes_from_same_store_instance(spark, store):
    TableStore(spark, store.root).replace(
        SNAPSHOTS, make_snapshot_df(spark, (MONDAY, "earlier", "h"))
    )
    store.replace(
        SNAPSHOTS,
        make_snapshot_df(spark, (MONDAY, "held", "h"), (TUESDAY, "live", "h")),
    )
    pinned_version = store.hold(SNAPSHOTS, "a stream")
    store.replace_days(
        SNAPSHOTS, make_snapshot_df(spark, (MONDAY, "new", "h")), [MONDAY]
    )
    assert store.expire(SNAPSHOTS) == 0 and (MONDAY, "held") in read_snapshot_keys(
        store, pinned_version
    )
    store.release(SNAPSHOTS, "a stream")
    assert store.expire(SNAPSHOTS) > 0
    assert collect_sorted_rows(store.held_rows(SNAPSHOTS), "shortage_key") == [
        ("earlier",),
        ("live",),
        ("new",),
    ]
    assert len(store.unused_folders(SNAPSHOTS)) == 1


def test_separate_job_finds_reclaimable_folders_and_unmanaged_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "100% a store"))
    assert find_reclaimable_folders(store).isEmpty()
    store.replace(SNAPSHOTS, make_snapshot_df(spark, (MONDAY, "first", "h")))
    store.replace(SNAPSHOTS, make_snapshot_df(spark, (MONDAY, "held", "h")))
    store.hold(SNAPSHOTS, "a reader")
    store.replace(
        SNAPSHOTS, make_snapshot_df(spark, (MONDAY, "old", "h"), (TUESDAY, "live", "h"))
    )
    store.replace_days(SNAPSHOTS, make_snapshot_df(spark), [MONDAY])
    unmanaged_folder = tmp_path / "100% a store" / SNAPSHOTS.name / "write=mine"
    unmanaged_folder.mkdir()
    (unmanaged_folder / "notes.txt").write_text("keep")

    report_rows = find_reclaimable_folders(TableStore(spark, store.root)).collect()
    assert [
        (Path(row.folder).name, row.data_bytes)
        for row in report_rows
        if row.foreign_files
    ] == [("write=mine", 4)]
    reclaimable_folders = [
        row.folder for row in report_rows if row.data_bytes and not row.foreign_files
    ]
    replaced_df = spark.read.parquet(*reclaimable_folders, recursiveFileLookup=True)
    assert collect_sorted_rows(replaced_df, "shortage_key") == [("first",), ("old",)]


def test_stream_reads_exactly_the_committed_rows(spark, store, tmp_path, monkeypatch):
    def make_pages(*page_ids):
        return [make_raw_page(page_id, "2024-03-04", []) for page_id in page_ids]

    def commit_then_fail(table, contents):
        TableStore._publish(store, table, contents)
        raise OSError("power cut")

    store.create(RAW, adopt=export_table(tmp_path, RAW, make_pages(1)))
    store.append(RAW, frame(spark, RAW, make_pages(2)))
    with pytest.raises(ConstraintViolation):
        store.append(RAW, frame(spark, RAW, make_pages(3, 3)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(store, "_publish", commit_then_fail)
        store.append(RAW, frame(spark, RAW, make_pages(4)))

    streamed_rows = []
    writer = store.stream(RAW).writeStream.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(collect_sorted_rows(batch_df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/c"
    ).awaitTermination()
    assert streamed_rows == collect_sorted_rows(store.read(RAW)) and [
        row[0] for row in streamed_rows
    ] == [1, 2, 4]


def test_date_filter_on_adopted_raw_table_is_pushed_down_as_timestamp_range(
    store, tmp_path, capsys
):
    timestamps = [
        "2024-03-03 23:59",
        "2024-03-04",
        "2024-03-05 23:59:59.999999",
        "2024-03-06",
    ]
    store.create(
        RAW,
        adopt=export_table(
            tmp_path, RAW, [make_raw_page(*page, []) for page in enumerate(timestamps)]
        ),
    )
    pages_df = store.read(RAW, [MONDAY, TUESDAY])
    pages_df.explain("formatted")
    assert "GreaterThanOrEqual(fetched_at" in capsys.readouterr().out
    assert collect_sorted_rows(pages_df, "id") == [(1,), (2,)]


def test_micro_batch_append_is_idempotent(spark, store):
    for key, batch in (
        ("a", ("s", 0)),
        ("b", ("s", 0)),
        ("c", ("s", 1)),
        ("d", ("t", 0)),
    ):
        store.append(SNAPSHOTS, make_snapshot_df(spark, (MONDAY, key, "h")), batch)
    assert [key for _, key in read_snapshot_keys(store)] == ["a", "c", "d"]


def test_report_table_loads_with_latest_saved_schema(spark, store):
    store.save("report", spark.sql("SELECT 1 AS n"))
    store.save("report", spark.sql("SELECT array('x') AS names"))
    assert store.load("report").collect()[0].asDict() == {"names": ["x"]}
    with pytest.raises(FileNotFoundError):
        store.load("other")


def test_second_write_of_same_version_fails(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    path = str(tmp_path / "1.json")
    fs.create_text(path, "première")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "second")
    assert fs.read_text(path) == "première"


def test_null_keys_count_as_missing_values_not_duplicates(spark):
    rows = [(MONDAY, "a", "h")] * 3 + [(MONDAY, None, "h")] * 2 + [(MONDAY, "", "")]
    report_df = constraint_report(make_snapshot_df(spark, *rows), SNAPSHOTS)
    assert collect_sorted_rows(report_df) == [("shortages_snapshot", 6, 2, 1, 2, False)]


def test_sql_parameters_are_bound_as_literals(spark, store):
    # Synthetic SQL injection attempt for this test.
    injection_key = "x' OR '1'='1"
    store.append(
        SNAPSHOTS,
        make_snapshot_df(spark, (MONDAY, "a", "h"), (MONDAY, injection_key, "h")),
    )
    query = "SELECT shortage_key FROM shortages_snapshot WHERE shortage_key = :key"
    assert collect_sorted_rows(run_sql(store, query, {"key": injection_key})) == [
        (injection_key,)
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "x")
