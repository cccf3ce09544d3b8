"""Helpers for building small test inputs and comparing results."""

import json
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rxledger.sources.parquet import conform_to_schema, table_path
from rxledger.tables import CHANGES, CLEAN, KPIS, SNAPSHOTS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def build_arrow_table(table, rows):
    """Build an Arrow table from dicts using the schema of ``table``; missing fields are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark, table, rows):
    return conform_to_schema(
        spark.createDataFrame(build_arrow_table(table, rows), table.ddl), table
    )


def export_table(data_dir, table, rows):
    """Write ``rows`` to the Parquet file for ``table`` in ``data_dir`` and return its path."""
    path = table_path(str(data_dir), table)
    pq.write_table(build_arrow_table(table, rows), path)
    return path


def make_raw_page(page_id, fetched_at, results, **extra_fields):
    payload = json.dumps({"results": results, **extra_fields})
    return {
        "id": page_id,
        "fetched_at": datetime.fromisoformat(fetched_at),
        "payload": payload,
    }


def make_response(response_id, offset, body, status=200, at="2024-03-01 06:00"):
    return {
        "response_id": response_id,
        "requested_at": datetime.fromisoformat(at),
        "page_offset": offset,
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return in_order((df.select(*columns) if columns else df).collect())


def in_order(rows):
    def sort_key(row):
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df, node_prefix, metric):
    """Sum a metric over plan nodes whose names start with ``node_prefix``. Collect ``df`` first."""

    def sum_subtree(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_subtree(
                node.executedPlan() if node_type.startswith("Adaptive") else node.plan()
            )
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(n)) for n in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def dying_after(store, method, table=None):
    """Inject a failure right after the store's ``method`` writes, and assert the block raises."""

    def write_then_fail(target_table, *args, **kwargs):
        result = getattr(type(store), method)(store, target_table, *args, **kwargs)
        if table in (None, target_table):
            raise OSError("power cut")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(store, method, write_then_fail)
        yield


def read_ledger_state(store):
    """Collect the derived tables, excluding the IDs and timestamps that vary between runs."""
    return {
        table.name: collect_sorted_rows(store.read(table).drop("id", "created_at"))
        for table in (CLEAN, SNAPSHOTS, CHANGES, KPIS)
    }
