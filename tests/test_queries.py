"""Compare catalog queries with their reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rxledger.queries.catalog import QUERIES
from rxledger.queries.sql import has_sql, load_sql
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import assert_same_rows, connect_duckdb, get_executed_plan

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    write_empty_tables(empty_dir)
    return {
        "ordinary": f"{data_root}/sf0.001",
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Run the selected queries concurrently, since each uses only one core on tables this small."""

    def run_query(name, dataset):
        result_df = QUERIES[name](spark, folders[dataset])
        return result_df, result_df.collect()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["ordinary", "odd", "empty"])
def test_query_has_scalable_plan_and_matches_reference_sql(
    outcomes, folders, name, tables
):
    result_df, rows = outcomes[name, tables].result()
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_executed_plan(result_df)
    ]
    if has_sql(name):
        expected = connect_duckdb(folders[tables]).sql(load_sql(name))
        assert result_df.columns == list(expected.columns)
        assert_same_rows(rows, expected.fetchall())
