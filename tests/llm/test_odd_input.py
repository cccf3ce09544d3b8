"""Test how all operators and stages handle nulls, duplicates, extra columns and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rxledger.llm import queries
from rxledger.llm.corpus import read
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import get_executed_plan

QUERIES = [
    queries.near_duplicate_groups,
    queries.balanced_shards,
    queries.benchmark_leaks,
    queries.packed_pieces,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.training_order_index,
    queries.token_length_histogram,
]
STAGES = [stage for _, stage in corpus_pipeline.STAGES]
CONFLICTING_COLUMNS = (
    "count row key start length size shard slot score toxic fingerprint component_id host line "
    "n_words n_removed old new kept gone left rank _range key_hash offset ids a.b"
).split()

BENCHMARK_ITEM = generate_text("item", 30)
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 80),
    generate_text(1, 80),
    f"{generate_text(2, 40)} {BENCHMARK_ITEM}",
    generate_text(3, 250_000),
]
VALID_DOCUMENTS = [
    (n - 3, text, None if n % 2 else "host") for n, text in enumerate(TEXTS)
]
DIRTY_DOCUMENTS = [
    *VALID_DOCUMENTS,
    *VALID_DOCUMENTS[:-1:2],
    (None, generate_text(4, 50), "host"),
    (7, "a lesser text", "host"),
]


def write_tables(data_dir, documents, extra_columns=()):
    def write_parquet(name, schema, rows):
        columns = {
            field: pa.array([row[i] for row in rows], schema[field])
            for i, field in enumerate(schema)
        }
        extras = {
            extra: pa.array(["?"] * len(rows), pa.string()) for extra in extra_columns
        }
        pq.write_table(pa.table(extras | columns), data_dir / f"{name}.parquet")

    long_type, string_type = pa.int64(), pa.string()
    labels = [(7, 1), (7, 0), (8, None), (9, 0), (None, 1), (-3, 0), (999, 1)]
    items = [
        (0, BENCHMARK_ITEM),
        (0, BENCHMARK_ITEM),
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_text(1, 80)),
    ]
    write_parquet(
        "documents",
        {"doc_id": long_type, "text": string_type, "source": string_type},
        documents,
    )
    write_parquet(
        "labels",
        {"doc_id": long_type, "toxic": pa.int32()},
        labels if documents else [],
    )
    write_parquet(
        "benchmark",
        {"item_id": long_type, "text": string_type},
        items if documents else [],
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected jobs on each dataset and yield futures keyed by (job, dataset name).

    Jobs run concurrently because each uses only about one core.
    """
    data_dirs = {
        "sound": write_tables(tmp_path_factory.mktemp("sound"), VALID_DOCUMENTS),
        "messy": write_tables(
            tmp_path_factory.mktemp("messy"), DIRTY_DOCUMENTS, CONFLICTING_COLUMNS
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), []),
    }

    def run_job(job, data_dir):
        input_dfs = [read(spark, data_dir, "documents")] if job in STAGES else []
        result_df = job(spark, *input_dfs, data_dir)
        assert "Cartesian" not in get_executed_plan(
            result_df
        ) and "NestedLoop" not in get_executed_plan(result_df)
        return [row.asDict() for row in result_df.collect()]

    jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            (job, name): pool.submit(run_job, job, path)
            for job in jobs
            for name, path in data_dirs.items()
        }


@pytest.mark.parametrize("job", QUERIES + STAGES)
def test_null_ids_duplicates_and_extra_columns_do_not_affect_results(outcomes, job):
    expected = outcomes[job, "sound"].result()
    actual = outcomes[job, "messy"].result()
    assert sorted(
        repr({name: row[name] for name in expected[0]}) for row in actual
    ) == sorted(map(repr, expected))


@pytest.mark.parametrize("job", STAGES[:-1])
def test_stages_pass_extra_columns_through(outcomes, job):
    for row in outcomes[job, "messy"].result():
        assert list(row) == [*CONFLICTING_COLUMNS, "doc_id", "text", "source"]
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"?"}


@pytest.mark.parametrize("job", QUERIES + STAGES)
def test_empty_input_returns_no_rows(outcomes, job):
    assert outcomes[job, "empty"].result() == []
