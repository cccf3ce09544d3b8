"""End-to-end pipeline tests on a corpus with one injected case per stage."""

import numpy as np
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    collect_by_doc_id,
    make_corpus_df,
    generate_text,
    table,
    token_ids,
)
from tests.support import collect_sorted_rows


def test_removes_injected_cases_and_preserves_clean_documents(spark, tmp_path):
    item = generate_text("item", 40)
    passage = generate_text("passage", 60)
    clean = {n: generate_text(n, 80) for n in range(100)} | {
        100: generate_text(100, 4000),
        101: f"{generate_text(101, 90)} {passage}",
    }
    # Nonsense words stand in for toxic terms.
    toxic = {
        n: f"{generate_text(n, 30)} blorf snarg {generate_text(-n, 30)}"
        for n in range(200, 230)
    }
    injected = {
        300: clean[5],
        301: f"{clean[100]} more",
        302: f"{passage} {generate_text(302, 90)}",
        303: f"{generate_text(303, 70)} {item}",
    }
    tables = {
        "documents": make_corpus_df(spark, clean | toxic | injected),
        "labels": table(
            spark,
            "doc_id long, toxic int",
            [(n, int(n in toxic)) for n in [*clean, *range(200, 225)]],
        ),
        "benchmark": table(spark, "item_id long, text string", [(0, item)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    tokens_by_doc = {}
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "piece", "ids"
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    assert tokens_by_doc == {
        n: [*token_ids(text), 1]
        for n, text in (clean | {302: generate_text(302, 90)}).items()
    }


def test_passage_deduplication_updates_n_chars_and_drops_emptied_documents(spark):
    passage = generate_text(0, 20)
    docs_df = make_corpus_df(
        spark, [passage, f"{passage} né", passage, None]
    ).withColumn("n_chars", lit(-1))
    assert collect_by_doc_id(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, ""), "n_chars"
    ) == {0: -1, 1: 2, 3: -1}
