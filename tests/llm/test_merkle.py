"""Test Merkle manifests and recursive proof generation against a pure-Python reference."""

from hashlib import sha256
from itertools import groupby

import pytest

from rxledger.llm import merkle
from rxledger.llm.queries import compute_proof_digests
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import get_executed_plan, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def reference_tree(nodes, fanout):
    """Return the root and each input node's proof path: its (position, siblings) at every level."""
    paths, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, path in enumerate(paths):
            group, position = divmod(leaf_index // span, fanout)
            path.append(
                (
                    position,
                    "".join(groups[group][:position] + groups[group][position + 1 :]),
                )
            )
        nodes, span = [digest(*group) for group in groups], span * fanout
    return nodes[0], paths


def compute_root_from_proof(node_hash, proof):
    for position, siblings in proof:
        node_hash = digest(
            siblings[: 64 * position], node_hash, siblings[64 * position :]
        )
    return node_hash


def reference_proofs(original_docs, current_docs, fanout=16):
    sorted_docs = sorted(
        original_docs,
        key=lambda row: (row[1] is not None, (row[1] or "").encode(), row[0]),
    )
    source_groups = [list(rows) for _, rows in groupby(sorted_docs, lambda row: row[1])]
    trees = [
        reference_tree([hash_leaf(row) for row in rows], fanout)
        for rows in source_groups
    ]
    root, subroot_paths = reference_tree([subroot for subroot, _ in trees], fanout)
    current_hashes = {row[0]: hash_leaf(row) for row in current_docs}
    proofs = []
    for rows, (subroot, paths), subroot_path in zip(
        source_groups, trees, subroot_paths
    ):
        for row, path in zip(rows, paths):
            computed_root = compute_root_from_proof(
                current_hashes[row[0]], path + subroot_path
            )
            proofs.append(
                (
                    row[0],
                    hash_leaf(row),
                    subroot,
                    root,
                    path + subroot_path,
                    computed_root,
                    computed_root == root,
                )
            )
    return sorted(proofs)


def reference_digests(original_docs, current_docs):
    proofs = reference_proofs(original_docs, current_docs)
    return [
        (*row[:4], digest(*(siblings for _, siblings in row[4])), *row[5:])
        for row in proofs
    ]


def make_documents(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (
            n * 7919 % 1009 - 500,
            source,
            [None, "", "en"][n % 3],
            n or None,
            EDGE_CASE_TEXTS[n % 10],
        )
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "sizes, fanout, stride",
    [
        ({None: 17, "": 1, "Z": 16, "a": 257, "～": 2, "😀": 1}, 16, 3),
        ({f"s{n}": n for n in range(1, 11)}, 3, 2),
        ({"only": 5}, 2, 1),
        ({None: 1}, 16, 3),
    ],
    ids=["runs of one", "many sources", "one source", "one document"],
)
def test_proofs_match_reference(spark, monkeypatch, sizes, fanout, stride):
    monkeypatch.setattr(merkle, "_BLOCK_NODES", fanout**2)
    original_docs = make_documents(sizes)
    current_docs = [
        (*row[:4], f"{row[4]}!") if row[0] % 3 == 0 else row for row in original_docs
    ]
    manifest_df = merkle.build_manifest(
        table(spark, DOCUMENT_SCHEMA, original_docs), fanout=fanout
    )
    proofs_df = merkle.build_proofs(
        manifest_df, table(spark, DOCUMENT_SCHEMA, current_docs), stride=stride
    )
    rows = collect_sorted_rows(proofs_df)
    assert rows == reference_proofs(original_docs, current_docs, fanout)
    assert all(row[-1] == (row[0] % 3 != 0) for row in rows)
    assert "UnionLoop" in get_executed_plan(
        proofs_df
    ) and "Python" not in get_executed_plan(proofs_df)


def test_stored_manifest_detects_removed_added_and_modified_documents(spark, tmp_path):
    original_docs = [(n, "web", "en", 1, "x") for n in range(4)]
    merkle.build_manifest(table(spark, DOCUMENT_SCHEMA, original_docs)).write.parquet(
        f"{tmp_path}/manifest"
    )
    current_docs = [
        original_docs[0],
        (2, "book", "en", 1, "x"),
        (3, "web", "en", 1, None),
        (9, *original_docs[0][1:]),
    ]
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    proofs_df = merkle.build_proofs(
        manifest_df, table(spark, DOCUMENT_SCHEMA, current_docs)
    )
    result_df = proofs_df.selectExpr(
        "doc_id", "isnull(leaf)", "isnull(folded_root)", "verified"
    )
    assert collect_sorted_rows(result_df) == [
        (0, False, False, True),
        (1, False, True, False),
        (2, False, False, False),
        (3, False, False, False),
        (9, True, True, False),
    ]


def test_incremental_manifest_update_matches_full_rebuild(spark):
    deleted, moved, edited, restored, *unchanged = original_docs = make_documents(
        {"gone": 1, None: 3, "web": 17}
    )
    upserts = [
        (moved[0], "new", *moved[2:]),
        (*edited[:4], None),
        (700, "web", "", 0, ""),
    ]
    upserts += [restored]
    removed_df = table(
        spark,
        "doc_id long",
        [(deleted[0],), (deleted[0],), (restored[0],), (None,), (9,)],
    )
    old_manifest_df = merkle.build_manifest(
        table(spark, DOCUMENT_SCHEMA, original_docs)
    )
    batch_df = table(spark, DOCUMENT_SCHEMA, upserts * 2).selectExpr("*", "1 AS hash")
    new_manifest_df = merkle.update_manifest(old_manifest_df, batch_df, removed_df)

    release = upserts + unchanged
    expected = reference_proofs(release, release)
    assert (
        collect_sorted_rows(
            merkle.build_proofs(new_manifest_df, table(spark, DOCUMENT_SCHEMA, release))
        )
        == expected
    )
    expected_subroots = {
        row[1]: proof[2] for row, proof in zip(sorted(release), expected)
    }
    subroots_df = new_manifest_df.filter("is_subroot").selectExpr(
        "source", "lower(hex(hash))"
    )
    assert dict(subroots_df.collect()) == expected_subroots
    assert collect_sorted_rows(
        merkle.diff_manifests(old_manifest_df, new_manifest_df)
    ) == sorted(
        [
            (deleted[0], "gone", None, "removed"),
            (moved[0], None, "new", "edited"),
            (edited[0], None, None, "edited"),
            (700, None, "web", "added"),
        ]
    )
    assert merkle.diff_manifests(old_manifest_df.limit(0), new_manifest_df).filter(
        "change = 'added'"
    ).count() == len(release)
    assert merkle.update_manifest(
        new_manifest_df, batch_df.limit(0), removed=new_manifest_df
    ).isEmpty()


def test_verify_proofs_needs_only_root_and_rejects_forged_proofs(spark):
    # Synthetic forgery: a document in the manifest embeds the leaf hash of one that is not.
    forged = (7000, "a", "en", 1, "forged")
    leaf_prefix = "4:90001:a2:en1:1108:"
    padding = "." * (64 - len(leaf_prefix))
    doc_with_hash = (9000, "a", "en", 1, padding + hash_leaf(forged))
    original_docs = [*make_documents({"a": 20, None: 1}), doc_with_hash]
    valid_proofs = reference_proofs(original_docs, original_docs)
    root = valid_proofs[0][3]
    paths = {row[0]: row[4] for row in valid_proofs}
    paths[7000] = [(1, leaf_prefix + padding), *paths[9000]]
    assert compute_root_from_proof(hash_leaf(forged), paths[7000]) == root

    doc_without_proof, edited, doc_with_bad_proof, *valid_docs = original_docs
    del paths[doc_without_proof[0]]
    paths[doc_with_bad_proof[0]] = [(2**31 - 1, ""), (None, None)]
    proof_rows = [*paths.items(), (valid_docs[0][0], None), (None, [])]
    ddl = "doc_id long, proof array<struct<position int, siblings string>>"
    proofs_df = spark.createDataFrame(proof_rows, ddl).selectExpr(
        "*", "true AS verified", "1 presented"
    )
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            doc_without_proof,
            (*edited[:4], "edited"),
            doc_with_bad_proof,
            forged,
            *valid_docs,
        ],
    )
    rejected = [
        (row[0], False)
        for row in (doc_without_proof, edited, doc_with_bad_proof, forged)
    ]
    expected = sorted(rejected + [(row[0], True) for row in valid_docs])
    assert (
        collect_sorted_rows(merkle.verify_proofs(proofs_df, docs_df, root)) == expected
    )
    assert merkle.verify_proofs(proofs_df, docs_df.limit(0), root).isEmpty()


def test_handles_duplicate_rows_long_texts_and_conflicting_columns(spark):
    rows = [(1, "a", None, None, "é" * 3_000_000), (2, "a", "en", 1, "y")]
    dirty_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [*rows, rows[1], (2, "b", "en", 1, "x"), (None, "a", "", 0, "")],
    )
    dirty_df = dirty_df.selectExpr(
        "*", "1 AS hash", "2 AS place", "3 AS root", "4 AS width"
    )
    assert collect_sorted_rows(
        compute_proof_digests(dirty_df, dirty_df)
    ) == reference_digests(rows, rows)
    assert compute_proof_digests(dirty_df.limit(0), dirty_df.limit(0)).collect() == []


def test_proof_generation_ignores_session_cte_recursion_row_limit(spark):
    docs = make_documents({"a": 200})
    docs_df = table(spark, DOCUMENT_SCHEMA, docs)
    spark.conf.set("spark.sql.cteRecursionRowLimit", "50")
    try:
        assert collect_sorted_rows(
            compute_proof_digests(docs_df, docs_df)
        ) == reference_digests(docs, docs)
    finally:
        spark.conf.unset("spark.sql.cteRecursionRowLimit")
