"""Build a Merkle manifest of a corpus and inclusion proofs for its documents.

Each source has a tree over its documents in id order, and a top-level tree combines the source
roots. Nodes are stored as rows that reference their parents. A recursive query follows these
references from every leaf: each step appends the node's siblings to the leaf's proof and combines
them with a running hash of the current document. Only an unchanged document reproduces the root.

A parent's hash is the SHA-256 of its children's hashes in lower-case hexadecimal. Rows store the
raw 32-byte digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    lower,
    octet_length,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from rxledger.llm.corpus import deduplicate_by_doc_id
from rxledger.llm.offsets import with_offsets
from rxledger.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# The low bits of a node id encode its level. Top-level tree levels come after all source levels.
_LEVELS, _FIRST_TOP_LEVEL = 128, 64
# All leaves share the root, so to avoid join skew a node is replicated for each band of this many
# leaves below it.
_BAND_LEAVES = 256
# One task builds all levels above this many consecutive nodes.
_BLOCK_NODES = 4096

# Siblings are recorded as their parent id and the position to exclude. Spark shuffles the rows at
# every step, and carrying the hashes would make them several times as large as the documents.
_ANCESTOR_TRAVERSAL_SQL = """
WITH RECURSIVE climb AS (
    SELECT band, doc_id, parent_id, position, presented AS folded, subroot, root,
           CAST(array() AS array<struct<parent_id bigint, position int>>) AS siblings
    FROM {{leaves}}
    UNION ALL
    SELECT * EXCEPT (ancestors) FROM (
        SELECT climb.*, ancestors
        FROM climb JOIN {{bands}} AS above ON above.band = climb.band
        WHERE parent_id IS NOT NULL
        {links}
    )
)
SELECT * FROM climb LIMIT ALL
"""
_TRAVERSAL_STEP_SQL = """
|> EXTEND ancestors[parent_id] AS parent
|> SELECT band, doc_id, parent.parent_id, parent.position,
          IF(parent_id IS NULL, folded, unhex(sha2(lower(hex(
              overlay(parent.children PLACING folded FROM 32 * position + 1 FOR 32)
          )), 256))) AS folded,
          coalesce(parent.subroot, subroot) AS subroot,
          coalesce(parent.root, root) AS root,
          IF(parent_id IS NULL, siblings, siblings || array(struct(parent_id, position))) siblings,
          ancestors
"""
_PROOF_SQL = """transform(siblings, run -> struct(run.position, lower(hex(
    overlay(ancestors[run.parent_id].children PLACING X'' FROM 32 * run.position + 1 FOR 32)
)) AS siblings))"""
_LEAF_HASH_SQL = """IF(size(siblings) = 0, root,
    substr(ancestors[siblings[0].parent_id].children, 32 * siblings[0].position + 1, 32))"""
# Validate the siblings, or a document that contains a hash could be passed off as its parent node.
_ROOT_FROM_PROOF_SQL = r"""aggregate(proof, presented, (folded, run) -> IF(
    run.siblings RLIKE r'\A(?:[0-9a-f]{64})*+\z'
        AND run.position BETWEEN 0 AND length(run.siblings) DIV 64,
    sha2(overlay(run.siblings PLACING folded FROM 64 * run.position + 1 FOR 0), 256),
    NULL
))"""


def compute_leaf_hashes(
    docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``hash``.

    A field is serialized as its UTF-8 byte length, a colon and its text, or as ``-`` if it is null,
    so different rows never have the same serialization.
    """
    deduplicated = deduplicate_by_doc_id(
        docs.select(*dict.fromkeys(["doc_id", "source", "text", *fields]))
    )
    values = (col(name).cast("string") for name in fields)
    serialized = (
        coalesce(concat(octet_length(x), lit(":"), x), lit("-")) for x in values
    )
    return deduplicated.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("source").cast("string").alias("source"),
        unhex(sha2(concat(*serialized), 256)).alias("hash"),
    )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS, fanout: int = 16
) -> DataFrame:
    """Build the table of Merkle tree nodes to store with the corpus.

    Each node has a ``node_id``, a ``parent_id`` (null for the root), a ``position`` under its
    parent, a ``hash``, and the indices of its ``first_leaf`` and ``last_leaf``. Leaves have a
    ``doc_id``; internal nodes have their concatenated child hashes in ``children``. ``source`` is
    set up to and including the source's root, which is flagged by ``is_subroot``. While a level has
    multiple nodes, each group of ``fanout`` gets a parent, as does any remainder, even one node.

    Sources are sorted in byte order, nulls first. Null and empty fields hash differently, and texts
    are hashed in full. Rows with a null id are dropped, documents are deduplicated by id, other
    columns are not read, and empty input produces no nodes. Only hashes are shuffled, and range
    partitioning splits large sources across partitions.
    """
    return _build_merkle_tree(compute_leaf_hashes(docs, fields), fanout)


def update_manifest(
    manifest: DataFrame,
    changed: DataFrame,
    removed: DataFrame | None = None,
    fields: Sequence[str] = LEAF_FIELDS,
    fanout: int = 16,
) -> DataFrame:
    """Build the next release's manifest without reading unchanged documents.

    Deletes every ``doc_id`` in ``removed``, then upserts the ``changed`` documents. If ``fields``
    matches those used for ``manifest``, the result equals ``build_manifest`` on the full release.
    Removing an unknown or null id is a no-op. Nulls and duplicates in ``changed`` are handled as in
    ``build_manifest``.
    """
    upserts = compute_leaf_hashes(changed, fields)
    retained = _leaves(manifest)
    for excluded in (upserts,) if removed is None else (upserts, removed):
        retained = retained.join(excluded.select("doc_id"), "doc_id", "left_anti")
    return _build_merkle_tree(retained.unionByName(upserts), fanout)


def diff_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two manifests built from the same fields, without reading any documents.

    Returns ``doc_id``, ``old_source``, ``new_source`` and ``change`` (``added``, ``removed`` or
    ``edited``) for each document that differs. If one manifest is empty, every document is added or
    removed.
    """
    old_leaves, new_leaves = (
        _leaves(nodes).toDF("doc_id", f"{side}_source", f"{side}_hash")
        for side, nodes in (("old", old), ("new", new))
    )
    change_expr = "IF(old_hash IS NULL, 'added', IF(new_hash IS NULL, 'removed', 'edited')) AS change"
    is_unchanged = expr("old_hash <=> new_hash AND old_source <=> new_source")
    changes = old_leaves.join(new_leaves, "doc_id", "full").filter(~is_unchanged)
    return changes.selectExpr("doc_id", "old_source", "new_source", change_expr)


def build_proofs(
    manifest: DataFrame,
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    stride: int = 3,
) -> DataFrame:
    """Build an inclusion proof for each leaf of ``manifest`` and check it against ``docs``.

    Returns ``doc_id``; the manifest's ``leaf``, ``subroot`` and ``root`` hashes; the ``proof``,
    with the node's ``position`` and concatenated ``siblings`` at each level from the leaf up; the
    ``folded_root`` recomputed from the current document; and ``verified``, true if the roots match.
    Each recursive step costs two shuffles, so it follows ``stride`` parent links at once. The
    stride does not affect the result.

    A document missing from ``docs`` keeps its proof but has a null ``folded_root``. A document
    missing from the manifest has only its id. Neither is verified. Nulls and duplicates are handled
    as in ``build_manifest``.
    """
    root_exprs = (
        "IF(is_subroot, hash, NULL) AS subroot",
        "IF(parent_id IS NULL, hash, NULL) AS root",
    )
    first_band, last_band = (
        f"{column} DIV {_BAND_LEAVES}" for column in ("first_leaf", "last_leaf")
    )
    current_hashes = compute_leaf_hashes(docs, fields).selectExpr(
        "doc_id", "hash AS presented"
    )
    leaves = manifest.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", f"{first_band} AS band", "parent_id", "position", *root_exprs
    )
    # Spread documents missing from the manifest over unused negative band ids to avoid skew.
    band = expr("coalesce(band, -1L - pmod(doc_id, 1048576))")
    leaves = leaves.join(current_hashes, "doc_id", "full").withColumn("band", band)
    parents = manifest.filter("children IS NOT NULL").selectExpr(
        f"explode(sequence({first_band}, {last_band})) AS band",
        f"struct(node_id, struct(parent_id, position, children, {', '.join(root_exprs)})) AS entry",
    )
    bands = parents.groupBy("band").agg(
        expr("map_from_entries(collect_list(entry)) ancestors")
    )
    bands = materialize(bands, "ancestors")
    steps = docs.sparkSession.sql(
        _ANCESTOR_TRAVERSAL_SQL.format(links=_TRAVERSAL_STEP_SQL * stride),
        leaves=leaves,
        bands=bands,
    )
    return (
        steps.filter("parent_id IS NULL")
        .join(bands, "band", "left")
        .select(
            "doc_id",
            _to_hex(expr(_LEAF_HASH_SQL)).alias("leaf"),
            _to_hex("subroot").alias("subroot"),
            _to_hex("root").alias("root"),
            expr(_PROOF_SQL).alias("proof"),
            when(isnotnull("root"), _to_hex("folded")).alias("folded_root"),
            expr("folded <=> root AS verified"),
        )
    )


def verify_proofs(
    proofs: DataFrame, docs: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return each ``doc_id`` and whether it is ``verified`` against a trusted hexadecimal ``root``.

    Intended for consumers who have some documents and their ``build_proofs`` rows but no manifest.
    Only ``doc_id`` and ``proof`` are read from ``proofs``, which may be untrusted. A missing, null
    or malformed proof fails verification; if a document has several proofs, one valid proof is
    enough. Nulls and duplicates in ``docs`` are handled as in ``build_manifest``.
    """
    current_hashes = compute_leaf_hashes(docs, fields).select(
        "doc_id", _to_hex("hash").alias("presented")
    )
    with_proofs = current_hashes.join(
        proofs.select("doc_id", "proof"), "doc_id", "left"
    )
    matches_root = expr(_ROOT_FROM_PROOF_SQL).eqNullSafe(root.lower())
    return with_proofs.groupBy("doc_id").agg(bool_or(matches_root).alias("verified"))


def _leaves(manifest: DataFrame) -> DataFrame:
    return manifest.filter("doc_id IS NOT NULL").select("doc_id", "source", "hash")


def _build_merkle_tree(leaves: DataFrame, fanout: int) -> DataFrame:
    if fanout < 2:
        raise ValueError("a node needs room for two children or more")
    leaf_hashes = materialize(leaves, "leaves")
    source_sizes = materialize(
        leaf_hashes.groupBy("source").agg(count("*").alias("width")), "source-sizes"
    )
    source_count, max_width = source_sizes.agg(
        count("*"), zeroifnull(F.max("width"))
    ).first()
    source_nodes = _build_upper_levels(
        _index_leaves(leaf_hashes, source_sizes), 0, max_width, fanout
    )
    subroots = source_nodes.filter("width = 1").withColumns(
        {"tree": lit(0), "index": col("source_no"), "width": lit(source_count)}
    )
    top_nodes = _build_upper_levels(subroots, _FIRST_TOP_LEVEL, source_count, fanout)
    nodes = (
        source_nodes.filter("width > 1")
        .unionByName(top_nodes)
        .selectExpr(
            "node_id",
            f"IF(width > 1, (tree + index DIV {fanout}) * {_LEVELS} + level + 1, NULL) AS parent_id",
            f"int(index % {fanout}) AS position",
            f"level = {_FIRST_TOP_LEVEL} AS is_subroot",
            f"IF(level <= {_FIRST_TOP_LEVEL}, source, NULL) AS source",
            *("doc_id", "hash", "children", "first_leaf", "last_leaf"),
        )
    )
    return materialize(nodes, "manifest")


def _index_leaves(leaf_hashes: DataFrame, source_sizes: DataFrame) -> DataFrame:
    """Add each leaf's ``index`` in its source, and the source's ``width`` and offset (``tree``).

    Sentinel rows holding the source's size are sorted before and after its leaves. Running totals
    then give every leaf its source's start and end offsets, without a join on the source.
    """
    sentinels = source_sizes.selectExpr(
        "source", "stack(2, 0, width, 0L, 2, 0L, width) (part, opens, ends)"
    )
    leaf_rows = leaf_hashes.selectExpr("*", "1 AS part", "0L AS opens", "0L AS ends")
    indexed = with_offsets(
        leaf_rows.unionByName(sentinels, allowMissingColumns=True),
        ["source", "part", "doc_id"],
        place=expr("int(part = 1)"),
        source_no=expr("int(part = 2)"),
        tree=col("ends"),
        beyond=col("opens"),
    )
    return indexed.filter("part = 1").selectExpr(
        f"place * {_LEVELS} AS node_id",
        "binary(NULL) AS children",
        "place AS first_leaf",
        "place AS last_leaf",
        "place - tree AS index",
        "beyond - tree AS width",
        *("doc_id", "source", "hash", "source_no", "tree"),
    )


def _build_upper_levels(
    nodes: DataFrame, level: int, max_width: int, fanout: int
) -> DataFrame:
    """Return the nodes at ``level`` and above, building as many levels as possible per shuffle."""
    tiers = []
    nodes = nodes.withColumn("level", lit(level))
    while max_width > 1:
        height = 1
        while fanout**height < max_width and fanout ** (height + 1) <= _BLOCK_NODES:
            height += 1
        blocks = nodes.withColumn("block", expr(f"index DIV {fanout**height}"))
        blocks = blocks.repartition("tree", "block")
        for child_level in range(level, level + height):
            blocks = _add_parent_level(blocks, child_level, fanout)
        tiers.append(materialize(blocks.drop("block"), "levels"))
        level = level + height
        max_width = -(-max_width // fanout**height)
        needs_parent = expr(f"level = {level} AND width > 1")
        tiers[-1], nodes = tiers[-1].filter(~needs_parent), tiers[-1].filter(
            needs_parent
        )
    return reduce(DataFrame.union, tiers or [nodes])


def _add_parent_level(nodes: DataFrame, level: int, fanout: int) -> DataFrame:
    """Add the level above ``level``, deriving each parent row from a copy of its first child."""
    needs_parent = f"level = {level} AND width > 1"
    parent_index = f"index DIV {fanout}"
    sibling_window = Window.partitionBy(
        "tree", "block", "level", expr(parent_index)
    ).orderBy("index")
    sibling_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_siblings = nodes.select(
        "*",
        collect_list(when(expr(needs_parent), _to_hex("hash")))
        .over(sibling_window)
        .alias("hashes"),
        F.max("last_leaf").over(sibling_window).alias("reach"),
    )
    parent_exprs = {
        "node_id": f"(tree + {parent_index}) * {_LEVELS} + level + 1",
        "doc_id": "NULL",
        "hash": "unhex(sha2(array_join(hashes, ''), 256))",
        "children": "unhex(array_join(hashes, ''))",
        "last_leaf": "reach",
        "index": parent_index,
        "width": f"(width + {fanout - 1}) DIV {fanout}",
        "level": "level + 1",
    }
    is_parent_expr = f"explode(IF({needs_parent} AND index % {fanout} = 0, array(false, true), array(false)))"
    return with_siblings.withColumn("is_parent", expr(is_parent_expr)).selectExpr(
        *(
            f"IF(is_parent, {parent_exprs[c]}, {c}) AS {c}" if c in parent_exprs else c
            for c in nodes.columns
        )
    )


def _to_hex(hashes: Column | str) -> Column:
    return lower(F.hex(hashes))
