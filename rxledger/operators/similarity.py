"""An exact edit-distance self-join that avoids an all-pairs comparison.

If a string is split into any three segments, two edits leave at least one segment intact, at nearly
the same position in the other string (Li, Deng, Wang and Feng, "Pass-Join", 2011). Strings are
therefore bucketed by segment and compared only within a bucket.

A segment shared by many strings, such as a common suffix, produces a skewed bucket. Instead of
comparing its strings, the join removes the shared segment, which cannot add to their distance, and
splits the remainder where the strings differ, repeating until every bucket is small. A skewed
bucket that cannot be split, because all its strings match, is salted across many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode, row_number, xxhash64

from rxledger.operators.joins import skew_aware_join
from rxledger.scratch import materialize

MAX_EDIT_DISTANCE = 2


def find_similar_pairs(
    df: DataFrame, column: str, max_bucket_size: int = 128
) -> DataFrame:
    """Return row pairs whose distinct, non-empty ``column`` values are one or two edits apart.

    The result has both rows as structs ``a`` and ``b``, ordered by ``column``, and their
    ``distance``. ``max_bucket_size`` trades comparisons against passes without changing the result.
    """
    pending = _assign_length_buckets(df, column)
    candidates = []
    while True:
        entries = materialize(_split_into_segment_buckets(pending), "segments")
        owners = entries.filter("owns")
        skewed = owners.groupBy("bucket").count().filter(col("count") > max_bucket_size)
        if skewed.isEmpty():
            candidates.append(_meet(owners, entries))
            break
        split_points = materialize(
            _choose_split_points(
                skew_aware_join(owners, skewed, "bucket", "left_semi")
            ),
            "cuts",
        )
        candidates.append(
            _meet(skew_aware_join(owners, skewed, "bucket", "left_anti"), entries)
        )
        candidates.append(
            _salt_skewed_buckets(
                entries,
                skewed.join(split_points, "bucket", "left_anti"),
                max_bucket_size,
            )
        )
        pending = skew_aware_join(entries, split_points, "bucket")

    owner_col = f"owner.{column}"
    probe_col = f"item.{column}"
    return (
        reduce(DataFrame.union, candidates)
        # Equal-length strings are paired in both directions, so compare only one of them.
        .filter(f"surplus > 0 OR {owner_col} < {probe_col}")
        .selectExpr(
            f"IF({owner_col} < {probe_col}, owner, item) AS a",
            f"IF({owner_col} < {probe_col}, item, owner) AS b",
            f"levenshtein({owner_col}, {probe_col}, {MAX_EDIT_DISTANCE}) AS distance",
        )
        .filter("distance > 0")
        .distinct()
    )


def _assign_length_buckets(df: DataFrame, column: str) -> DataFrame:
    """Index each string under its length (``owns``) and add probes for up to two shorter."""
    bucketed = df.selectExpr(
        "struct(*) AS item",
        f"{column} AS rest",
        f"explode(sequence(0, {MAX_EDIT_DISTANCE})) AS surplus",
    ).withColumn("bucket", expr("bigint(length(rest) - surplus)"))
    return bucketed.filter("bucket > 0").selectExpr(
        "*",
        "surplus = 0 AS owns",
        "int(bucket DIV 3) AS cut_1",
        "int(2 * bucket DIV 3) AS cut_2",
    )


def _split_into_segment_buckets(pending: DataFrame) -> DataFrame:
    """Assign each entry to a bucket per segment, removing that segment from its ``rest``.

    The first segment is aligned with the start and the last with the end. If neither matches,
    each contains one edit, so the middle one is at most one character away from either alignment.
    """
    return (
        pending.selectExpr(
            "*",
            "array(0, cut_1, cut_2, length(rest) - surplus) AS cuts",
            "stack(5, 0, 0, 1, -1, 1, 0, 1, 1, 2, surplus) AS (segment, shift)",
        )
        .filter("segment != 1 OR surplus - shift <= 1")
        .selectExpr(
            "*", "cuts[segment] + shift AS head", "cuts[segment + 1] + shift AS tail"
        )
        .filter("head >= 0 AND tail <= length(rest)")
        .selectExpr(
            "item",
            "left(rest, head) || substring(rest, tail + 1) AS rest",
            "surplus",
            "xxhash64(bucket, segment, substring(rest, head + 1, tail - head)) AS bucket",
            "owns AND shift = 0 AS owns",
        )
    )


def _choose_split_points(owners: DataFrame) -> DataFrame:
    """Choose two split points per bucket that evenly divide the owners' mismatches with a pivot.

    Buckets whose owners differ in at most two positions are omitted, as all their pairs match.
    """
    pivots = owners.groupBy("bucket").agg(
        expr("min_by(rest, xxhash64(rest)) AS pivot_text")
    )
    mismatches = expr(
        "zip_with(split(rest, ''), split(pivot_text, ''), (a, b) -> a != b)"
    )
    mismatch_counts = (
        skew_aware_join(owners, pivots, "bucket")
        .select("bucket", posexplode(mismatches).alias("place", "differs"))
        .filter("differs")
        .groupBy("bucket", "place")
        .count()
    )
    bucket_window = Window.partitionBy("bucket")
    position_window = bucket_window.orderBy("place")
    # Each segment gets at least one mismatch position, so every pass makes progress.
    first_split = expr(
        "IF(share >= 1 / 3 OR places_left = 2, struct(place, share), NULL)"
    )
    return (
        mismatch_counts.withColumns(
            {
                "share": F.sum("count").over(position_window)
                / F.sum("count").over(bucket_window),
                "places": count("*").over(bucket_window),
                "places_left": count("*").over(bucket_window)
                - row_number().over(position_window),
            }
        )
        .filter(col("places") > MAX_EDIT_DISTANCE)
        .withColumn("first", F.min(first_split).over(bucket_window))
        .filter(
            "place > first.place AND (share >= (1 + first.share) / 2 OR places_left = 1)"
        )
        .groupBy("bucket")
        .agg(expr("min(first.place) + 1 AS cut_1"), expr("min(place) + 1 AS cut_2"))
    )


def _meet(owners: DataFrame, entries: DataFrame) -> DataFrame:
    """Generate candidate pairs by joining each small bucket's owners to its entries."""
    build_side = owners.selectExpr("bucket", "item AS owner")
    return entries.join(build_side, "bucket").select("owner", "item", "surplus")


def _salt_skewed_buckets(
    entries: DataFrame, skewed: DataFrame, max_bucket_size: int
) -> DataFrame:
    """Pair up skewed buckets by salting their owners and replicating entries to every salt."""
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = f"ceil(`count` / {max_bucket_size})"
    salted = (
        skew_aware_join(entries, skewed, "bucket")
        .withColumn("salt", expr(f"explode(sequence(0, {num_salts} - 1))"))
        .withColumn("bucket", xxhash64("bucket", "salt"))
        # AQE sees only the small join input and would otherwise coalesce it into one partition.
        .repartition(num_partitions, "bucket")
    )
    return _meet(
        salted.filter(f"owns AND salt = pmod(xxhash64(item), {num_salts})"), salted
    )
