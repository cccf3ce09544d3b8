"""Join helpers for heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# Number of 64-bit words in the Bloom filter: 8 MB of bits, regardless of the number of hashes.
_PREFILTER_WORDS = 1 << 20


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``join_key``, to an aggregate with one row per key.

    Adaptive query execution splits a skewed partition across tasks, but only if both sides of the
    join come directly from a shuffle. An aggregate is already partitioned by its key and would not
    be shuffled again. Adding the key's hash to the join key forces that shuffle, unless the
    aggregate is small enough for Spark to broadcast.
    """
    left, right = (
        side.withColumn("key_hash", xxhash64(join_key)) for side in (df, lookup)
    )
    joined = left.join(right, ["key_hash", join_key], how)
    lookup_cols = (
        name for name in lookup.columns if name != join_key and name in joined.columns
    )
    return joined.selectExpr(*df.columns, *lookup_cols)


def sieve(df: DataFrame, target_hashes: DataFrame, hash_col: str) -> DataFrame:
    """Prefilter ``df``, without shuffling it, to rows whose ``hash_col`` is in ``target_hashes``.

    Uses a blocked Bloom filter, where each 64-bit target hash sets three bits of one word. Its size
    is bounded, so it can always be broadcast. Matching rows are always kept, but false positives
    also pass and become more frequent as the filter fills up.
    """
    word_index = pmod(hash_col, lit(_PREFILTER_WORDS))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int({hash_col} >> {shift} & 63))" for shift in (40, 46, 52)
        )
    )
    bloom_filter = target_hashes.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("set_bits")
    )
    might_contain = (word_index == col("word")) & (
        mask.bitwiseAND(col("set_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
