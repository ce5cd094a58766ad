"""Find the ids that differ between two large tables, and filter by id without a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuetrail.operators.skew import fits_broadcast
from issuetrail.session import broadcast_threshold
from issuetrail.sources.scratch import materialize

# The Bloom filter is a table of 64-bit words. Each id sets a few bits in a single word.
MAX_FILTER_WORDS = 1 << 20
_BYTES_PER_WORD = 16
_WORD, _BITS = "_word", "_bits"


def find_differing_ids(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ids whose rows differ, counting duplicates. Only per-id row hash sums are shuffled."""
    row_hash = F.xxhash64(*left.columns, *map(F.isnull, left.columns)).alias("hash")

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        return df.select("id", row_hash, F.lit(sign).alias("sign"))

    hash_halves = {
        "high": F.shiftright("hash", 32),
        "low": F.col("hash").bitwiseAND(0xFFFFFFFF),
    }
    signed_sums = [
        F.sum(half * F.col("sign")).alias(name) for name, half in hash_halves.items()
    ]
    hash_diffs = (
        hash_rows(left, 1).union(hash_rows(right, -1)).groupBy("id").agg(*signed_sums)
    )
    return materialize(hash_diffs.filter("high != 0 OR low != 0").select("id"))


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `id` is in the materialized table `ids`."""
    candidates = df if fits_broadcast(ids) else split_candidates(df, ids)[0]
    return candidates.join(ids, "id", "left_semi")


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the complement of `filter_by_ids`. Most of these rows are not shuffled."""
    if fits_broadcast(ids):
        return df.join(ids, "id", "left_anti")
    candidates, unmatched = split_candidates(df, ids)
    return unmatched.unionByName(candidates.join(ids, "id", "left_anti"))


def split_candidates(
    df: DataFrame, ids: DataFrame, key: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `key` may be in `ids` and definite misses.

    The Bloom filter stays within the session's broadcast threshold regardless of the number of ids.
    Its false positive rate grows with that number, so an exact join must follow.
    """
    n_words = min(
        broadcast_threshold(df.sparkSession) // _BYTES_PER_WORD, MAX_FILTER_WORDS
    )
    if n_words < 1:
        return df, df.limit(0)
    word_index = F.pmod(F.xxhash64(key), F.lit(n_words))
    mask = F.expr(
        " | ".join(f"shiftleft(1L, pmod(hash({key}, {n}), 64))" for n in range(3))
    )
    keys = ids.select(F.col("id").alias(key))
    bloom_filter = keys.groupBy(word_index.alias(_WORD)).agg(
        F.bit_or(mask).alias(_BITS)
    )
    probed = df.withColumn(_WORD, word_index).join(
        F.broadcast(bloom_filter), _WORD, "left"
    )
    may_match = F.col(_BITS).bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).drop(_WORD, _BITS), probed.filter(~may_match).drop(
        _WORD, _BITS
    )
