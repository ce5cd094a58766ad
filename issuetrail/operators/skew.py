"""Skew-aware joins and partitioning.

A runaway script can put a third of a tracker's log on one issue and one user. Hot keys are detected
up front and only they are split, so all other rows cost the same as in a plain shuffle.
Hot key detection affects only load balancing, never the result.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetrail.functions.arrays import count_boundaries_at_or_below
from issuetrail.session import broadcast_threshold, shuffle_partitions

# A key is hot above 1 / SPLITS_PER_TASK of an average task's rows, and is split to that size.
SPLITS_PER_TASK = 4
# Hot key detection samples about this many stored bytes per split, but never less than the
# minimum fraction of rows, because size estimates can be far too high.
SAMPLE_BYTES_PER_SPLIT = 4_096
MIN_SAMPLE_FRACTION = 0.001

BLOCK = "_block"
_SALT = "_salt"
_MATCHED = "_matched"


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = broadcast_threshold(rows.sparkSession)
    return threshold >= 0 and _estimated_bytes(rows) <= threshold


@lru_cache(maxsize=16)
def pieces_per_key(rows: DataFrame, *keys: str) -> Column | None:
    """Return the number of splits per key, as an expression over the `keys` columns.

    The expression is 1 unless the key is hot. Returns None if there are no hot keys. Detection
    scans the key columns once and is memoized for DataFrames that are joined again. Only hot key
    hashes are collected to the driver, and their number is bounded by the total split count.
    """
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*[F.col(key).try_cast(dtypes[key]) for key in keys])
    counts = _sample_rows(rows.select(key_hash.alias("hash"))).groupBy("hash").count()
    relative_size = (
        F.col("count") * _get_split_count(rows) / counts.agg(F.sum("count")).scalar()
    )
    hot_keys = (
        counts.select("hash", relative_size.alias("size"))
        .filter(F.col("size") > 1)
        .collect()
    )
    if not hot_keys:
        return None
    tiers = defaultdict(list)
    for row in hot_keys:
        tiers[2 ** ceil(log2(row.size))].append(row.hash)
    n_splits = F.coalesce(
        *[F.when(key_hash.isin(hashes), n) for n, hashes in sorted(tiers.items())]
    )
    return F.when(key_hash.isin([row.hash for row in hot_keys]), n_splits).otherwise(1)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str | Sequence[str] = "id",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join `left`, whose join keys may be skewed, to `right`, which has few rows per key.

    If either side is within the broadcast threshold, this is a plain join. Otherwise, left rows
    with hot keys, including null, are salted by their `spread_by` columns and the right rows are
    replicated once per salt. The salt is deterministic, so retried tasks partition rows identically.

    Pass `keys_like` to detect hot keys from it instead when `left` is expensive to compute. For a
    right join, it must not contain any key that is missing from `left`.
    """
    keys = _as_list(on)
    key_source = left if keys_like is None else keys_like
    sides = (key_source, left) if how == "right" else (right, key_source, left)
    n_salts = (
        None if any(map(fits_broadcast, sides)) else pieces_per_key(key_source, *keys)
    )
    if n_salts is None:
        return left.join(right, keys, how)

    salt = F.pmod(F.xxhash64(*_as_list(spread_by)), n_salts)
    salted = left.withColumns({_SALT: salt, _MATCHED: F.lit(True)})
    replicas = right.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))
    )
    joined = salted.join(replicas, [*keys, _SALT], how)
    if how == "right":
        # A hot key always matches under some salt, so drop its unmatched replicas.
        joined = joined.filter(F.col(_MATCHED).isNotNull() | (n_salts == 1))
    return joined.drop(_SALT, _MATCHED)


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a `BLOCK` column that splits each hot key into ranges of the `order_by` columns.

    Blocks are numbered in sort order and are about equal in size, so ordered work can run per
    block and be merged afterwards. All other keys stay unsplit, with a null block.
    `order_by` must be non-null integers. `rows` is read several times and should be materialized.
    """
    n_splits = pieces_per_key(rows, *keys)
    if n_splits is None:
        return rows.withColumn(BLOCK, F.lit(None).cast("int"))
    is_hot = n_splits > 1
    sort_key = F.array(*order_by).cast("array<bigint>")
    sample = _sample_rows(rows.filter(is_hot).select(sort_key.alias("place")))
    ranges = sample.repartitionByRange(_get_split_count(rows), "place").groupBy(
        F.spark_partition_id()
    )
    boundaries = sorted(start for _, start in ranges.agg(F.min("place")).collect())
    block = count_boundaries_at_or_below(boundaries, sort_key, "array<bigint>")
    return rows.withColumn(BLOCK, F.when(is_hot, block))


def _as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _sample_rows(rows: DataFrame) -> DataFrame:
    fraction = (
        SAMPLE_BYTES_PER_SPLIT * _get_split_count(rows) / max(_estimated_bytes(rows), 1)
    )
    return rows.sample(min(max(fraction, MIN_SAMPLE_FRACTION), 1.0), seed=0)


def _get_split_count(rows: DataFrame) -> int:
    return SPLITS_PER_TASK * shuffle_partitions(rows.sparkSession)


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
