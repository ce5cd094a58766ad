"""Exact radius search over 64-bit fingerprints using vantage-point trees (Yianilos, 1993).

Each node partitions its points by Hamming distance to a vantage point. By the triangle inequality,
that distance differs by at most the search radius for any close pair. If the branches overlap at
the boundary, every close pair stays together in a branch, and branches can be searched separately.

Over all 64 bits, distances concentrate around 32, so an overlap of width four would contain most
points. The bits are therefore partitioned across enough trees that a close pair differs by at most
one bit in at least one of them. Each tree measures distance on its own bits and only needs an
overlap of width one. Leaves compare full fingerprints. A branch that can no longer split on its
bits forks into a new set of such trees.

The top levels distribute the points across Spark as overlapping shards, and tasks build the
remaining subtrees locally.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuetrail.llm.documents import materialize_and_clean_shuffle
from issuetrail.llm.words import mix64
from issuetrail.operators.skew import skew_join
from issuetrail.session import shuffle_partitions
from issuetrail.sources.scratch import materialize_and_measure

# Smaller shards increase parallelism; larger ones duplicate fewer boundary points.
SHARD_SIZES = (1 << 15, 1 << 20)
LEAF_SIZE = 384

# An oversized shard is routed in chunks, which all build the same tree from the same sample of
# the shard. The sample affects only the balance of the tree, not the pairs found.
_CHUNK_SIZE = 1 << 16
_SAMPLE_SIZE = 4_096
_MIN_SAMPLE_SIZE = 64
_SHARD_FILL_FACTOR = 0.75
_TRIAL_POINTS = 256
_TRIAL_VANTAGES = 4
_MAX_SPLIT_COST = 0.9
_COMPARISON_BATCH_SIZE = 1 << 20
_BIT_POSITIONS = np.arange(64, dtype=np.uint64)


class Branch(NamedTuple):
    """A tree's distance bitmask and the fraction of its comparisons not yet pruned."""

    mask: int = 0
    work: float = 0.0


class Split(NamedTuple):
    """A split by distance to the vantage point: inner (<= `boundary`) and outer (>= `boundary`)."""

    vantage: np.uint64
    mask: np.uint64
    boundary: int
    work: float

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return points[distances <= self.boundary], points[distances >= self.boundary]


def link_fingerprints(
    points: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges (`src`, `dst`) preserving the connectivity of close, distinct fingerprints.

    Each shard finds all its pairs within `max_distance` bits and emits their spanning forest,
    so a large group of near-duplicates produces no more edges than it has members.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    if shard_size is None:
        points_per_partition = points.count() // shuffle_partitions(points.sparkSession)
        shard_size = int(np.clip(points_per_partition, *SHARD_SIZES))
    elif shard_size < _MIN_SAMPLE_SIZE:
        raise ValueError(f"shard_size must be at least {_MIN_SAMPLE_SIZE}")

    def build_spanning_forest(shard: pa.Table) -> pa.Table:
        fingerprints = np.sort(_get_fingerprints(shard))
        parents = np.arange(len(fingerprints))
        for pair in find_close_pairs(fingerprints, max_distance, _get_branch(shard)):
            _union_sets(parents, *pair)
        roots = _find_roots(parents, np.arange(len(fingerprints)))
        is_non_root = roots != np.arange(len(fingerprints))
        signed = fingerprints.view(np.int64)
        return pa.table({"src": signed[is_non_root], "dst": signed[roots[is_non_root]]})

    shards = assign_overlapping_shards(points, max_distance, shard_size)
    return materialize_and_clean_shuffle(
        shards.groupBy("shard").applyInArrow(
            build_spanning_forest, "src bigint, dst bigint"
        )
    )


def assign_overlapping_shards(
    points: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Assign fingerprints to shards of at most `shard_size` so every close pair shares a shard."""
    pending = points.selectExpr(
        "0L AS shard", "0L AS mask", "0D AS work", "fingerprint"
    )
    finished = []
    while True:
        sizes = pending.groupBy("shard").agg(F.count("*").alias("size"))
        oversized, n_oversized = materialize_and_measure(
            sizes.filter(F.col("size") > shard_size), F.count("*")
        )
        if not n_oversized:
            return reduce(DataFrame.unionByName, finished, pending)
        with_size = skew_join(pending, oversized, "shard", spread_by="fingerprint")
        finished.append(with_size.filter(F.col("size").isNull()).drop("size"))
        pending = materialize_and_clean_shuffle(
            _split_oversized_shards(
                with_size.filter(F.col("size").isNotNull()), max_distance, shard_size
            )
        )


def find_close_pairs(
    points: np.ndarray, max_distance: int, branch: Branch = Branch()
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batched indices of all close pairs in sorted, distinct `points`. Pairs may repeat."""
    for _, leaf in _partition_into_leaves(
        points, points, branch, max_distance, LEAF_SIZE
    ):
        batch_rows = max(_COMPARISON_BATCH_SIZE // max(len(leaf), 1), 1)
        for offset in range(0, len(leaf), batch_rows):
            is_close = (
                np.bitwise_count(
                    leaf[offset : offset + batch_rows, None] ^ leaf[offset:]
                )
                <= max_distance
            )
            np.fill_diagonal(is_close, False)
            if is_close.any():
                positions = np.searchsorted(points, leaf[offset:])
                rows, columns = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
                yield positions[rows], positions[columns]


def _split_oversized_shards(
    oversized: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Split each shard into its descendant branches. Requires the shard's row count in `size`."""
    n_chunks = F.ceil(F.col("size") / _CHUNK_SIZE)
    hash_bucket = F.pmod(F.xxhash64("shard", "fingerprint"), F.col("size"))
    members = oversized.withColumns(
        {"piece": hash_bucket % n_chunks, "is_guide": F.lit(False)}
    )
    samples = oversized.filter(hash_bucket < _SAMPLE_SIZE).select(
        "*",
        F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("piece"),
        F.lit(True).alias("is_guide"),
    )

    def route_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = pa.Table.from_batches(batches)
        points, is_sample = _get_fingerprints(chunk), chunk["is_guide"].to_numpy()
        sample, points, branch = (
            np.sort(points[is_sample]),
            points[~is_sample],
            _get_branch(chunk),
        )
        shard = chunk["shard"].to_numpy()[:1].view(np.uint64)
        fraction = _SHARD_FILL_FACTOR * shard_size / chunk["size"][0].as_py()
        if _find_best_split(sample, branch.mask) or _partition_bits(
            sample, branch, max_distance
        ):
            leaf_size = max(fraction, _MIN_SAMPLE_SIZE / _SAMPLE_SIZE) * len(sample)
            children = _partition_into_leaves(
                sample, points, branch, max_distance, leaf_size
            )
        else:
            children = (
                (branch, block) for block in _iter_block_pairs(points, shard, fraction)
            )
        for child_index, (child, child_points) in enumerate(children, 1):
            shard_and_mask = np.array(
                [mix64(mix64(shard) + child_index)[0], child.mask], np.uint64
            ).view(np.int64)
            metadata_columns = [
                np.full(len(child_points), value)
                for value in (*shard_and_mask, child.work)
            ]
            yield pa.record_batch(
                [*metadata_columns, child_points.view(np.int64)],
                ["shard", "mask", "work", "fingerprint"],
            )

    chunks = members.unionByName(samples).groupBy("shard", "piece")
    return chunks.applyInArrow(
        route_chunk, "shard bigint, mask bigint, work double, fingerprint bigint"
    )


def _partition_into_leaves(
    sample: np.ndarray,
    points: np.ndarray,
    branch: Branch,
    max_distance: int,
    leaf_size: float,
) -> Iterator[tuple[Branch, np.ndarray]]:
    """Recursively split `sample` down to `leaf_size` and yield each leaf's branch and `points`."""
    if len(sample) <= leaf_size:
        yield branch, points
    elif split := _find_best_split(sample, branch.mask):
        child = Branch(branch.mask, branch.work * split.work)
        child_samples = split.sides(sample)
        for child_sample, child_points in zip(
            child_samples, child_samples if points is sample else split.sides(points)
        ):
            yield from _partition_into_leaves(
                child_sample, child_points, child, max_distance, leaf_size
            )
    elif trees := _partition_bits(sample, branch, max_distance):
        for tree in trees:
            yield from _partition_into_leaves(
                sample, points, tree, max_distance, leaf_size
            )
    else:
        yield branch, points


def _find_best_split(sample: np.ndarray, mask: int) -> Split | None:
    """Return the candidate split leaving the fewest comparisons, or None if it saves too few."""
    subsample = sample[:: ceil(len(sample) / _TRIAL_POINTS)]
    # Vantage points from the data separate clusters; distant ones bisect a single cluster.
    sampled_vantages = subsample[:: ceil(len(subsample) / _TRIAL_VANTAGES)]
    vantages = np.concatenate(
        [sampled_vantages, mix64(sampled_vantages + np.uint64(len(sample)))]
    )
    distances = np.bitwise_count((vantages[:, None] ^ subsample) & np.uint64(mask))
    pmf = np.stack([np.bincount(row, minlength=65) for row in distances]) / len(
        subsample
    )
    cdf = pmf.cumsum(axis=1)
    costs = cdf**2 + (1 - cdf + pmf) ** 2
    best_index, boundary = np.unravel_index(costs.argmin(), costs.shape)
    split = Split(
        vantages[best_index], np.uint64(mask), int(boundary), float(costs.min())
    )
    return split if split.work <= _MAX_SPLIT_COST else None


def _partition_bits(
    sample: np.ndarray, branch: Branch, max_distance: int
) -> list[Branch]:
    """Partition the bits across trees so any close pair differs by at most one bit in some tree.

    Returns an empty list if pruning has not yet offset the cost of the previous fork, or if any of
    the trees cannot split.
    """
    n_trees = max_distance // 2 + 1
    if branch.work * n_trees >= 1:
        return []
    subsample = sample[:: ceil(len(sample) / _TRIAL_POINTS)]
    bias = np.abs(
        (subsample[:, None] >> _BIT_POSITIONS & np.uint64(1)).mean(axis=0) - 0.5
    )
    bits = np.argsort(bias, kind="stable").tolist()
    masks = [sum(1 << bit for bit in bits[tree::n_trees]) for tree in range(n_trees)]
    can_split = all(_find_best_split(sample, mask) for mask in masks)
    return [Branch(mask, 1.0) for mask in masks] if can_split else []


def _iter_block_pairs(
    points: np.ndarray, salt: np.ndarray, fraction: float
) -> Iterator[np.ndarray]:
    """Hash-partition a cluster too dense to prune and yield every pair of blocks.

    Each pair contains roughly `fraction` of the points.
    """
    n_blocks = ceil(2 / fraction)
    block_ids = mix64(points ^ salt) % np.uint64(n_blocks)
    blocks = [points[block_ids == block] for block in range(n_blocks)]
    return map(np.concatenate, combinations(blocks, 2))


def _get_fingerprints(table: pa.Table) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)


def _get_branch(table: pa.Table) -> Branch:
    return Branch(table["mask"][0].as_py() % (1 << 64), table["work"][0].as_py())


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(parent_nodes := parents[nodes], nodes):
        parents[nodes] = parents[parent_nodes]
        nodes = parents[nodes]
    return nodes


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left, right = (
            np.maximum(left, right)[is_disjoint],
            np.minimum(left, right)[is_disjoint],
        )
        np.minimum.at(parents, left, right)
