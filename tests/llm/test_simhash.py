"""Tests for SimHash vantage-point tree search against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from issuetrail.llm import vantage
from issuetrail.llm.queries import near_duplicates
from issuetrail.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    random_text,
    sort_rows,
    with_conflicting_columns,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4:
            groups = [groups[a] if group == groups[b] else group for group in groups]
    for (doc_id, _), simhash, group in zip(rows, fingerprints, groups):
        member_ids = [
            i
            for (i, _), other_group in zip(rows, groups)
            if other_group == group and i is not None
        ]
        yield doc_id, simhash, min(member_ids, default=None)


def make_clustered_fingerprints(n_scattered, n_in_cluster):
    """Generate random fingerprints, a near neighbour for each, and one dense cluster."""
    rng = np.random.default_rng(0)

    def make_flip_masks(count, max_flips, bit_width):
        bits = np.uint64(1) << rng.integers(
            bit_width, size=(count, max_flips), dtype=np.uint64
        )
        return np.bitwise_or.reduce(bits * (rng.random(bits.shape) < 0.8), axis=1)

    scattered = rng.integers(1 << 64, size=n_scattered, dtype=np.uint64)
    cluster = scattered[0] ^ make_flip_masks(n_in_cluster, 6, 30)
    return np.unique(
        np.concatenate(
            [scattered, scattered ^ make_flip_masks(n_scattered, 6, 64), cluster]
        )
    )


def brute_force_close_pairs(points, max_distance):
    is_close = np.bitwise_count(points[:, None] ^ points) <= max_distance
    return set(zip(*(indices.tolist() for indices in np.nonzero(np.triu(is_close, 1)))))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 5])
def test_close_pairs_match_brute_force(max_distance):
    points = make_clustered_fingerprints(2_000, 1_200)
    actual = {
        (min(pair), max(pair))
        for left, right in vantage.find_close_pairs(points, max_distance)
        for pair in zip(left.tolist(), right.tolist())
    }
    assert actual == brute_force_close_pairs(points, max_distance)


def test_bounds_prune_most_comparisons():
    points = make_clustered_fingerprints(30_000, 0)
    leaves = vantage._partition_into_leaves(
        points, points, vantage.Branch(), 4, vantage.LEAF_SIZE
    )
    assert sum(len(leaf) ** 2 for _, leaf in leaves) < 0.1 * len(points) ** 2


@pytest.mark.parametrize(("max_distance", "n_scattered"), [(4, 1_000), (63, 40)])
def test_shards_respect_size_limit_and_colocate_close_pairs(
    spark, max_distance, n_scattered
):
    points = make_clustered_fingerprints(n_scattered, 200).view(np.int64)
    fingerprints = spark.createDataFrame(pa.table({"fingerprint": points}))
    shards = (
        vantage.assign_overlapping_shards(fingerprints, max_distance, 150)
        .toArrow()
        .to_pandas()
    )
    assert shards.groupby("shard").size().max() <= 150
    shard_ids = shards.groupby("fingerprint")["shard"].agg(set)[points].tolist()
    assert all(
        shard_ids[a] & shard_ids[b]
        for a, b in brute_force_close_pairs(points.view("u8"), max_distance)
    )


@pytest.fixture(scope="module")
def rows():
    """Return a near-duplicate chain with distant endpoints, duplicates, unrelated texts and edge cases."""
    words, chain = random_text(1, 500).split(), []
    for step in range(60):
        words[7 * step] = "edit"
        chain.append((200 - step, " ".join(words)))
    duplicates = [
        (300 + i, random_text(2, 80).upper() if i % 2 else random_text(2, 80))
        for i in range(40)
    ]
    return (
        chain
        + duplicates
        + [(i, random_text(i, 30)) for i in range(10, 100)]
        + make_edge_case_rows()
    )


def test_groups_near_duplicates_across_shards(spark, no_broadcast, rows):
    groups = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, rows)), shard_size=100
    )
    actual = [
        (doc_id, simhash % 2**64, canonical_id)
        for doc_id, simhash, canonical_id in groups.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows))


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    expected = {
        (doc_id, simhash)
        for doc_id, simhash, canonical_id in brute_force(rows)
        if doc_id == canonical_id
    }
    assert deduplicated.dtypes == docs.dtypes
    assert sort_rows(
        (r.doc_id, fingerprint(r.text)) for r in deduplicated.collect()
    ) == sort_rows(expected)


def test_near_duplicates_matches_brute_force_on_sample(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    expected = brute_force(list(zip(docs["doc_id"], docs["text"])))
    assert sort_rows(near_duplicates(spark, sample).collect()) == sort_rows(
        (doc_id, f"{simhash:016x}", canonical_id)
        for doc_id, simhash, canonical_id in expected
    )
