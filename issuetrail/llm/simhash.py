"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and vantage-point trees."""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuetrail.llm.batches import Slice, map_slices, text_bytes
from issuetrail.llm.documents import (
    DOC_KEY_COLUMNS,
    key_columns,
    pack_with_key,
    materialize_and_clean_shuffle,
)
from issuetrail.llm.vantage import link_fingerprints
from issuetrail.llm.words import Words, run_indices, concat_ranges, run_starts
from issuetrail.operators.graphs import connected_components
from issuetrail.operators.skew import skew_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16
# Each uint64 sum packs eight one-byte bit counters, so more than 255 hashes could overflow it.
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_MAX_BYTE_VALUE = 255


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int | None = None,
) -> DataFrame:
    """Return the `doc_id`, 64-bit `fingerprint` and `component_id` of each input row.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    shingles, after ASCII lowercasing. Fingerprints within Hamming distance `max_distance` are
    linked, and `component_id` is the smallest id in the connected component. Fingerprints are
    deduplicated before the search. `shard_size` limits the fingerprints per task and does not
    affect the result.

    A text shorter than a shingle is treated as one shingle. Null and blank texts have fingerprint
    0 and are linked normally. Duplicate rows are preserved. Null ids are ignored when choosing
    `component_id`, which is null only if all ids in the group are null. Other columns are ignored.
    Empty input produces empty output.
    """
    members = _assign_groups(docs, shingle_words, max_distance, shard_size)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    joined = skew_join(
        members, component_ids, "group", "inner", spread_by=DOC_KEY_COLUMNS
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last and ties broken by text hash.
    """
    members = _assign_groups(docs, shingle_words, max_distance, None)
    min_key = F.min(F.struct(F.col("doc_id").isNull(), *DOC_KEY_COLUMNS)).alias("first")
    canonical_keys = materialize_and_clean_shuffle(
        members.groupBy("group").agg(min_key).select("first.*").select(DOC_KEY_COLUMNS)
    )
    return (
        pack_with_key(docs)
        .join(canonical_keys, DOC_KEY_COLUMNS)
        .dropDuplicates(DOC_KEY_COLUMNS)
        .select("doc.*")
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int | None
) -> DataFrame:
    """Return each row's id, `DOC_KEY_COLUMNS`, `fingerprint` and `group` (a member fingerprint)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    texts = docs.select("doc_id", *key_columns(), text_bytes())
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = materialize_and_clean_shuffle(
        map_slices(
            texts,
            fingerprint_fn,
            "fingerprint bigint",
            keep=["doc_id", *DOC_KEY_COLUMNS],
        )
    )
    distinct_fingerprints = materialize_and_clean_shuffle(
        fingerprints.select("fingerprint").distinct()
    )
    edges = link_fingerprints(distinct_fingerprints, max_distance, shard_size)
    components = connected_components(edges).withColumnRenamed("id", "fingerprint")
    joined = skew_join(
        fingerprints, components, "fingerprint", spread_by=DOC_KEY_COLUMNS
    )
    return materialize_and_clean_shuffle(
        joined.withColumn("group", F.coalesce("component", "fingerprint"))
    )


def _compute_fingerprints(part: Slice, shingle_words: int) -> dict:
    # Normalize whitespace to single spaces so each shingle is a contiguous slice of the buffer.
    words = Words(
        [b" ".join((text or b"").split()) for text in part.texts()], lower=True
    )
    n_shingles = np.maximum(words.window_counts(shingle_words), words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    rows = run_indices(n_shingles)
    ends = np.minimum(starts + shingle_words, words.bounds[rows + 1])
    bit_counts = np.zeros((len(part), 64), np.int64)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        shingles = words.passages(starts[batch], ends[batch])
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
        _count_bits(
            bit_counts, rows[batch], np.fromiter(hashes, np.uint64, len(shingles))
        )
    bits = np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
    return {"fingerprint": bits.view("<i8").ravel()}


def _count_bits(bit_counts: np.ndarray, rows: np.ndarray, hashes: np.ndarray) -> None:
    """Increment `bit_counts[row, bit]` by the number of the row's hashes with that bit set."""
    segment_starts = np.union1d(
        run_starts(rows), np.arange(0, len(rows), _MAX_BYTE_VALUE)
    )
    for shift in range(8):
        sums = np.add.reduceat(
            hashes >> np.uint64(shift) & _LOW_BIT_OF_EACH_BYTE, segment_starts
        )
        counts = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
        np.add.at(
            bit_counts[:, shift::8], rows[segment_starts], counts.astype(np.int64)
        )
