"""Benchmark decontamination using suffix arrays over the training text.

The corpus is searched shard by shard without shuffling its text. Each shard gets a word-level suffix
array, and every suffix of every benchmark item is looked up by binary search. The range matching a
full window gives all occurrences, each of which is then extended to a maximal match. Tasks emit
only the matches, not the text.

Words are runs of letters and digits, with A-Z lower-cased, and are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuetrail.llm.batches import Slice, build_list_array, map_slices, text_bytes
from issuetrail.llm.documents import (
    DOC_KEY_COLUMNS,
    key_columns,
    pack_with_key,
    materialize_and_clean_shuffle,
)
from issuetrail.llm.words import (
    ALPHANUMERIC,
    Words,
    run_offsets,
    run_indices,
    concat_ranges,
    run_starts,
)

WINDOW_WORDS = 10
# The benchmark is sent to executors in blocks of about this size, with one corpus scan per block.
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 4 << 20

_ITEM_OVERHEAD_BYTES = 32
_LOCATION_BATCH_SIZE = 1 << 20
_MATCH_SCHEMA = "struct<doc_start:int, length:int, item_id:string, item_start:int>"
_NO_WORD = -1


class BenchmarkBlock(NamedTuple):
    """A block of benchmark items. Item `i` has the word hashes `bounds[i]:bounds[i + 1]`."""

    ids: pa.Array
    hashes: np.ndarray
    bounds: np.ndarray


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find verbatim overlap between each document and the benchmark items (`item_id`, `text`).

    Returns one row per input row with `doc_id`, `n_words`, `n_hit` (words covered by any match),
    `item_ids` (sorted strings) and `matches`. Matches are maximal and span at least `window_words`
    words, or an entire shorter item. Each has `doc_start`, `length`, `item_id` and `item_start`,
    with lengths and zero-based offsets measured in words.

    Documents and items with null text or no words never match. Items that share an id count as one.
    An item with a null id counts towards `n_hit` but is omitted from `item_ids`. Duplicate documents
    and null document ids are allowed, and other columns are ignored. An empty benchmark produces no
    matches, and an empty corpus produces an empty result.
    """
    block_dfs = list(
        _search_benchmark_blocks(docs_df, benchmark_df, window_words, block_bytes)
    )
    matches_df = (
        reduce(DataFrame.unionByName, block_dfs)
        .select(*DOC_KEY_COLUMNS, F.explode("matches").alias("match"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("match")).alias("matches"))
    )
    matches = F.coalesce("matches", F.array().cast(f"array<{_MATCH_SCHEMA}>"))

    def accumulate_coverage(acc, match):
        end = F.greatest(acc["end"], match["doc_start"] + match["length"])
        new_words = end - F.greatest(acc["end"], match["doc_start"])
        return F.struct((acc["n"] + new_words).alias("n"), end.alias("end"))

    coverage = F.aggregate(
        matches,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        accumulate_coverage,
    )
    all_docs_df = block_dfs[0].drop("matches")
    return all_docs_df.join(matches_df, DOC_KEY_COLUMNS, "left").select(
        "doc_id",
        "n_words",
        coverage["n"].cast("bigint").alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact(matches["item_id"]))).alias(
            "item_ids"
        ),
        matches.alias("matches"),
    )


def get_longest_matches(findings_df: DataFrame) -> DataFrame:
    """Aggregate `find_contamination` output per leaked item: `n_matches` and its longest match."""
    longest = F.min(
        F.struct(-F.col("length"), "doc_id", "doc_start", "item_start", "length")
    )
    return (
        findings_df.select("doc_id", F.inline("matches"))
        .groupBy("item_id")
        .agg(F.count("*").alias("n_matches"), longest.alias("m"))
        .select(
            "item_id",
            "n_matches",
            "m.length",
            "m.doc_id",
            "m.doc_start",
            "m.item_start",
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, with all columns unchanged."""
    results_df = reduce(
        DataFrame.unionByName,
        _search_benchmark_blocks(docs_df, benchmark_df, window_words, block_bytes),
    )
    contaminated_df = materialize_and_clean_shuffle(
        results_df.where(F.size("matches") > 0).select(DOC_KEY_COLUMNS).distinct()
    )
    return (
        pack_with_key(docs_df)
        .join(contaminated_df, DOC_KEY_COLUMNS, "left_anti")
        .select("doc.*")
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `symbols`, which must be non-negative and end in a unique symbol.

    Uses prefix doubling (Manber and Myers, 1993), re-sorting only the suffixes that are still tied.
    """
    size = len(symbols)
    bit_width = int(symbols.max(initial=1)).bit_length()
    prefix_len = 63 // bit_width
    padded = np.concatenate([symbols, np.zeros(prefix_len, np.int64)])
    keys = reduce(
        lambda key, i: key << bit_width | padded[i : i + size], range(prefix_len), 0
    )
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][order]
        group_starts = run_starts(keys[order])
        group_sizes = np.diff(group_starts, append=len(tied))
        ranks[suffixes] = np.repeat(tied[group_starts], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = ranks[suffix_array[tied]] * size + ranks[suffix_array[tied] + prefix_len]
        prefix_len *= 2
    return suffix_array


def _search_benchmark_blocks(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per benchmark block with each document's `n_words` and `matches`."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts_df = docs_df.select("doc_id", *key_columns(), text_bytes())
    for items in _iter_benchmark_blocks(benchmark_df, block_bytes):
        search_fn = partial(_search_shard, items=items, window_words=window_words)
        schema = f"n_words bigint, matches array<{_MATCH_SCHEMA}>"
        yield materialize_and_clean_shuffle(
            map_slices(
                texts_df,
                search_fn,
                schema,
                keep=["doc_id", *DOC_KEY_COLUMNS],
                size=SHARD_BYTES,
            )
        )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[BenchmarkBlock]:
    """Collect items in blocks, splitting each by hash until it fits or holds a single item."""
    total_bytes = F.sum(F.zeroifnull(F.length("text")) + _ITEM_OVERHEAD_BYTES)
    distinct_df = benchmark_df.select(
        F.col("item_id").cast("string"), text_bytes()
    ).distinct()
    stack = [(materialize_and_clean_shuffle(distinct_df), 0)]
    while stack:
        items_df, depth = stack.pop()
        n_items, n_bytes = items_df.agg(F.count("*"), total_bytes).first()
        if n_items > 1 and n_bytes > block_bytes:
            bucket = F.pmod(
                F.xxhash64(F.lit(depth), F.isnull("text"), "item_id", "text"), F.lit(2)
            )
            stack += [
                (items_df.where(bucket == bucket_id), depth + 1) for bucket_id in (0, 1)
            ]
        else:
            block = items_df.toArrow()
            words = Words(block["text"].to_pylist(), ALPHANUMERIC, lower=True)
            yield BenchmarkBlock(
                block["item_id"].combine_chunks(), words.hashes(), words.bounds
            )


def _search_shard(shard: Slice, items: BenchmarkBlock, window_words: int) -> dict:
    words = Words(shard.texts(), ALPHANUMERIC, lower=True)
    codes, vocabulary = pd.factorize(words.hashes())
    # End each document with a unique sentinel and each item with `_NO_WORD`, so matches stop there.
    text = np.insert(codes, words.bounds[1:], len(vocabulary) + np.arange(len(shard)))
    query = np.insert(
        pd.Index(vocabulary).get_indexer(items.hashes), items.bounds[1:], _NO_WORD
    )
    doc_offsets = run_offsets(words.counts + 1)
    item_offsets = run_offsets(np.diff(items.bounds) + 1)

    item_sizes = np.diff(items.bounds)
    min_lengths = np.minimum(item_sizes, window_words)
    n_suffixes = (item_sizes - min_lengths + 1) * (item_sizes > 0)
    suffixes = concat_ranges(item_offsets[:-1], n_suffixes)
    min_lengths = np.repeat(min_lengths, n_suffixes)
    suffix_array = build_suffix_array(text)
    low, high = _find_suffix_ranges(text, suffix_array, query, suffixes, min_lengths)
    text_starts, query_starts = _find_match_starts(
        text, suffix_array, query, suffixes, low, high
    )

    doc_indices = np.searchsorted(doc_offsets, text_starts, "right") - 1
    item_indices = np.searchsorted(item_offsets, query_starts, "right") - 1
    matches = {
        "doc_start": text_starts - doc_offsets[doc_indices],
        "length": _compute_match_lengths(text, query, text_starts, query_starts),
        "item_id": items.ids.take(item_indices),
        "item_start": query_starts - item_offsets[item_indices],
    }
    return {
        "n_words": words.counts,
        "matches": build_list_array(matches, doc_indices, len(shard)),
    }


def _find_suffix_ranges(
    text: np.ndarray,
    suffix_array: np.ndarray,
    query: np.ndarray,
    suffixes: np.ndarray,
    min_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array range matching the first `min_lengths` words of each query suffix."""

    def bisect(
        low: np.ndarray, high: np.ndarray, depth: int, symbols: np.ndarray
    ) -> np.ndarray:
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) // 2
            is_before = text[suffix_array[middle] + depth] < symbols[pending]
            low[pending[is_before]] = middle[is_before] + 1
            high[pending[~is_before]] = middle[~is_before]
            pending = pending[low[pending] < high[pending]]
        return low

    low = np.zeros_like(suffixes)
    high = np.full_like(suffixes, len(suffix_array))
    active, depth = np.arange(len(suffixes)), 0
    while len(active):
        symbols = query[suffixes[active] + depth]
        low[active] = bisect(low[active], high[active], depth, symbols)
        high[active] = bisect(low[active], high[active], depth, symbols + 1)
        depth += 1
        active = active[(low[active] < high[active]) & (min_lengths[active] > depth)]
    return low, high


def _find_match_starts(
    text: np.ndarray,
    suffix_array: np.ndarray,
    query: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return the `text` and `query` offsets of left-maximal matches, sorted by text offset."""
    match_batches = []
    split_points = run_starts(run_offsets(high - low)[:-1] // _LOCATION_BATCH_SIZE)[1:]
    for batch_suffixes, starts, sizes in np.split(
        np.stack([suffixes, low, high - low]), split_points, axis=1
    ):
        positions = np.stack(
            [
                suffix_array[concat_ranges(starts, sizes)],
                batch_suffixes[run_indices(sizes)],
            ]
        )
        match_batches.append(
            positions[:, text[positions[0] - 1] != query[positions[1] - 1]]
        )
    positions = np.concatenate(match_batches, axis=1)
    return positions[:, np.argsort(positions[0])]


def _compute_match_lengths(
    text: np.ndarray,
    query: np.ndarray,
    text_starts: np.ndarray,
    query_starts: np.ndarray,
) -> np.ndarray:
    lengths = np.zeros_like(text_starts)
    active = np.arange(len(text_starts))
    while len(active):
        lengths[active] += 1
        offsets = lengths[active]
        active = active[
            text[text_starts[active] + offsets] == query[query_starts[active] + offsets]
        ]
    return lengths
