"""Duplicate passage removal using seed-and-extend matching.

1. Seed. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the `seed_words`-gram with the
   lowest hash in every window of `min_words` as its anchor. Identical windows select the same
   anchor, so no duplicate is missed. A seed's context is the union of the windows that selected it.
2. Join. Seeds are joined on their anchor; most have no match and are dropped. Seeds with identical
   contexts match in full, so they are deduplicated to one representative for the remaining steps.
3. Extend. Each context is compared with its anchor's pivot, word by word in both directions.
   Matches of at least `min_words` are kept. Comparing against a single pivot keeps the cost linear
   in the number of seeds, regardless of how many documents share an anchor.
4. Two contexts may also match each other where both diverge from the pivot. Counting the few
   windows that extend past the pivot match finds these cases exactly.
5. Overlapping or adjacent matches are merged into maximal spans and removed from the text.

Words and passages are compared by 64-bit hashes.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuetrail.llm.batches import (
    ROW_INDEX_COLUMN,
    Slice,
    build_list_array,
    map_slices,
    text_bytes,
)
from issuetrail.llm.documents import (
    DOC_KEY_COLUMNS,
    key_columns,
    pack_with_key,
    materialize_and_clean_shuffle,
)
from issuetrail.llm.words import (
    PassageHashes,
    Words,
    run_indices,
    concat_ranges,
    run_starts,
)
from issuetrail.operators.skew import skew_join

MIN_WORDS = 35
SEED_WORDS = 12

# A context is the word range [`start`, `end`) of a document; `lead` is the anchor's offset in it.
_CONTEXT_SCHEMA = "start int, end int, lead int"
_POSITION_MASK = np.uint64((1 << 32) - 1)


def strip_duplicate_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Remove all occurrences of every duplicated passage of at least `min_words` words.

    Returns one row per input row: `doc`, a struct of the input columns with the stripped `text`;
    `n_words` and `n_removed`; and `repeats`, the removed word ranges (zero-based, end-exclusive).
    Words are split on ASCII whitespace and compared without normalization. The remaining text
    keeps its spacing. Longer seeds give fewer chance matches but are denser; the result is the same.

    Null, empty and short texts are returned unchanged. Duplicates within a single text count,
    including overlapping ones. Rows are compared by text only: ids may be null or non-unique, and
    duplicate rows match each other. Other columns pass through in `doc`. Empty input produces
    empty output.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("seed_words must lie between 1 and min_words")
    spans = _matches(docs.select(*key_columns(), text_bytes()), min_words, seed_words)
    spans_by_doc = spans.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    without_text = F.col("doc").withField("text", F.lit("")).alias("doc")
    docs_with_spans = pack_with_key(docs).join(
        materialize_and_clean_shuffle(spans_by_doc), DOC_KEY_COLUMNS, "left"
    )
    stripped = map_slices(
        docs_with_spans.select(without_text, text_bytes("doc.text"), "spans"),
        _strip_spans,
        "text binary, n_words bigint, n_removed bigint, repeats array<struct<start:int, end:int>>",
        keep=["doc"],
    )
    updated_doc = (
        F.col("doc").withField("text", F.col("text").cast("string")).alias("doc")
    )
    return stripped.select(updated_doc, "n_words", "n_removed", "repeats")


def deduplicate_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Apply `strip_duplicate_passages` and return the documents with their original columns.

    Documents that lose every word are dropped. `n_chars`, if present, is updated for changed texts.
    """
    is_unchanged = F.col("n_removed") == 0
    stripped = strip_duplicate_passages(docs, min_words, seed_words)
    remaining = stripped.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
    if "n_chars" in docs.columns:
        length = F.length("doc.text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_unchanged, F.col("doc.n_chars")).otherwise(length)
        remaining = remaining.withColumn(
            "doc", F.col("doc").withField("n_chars", n_chars)
        )
    return remaining.select("doc.*")


def _matches(texts: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """Return spans (`DOC_KEY_COLUMNS`, `start`, `end`) covering exactly the duplicate windows."""
    span_columns = [*DOC_KEY_COLUMNS, "start", "end"]
    winnow = partial(_winnow, min_words=min_words, seed_words=seed_words)
    seeds = materialize_and_clean_shuffle(
        map_slices(
            texts,
            winnow,
            f"anchor bigint, context bigint, {_CONTEXT_SCHEMA}",
            keep=DOC_KEY_COLUMNS,
        )
    )
    shared_seeds = _find_shared_anchor_seeds(seeds)

    first_site = F.min(
        F.struct(*DOC_KEY_COLUMNS, "anchor", "is_pivot", "start", "end", "lead")
    )
    contexts = materialize_and_clean_shuffle(
        shared_seeds.filter("contested")
        .groupBy("context")
        .agg(F.count("*").alias("copies"), first_site.alias("site"))
    )
    duplicate_contexts = contexts.filter("copies > 1").select("context")
    extended = _extend_against_pivots(texts, contexts.select("site.*"), min_words)
    candidate_windows = extended.filter(F.col("window").isNotNull())
    duplicate_windows = (
        candidate_windows.groupBy("window").count().filter("count > 1").select("window")
    )
    return (
        shared_seeds.filter("NOT contested")
        .select(span_columns)
        .union(
            _join_spans(shared_seeds.filter("contested"), duplicate_contexts).select(
                span_columns
            )
        )
        .union(extended.filter(F.col("window").isNull()).select(span_columns))
        .union(_join_spans(candidate_windows, duplicate_windows).select(span_columns))
    )


def _join_spans(spans: DataFrame, wanted: DataFrame) -> DataFrame:
    """Inner-join spans to `wanted`, whose first column is the join key and must be unique."""
    return skew_join(
        spans, wanted, wanted.columns[0], "inner", spread_by=[*DOC_KEY_COLUMNS, "start"]
    )


def _find_shared_anchor_seeds(seeds: DataFrame) -> DataFrame:
    """Return seeds that share an anchor, flagged `contested` if the anchor's contexts differ."""
    shared_anchors = (
        seeds.groupBy("anchor")
        .agg(
            F.count("*").alias("n_seeds"),
            F.min("context").alias("pivot"),
            (F.min("context") != F.max("context")).alias("contested"),
        )
        .filter("n_seeds > 1")
    )
    shared_seeds = _join_spans(seeds, shared_anchors).withColumn(
        "is_pivot", F.col("context") == F.col("pivot")
    )
    return materialize_and_clean_shuffle(shared_seeds.drop("n_seeds", "pivot"))


def _extend_against_pivots(
    texts: DataFrame, sites: DataFrame, min_words: int
) -> DataFrame:
    """Return pivot matches (null `window`) and candidate windows to count (hash in `window`)."""
    site = F.struct("anchor", "is_pivot", "start", "end", "lead")
    sites_by_doc = sites.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list(site).alias("sites")
    )
    passages = materialize_and_clean_shuffle(
        map_slices(
            texts.join(sites_by_doc, DOC_KEY_COLUMNS).dropDuplicates(DOC_KEY_COLUMNS),
            _extract_contexts,
            f"anchor bigint, is_pivot boolean, {_CONTEXT_SCHEMA}, text binary",
            keep=DOC_KEY_COLUMNS,
        )
    )
    pivot_struct = F.struct(
        *[
            F.col(c).alias(f"pivot_{c}")
            for c in (*DOC_KEY_COLUMNS, "start", "lead", "text")
        ]
    )
    pivots = passages.groupBy("anchor").agg(
        F.max(F.when(F.col("is_pivot"), pivot_struct)).alias("pivot"),
        (F.count("*") > 2).alias("has_rivals"),
    )
    pairs = _join_spans(
        passages.filter("NOT is_pivot"),
        pivots.select("anchor", "pivot.*", "has_rivals"),
    )
    schema = "doc_key bigint, text_key int, start int, end int, window bigint"
    return materialize_and_clean_shuffle(
        map_slices(pairs, partial(_extend_matches, min_words=min_words), schema)
    )


def _winnow(part: Slice, min_words: int, seed_words: int) -> dict:
    words = Words(part.texts())
    hashes = PassageHashes(words)
    windows = words.windows(min_words)
    positions = np.arange(max(len(words) - seed_words + 1, 0))
    # Pack the position into the low bits so the minimum also gives the argmin, leftmost on ties.
    rolling_min = hashes.between(
        positions, positions + seed_words
    ) & ~_POSITION_MASK | positions.view(np.uint64)
    width = 1
    seeds_per_window = min_words - seed_words + 1
    while width < seeds_per_window:
        step = min(width, seeds_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step

    min_positions = (rolling_min[windows] & _POSITION_MASK).view(np.int64)
    first_indices = run_starts(min_positions)
    seeds = min_positions[first_indices]
    start = windows[first_indices]
    end = start + np.diff(first_indices, append=len(min_positions)) - 1 + min_words
    rows = words.text_of(seeds)
    return {
        ROW_INDEX_COLUMN: rows,
        "anchor": hashes.between(seeds, seeds + seed_words).view(np.int64),
        "context": hashes.between(start, end).view(np.int64),
        "start": start - words.bounds[rows],
        "end": end - words.bounds[rows],
        "lead": seeds - start,
    }


def _extract_contexts(part: Slice) -> dict:
    words = Words(part.texts())
    rows, anchor, is_pivot, start, end, lead = part.nested("sites")
    text = words.passages(words.bounds[rows] + start, words.bounds[rows] + end)
    site = {
        "anchor": anchor,
        "is_pivot": is_pivot,
        "start": start,
        "end": end,
        "lead": lead,
    }
    return {ROW_INDEX_COLUMN: rows, "text": text, **site}


def _extend_matches(part: Slice, min_words: int) -> dict:
    n = len(part)
    words = Words(part.texts() + part.texts("pivot_text"))
    hashes = words.hashes()
    lead = part["lead"]
    pivot_lead = part["pivot_lead"]
    seed_pos = words.bounds[:n] + lead
    pivot_pos = words.bounds[n:-1] + pivot_lead
    max_forward = np.minimum(words.counts[:n] - lead, words.counts[n:] - pivot_lead)
    n_backward = _count_matching_words(
        hashes, seed_pos - 1, pivot_pos - 1, np.minimum(lead, pivot_lead), step=-1
    )
    n_forward = _count_matching_words(hashes, seed_pos, pivot_pos, max_forward, step=1)
    matched = np.flatnonzero(n_backward + n_forward >= min_words)

    n_windows = words.window_counts(min_words)[:n] * part["has_rivals"]
    rows = run_indices(n_windows)
    offsets = concat_ranges(-lead, n_windows)
    exceeds_match = (offsets < -n_backward[rows]) | (
        offsets + min_words > n_forward[rows]
    )
    rows = rows[exceeds_match]
    offsets = offsets[exceeds_match]
    window_hashes = PassageHashes(words).between(
        seed_pos[rows] + offsets, seed_pos[rows] + offsets + min_words
    )

    def build_spans(
        prefix: str, indices: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> list:
        seeds = (part[f"{prefix}start"] + part[f"{prefix}lead"])[indices]
        return [
            *(part[prefix + name][indices] for name in DOC_KEY_COLUMNS),
            seeds + start,
            seeds + end,
        ]

    column_chunks = zip(
        build_spans("", matched, -n_backward[matched], n_forward[matched]),
        build_spans("pivot_", matched, -n_backward[matched], n_forward[matched]),
        build_spans("", rows, offsets, offsets + min_words),
    )
    null_hashes = np.ma.masked_all(2 * len(matched), np.int64)
    columns = dict(
        zip([*DOC_KEY_COLUMNS, "start", "end"], map(np.concatenate, column_chunks))
    )
    return {
        **columns,
        "window": np.ma.concatenate([null_hashes, window_hashes.view(np.int64)]),
    }


def _count_matching_words(
    hashes: np.ndarray,
    left_pos: np.ndarray,
    right_pos: np.ndarray,
    max_lengths: np.ndarray,
    step: int,
) -> np.ndarray:
    """Return the match length at each position pair in direction `step`, up to `max_lengths`."""
    lengths = np.zeros(len(max_lengths), np.int64)
    active = np.flatnonzero(max_lengths)
    offset = 0
    while len(active):
        active = active[
            hashes[left_pos[active] + offset * step]
            == hashes[right_pos[active] + offset * step]
        ]
        offset += 1
        lengths[active] = offset
        active = active[max_lengths[active] > offset]
    return lengths


def _strip_spans(part: Slice) -> dict:
    texts = part.texts()
    words = Words(texts)
    rows, start, end = _merge_spans(words, *part.nested("spans"))
    start_word = words.bounds[rows] + start
    end_word = words.bounds[rows] + end
    # Also remove the whitespace after each span, or before it if the span ends the text.
    is_tail = end == words.counts[rows]
    start_byte = np.where(
        is_tail & (start > 0), words.ends[start_word - 1], words.starts[start_word]
    )
    end_byte = np.where(
        is_tail, words.text_starts[rows + 1], words.starts.take(end_word, mode="clip")
    )
    byte_ranges = (
        np.stack([start_byte, end_byte], axis=1) - words.text_starts[rows, None]
    )
    row_starts = run_starts(rows)
    for row, row_ranges in zip(rows[row_starts], np.split(byte_ranges, row_starts[1:])):
        boundaries, text = [0, *row_ranges.ravel().tolist(), None], texts[row]
        texts[row] = b"".join(
            text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )
    return {
        "text": texts,
        "n_words": words.counts,
        "n_removed": np.bincount(rows, end - start, len(part)).astype(np.int64),
        "repeats": build_list_array({"start": start, "end": end}, rows, len(part)),
    }


def _merge_spans(
    words: Words, rows: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges within each text and return them sorted."""
    # Pad each text by one position so that ranges from adjacent texts are not merged.
    offsets = words.bounds + np.arange(len(words.bounds))
    start_counts, end_counts = (
        np.bincount(offsets[rows] + pos, minlength=offsets[-1]) for pos in (start, end)
    )
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    )
    rows = np.searchsorted(offsets, boundaries[::2], "right") - 1
    return rows, boundaries[::2] - offsets[rows], boundaries[1::2] - offsets[rows]
