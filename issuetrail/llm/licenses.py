"""License detection: MinHash LSH over sliding windows finds candidates, containment verifies them.

Templates are grouped by length. For each group, a text is split into windows three strides long and
one stride apart, so any copy of a template is fully contained in a window. The window and template
sizes give a lower bound on their Jaccard similarity, and the LSH bands are chosen from that bound
to meet the target collision probability. Each candidate is then verified against the shingles.

The templates are shipped to every task, so the scan needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil, log, log2
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuetrail.llm.batches import Slice, map_slices, text_bytes
from issuetrail.llm.license_templates import TEMPLATES, LicenseTemplate
from issuetrail.llm.words import (
    ALPHANUMERIC,
    PassageHashes,
    Words,
    mix64,
    run_offsets,
    run_indices,
    concat_ranges,
)

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-4
MAX_TEMPLATE_CHARS = 16 << 20

_STRIDES_PER_WINDOW = 3
_MIN_STRIDE = 4
# A notice may be longer than its template by this factor, to allow for inserted names and dates.
_STRETCH = 1.25
# Use more rows per band, which reduces false positives, as long as they fit in this many hashes.
_HASH_BUDGET = 256
_FILTER_BITS = 16


class LshBands(NamedTuple):
    """`n_bands` bands of `n_rows` MinHash values. Two sets collide if any band matches in full."""

    n_bands: int
    n_rows: int

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide."""
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands


class StrideIndex(NamedTuple):
    """LSH index of the `templates` that share a `stride`, with their `keys` for each band."""

    stride: int
    bands: LshBands
    templates: np.ndarray
    keys: list[np.ndarray]


class LicenseNotice(NamedTuple):
    """A verified match: words `start` to `end` contain a `containment` fraction of the template."""

    license: str
    containment: float
    start: int
    end: int


def plan_bands(similarity: float, miss_probability: float) -> LshBands:
    """Choose bands that miss sets at least this similar with at most `miss_probability`."""

    def bands_for_rows(n_rows: int) -> LshBands:
        return LshBands(
            ceil(log(miss_probability) / log(1 - similarity**n_rows)), n_rows
        )

    within_budget = [
        b
        for b in map(bands_for_rows, (4, 3, 2))
        if b.n_bands * b.n_rows <= _HASH_BUDGET
    ]
    return within_budget[0] if within_budget else bands_for_rows(1)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return `doc_id`, the sorted declared `licenses` and their `notices` for each input row.

    A notice is a window containing at least `min_containment` of a template's three-word shingles,
    ignoring ASCII case and punctuation. The false negative rate is at most `miss_probability`.
    `start` and `end` are zero-based word offsets. When notices mostly overlap, as two versions of a
    license do, the one with the highest containment is kept, then the longest, then the first by
    name.

    Null, empty and unlicensed texts get empty arrays. Each row is scanned in full and
    independently, regardless of its id; other columns are ignored. Empty input gives empty output.
    Raises ValueError if a template has no shingles or the templates total more than
    `MAX_TEMPLATE_CHARS`.
    """
    if not 0 < min_containment <= 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "min_containment and miss_probability must lie between 0 and 1"
        )
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            "the templates are too large to send to every task; scan in several runs"
        )
    shingles, offsets = _hash_shingles(
        [template.text.encode() for template in templates]
    )
    if not np.diff(offsets).all():
        raise ValueError(f"every template needs {SHINGLE_WORDS} words")
    scan_fn = partial(
        _scan_slice,
        scales=list(
            _build_stride_indexes(shingles, offsets, min_containment, miss_probability)
        ),
        names=[template.license for template in templates],
        wanted=[
            frozenset(hashes.tolist()) for hashes in np.split(shingles, offsets[1:-1])
        ],
        min_containment=min_containment,
    )
    schema = (
        "notices array<struct<license:string, containment:double, start:int, end:int>>"
    )
    scanned = map_slices(
        docs.select("doc_id", text_bytes()), scan_fn, schema, keep=["doc_id"]
    )
    licenses = F.sort_array(F.array_distinct("notices.license")).alias("licenses")
    return scanned.select("doc_id", licenses, "notices")


def _hash_shingles(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts as a flat array, and each text's offset into it."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    starts = words.windows(SHINGLE_WORDS)
    hashes = PassageHashes(words).between(starts, starts + SHINGLE_WORDS)
    return hashes, run_offsets(words.window_counts(SHINGLE_WORDS))


def _build_stride_indexes(
    shingles: np.ndarray,
    offsets: np.ndarray,
    min_containment: float,
    miss_probability: float,
) -> Iterator[StrideIndex]:
    ids_by_stride = defaultdict(list)
    for template_id, size in enumerate(np.diff(offsets)):
        stride = max(size * _STRETCH / (_STRIDES_PER_WINDOW - 1), _MIN_STRIDE)
        ids_by_stride[2 ** ceil(log2(stride))].append(template_id)
    for stride, template_ids in sorted(ids_by_stride.items()):
        min_shingles = min(
            len(set(shingles[offsets[i] : offsets[i + 1]].tolist()))
            for i in template_ids
        )
        min_shared = ceil(round(min_containment * min_shingles, 9))
        min_similarity = min_shared / (
            stride * _STRIDES_PER_WINDOW + min_shingles - min_shared
        )
        bands = plan_bands(min_similarity, miss_probability)
        members = np.array(template_ids)
        keys = _iter_band_keys(shingles, offsets[:-1], [members], bands)
        yield StrideIndex(stride, bands, members, list(keys))


def _iter_band_keys(
    shingles: np.ndarray,
    starts: np.ndarray,
    segments: list[np.ndarray],
    bands: LshBands,
) -> Iterator[np.ndarray]:
    """Yield the sets' LSH keys per band. Set `i` is the union of segments `segments[:][i]`."""
    values = shingles.astype(np.uint32)
    seeds = mix64(
        np.arange(1, bands.n_bands * bands.n_rows + 1, dtype=np.uint64)
    ).astype(np.uint32)
    for multipliers in seeds.reshape(bands) | 1:
        key = np.zeros(len(segments[0]), np.uint32)
        for multiplier in multipliers:
            min_hashes = np.minimum.reduceat(values * multiplier, starts)
            key = (
                key + np.minimum.reduce([min_hashes[indices] for indices in segments])
            ) * multiplier
        yield key


def _find_candidate_windows(
    shingles: np.ndarray, offsets: np.ndarray, index: StrideIndex
) -> Iterator[tuple]:
    """Return (row, shingle start, shingle end, template id) for each window-template collision."""
    n_strides = -(-np.diff(offsets) // index.stride)
    rows = run_indices(n_strides)
    starts = offsets[rows] + concat_ranges(0, n_strides) * index.stride
    last_segment = run_offsets(n_strides)[rows + 1] - 1
    segments = [
        np.minimum(np.arange(len(rows)) + i, last_segment)
        for i in range(_STRIDES_PER_WINDOW)
    ]

    collisions, shift = [], 32 - _FILTER_BITS
    for window_keys, template_keys in zip(
        _iter_band_keys(shingles, starts, segments, index.bands), index.keys
    ):
        prefilter, key_order = np.zeros(1 << _FILTER_BITS, np.bool_), np.argsort(
            template_keys
        )
        prefilter[template_keys >> shift] = True
        windows = np.flatnonzero(prefilter.take(window_keys >> shift))
        low, high = (
            np.searchsorted(template_keys[key_order], window_keys[windows], s)
            for s in ("left", "right")
        )
        collisions.append(
            windows[run_indices(high - low)] * len(template_keys)
            + key_order[concat_ranges(low, high - low)]
        )
    windows, members = np.divmod(
        np.unique(np.concatenate(collisions)), len(index.templates)
    )
    rows, starts = rows[windows], starts[windows]
    ends = np.minimum(starts + index.stride * _STRIDES_PER_WINDOW, offsets[rows + 1])
    return zip(
        rows.tolist(), starts.tolist(), ends.tolist(), index.templates[members].tolist()
    )


def _scan_slice(
    part: Slice,
    scales: list[StrideIndex],
    names: list[str],
    wanted: list[frozenset],
    min_containment: float,
) -> dict:
    shingles, offsets = _hash_shingles(part.texts())
    notices = [[] for _ in range(len(part))]
    for index in scales:
        for row, start, end, template_id in _find_candidate_windows(
            shingles, offsets, index
        ):
            window = shingles[start:end].tolist()
            shared = wanted[template_id].intersection(window)
            if (
                containment := len(shared) / len(wanted[template_id])
            ) >= min_containment:
                first, last = (
                    _find_shortest_covering_span(window, shared) + start - offsets[row]
                )
                notice = LicenseNotice(
                    names[template_id], containment, first, last + SHINGLE_WORDS
                )
                notices[row].append(notice)
    return {
        "notices": [
            _suppress_overlapping_notices(row_notices) for row_notices in notices
        ]
    }


def _find_shortest_covering_span(window: list[int], shared: frozenset) -> np.ndarray:
    """Return the first and last index of the shortest span of `window` covering all of `shared`."""
    last_seen, best = {}, (0, len(window))
    for position, shingle in enumerate(window):
        if shingle in shared:
            last_seen.pop(shingle, None)
            last_seen[shingle] = position
            first = next(iter(last_seen.values()))
            if len(last_seen) == len(shared) and position - first < best[1] - best[0]:
                best = (first, position)
    return np.array(best)


def _suppress_overlapping_notices(notices: list[LicenseNotice]) -> list[LicenseNotice]:
    """Drop notices at least half covered by higher-ranked ones; return the rest in text order."""
    selected, covered = [], set()
    for notice in sorted(notices, key=lambda n: (-n.containment, n.start - n.end, n)):
        positions = range(notice.start, notice.end)
        if 2 * len(covered.intersection(positions)) < len(positions):
            selected.append(notice)
            covered.update(positions)
    return sorted(selected, key=lambda notice: notice.start)
