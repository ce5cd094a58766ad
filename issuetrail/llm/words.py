"""Vectorized tokenization and hashing for batches of UTF-8 texts, using NumPy."""

import re
from collections.abc import Sequence

import numpy as np
import xxhash

# Word character classes. They match the same text in Java and, applied bytewise, in Python.
NON_SPACE = r"[^\x20\x09-\x0D]"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_LANE_BYTES = 8
_MAX_LANE_WORD_BYTES = 4 * _LANE_BYTES
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n) - 1 for n in range(_LANE_BYTES + 1)], np.uint64
)
_HASH_BASE = 0x9E3779B97F4A7C15


class Words:
    """Word offsets for a batch of texts concatenated into a single buffer, `data`.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains words `bounds[t]:bounds[t + 1]`.
    `lower` applies ASCII-only lowercasing before tokenization. A null text has no words.
    """

    def __init__(
        self,
        texts: Sequence[bytes | None],
        char_pattern: str = NON_SPACE,
        lower: bool = False,
    ):
        texts = [text or b"" for text in texts]
        data = b" ".join([b"", *texts, b" " * _LANE_BYTES])
        self.data = data.lower() if lower else data
        is_word_byte = np.zeros(256, np.bool_)
        is_word_byte[
            list(b"".join(re.findall(char_pattern.encode(), bytes(range(256)))))
        ] = True
        in_word = np.frombuffer(self.data.translate(is_word_byte.tobytes()), np.bool_)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = run_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def window_counts(self, length: int) -> np.ndarray:
        """Return the number of sliding windows of `length` words in each text."""
        return np.maximum(self.counts - length + 1, 0)

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words within a single text."""
        return concat_ranges(self.bounds[:-1], self.window_counts(length))

    def passages(self, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """Return the bytes of each word range [`start`, `end`)."""
        byte_ranges = zip(self.starts[start].tolist(), self.ends[end - 1].tolist())
        return [self.data[start_byte:end_byte] for start_byte, end_byte in byte_ranges]

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word or its first `max_bytes`, stable across tasks."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        sizes = (self.ends - self.starts).clip(0, max_bytes)
        hashes = mix64(
            lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, _LANE_BYTES)]
        )
        long_words = np.flatnonzero(sizes > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _MAX_LANE_WORD_BYTES, _LANE_BYTES):
            remaining = sizes[long_words] - offset
            lane = (
                lanes[self.starts[long_words] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, _LANE_BYTES)]
            )
            hashes[long_words] = mix64(hashes[long_words] ^ lane)
            long_words = long_words[remaining > _LANE_BYTES]
        fallback_hashes = map(
            xxhash.xxh64_intdigest, self.passages(long_words, long_words + 1)
        )
        hashes[long_words] = np.fromiter(fallback_hashes, np.uint64)
        return mix64(hashes + sizes.view(np.uint64))


class PassageHashes:
    """A 64-bit polynomial rolling hash that uses prefix sums to hash any word range in O(1)."""

    def __init__(self, words: Words):
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words.hashes() * _powers(_HASH_BASE, len(words)), out=self._sums[1:])
        self._shifts = _powers(pow(_HASH_BASE, -1, 1 << 64), len(words))

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the hash of each word range [`start`, `end`)."""
        return mix64((self._sums[end] - self._sums[start]) * self._shifts[start])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def run_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = run_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), np.bool_)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
