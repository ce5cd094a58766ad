"""Format preference pairs for reward models and direct preference optimisation (DPO).

The common prefix of a chosen and a rejected conversation is rendered and tokenized once, as the
prompt. The remaining turns on each side form its completion, with a loss mask that is 1 on the
assistant's tokens. Turns are rendered in ChatML format.

The divergence point of the two sides is found from turn hashes. The texts are then shuffled once
and tokenized after the shuffle, so token ids and masks never cross the network.
"""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetrail.llm.batches import Slice, build_list_array, map_slices
from issuetrail.llm.documents import materialize_and_clean_shuffle
from issuetrail.llm.words import run_offsets
from issuetrail.operators.skew import skew_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
ASSISTANT, UNKNOWN_ROLE = "assistant", "unknown"
TURNS_PER_ROW = 1_024

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that this kind of byte-level BPE vocabulary applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer takes quadratic time, or overflows its stack, on a longer run without a word break.
_MAX_CHUNK_CHARS = 10_000
# Loss mask per segment of an assistant turn: start marker, role, text, end marker and newline.
_REPLY_MASK = np.array([0, 0, 1, 1, 0], np.int8)
_NO_TOKENS = np.empty(0, np.uint32)
_PARTS = ("prompt", "chosen", "rejected")
_CHUNK_KEY_COLUMNS = ["conv_id", "piece"]
_FORMATTED_SCHEMA = """
    n_prompt_turns int, prompt string, prompt_ids array<int>,
    n_chosen_turns int, chosen string, chosen_ids array<int>, chosen_mask array<tinyint>,
    n_rejected_turns int, rejected string, rejected_ids array<int>, rejected_mask array<tinyint>
"""


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. The two turn markers get the ids after its highest rank."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a `.tiktoken` file, by default from `TOKENIZER_DIR`. Only the driver needs it."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        entries = map(bytes.split, file.read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encoding(self) -> tiktoken.Encoding:
        """Build the tokenizer, which can also decode the token ids of a formatted pair."""
        next_id = max(self.ranks.values()) + 1
        markers = {TURN_START: next_id, TURN_END: next_id + 1}
        return tiktoken.Encoding(
            "chat",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens=markers,
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    vocabulary: Vocabulary,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Format two tables of turns (`conv_id`, `turn` from 0, `role`, `text`), paired by `conv_id`.

    Each output row has the `prompt`, `chosen` and `rejected` text, their token ids (`<part>_ids`)
    and their turn counts (`n_<part>_turns`). `chosen_mask` and `rejected_mask` cover the text and
    end marker of assistant turns. `usable` is true if both completions have an assistant turn.
    Nothing is truncated: conversations are split into one row per `turns_per_row` turn numbers,
    indexed by `piece`. Markers inside a text are tokenized as plain text and cannot inject a turn.

    A turn is shared if its number, role and text match on both sides. A null text is treated as
    empty, a null role as "unknown", and a null turn number sorts first. Identical rows are
    deduplicated; distinct rows with the same number are ordered by role, then by text hash. Rows
    with a null `conv_id` are dropped. Identical sides go entirely into the prompt, a missing side
    is empty, and neither case is usable. Other columns are ignored. Empty input gives empty output.
    """
    columns = ["conv_id", "turn", "role", "text"]
    chosen_turns = chosen.select(*columns, F.lit(True).alias("is_chosen"))
    turns = chosen_turns.union(rejected.select(*columns, F.lit(False)))
    return format_labelled_turns(turns, vocabulary, turns_per_row)


def format_labelled_turns(
    turns: DataFrame, vocabulary: Vocabulary, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Like `format_preferences`, for one table with the sides labelled by the boolean `is_chosen`.

    Turns with a null `is_chosen` are dropped.
    """
    if turns_per_row < 1:
        raise ValueError("turns_per_row must be positive")
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    keyed_turns = turns.dropna(subset=["conv_id", "is_chosen"]).select(
        "conv_id",
        F.floor(F.greatest("turn", F.lit(0)) / turns_per_row).alias("piece"),
        F.struct("turn", role.alias("role"), F.xxhash64(text).alias("hash")).alias(
            "place"
        ),
        "is_chosen",
        text.alias("text"),
    )
    # Union the divergence points into the same shuffle as the turns; a join would re-sort the texts.
    chunks = (
        keyed_turns.select(
            *_CHUNK_KEY_COLUMNS, F.struct("place", "is_chosen", "text").alias("turn")
        )
        .unionByName(_find_divergence_points(keyed_turns), allowMissingColumns=True)
        .groupBy(_CHUNK_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set("turn")).alias("turns"),
            F.max("fork").alias("fork"),
            F.bool_or("usable").alias("usable"),
        )
    )
    with_parts = chunks.withColumn(
        "turns", F.array_compact(F.transform("turns", _assign_part))
    )
    turn_metadata = F.transform("turns", lambda turn: turn.dropFields("text")).alias(
        "turns"
    )
    texts = F.array_join("turns.text", "").cast("binary").alias("text")
    passthrough = [*_CHUNK_KEY_COLUMNS, "usable"]
    render = partial(_render_chunks, encoding=vocabulary.encoding())
    return map_slices(
        with_parts.select(*passthrough, turn_metadata, texts),
        render,
        _FORMATTED_SCHEMA,
        keep=passthrough,
    )


def _find_divergence_points(keyed_turns: DataFrame) -> DataFrame:
    """Return, per chunk, the key of its pair's first differing turn (`fork`) and `usable` flag."""

    def last_assistant_turn(side: str) -> Column:
        return F.array_max(
            F.filter(side, lambda turn_key: turn_key["role"] == ASSISTANT)
        ).alias(side)

    sides = keyed_turns.groupBy(_CHUNK_KEY_COLUMNS).agg(
        F.collect_set(F.when(F.col("is_chosen"), F.col("place"))).alias("chosen"),
        F.collect_set(F.when(~F.col("is_chosen"), F.col("place"))).alias("rejected"),
    )
    symmetric_diff = F.concat(
        F.array_except("chosen", "rejected"), F.array_except("rejected", "chosen")
    )
    divergence_point = F.array_min(symmetric_diff).alias("fork")
    chunks = materialize_and_clean_shuffle(
        sides.select(
            *_CHUNK_KEY_COLUMNS,
            divergence_point,
            last_assistant_turn("chosen"),
            last_assistant_turn("rejected"),
        )
    )
    both_have_reply = (F.max("chosen") >= F.min("fork")) & (
        F.max("rejected") >= F.min("fork")
    )
    pairs = chunks.groupBy("conv_id").agg(
        F.min("fork").alias("fork"), both_have_reply.eqNullSafe(True).alias("usable")
    )
    return skew_join(
        chunks.select(_CHUNK_KEY_COLUMNS), pairs, "conv_id", "inner", spread_by="piece"
    )


def _assign_part(turn: Column) -> Column:
    """Label a turn with its part, or return null for the rejected side's copy of the prompt."""
    side = F.when(turn["is_chosen"], "chosen").otherwise("rejected")
    part = F.when(turn["place"] >= F.col("fork"), side).when(
        turn["is_chosen"], "prompt"
    )
    labelled_turn = F.struct(
        part.alias("part"),
        turn["place"]["role"].alias("role"),
        F.octet_length(turn["text"]).alias("size"),
        turn["text"].alias("text"),
    )
    return F.when(part.isNotNull(), labelled_turn)


def _render_chunks(pieces: Slice, encoding: tiktoken.Encoding) -> dict:
    rows, parts, roles, sizes = pieces.nested("turns")
    data = b"".join(pieces.texts())
    bounds = pairwise(run_offsets(sizes).tolist())
    texts = np.array(
        [data[start:end].decode(errors="replace") for start, end in bounds], object
    )
    # Cache per slice so roles, system prompts and turns in both completions are tokenized once.
    encode = cache(partial(_encode_text, encoding=encoding))
    markers = [
        [encoding.encode_single_token(marker)] for marker in (TURN_START, TURN_END)
    ]
    render = partial(_render_turns, encode=encode, markers=np.array(markers, np.uint32))
    columns = {}
    for part in _PARTS:
        in_part = parts == part
        rendered = render(rows[in_part], roles[in_part], texts[in_part], len(pieces))
        columns.update(
            zip((f"n_{part}_turns", part, f"{part}_ids", f"{part}_mask"), rendered)
        )
    return columns


def _render_turns(
    rows: np.ndarray,
    roles: np.ndarray,
    texts: np.ndarray,
    n_rows: int,
    encode: Callable[[str], np.ndarray],
    markers: np.ndarray,
) -> tuple:
    """Return each row's turn count, text, token ids and mask. Turns must be sorted by `rows`."""
    (start_marker, end_marker), rendered, segments = (
        markers,
        [[] for _ in range(n_rows)],
        [],
    )
    for row, role, text in zip(rows.tolist(), roles, texts):
        rendered[row].append(f"{TURN_START}{role}\n{text}{TURN_END}\n")
        segments += (
            start_marker,
            encode(f"{role}\n"),
            encode(text),
            end_marker,
            encode("\n"),
        )
    sizes = np.fromiter(map(len, segments), np.int64)
    token_rows = rows.repeat(len(_REPLY_MASK)).repeat(sizes)
    mask = np.outer(roles == ASSISTANT, _REPLY_MASK).repeat(sizes)
    return (
        np.bincount(rows, minlength=n_rows),
        ["".join(row_turns) for row_turns in rendered],
        build_list_array(
            np.concatenate([_NO_TOKENS, *segments]).view(np.int32), token_rows, n_rows
        ),
        build_list_array(mask, token_rows, n_rows),
    )


def _encode_text(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """Tokenize a text of any length in chunks, splitting before a space where possible."""
    token_chunks, start = [_NO_TOKENS], 0
    while start < len(text):
        end = start + _MAX_CHUNK_CHARS
        last_space = text.rfind(" ", start + 1, end) if end < len(text) else -1
        end = last_space if last_space > 0 else end
        token_chunks.append(
            encoding.encode_to_numpy(text[start:end], disallowed_special=())
        )
        start = end
    return np.concatenate(token_chunks)
