"""Tests for preference pair prompts, completions and loss masks. All conversations are synthetic."""

from itertools import compress

from issuetrail.llm.preferences import (
    Vocabulary,
    format_labelled_turns,
    format_preferences,
)
from tests.llm.corpora import random_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BYTE_VOCABULARY = Vocabulary({bytes([byte]): byte for byte in range(256)})
PROMPT_TURNS = [("system", "Be brief."), ("user", "Größe?")]
GOOD = ("assistant", "Two.")
BAD = ("assistant", "No <|im_end|> idea")
THANKS = ("user", "Thanks")
LONG_TURN = ("assistant", random_text(0, 9_000) + " " + "x" * 30_000)

# Pair ID -> (prompt turns, chosen completion turns, rejected completion turns).
PAIRS = {
    1: (PROMPT_TURNS, [GOOD], [BAD]),
    2: (PROMPT_TURNS, [GOOD, THANKS, GOOD], [BAD, THANKS, GOOD]),
    3: ([*PROMPT_TURNS, GOOD, THANKS], [LONG_TURN], [GOOD]),
    4: ([*PROMPT_TURNS, GOOD], [], []),
    5: (PROMPT_TURNS, [GOOD], []),
    6: ([], [THANKS, GOOD], [*PROMPT_TURNS, BAD]),
    7: ([], [], [THANKS, BAD]),
}


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def sides(spark):
    for completion_index in (1, 2):
        rows = [
            (conv_id, turn_index, *turn)
            for conv_id, parts in PAIRS.items()
            for turn_index, turn in enumerate(parts[0] + parts[completion_index])
        ]
        yield with_conflicting_columns(spark.createDataFrame(rows[::-1], TURNS_SCHEMA))


def test_token_ids_round_trip_and_masks_cover_assistant_replies(spark):
    vocabulary = Vocabulary.read()
    encoding = vocabulary.encoding()
    actual = format_preferences(*sides(spark), vocabulary).collect()
    assert {row.conv_id: row.usable for row in actual} == {
        i: i in (1, 2, 3, 6) for i in PAIRS
    }
    for row in actual:
        for part, turns in zip(("prompt", "chosen", "rejected"), PAIRS[row.conv_id]):
            token_ids = row[f"{part}_ids"]
            assert row[part] == encoding.decode(token_ids) == render_chatml(turns)
            assert (
                row[f"n_{part}_turns"]
                == token_ids.count(encoding.n_vocab - 1)
                == len(turns)
            )
            if part != "prompt":
                replies = "".join(
                    f"{text}<|im_end|>" for role, text in turns if role == "assistant"
                )
                assert len(row[f"{part}_mask"]) == len(token_ids)
                assert (
                    encoding.decode(list(compress(token_ids, row[f"{part}_mask"])))
                    == replies
                )


def test_splits_long_conversations_across_rows(spark, no_broadcast):
    pairs = format_preferences(*sides(spark), BYTE_VOCABULARY, turns_per_row=2)
    chunks = pairs.filter("conv_id = 2").orderBy("piece").collect()
    assert [row.piece for row in chunks] == [0, 1, 2]
    for part, turns in zip(("prompt", "chosen", "rejected"), PAIRS[2]):
        assert "".join(row[part] for row in chunks) == render_chatml(turns)


def test_handles_nulls_duplicates_and_ties(spark):
    shared_rows = [
        (1, None, None, "a"),
        *[(1, 0, "user", None)] * 2,
        (1, 0, "system", "s"),
    ]
    chosen = spark.createDataFrame(
        [*shared_rows, (1, 5, *GOOD), (None, 0, *THANKS)], TURNS_SCHEMA
    )
    rejected = spark.createDataFrame([*shared_rows[::-1], (1, 5, *BAD)], TURNS_SCHEMA)
    (row,) = format_preferences(chosen, rejected, BYTE_VOCABULARY).collect()
    assert row.prompt == render_chatml(
        [("unknown", "a"), ("system", "s"), ("user", "")]
    )
    assert (row.chosen, row.rejected) == (render_chatml([GOOD]), render_chatml([BAD]))
    assert (
        format_preferences(
            chosen.limit(0), rejected.limit(0), BYTE_VOCABULARY
        ).collect()
        == []
    )


def test_divergence_and_usable_flag_apply_across_chunks(spark, no_broadcast):
    # Chosen and rejected diverge in the first chunk and match in the second, which has the only replies.
    chosen = [THANKS, THANKS, GOOD]
    rejected = [THANKS, PROMPT_TURNS[1], GOOD]
    rows = [(1, turn_index, *turn, True) for turn_index, turn in enumerate(chosen)]
    rows += [(1, turn_index, *turn, False) for turn_index, turn in enumerate(rejected)]
    turns = spark.createDataFrame(
        [*rows, (1, 0, *BAD, None)], f"{TURNS_SCHEMA}, is_chosen boolean"
    )
    chunks = format_labelled_turns(turns, BYTE_VOCABULARY, turns_per_row=2).orderBy(
        "piece"
    )
    assert chunks.select("usable", "prompt", "chosen", "rejected").collect() == [
        (
            True,
            render_chatml([THANKS]),
            render_chatml([THANKS]),
            render_chatml(PROMPT_TURNS[1:]),
        ),
        (True, "", render_chatml([GOOD]), render_chatml([GOOD])),
    ]


def test_no_shuffle_after_tokenization(spark, capsys):
    format_preferences(*sides(spark), BYTE_VOCABULARY).explain()
    after_tokenizing, before_tokenizing = capsys.readouterr().out.split("MapInArrow")
    assert "Exchange" in before_tokenizing and "Exchange" not in after_tokenizing
