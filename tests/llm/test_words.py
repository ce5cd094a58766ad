"""Tests for word tokenization and hashing, using regular expressions as the reference tokenizer."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from issuetrail.llm.words import ALPHANUMERIC, NON_SPACE, PassageHashes, Words

TEXTS = st.lists(
    st.none() | st.text("aB1 \n\x00_é").map(str.encode) | st.binary(max_size=90)
)


@pytest.mark.parametrize("letters", [NON_SPACE, ALPHANUMERIC])
@given(texts=TEXTS)
def test_tokenization_matches_regex(letters, texts):
    expected = [
        re.findall(f"{letters}+".encode(), (text or b"").lower()) for text in texts
    ]
    words = Words(texts, letters, lower=True)
    actual = words.passages(np.arange(len(words)), np.arange(len(words)) + 1)
    assert actual == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    texts = [b"a" * n + b"b" + b"a" * m for n in range(45) for m in range(45)]
    assert len(set(Words(texts).hashes())) == len(texts)


def test_passage_hash_is_position_independent():
    hashes = PassageHashes(Words([b"a b c  x a\nb c", b"b a c"]))
    first, second, reordered = hashes.between(np.array([0, 4, 7]), np.array([3, 7, 10]))
    assert first == second != reordered
