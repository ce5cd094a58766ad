"""Tests for suffix array decontamination against a brute-force reference."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from issuetrail.llm import decontamination
from issuetrail.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    random_text,
    sort_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(rows, items, ngram_size):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[i : i + ngram_size]), set()).add(
                item_id
            )
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tuple(split_words(text)), set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in item_ids_by_ngram:
                    matched_positions.update(range(i, i + length))
                    matched_ids |= item_ids_by_ngram[words[i : i + length]]
        yield doc_id, len(words), len(matched_positions), sorted(
            str(i) for i in matched_ids if i is not None
        )


@given(
    symbols=st.lists(st.integers(0, 2), max_size=200),
    last=st.sampled_from([3, 1 << 40]),
)
def test_suffix_array_is_sorted(symbols, last):
    text = [*symbols, *symbols, last]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert decontamination.build_suffix_array(np.array(text)).tolist() == expected


@pytest.mark.parametrize("block_bytes", [1_000, 1 << 20])
def test_edge_cases_match_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (i, random_text(i, rng.randrange(60), 3).title()) for i in range(80)
    ]
    items = [(i, random_text(-i, 12, 3).replace(" ", ", ")) for i in range(5, 15)]
    items += [
        (1, None),
        (2, "?!"),
        (3, "ONE"),
        (3, "end"),
        (None, "again " * 9),
        items[0],
    ]
    benchmark = with_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA))
    docs = with_conflicting_columns(make_documents(spark, rows))
    actual = decontamination.find_contamination(docs, benchmark, 6, block_bytes).drop(
        "matches"
    )
    assert sort_rows(actual.collect()) == sort_rows(brute_force(rows, items, 6))


def test_match_offsets_longest_matches_and_removal(spark):
    rows = [
        (1, "x b c d e y a b c"),
        (2, "a b"),
        (3, "c d"),
        (4, None),
        (None, "C-D-E-F-G"),
    ]
    rows.append((1, "z"))
    docs = with_conflicting_columns(make_documents(spark, rows))
    benchmark = spark.createDataFrame([(7, "a b c d e f g")], ITEMS_SCHEMA)
    findings = decontamination.find_contamination(docs, benchmark, 3)
    (first_doc,) = findings.filter("n_words = 9").collect()
    assert list(map(tuple, first_doc.matches)) == [(1, 4, "7", 1), (6, 3, "7", 0)]
    longest_matches = decontamination.get_longest_matches(findings)
    assert sort_rows(longest_matches.collect()) == [("7", 3, 5, None, 0, 2)]
    clean_docs = decontamination.drop_contaminated(docs, benchmark, 3)
    assert sort_rows(clean_docs.collect()) == sort_rows(
        docs.filter("n_chars < 4").collect()
    )


def test_empty_benchmark_yields_no_matches(spark):
    docs = make_documents(spark, [(1, "a b")])
    benchmark = spark.createDataFrame([], ITEMS_SCHEMA)
    findings = decontamination.find_contamination(docs, benchmark)
    assert sort_rows(findings.collect()) == [(1, 2, 0, [], [])]


def test_benchmark_leaks_matches_brute_force_on_sample(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    items = pq.read_table(f"{sample}/benchmark.parquet").to_pydict()
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(ids),
        )
        for *counts, ids in brute_force(
            zip(docs["doc_id"], docs["text"]), zip(items["item_id"], items["text"]), 10
        )
    ]
    assert any(row[-1] for row in expected)
    report = benchmark_leaks(spark, sample).drop("longest_match")
    assert sort_rows(report.collect()) == sort_rows(expected)
