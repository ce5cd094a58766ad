"""Rule-based quality filtering: compute metrics once per text and reuse them across policies.

The metrics table holds each document's metrics and one failure bit per rule. Policies and ablations
are bitwise operations on that table and never re-read the text. Only built-in Spark functions are
used, and computing the metrics needs no shuffle.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetrail.llm.words import NON_SPACE

# Failure condition for each rule. A rule's position is its bit index in stored metrics tables, so
# append new rules at the end, and add a new rule rather than changing a threshold.
RULES = {
    "too_short": "n_words < 50",
    "mostly_repeats": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "mostly_repeated_lines": "2 * n_dup_lines > n_lines",
    "mostly_capitals": "2 * n_capitals > word_chars",
    "mostly_digits": "2 * n_digits > word_chars",
    "some_repeats": "5 * n_repeat_words > n_words",
    "some_repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "too_long": "n_words > 100000",
}
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 3


def mask_of(rules: Iterable[str]) -> int:
    """Return the failure bitmask for the given rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


class QualityPolicy(NamedTuple):
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: str
    rules: tuple[str, ...]

    def failures(self) -> Column:
        """Return `failure_bits` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(mask_of(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for metrics rows that pass this policy."""
        return self.failures() == 0


BASE_POLICY = QualityPolicy("base-1", ("too_short", "mostly_repeats"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "short_words",
        "long_words",
        "mostly_repeated_lines",
        "mostly_capitals",
        "mostly_digits",
    ),
)
STRICT_POLICY = QualityPolicy(
    "strict-1",
    (*STANDARD_POLICY.rules, "some_repeats", "some_repeated_lines", "too_long"),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, metrics and `failure_bits` per row. Store the result to compare policies.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_lines` the
    non-blank lines, `n_dup_lines` those that duplicate an earlier line, and `n_repeat_words` the
    words covered by a trigram that occurs more than once in the text.

    A null or blank text gets 0 for every metric and fails `too_short`. Texts are processed in full,
    in O(n log n) time. Each row is evaluated independently, regardless of its id; other columns are
    ignored. Empty input gives empty output.
    """
    return _with_quality_metrics(docs, F.col("doc_id"))


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the `kept` flag and the `policy` version to a metrics table."""
    return metrics.withColumns(
        {"kept": policy.keeps(), "policy": F.lit(policy.version)}
    )


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all columns unchanged."""
    return (
        _with_quality_metrics(docs, F.struct("*").alias("doc"))
        .filter(policy.keeps())
        .select("doc.*")
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute each rule's impact under a policy: one row per rule, or none for empty input.

    `n_failed` counts the documents that fail the rule. Of those, `n_decided` documents, totalling
    `words_decided` words, fail no other rule in the policy: they would be kept if an `enforced`
    rule were removed, or rejected if an unenforced rule were added. `fails_with` is the bitmask of
    all rules that ever fail together with this one.
    """
    totals = [F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")]
    rules = [
        F.struct(F.lit(r).alias("rule"), F.lit(mask_of([r])).alias("bit"))
        for r in RULES
    ]
    failure_patterns = (
        metrics.groupBy("failure_bits")
        .agg(*totals)
        .select("*", F.inline(F.array(*rules)))
    )
    fails_rule = F.col("failure_bits").bitwiseAND(F.col("bit")) != 0
    is_sole_failure = fails_rule & (
        policy.failures().bitwiseAND(F.bitwise_not("bit")) == 0
    )
    enforced = F.col("bit").bitwiseAND(mask_of(policy.rules)) != 0

    def value_or_zero(condition: Column, column: str) -> Column:
        return F.when(condition, F.col(column)).otherwise(0)

    return failure_patterns.groupBy("rule", "bit", enforced.alias("enforced")).agg(
        F.sum(value_or_zero(fails_rule, "n_docs")).alias("n_failed"),
        F.sum(value_or_zero(is_sole_failure, "n_docs")).alias("n_decided"),
        F.sum(value_or_zero(is_sole_failure, "n_words")).alias("words_decided"),
        F.bit_or(value_or_zero(fails_rule, "failure_bits")).alias("fails_with"),
    )


def _with_quality_metrics(docs: DataFrame, passthrough: Column) -> DataFrame:
    # The generator blocks predicate pushdown, so downstream filters never recompute the metrics.
    metrics_struct = _let(
        F.coalesce(F.col("text").cast("string"), F.lit("")), _measure_text
    )
    metrics = docs.select(passthrough, F.inline_outer(F.array(metrics_struct)))
    bits = [
        F.when(F.expr(condition), mask_of([rule])).otherwise(0)
        for rule, condition in RULES.items()
    ]
    return metrics.withColumn(
        "failure_bits", reduce(lambda a, b: a + b, bits).cast("bigint")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`; an array function would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _measure_text(text: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches(SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ),
            "n_lines": F.size(lines),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_digits": count_matches("[0-9]"),
        }
        return F.struct(
            *[F.zeroifnull(v).cast("bigint").alias(k) for k, v in metrics.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(f"{NON_SPACE}+"), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    return _let(
        all_words,
        lambda w: _let(non_blank_lines, lambda lines: build_metrics(w, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. N-grams are compared by 64-bit hash."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda start: F.xxhash64(*[words[start + i] for i in range(WINDOW_WORDS)]),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            adjacent_hashes = (
                F.get(sorted_ngrams, i + step)["hash"] for step in (-1, 1)
            )
            return ngram["hash"].isin(*adjacent_hashes)

        starts = F.filter(sorted_ngrams, is_duplicate)["at"]
        positions = F.transform(
            starts, lambda start: F.array(*[start + i for i in range(WINDOW_WORDS)])
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def count_from_hashes(ngram_hashes: Column) -> Column:
        ngrams = F.transform(
            ngram_hashes, lambda h, start: F.struct(h.alias("hash"), start.alias("at"))
        )
        has_duplicates = F.size(F.array_distinct(ngram_hashes)) < F.size(ngram_hashes)
        return F.when(has_duplicates, _let(F.sort_array(ngrams), count_covered_words))

    return _let(hashes, count_from_hashes)
