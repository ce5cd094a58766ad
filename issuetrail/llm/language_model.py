"""Score texts by their probability under a language model trained on the corpus.

Texts are split on ASCII whitespace, with A-Z lower-cased and an end-of-text token appended. Tokens
are identified by 64-bit hashes. The `bilinear` network predicts the frequent tokens plus a single
rare-token class, whose probability is divided among its tokens by count. The full token counts stay
in a distributed table, so the vocabulary size is unbounded and the probabilities sum to 1.
"""

from dataclasses import dataclass
from functools import partial
from math import log, log10

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuetrail.llm.batches import Slice, build_list_array, map_slices, text_bytes
from issuetrail.llm.bilinear import RARE_TOKEN_ID, Network, NetworkConfig, train
from issuetrail.llm.documents import materialize_and_clean_shuffle
from issuetrail.llm.words import Words, run_indices, concat_ranges, run_starts
from issuetrail.operators.skew import skew_join

# Additive smoothing, applied to every token count and to one bucket for all unseen tokens.
SMOOTHING = 0.1
# Maximum number of token counts sent to every task; the rest are looked up with a join.
MAX_COMMON_TOKENS = 1 << 20

_END_TOKEN = 0
_COUNT_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A network with all `counts` (`token`, `count`) and `common` counts, most frequent first."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    common: pd.Series
    network: Network


def fit_language_model(
    docs_df: DataFrame,
    settings: NetworkConfig = NetworkConfig(),
    max_common_tokens: int = MAX_COMMON_TOKENS,
) -> LanguageModel:
    """Count and train on every token in the `text` column, treating null text as empty.

    Rows are not deduplicated. With empty input the vocabulary is empty and every token gets
    probability 1. Counts are exact, but the network's weights vary slightly with the input
    partitioning.
    """
    texts_df = docs_df.select(text_bytes())
    partial_counts_df = map_slices(
        texts_df, _count_tokens, "token bigint, count bigint", size=_COUNT_SLICE_BYTES
    )
    counts_df = materialize_and_clean_shuffle(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts_df.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    # At most n tokens can each make up 1/n of the corpus, which bounds the rows collected.
    frequent = counts_df.where(F.col("count") >= n_tokens / max_common_tokens).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    common = pd.Series(frequent["count"].to_numpy(), frequent["token"].to_numpy())

    target_counts = common.to_numpy()[: settings.n_targets - 1]
    rare_count = (
        n_tokens
        - target_counts.sum()
        + SMOOTHING * (n_distinct + 1 - len(target_counts))
    )
    smoothed_counts = np.insert(target_counts + SMOOTHING, RARE_TOKEN_ID, rare_count)
    network = Network.untrained(smoothed_counts / smoothed_counts.sum(), settings)
    encode = partial(_encode_tokens, index=common.index[: len(target_counts)])
    bucket = F.pmod(F.xxhash64("text"), F.lit(settings.n_averagings))
    for bucket_id in range(settings.n_averagings):
        network = train(network, texts_df.where(bucket == bucket_id), encode)
    return LanguageModel(counts_df, n_tokens, n_distinct, common, network)


def score_texts(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training) and log10 probabilities per row.

    `score` uses the full model and `base_score` only the smoothed unigram counts. Dividing either by
    `-n_tokens` gives the log10 perplexity. Null or blank text has only the end token. Every row is
    scored in full regardless of id, and other columns are ignored. Empty input produces an empty
    result.
    """
    score_fn = partial(
        _score_slice,
        common=model.common,
        network=model.network,
        log_normalisers=model.network.log_normalisers(),
        total=model.n_tokens + SMOOTHING * (model.n_distinct + 1),
    )
    schema = (
        "n_tokens bigint, n_known bigint, base_score double, gain double,"
        " uncommon array<struct<token:bigint, n:int>>"
    )
    scored_df = map_slices(
        docs_df.select("doc_id", text_bytes()), score_fn, schema, keep=["doc_id"]
    )
    scored_df = materialize_and_clean_shuffle(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )

    # Uncommon tokens were scored as unseen above; correct them using the full counts table.
    uncommon_df = scored_df.select("row", F.inline("uncommon"))
    seen_df = skew_join(uncommon_df, model.counts, "token", "inner", spread_by="row")
    corrections_df = seen_df.groupBy("row").agg(
        F.sum("n").alias("n_seen"),
        F.sum(F.col("n") * F.log10(F.col("count") / SMOOTHING + 1)).alias("correction"),
    )
    base_score = F.col("base_score") + F.zeroifnull("correction")
    corrected_df = scored_df.drop("uncommon").join(corrections_df, "row", "left")
    return corrected_df.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_seen")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )


def _tokenize_slice(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the token count per text."""
    words = Words(part.texts(), lower=True)
    return (
        np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN),
        words.counts + 1,
    )


def _count_tokens(part: Slice) -> dict:
    tokens = np.sort(_tokenize_slice(part)[0])
    starts = run_starts(tokens)
    return {"token": tokens[starts], "count": np.diff(starts, append=len(tokens))}


def _encode_tokens(part: Slice, index: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    tokens, lengths = _tokenize_slice(part)
    return index.get_indexer(tokens) + 1, concat_ranges(0, lengths)


def _score_slice(
    part: Slice,
    common: pd.Series,
    network: Network,
    log_normalisers: np.ndarray,
    total: float,
) -> dict:
    tokens, lengths = _tokenize_slice(part)
    doc_indices = run_indices(lengths)
    ranks = common.index.get_indexer(tokens)
    is_common = ranks >= 0
    log_count_ratios = np.log10(common.to_numpy()[ranks[is_common]] / SMOOTHING + 1)
    ids = np.where(ranks + 1 < len(network.frequencies), ranks + 1, RARE_TOKEN_ID)
    # P(token | id) is the same under the network and the unigram model, so only P(id) differs.
    log_probs = network.log_probabilities(
        ids, concat_ranges(0, lengths), log_normalisers
    )
    gains = (log_probs - np.log(network.frequencies)[ids]) / log(10)

    codes, uncommon = pd.factorize(tokens[~is_common])
    pairs, counts = np.unique(doc_indices[~is_common] << 32 | codes, return_counts=True)
    return {
        "n_tokens": lengths,
        "n_known": np.bincount(doc_indices[is_common], minlength=len(part)),
        "base_score": np.bincount(doc_indices[is_common], log_count_ratios, len(part))
        + lengths * log10(SMOOTHING / total),
        "gain": np.bincount(doc_indices, gains),
        "uncommon": build_list_array(
            {"token": uncommon[pairs % 2**32], "n": counts}, pairs >> 32, len(part)
        ),
    }
