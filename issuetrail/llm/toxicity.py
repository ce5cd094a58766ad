"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a short latent factor vector, and each pair of terms in a text
contributes the dot product of their vectors. This captures interactions that a linear model
cannot, such as an insult and a group name scoring higher together than separately.

Spark computes term counts over all labelled documents for feature selection. The model is trained
on a bounded sample of these documents and then scores the corpus without a shuffle.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetrail.llm.batches import Slice, build_list_array, map_slices, text_bytes
from issuetrail.llm.documents import (
    DOC_KEY_COLUMNS,
    key_columns,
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

TERM_BITS = 31
# Word prefixes of this length are also terms, so the model generalizes across inflections.
STEM_BYTES = 6
# Each occurrence up to this count is a separate term, as repeated use is less likely to be noise.
COUNTED_OCCURRENCES = 3

_MAX_BROADCAST_LABELS = 1_000_000
_COUNT_SLICE_BYTES = 4 << 20
_BATCH_EXAMPLES = 64
_INITIAL_FACTOR_SCALE = 0.05
# Among n terms, some reach a log-likelihood ratio near log n by chance. A term is considered
# informative if it exceeds this fraction of log n.
_LOG_ODDS_SHRINKAGE = 0.75
# Feature value for terms that are uninformative on their own. Above `_MAX_WEAK_TERMS` per text,
# their values are scaled to a fixed total so that their interactions do not dominate long texts.
_WEAK_FEATURE_VALUE = 0.1
_MAX_WEAK_TERMS = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for training.

    The vocabulary has up to `max_telling_terms` terms significantly associated with the label,
    plus the `max_common_terms` most frequent, which may matter only in interactions. Training
    samples at most roughly `max_examples` labelled documents, or fewer if they would contain more
    than `max_postings` document-term pairs. These two limits bound training memory and do not
    apply to scoring.
    """

    n_factors: int = 8
    max_telling_terms: int = 20_000
    max_common_terms: int = 200
    max_examples: int = 100_000
    max_postings: int = 10_000_000
    epochs: int = 3
    min_steps: int = 1_000
    learning_rate: float = 0.2
    penalty: float = 0.0001
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. `values[i]` is the feature value for a text containing `terms[i]`."""

    terms: np.ndarray
    values: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def forward(self, rows: np.ndarray, features: np.ndarray, n_rows: int) -> tuple:
        """Return probabilities, factor sums and feature values for sorted (row, feature) pairs."""
        values = self.values[features]
        is_weak = values <= _WEAK_FEATURE_VALUE
        weak_scale = np.bincount(rows, is_weak, n_rows) / _MAX_WEAK_TERMS
        values[is_weak] /= np.maximum(weak_scale, 1)[rows[is_weak]]
        scaled_factors = self.factors[features] * values[:, None]
        unary_scores = (
            self.weights[features] * values - _squared_norms(scaled_factors) / 2
        )
        factor_sums = np.zeros((n_rows, scaled_factors.shape[1]))
        row_starts = run_starts(rows)
        factor_sums[rows[row_starts]] = np.add.reduceat(scaled_factors, row_starts)
        logits = (
            self.bias
            + np.bincount(rows, unary_scores, n_rows)
            + _squared_norms(factor_sums) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums, values


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train a model to predict `toxic` (0 or 1) from text alone, joining `labels` on `doc_id`.

    Null ids, null labels and labels without a document are ignored. An id with several labels is
    toxic if any is positive. With a single class, all scores are close to that class; with no
    examples, they are below 0.5. The result does not depend on row order or partitioning.
    """
    examples = materialize_and_clean_shuffle(_join_labels(docs, labels))
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    terms, values = _select_terms(examples, n_toxic, n_clean, config)
    rng = np.random.default_rng(config.seed)
    factors = rng.normal(0, _INITIAL_FACTOR_SCALE, (len(terms), config.n_factors))
    factors /= np.maximum(values, 1)[:, None]
    bias = np.array([log((n_toxic + 1) / (n_clean + 1.5))])
    model = FactorizationMachine(terms, values, bias, np.zeros(len(terms)), factors)
    sample = _sample_examples(examples, terms, config)
    if sample is not None:
        _train_adagrad(model, sample, config, rng)
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its full text is toxic.

    Texts with no known terms, including null and empty ones, get the bias-only score. Rows are
    scored independently, regardless of id. Other columns are ignored. Empty input produces empty
    output.
    """

    def score_slice(part: Slice) -> dict:
        return {"score": model.forward(*_extract_features(part, index), len(part))[0]}

    index = pd.Index(model.terms)
    return map_slices(
        docs.select("doc_id", text_bytes()),
        score_slice,
        "score double",
        keep=["doc_id"],
    )


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join texts to labels, broadcasting small label sets to avoid shuffling the corpus."""
    is_toxic = (F.max("toxic").cast("int") > 0).alias("toxic")
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(is_toxic)
    )
    if labels.count() <= _MAX_BROADCAST_LABELS:
        doc_labels = F.broadcast(doc_labels)
    texts = docs.select("doc_id", *key_columns(), text_bytes())
    return texts.join(doc_labels, "doc_id").select(*DOC_KEY_COLUMNS, "toxic", "text")


def _build_postings(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row, hashed term) pairs, sorted by row."""
    words = Words(part.texts(), ALPHANUMERIC, lower=True)
    rows = run_indices(words.counts)
    has_suffix = words.ends - words.starts > STEM_BYTES
    rows = np.concatenate([rows, rows[has_suffix]])
    hashes = np.concatenate([words.hashes(), words.hashes(STEM_BYTES)[has_suffix]])
    terms = (hashes >> np.uint64(64 - TERM_BITS)).view(np.int64)
    # Clear the low bits to reserve consecutive ids for a term's repeat occurrences.
    pairs = np.sort(
        rows << TERM_BITS | terms & -(1 << COUNTED_OCCURRENCES.bit_length())
    )
    first_indices = run_starts(pairs)
    occurrences = np.minimum(
        np.diff(first_indices, append=len(pairs)), COUNTED_OCCURRENCES
    )
    return np.divmod(concat_ranges(pairs[first_indices], occurrences), 1 << TERM_BITS)


def _extract_features(part: Slice, index: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    rows, terms = _build_postings(part)
    features = index.get_indexer(terms)
    return rows[features >= 0], features[features >= 0]


def _count_terms(part: Slice) -> dict:
    rows, terms = _build_postings(part)
    codes, distinct_terms = pd.factorize(terms)
    toxic_counts = np.bincount(
        codes[part["toxic"][rows]], minlength=len(distinct_terms)
    )
    return {
        "term": distinct_terms,
        "toxic": toxic_counts,
        "clean": np.bincount(codes) - toxic_counts,
    }


def _select_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected terms and their log odds ratio features (Wang and Manning, 2012)."""
    schema = "term bigint, toxic bigint, clean bigint"
    partial_counts = map_slices(examples, _count_terms, schema, size=_COUNT_SLICE_BYTES)
    totals = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    counts = materialize_and_clean_shuffle(partial_counts.groupBy("term").agg(*totals))
    toxic, clean = F.col("toxic"), F.col("clean")

    def log_likelihood(n_pos: Column, n_neg: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / (n_pos + n_neg))).otherwise(0)
            for n in (n_pos, n_neg)
        )

    log_likelihood_ratio = (
        log_likelihood(toxic, clean)
        + log_likelihood(n_toxic - toxic, n_clean - clean)
        - log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    is_informative = log_likelihood_ratio > _LOG_ODDS_SHRINKAGE * log(
        counts.count() + 1
    )
    prior_odds = (n_toxic + 1) / (n_clean + 1)
    log_odds_ratio = F.abs(F.log((toxic + prior_odds) / (clean + 1) / prior_odds))
    scored_terms = counts.withColumn(
        "value",
        F.greatest(F.when(is_informative, log_odds_ratio), F.lit(_WEAK_FEATURE_VALUE)),
    )
    informative_terms = (
        scored_terms.where(is_informative)
        .orderBy(-log_likelihood_ratio, "term")
        .limit(config.max_telling_terms)
    )
    common_terms = scored_terms.orderBy(-toxic - clean, "term").limit(
        config.max_common_terms
    )
    vocabulary = informative_terms.union(common_terms).toArrow()
    terms, first_indices = np.unique(vocabulary["term"].to_numpy(), return_index=True)
    return terms, vocabulary["value"].to_numpy()[first_indices]


def _sample_examples(
    examples: DataFrame, terms: np.ndarray, config: TrainingConfig
) -> Slice | None:
    """Collect a hash-based sample of labels and features, sized to the configured limits."""
    encode = partial(_encode_features, index=pd.Index(terms))
    encoded = materialize_and_clean_shuffle(
        map_slices(
            examples, encode, "features array<int>", keep=[*DOC_KEY_COLUMNS, "toxic"]
        )
    )
    n_rows, n_postings = encoded.agg(F.count("*"), F.sum(F.size("features"))).first()
    fraction = min(
        config.max_examples / (n_rows or 1), config.max_postings / (n_postings or 1)
    )
    hashed = encoded.withColumn(
        "lot", F.xxhash64(F.lit(config.seed), *DOC_KEY_COLUMNS) / 2.0**64 + 0.5
    )
    sample = (
        hashed.where(F.col("lot") <= fraction).toArrow().sort_by("lot").combine_chunks()
    )
    return Slice(sample.to_batches()[0]) if sample.num_rows else None


def _encode_features(part: Slice, index: pd.Index) -> dict:
    rows, features = _extract_features(part, index)
    return {"features": build_list_array(features, rows, len(part))}


def _train_adagrad(
    model: FactorizationMachine,
    sample: Slice,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Minimize logistic loss with AdaGrad on shuffled mini-batches, updating the model in place."""
    all_features = sample.batch["features"].flatten().to_numpy()
    sizes = sample.batch["features"].value_lengths().to_numpy()
    labels = sample["toxic"]
    starts = run_offsets(sizes)
    n_batches = ceil(len(sample) / _BATCH_EXAMPLES)
    parameters = (model.bias, model.weights, model.factors)
    accumulators = [np.ones_like(values) for values in parameters]

    n_epochs = max(config.epochs, ceil(config.min_steps / n_batches))
    for learning_rate in np.linspace(config.learning_rate, 0, n_epochs, endpoint=False):
        for batch in np.array_split(rng.permutation(len(sample)), n_batches):
            rows = run_indices(sizes[batch])
            features = all_features[concat_ranges(starts[batch], sizes[batch])]
            scores, factor_sums, values = model.forward(rows, features, len(batch))
            errors = scores - labels[batch]
            active_features, columns = np.unique(features, return_inverse=True)
            inputs = np.zeros((len(active_features), len(batch)))
            inputs[columns, rows] = values
            decay = config.penalty * np.bincount(columns)
            shrinkage = (decay - inputs**2 @ errors)[:, None] * model.factors[
                active_features
            ]
            gradients = (
                errors.sum(),
                inputs @ errors + decay * model.weights[active_features],
                inputs * errors @ factor_sums + shrinkage,
            )
            for parameter, accumulator, indices, gradient in zip(
                parameters,
                accumulators,
                (0, active_features, active_features),
                gradients,
            ):
                accumulator[indices] += gradient**2
                parameter[indices] -= (
                    learning_rate * gradient / np.sqrt(accumulator[indices])
                )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
