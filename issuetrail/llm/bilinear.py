"""A log-bilinear trigram model, trained on Spark with noise-contrastive estimation (NCE).

The embeddings of the two preceding tokens are multiplied by their position matrices and summed into
a predicted embedding. A token's score is the dot product of that prediction with its own embedding,
plus its log frequency (Mnih and Hinton, 2007). Training distinguishes observed tokens from noise
sampled from the unigram distribution, so it never sums over the vocabulary (Mnih and Teh, 2012).
Scoring normalises exactly, using matrix products.

Each partition trains a replica on its own text, and Spark averages the replicas' parameters.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuetrail.llm.batches import Slice, iter_slices
from issuetrail.llm.words import run_starts

# Token ids are frequency ranks starting at 1. Tokens too rare for their own id share this one.
RARE_TOKEN_ID = 0

_BATCH_TOKENS = 2_048
_TOKENS_PER_NOISE_DRAW = 16
_NOISE_POOL_SIZE = 1 << 20
_TARGET_BATCH_SIZE = 2_048
_INITIAL_SCALE = 0.1


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions and training hyperparameters.

    Only the most frequent tokens get embeddings. The vocabulary sizes are `n_targets` for the
    predicted token, `n_near` for the previous token and `n_far` for the one before that. Training
    runs for one epoch, during which the partition replicas are averaged `n_averagings` times.
    """

    n_targets: int = 32_768
    n_near: int = 4_096
    n_far: int = 512
    n_dimensions: int = 16
    n_noise: int = 8
    n_averagings: int = 2
    learning_rate: float = 0.15
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """A log-bilinear model over token ids with unigram probabilities `frequencies`.

    `weights` stacks the target embeddings, the context embeddings (including a start-of-text
    context) and the two position matrices. `squares` holds the AdaGrad accumulator for each row.
    """

    settings: NetworkConfig
    frequencies: np.ndarray
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, settings: NetworkConfig) -> "Network":
        """Initialise a network that predicts the unigram distribution."""
        dim = settings.n_dimensions
        n_contexts = min(settings.n_near, len(frequencies)) + 1
        rng = np.random.default_rng(settings.seed)
        contexts = rng.normal(0, _INITIAL_SCALE, (n_contexts, dim))
        blocks = [np.zeros((len(frequencies), dim)), contexts, np.eye(dim), np.eye(dim)]
        weights = np.concatenate(blocks, dtype=np.float32)
        return cls(settings, frequencies, weights, np.ones(len(weights), np.float32))

    def tables(self) -> list[np.ndarray]:
        """Return views of the target and context embeddings and the near and far matrices."""
        dim = self.settings.n_dimensions
        return np.split(self.weights, [len(self.frequencies), -2 * dim, -dim])

    def contexts(self, ids: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
        """Return the near and far context indices for tokens at `positions` in their texts."""
        limits = (self.settings.n_near, min(self.settings.n_far, self.settings.n_near))
        return [
            np.where(
                positions < lag,
                0,
                np.roll(np.where(ids < limit, ids, RARE_TOKEN_ID), lag) + 1,
            )
            for lag, limit in enumerate(limits, 1)
        ]

    def log_normalisers(self) -> np.ndarray:
        """Compute the log-sum-exp of all target scores for each (near, far) context pair.

        A score is a sum over the two positions, so its exponential factorises. The vocabulary sums
        for all context pairs therefore reduce to one matrix product, computed here in batches.
        """
        targets, contexts, near_matrix, far_matrix = self.tables()
        projections = (
            contexts @ near_matrix,
            contexts[: self.settings.n_far + 1] @ far_matrix,
        )
        totals = np.zeros([len(projection) for projection in projections])
        for start in range(0, len(targets), _TARGET_BATCH_SIZE):
            batch = slice(start, start + _TARGET_BATCH_SIZE)
            near, far = (
                np.exp(projection @ targets[batch].T) for projection in projections
            )
            totals += near @ (far * self.frequencies[batch].astype(np.float32)).T
        return np.log(totals).astype(np.float32)

    def log_probabilities(
        self, ids: np.ndarray, positions: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each token given the two preceding tokens."""
        targets, contexts, near_matrix, far_matrix = self.tables()
        near, far = self.contexts(ids, positions)
        near_projection = contexts @ near_matrix
        far_projection = contexts @ far_matrix
        log_probs = np.log(self.frequencies)[ids] - log_normalisers[near, far]
        for start in range(0, len(ids), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            predicted = near_projection.take(near[batch], 0) + far_projection.take(
                far[batch], 0
            )
            log_probs[batch] += np.einsum(
                "ij,ij->i", predicted, targets.take(ids[batch], 0)
            )
        return log_probs


def train(
    network: Network,
    texts_df: DataFrame,
    encode: Callable[[Slice], tuple[np.ndarray, np.ndarray]],
) -> Network:
    """Train on every token of `texts_df`, using `encode` to get token ids and positions.

    Each embedding is averaged across replicas, weighted by usage count, so a token seen in only one
    partition keeps that partition's updates. Only the fixed-size averaged model is collected.
    """
    columns = [f"w{i}" for i in range(network.settings.n_dimensions + 1)]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = replace(
            network, weights=network.weights.copy(), squares=network.squares.copy()
        )
        rng = np.random.default_rng(
            [replica.settings.seed, TaskContext.get().partitionId()]
        )
        noise_counts = rng.multinomial(_NOISE_POOL_SIZE, replica.frequencies)
        noise_pool = np.repeat(np.arange(len(noise_counts)), noise_counts)
        usage_counts = np.zeros(len(replica.weights))
        for part in iter_slices(batches):
            _train_epoch(replica, *encode(part), noise_pool, usage_counts, rng)
        rows = np.flatnonzero(usage_counts)
        values = [
            rows,
            usage_counts[rows],
            replica.squares[rows],
            *replica.weights[rows].T,
        ]
        yield pa.record_batch(values, ["row", "uses", *columns])

    schema = ", ".join(
        ["row bigint", "uses double", *(f"{name} float" for name in columns)]
    )
    means = [
        (F.sum(F.col(name) * F.col("uses")) / F.sum("uses")).alias(name)
        for name in columns
    ]
    averaged = (
        texts_df.mapInArrow(train_partition, schema)
        .groupBy("row")
        .agg(*means)
        .toArrow()
    )
    state = np.column_stack([network.squares, network.weights])
    state[averaged["row"].to_numpy()] = np.column_stack(
        [averaged[name] for name in columns]
    )
    return replace(network, weights=state[:, 1:].copy(), squares=state[:, 0].copy())


def _train_epoch(
    network: Network,
    ids: np.ndarray,
    positions: np.ndarray,
    noise_pool: np.ndarray,
    usage_counts: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Run one pass in shuffled mini-batches, repeating a few tokens to pad the last noise draw."""
    n_draws = -(-len(ids) // _TOKENS_PER_NOISE_DRAW)
    order = np.resize(rng.permutation(len(ids)), (n_draws, _TOKENS_PER_NOISE_DRAW))
    near, far = (
        rows + len(network.frequencies) for rows in network.contexts(ids, positions)
    )
    noise_ids = noise_pool[
        rng.integers(len(noise_pool), size=(n_draws, network.settings.n_noise))
    ]
    examples = (ids[order], noise_ids, near[order], far[order])
    step = _BATCH_TOKENS // order.shape[1]
    for start in range(0, n_draws, step):
        _adagrad_step(
            network, [rows[start : start + step] for rows in examples], usage_counts
        )


def _adagrad_step(
    network: Network, rows: list[np.ndarray], usage_counts: np.ndarray
) -> None:
    """Apply one AdaGrad update. `rows` indexes the target, noise, near and far embeddings."""
    settings = network.settings
    weights = network.weights
    dim = settings.n_dimensions
    near_matrix = weights[-2 * dim : -dim]
    far_matrix = weights[-dim:]
    targets, noise, near, far = (weights.take(indices, 0) for indices in rows)
    near = near.reshape(-1, dim)
    far = far.reshape(-1, dim)
    predicted = (near @ near_matrix + far @ far_matrix).reshape(targets.shape)

    def nce_posterior(dot_products: np.ndarray) -> np.ndarray:
        """Return P(token is not noise). The score's frequency term cancels with the noise's."""
        return 1 / (1 + settings.n_noise * np.exp(-dot_products))

    target_error = (
        1 - nce_posterior(np.einsum("gti,gti->gt", predicted, targets))[..., None]
    )
    noise_error = nce_posterior(predicted @ noise.mT)
    pred_grad = (target_error * targets - noise_error @ noise).reshape(-1, dim)
    gradients = [target_error * predicted, -(noise_error.mT @ predicted)]
    gradients += [
        pred_grad @ near_matrix.T,
        pred_grad @ far_matrix.T,
        near.T @ pred_grad,
        far.T @ pred_grad,
    ]

    grad_rows = np.concatenate(
        [*rows, np.arange(len(weights) - 2 * dim, len(weights))], axis=None
    )
    order = np.argsort(
        grad_rows.astype(np.min_scalar_type(len(weights))), kind="stable"
    )
    starts = run_starts(grad_rows[order])
    stacked = np.concatenate([gradient.reshape(-1, dim) for gradient in gradients])
    updates = np.add.reduceat(stacked.take(order, 0), starts)
    unique_rows = grad_rows[order[starts]]
    usage_counts[unique_rows] += np.diff(starts, append=len(grad_rows))
    network.squares[unique_rows] += np.einsum("ij,ij->i", updates, updates) / dim
    updates *= (settings.learning_rate / np.sqrt(network.squares[unique_rows]))[:, None]
    weights[unique_rows] = weights.take(unique_rows, 0) + updates
