"""Temperature mixing: flatten the token distribution across sources and sample a corpus to match.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional).
Bisection finds the largest exponent that meets the target entropy, or a larger one if a source
would otherwise be repeated too often. Each source then fills its share of the token budget from
blocks of its documents, which are permuted independently for each epoch.

Only built-in Spark functions are used. No task processes more than one block of a source's
documents at a time, and sources are never collected to the driver, so the source can be a
high-cardinality key such as the web host.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuetrail.llm.documents import materialize_and_clean_shuffle
from issuetrail.llm.words import NON_SPACE
from issuetrail.operators.skew import skew_join

# Each pass over the sources evaluates every midpoint reachable in this many bisection steps.
_STEPS_PER_PASS = 7
_PASSES = 3


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for a source mixture.

    `target_entropy` is relative to uniform weights, from 0 (unconstrained) to 1. `max_epochs` caps
    the number of passes over a source and takes precedence. `budget` is in tokens and defaults to
    the corpus size. `seed` determines the permutations.
    """

    target_entropy: float = 0.97
    max_epochs: float = 4.0
    budget: int | None = None
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= self.target_entropy <= 1
            or self.max_epochs <= 0
            or (self.budget or 0) < 0
        ):
            raise ValueError(f"{self} is out of range")


def compute_source_weights(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return the `mix_sources` plan: `n_tokens`, `exponent`, `weight` and `budget` per `source`."""
    token_counts = (
        _pack_with_token_counts(docs, tokens)
        .groupBy("stream")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    source = F.when(F.col("stream") != "", F.substr("stream", F.lit(2))).alias("source")
    return _plan_token_budgets(token_counts, config).select(
        source, "n_tokens", "exponent", "weight", "budget"
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Sample the mixture, returning each input row once for every time it is sampled.

    Adds `n_tokens`, `source_weight`, `epoch` (zero-based) and `mix_position`, the fraction of the
    source's budget consumed before the row. Ordering by `mix_position` interleaves the sources in
    proportion to their weights. A source exceeds its budget by less than one document. `tokens` is
    an expression for a row's token count and defaults to its word count.

    A null source is treated as its own source. Rows without tokens, such as null or blank texts,
    are never sampled. Duplicate rows are separate documents, and ids may be null. The sample
    depends on the rows and the seed, not on row order. Added columns replace input columns of the
    same name. Empty input gives empty output. Raises ValueError if the budget exceeds `max_epochs`
    times the corpus size.
    """
    # Using sqrt(n) blocks per source keeps both the block size and the block count small.
    n_blocks = isqrt(docs.count()) + 1
    doc_hash = F.xxhash64(F.lit(config.seed), "doc.doc_id", "doc.text")
    rows = _pack_with_token_counts(docs, tokens).withColumns(
        {"lot": doc_hash, "block": F.pmod(doc_hash, F.lit(n_blocks))}
    )
    blocks = materialize_and_clean_shuffle(
        rows.groupBy("stream", "block").agg(F.sum("n_tokens").alias("block_tokens"))
    )
    sources = blocks.groupBy("stream").agg(F.sum("block_tokens").alias("n_tokens"))
    schedule = materialize_and_clean_shuffle(
        _schedule_epochs(blocks, _plan_token_budgets(sources, config), config.seed)
    )

    block_window = Window.partitionBy("stream", "block").orderBy("lot")
    tokens_before = F.col("block_start") + F.col("offset")
    sampled = (
        rows.withColumn("offset", _sum_before("n_tokens", block_window))
        .join(schedule, ["stream", "block"])
        .filter((F.col("n_tokens") > 0) & (tokens_before < F.col("budget")))
        .withColumns(
            {
                "source_weight": F.col("weight"),
                "mix_position": tokens_before / F.col("budget"),
            }
        )
    )
    added_columns = ["n_tokens", "source_weight", "epoch", "mix_position"]
    return sampled.withColumn("doc", F.col("doc").dropFields(*added_columns)).select(
        "doc.*", *added_columns
    )


def _pack_with_token_counts(docs: DataFrame, tokens: Column | None) -> DataFrame:
    """Pack each row into a `doc` struct, with `n_tokens` and a non-null source key, `stream`."""
    if tokens is None:
        tokens = F.regexp_count("text", F.lit(f"{NON_SPACE}+"))
    return docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stream"),
        F.greatest(tokens.cast("bigint"), F.lit(0)).alias("n_tokens"),
        F.struct("*").alias("doc"),
    )


def _plan_token_budgets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add the `exponent`, `weight` and token `budget` to the sources that have tokens."""
    sources = materialize_and_clean_shuffle(sources.filter("n_tokens > 0"))
    total_tokens = sources.agg(F.sum("n_tokens")).first()[0] or 0
    budget = total_tokens if config.budget is None else config.budget
    if total_tokens and budget > config.max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens take more than {config.max_epochs} epochs of {total_tokens}"
        )

    def is_too_low(exponents: list[float]) -> dict[float, bool]:
        """Flag exponents that are too low. Entropy and repeats both fall as the exponent grows."""
        n_tokens = F.col("n_tokens")
        mass = F.pow("n_tokens", "exponent")
        entropy = F.log(F.sum(mass)) - F.sum(mass * F.log(mass)) / F.sum(mass)
        meets_target_entropy = (
            entropy >= config.target_entropy * F.log(F.count("*")) - 1e-12
        )
        exceeds_max_epochs = (
            F.max(mass / n_tokens) / F.sum(mass) * budget > config.max_epochs
        )
        by_exponent = sources.withColumn(
            "exponent", F.explode(F.lit(exponents))
        ).groupBy("exponent")
        return dict(
            by_exponent.agg(meets_target_entropy | exceeds_max_epochs).collect()
        )

    exponent = _bisect(is_too_low) if total_tokens else 1.0
    mass = F.pow("n_tokens", exponent)
    total_mass = sources.agg(F.sum(mass)).first()[0] or 1.0
    source_budget = F.round(mass / total_mass * budget).cast("bigint")
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": mass / total_mass,
            "budget": F.least(
                source_budget, F.floor(F.col("n_tokens") * config.max_epochs)
            ),
        }
    )


def _bisect(is_too_low: Callable[[list[float]], dict[float, bool]]) -> float:
    """Find the smallest value up to 1 that is not too low, evaluating candidates in batches."""
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        step = (high - low) / 2**_STEPS_PER_PASS
        too_low = is_too_low([low + i * step for i in range(1, 2**_STEPS_PER_PASS)])
        for _ in range(_STEPS_PER_PASS):
            mid = (low + high) / 2
            low, high = (mid, high) if too_low[mid] else (low, mid)
    return high


def _schedule_epochs(blocks: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Return the blocks sampled in each `epoch`, with cumulative token offsets in `block_start`."""
    budgeted_blocks = skew_join(
        blocks, plan.filter("budget > 0"), "stream", "inner", spread_by="block"
    )
    last_epoch = F.expr("(budget - 1) DIV n_tokens").cast("int")
    epoch_window = Window.partitionBy("stream", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "stream", "epoch", "block"), "block"
    )
    start = F.col("epoch") * F.col("n_tokens") + _sum_before(
        "block_tokens", epoch_window
    )
    return (
        budgeted_blocks.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .select(
            "stream", "block", "epoch", "weight", "budget", start.alias("block_start")
        )
        .filter("block_start < budget")
    )


def _sum_before(column: str, window) -> Column:
    return F.zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
