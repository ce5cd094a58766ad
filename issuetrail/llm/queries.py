"""Queries that run each operator over a full corpus directory with production parameters.

The directory contains `documents`, `labels`, `benchmark` and `pages` as `<table>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.llm.decontamination import find_contamination
from issuetrail.llm.documents import is_held_out, read_table
from issuetrail.llm.extraction import extract_main_text
from issuetrail.llm.language_model import fit_language_model, score_texts
from issuetrail.llm.licenses import scan_licenses
from issuetrail.llm.mixing import mix_sources
from issuetrail.llm.quality import BASE_POLICY, apply_policy, compute_quality_metrics
from issuetrail.llm.repeats import strip_duplicate_passages
from issuetrail.llm.simhash import find_near_duplicate_groups
from issuetrail.llm.toxicity import fit_toxicity, score_toxicity

TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

# Matches any whitespace between words other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` 20%."""
    docs = read_table(spark, corpus, "documents")
    held_out = is_held_out(TOXICITY_FOLDS)
    labels = read_table(spark, corpus, "labels")
    scores = score_toxicity(
        docs, fit_toxicity(docs.filter(~held_out), labels.filter(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Count the words that deduplication removes from each document and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("doc.text", F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
        )
    )
    return strip_duplicate_passages(
        read_table(spark, corpus, "documents").select("doc_id", "text")
    ).select(
        "doc.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def text_probabilities(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's log10 probability with a model trained without the `held_out` 10%."""
    docs = read_table(spark, corpus, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mixture(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the temperature-sampled mixture, with one row for each time a document is sampled."""
    return mix_sources(read_table(spark, corpus, "documents")).select(
        "doc_id", "source", "n_tokens", "source_weight", "epoch", "mix_position"
    )


def declared_licenses(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the licenses declared in each document and the positions of their notices."""
    return scan_licenses(read_table(spark, corpus, "documents"))


def page_articles(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(read_table(spark, corpus, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return quality metrics with pass/fail results for the base and standard policies."""
    evaluated = apply_policy(
        compute_quality_metrics(read_table(spark, corpus, "documents"))
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "failure_bits", "policy"),
    )


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, corpus, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a digest of the matched item ids."""
    tables = (read_table(spark, corpus, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.zeroifnull(F.array_max("matches.length"))
        .cast("bigint")
        .alias("longest_match"),
    )
