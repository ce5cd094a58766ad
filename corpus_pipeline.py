"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and returns the
documents for the next stage. All stages preserve the input schema, except that the final mixing
stage adds columns.

The quality filter drops null, empty and short texts, and near-deduplication drops duplicate rows.
Ids and sources may be null, extra columns pass through regardless of name, and empty input gives
empty output. See each operator's docstring for how it handles these cases when called directly.
"""

from pyspark.sql import DataFrame, SparkSession

from issuetrail.llm.decontamination import drop_contaminated
from issuetrail.llm.documents import read_table, materialize_and_clean_shuffle
from issuetrail.llm.mixing import mix_sources
from issuetrail.llm.quality import filter_by_quality
from issuetrail.llm.repeats import deduplicate_passages
from issuetrail.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long duplicate passages and drop any documents left empty."""
    return deduplicate_passages(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources with temperature-scaled weights, using the input token count as the budget."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_duplicates),
    ("substring_dedup", repeated_passages),
    ("benchmark_decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
