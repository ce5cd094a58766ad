"""Helpers for reading documents, building their join keys and materializing derived data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.sources.filesystem import escape_glob
from issuetrail.sources.scratch import materialize

# Findings are joined back to documents on these columns rather than on `doc_id`, which may be null
# or duplicated. Rows share a join key only if both their id and text match.
DOC_KEY_COLUMNS = ["doc_key", "text_key"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(escape_glob(f"{corpus_dir.rstrip('/')}/{name}.parquet"))


def key_columns() -> list[Column]:
    """Return expressions that derive `DOC_KEY_COLUMNS` from `doc_id` and `text`."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias("doc_key"),
        F.hash("text").alias("text_key"),
    ]


def pack_with_key(docs_df: DataFrame) -> DataFrame:
    """Select `DOC_KEY_COLUMNS` and nest each row in a `doc` struct to avoid name collisions."""
    return docs_df.select(*key_columns(), F.struct("*").alias("doc"))


def is_held_out(n_folds: int) -> Column:
    """Return whether a row is in the one fold of `n_folds` that is held out from training.

    Folds are assigned by the CRC-32 of the id as a string, so other tools can reproduce the split.
    Rows with a null id are never held out.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch storage and delete its shuffle files immediately.

    Spark otherwise keeps them until garbage collection, and they can be as large as the corpus.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
