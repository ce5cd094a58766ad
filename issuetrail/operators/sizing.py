"""Size tasks by the estimated in-memory size of their rows.

Spark sizes tasks by compressed shuffle bytes. This yields far too few tasks for rows that compress
well or are exploded after the shuffle, as in daily snapshots, causing sorts to spill to disk.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.session import advisory_task_bytes
from issuetrail.sources.scratch import materialize_and_measure

# Target memory per task as a multiple of the advisory shuffle size, clamped to the bounds below.
MEMORY_EXPANSION_FACTOR = 4
MIN_TASK_BYTES = 32 << 20
MAX_TASK_BYTES = 256 << 20

_BYTES_PER_ROW = 32
_BYTES_PER_CELL = 12


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size during a sort or aggregation. Assumes a flat schema."""
    fixed_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_CELL * len(rows.columns)).cast(
        "bigint"
    )
    string_columns = [name for name, sql_type in rows.dtypes if sql_type == "string"]
    return sum(
        (F.zeroifnull(F.octet_length(name)) for name in string_columns), fixed_bytes
    )


def materialize_and_size(
    rows: DataFrame, copies: Column | int = 1
) -> tuple[DataFrame, int]:
    """Materialize `rows` and estimate their in-memory bytes, counting each row `copies` times."""
    materialized, n_bytes = materialize_and_measure(
        rows, F.sum(estimate_row_bytes(rows) * copies)
    )
    return materialized, n_bytes or 0


def fits_one_task(spark: SparkSession, n_bytes: int) -> bool:
    """Check whether `n_bytes` of data fits in one task's memory, making any partitioning safe."""
    return n_bytes <= _target_task_bytes(spark)


def estimate_task_count(spark: SparkSession, n_bytes: int, readers: int = 1) -> int:
    """Estimate the number of tasks needed for `n_bytes` of in-memory data.

    If each partition has several `readers`, fewer partitions are needed to use all cores.
    """
    min_tasks = ceil(spark.sparkContext.defaultParallelism / readers)
    return max(ceil(n_bytes / _target_task_bytes(spark)), min_tasks)


def _target_task_bytes(spark: SparkSession) -> int:
    return min(
        max(MEMORY_EXPANSION_FACTOR * advisory_task_bytes(spark), MIN_TASK_BYTES),
        MAX_TASK_BYTES,
    )
