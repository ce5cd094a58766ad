"""Compute exact id counts without shuffling one row per id and day."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetrail.operators.sizing import estimate_task_count
from issuetrail.operators.skew import fits_broadcast

# Must be greater than one, since Spark runs a union of single partitions as a single task.
_TASKS_PER_RANGE = 2
_BYTES_PER_GROUP = 128
_PROBES_PER_RANGE = 10_000


def read_by_id(df: DataFrame) -> DataFrame:
    """Read all rows from files sorted by `id`, with each task scanning one id range.

    A snapshot repeats every issue in each day's files. Reading file by file leaves little for
    partial aggregation, so grouping by id shuffles most rows. Range scans shuffle two rows per id.
    """
    if fits_broadcast(df):
        return df
    n_rows, n_ids = df.agg(F.count("id"), F.approx_count_distinct("id")).first()
    if n_rows <= _TASKS_PER_RANGE * n_ids:
        return df
    n_ranges = estimate_task_count(
        df.sparkSession, n_ids * _BYTES_PER_GROUP, _TASKS_PER_RANGE
    )
    # Sampling only affects the range bounds; every row still falls into exactly one range.
    sampled_ids = df.select("id").sample(
        min(_PROBES_PER_RANGE * n_ranges / n_rows, 1.0), seed=0
    )
    quantiles = [n / n_ranges for n in range(1, n_ranges)] or [1.0]
    bounds = sorted(
        set(sampled_ids.agg(F.percentile_approx("id", quantiles)).first()[0])
    )
    key = F.col("id")
    inner_ranges = [(key > low) & (key <= high) for low, high in pairwise(bounds)]
    ranges = [key.isNull() | (key <= bounds[0]), *inner_ranges, key > bounds[-1]]
    return reduce(
        DataFrame.union,
        [df.filter(in_range).coalesce(_TASKS_PER_RANGE) for in_range in ranges],
    )


def daily_id_counts(df: DataFrame, date_col: Column) -> DataFrame:
    """Return `n_rows`, the distinct id count `n_ids`, and `max_id` for each `date` in `date_col`.

    Each id is shuffled with one bitmap per 64 days, with a bit set for each day on which it occurs.
    """
    id_days = df.select("id", F.unix_date(date_col).alias("day_no"))
    distinct_counts = (
        id_days.filter("id IS NOT NULL")
        .groupBy("id", F.shiftright("day_no", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, zeroifnull(day_no) & 63)")).alias("bits"))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter("bit_get(bits, bit) = 1")
        .groupBy((F.col("word") * 64 + F.col("bit")).alias("day_no"))
        .agg(F.count("*").alias("n_ids"))
    )
    totals = id_days.groupBy("day_no").agg(
        F.count("*").alias("n_rows"), F.max("id").alias("max_id")
    )
    combined = totals.unionByName(distinct_counts, allowMissingColumns=True)
    return combined.groupBy(F.date_from_unix_date("day_no").alias("date")).agg(
        F.max("n_rows").alias("n_rows"),
        F.zeroifnull(F.max("n_ids")).alias("n_ids"),
        F.max("max_id").alias("max_id"),
    )
