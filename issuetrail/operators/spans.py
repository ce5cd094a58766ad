"""Operators on spans: rows valid from `valid_from` (inclusive) to `valid_to` (exclusive).

An issue has only a few spans but a snapshot row for every day it exists, so daily metrics are
computed from span boundaries wherever possible.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuetrail.functions.dates import date_spine, week_of
from issuetrail.operators.sizing import (
    fits_one_task,
    materialize_and_size,
    estimate_row_bytes,
    estimate_task_count,
)
from issuetrail.sources.scratch import cached

# Longer splits reduce shuffle size; fewer days per task produce larger files.
MAX_DAYS_PER_SPLIT = 32
DAYS_PER_TASK = 2


def explode_spans_to_days(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per `date` on which it is valid."""
    days = date_spine(F.col("valid_from"), F.date_sub("valid_to", 1))
    return spans.withColumn("date", F.explode(days)).drop("valid_from", "valid_to")


def days_to_spans(daily_rows: DataFrame) -> DataFrame:
    """Collapse daily rows into spans, keeping duplicates; the inverse of `explode_spans_to_days`."""
    daily_rows, n_bytes = materialize_and_size(daily_rows, copies=2)
    state_columns = [name for name in daily_rows.columns if name != "date"]
    by_issue = daily_rows.repartition(
        estimate_task_count(daily_rows.sparkSession, n_bytes), "id"
    )
    window = Window.partitionBy(*state_columns, "count").orderBy("date")
    return (
        by_issue.groupBy(*state_columns, "date")
        .count()
        .withColumn("run", F.unix_date("date") - F.row_number().over(window))
        .groupBy(*state_columns, "count", "run")
        .agg(
            F.min("date").alias("valid_from"),
            F.date_add(F.max("date"), 1).alias("valid_to"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
        .drop("count", "run", "copy")
    )


def truncate_spans_before(spans: DataFrame, cutoff: date) -> DataFrame:
    """Keep only the part of each span that falls before `cutoff`."""
    started = spans.filter(F.col("valid_from") < cutoff)
    return started.withColumn("valid_to", F.least("valid_to", F.lit(cutoff)))


def cluster_by_week(spans: DataFrame) -> DataFrame:
    """Split spans on Mondays and repartition by week, spreading large weeks across tasks.

    A task that then writes `explode_spans_to_days` by date produces seven files instead of a small
    file for every date, and the shuffle moves a seventh as many rows as clustering daily rows would.
    There are enough tasks for each to sort its daily rows in memory. Tasks that share a week hold
    consecutive id ranges, in descending order.
    """
    return _repartition_by_week(*_materialize_and_size_spans(spans))


@contextmanager
def cluster_by_day(spans: DataFrame) -> Iterator[DataFrame]:
    """Cluster like `cluster_by_week`, with a smaller shuffle and larger files for long date ranges.

    Spans are split into roughly monthly periods, range-partitioned by period and id, and cached on
    the executors. Several tasks read each partition, and each of them selects a few of its days.
    """
    spark = spans.sparkSession
    spans, n_bytes = _materialize_and_size_spans(spans)
    if fits_one_task(spark, n_bytes):
        yield _repartition_by_week(spans, n_bytes)
        return
    start, end = spans.agg(F.min("valid_from"), F.max("valid_to")).first()
    n_days = max((end - start).days, 1)
    period_days = ceil(n_days / ceil(n_days / MAX_DAYS_PER_SPLIT))
    period_start = F.date_sub(
        "valid_from", F.datediff("valid_from", F.lit(start)) % period_days
    )
    splits = _split_spans(spans, "period", period_start, period_days)
    days_in_task = F.least(F.datediff("valid_to", "valid_from"), F.lit(DAYS_PER_TASK))
    n_bytes = splits.agg(F.sum(estimate_row_bytes(spans) * days_in_task)).first()[0]
    starts = [F.date_add("period", n) for n in range(0, period_days, DAYS_PER_TASK)]
    # Use at least two partitions, since Spark runs a union of single partitions as a single task.
    n_partitions = max(estimate_task_count(spark, n_bytes or 0, readers=len(starts)), 2)
    with cached(
        splits.repartitionByRange(n_partitions, "period", F.desc("id"))
    ) as ranges:
        # Populate the cache first, so tasks run local to their partition and do not each fetch it.
        ranges.count()
        slices = reduce(
            DataFrame.union, [_clip_spans(ranges, day, DAYS_PER_TASK) for day in starts]
        )
        yield slices.drop("period")


def merge_consecutive_spans(spans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Merge each issue's consecutive spans with equal `columns` and number them in `version_no`.

    The last version of an issue is open-ended: its `valid_to` is null.
    """
    window = Window.partitionBy("id").orderBy("valid_from")
    state = F.struct(*columns)
    flagged = spans.withColumn("repeats", state.eqNullSafe(F.lag(state).over(window)))
    return flagged.filter(~F.col("repeats")).select(
        "id",
        F.row_number().over(window).alias("version_no"),
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
        *columns,
    )


def compute_daily_totals(
    spans: DataFrame, keys: Sequence[str], measures: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute `n_spans` and the sum of each of `measures` per key and `date` covered by a span.

    Each span emits a positive delta at `valid_from` and a negative one at `valid_to`. Deltas are
    aggregated per key and day before the running sum, so even the largest key has one row per day.
    """
    measures = {"n_spans": F.lit(1), **(measures or {})}
    boundaries = F.stack(
        F.lit(2), F.col("valid_from"), F.lit(1), F.col("valid_to"), F.lit(-1)
    )
    deltas = (
        spans.select("*", boundaries.alias("day", "sign"))
        .groupBy(*keys, "day")
        .agg(
            *[
                F.sum(measure * F.col("sign")).alias(name)
                for name, measure in measures.items()
            ]
        )
    )
    window = Window.partitionBy(*keys).orderBy("day")
    running_totals = deltas.select(
        *keys,
        F.col("day").alias("valid_from"),
        F.lead("day").over(window).alias("valid_to"),
        *[F.sum(name).over(window).alias(name) for name in measures],
    )
    return explode_spans_to_days(running_totals.filter(F.col("n_spans") > 0))


def _materialize_and_size_spans(spans: DataFrame) -> tuple[DataFrame, int]:
    week_padded_days = F.datediff("valid_to", "valid_from") + 6
    return materialize_and_size(spans, copies=week_padded_days)


def _repartition_by_week(spans: DataFrame, n_bytes: int) -> DataFrame:
    spark = spans.sparkSession
    splits = _split_spans(spans, "week", week_of(F.col("valid_from")), 7)
    if fits_one_task(spark, n_bytes):
        return splits.repartition("week").drop("week")
    return splits.repartitionByRange(
        estimate_task_count(spark, n_bytes), "week", F.desc("id")
    ).drop("week")


def _split_spans(
    spans: DataFrame, period_col: str, start: Column, n_days: int
) -> DataFrame:
    """Split spans every `n_days` from `start`, storing each period's start date in `period_col`."""
    starts = date_spine(start, F.date_sub("valid_to", 1), step_days=n_days)
    return _clip_spans(
        spans.withColumn(period_col, F.explode(starts)), F.col(period_col), n_days
    )


def _clip_spans(spans: DataFrame, start: Column, n_days: int) -> DataFrame:
    bounds = {
        "valid_from": F.greatest("valid_from", start),
        "valid_to": F.least("valid_to", F.date_add(start, n_days)),
    }
    return spans.withColumns(bounds).filter(F.col("valid_from") < F.col("valid_to"))
