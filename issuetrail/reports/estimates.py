"""Approximate metrics computed from sketches in a single pass with bounded memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.functions.dates import day_of, month_of
from issuetrail.operators.skew import skew_join
from issuetrail.plans.history import Source, open_history
from issuetrail.reports.flow import status_spells
from issuetrail.session import shuffle_partitions
from issuetrail.sources.scratch import scratch_path
from issuetrail.sources.tables import Table

# HyperLogLog with 2 ** 14 registers: at most 16 KB, with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Percentile rank error is at most 1 / 2000 of a group's row count.
QUANTILE_ACCURACY = 2_000
# With this many counters a frequent item is overcounted by less than 0.1% of all rows.
FREQUENT_ITEM_COUNTERS = 4_000

DAILY_ACTIVITY_SCHEMA = "day date, n_journals bigint, issues binary, users binary"


def approx_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct active users per project, monthly and overall (null `month_start`)."""
    tracker = open_history(spark, source).tracker
    issue_projects = tracker.issues.selectExpr("id AS issue_id", "project_id")
    monthly_sketches = (
        skew_join(tracker.journals, issue_projects, "issue_id", "inner")
        .groupBy("project_id", month_of(day_of("created_on")).alias("month"))
        .agg(
            F.count("*").alias("n_journals"), _distinct_sketch("user_id").alias("users")
        )
    )
    return (
        monthly_sketches.withColumn(
            "month_start", F.explode(F.array("month", F.lit(None)))
        )
        .groupBy("project_id", "month_start")
        .agg(
            F.sum("n_journals").alias("n_journals"),
            _estimate_distinct_count("users").alias("est_users"),
        )
    )


def approx_rolling_activity(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    window_days: Sequence[int] = (7, 28),
) -> DataFrame:
    """Write daily activity sketches, then run `estimate_rolling_activity` on the stored table."""
    sketch_table = Table(
        spark,
        f"{target or scratch_path(spark, 'activity')}/days",
        DAILY_ACTIVITY_SCHEMA,
    )
    sketch_table.replace(
        build_daily_activity_sketches(open_history(spark, source).tracker.journals)
    )
    return estimate_rolling_activity(sketch_table.read(), window_days)


def build_daily_activity_sketches(journals: DataFrame) -> DataFrame:
    """Aggregate journals into daily counts and mergeable sketches of distinct issues and users."""
    return journals.groupBy(day_of("created_on").alias("day")).agg(
        F.count("*").alias("n_journals"),
        _distinct_sketch("issue_id").alias("issues"),
        _distinct_sketch("user_id").alias("users"),
    )


def estimate_rolling_activity(
    daily_sketches: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Count journals and estimate distinct issues and users per active day and trailing window."""
    return (
        daily_sketches.withColumn("window_days", F.explode(F.lit(list(window_days))))
        .withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1))
        )
        .groupBy(F.date_add("day", "days_ago").alias("date"), "window_days")
        .agg(
            F.sum("n_journals").alias("n_journals"),
            _estimate_distinct_count("issues").alias("est_issues"),
            _estimate_distinct_count("users").alias("est_users"),
            (F.min("days_ago") == 0).alias("is_active"),
        )
        .filter("is_active")
        .drop("is_active")
    )


def approx_status_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 time in each status over all completed intervals."""
    probabilities = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    quantiles = F.percentile_approx(
        "seconds", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        status_spells(open_history(spark, source))
        .filter("has_ended")
        .groupBy("status")
        .agg(
            F.count("*").alias("n_spells"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, source: Source, one_in: int = 100
) -> DataFrame:
    """Find issues and users with at least 1 / `one_in` of all journals, such as runaway automation.

    Counts are never underestimated, so there are no false negatives.
    """
    journals = open_history(spark, source).tracker.journals
    n_counters = max(FREQUENT_ITEM_COUNTERS, 40 * one_in)

    def build_sketch(step: str, column: str) -> Column:
        return F.call_function(f"approx_top_k_{step}", column, F.lit(n_counters)).alias(
            column
        )

    def estimate_top_k(column: str) -> Column:
        return F.call_function("approx_top_k_estimate", column, F.lit(2 * one_in))

    # Each scan task builds a sketch. Merge them in groups so the final task combines only a few.
    columns = ("issue_id", "user_id")
    return (
        journals.groupBy(F.spark_partition_id() % shuffle_partitions(spark))
        .agg(
            F.count("*").alias("n"),
            *[build_sketch("accumulate", column) for column in columns],
        )
        .agg(
            F.sum("n").alias("total_journals"),
            *[build_sketch("combine", column) for column in columns],
        )
        .withColumns(
            {"issue": estimate_top_k("issue_id"), "user": estimate_top_k("user_id")}
        )
        .unpivot("total_journals", ["issue", "user"], "kind", "frequent")
        .select(
            "kind", F.inline("frequent").alias("id", "est_journals"), "total_journals"
        )
        .filter(F.col("est_journals") * one_in >= F.col("total_journals"))
    )


def _distinct_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, DISTINCT_SKETCH_BITS)


def _estimate_distinct_count(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))
