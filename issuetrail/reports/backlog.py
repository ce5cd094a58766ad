"""Daily backlog reports: open issues, assignee workload and aging.

These metrics describe the daily snapshot but are computed from its spans, so their cost scales
with the number of changes rather than issues times days. Names are matched exactly, and null
names form their own group.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuetrail.attributes import (
    ASSIGNEE,
    DUE_DATE,
    PRIORITY,
    PROJECT,
    RESOLUTION,
    STATUS,
    TRACKED,
    TRACKER,
    get_column_names,
)
from issuetrail.functions.dates import day_of, midnight
from issuetrail.functions.text import parse_date
from issuetrail.operators.replay import resolve_asof_state
from issuetrail.operators.skew import skew_join
from issuetrail.operators.spans import (
    compute_daily_totals,
    explode_spans_to_days,
    merge_consecutive_spans,
)
from issuetrail.plans.history import Source, open_history
from issuetrail.sources.scratch import materialize


def daily_status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily count and share of issues in each status, for a cumulative flow diagram."""
    counts = compute_daily_totals(
        open_history(spark, source).spans([STATUS]), ["status"]
    )
    share = F.col("n_spans") / F.sum("n_spans").over(Window.partitionBy("date"))
    return counts.select(
        "date", "status", F.col("n_spans").alias("n_issues"), share.alias("share")
    )


def project_backlog_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Count each project's open issues per day, with inflow and outflow since the previous day.

    Inflow includes issues created, reopened or moved into the project. The day a backlog drops to
    zero has a row; subsequent empty days are omitted.
    """
    history = open_history(spark, source)
    spans = history.spans([PROJECT, STATUS]).withColumn("is_open", ~history.is_closed())
    open_spans = merge_consecutive_spans(spans, ["project", "is_open"]).filter(
        "is_open"
    )
    daily_flow = (
        open_spans.selectExpr(
            "project", "stack(2, valid_from, true, valid_to, false) AS (day, enters)"
        )
        .filter(F.col("day").isNotNull())
        .groupBy("project", "day")
        .agg(
            F.count_if("enters").alias("n_entered"),
            F.count_if(~F.col("enters")).alias("n_left"),
        )
    )
    project_window = Window.partitionBy("project").orderBy("day")
    n_open = F.sum(F.col("n_entered") - F.col("n_left")).over(project_window)
    next_change_day = F.coalesce(
        F.lead("day").over(project_window), F.lit(history.as_of)
    )
    backlog_spans = daily_flow.withColumns(
        {
            "n_open": n_open,
            "valid_from": F.col("day"),
            "valid_to": F.when(n_open > 0, next_change_day).otherwise(
                F.date_add("day", 1)
            ),
        }
    )

    def zero_unless_change_day(name: str) -> Column:
        return (
            F.when(F.col("date") == F.col("day"), F.col(name)).otherwise(0).alias(name)
        )

    return explode_spans_to_days(backlog_spans).select(
        "project",
        "date",
        "n_open",
        zero_unless_change_day("n_entered"),
        zero_unless_change_day("n_left"),
    )


def assignee_daily_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Count open issues per assignee and day, and rank assignees by that count in `place`.

    Ranks are derived from a histogram of workloads, so no single task ranks all of a day's rows.
    """
    history = open_history(spark, source)
    assigned_spans = (
        history.spans([ASSIGNEE, PROJECT, STATUS])
        .filter(~history.is_closed() & F.col("assigned_to").isNotNull())
        .groupBy("assigned_to", "project", "valid_from", "valid_to")
        .agg(F.count("*").alias("n_issues"), F.min("created_on").alias("created_on"))
    )
    workload = materialize(
        explode_spans_to_days(assigned_spans)
        .groupBy("date", "assigned_to")
        .agg(
            F.sum("n_issues").alias("n_open"),
            F.count_distinct("project").alias("n_projects"),
            F.min("created_on").alias("oldest_created_on"),
        )
    )
    rank_window = Window.partitionBy("date").orderBy(F.desc("n_open"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = workload.groupBy("date", "n_open").count().withColumn("place", rank)
    ranked = skew_join(workload, ranks, ["date", "n_open"], spread_by="assigned_to")
    return ranked.select(*workload.columns, "place")


def backlog_aging(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the age distribution of open issues, in calendar days, per day and priority."""
    history = open_history(spark, source)
    spans = history.spans([PRIORITY, STATUS]).filter(~history.is_closed())
    cohorts = compute_daily_totals(
        spans.withColumn("filed", day_of("created_on")), ["priority", "filed"]
    )
    age = F.datediff("date", "filed")

    def count_in_bucket(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_spans")).otherwise(0))

    # Each group has one row per creation date, so the exact median needs little memory.
    return cohorts.groupBy("date", "priority").agg(
        F.sum("n_spans").alias("n_open"),
        count_in_bucket(age < 7).alias("n_under_7"),
        count_in_bucket(age.between(7, 29)).alias("n_7_to_29"),
        count_in_bucket(age >= 30).alias("n_30_plus"),
        F.percentile(age, 0.5, F.col("n_spans")).alias("median_age"),
        F.max(age).alias("max_age"),
    )


def stale_issues(
    spark: SparkSession, source: Source, min_idle_days: int = 30
) -> DataFrame:
    """Return open issues with no edits or comments for at least `min_idle_days`."""
    history = open_history(spark, source)
    open_issues = history.last_state([PROJECT, STATUS, ASSIGNEE]).filter(
        ~history.is_closed()
    )
    latest_activity = (
        history.activity()
        .filter(F.col("created_on") <= midnight(history.last_day))
        .groupBy(F.col("issue_id").alias("id"))
        .agg(F.max("created_on").alias("touched_on"))
    )
    return (
        open_issues.join(latest_activity, "id", "left")
        .withColumn("last_activity", F.greatest("created_on", "touched_on"))
        .withColumn(
            "idle_days", F.datediff(F.lit(history.last_day), day_of("last_activity"))
        )
        .filter(F.col("idle_days") >= min_idle_days)
        .select("id", "project", "status", "assigned_to", "last_activity", "idle_days")
    )


def overdue_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count open issues with a due date, overdue issues and total days overdue per day and project.

    Each day uses the due date in effect on that day, so postponements do not alter past results.
    """
    history = open_history(spark, source)
    due_date = F.when(F.col("due_date").isNull(), day_of("created.due_date")).otherwise(
        parse_date(F.col("due_date.value"))
    )
    events = history.timeline([PROJECT, STATUS, DUE_DATE]).withColumn("due", due_date)
    first_overdue_day = F.least(
        F.greatest(F.date_add("due", 1), "valid_from"), "valid_to"
    )
    split_spans = (
        resolve_asof_state(events, [PROJECT, STATUS])
        .filter(~history.is_closed() & F.col("due").isNotNull())
        .withColumn("turn", first_overdue_day)
        .selectExpr(
            "project",
            "due",
            "stack(2, valid_from, turn, 0L, turn, valid_to, 1L) AS (valid_from, valid_to, late)",
        )
    )
    # Total days overdue on a given day = n_overdue * day - sum of the missed due dates.
    measures = {
        "n_overdue": F.col("late"),
        "missed_dates": F.col("late") * F.unix_date("due"),
    }
    return compute_daily_totals(split_spans, ["project"], measures).select(
        "date",
        "project",
        F.col("n_spans").alias("n_with_due"),
        "n_overdue",
        (F.col("n_overdue") * F.unix_date("date") - F.col("missed_dates")).alias(
            "overdue_days"
        ),
    )


def snapshot_diff(
    spark: SparkSession, source: Source, since: date | None = None
) -> DataFrame:
    """Return one row per issue attribute that differs between two snapshot dates.

    The last snapshot day is compared with `since`, which defaults to the first of that month.
    Issues that did not exist on `since` are flagged `is_new` and have a null `value_before`.
    """
    history = open_history(spark, source)
    since = since or history.last_month

    def build_before_after(name: str) -> Column:
        before = F.max(F.when(F.col("valid_from") == since, F.col(name)))
        after = F.max(F.when(F.col("valid_to") == history.as_of, F.col(name)))
        return F.struct(before.alias("value_before"), after.alias("value_after")).alias(
            name
        )

    columns = get_column_names(TRACKED)
    return (
        history.spans(TRACKED, start=since)
        .groupBy("id")
        .agg(
            (F.min("valid_from") > since).alias("is_new"),
            *map(build_before_after, columns)
        )
        .unpivot(["id", "is_new"], columns, "attribute", "both")
        .select("id", "attribute", "both.*", "is_new")
        .filter(~F.col("value_before").eqNullSafe(F.col("value_after")))
    )


def resolution_subtotals(spark: SparkSession, source: Source) -> DataFrame:
    """Count issues on the last snapshot day by project, tracker and resolution, with all subtotals.

    `rolled_up` is a grouping id bitmask that distinguishes rolled-up columns from null values:
    4 for project, 2 for tracker and 1 for resolution.
    """
    history = open_history(spark, source)
    dimensions = ["project", "tracker", "resolution"]
    base_counts = (
        history.last_state([PROJECT, TRACKER, RESOLUTION, STATUS, ASSIGNEE])
        .groupBy(*dimensions, "assigned_to")
        .agg(
            F.count("*").alias("n_issues"),
            F.count_if(history.is_closed()).alias("n_closed"),
        )
    )
    subtotals = base_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("n_issues").alias("n_issues"),
        F.sum("n_closed").alias("n_closed"),
        F.count_distinct("assigned_to").alias("n_assignees"),
    )
    return subtotals.select(
        "rolled_up", *dimensions, "n_issues", "n_closed", "n_assignees"
    )
