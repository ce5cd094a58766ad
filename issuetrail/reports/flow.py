"""Workflow reports: throughput, status transitions and lead times.

Issues are grouped by their attribute values at creation. Names are matched exactly, and null names
form a separate group. An issue counts as closed from its earliest change to a closed status.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuetrail.attributes import PRIORITY, PROJECT, STATUS, TRACKED, TRACKER
from issuetrail.functions.dates import (
    date_spine,
    day_of,
    elapsed_seconds,
    midnight,
    month_of,
    week_of,
)
from issuetrail.operators.change_log import LOG_ORDER, VALUE_COLUMNS
from issuetrail.operators.ordering import forward_fill, collect_in_order
from issuetrail.operators.percentiles import exact_percentiles
from issuetrail.operators.skew import skew_join
from issuetrail.plans.history import History, Source, open_history
from issuetrail.sources.scratch import materialize

# Sentinel log positions that sort before and after all published changes, whose ids are positive.
_MIN_LOG_POSITION = 0
_MAX_LOG_POSITION = 2**63 - 1


def weekly_throughput(
    spark: SparkSession, source: Source, trend_weeks: int = 4
) -> DataFrame:
    """Count issues created and closed per project and week.

    Includes the running net total and a moving average of closures. Weeks start on Monday. After a
    project's first week, weeks without activity are filled with zero counts.
    """
    history = open_history(spark, source)
    weekly_counts = (
        history.outcomes([PROJECT])
        .selectExpr(
            "project", "stack(2, created_on, false, closed_on, true) AS (time, closes)"
        )
        .filter(F.col("time").isNotNull())
        .groupBy("project", week_of(day_of("time")).alias("busy_week"))
        .agg(
            F.count_if(~F.col("closes")).alias("n_created"),
            F.count_if("closes").alias("n_closed"),
        )
    )
    window = Window.partitionBy("project")
    until = F.coalesce(
        F.lead("busy_week").over(window.orderBy("busy_week")), F.lit(history.as_of)
    )
    week_spine = date_spine(F.col("busy_week"), F.date_sub("until", 1), step_days=7)
    weeks = weekly_counts.withColumn("until", until).withColumn(
        "week_start", F.explode(week_spine)
    )

    def zero_if_inactive(name: str) -> Column:
        is_active_week = F.col("week_start") == F.col("busy_week")
        return F.when(is_active_week, F.col(name)).otherwise(0).alias(name)

    week_window = window.orderBy("week_start")
    dense = weeks.select(
        "project", "week_start", *map(zero_if_inactive, ["n_created", "n_closed"])
    )
    return dense.withColumns(
        {
            "net_total": F.sum(F.col("n_created") - F.col("n_closed")).over(
                week_window
            ),
            "closed_trend": F.avg("n_closed").over(
                week_window.rowsBetween(1 - trend_weeks, 0)
            ),
        }
    )


def time_in_status(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate interval counts and durations per issue and status, including the current one."""
    intervals = status_spells(open_history(spark, source))
    return intervals.groupBy(F.col("issue_id").alias("id"), "status").agg(
        F.count("*").alias("n_spells"),
        F.sum("seconds").alias("total_seconds"),
        F.max("seconds").alias("longest_seconds"),
    )


def status_spells(history: History) -> DataFrame:
    """Return one row per interval an issue spent in a `status`, with `seconds` and `has_ended`.

    Issue creation and each status change start an interval. The last one runs until `as_of`.
    """
    events = _get_status_events(history)
    event = F.struct(*LOG_ORDER, "created_on", F.lit(True).alias("has_ended"))
    cutoff = F.struct(
        *_log_position_columns(_MAX_LOG_POSITION),
        midnight(history.as_of).alias("created_on"),
        F.lit(False).alias("has_ended"),
    )
    is_creation = F.col("id") == _MIN_LOG_POSITION
    with_cutoff = F.when(is_creation, F.array(event, cutoff)).otherwise(F.array(event))
    intervals = forward_fill(
        events.select("issue_id", "status", F.inline(with_cutoff)),
        ["issue_id"],
        LOG_ORDER,
        {
            "start": F.struct("status", "created_on"),
            "is_published": _true_or_null(is_creation),
        },
        include_current=False,
    )
    seconds = elapsed_seconds("start.created_on", "created_on").alias("seconds")
    return intervals.filter("is_published").select(
        "issue_id", "start.status", seconds, "has_ended"
    )


def attribute_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count changes and distinct issues for each value transition of a tracked attribute.

    `share` is the transition's fraction of all changes from the same old value.
    """
    changes = open_history(spark, source).changes(TRACKED, VALUE_COLUMNS)
    origin = F.struct("prop_key", "old_value").alias("origin")
    transitions = materialize(
        changes.groupBy(origin, "value").agg(
            F.count("*").alias("n_changes"),
            F.count_distinct("issue_id").alias("n_issues"),
        )
    )
    origin_totals = transitions.groupBy("origin").agg(
        F.sum("n_changes").alias("n_departures")
    )
    return skew_join(
        transitions, origin_totals, "origin", "inner", spread_by="value"
    ).selectExpr(
        "origin.*",
        "value",
        "n_changes",
        "n_issues",
        "n_changes / n_departures AS share",
    )


def lead_time_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean and exact percentiles of seconds to close, per tracker and priority."""
    outcomes = open_history(spark, source).outcomes([TRACKER, PRIORITY])
    closed_issues = outcomes.filter(F.col("closed_on").isNotNull())
    return exact_percentiles(
        closed_issues.withColumn("seconds", elapsed_seconds("created_on", "closed_on")),
        ["tracker", "priority"],
        "seconds",
        {"p50_seconds": 0.5, "p85_seconds": 0.85, "p95_seconds": 0.95},
    ).withColumnsRenamed({"n": "n_closed", "mean": "mean_seconds"})


def closure_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of issues still open, by priority and age.

    Lead times exclude open issues and are therefore biased low. Here an open issue counts as at
    risk up to its current age, where it is right-censored.
    """
    history = open_history(spark, source)
    end_date = F.coalesce(day_of("closed_on"), F.lit(history.as_of))
    age = F.greatest(F.datediff(end_date, day_of("created_on")), F.lit(0))
    counts_by_age = (
        history.outcomes([PRIORITY])
        .groupBy("priority", age.alias("age_days"))
        .agg(F.count("*").alias("n_issues"), F.count("closed_on").alias("n_closed"))
    )
    window = Window.partitionBy("priority")
    at_risk = counts_by_age.select(
        "priority",
        "age_days",
        F.sum("n_issues").over(window.orderBy(F.desc("age_days"))).alias("n_at_risk"),
        "n_closed",
        (F.col("n_issues") - F.col("n_closed")).alias("n_censored"),
    )
    survival_prob = 1 - F.col("n_closed") / F.col("n_at_risk")
    return at_risk.withColumn(
        "survival", F.product(survival_prob).over(window.orderBy("age_days"))
    )


def reopen_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute reopen counts and rates for closed issues, per project and tracker.

    Each change is classified as a closure or a reopening from its own old and new values. A
    reopening only counts if a closure precedes it.
    """
    history = open_history(spark, source)
    is_closed = history.is_closed("value")
    transitions = (
        history.changes([STATUS], VALUE_COLUMNS)
        .filter(is_closed != history.is_closed("old_value"))
        .select("issue_id", *LOG_ORDER, is_closed.alias("closes"))
    )
    reopen_counts = (
        forward_fill(
            transitions,
            ["issue_id"],
            LOG_ORDER,
            {"was_closed": _true_or_null(F.col("closes"))},
        )
        .filter("was_closed")
        .groupBy(F.col("issue_id").alias("id"))
        .agg(F.count_if(~F.col("closes")).alias("reopenings"))
    )
    return (
        history.issues([PROJECT, TRACKER])
        .join(reopen_counts, "id", "left")
        .groupBy("project", "tracker")
        .agg(
            F.count("*").alias("n_issues"),
            F.count("reopenings").alias("n_closed"),
            F.count_if(F.col("reopenings") > 0).alias("n_reopened"),
            F.zeroifnull(F.sum("reopenings")).alias("n_reopenings"),
        )
        .withColumn("reopen_rate", F.try_divide("n_reopened", "n_closed"))
    )


def workflow_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Count issues per tracker by their sequence of statuses up to the first closure.

    Unknown statuses are shown as '?', and consecutive duplicate statuses are collapsed.
    """
    history = open_history(spark, source)
    events = materialize(_get_status_events(history))
    position = F.struct(*LOG_ORDER)
    first_closures = (
        events.filter(history.is_closed())
        .groupBy("issue_id")
        .agg(F.min(position).alias("close"))
    )
    with_closure = skew_join(
        events, first_closures, "issue_id", "inner", spread_by=LOG_ORDER
    )
    events_until_closure = with_closure.filter(position <= F.col("close"))
    status_sequences = collect_in_order(
        events_until_closure.select("issue_id", *LOG_ORDER, "status").fillna(
            {"status": "?"}
        ),
        ["issue_id"],
        LOG_ORDER,
        "status",
        shorten=_deduplicate_names,
    )
    variants = materialize(
        history.issues([TRACKER])
        .join(status_sequences, F.col("id") == F.col("issue_id"))
        .groupBy(
            F.struct("tracker").alias("kind"),
            F.array_join("status", " > ").alias("route"),
        )
        .agg(F.count("*").alias("n_issues"), F.min("id").alias("example_id"))
    )
    totals = variants.groupBy("kind").agg(F.sum("n_issues").alias("total"))
    return skew_join(
        variants, totals, "kind", "inner", spread_by="example_id"
    ).selectExpr(
        "kind.tracker", "route", "n_issues", "n_issues / total AS share", "example_id"
    )


def priority_escalations(spark: SparkSession, source: Source) -> DataFrame:
    """Count priority increases and decreases, by month and the issue's project at the time."""
    history = open_history(spark, source)
    creations = history.issues([PROJECT]).select(
        F.col("id").alias("issue_id"),
        *_log_position_columns(_MIN_LOG_POSITION),
        F.struct("project").alias("creation"),
    )
    changes = history.changes([PROJECT, PRIORITY], VALUE_COLUMNS)
    # Within a journal, sort project changes before priority changes, regardless of detail id.
    tiebreaker = F.when(PRIORITY.is_changed(), 2).otherwise(1)
    events = forward_fill(
        creations.unionByName(changes, allowMissingColumns=True).withColumn(
            "turn", tiebreaker
        ),
        ["issue_id"],
        ["id", "turn", "detail_id"],
        {
            "creation": F.col("creation"),
            "move": F.when(PROJECT.is_changed(), F.struct("value")),
        },
    )
    transitions = (
        events.filter(PRIORITY.is_changed() & F.col("creation").isNotNull())
        .withColumn("project", F.coalesce("move.value", "creation.project"))
        .groupBy(
            "project",
            month_of(day_of("created_on")).alias("month_start"),
            *VALUE_COLUMNS,
        )
        .count()
    )
    levels = history.tracker.priorities.groupBy("name").agg(F.min("sort_order"))
    level_delta = F.zeroifnull(F.col("level").cast("bigint") - F.col("old_level"))

    def count_transitions(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        transitions.join(levels.toDF("value", "level"), "value", "left")
        .join(levels.toDF("old_value", "old_level"), "old_value", "left")
        .groupBy("project", "month_start")
        .agg(
            count_transitions(level_delta > 0).alias("n_raised"),
            count_transitions(level_delta < 0).alias("n_lowered"),
            count_transitions(level_delta == 0).alias("n_other"),
        )
    )


def _get_status_events(history: History) -> DataFrame:
    """Return creation and status change events, each with its `status`, time and log position."""
    creations = history.issues([STATUS]).select(
        F.col("id").alias("issue_id"),
        *_log_position_columns(_MIN_LOG_POSITION),
        "status",
        "created_on",
    )
    changes = history.changes([STATUS]).withColumnRenamed("value", "status")
    return creations.union(changes.select(*creations.columns))


def _log_position_columns(position: int) -> list[Column]:
    return [F.lit(position).alias(name) for name in LOG_ORDER]


def _true_or_null(condition: Column) -> Column:
    return F.when(condition, True)


def _deduplicate_names(names: Column) -> Column:
    previous = F.array_prepend(names, F.lit(None).cast("string"))
    deduped = F.zip_with(
        names, previous, lambda name, prev: F.when(~name.eqNullSafe(prev), name)
    )
    return F.array_compact(deduped)
