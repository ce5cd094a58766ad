"""Journal-level user activity reports.

Except for `state_at_journal`, these read the tracker's raw log and so have no cutoff date.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuetrail.attributes import (
    BUILT_IN_FIELD,
    CUSTOM_FIELD,
    DUE_DATE,
    TRACKED,
    matches_property_keys,
    get_column_names,
)
from issuetrail.functions.dates import floor_time, seconds_between
from issuetrail.functions.text import empty_to_null, has_text, parse_date
from issuetrail.operators.change_log import (
    FIELD_MASKS,
    LOG_ORDER,
    VALUE_COLUMNS,
    build_change_log,
    get_raw_changes,
)
from issuetrail.operators.ordering import forward_fill, sort_with_row_numbers
from issuetrail.operators.replay import (
    build_creation_events,
    effective_value,
    winning_change,
)
from issuetrail.operators.skew import skew_join
from issuetrail.plans.history import Source, open_history

CHANGE_LOG_VIEW = "issue_changes"


def issue_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return the flattened, unredacted change log with chronological row numbers.

    Also registers the result as the temporary view `issue_changes`.
    """
    tracker = open_history(spark, source).tracker
    journal_columns = ["id", "issue_id", "created_on", "user_id", "notes"]
    log = build_change_log(tracker.journals, tracker.details).select(
        *journal_columns, "property", "prop_key", *VALUE_COLUMNS, "detail_id"
    )
    sort_with_row_numbers(log, "created_on", *LOG_ORDER).createOrReplaceTempView(
        CHANGE_LOG_VIEW
    )
    return spark.table(CHANGE_LOG_VIEW)


def state_at_journal(spark: SparkSession, source: Source) -> DataFrame:
    """Return each published edit and comment with the issue's state immediately after it."""
    history = open_history(spark, source)
    journal_columns = ["id", "issue_id", "user", "created_on"]
    journals = (
        history.log().groupBy(*journal_columns).agg(*map(winning_change, TRACKED))
    )
    creation_events = build_creation_events(history.issues(TRACKED)).selectExpr(
        "id AS issue_id", "0L AS id", "created"
    )
    states = forward_fill(
        journals.unionByName(creation_events, allowMissingColumns=True),
        ["issue_id"],
        ["id"],
        {name: F.col(name) for name in ["created", *get_column_names(TRACKED)]},
    )
    published = states.filter((F.col("id") > 0) & F.col("created").isNotNull())
    return published.select(
        *journal_columns,
        *[effective_value(attribute).alias(attribute.name) for attribute in TRACKED]
    )


def first_response_time(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the time from each issue's creation to its first comment by a non-author."""
    tracker = open_history(spark, source).tracker
    issues = tracker.issues.filter(F.col("created_on").isNotNull()).selectExpr(
        "id AS issue_id", "author_id", "created_on AS filed_on"
    )
    comments = tracker.journals.filter(has_text(F.col("notes")))
    first_responses = (
        skew_join(comments, issues, "issue_id", "inner", keys_like=tracker.journals)
        .filter("user_id != author_id AND created_on >= filed_on")
        .groupBy("issue_id")
        .agg(F.min(F.struct("created_on", "id", "user_id")).alias("response"))
    )
    return issues.join(first_responses, "issue_id", "left").select(
        F.col("issue_id").alias("id"),
        F.col("response.id").alias("journal_id"),
        F.col("response.user_id").alias("responder_id"),
        seconds_between("filed_on", "response.created_on").alias("wait_seconds"),
    )


def due_date_slippage(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize due date changes per issue: counts, net shift in days and the latest due date."""
    tracker = open_history(spark, source).tracker
    changes = get_raw_changes(
        tracker, matches_property_keys(BUILT_IN_FIELD, [DUE_DATE.source_key])
    )
    parsed_changes = changes.withColumns(
        {name: parse_date(F.col(name)) for name in VALUE_COLUMNS}
    )
    shift_days = F.datediff("value", "old_value")
    return parsed_changes.groupBy("issue_id").agg(
        F.count("*").alias("n_changes"),
        F.count_if(shift_days > 0).alias("n_postponed"),
        F.count_if(shift_days < 0).alias("n_advanced"),
        F.zeroifnull(F.sum(shift_days)).alias("net_days"),
        F.max_by("value", F.struct(*LOG_ORDER)).alias("last_due"),
    )


def custom_field_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest known and latest values of each custom field per issue."""
    tracker = open_history(spark, source).tracker
    fields = tracker.issue_fields.selectExpr(
        "CAST(id AS string) AS prop_key", "id AS field_id", "name AS field_name"
    )
    is_custom = F.col("property") == CUSTOM_FIELD
    changes = skew_join(
        get_raw_changes(tracker, is_custom),
        fields,
        "prop_key",
        "inner",
        spread_by="detail_id",
        keys_like=tracker.details.filter(is_custom),
    )
    sort_key = F.struct(*LOG_ORDER)
    has_old_value = has_text(F.col("old_value"))
    return changes.groupBy("issue_id", "field_id", "field_name").agg(
        F.min_by("old_value", F.when(has_old_value, sort_key)).alias(
            "earliest_old_value"
        ),
        F.max_by(empty_to_null(F.col("value")), sort_key).alias("latest_value"),
        F.max_by("created_on", sort_key).alias("changed_on"),
        F.count("*").alias("n_changes"),
    )


def bulk_edits(spark: SparkSession, source: Source, min_issues: int = 10) -> DataFrame:
    """Find identical field updates by one user on at least `min_issues` issues per clock minute."""
    tracker = open_history(spark, source).tracker
    is_unmasked_built_in = (F.col("property") == BUILT_IN_FIELD) & ~F.col(
        "prop_key"
    ).isin(list(FIELD_MASKS))
    minute = floor_time("created_on", timedelta(minutes=1)).alias("minute_start")
    return (
        get_raw_changes(tracker, is_unmasked_built_in)
        .groupBy("user_id", minute, "prop_key", "value")
        .agg(
            F.count_distinct("issue_id").alias("n_issues"),
            F.min("id").alias("first_journal_id"),
            F.max("id").alias("last_journal_id"),
        )
        .filter(F.col("n_issues") >= min_issues)
    )


def busiest_issues(
    spark: SparkSession, source: Source, per_project: int = 10
) -> DataFrame:
    """Return each project's top issues by journal count, with comment, detail and user counts."""
    tracker = open_history(spark, source).tracker
    activity = (
        tracker.journals.withColumn("is_comment", has_text(F.col("notes")))
        .join(tracker.details.groupBy("id").count(), "id", "left")
        .groupBy(F.col("issue_id").alias("id"))
        .agg(
            F.count("*").alias("n_journals"),
            F.count_if("is_comment").alias("n_comments"),
            F.zeroifnull(F.sum("count")).alias("n_details"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
    # Spark applies the limit in each task before the shuffle, so large projects do not cause skew.
    rank_window = Window.partitionBy("project_id").orderBy(F.desc("n_journals"), "id")
    return (
        activity.join(tracker.issues.select("id", "project_id"), "id")
        .select(
            "project_id",
            F.row_number().over(rank_window).alias("place"),
            *activity.columns
        )
        .filter(F.col("place") <= per_project)
    )
