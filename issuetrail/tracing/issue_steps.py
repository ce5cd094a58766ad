"""Trace the steps from tracker issues to the daily snapshot, without writing to a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail import defaults
from issuetrail.attributes import AUTHOR, NAMED, TRACKED, get_column_names
from issuetrail.operators.change_log import get_raw_changes
from issuetrail.operators.hierarchy import (
    Scope,
    matches_project_identifiers,
    resolve_project_scope,
)
from issuetrail.operators.names import get_dimensions, enrich_dimensions
from issuetrail.operators.paging import get_page
from issuetrail.operators.replay import build_creation_events
from issuetrail.operators.rewind import first_nonempty_old_value, first_old_value
from issuetrail.operators.spans import explode_spans_to_days
from issuetrail.plans.exports import get_exportable_issues, rewind_issues
from issuetrail.plans.history import Source, open_history
from issuetrail.plans.options import SMALL_RUN_LIMITS
from issuetrail.plans.snapshot import issues_by_day


def listed_projects(
    spark: SparkSession, source: Source, identifiers: str | None = None
) -> DataFrame:
    """Return projects matching comma-separated identifiers, without expanding their subtrees."""
    projects = open_history(spark, source).tracker.table("projects")
    scope = Scope(defaults.resolve_setting("included_projects", identifiers))
    return projects.filter(matches_project_identifiers(scope.identifiers()))


def issues_in_scope(
    spark: SparkSession,
    source: Source,
    include: str | None = None,
    exclude: str | None = None,
) -> DataFrame:
    """Return the issues a refresh would load for these project lists, with their current project."""
    history = open_history(spark, source)
    include = defaults.resolve_setting("included_projects", include)
    exclude = defaults.resolve_setting("excluded_projects", exclude)
    projects = resolve_project_scope(
        history.tracker.table("projects"), Scope(include, exclude)
    )
    issues = get_exportable_issues(history.tracker, history.as_of, projects=projects)
    return issues.select("id", "project_id", "created_on")


def next_issue_page(
    spark: SparkSession,
    source: Source,
    last_id: int = 0,
    limit: int = SMALL_RUN_LIMITS["max_issues"],
) -> DataFrame:
    """Return the next page of issues that a refresh capped at `limit` would load."""
    history = open_history(spark, source)
    pending = get_exportable_issues(history.tracker, history.as_of, last_id)
    return get_page(pending, limit).select("id", "project_id", "created_on")


def earliest_old_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and first non-empty old value per issue and property key.

    These values are used to reconstruct each issue's initial state.
    """
    match_all = F.lit(True)
    changes = get_raw_changes(open_history(spark, source).tracker, match_all)
    return changes.groupBy("issue_id", "prop_key").agg(
        first_old_value(match_all)["old_value"].alias("first_old_value"),
        first_nonempty_old_value(match_all)["old_value"].alias(
            "first_nonempty_old_value"
        ),
    )


def rewound_issues(spark: SparkSession, source: Source) -> DataFrame:
    """Return each issue's state at creation, before dimension ids are resolved to names."""
    tracker = open_history(spark, source).tracker
    id_columns = [attribute.source_key for attribute in (*NAMED, AUTHOR)]
    initial_state = rewind_issues(tracker, tracker.issues)
    return initial_state.select(
        "id", *id_columns, "due_date", "resolution", "created_on"
    )


def named_issues(spark: SparkSession, source: Source) -> DataFrame:
    """Return each issue's current state, with dimension ids resolved to names."""
    tracker = open_history(spark, source).tracker
    attributes = (*NAMED, AUTHOR)
    enriched = enrich_dimensions(tracker.issues, get_dimensions(tracker, attributes))
    return enriched.select("id", *get_column_names(attributes))


def snapshot_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the (`id`, `date`) keys expected in a complete snapshot."""
    history = open_history(spark, source)
    spans = build_creation_events(history.issues([]), []).withColumn(
        "valid_to", F.lit(history.as_of)
    )
    return explode_spans_to_days(spans).select("id", "date")


def replayed_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute the snapshot with a full replay, for comparison with the stored snapshot."""
    history = open_history(spark, source)
    return issues_by_day(
        history.issues(TRACKED), history.changes(TRACKED), None, history.last_day
    )


def last_day_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last day of the snapshot without computing earlier days."""
    state = open_history(spark, source).last_state(TRACKED)
    return state.select("id", *get_column_names(TRACKED), "created_on", "updated_on")
