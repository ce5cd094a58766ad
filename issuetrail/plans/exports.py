"""Transform tracker rows into the warehouse's `issues` and `changes` tables.

Selecting rows and publishing them are separate steps, so that incremental loads, backfills and
streams can each select rows differently and still write identical output.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuetrail.attributes import (
    AUTHOR,
    EXPORTED,
    NAMED,
    Attribute,
    changes_any_attribute,
    get_column_names,
)
from issuetrail.operators.change_log import (
    VALUE_COLUMNS,
    build_change_log,
    nullify_empty_strings,
    build_detail_log,
    get_raw_changes,
    redact_fields,
    redact_notes,
    rename_keys,
)
from issuetrail.operators.differences import split_candidates
from issuetrail.operators.hierarchy import filter_issues_by_scope
from issuetrail.operators.names import (
    get_dimensions,
    get_user_display_names,
    enrich_dimensions,
    get_change_log_dimensions,
    resolve_values,
)
from issuetrail.operators.paging import get_id_range, incremental_filter
from issuetrail.operators.rewind import restore_initial_state
from issuetrail.operators.skew import skew_join, fits_broadcast
from issuetrail.schemas import CHANGES_SCHEMA, ISSUES_SCHEMA, conform_schema
from issuetrail.sources.scratch import materialize
from issuetrail.sources.tracker import Tracker

# Tracker issue columns that are never exported; the matching warehouse columns stay null.
EXCLUDED_COLUMNS = ("subject", "description", "start_date", "estimated_hours")


def export_issues(
    tracker: Tracker, as_of: date, last_id: int = 0, projects: DataFrame | None = None
) -> DataFrame:
    """Return the initial state of issues after `last_id`, in the warehouse schema."""
    issues = get_exportable_issues(tracker, as_of, last_id, projects)
    return conform_schema(publish_issues(tracker, issues), ISSUES_SCHEMA)


def export_changes(tracker: Tracker, as_of: date, last_id: int = 0) -> DataFrame:
    """Return the redacted change log after `last_id` in the warehouse schema, with names resolved."""
    journals = incremental_filter(tracker.journals, last_id, as_of)
    return conform_schema(publish_changes(tracker, journals), CHANGES_SCHEMA)


def get_exportable_issues(
    tracker: Tracker, as_of: date, last_id: int = 0, projects: DataFrame | None = None
) -> DataFrame:
    """Return issues after `last_id` currently in `projects` (default: all existing projects)."""
    in_scope = tracker.table("projects") if projects is None else projects
    return filter_issues_by_scope(
        incremental_filter(tracker.issues, last_id, as_of), in_scope
    )


def publish_issues(
    tracker: Tracker,
    issues: DataFrame,
    attributes: Sequence[Attribute] = EXPORTED,
    keep_nulls: bool = False,
) -> DataFrame:
    """Enrich tracker issues with the initial values of `attributes`, resolving ids to names."""
    initial_state = rewind_issues(
        tracker, issues.drop(*EXCLUDED_COLUMNS), attributes, keep_nulls
    )
    dimensions = get_dimensions(tracker, attributes)
    # A value can be hot at creation and rare today, so detect hot keys on the initial state.
    if not all(map(fits_broadcast, dimensions.values())):
        initial_state = materialize(initial_state)
    enriched = enrich_dimensions(initial_state, dimensions)
    return enriched.withColumn("due_date", F.col("due_date").cast("timestamp_ntz"))


def filter_to_issue_range(tracker: Tracker, first_id: int, last_id: int) -> Tracker:
    """Filter the tracker to an issue id range and the journal id range that covers its edits."""
    filtered = tracker.with_issues(first_id, last_id)
    return filtered.with_log(*get_id_range(filtered.journals))


def filter_to_journals(tracker: Tracker, ids: DataFrame) -> Tracker:
    """Filter the tracker's log to the materialized journal `ids`, plus a few false positives."""
    return tracker.with_log_filter(lambda df: split_candidates(df, ids)[0])


def filter_to_issue_logs(tracker: Tracker, issue_ids: DataFrame) -> Tracker:
    """Filter the log to all entries of the materialized `issue_ids`, plus a few false positives."""
    journals, _ = split_candidates(tracker.journals, issue_ids, "issue_id")
    return filter_to_journals(tracker, materialize(journals.select("id")))


def rewind_issues(
    tracker: Tracker,
    issues: DataFrame,
    attributes: Sequence[Attribute] = EXPORTED,
    keep_nulls: bool = False,
) -> DataFrame:
    """Restore `attributes` of tracker issues to their initial values; see `restore_initial_state`.

    Reads the full log, including today's entries, because the current state reflects them too.
    """
    log_keys = _get_log_keys(tracker, [attr for attr in attributes if attr != AUTHOR])
    log = get_raw_changes(
        tracker, F.col("prop_key").isin(list(filter(None, log_keys.values())))
    )
    return restore_initial_state(issues, log, log_keys, keep_nulls)


def publish_changes(tracker: Tracker, journals: DataFrame) -> DataFrame:
    """Build the change log for `journals`, resolving ids to names.

    Both sides are redacted before the join, so free text is never shuffled.
    """
    users = get_user_display_names(tracker.table("users")).toDF("user_id", "user")
    headers = skew_join(redact_notes(journals), users, "user_id")
    details = _publish_details(tracker, tracker.details, NAMED, VALUE_COLUMNS)
    return build_change_log(headers, details, keys_like=tracker.details)


def publish_attribute_changes(
    tracker: Tracker,
    journals: DataFrame,
    attributes: Sequence[Attribute],
    columns: Sequence[str] = ("value",),
) -> DataFrame:
    """Return the `publish_changes` rows that change `attributes`, with only these value `columns`.

    Other details are filtered out in the scan, and notes and users are not read at all.
    """
    keys = {
        *_get_log_keys(tracker, attributes).values(),
        *get_column_names(attributes),
    } - {None}
    unused = [column for column in VALUE_COLUMNS if column not in columns]
    raw = tracker.details.filter(F.col("prop_key").isin(sorted(keys))).drop(*unused)
    details = _publish_details(tracker, raw, attributes, columns).filter(
        changes_any_attribute(attributes)
    )
    return build_detail_log(
        journals.drop("notes", "user_id"), details, keys_like=tracker.details
    )


def _publish_details(
    tracker: Tracker,
    details: DataFrame,
    attributes: Sequence[Attribute],
    columns: Sequence[str],
) -> DataFrame:
    dimensions = get_change_log_dimensions(tracker, attributes)
    normalized = nullify_empty_strings(details, ["property", "prop_key", *columns])
    resolved = resolve_values(redact_fields(normalized, columns), dimensions, columns)
    return rename_keys(resolved, tracker.resolution_key)


def _get_log_keys(
    tracker: Tracker, attributes: Sequence[Attribute]
) -> dict[Attribute, str | None]:
    return {attr: attr.source_key or tracker.resolution_key for attr in attributes}
