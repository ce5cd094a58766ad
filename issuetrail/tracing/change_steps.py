"""Trace the steps that transform tracker journals into the published change log.

Each step runs on the raw rows in isolation, so most of these results are not redacted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.attributes import NAMED
from issuetrail.operators.change_log import (
    LOG_ORDER,
    VALUE_COLUMNS,
    build_change_log,
    nullify_empty_strings,
    redact_fields,
    redact_notes,
    rename_keys,
)
from issuetrail.operators.names import (
    get_user_display_names,
    get_change_log_dimensions,
    resolve_values,
)
from issuetrail.operators.paging import incremental_filter, get_page
from issuetrail.plans.history import Source, open_history
from issuetrail.plans.options import SMALL_RUN_LIMITS


def pending_journals(
    spark: SparkSession, source: Source, last_id: int = 0
) -> DataFrame:
    """Return journals after the `last_id` cursor that were created before the run date."""
    history = open_history(spark, source)
    pending = incremental_filter(history.tracker.journals, last_id, history.as_of)
    return pending.select("id", "issue_id", "created_on")


def next_change_page(
    spark: SparkSession,
    source: Source,
    last_id: int = 0,
    limit: int = SMALL_RUN_LIMITS["chunk_size"],
) -> DataFrame:
    """Return the next change log page: `limit` rows, plus the remainder of the last journal."""
    history = open_history(spark, source)
    journals = get_page(pending_journals(spark, history, last_id), limit)
    change_log = build_change_log(journals, history.tracker.details)
    return get_page(change_log, limit).select(*LOG_ORDER, "issue_id", "created_on")


def user_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the published display name of each user."""
    return get_user_display_names(open_history(spark, source).tracker.table("users"))


def resolution_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return details whose `prop_key` is the resolution field's id, regardless of `property`."""
    tracker = open_history(spark, source).tracker
    return tracker.details.filter(F.col("prop_key") == F.lit(tracker.resolution_key))


def masked_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each journal's notes after redaction."""
    return redact_notes(open_history(spark, source).tracker.journals).select(
        "id", "notes"
    )


def cleared_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return details with empty strings converted to null."""
    details = open_history(spark, source).tracker.details
    return nullify_empty_strings(details, ["property", "prop_key", *VALUE_COLUMNS])


def masked_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return details with subjects and descriptions redacted."""
    return redact_fields(open_history(spark, source).tracker.details)


def named_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return details with dimension ids resolved to names."""
    tracker = open_history(spark, source).tracker
    resolved = resolve_values(
        tracker.details, get_change_log_dimensions(tracker, NAMED), VALUE_COLUMNS
    )
    return resolved.select(*tracker.details.columns)


def rekeyed_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return details with property keys mapped to their published names."""
    tracker = open_history(spark, source).tracker
    return rename_keys(tracker.details, tracker.resolution_key)
