"""Flatten journals and their details into a change log, and redact it for publishing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetrail.attributes import BUILT_IN_FIELD, NAMED, RESOLUTION
from issuetrail.functions.text import empty_to_null, map_with_dict
from issuetrail.operators.skew import skew_join
from issuetrail.sources.tracker import Tracker

# Placeholders that replace free text in the warehouse.
NOTES_MASK = "**Text not imported**"
FIELD_MASKS = {
    "subject": "*Subject not imported*",
    "description": "*Description not imported*",
}

VALUE_COLUMNS = ("value", "old_value")
# Changes are ordered by these ids rather than by timestamps, which can be backdated.
LOG_ORDER = ("id", "detail_id")


def build_change_log(
    journals: DataFrame, details: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Return one row per journal detail, plus one row for each journal without details."""
    return skew_join(
        details, journals, "id", "right", spread_by="detail_id", keys_like=keys_like
    )


def build_detail_log(
    journals: DataFrame, details: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Return the rows of `build_change_log`, excluding journals without details."""
    return skew_join(
        details, journals, "id", "inner", spread_by="detail_id", keys_like=keys_like
    )


def get_raw_changes(tracker: Tracker, wanted: Column) -> DataFrame:
    """Return the raw issue journal details matching `wanted`, with issue, user and timestamp."""
    journals = tracker.journals.select("id", "issue_id", "user_id", "created_on")
    return build_detail_log(
        journals, tracker.details.filter(wanted), keys_like=tracker.details
    )


def redact_notes(journals: DataFrame) -> DataFrame:
    """Mask journal notes, including null ones. Empty strings become null."""
    return journals.withColumn(
        "notes", F.when(~F.col("notes").eqNullSafe(""), NOTES_MASK)
    )


def redact_fields(
    details: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Mask subjects and descriptions, including missing ones, to hide whether they were set."""
    mask = F.when(
        F.col("property") == BUILT_IN_FIELD, map_with_dict("prop_key", FIELD_MASKS)
    )
    return details.withColumns({column: F.coalesce(mask, column) for column in columns})


def rename_keys(details: DataFrame, resolution_key: str | None) -> DataFrame:
    """Map the keys of tracked attributes to their warehouse names, regardless of `property`."""
    key_map = {attribute.source_key: attribute.name for attribute in NAMED}
    if resolution_key is not None:
        key_map[resolution_key] = RESOLUTION.name
    return details.withColumn(
        "prop_key", F.coalesce(map_with_dict("prop_key", key_map), "prop_key")
    )


def nullify_empty_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert empty strings to nulls, since the tracker uses both for missing values."""
    return df.withColumns({column: empty_to_null(F.col(column)) for column in columns})
