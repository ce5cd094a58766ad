"""Replay published changes on top of each issue's initial state.

Both inputs are first converted to *events*: rows of `id`, `valid_from` (the date the event takes
effect), `created` (a struct of initial values) and, per attribute, a struct holding a change and
its position in the log. The maximum struct is the latest change, so merging events with `max` is
commutative, associative and idempotent.

Changes are aggregated per issue and day before the single window operation, which therefore sees
at most one row per day even for the most active issue. Validity intervals are expanded into daily
rows only after the last shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuetrail.attributes import (
    TRACKED,
    Attribute,
    changes_any_attribute,
    get_column_names,
)
from issuetrail.functions.dates import ONE_DAY, effective_day, midnight
from issuetrail.operators.change_log import LOG_ORDER

_CHANGE_TYPE = (
    "struct<id: bigint, detail_id: bigint, value: string, created_on: timestamp_ntz>"
)
_CREATION_FIELDS = ", ".join(f"{name}: string" for name in get_column_names(TRACKED))

# Event schema for all tracked attributes, excluding `valid_from`.
EVENTS_SCHEMA = ", ".join(
    [
        "id bigint",
        f"created struct<created_on: timestamp_ntz, {_CREATION_FIELDS}>",
        *(f"{name} {_CHANGE_TYPE}" for name in get_column_names(TRACKED)),
    ]
)


def build_creation_events(
    issues: DataFrame,
    attributes: Sequence[Attribute] = TRACKED,
    start: date | None = None,
) -> DataFrame:
    """Build one event per published issue, clamping earlier dates to `start`."""
    initial_state = F.struct("created_on", *get_column_names(attributes))
    return issues.select(
        "id", _valid_from_column(start), initial_state.alias("created")
    )


def build_change_events(
    changes: DataFrame,
    attributes: Sequence[Attribute] = TRACKED,
    start: date | None = None,
) -> DataFrame:
    """Build one event per issue and day with published changes, clamping dates to `start`."""
    return get_latest_changes(changes, attributes, _valid_from_column(start))


def get_latest_changes(
    changes: DataFrame, attributes: Sequence[Attribute] = TRACKED, *per: Column
) -> DataFrame:
    """Return the latest change to each attribute, grouped by issue and any extra keys in `per`."""
    by_issue = changes.filter(changes_any_attribute(attributes)).groupBy(
        F.col("issue_id").alias("id"), *per
    )
    return by_issue.agg(*map(winning_change, attributes))


def winning_change(attribute: Attribute) -> Column:
    """Return an aggregate selecting the last published change to `attribute` in log order."""
    change = F.struct(*LOG_ORDER, "value", "created_on")
    return F.max(F.when(attribute.is_changed(), change)).alias(attribute.name)


def fold_events(events: DataFrame, *per: str) -> DataFrame:
    """Merge events across dates into one row per issue and any extra keys in `per`."""
    return events.groupBy("id", *per).agg(
        *[F.max(name).alias(name) for name in _get_payload_columns(events)]
    )


def timeline(events: DataFrame, end: date) -> DataFrame:
    """Accumulate events through `end` into validity intervals [`valid_from`, `valid_to`).

    Each interval holds the cumulative state, so a timeline is itself a set of events and can be
    accumulated again with later ones. Before an issue's creation, `created` is null.
    """
    issue_window = Window.partitionBy("id").orderBy("valid_from")
    cumulative_window = issue_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    columns = {
        name: F.max(name).over(cumulative_window)
        for name in _get_payload_columns(events)
    }
    columns["valid_to"] = F.coalesce(
        F.lead("valid_from").over(issue_window), F.lit(end + ONE_DAY)
    )
    intervals = events.filter(F.col("valid_from") <= end).withColumns(columns)
    return intervals.filter(F.col("valid_from") < F.col("valid_to"))


def replay_timeline(
    issues: DataFrame,
    changes: DataFrame,
    start: date | None,
    end: date,
    attributes: Sequence[Attribute] = TRACKED,
) -> DataFrame:
    """Build the timeline of published issues from `start` (or creation, if None) through `end`."""
    within_cutoff = F.col("created_on") <= midnight(end)
    creation_events = build_creation_events(
        issues.filter(within_cutoff), attributes, start
    )
    change_events = build_change_events(
        changes.filter(within_cutoff), attributes, start
    )
    return timeline(
        creation_events.unionByName(change_events, allowMissingColumns=True), end
    )


def resolve_asof_state(
    events: DataFrame,
    attributes: Sequence[Attribute] = TRACKED,
    keep_nulls: bool = False,
) -> DataFrame:
    """Resolve accumulated events to attribute values, `created_on` and `updated_on`.

    Rows without a creation event are dropped.
    """
    columns = {
        attribute.name: effective_value(attribute, keep_nulls)
        for attribute in attributes
    }
    columns["created_on"] = F.col("created.created_on")
    columns["updated_on"] = last_updated(attributes)
    return (
        events.filter(F.col("created").isNotNull()).withColumns(columns).drop("created")
    )


def get_state_as_of(
    issues: DataFrame,
    changes: DataFrame,
    as_of: date,
    attributes: Sequence[Attribute] = TRACKED,
) -> DataFrame:
    """Return each issue's state at the start of `as_of`, using one aggregation and no window."""
    within_cutoff = F.col("created_on") <= midnight(as_of)
    creation_events = build_creation_events(
        issues.filter(within_cutoff), attributes
    ).drop("valid_from")
    latest_changes = get_latest_changes(changes.filter(within_cutoff), attributes)
    return resolve_asof_state(
        creation_events.join(latest_changes, "id", "left"), attributes
    )


def effective_value(attribute: Attribute, keep_nulls: bool = False) -> Column:
    """Return the value of the latest change, falling back to the initial value.

    A change to null, such as unassigning, also falls back unless `keep_nulls` is set.
    """
    change = F.col(attribute.name)
    initial_value = F.col(f"created.{attribute.name}")
    if keep_nulls:
        return F.when(change.isNull(), initial_value).otherwise(change["value"])
    return F.coalesce(change["value"], initial_value)


def last_updated(attributes: Sequence[Attribute]) -> Column:
    """Return the maximum timestamp across the creation event and each attribute's latest change."""
    return F.greatest(
        "created.created_on", *[f"{attr.name}.created_on" for attr in attributes]
    )


def _valid_from_column(start: date | None) -> Column:
    day = effective_day("created_on")
    return (day if start is None else F.greatest(day, F.lit(start))).alias("valid_from")


def _get_payload_columns(events: DataFrame) -> list[str]:
    return [
        name for name in events.columns if name not in ("id", "valid_from", "valid_to")
    ]
