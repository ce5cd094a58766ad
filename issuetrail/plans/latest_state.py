"""Maintain the latest state of each issue by upserting batches of issues and changes."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from issuetrail import defaults
from issuetrail.attributes import TRACKED, get_column_names
from issuetrail.operators.paging import arrived_between, incremental_filter
from issuetrail.operators.replay import (
    EVENTS_SCHEMA,
    resolve_asof_state,
    build_creation_events,
    fold_events,
    get_latest_changes,
)
from issuetrail.plans.exports import (
    get_exportable_issues,
    publish_attribute_changes,
    publish_issues,
)
from issuetrail.sources.scratch import materialize, scratch_path
from issuetrail.sources.tables import UpsertTable
from issuetrail.sources.tracker import Tracker


class LatestState:
    """The `latest_state` table in a folder, with one row per issue.

    Each row stores the latest change to each attribute with its log position. Merges are therefore
    idempotent and order-independent, and a change may arrive before its issue.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(
            spark, f"{folder}/latest_state", EVENTS_SCHEMA, fold_events
        )

    def merge(self, issues: DataFrame, changes: DataFrame) -> None:
        """Upsert a batch of published issues and changes without replaying earlier batches."""
        creation_events = build_creation_events(issues)
        latest_changes = get_latest_changes(changes)
        self._table.merge(
            creation_events.unionByName(latest_changes, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        """Return each issue's tracked attributes, `created_on` and `updated_on`."""
        return resolve_asof_state(self._table.read())


def upsert_latest_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    earlier_runs: Sequence[date] | None = None,
) -> DataFrame:
    """Upsert an extract into a `LatestState`, one batch per arrival window between runs."""
    tracker = Tracker(spark, source)
    as_of = defaults.run_day(as_of)
    published = publish_issues(tracker, get_exportable_issues(tracker, as_of), TRACKED)
    issues = materialize(
        published.select("id", "created_on", "arrived_on", *get_column_names(TRACKED))
    )
    journals = incremental_filter(tracker.journals, 0, as_of)
    changes = materialize(publish_attribute_changes(tracker, journals, TRACKED))

    state = LatestState(spark, target or scratch_path(spark, "latest-state"))
    for window_start, window_end in pairwise(
        [None, *defaults.resolve_setting("earlier_runs", earlier_runs), None]
    ):
        in_batch = arrived_between(window_start, window_end)
        state.merge(issues.filter(in_batch), changes.filter(in_batch))
    return state.read()
