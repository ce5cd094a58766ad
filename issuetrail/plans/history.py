"""Read access to a tracker's published history, for reports and models."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail import defaults
from issuetrail.attributes import (
    STATUS,
    Attribute,
    changes_any_attribute,
    get_column_names,
)
from issuetrail.functions.dates import ONE_DAY
from issuetrail.operators.change_log import LOG_ORDER
from issuetrail.operators.paging import incremental_filter
from issuetrail.operators.replay import (
    resolve_asof_state,
    get_state_as_of,
    replay_timeline,
)
from issuetrail.plans.exports import (
    export_changes,
    get_exportable_issues,
    publish_attribute_changes,
    publish_issues,
)
from issuetrail.sources.tracker import Tracker
from issuetrail.sources.warehouse import Warehouse


@dataclass(frozen=True)
class History:
    """Published issues and changes up to the start of the day `as_of`.

    With a `warehouse` they are read from its tables. Without one they are derived from the
    tracker on the fly, and only for the requested attributes.
    """

    tracker: Tracker
    as_of: date = field(default_factory=defaults.run_day)
    warehouse: Warehouse | None = None

    @property
    def last_day(self) -> date:
        """The last day of the snapshot."""
        return self.as_of - ONE_DAY

    @property
    def last_month(self) -> date:
        """The first day of the month in which the snapshot ends."""
        return self.last_day.replace(day=1)

    def issues(self, attributes: Sequence[Attribute]) -> DataFrame:
        """Return each issue's `id`, `created_on` and initial attribute values."""
        if self.warehouse:
            issues = self._in_time(self.warehouse.issues.read())
        else:
            exportable = get_exportable_issues(self.tracker, self.as_of)
            issues = publish_issues(self.tracker, exportable, attributes)
        return issues.select("id", "created_on", *get_column_names(attributes))

    def log(self) -> DataFrame:
        """Return the full published change log."""
        if self.warehouse:
            return self._in_time(self.warehouse.changes.read())
        return export_changes(self.tracker, self.as_of)

    def changes(
        self, attributes: Sequence[Attribute], columns: Sequence[str] = ("value",)
    ) -> DataFrame:
        """Return the rows of `log` that change `attributes`, without user and notes."""
        if self.warehouse:
            changes = self.log().filter(changes_any_attribute(attributes))
        else:
            journals = self._in_time(self.tracker.journals)
            changes = publish_attribute_changes(
                self.tracker, journals, attributes, columns
            )
        header_columns = (*LOG_ORDER, "issue_id", "created_on")
        return changes.select(*header_columns, "property", "prop_key", *columns)

    def activity(self) -> DataFrame:
        """Return `issue_id` and `created_on` for every edit and comment; may contain duplicates."""
        events = self.log() if self.warehouse else self._in_time(self.tracker.journals)
        return events.select("issue_id", "created_on")

    def timeline(
        self, attributes: Sequence[Attribute], start: date | None = None
    ) -> DataFrame:
        """Return the replayed events for `attributes`; see `operators.replay`."""
        issues = self.issues(attributes)
        changes = self.changes(attributes)
        return replay_timeline(issues, changes, start, self.last_day, attributes)

    def spans(
        self, attributes: Sequence[Attribute], start: date | None = None
    ) -> DataFrame:
        """Return the daily snapshot of `attributes` as date spans; see `operators.spans`."""
        return resolve_asof_state(self.timeline(attributes, start), attributes)

    def last_state(self, attributes: Sequence[Attribute]) -> DataFrame:
        """Return the snapshot of `attributes` as of `last_day`."""
        issues = self.issues(attributes)
        changes = self.changes(attributes)
        return get_state_as_of(issues, changes, self.last_day, attributes)

    def is_closed(self, column: str = "status") -> Column:
        """Return whether `column` holds a closed status. Null and unknown names count as open."""
        closed_statuses = list(self.tracker.closed_statuses.values())
        return F.col(column).isNotNull() & F.col(column).isin(closed_statuses)

    def outcomes(self, attributes: Sequence[Attribute]) -> DataFrame:
        """Return `issues` with `closed_on`, the time of the first change to a closed status, if any."""
        close_events = self.changes([STATUS]).filter(self.is_closed("value"))
        by_issue = close_events.groupBy(F.col("issue_id").alias("id"))
        close_times = by_issue.agg(F.min("created_on").alias("closed_on"))
        return self.issues(attributes).join(close_times, "id", "left")

    def _in_time(self, df: DataFrame) -> DataFrame:
        return incremental_filter(df, 0, self.as_of)


# Report input: the path of an extract, or a `History` for a different date or a warehouse.
Source = str | History


def open_history(spark: SparkSession, source: Source) -> History:
    """Resolve a report's `source` argument to a `History`."""
    return (
        source if isinstance(source, History) else History(Tracker(spark, str(source)))
    )
