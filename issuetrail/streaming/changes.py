"""Streaming ingestion of change logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail import defaults
from issuetrail.exchange.inbound import received_changes
from issuetrail.operators.change_log import redact_fields
from issuetrail.operators.paging import incremental_filter
from issuetrail.plans.exports import publish_changes
from issuetrail.schemas import CHANGES_SCHEMA
from issuetrail.sources.dumps import POSITION_COLUMNS, read_dump
from issuetrail.sources.tables import LoadedTable
from issuetrail.sources.tracker import Tracker, filter_issue_journals, key_by_journal
from issuetrail.streaming.live_table import (
    Feed,
    LiveTable,
    build_journal_feed,
    replay_into,
)

MATCHED_DETAILS_SCHEMA = """
    detail_id bigint, id bigint, issue_id bigint, user_id bigint, property string, prop_key string,
    value string, old_value string, created_on timestamp_ntz"""


class LiveChanges(LiveTable):
    """The published change log, built from a `journals` stream.

    Progress is tracked by the stream's checkpoint, so unlike a cursor-based load this also picks
    up late-arriving rows with lower ids.
    """

    def __init__(self, tracker: Tracker, folder: str | None, as_of: date = date.max):
        super().__init__(tracker.spark, folder)
        self._tracker = tracker
        self._as_of = as_of
        self._changes = LoadedTable(
            self.spark, f"{self.folder}/changes", CHANGES_SCHEMA
        )

    def prepare(self, journals: DataFrame) -> DataFrame:
        eligible_journals = incremental_filter(
            filter_issue_journals(journals), 0, self._as_of
        )
        # Redaction only checks whether notes are empty, so their text can be dropped early.
        return eligible_journals.withColumn("notes", F.when(F.col("notes") == "", ""))

    def apply(self, batch: DataFrame, tag: str) -> None:
        tracker = self._tracker.reopened().with_details_of(batch)
        self._changes.append(publish_changes(tracker, batch), tag)

    def read(self) -> DataFrame:
        return self._changes.read()


class LiveDetailMatches(LiveTable):
    """A stream-stream join of `journal_details` to their `journals`.

    Either side can arrive arbitrarily late, so the join has no watermark. Notes are dropped and
    details redacted before the join to keep free text out of the state store.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        self._matches = LoadedTable(
            spark, f"{self.folder}/matches", MATCHED_DETAILS_SCHEMA
        )

    def prepare(self, journals: DataFrame, details: DataFrame) -> DataFrame:
        headers = filter_issue_journals(journals).select(
            "id", "issue_id", "user_id", "created_on"
        )
        return redact_fields(key_by_journal(details)).join(headers, "id")

    def apply(self, batch: DataFrame, tag: str) -> None:
        # Evaluate even an already written batch: the join commits state only as its output is read.
        batch.count()
        self._matches.append(batch, tag)

    def read(self) -> DataFrame:
        return self._matches.read()


class LiveChangeDump(LiveTable):
    """Another tracker's changes, built from a stream of its dump lines; see `received_changes`."""

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        self.dump = received_changes(spark, self.folder)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines.drop("written_on")

    def apply(self, batch: DataFrame, tag: str) -> None:
        self.dump.merge(batch, tag)

    def read(self) -> DataFrame:
        return self.dump.rows.read()


def stream_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Stream an extract's journals into `LiveChanges` and return the stored change log."""
    tracker = Tracker(spark, source)
    live_table = LiveChanges(tracker, target, defaults.run_day(as_of))
    return replay_into(live_table, build_journal_feed(tracker))


def stream_change_log_join(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream an extract's journals and details into `LiveDetailMatches` and return the matches."""
    tracker = Tracker(spark, source)
    details_feed = Feed(redact_fields(tracker.table("journal_details")), "id")
    return replay_into(
        LiveDetailMatches(spark, target), build_journal_feed(tracker), details_feed
    )


def stream_change_dump(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream a change dump into `LiveChangeDump` and return the merged records."""
    lines = read_dump(spark, source, "change_dump")
    return replay_into(
        LiveChangeDump(spark, target), Feed(lines, "written_on", POSITION_COLUMNS)
    )
