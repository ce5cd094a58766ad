"""Streaming aggregations of edit activity from journals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuetrail.functions.dates import floor_time
from issuetrail.functions.text import has_text
from issuetrail.operators.skew import skew_join
from issuetrail.sources.tables import UpsertTable
from issuetrail.sources.tracker import Tracker, filter_issue_journals
from issuetrail.streaming.live_table import LiveTable, build_journal_feed, replay_into

ACTIVITY_WINDOWS_SCHEMA = """
    window_start timestamp_ntz, project_id bigint, n_journals bigint, n_comments bigint"""
SESSIONS_SCHEMA = """
    user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_journals bigint,
    n_comments bigint"""


class LiveActivityWindows(LiveTable):
    """Edit and comment counts per project over sliding windows, from a `journals` stream.

    Activity is attributed to the issue's current project, or to null if the issue was deleted.
    """

    def __init__(
        self,
        tracker: Tracker,
        folder: str | None,
        length: str = "1 hour",
        slide: str = "30 minutes",
    ):
        super().__init__(tracker.spark, folder)
        self._tracker = tracker
        self._window = F.window("created_on", length, slide)
        self._counts = UpsertTable(
            self.spark,
            f"{self.folder}/windows",
            ACTIVITY_WINDOWS_SCHEMA,
            _sum_window_counts,
            key="window_start",
        )

    def prepare(self, journals: DataFrame) -> DataFrame:
        return _to_activity_events(journals, "issue_id")

    def apply(self, batch: DataFrame, tag: str) -> None:
        projects = self._tracker.reopened().issues.selectExpr(
            "id AS issue_id", "project_id"
        )
        edits = skew_join(batch, projects, "issue_id")
        windowed = edits.withColumn("window_start", self._window["start"])
        self._counts.merge(_sum_window_counts(windowed), tag)

    def read(self) -> DataFrame:
        return self._counts.read()


class LiveSessions(LiveTable):
    """Per-user sessionization of a `journals` stream.

    A session continues while consecutive journals are at most `gap` apart. Journals are first
    pre-aggregated into time buckets of that length, which cannot span two sessions, so even a bot
    adds only a few rows per day. Buckets are then merged into the stored sessions; late data can
    extend a session or merge two.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, folder)
        self._gap = gap
        self._sessions = UpsertTable(
            spark,
            f"{self.folder}/sessions",
            SESSIONS_SCHEMA,
            self._join_close,
            key="user_id",
        )

    def prepare(self, journals: DataFrame) -> DataFrame:
        return _to_activity_events(journals, "user_id")

    def apply(self, batch: DataFrame, tag: str) -> None:
        bucketed_events = batch.withColumns(
            {
                "session_start": F.col("created_on"),
                "session_end": F.col("created_on"),
                "slot": floor_time("created_on", self._gap),
            }
        )
        self._sessions.merge(_aggregate_sessions(bucketed_events, "slot"), tag)

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _join_close(self, partial_sessions: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("session_start")
        prev_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized = partial_sessions.withColumn(
            "after_pause", F.col("session_start") > prev_end + F.lit(self._gap)
        ).withColumn("session_no", F.count_if("after_pause").over(user_window))
        return _aggregate_sessions(sessionized, "session_no")


def stream_activity_windows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream an extract's journals into `LiveActivityWindows` and return the counts."""
    tracker = Tracker(spark, source)
    live_table = LiveActivityWindows(tracker, target)
    return replay_into(live_table, build_journal_feed(tracker))


def stream_user_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream an extract's journals into `LiveSessions` and return the sessions."""
    return replay_into(
        LiveSessions(spark, target), build_journal_feed(Tracker(spark, source))
    )


def _to_activity_events(journals: DataFrame, key: str) -> DataFrame:
    return filter_issue_journals(journals).select(
        "id",
        key,
        "created_on",
        F.lit(1).alias("n_journals"),
        has_text(F.col("notes")).cast("int").alias("n_comments"),
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_journals", "n_comments")]


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "project_id").agg(*_count_aggregates())


def _aggregate_sessions(partial_sessions: DataFrame, key: str) -> DataFrame:
    return partial_sessions.groupBy("user_id", key).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *_count_aggregates(),
    )
