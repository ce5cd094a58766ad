"""Incrementally maintain issue state from a stream of journals."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail import defaults
from issuetrail.attributes import BUILT_IN_FIELD, STATUS, TRACKED, matches_property_keys
from issuetrail.functions.dates import ONE_DAY
from issuetrail.operators.change_log import LOG_ORDER, build_detail_log
from issuetrail.operators.names import get_dimensions, enrich_dimensions, resolve_values
from issuetrail.operators.paging import get_id_range
from issuetrail.operators.replay import (
    EVENTS_SCHEMA,
    resolve_asof_state,
    build_change_events,
    build_creation_events,
    timeline,
)
from issuetrail.operators.spans import truncate_spans_before
from issuetrail.plans.exports import (
    get_exportable_issues,
    filter_to_issue_range,
    publish_attribute_changes,
    publish_issues,
)
from issuetrail.plans.snapshot import explode_snapshot_spans
from issuetrail.sources.scratch import cached
from issuetrail.sources.tables import UpsertTable, Table
from issuetrail.sources.tracker import Tracker, filter_issue_journals
from issuetrail.streaming.live_table import LiveTable, build_journal_feed, replay_into

STATUS_BOARD_SCHEMA = "status string, n_issues bigint, n_changed bigint"
_LATEST_STATUS_SCHEMA = (
    "id bigint, latest struct<id: bigint, detail_id: bigint, status: string>"
)
_TIMELINE_SCHEMA = f"{EVENTS_SCHEMA}, valid_from date, valid_to date"


class LiveSnapshot(LiveTable):
    """The daily snapshot for dates before `as_of`, built from a `journals` stream.

    Consecutive days on which an issue is unchanged are stored as one validity span. A journal that
    arrives months late then updates only a few spans, whereas a date-partitioned table would be
    rewritten from that date onward. The last span is open-ended, so advancing `as_of` adds later
    days without a write.
    """

    def __init__(self, tracker: Tracker, folder: str | None, as_of: date):
        super().__init__(tracker.spark, folder)
        self._tracker = tracker
        self._as_of = as_of
        merge_fn = partial(timeline, end=date.max - ONE_DAY)
        self._spans = UpsertTable(
            self.spark, f"{self.folder}/snapshot", _TIMELINE_SCHEMA, merge_fn
        )

    def load_static_rows(self) -> None:
        known_ids = self._spans.read().filter(F.col("created").isNotNull()).select("id")
        new_issues = get_exportable_issues(self._tracker, self._as_of).join(
            known_ids, "id", "left_anti"
        )
        first_id, last_id = get_id_range(new_issues)
        if first_id <= last_id:
            issues = publish_issues(
                filter_to_issue_range(self._tracker, first_id, last_id),
                new_issues,
                TRACKED,
            )
            self._spans.merge(build_creation_events(issues))

    def prepare(self, journals: DataFrame) -> DataFrame:
        return (
            filter_issue_journals(journals)
            .filter("id > 0")
            .select("id", "issue_id", "created_on")
        )

    def apply(self, batch: DataFrame, tag: str) -> None:
        tracker = self._tracker.reopened().with_details_of(batch)
        changes = publish_attribute_changes(tracker, batch, TRACKED)
        self._spans.merge(build_change_events(changes), tag)

    def read(self) -> DataFrame:
        return explode_snapshot_spans(
            resolve_asof_state(truncate_spans_before(self._spans.read(), self._as_of))
        )


class LiveStatusBoard(LiveTable):
    """Issue counts per status, built from a `journals` stream.

    An issue is counted under its tracker status until a status change arrives, and then under its
    latest status in log order. Each batch applies deltas only for the issues it changes.
    """

    def __init__(self, tracker: Tracker, folder: str | None):
        super().__init__(tracker.spark, folder)
        self._tracker = tracker
        self._issues = UpsertTable(
            self.spark,
            f"{self.folder}/issues",
            _LATEST_STATUS_SCHEMA,
            _get_latest_status,
        )
        self._arrivals = Table(
            self.spark, f"{self.folder}/arrivals", _LATEST_STATUS_SCHEMA
        )
        self._board = Table(self.spark, f"{self.folder}/board", STATUS_BOARD_SCHEMA)

    def load_static_rows(self) -> None:
        known_ids = self._issues.read().select("id")
        new_issues = self._tracker.issues.join(known_ids, "id", "left_anti")
        if new_issues.isEmpty():
            return
        enriched = enrich_dimensions(
            new_issues, get_dimensions(self._tracker, [STATUS])
        )
        initial_status_expr = "struct(NULL AS id, NULL AS detail_id, status) AS latest"
        # Stage the new issues first so that a retry writes the same set to both tables.
        tag = f"after-{known_ids.count()}-issues"
        self._arrivals.replace(enriched.selectExpr("id", initial_status_expr), tag)
        self._publish(self._arrivals.read().withColumn("sign", F.lit(1)), tag)
        self._issues.merge(self._arrivals.read(), tag)

    def prepare(self, journals: DataFrame) -> DataFrame:
        return filter_issue_journals(journals).select("id", "issue_id")

    def apply(self, batch: DataFrame, tag: str) -> None:
        tracker = self._tracker.reopened().with_details_of(batch)
        details = tracker.details.filter(
            matches_property_keys(BUILT_IN_FIELD, [STATUS.source_key])
        )
        resolved = resolve_values(details, get_dimensions(tracker, [STATUS]), ["value"])
        changes = build_detail_log(batch, resolved, keys_like=details).select(
            F.col("issue_id").alias("id"),
            F.struct(*LOG_ORDER, F.col("value").alias("status")).alias("latest"),
        )
        with cached(_get_latest_status(changes)) as incoming:
            existing = self._issues.read().toDF("id", "former")
            updates = incoming.join(existing, "id").filter(
                F.col("latest") > F.col("former")
            )
            deltas = updates.selectExpr(
                "stack(2, former, -1, latest, 1) AS (latest, sign)"
            )
            # Update the counts first: a retry needs the previous statuses to recompute the deltas.
            self._publish(deltas, tag)
            self._issues.merge(updates, tag)

    def read(self) -> DataFrame:
        return self._board.read()

    def _publish(self, deltas: DataFrame, tag: str = "") -> None:
        count_deltas = deltas.selectExpr(
            "latest.status", "sign", "IF(latest.id IS NULL, 0, sign)"
        )
        totals = [F.sum(name).alias(name) for name in ("n_issues", "n_changed")]
        status_counts = (
            self._board.read().union(count_deltas).groupBy("status").agg(*totals)
        )
        self._board.replace(status_counts.filter(F.col("n_issues") > 0), tag)


def stream_issues_by_day(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Stream an extract's journals into a `LiveSnapshot` and return the daily snapshot."""
    tracker = Tracker(spark, source)
    live_table = LiveSnapshot(tracker, target, defaults.run_day(as_of))
    return replay_into(live_table, build_journal_feed(tracker))


def stream_status_board(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream an extract's journals into a `LiveStatusBoard` and return the final counts."""
    tracker = Tracker(spark, source)
    return replay_into(LiveStatusBoard(tracker, target), build_journal_feed(tracker))


def _get_latest_status(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.max("latest").alias("latest"))
