"""Incremental refresh: load new issues, then new changes, then extend the daily snapshot.

Each stage resumes from the current warehouse state and commits atomically, so a run can be
interrupted at any point and safely restarted.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property
from math import ceil
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.functions.dates import ONE_DAY, effective_day
from issuetrail.operators.change_log import build_change_log
from issuetrail.operators.hierarchy import resolve_project_scope
from issuetrail.operators.paging import (
    IdRankIndex,
    arrived_between,
    get_id_range,
    incremental_filter,
    get_page,
    get_page_end_id,
    iter_page_limits,
)
from issuetrail.plans.exports import (
    get_exportable_issues,
    filter_to_issue_range,
    publish_changes,
    publish_issues,
)
from issuetrail.plans.landing import land_pending
from issuetrail.plans.options import SyncOptions, is_disabled
from issuetrail.plans.snapshot import build_incremental_spans, write_snapshot
from issuetrail.schemas import conform_schema
from issuetrail.sources.database import Database
from issuetrail.sources.scratch import materialize
from issuetrail.sources.tracker import Tracker
from issuetrail.sources.warehouse import (
    Warehouse,
    create_tables,
    high_water_mark,
    get_warehouse,
)

logger = logging.getLogger(__name__)


class StageResult(NamedTuple):
    """A stage's starting cursor and the last id or date of each committed write."""

    name: str
    started_at: int | date | None
    written_through: list[int] | list[date]


@dataclass(frozen=True)
class Refresh:
    """A warehouse refresh whose stages can be run together or individually.

    If `tracker` is a partial extract, `first_incomplete_day` is the first day with missing data.
    """

    tracker: Tracker
    warehouse: Warehouse
    options: SyncOptions
    first_incomplete_day: date | None = None

    def with_options(self, **overrides: Any) -> Self:
        """Return a copy of this refresh with the given options overridden."""
        return replace(self, options=replace(self.options, **overrides))

    def run(self) -> list[StageResult]:
        """Run all enabled stages in order. An error in any stage aborts the run."""
        stages = [
            (self.load_issues, self.options.max_issues),
            (self.load_changes, self.options.max_changes),
            (self.extend_snapshot, self.options.max_days),
        ]
        return [stage() for stage, limit in stages if not is_disabled(limit)]

    def load_issues(self) -> StageResult:
        """Append the next page of issues, by id, above the high-water mark."""
        cursor = high_water_mark(self.warehouse.issues)
        logger.info("loading issues after id %d", cursor)
        issues = get_page(self.pending_issues(cursor), self.options.max_issues)
        first_id, last_id = get_id_range(issues)
        if first_id > last_id:
            return StageResult("issues", cursor, [])
        tracker = filter_to_issue_range(self.tracker, first_id, last_id)
        published = publish_issues(tracker, issues, keep_nulls=self.options.keep_nulls)
        self.warehouse.issues.append(published)
        return StageResult("issues", cursor, [last_id])

    def load_changes(self, n_chunks: int | None = None) -> StageResult:
        """Append journals above the high-water mark in id-ordered chunks of complete journals.

        If `n_chunks` is set, chunks are sized so that the backlog fits in at most that many.
        """
        cursor = high_water_mark(self.warehouse.changes)
        logger.info("loading changes after id %d", cursor)
        # Each journal produces at least one row, so the row limit also bounds the journals to scan.
        end_id = get_page_end_id(
            self.pending_journals(cursor), self.options.max_changes
        )
        if end_id is None:
            return StageResult("changes", cursor, [])
        tracker = self.tracker.with_log(cursor + 1, end_id)
        bounded = replace(self, tracker=tracker)
        if self.options.max_changes or self.options.chunk_size or n_chunks:
            return StageResult(
                "changes", cursor, list(bounded._append_chunks(cursor, n_chunks))
            )
        self.warehouse.changes.append(
            publish_changes(tracker, bounded.pending_journals(cursor))
        )
        return StageResult("changes", cursor, [end_id])

    def extend_snapshot(self) -> StageResult:
        """Append the next days of the snapshot, replayed from the stored issues and changes."""
        start = self.warehouse.resume_date()
        logger.info("extending the snapshot from %s", start)
        if start is None or (end := min(self._snapshot_bounds(start))) < start:
            return StageResult("issuesbyday", start, [])
        spans = build_incremental_spans(
            self.warehouse, start, end, self.options.keep_nulls
        )
        write_snapshot(spans, self.warehouse.snapshot)
        return StageResult("issuesbyday", start, [end])

    def pending_issues(self, last_id: int) -> DataFrame:
        """Return the source issues in scope for this refresh with ids above `last_id`."""
        issues = get_exportable_issues(
            self.tracker, self.options.as_of, last_id, self._projects
        )
        return issues.filter(arrived_between(None, self.options.arrived_before))

    def pending_journals(self, last_id: int) -> DataFrame:
        """Return the source journals in scope for this refresh with ids above `last_id`."""
        journals = incremental_filter(
            self.tracker.journals, last_id, self.options.as_of
        )
        return journals.filter(arrived_between(None, self.options.arrived_before))

    def change_ids(self, journals: DataFrame) -> DataFrame:
        """Return the `id` of every change row that the given journals would produce."""
        details = self.tracker.details.select("id", "detail_id")
        return build_change_log(journals.select("id"), details).select("id")

    @cached_property
    def _projects(self) -> DataFrame:
        return resolve_project_scope(self.tracker.table("projects"), self.options.scope)

    def _append_chunks(self, cursor: int, n_chunks: int | None) -> Iterator[int]:
        """Commit chunks sequentially, yielding the stored high-water mark after each.

        The source is read, joined and enriched with names once, then staged without free text.
        Staged files are sorted, so each chunk scans only its id range regardless of source layout.
        """
        table = self.warehouse.changes
        published = publish_changes(self.tracker, self.pending_journals(cursor))
        staged = materialize(
            conform_schema(published, table.schema).sortWithinPartitions("id")
        )
        ranks = IdRankIndex.of(staged)
        chunk_size = self.options.chunk_size
        if n_chunks:
            chunk_size = max(chunk_size or 1, ceil(ranks.n_rows / n_chunks))
        for last_id in ranks.page_ends(
            iter_page_limits(self.options.max_changes, chunk_size, ranks.n_rows)
        ):
            table.append(staged.filter(F.col("id").between(cursor + 1, last_id)))
            cursor = high_water_mark(table)
            logger.info("committed changes through id %d", cursor)
            yield cursor

    def _snapshot_bounds(self, start: date) -> Iterator[date]:
        yield self.options.as_of - ONE_DAY
        if self.options.max_days is not None:
            yield start + timedelta(
                days=min(self.options.max_days, (date.max - start).days)
            )
        # Snapshot days are immutable, so stop before the first day affected by an unloaded row.
        if self.first_incomplete_day:
            yield self.first_incomplete_day - ONE_DAY
        for limit, table, get_pending in (
            (self.options.max_issues, self.warehouse.issues, self.pending_issues),
            (self.options.max_changes, self.warehouse.changes, self.pending_journals),
        ):
            if limit is not None:
                unloaded = get_pending(high_water_mark(table))
                if first_affected := unloaded.agg(
                    F.min(effective_day("created_on"))
                ).first()[0]:
                    yield first_affected - ONE_DAY


def sync(
    spark: SparkSession,
    source: str | Database,
    target: str,
    options: SyncOptions | None = None,
) -> list[StageResult]:
    """Refresh the warehouse in the `target` directory from an extract directory or a database."""
    return open_refresh(spark, source, target, options or SyncOptions()).run()


def open_refresh(
    spark: SparkSession, source: str | Database, target: str, options: SyncOptions
) -> Refresh:
    """Build a `Refresh`, validating the source before creating any missing warehouse tables.

    For a database source, the rows required by `options` are first landed in scratch storage.
    """
    if not source or not target:
        raise ValueError("a refresh needs both a source and a target")
    if isinstance(source, Database):
        tracker, first_incomplete_day = land_pending(
            spark, source, get_warehouse(spark, target).cursors(), options
        )
        return Refresh(
            tracker, create_tables(spark, target), options, first_incomplete_day
        )
    tracker = Tracker(spark, source)
    tracker.require_tables()
    return Refresh(tracker, create_tables(spark, target), options)
