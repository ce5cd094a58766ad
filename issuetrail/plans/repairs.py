"""Repair the gaps, stale snapshot days, orphans and duplicates left by incremental loads.

Each repair is idempotent and rewrites only the affected data.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail import defaults
from issuetrail.functions.dates import ONE_DAY
from issuetrail.operators.change_log import LOG_ORDER
from issuetrail.operators.counts import daily_id_counts, read_by_id
from issuetrail.operators.differences import find_differing_ids, filter_by_ids
from issuetrail.operators.sizing import (
    materialize_and_size,
    estimate_row_bytes,
    estimate_task_count,
)
from issuetrail.operators.skew import skew_join, fits_broadcast
from issuetrail.plans.exports import (
    filter_to_issue_logs,
    filter_to_journals,
    publish_changes,
    publish_issues,
)
from issuetrail.plans.loads import prepare_refresh
from issuetrail.plans.snapshot import (
    collect_dates,
    rewrite_issues,
    explode_snapshot_spans,
    build_snapshot_spans,
)
from issuetrail.plans.sync import Refresh
from issuetrail.schemas import CHANGES_SCHEMA, ISSUES_SCHEMA, conform_schema
from issuetrail.sources.scratch import cached, materialize
from issuetrail.sources.tables import DailyTable, Table
from issuetrail.sources.warehouse import Warehouse, high_water_mark


def widen_scope(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    narrow: str | None = None,
    wide: str | None = None,
) -> DataFrame:
    """Load the issues in the `narrow` project list, then backfill those added by `wide`.

    Returns the added issues; `below_cursor` flags those that an incremental load would miss.
    """
    narrow = defaults.resolve_setting("pilot_projects", narrow)
    wide = defaults.resolve_setting("included_projects", wide)
    refresh = prepare_refresh(spark, source, target, as_of, include_projects=narrow)
    refresh.load_issues()
    cursor = high_water_mark(refresh.warehouse.issues)
    added_issues = backfill_issues(refresh.with_options(include_projects=wide))
    return added_issues.withColumn("below_cursor", F.col("id") < cursor)


def backfill_issues(refresh: Refresh) -> DataFrame:
    """Insert and return the missing in-scope issues, including those below the cursor.

    They are also added to the existing snapshot days.
    """
    warehouse = refresh.warehouse
    missing_issues = _find_missing_issues(refresh)
    if last_day := warehouse.last_snapshot_day():
        _revise_for_late_rows(
            refresh, missing_issues, warehouse.changes.read().limit(0), last_day
        )
    _append_if_not_empty(warehouse.issues, missing_issues)
    return missing_issues


def revise_late_days(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Refresh as of `run_day`, then correct the snapshot for rows that have arrived since.

    Returns the revised snapshot rows, with `revision` set to 'inserted' or 'updated'.
    """
    refresh = prepare_refresh(spark, source, target, as_of)
    run_day = defaults.resolve_previous_run(run_day, refresh.options.as_of)
    refresh.with_options(as_of=run_day, arrived_before=run_day).run()
    return absorb_late_rows(refresh, through=run_day - ONE_DAY)


def absorb_late_rows(refresh: Refresh, through: date | None = None) -> DataFrame:
    """Load all rows missing from the warehouse, revise the snapshot, and return the revised rows.

    Revises the stored days or, if there are none, the days up to `through`. The snapshot is written
    first: if the job is interrupted, the rows still count as missing and the next run loads them.
    """
    warehouse = refresh.warehouse
    through = (
        warehouse.last_snapshot_day() or through or refresh.options.as_of - ONE_DAY
    )
    late_issues = _find_missing_issues(refresh)
    late_changes = _find_missing_changes(refresh)
    revisions = _revise_for_late_rows(refresh, late_issues, late_changes, through)
    _append_if_not_empty(warehouse.issues, late_issues)
    _append_if_not_empty(warehouse.changes, late_changes)
    return revisions


def revise_snapshot(
    table: DailyTable, spans: DataFrame, candidate_ids: DataFrame
) -> DataFrame:
    """Rewrite the issues in `candidate_ids` from `spans`, on days where any of their rows differ.

    Returns the revised rows, with `revision` set to 'inserted', 'updated' or 'removed'.
    """
    n_days = F.datediff("valid_to", "valid_from")
    candidate_spans, expected_bytes = materialize_and_size(
        filter_by_ids(spans, candidate_ids), copies=n_days
    )
    candidate_rows, stored_bytes = materialize_and_size(
        filter_by_ids(table.read(), candidate_ids)
    )
    n_tasks = estimate_task_count(table.spark, expected_bytes + stored_bytes)
    expected = explode_snapshot_spans(candidate_spans).repartition(
        n_tasks, "id", "date"
    )
    row_struct = F.struct(*expected.columns)
    stored = candidate_rows.select("id", "date", row_struct.alias("stored"))
    joined = expected.join(
        stored.repartition(n_tasks, "id", "date"), ["id", "date"], "full"
    )
    revision = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("created_on").isNull(), "removed")
        .otherwise("updated")
    )
    differs = ~row_struct.eqNullSafe(F.col("stored"))
    revisions = materialize(
        joined.filter(differs).select(*expected.columns, revision.alias("revision"))
    )
    if days := collect_dates(revisions):
        overlaps = (F.col("valid_to") > days[0]) & (F.col("valid_from") <= days[-1])
        rewrite_issues(candidate_spans.filter(overlaps), table, days, candidate_ids)
    return revisions


def load_without_orphans(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load issues and changes, purge orphaned changes, and report them per issue with a `reason`.

    The reason is 'not_exported' if the tracker still has the issue, and 'deleted' if not.
    """
    refresh = prepare_refresh(spark, source, target, as_of)
    refresh.load_issues()
    refresh.load_changes()
    source_issues = refresh.tracker.issues.selectExpr(
        "id AS issue_id", "'not_exported' AS reason"
    )
    purged = purge_orphans(refresh.warehouse)
    return purged.join(source_issues, "issue_id", "left").fillna({"reason": "deleted"})


def purge_orphans(warehouse: Warehouse) -> DataFrame:
    """Delete stored changes with no matching stored issue; return their counts per issue.

    Run this once issues are caught up, because changes to issues not yet loaded are deleted too.
    Only files containing orphans are rewritten, and the cursor is unchanged.
    """
    changes = warehouse.changes.read()
    counts_by_issue = changes.groupBy("issue_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_journals"),
        F.max("id").alias("last_id"),
    )
    stored_issues = warehouse.issues.read().select(F.col("id").alias("issue_id"))
    orphan_counts = materialize(
        counts_by_issue.join(stored_issues, "issue_id", "left_anti")
    )
    orphan_ids = orphan_counts.select("issue_id")
    if files := warehouse.changes.files_with(orphan_ids):
        affected_rows = warehouse.changes.read_parts(files)
        retained_rows = skew_join(
            affected_rows, orphan_ids, "issue_id", "left_anti", spread_by=LOG_ORDER
        )
        warehouse.changes.rewrite(files, retained_rows)
    return orphan_counts


def deduplicate_snapshot(table: DailyTable) -> DataFrame:
    """Remove exact duplicate snapshot rows, and report each day's row count before and after.

    Only ids are scanned to find days with duplicate issues. Full rows are compared on those days
    alone, and a day is rewritten only if its row count drops.
    """
    counts = daily_id_counts(table.read(), F.col("date"))
    counts_before = materialize(counts.withColumnRenamed("n_rows", "rows_before"))
    candidate_rows = table.read(
        collect_dates(counts_before.filter(F.col("n_ids") < F.col("rows_before")))
    )
    n_tasks = estimate_task_count(
        table.spark,
        candidate_rows.agg(F.sum(estimate_row_bytes(candidate_rows))).first()[0] or 0,
    )
    # Duplicates share a range partition, so one shuffle both deduplicates and orders the files.
    sort_keys = ("date", F.desc("id"))
    with cached(
        candidate_rows.repartitionByRange(n_tasks, *sort_keys).distinct()
    ) as distinct_rows:
        rows_after = F.coalesce("count", "rows_before")
        report = materialize(
            counts_before.join(
                distinct_rows.groupBy("date").count(), "date", "left"
            ).select(
                "date",
                "rows_before",
                rows_after.alias("rows_after"),
                (rows_after < F.col("rows_before")).alias("rewritten"),
            )
        )
        if days := collect_dates(report.filter("rewritten")):
            repaired = distinct_rows.filter(F.col("date").isin(days))
            table.replace_days(repaired.sortWithinPartitions(*sort_keys))
    return report


def _revise_for_late_rows(
    refresh: Refresh, late_issues: DataFrame, late_changes: DataFrame, through: date
) -> DataFrame:
    """Reconcile the snapshot up to `through` with the stored rows and those about to be appended.

    Stored rows can be late too, if a back-dated one was loaded after its days were written.
    """
    warehouse = refresh.warehouse
    issues = warehouse.issues.read().unionByName(late_issues)
    changes = warehouse.changes.read().unionByName(late_changes)
    spans = materialize(
        build_snapshot_spans(issues, changes, None, through, refresh.options.keep_nulls)
    )
    candidate_ids = find_differing_ids(
        read_by_id(warehouse.snapshot.read()), explode_snapshot_spans(spans)
    )
    return revise_snapshot(warehouse.snapshot, spans, candidate_ids)


def _find_missing_issues(refresh: Refresh) -> DataFrame:
    pending = refresh.pending_issues(0)
    missing_ids = _find_missing_ids(pending, refresh.warehouse.issues)
    tracker = filter_to_issue_logs(refresh.tracker, missing_ids)
    missing_issues = filter_by_ids(pending, missing_ids)
    published = publish_issues(
        tracker, missing_issues, keep_nulls=refresh.options.keep_nulls
    )
    return materialize(conform_schema(published, ISSUES_SCHEMA))


def _find_missing_changes(refresh: Refresh) -> DataFrame:
    missing_ids = _find_missing_ids(
        refresh.pending_journals(0), refresh.warehouse.changes
    )
    filtered_refresh = replace(
        refresh, tracker=filter_to_journals(refresh.tracker, missing_ids)
    )
    # Materialize first, or Spark would join the ids before masking the notes and shuffle their text.
    candidates = materialize(
        publish_changes(filtered_refresh.tracker, filtered_refresh.pending_journals(0))
    )
    return materialize(
        conform_schema(filter_by_ids(candidates, missing_ids), CHANGES_SCHEMA)
    )


def _find_missing_ids(pending: DataFrame, table: Table) -> DataFrame:
    stored_ids = table.read().select("id")
    if not fits_broadcast(stored_ids):
        stored_ids = stored_ids.distinct()
    return materialize(pending.select("id").join(stored_ids, "id", "left_anti"))


def _append_if_not_empty(table: Table, df: DataFrame) -> None:
    if not df.isEmpty():
        table.append(df)
