"""Entry points for running a refresh, each returning the stored data or a report on it.

All take an extract folder and an optional warehouse folder. Without the latter they perform a dry
run against a scratch warehouse that lasts until the application exits.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail import defaults
from issuetrail.functions.arrays import array_literal, count_boundaries_at_or_below
from issuetrail.functions.dates import day_of
from issuetrail.functions.text import total_text_bytes
from issuetrail.operators.counts import daily_id_counts, read_by_id
from issuetrail.plans.options import SMALL_RUN_LIMITS, SyncOptions
from issuetrail.plans.sync import Refresh, open_refresh
from issuetrail.sources.database import Database
from issuetrail.sources.scratch import scratch_path


def prepare_refresh(
    spark: SparkSession,
    source: str | Database,
    target: str | None,
    as_of: date | None,
    **options: Any,
) -> Refresh:
    """Create a refresh with the given `SyncOptions` for `target` (None: a scratch warehouse)."""
    folder = scratch_path(spark, "warehouse") if target is None else target
    return open_refresh(
        spark, source, folder, SyncOptions(defaults.run_day(as_of), **options)
    )


def run_schedule(refresh: Refresh, earlier_runs: Sequence[date] | None = None) -> None:
    """Refresh for each earlier run date and then `as_of`, using the rows that had arrived by each."""
    for day in (
        *defaults.resolve_setting("earlier_runs", earlier_runs),
        refresh.options.as_of,
    ):
        refresh.with_options(as_of=day, arrived_before=day).run()


def load_issues(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load new issues as of their creation, resolving ids to names; return the stored table."""
    refresh = prepare_refresh(spark, source, target, as_of)
    refresh.load_issues()
    return refresh.warehouse.issues.read()


def load_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Load new change log rows, with names resolved and text redacted; return the stored table."""
    refresh = prepare_refresh(spark, source, target, as_of)
    refresh.load_changes()
    return refresh.warehouse.changes.read()


def full_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    **options: Any,
) -> DataFrame:
    """Refresh all three tables in one run and return a daily summary of their contents."""
    refresh = prepare_refresh(spark, source, target, as_of, **options)
    refresh.run()
    return warehouse_summary(refresh.warehouse.read())


def refresh_and_report(
    spark: SparkSession,
    source: str | Database,
    target: str | None = None,
    as_of: date | None = None,
    **options: Any,
) -> DataFrame:
    """Refresh from a database or an extract; report the appended rows per table and day."""
    refresh = prepare_refresh(spark, source, target, as_of, **options)
    warehouse = refresh.warehouse
    (last_issue_id, last_change_id), existing_days = (
        warehouse.cursors(),
        warehouse.snapshot.days(),
    )
    refresh.run()
    appended = {
        "issues": warehouse.issues.read().filter(F.col("id") > last_issue_id),
        "changes": warehouse.changes.read().filter(F.col("id") > last_change_id),
        "issuesbyday": warehouse.snapshot.read(
            set(warehouse.snapshot.days()).difference(existing_days)
        ),
    }
    reports = [
        df.groupBy(F.lit(name).alias("table_name"), _row_day(df).alias("row_day")).agg(
            F.count("*").alias("n_rows"),
            F.max("id").alias("max_id"),
            total_text_bytes(df),
        )
        for name, df in appended.items()
    ]
    return reduce(DataFrame.union, reports)


def scoped_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    include: str | None = None,
    exclude: str | None = None,
) -> DataFrame:
    """Refresh the included project subtrees minus the excluded ones; return the stored issues."""
    refresh = prepare_refresh(spark, source, target, as_of).with_options(
        include_projects=defaults.resolve_setting("included_projects", include),
        exclude_projects=defaults.resolve_setting("excluded_projects", exclude),
    )
    refresh.run()
    return refresh.warehouse.issues.read()


def successive_refreshes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    earlier_runs: Sequence[date] | None = None,
) -> DataFrame:
    """Refresh for each run date, using the rows that had arrived by then; return the snapshot.

    This reproduces the result of running on that schedule: rows that arrive below a cursor are
    never loaded, and late-arriving rows affect only the days written after they arrive.
    """
    refresh = prepare_refresh(spark, source, target, as_of)
    run_schedule(refresh, earlier_runs)
    return refresh.warehouse.snapshot.read()


def capped_refreshes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    n_runs: int = 3,
) -> DataFrame:
    """Catch up in runs capped by `SMALL_RUN_LIMITS`; report each table's progress after each run."""
    refresh = prepare_refresh(spark, source, target, as_of, **SMALL_RUN_LIMITS)
    reports = []
    for run_no in range(1, n_runs + 1):
        refresh.run()
        totals = table_totals(refresh.warehouse.read())
        reports.append(totals.select(F.lit(run_no).alias("run_no"), "*"))
    return reduce(DataFrame.union, reports)


def backfill_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    n_chunks: int = 5,
) -> DataFrame:
    """Load all pending changes in about `n_chunks` separate commits; report on each chunk.

    Committed chunks survive a failure, and the next run processes only the remaining rows.
    """
    refresh = prepare_refresh(spark, source, target, as_of)
    table = refresh.warehouse.changes
    stage_result = refresh.with_options(
        chunk_size=SMALL_RUN_LIMITS["chunk_size"]
    ).load_changes(n_chunks)

    cursors = [stage_result.started_at, *stage_result.written_through]
    chunk_no = count_boundaries_at_or_below(cursors, F.col("id") - 1)
    loaded = (
        table.read()
        .filter(F.col("id") > stage_result.started_at)
        .withColumn("chunk_no", chunk_no)
    )
    return loaded.groupBy("chunk_no").agg(
        F.element_at(array_literal(cursors), F.col("chunk_no")).alias("after_id"),
        F.max("id").alias("last_id"),
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_journals"),
    )


def catch_up_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    days_behind: int = 16,
    n_runs: int = 3,
) -> DataFrame:
    """Bulk-load the snapshot except its last `days_behind` days, then catch up in bounded runs.

    Returns the rows that the bounded runs appended, with the `run_no` that wrote each.
    """
    refresh = prepare_refresh(spark, source, target, as_of)
    refresh.load_issues()
    refresh.load_changes()
    refresh.with_options(
        as_of=refresh.options.as_of - timedelta(days_behind)
    ).extend_snapshot()

    bounded_refresh = refresh.with_options(max_days=SMALL_RUN_LIMITS["max_days"])
    table, appended = refresh.warehouse.snapshot, []
    for run_no in range(1, n_runs + 1):
        existing_days = set(table.days())
        bounded_refresh.extend_snapshot()
        new_days = set(table.days()) - existing_days
        appended.append(table.read(new_days).withColumn("run_no", F.lit(run_no)))
    return reduce(DataFrame.union, appended)


def trace_cursors(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Run `build_cursor_report` before, during and after an initial refresh on `run_day`."""
    refresh = prepare_refresh(spark, source, target, as_of)
    run_day = defaults.resolve_previous_run(run_day, refresh.options.as_of)
    first_run = refresh.with_options(as_of=run_day, arrived_before=run_day)

    def build_phase_report(phase: str) -> DataFrame:
        return build_cursor_report(refresh).select(F.lit(phase).alias("phase"), "*")

    initial_report = build_phase_report("empty")
    first_run.load_issues()
    first_run.load_changes()
    loaded_report = build_phase_report("loaded")
    first_run.extend_snapshot()
    return initial_report.union(loaded_report).union(build_phase_report("snapshotted"))


def build_cursor_report(refresh: Refresh) -> DataFrame:
    """Return one row with a refresh's cursors, next snapshot day and pending row counts."""
    last_issue_id, last_change_id = refresh.warehouse.cursors()
    changes = refresh.change_ids(refresh.pending_journals(last_change_id))
    return refresh.pending_issues(last_issue_id).agg(
        F.lit(last_issue_id).cast("bigint").alias("last_issue_id"),
        F.lit(last_change_id).cast("bigint").alias("last_change_id"),
        F.lit(refresh.warehouse.resume_date()).cast("date").alias("next_day"),
        F.count("*").alias("pending_issues"),
        changes.agg(F.count("*")).scalar().alias("pending_changes"),
    )


def warehouse_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct id count and max id per table and snapshot or creation day."""
    summaries = [
        daily_id_counts(_cluster_by_id(df), _row_day(df))
        .withColumnRenamed("date", "row_day")
        .select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, summaries)


def table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, max id and last day per table, even if empty."""
    totals = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.coalesce(F.max("id"), F.lit(0)).alias("max_id"),
            F.max(_row_day(df)).alias("last_day"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, totals)


def compute_content_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct id count, max id and text bytes per table, even if empty."""
    totals = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            _cluster_by_id(df).agg(F.count_distinct("id")).scalar().alias("n_ids"),
            F.zeroifnull(F.max("id")).alias("max_id"),
            total_text_bytes(df),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, totals)


def _cluster_by_id(df: DataFrame) -> DataFrame:
    return read_by_id(df) if "date" in df.columns else df


def _row_day(df: DataFrame) -> Column:
    return F.col("date") if "date" in df.columns else day_of("created_on")
