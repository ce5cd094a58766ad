"""Load, repair and analyse the history of an issue tracker."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from issuetrail.models import assignment, closing, forecasts, patterns
from issuetrail.networks import links, projects
from issuetrail.plans import repairs
from issuetrail.plans.catalog import copy_to_catalog, register_tables
from issuetrail.plans.compaction import compact_warehouse
from issuetrail.plans.corrections import correct_stored_rows
from issuetrail.plans.history import History
from issuetrail.plans.loads import build_cursor_report
from issuetrail.plans.options import SyncOptions
from issuetrail.plans.sync import Refresh, open_refresh, sync
from issuetrail.quality import loads as load_checks
from issuetrail.quality import source as source_checks
from issuetrail.reports import activity, backlog, estimates, flow
from issuetrail.schemas import TRACKER_SCHEMAS
from issuetrail.session import build_session
from issuetrail.sources.database import Database, summarize_extract, extract_tables
from issuetrail.sources.tracker import Tracker
from issuetrail.sources.warehouse import open_warehouse, get_warehouse
from issuetrail.streaming.activity import LiveActivityWindows, LiveSessions
from issuetrail.streaming.changes import LiveChanges
from issuetrail.streaming.live_table import LiveTable, read_inbox
from issuetrail.streaming.state import LiveSnapshot, LiveStatusBoard

REPORTS = {
    report.__name__: report
    for report in (
        backlog.daily_status_counts,
        backlog.project_backlog_flow,
        backlog.assignee_daily_workload,
        backlog.backlog_aging,
        backlog.stale_issues,
        backlog.overdue_by_day,
        backlog.snapshot_diff,
        backlog.resolution_subtotals,
        flow.weekly_throughput,
        flow.time_in_status,
        flow.attribute_transitions,
        flow.lead_time_percentiles,
        flow.closure_survival,
        flow.reopen_rates,
        flow.workflow_variants,
        flow.priority_escalations,
        activity.issue_change_log,
        activity.state_at_journal,
        activity.first_response_time,
        activity.due_date_slippage,
        activity.custom_field_values,
        activity.bulk_edits,
        activity.busiest_issues,
        estimates.approx_active_users,
        estimates.approx_rolling_activity,
        estimates.approx_status_duration_quantiles,
        estimates.approx_heavy_hitters,
        source_checks.source_integrity_report,
        source_checks.log_chain_breaks,
        source_checks.replay_reconciliation,
        source_checks.double_submitted_journals,
        load_checks.journals_missed_by_cursor,
        load_checks.redaction_coverage,
        projects.project_ancestors,
        projects.project_paths,
        projects.subtree_backlog,
        links.linked_issue_groups,
        links.blocker_distance,
        links.handoff_rank,
        closing.predict_timely_close,
        closing.predict_lead_time,
        assignment.recommend_assignees,
        forecasts.forecast_arrivals,
        forecasts.forecast_backlog_clearance,
        patterns.cluster_projects,
        patterns.unusual_editing,
    )
}

REPAIRS: dict[str, Callable[[Refresh], DataFrame]] = {
    "late-rows": repairs.absorb_late_rows,
    "stale-rows": lambda refresh: correct_stored_rows(refresh)["issuesbyday"],
    "small-files": lambda refresh: compact_warehouse(refresh.warehouse),
    "orphans": lambda refresh: repairs.purge_orphans(refresh.warehouse),
    "repeated-rows": lambda refresh: repairs.deduplicate_snapshot(
        refresh.warehouse.snapshot
    ),
}

LIVE_TABLES: dict[str, Callable[[History, str], LiveTable]] = {
    "changes": lambda history, folder: LiveChanges(history.tracker, folder),
    "snapshot": lambda history, folder: LiveSnapshot(
        history.tracker, folder, history.as_of
    ),
    "status-board": lambda history, folder: LiveStatusBoard(history.tracker, folder),
    "activity": lambda history, folder: LiveActivityWindows(history.tracker, folder),
    "sessions": lambda history, folder: LiveSessions(history.tracker.spark, folder),
}

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid arguments are rejected before Spark starts."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("issuetrail").setLevel(logging.INFO)
    arguments.run(SparkSession.getActiveSession() or build_session(), arguments)


def _extract(spark: SparkSession, arguments: Namespace) -> None:
    summarize_extract(
        extract_tables(spark, _build_database(arguments), arguments.target)
    ).show()


def _sync(spark: SparkSession, arguments: Namespace) -> None:
    source = (
        _build_database(arguments)
        if arguments.source.startswith("jdbc:")
        else arguments.source
    )
    for stage in sync(spark, source, arguments.target, _build_sync_options(arguments)):
        progress = (
            f"wrote through {stage.written_through[-1]}"
            if stage.written_through
            else "no work"
        )
        print(f"{stage.name}: started at {stage.started_at}, {progress}")


def _status(spark: SparkSession, arguments: Namespace) -> None:
    warehouse = get_warehouse(spark, arguments.target)
    refresh = Refresh(
        Tracker(spark, arguments.source), warehouse, _build_sync_options(arguments)
    )
    build_cursor_report(refresh).show()
    if arguments.drift:
        load_checks.detect_warehouse_drift(refresh).groupBy(
            "table_name", "problem"
        ).count().show()
    for table in warehouse.tables().values():
        for folder in table.unused_folders():
            print(f"unused: {folder}")


def _repair(spark: SparkSession, arguments: Namespace) -> None:
    refresh = open_refresh(
        spark, arguments.source, arguments.target, _build_sync_options(arguments)
    )
    REPAIRS[arguments.name](refresh).show(MAX_DISPLAY_ROWS)


def _publish(spark: SparkSession, arguments: Namespace) -> None:
    warehouse = open_warehouse(spark, arguments.target)
    if arguments.copy_as is None:
        register_tables(warehouse, arguments.namespace)
    else:
        copy_to_catalog(warehouse, arguments.namespace, arguments.copy_as)


def _report(spark: SparkSession, arguments: Namespace) -> None:
    warehouse = (
        open_warehouse(spark, arguments.warehouse) if arguments.warehouse else None
    )
    history = History(Tracker(spark, arguments.source), arguments.as_of, warehouse)
    report_df = REPORTS[arguments.name](spark, history)
    if arguments.output:
        report_df.write.save(arguments.output, arguments.format, header=True)
    else:
        report_df.show(MAX_DISPLAY_ROWS)


def _follow(spark: SparkSession, arguments: Namespace) -> None:
    history = History(Tracker(spark, arguments.source), arguments.as_of)
    journals_df = read_inbox(spark, arguments.inbox, TRACKER_SCHEMAS["journals"])
    LIVE_TABLES[arguments.name](history, arguments.target).follow(
        journals_df
    ).awaitTermination()


def _build_database(arguments: Namespace) -> Database:
    options = (
        json.loads(arguments.jdbc_options.read_text()) if arguments.jdbc_options else {}
    )
    return Database(arguments.source, options, arguments.max_connections)


def _build_sync_options(arguments: Namespace) -> SyncOptions:
    return SyncOptions(
        **{field.name: getattr(arguments, field.name) for field in fields(SyncOptions)}
    )


def _build_parser() -> ArgumentParser:
    source_parser = ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--source",
        required=True,
        help="an extract's folder; extract and sync take a JDBC URL",
    )
    source_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=SyncOptions().as_of,
        help="day of the run; default: today in UTC",
    )
    target_parser = ArgumentParser(add_help=False)
    target_parser.add_argument(
        "--target", required=True, help="folder to keep the tables in"
    )
    jdbc_parser = ArgumentParser(add_help=False)
    jdbc_parser.add_argument(
        "--jdbc-options", type=Path, help="JSON file, e.g. with user and password"
    )
    jdbc_parser.add_argument(
        "--max-connections", type=int, default=Database.max_connections
    )
    options_parser = ArgumentParser(
        add_help=False, parents=[source_parser, target_parser]
    )
    options_parser.add_argument(
        "--include-projects", default="", help="comma-separated identifiers"
    )
    options_parser.add_argument(
        "--exclude-projects", default="", help="comma-separated identifiers"
    )
    options_parser.add_argument(
        "--max-issues", type=int, help="issues to load; 0 skips the stage"
    )
    options_parser.add_argument(
        "--max-changes", type=int, help="changes to load; 0 skips the stage"
    )
    options_parser.add_argument(
        "--max-days", type=int, help="days after the first; 0 skips the stage"
    )
    options_parser.add_argument(
        "--chunk-size", type=int, help="changes to commit at a time"
    )
    options_parser.add_argument(
        "--keep-nulls", action="store_true", help="show unset attributes as null"
    )
    options_parser.add_argument(
        "--arrived-before", type=date.fromisoformat, help="ignore later arrivals"
    )

    parser = ArgumentParser(prog="issuetrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "extract",
        _extract,
        "land the tracker's database as an extract",
        source_parser,
        target_parser,
        jdbc_parser,
    )
    add_command(
        "sync",
        _sync,
        "refresh issues, changes and the daily snapshot",
        options_parser,
        jdbc_parser,
    )

    status_parser = add_command(
        "status", _status, "tell where the next refresh would resume", options_parser
    )
    status_parser.add_argument(
        "--drift", action="store_true", help="also compare all rows to the source"
    )

    repair_parser = add_command(
        "repair", _repair, "mend what cursor loads leave behind", options_parser
    )
    repair_parser.add_argument("name", choices=REPAIRS)

    publish_parser = add_command(
        "publish", _publish, "name the tables in a Spark catalog", target_parser
    )
    publish_parser.add_argument("--namespace", required=True)
    publish_parser.add_argument(
        "--copy-as", help="copy new rows in this format; '' is the catalog's own"
    )

    report_parser = add_command(
        "report", _report, "run a report, check or model", source_parser
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of: %(choices)s"
    )
    report_parser.add_argument(
        "--warehouse", help="read issues and changes from this warehouse"
    )
    report_parser.add_argument(
        "--output", help="new folder for the result; default: print its first rows"
    )
    report_parser.add_argument("--format", default="parquet")

    follow_parser = add_command(
        "follow",
        _follow,
        "stream in newly arrived journals",
        source_parser,
        target_parser,
    )
    follow_parser.add_argument("name", choices=LIVE_TABLES)
    follow_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet journals arrive"
    )
    return parser
