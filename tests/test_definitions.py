"""Test jobs with exactly specified results against their reference SQL definitions."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from issuetrail.definitions import build_query
from issuetrail.exchange import inbound, outbound
from issuetrail.exchange.warehouse import sync_from_dumps
from issuetrail.networks import links, projects
from issuetrail.plans import catalog, latest_state, loads, repairs, snapshot
from issuetrail.quality import loads as load_checks
from issuetrail.quality import source as source_checks
from issuetrail.reports import activity, backlog, flow
from issuetrail.streaming import activity as live_activity
from issuetrail.streaming import changes as live_changes
from issuetrail.streaming import state as live_state
from issuetrail.tracing import change_steps, issue_steps
from tests.support.compare import assert_matches_sql, run_sql
from tests.support.settings import DAYLIGHT_SAVING_ZONE, NO_BROADCAST, session_settings

MAX_CONCURRENT_JOBS = 6

DEFINITION_OVERRIDES = {
    sync_from_dumps: {
        "published_issues": "merged_issue_lines",
        "published_changes": "dumped_changes",
    }
}
JOB_DEFINITIONS = {
    catalog.maintain_sql_tables: "totals_by_phase",
    sync_from_dumps: "daily_snapshot",
    loads.load_issues: "published_issues",
    loads.load_changes: "published_changes",
    loads.full_refresh: "warehouse_summary",
    loads.successive_refreshes: "snapshot_after_monthly_runs",
    loads.capped_refreshes: "capped_run_totals",
    loads.scoped_refresh: "scoped_issues",
    loads.backfill_changes: "change_chunks",
    loads.catch_up_snapshot: "caught_up_days",
    loads.trace_cursors: "cursor_phases",
    catalog.refresh_into_catalog: "table_totals",
    snapshot.build_snapshot: "daily_snapshot",
    snapshot.snapshot_with_nulls: "snapshot_with_nulls",
    snapshot.issue_versions: "issue_versions",
    snapshot.deliver_snapshot: "ordered_snapshot",
    latest_state.upsert_latest_state: "latest_issue_state",
    repairs.revise_late_days: "late_day_revisions",
    repairs.load_without_orphans: "orphaned_changes",
    repairs.widen_scope: "issues_added_by_wider_scope",
    outbound.dump_changes: "change_dump_lines",
    outbound.dump_issues: "issue_dump_lines",
    outbound.archive_table: "restored_journals",
    inbound.load_change_dump: "valid_change_lines",
    inbound.quarantine_change_dump: "invalid_change_lines",
    inbound.salvage_dump_values: "salvaged_values",
    inbound.merge_issue_dump: "merged_issue_lines",
    source_checks.source_integrity_report: "broken_ids",
    source_checks.log_chain_breaks: "log_chain_breaks",
    source_checks.replay_reconciliation: "unreconciled_fields",
    source_checks.double_submitted_journals: "repeated_journals",
    load_checks.journals_missed_by_cursor: "missed_journals",
    load_checks.drift_of_schedule: "drift_after_monthly_runs",
    load_checks.redaction_coverage: "redaction_coverage",
    backlog.daily_status_counts: "daily_status_counts",
    backlog.project_backlog_flow: "project_backlog_flow",
    backlog.assignee_daily_workload: "assignee_daily_workload",
    backlog.backlog_aging: "backlog_aging",
    backlog.stale_issues: "stale_issues",
    backlog.overdue_by_day: "overdue_by_day",
    backlog.snapshot_diff: "snapshot_diff",
    backlog.resolution_subtotals: "resolution_subtotals",
    flow.weekly_throughput: "weekly_throughput",
    flow.time_in_status: "time_in_status",
    flow.attribute_transitions: "attribute_transitions",
    flow.lead_time_percentiles: "lead_time_percentiles",
    flow.closure_survival: "closure_survival",
    flow.reopen_rates: "reopen_rates",
    flow.workflow_variants: "workflow_variants",
    flow.priority_escalations: "priority_escalations",
    activity.issue_change_log: "numbered_log",
    activity.state_at_journal: "state_at_journal",
    activity.first_response_time: "first_response_time",
    activity.due_date_slippage: "due_date_slippage",
    activity.custom_field_values: "custom_field_values",
    activity.bulk_edits: "bulk_edits",
    activity.busiest_issues: "busiest_issues",
    live_changes.stream_changes: "published_changes",
    live_changes.stream_change_log_join: "matched_details",
    live_changes.stream_change_dump: "standing_change_lines",
    live_state.stream_issues_by_day: "daily_snapshot",
    live_state.stream_status_board: "status_board",
    live_activity.stream_activity_windows: "activity_windows",
    live_activity.stream_user_sessions: "user_sessions",
    projects.compare_scopes: "compared_scopes",
    projects.project_ancestors: "project_ancestors",
    projects.project_paths: "project_paths",
    projects.subtree_backlog: "subtree_backlog",
    links.linked_issue_groups: "linked_issue_groups",
    links.blocker_distance: "blocker_distance",
    links.handoff_rank: "handoff_rank",
    issue_steps.listed_projects: "listed_projects",
    issue_steps.issues_in_scope: "issues_in_scope",
    issue_steps.rewound_issues: "rewound_issues",
    issue_steps.named_issues: "named_issues",
    issue_steps.snapshot_keys: "snapshot_keys",
    issue_steps.replayed_snapshot: "daily_snapshot",
    issue_steps.earliest_old_values: "earliest_old_values",
    issue_steps.last_day_state: "last_day_state",
    issue_steps.next_issue_page: "first_issue_page",
    change_steps.pending_journals: "pending_journals",
    change_steps.resolution_details: "resolution_details",
    change_steps.user_names: "user_names",
    change_steps.cleared_details: "cleared_details",
    change_steps.masked_notes: "masked_notes",
    change_steps.masked_details: "masked_details",
    change_steps.rekeyed_details: "rekeyed_details",
    change_steps.named_details: "named_details",
    change_steps.next_change_page: "first_change_page",
}

# Together, these jobs cover every salted join.
SALTING_JOBS = [
    loads.load_issues,
    loads.load_changes,
    repairs.load_without_orphans,
    source_checks.double_submitted_journals,
    load_checks.journals_missed_by_cursor,
    backlog.assignee_daily_workload,
    flow.attribute_transitions,
    flow.workflow_variants,
    activity.first_response_time,
    activity.custom_field_values,
    live_changes.stream_change_log_join,
    live_changes.stream_change_dump,
    live_activity.stream_activity_windows,
    projects.project_ancestors,
    projects.project_paths,
    links.linked_issue_groups,
    links.blocker_distance,
]

# Control flow in these jobs depends on values collected to the driver, such as cursors and
# termination conditions, which are missing when the tables are empty.
ORCHESTRATION_JOBS = [
    catalog.maintain_sql_tables,
    sync_from_dumps,
    loads.capped_refreshes,
    loads.scoped_refresh,
    loads.backfill_changes,
    loads.trace_cursors,
    snapshot.deliver_snapshot,
    repairs.revise_late_days,
    inbound.merge_issue_dump,
    source_checks.source_integrity_report,
    load_checks.journals_missed_by_cursor,
    backlog.resolution_subtotals,
    flow.time_in_status,
    live_state.stream_status_board,
    projects.compare_scopes,
    links.linked_issue_groups,
    links.blocker_distance,
    links.handoff_rank,
]

WAREHOUSE_JOBS = [loads.load_issues, loads.load_changes, snapshot.build_snapshot]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def check_jobs_concurrently(request, spark, source, settings):
    """Validate the jobs of all selected tests using the calling fixture, concurrently for speed."""

    def validate_job(job):
        sql = build_query(JOB_DEFINITIONS[job], **DEFINITION_OVERRIDES.get(job, {}))
        assert_matches_sql(job(spark, source), source, sql)
        return run_sql(source, sql).num_rows

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    jobs = [test.callspec.params["job"] for test in tests]
    with session_settings(spark, settings), ThreadPoolExecutor(
        MAX_CONCURRENT_JOBS
    ) as pool:
        return {job: pool.submit(validate_job, job) for job in jobs}


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, awkward):
    return check_jobs_concurrently(request, spark, awkward, DAYLIGHT_SAVING_ZONE)


@pytest.fixture(scope="module")
def without_broadcasts(request, spark, awkward):
    return check_jobs_concurrently(request, spark, awkward, NO_BROADCAST)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty):
    return check_jobs_concurrently(request, spark, empty, {})


@pytest.fixture(scope="module")
def on_the_sample(request, spark, sample):
    return check_jobs_concurrently(request, spark, sample, {})


@parametrize_jobs(SALTING_JOBS)
def test_matches_sql_with_broadcast_disabled(without_broadcasts, job):
    assert without_broadcasts[job].result() > 0


@parametrize_jobs(ORCHESTRATION_JOBS)
def test_matches_sql_on_empty_tables(on_empty_tables, job):
    on_empty_tables[job].result()


@parametrize_jobs(WAREHOUSE_JOBS)
def test_matches_sql_on_sample_data(on_the_sample, job):
    assert on_the_sample[job].result() > 0
