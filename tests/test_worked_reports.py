"""Test reports and quality checks on the example dataset against hand-calculated results."""

from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest

from issuetrail.plans.history import History
from issuetrail.quality import loads as load_checks
from issuetrail.quality import source as source_checks
from issuetrail.reports import activity, backlog, flow
from issuetrail.sources.tracker import Tracker
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import write_extract
from tests.support.story import (
    AS_OF,
    make_detail,
    make_issue,
    january,
    make_journal,
    make_example_tables,
)

SECONDS_PER_HOUR = 3_600
SECOND_PROJECT = {"id": 2, "identifier": "edge", "name": "Edge"}


@pytest.fixture
def story_with(spark, tmp_path):
    def build_history(**extra_rows):
        tables = {
            name: rows + extra_rows.get(name, [])
            for name, rows in make_example_tables().items()
        }
        return History(Tracker(spark, write_extract(tmp_path, **tables)), AS_OF)

    return build_history


def test_status_counts_handle_midnight_creation_null_status_and_backdating(
    spark, story_with
):
    history = story_with(
        issues=[make_issue(3, january(5), status_id=404)],
        journals=[make_journal(14, 1, january(2, 23))],
        journal_details=[make_detail(6, 14, "status_id", "5", "1")],
    )
    counts_df = backlog.daily_status_counts(spark, history)
    assert [(day.day, *rest) for day, *rest in collect_sorted_rows(counts_df)] == [
        (2, "New", 2, 1),
        (3, "New", 2, 1),
        (4, "New", 2, 1),
        (5, None, 1, pytest.approx(1 / 3)),
        (5, "New", 2, pytest.approx(2 / 3)),
    ]


def test_future_dated_journal_is_missed_by_cursor(spark, story_with):
    history = story_with(
        journals=[make_journal(9, 2, january(3), arrived_on=january(2, 8))]
    )
    assert collect_sorted_rows(
        load_checks.journals_missed_by_cursor(spark, history)
    ) == [(9, 2, january(3), date(2024, 1, 4), date(2024, 1, 3))]


def test_status_interval_ended_by_backdated_change_has_zero_duration(spark, story_with):
    history = story_with(
        journals=[make_journal(14, 1, january(3))],
        journal_details=[make_detail(6, 14, "status_id", "5", None)],
    )
    assert collect_sorted_rows(flow.time_in_status(spark, history)) == [
        (1, None, 1, 72 * SECONDS_PER_HOUR, 72 * SECONDS_PER_HOUR),
        (1, "Closed", 1, 0, 0),
        (1, "Doing", 1, 30 * SECONDS_PER_HOUR, 30 * SECONDS_PER_HOUR),
        (1, "New", 1, 23 * SECONDS_PER_HOUR, 23 * SECONDS_PER_HOUR),
        (2, "New", 1, 96 * SECONDS_PER_HOUR, 96 * SECONDS_PER_HOUR),
    ]


def test_reopen_counts_only_after_closure(spark, story_with):
    history = story_with(
        journals=[make_journal(14, 1, january(2)), make_journal(15, 2, january(5))],
        journal_details=[make_detail(i, i, "status_id", "5", "1") for i in (14, 15)],
    )
    assert collect_sorted_rows(flow.reopen_rates(spark, history)) == [
        ("Core", "Bug", 2, 1, 1, 1, 1.0)
    ]


def test_first_response_excludes_author_and_breaks_ties_by_lowest_id(spark, story_with):
    notes = {
        14: (january(1, 9), "too early"),
        15: (january(1, 11), ""),
        17: (january(2), "tied"),
        16: (january(2), " "),
    }
    history = story_with(
        journals=[
            make_journal(i, 1, time, user_id=9, notes=text)
            for i, (time, text) in notes.items()
        ]
    )
    assert collect_sorted_rows(activity.first_response_time(spark, history)) == [
        (1, 16, 9, 14 * SECONDS_PER_HOUR),
        (2, None, None, None),
    ]


def test_due_date_slippage_is_measured_only_between_valid_dates(spark, story_with):
    dates = [None, "2024-02-28", "2024-03-01", "2024-02-20", "2024-02-30"]
    details = [
        make_detail(i, 13, "due_date", *pair)
        for i, pair in enumerate(zip(dates, dates[1:]), 6)
    ]
    slippage_df = activity.due_date_slippage(spark, story_with(journal_details=details))
    assert collect_sorted_rows(slippage_df) == [(1, 4, 1, 1, -8, None)]


def test_empty_string_after_null_breaks_log_chain_but_passes_reconciliation(
    spark, story_with
):
    details = [
        make_detail(6, 13, "assigned_to_id", "", ""),
        make_detail(7, 13, "status_id", "5", "2"),
    ]
    history = story_with(journal_details=details)
    assert collect_sorted_rows(source_checks.log_chain_breaks(spark, history)) == [
        (6, 13, 1, "assigned_to_id", "", 4, None)
    ]
    assert collect_sorted_rows(source_checks.replay_reconciliation(spark, history)) == [
        (1, "status_id", 13, "2", "5")
    ]


def test_duplicate_journals_require_matching_notes_and_detail_counts(spark, story_with):
    notes = {14: "", 15: None, 16: ""}
    history = story_with(
        journals=[
            make_journal(i, 1, january(2, 9), notes=text) for i, text in notes.items()
        ],
        journal_details=[
            make_detail(i, journal_id, "status_id", "1", "2")
            for i, journal_id in enumerate([14, 15, 16, 16], 6)
        ],
    )
    assert collect_sorted_rows(
        source_checks.double_submitted_journals(spark, history)
    ) == [(14, 1, 10, 1)]


def test_backlog_flow_emits_final_row_when_backlog_empties_at_midnight(
    spark, story_with
):
    history = story_with(
        projects=[SECOND_PROJECT],
        journals=[make_journal(14, 2, january(4))],
        journal_details=[make_detail(6, 14, "project_id", "1", "2")],
    )
    flow_rows = collect_sorted_rows(backlog.project_backlog_flow(spark, history))
    assert [(project, day.day, *rest) for project, day, *rest in flow_rows] == [
        ("Core", 2, 2, 2, 0),
        ("Core", 3, 2, 0, 0),
        ("Core", 4, 0, 0, 2),
        ("Edge", 4, 1, 1, 0),
        ("Edge", 5, 1, 0, 0),
    ]


def test_workload_groups_by_assignee_name_and_ranks_ties_equally(spark, story_with):
    history = story_with(
        users=[{"id": 3, "login": "ann", "lastname": "Other"}],
        issues=[make_issue(3, january(3), assigned_to_id=3)],
    )
    workload_df = backlog.assignee_daily_workload(spark, history).filter(
        "day(date) IN (3, 4)"
    )
    assert [(day.day, *rest) for day, *rest in collect_sorted_rows(workload_df)] == [
        (3, "Ops Team", 1, 1, january(2), 2),
        (3, "ann", 2, 1, january(1, 10), 1),
        (4, "Ops Team", 1, 1, january(2), 1),
        (4, "ann", 1, 1, january(3), 1),
    ]


def test_backlog_aging_uses_calendar_days_with_buckets_starting_at_7_and_30(
    spark, story_with
):
    issues = [
        make_issue(age, january(5, 23) - timedelta(age)) for age in (6, 7, 29, 30, 31)
    ]
    aging_df = backlog.backlog_aging(spark, story_with(issues=issues))
    assert collect_sorted_rows(aging_df)[-1] == (
        date(2024, 1, 5),
        "Normal",
        6,
        2,
        2,
        2,
        18.0,
        31,
    )


def test_stale_issues_counts_activity_up_to_last_midnight_inclusive(spark, story_with):
    history = story_with(
        issues=[
            make_issue(3, january(1)),
            make_issue(4, january(3, 23)),
            make_issue(5, january(4)),
        ],
        journals=[make_journal(14, 2, january(5, 1)), make_journal(15, 3, january(5))],
    )
    assert collect_sorted_rows(
        backlog.stale_issues(spark, history, min_idle_days=2)
    ) == [
        (2, "Core", "New", "Ops Team", january(3), 2),
        (4, "Core", "New", None, january(3, 23), 2),
    ]


def test_issue_is_overdue_from_day_after_due_date_until_date_becomes_invalid(
    spark, story_with
):
    history = story_with(
        journals=[make_journal(14, 2, january(5))],
        journal_details=[make_detail(6, 14, "due_date", "2024-01-02", "2024-02-30")],
    )
    assert [
        (day.day, *rest)
        for day, *rest in collect_sorted_rows(backlog.overdue_by_day(spark, history))
    ] == [
        (2, "Core", 1, 0, 0),
        (3, "Core", 1, 1, 1),
        (4, "Core", 1, 1, 2),
    ]


def test_snapshot_diff_skips_reverted_changes_and_null_fields_of_new_issues(
    spark, story_with
):
    change_and_revert = [
        make_detail(6, 14, "status_id", "1", "2"),
        make_detail(7, 15, "status_id", "2", "1"),
    ]
    history = story_with(
        issues=[make_issue(3, january(4))],
        journals=[make_journal(14, 2, january(3)), make_journal(15, 2, january(5))],
        journal_details=change_and_revert,
    )
    assert collect_sorted_rows(
        backlog.snapshot_diff(spark, history, since=date(2024, 1, 2))
    ) == [
        (1, "resolution", None, "Fixed", False),
        (1, "status", "New", "Closed", False),
        (3, "priority", None, "Normal", True),
        (3, "project", None, "Core", True),
        (3, "status", None, "New", True),
        (3, "tracker", None, "Bug", True),
    ]


def test_subtotals_distinguish_null_resolution_from_rollup(spark, story_with):
    subtotals = collect_sorted_rows(backlog.resolution_subtotals(spark, story_with()))
    assert len(subtotals) == 12
    assert subtotals[:3] + subtotals[-4:] == [
        (0, "Core", "Bug", None, 1, 0, 1),
        (0, "Core", "Bug", "Fixed", 1, 1, 1),
        (1, "Core", "Bug", None, 2, 1, 2),
        (5, None, "Bug", None, 2, 1, 2),
        (6, None, None, None, 1, 0, 1),
        (6, None, None, "Fixed", 1, 1, 1),
        (7, None, None, None, 2, 1, 2),
    ]


def test_throughput_weeks_start_on_monday_and_moving_average_includes_empty_weeks(
    spark, story_with
):
    history = story_with(
        issues=[make_issue(3, datetime(2023, 12, 10, 23))],
        journals=[make_journal(14, 3, datetime(2023, 12, 11))],
        journal_details=[make_detail(6, 14, "status_id", "1", "5")],
    )
    assert collect_sorted_rows(flow.weekly_throughput(spark, history)) == [
        ("Core", date(2023, 12, 4), 1, 0, 1, 0.0),
        ("Core", date(2023, 12, 11), 0, 1, 0, 0.5),
        ("Core", date(2023, 12, 18), 0, 0, 0, pytest.approx(1 / 3)),
        ("Core", date(2023, 12, 25), 0, 0, 0, 0.25),
        ("Core", date(2024, 1, 1), 2, 1, 1, 0.5),
    ]


def test_transitions_include_orphan_journals_and_self_transitions(spark, story_with):
    details = [
        make_detail(6, 14, "status_id", "1", "1"),
        make_detail(7, 14, "status_id", "1", "2"),
    ]
    history = story_with(
        journals=[make_journal(14, 404, january(5))], journal_details=details
    )
    assert collect_sorted_rows(flow.attribute_transitions(spark, history)) == [
        ("assigned_to", None, "Ops Team", 1, 1, 1.0),
        ("assigned_to", "ann", None, 1, 1, 1.0),
        ("resolution", None, "Fixed", 1, 1, 1.0),
        ("status", "Doing", "Closed", 1, 1, 1.0),
        ("status", "New", "Doing", 2, 2, pytest.approx(2 / 3)),
        ("status", "New", "New", 1, 1, pytest.approx(1 / 3)),
    ]


def test_lead_times_are_never_negative_and_percentiles_interpolate(spark, story_with):
    history = story_with(
        journals=[make_journal(14, 2, january(1))],
        journal_details=[make_detail(6, 14, "status_id", "1", "5")],
    )
    expected_seconds = [
        pytest.approx(fraction * 53 * SECONDS_PER_HOUR)
        for fraction in (0.5, 0.5, 0.85, 0.95)
    ]
    assert collect_sorted_rows(flow.lead_time_percentiles(spark, history)) == [
        ("Bug", "Normal", 2, *expected_seconds)
    ]


def test_closure_survival_keeps_open_issue_at_risk_through_censoring_age(
    spark, story_with
):
    history = story_with(
        issues=[make_issue(3, january(4, 23)), make_issue(4, january(3))],
        journals=[make_journal(14, 4, january(1))],
        journal_details=[make_detail(6, 14, "status_id", "1", "5")],
    )
    assert collect_sorted_rows(flow.closure_survival(spark, history)) == [
        ("Normal", 0, 4, 1, 0, pytest.approx(0.75)),
        ("Normal", 2, 3, 1, 1, pytest.approx(0.5)),
        ("Normal", 4, 1, 0, 1, pytest.approx(0.5)),
    ]


def test_workflow_variant_collapses_consecutive_duplicates_and_ends_at_first_closure(
    spark, story_with
):
    transitions = pairwise(["1", "1", "404", None, "5", "2"])
    details = [
        make_detail(i, 11, "status_id", *pair) for i, pair in enumerate(transitions, 6)
    ]
    history = story_with(issues=[make_issue(3, january(3))], journal_details=details)
    assert collect_sorted_rows(flow.workflow_variants(spark, history)) == [
        ("Bug", "New > ? > Closed", 1, 0.5, 2),
        ("Bug", "New > Doing > Closed", 1, 0.5, 1),
    ]


def test_escalation_is_attributed_to_project_after_journal_is_applied(
    spark, story_with
):
    history = story_with(
        projects=[SECOND_PROJECT],
        enumerations=[
            {"id": 2, "name": "Low", "type": "IssuePriority", "sort_order": 2},
            {"id": 3, "name": "High", "type": "IssuePriority", "sort_order": 5},
            {"id": 4, "name": "High", "type": "DocumentCategory", "sort_order": 1},
        ],
        journals=[make_journal(14, 2, january(4))],
        journal_details=[
            make_detail(6, 11, "priority_id", "1", "2"),
            make_detail(7, 11, "priority_id", "2", "3"),
            make_detail(8, 14, "priority_id", "3", "2"),
            make_detail(9, 14, "project_id", "1", "2"),
        ],
    )
    assert collect_sorted_rows(flow.priority_escalations(spark, history)) == [
        ("Core", date(2024, 1, 1), 1, 0, 1),
        ("Edge", date(2024, 1, 1), 0, 1, 0),
    ]


def test_state_at_journal_applies_changes_by_id_not_timestamp(spark, story_with):
    history = story_with(
        journals=[make_journal(14, 1, january(1, 12))],
        journal_details=[make_detail(6, 14, "status_id", "5", "2")],
    )
    states_df = activity.state_at_journal(spark, history)
    assert collect_sorted_rows(
        states_df.select("id", "status", "assigned_to", "resolution")
    ) == [
        (10, "Doing", "ann", None),
        (11, "New", "Ops Team", None),
        (12, "Closed", "ann", "Fixed"),
        (13, "Closed", "ann", "Fixed"),
        (14, "Doing", "ann", "Fixed"),
    ]


def test_cleared_custom_field_is_null_and_attachment_with_same_id_is_ignored(
    spark, story_with
):
    details = [
        make_detail(6, 13, "7", "Fixed", "", "cf"),
        make_detail(7, 13, "7", None, "a.txt", "attachment"),
    ]
    assert collect_sorted_rows(
        activity.custom_field_values(spark, story_with(journal_details=details))
    ) == [(1, 7, "Resolution", "Fixed", None, january(4, 8), 2)]


def test_bulk_edit_requires_same_value_within_same_clock_minute(spark, story_with):
    noon = january(5, 12)
    edits = [(14, 0, None), (15, 59, None), (16, 60, None), (17, 30, "")]
    history = story_with(
        journals=[
            make_journal(i, i, noon + timedelta(seconds=offset))
            for i, offset, _ in edits
        ],
        journal_details=[
            *(
                make_detail(i, i, "due_date", "2024-02-01", value)
                for i, _, value in edits
            ),
            *(make_detail(i + 10, i, "subject", "old", "new") for i, _, _ in edits),
        ],
    )
    assert collect_sorted_rows(activity.bulk_edits(spark, history, min_issues=2)) == [
        (1, noon, "due_date", None, 2, 14, 15)
    ]


def test_busiest_issues_breaks_ties_by_id_and_ignores_non_issue_journals(
    spark, story_with
):
    journals = [
        make_journal(14, 3, january(4)),
        make_journal(15, 3, january(4), journalized_type="Wiki"),
    ]
    history = story_with(issues=[make_issue(3, january(3))], journals=journals)
    assert collect_sorted_rows(
        activity.busiest_issues(spark, history, per_project=2)
    ) == [
        (1, 1, 1, 3, 2, 4, 1),
        (1, 2, 2, 1, 0, 1, 1),
    ]


def test_integrity_report_requires_numeric_ids_and_allows_leading_zeros(
    spark, story_with
):
    # These malformed IDs are synthetic test data.
    details = [
        make_detail(6, 13, "status_id", "x1", "002"),
        make_detail(7, 404, "tracker_id", "", "9" * 23),
    ]
    history = story_with(journal_details=details)
    report = collect_sorted_rows(source_checks.source_integrity_report(spark, history))
    assert len(report) == 15
    assert [check for check in report if check[-1]] == [
        ("attr.status_id", 6, 1),
        ("attr.tracker_id", 2, 2),
        ("journal_details.journal_id", 7, 1),
    ]


def test_redaction_coverage_counts_bytes_and_masks_null_subject(spark, story_with):
    details = [
        make_detail(6, 13, "subject", None, "new"),
        make_detail(7, 13, "9", None, "größe", "attachment"),
    ]
    assert collect_sorted_rows(
        load_checks.redaction_coverage(spark, story_with(journal_details=details))
    ) == [
        ("attachment", "*", 1, 1, 0, 1, 7, 7),
        ("attr", "assigned_to", 2, 2, 0, 2, 11, 8),
        ("attr", "status", 2, 0, 0, 4, 19, 6),
        ("attr", "subject", 1, 0, 2, 0, 0, 0),
        ("cf", "resolution", 1, 1, 0, 1, 5, 5),
    ]


def test_change_log_rows_are_numbered_by_timestamp_then_ids(spark, story_with):
    history = story_with(
        journals=[make_journal(14, 1, january(3))],
        journal_details=[make_detail(6, 404, "status_id", "1", "2")],
    )
    change_log_df = activity.issue_change_log(spark, history)
    assert collect_sorted_rows(change_log_df.select("row_no", "id", "detail_id")) == [
        (1, 10, 1),
        (2, 11, 2),
        (3, 14, None),
        (4, 12, 3),
        (5, 12, 4),
        (6, 12, 5),
        (7, 13, None),
    ]
