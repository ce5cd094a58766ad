"""Tests of the three warehouse tables against hand-computed results for an example history."""

from datetime import date

import pytest

from issuetrail.operators.change_log import NOTES_MASK
from issuetrail.plans.exports import export_changes, export_issues
from issuetrail.plans.snapshot import issues_by_day, snapshot_with_nulls
from issuetrail.sources.tracker import Tracker
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import write_extract
from tests.support.story import (
    AS_OF,
    make_detail,
    january,
    make_journal,
    make_example_tables,
)

LAST_DAY = date(2024, 1, 5)


def make_example_tracker(spark, extract_dir, **extra_rows) -> Tracker:
    tables = {
        name: rows + extra_rows.get(name, [])
        for name, rows in make_example_tables().items()
    }
    return Tracker(spark, write_extract(extract_dir, **tables))


def compute_snapshot(tracker, start=None, end=LAST_DAY):
    return issues_by_day(
        export_issues(tracker, AS_OF), export_changes(tracker, AS_OF), start, end
    )


def test_issues_are_exported_with_state_at_creation(spark, tmp_path):
    issues_df = export_issues(make_example_tracker(spark, tmp_path), AS_OF)
    assert collect_sorted_rows(
        issues_df.select("id", "status", "assigned_to", "author", "resolution")
    ) == [
        (1, "New", "ann", "ann", None),
        (2, "New", "Ops Team", "ann", None),
    ]


def test_changes_have_resolved_names_and_masked_notes(spark, tmp_path):
    changes_df = export_changes(make_example_tracker(spark, tmp_path), AS_OF)
    assert collect_sorted_rows(
        changes_df.select("id", "prop_key", "old_value", "value", "notes")
    ) == [
        (10, "status", "New", "Doing", None),
        (11, "assigned_to", None, "Ops Team", NOTES_MASK),
        (12, "assigned_to", "ann", None, NOTES_MASK),
        (12, "resolution", None, "Fixed", NOTES_MASK),
        (12, "status", "Doing", "Closed", NOTES_MASK),
        (13, None, None, None, NOTES_MASK),
    ]


def test_snapshot_shows_start_of_day_state(spark, tmp_path):
    snapshot_df = compute_snapshot(make_example_tracker(spark, tmp_path))
    columns = ["id", "day(date)", "status", "assigned_to", "resolution", "updated_on"]
    assert collect_sorted_rows(snapshot_df.selectExpr(*columns)) == [
        (1, 2, "New", "ann", None, january(1, 10)),
        (1, 3, "Doing", "ann", None, january(2, 9)),
        (1, 4, "Closed", "ann", "Fixed", january(3, 15)),
        (1, 5, "Closed", "ann", "Fixed", january(3, 15)),
        (2, 2, "New", "Ops Team", None, january(2)),
        (2, 3, "New", "Ops Team", None, january(3)),
        (2, 4, "New", "Ops Team", None, january(3)),
        (2, 5, "New", "Ops Team", None, january(3)),
    ]


def test_snapshot_with_nulls_shows_unassigned_days(spark, tmp_path):
    snapshot_df = snapshot_with_nulls(
        spark, make_example_tracker(spark, tmp_path).folder, AS_OF
    )
    unassigned_df = snapshot_df.filter("assigned_to IS NULL").selectExpr(
        "id", "day(date)"
    )
    assert collect_sorted_rows(unassigned_df) == [(1, 4), (1, 5), (2, 2)]


def test_backdated_change_with_higher_id_takes_precedence_from_effective_date(
    spark, tmp_path
):
    tracker = make_example_tracker(
        spark,
        tmp_path,
        journals=[make_journal(14, 1, january(2, 20))],
        journal_details=[
            make_detail(7, 14, "status_id", "2", "1"),
            make_detail(6, 14, "status_id", "5", "2"),
        ],
    )
    statuses_df = (
        compute_snapshot(tracker).filter("id = 1").selectExpr("day(date)", "status")
    )
    assert collect_sorted_rows(statuses_df) == [
        (2, "New"),
        (3, "New"),
        (4, "New"),
        (5, "New"),
    ]


@pytest.mark.parametrize("first, last", [(3, 3), (4, 5), (5, 4)])
def test_date_range_snapshot_matches_filtered_full_snapshot(
    spark, tmp_path, first, last
):
    tracker = make_example_tracker(spark, tmp_path)
    start = date(2024, 1, first)
    end = date(2024, 1, last)
    expected = [
        row
        for row in collect_sorted_rows(compute_snapshot(tracker))
        if start <= row[1] <= end
    ]
    assert collect_sorted_rows(compute_snapshot(tracker, start, end)) == expected


@pytest.mark.parametrize("n_fields", [0, 2])
def test_resolution_tracking_requires_exactly_one_resolution_field(
    spark, tmp_path, n_fields
):
    fields = [
        {"id": 7 + n, "type": "IssueCustomField", "name": "Resolution"} for n in (0, 1)
    ]
    tables = {**make_example_tables(), "custom_fields": fields[:n_fields]}
    tracker = Tracker(spark, write_extract(tmp_path, **tables))
    assert (
        export_changes(tracker, AS_OF).filter("property = 'cf'").first().prop_key == "7"
    )
    assert collect_sorted_rows(
        compute_snapshot(tracker).select("resolution").distinct()
    ) == [(None,)]
