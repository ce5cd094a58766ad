"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from issuetrail.plans.exports import export_changes, export_issues
from issuetrail.plans.snapshot import build_snapshot, issues_by_day
from issuetrail.reports import activity, backlog
from issuetrail.sources.scratch import materialize
from issuetrail.sources.tracker import Tracker
from tests.support.sample import SAMPLE
from tests.support.settings import session_settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tracker(spark, sample):
    return Tracker(spark, sample)


def find_table_scans(plan, table):
    scans = [line for line in plan.splitlines() if f"/{table}.parquet" in line]
    assert scans
    return scans


def test_cursor_filter_is_pushed_down_to_journal_and_detail_scans(tracker, plan_of):
    plan = plan_of(export_changes(tracker, SAMPLE.as_of, last_id=12345))
    for table, key in (("journals", "id"), ("journal_details", "journal_id")):
        assert all(
            f"GreaterThan({key},12345)" in scan
            for scan in find_table_scans(plan, table)
        )


def test_issue_export_scans_change_log_once_and_prunes_free_text_columns(
    tracker, plan_of
):
    plan = plan_of(export_issues(tracker, SAMPLE.as_of))
    assert (
        len(find_table_scans(plan, "journals"))
        == len(find_table_scans(plan, "journal_details"))
        == 1
    )
    assert not re.search("notes|subject|description", plan)


def test_report_reads_only_required_attributes(spark, sample, plan_of):
    plan = plan_of(backlog.daily_status_counts(spark, sample))
    assert "users.parquet" not in plan
    for scan in find_table_scans(plan, "journal_details"):
        assert re.search(r"PushedFilters: .*\(prop_key, ?\[?(status,)?status_id", scan)


def test_snapshot_uses_two_shuffles_one_window_and_no_joins(tracker, plan_of):
    issues_df = materialize(export_issues(tracker, SAMPLE.as_of))
    changes_df = materialize(export_changes(tracker, SAMPLE.as_of))
    plan = plan_of(issues_by_day(issues_df, changes_df, None, SAMPLE.as_of))
    assert [plan.count(operator) for operator in ("Exchange ", "Window ", "Join")] == [
        2,
        1,
        0,
    ]
    assert plan.index("Generate explode") < plan.index("Exchange ")


def test_exports_respect_broadcast_threshold(tracker, no_broadcast, plan_of):
    for export in (export_issues, export_changes):
        plan = plan_of(export(tracker, SAMPLE.as_of))
        assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_busiest_issues_applies_group_limit_before_shuffle(spark, sample, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(activity.busiest_issues(spark, sample))
    )


def test_snapshot_date_filter_prunes_partitions(spark, sample, plan_of):
    day_df = build_snapshot(spark, sample).filter(
        F.col("date") == SAMPLE.earlier_runs[-1]
    )
    assert re.search(r"PartitionFilters: \[[^\]]*= 2024-04-01", plan_of(day_df))
