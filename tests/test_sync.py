"""Tests for the warehouse refresh: limits, high-water marks, restarts and repairs."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from issuetrail import defaults
from issuetrail.definitions import build_query
from issuetrail.plans import repairs
from issuetrail.plans.catalog import copy_to_catalog
from issuetrail.plans.history import History
from issuetrail.plans.latest_state import upsert_latest_state
from issuetrail.plans.loads import load_issues
from issuetrail.plans.options import SyncOptions
from issuetrail.plans.snapshot import build_snapshot
from issuetrail.plans.sync import open_refresh, sync
from issuetrail.quality.loads import detect_warehouse_drift
from issuetrail.reports import activity, backlog, flow
from issuetrail.sources.tables import DailyTable, LoadedTable, Table
from issuetrail.sources.tracker import Tracker
from tests.support.awkward import PRIVATE_TEXT
from tests.support.compare import (
    assert_matches_sql,
    read_all_file_contents,
    read_raw_table,
    collect_sorted_rows,
)
from tests.support.extracts import write_extract
from tests.support.sample import SAMPLE
from tests.support.story import (
    AS_OF,
    make_detail,
    make_issue,
    january,
    make_journal,
    make_example_tables,
)


@pytest.fixture(scope="module")
def story(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("story"), **make_example_tables())


@pytest.fixture(scope="module")
def complete(spark, story, tmp_path_factory):
    """Return the warehouse rows after one uninterrupted refresh of the example extract."""
    refresh = open_refresh(
        spark, story, str(tmp_path_factory.mktemp("whole")), SyncOptions(AS_OF)
    )
    refresh.run()
    return read_warehouse_rows(refresh)


@pytest.fixture(scope="module")
def loaded(spark, awkward, tmp_path_factory):
    """Return a completed refresh of the edge-case extract, for read-only tests."""
    warehouse_dir = str(tmp_path_factory.mktemp("loaded"))
    refresh = open_refresh(spark, awkward, warehouse_dir, SyncOptions(SAMPLE.as_of))
    refresh.run()
    return refresh


@pytest.fixture
def refresh(spark, story, target):
    return open_refresh(spark, story, target, SyncOptions(AS_OF))


def read_warehouse_rows(refresh):
    return {
        name: collect_sorted_rows(read_raw_table(table))
        for name, table in refresh.warehouse.tables().items()
    }


def list_warehouse_files(refresh):
    return set(Path(refresh.warehouse.issues.path).parent.rglob("*"))


def with_extra_rows(refresh, extract_dir, **extra_rows):
    tables = {
        name: rows + extra_rows.get(name, [])
        for name, rows in make_example_tables().items()
    }
    return replace(
        refresh,
        tracker=Tracker(refresh.tracker.spark, write_extract(extract_dir, **tables)),
    )


@pytest.mark.parametrize(
    "options",
    [
        {"max_issues": "150"},
        {"max_days": 1.5},
        {"max_changes": True},
        {"as_of": "today"},
    ],
)
def test_options_of_the_wrong_type_are_rejected(options):
    with pytest.raises(TypeError):
        SyncOptions(**options)


def test_missing_source_or_target_is_rejected_before_writing(spark, story, target):
    for source_dir, target_dir in (("", target), (story, "")):
        with pytest.raises(ValueError):
            sync(spark, source_dir, target_dir)
    with pytest.raises(FileNotFoundError, match="journals"):
        sync(spark, f"{story}/elsewhere", target)
    assert not Path(target).exists()


def test_run_reports_stages_and_is_idempotent(refresh):
    assert refresh.run() == [
        ("issues", 0, [2]),
        ("changes", 0, [13]),
        ("issuesbyday", date(2024, 1, 1), [date(2024, 1, 5)]),
    ]
    files = list_warehouse_files(refresh)
    assert refresh.run() == [
        ("issues", 2, []),
        ("changes", 13, []),
        ("issuesbyday", AS_OF, []),
    ]
    assert list_warehouse_files(refresh) == files


def test_non_positive_limit_skips_stage(refresh):
    assert refresh.with_options(max_issues=0, max_days=-1).run() == [
        ("changes", 0, [13])
    ]
    assert [len(rows) for rows in read_warehouse_rows(refresh).values()] == [0, 6, 0]


def test_journal_is_never_split_across_chunks(refresh):
    assert refresh.with_options(max_changes=3).load_changes().written_through == [12]
    assert refresh.warehouse.changes.read().count() == 5


def test_snapshot_does_not_advance_past_loaded_rows(refresh):
    refresh.with_options(max_changes=1).run()
    assert refresh.warehouse.last_snapshot_day() == date(2024, 1, 2)


def test_incremental_runs_match_full_load(refresh, complete):
    limited_refresh = refresh.with_options(
        max_issues=1, max_changes=2, max_days=2, chunk_size=1
    )
    while any(stage.written_through for stage in limited_refresh.run()):
        assert set(read_warehouse_rows(refresh)["issuesbyday"]) <= set(
            complete["issuesbyday"]
        )
    assert read_warehouse_rows(refresh) == complete


def test_run_recovers_from_each_commit_failure_without_loss_or_duplicates(
    refresh, complete, monkeypatch
):
    original_commit, attempts = Table._commit, []

    def fail_every_other_commit(table, *args):
        attempts.append(table)
        if len(attempts) % 2:
            raise OSError("made-up outage")
        original_commit(table, *args)

    for table_cls in (LoadedTable, DailyTable):
        monkeypatch.setattr(table_cls, "_commit", fail_every_other_commit)
    for n_finished in range(3):
        with pytest.raises(OSError, match="made-up outage"):
            refresh.run()
        assert sum(map(bool, read_warehouse_rows(refresh).values())) == n_finished
    refresh.run()
    assert (read_warehouse_rows(refresh), len(attempts)) == (complete, 6)


def test_partial_rebuild_overwrites_only_requested_partitions(
    spark, refresh, complete, target
):
    refresh.run()
    table = refresh.warehouse.snapshot
    files_before = set(table.read().inputFiles())
    history = History(refresh.tracker, as_of=date(2024, 1, 5))
    rebuilt_df = build_snapshot(spark, history, target, start=date(2024, 1, 4))
    assert collect_sorted_rows(rebuilt_df) == complete["issuesbyday"]
    assert set(rebuilt_df.inputFiles()) - files_before == set(
        table.read([date(2024, 1, 4)]).inputFiles()
    )


def test_project_filter_applies_to_issues_and_snapshot_but_not_changes(
    refresh, complete
):
    refresh.with_options(include_projects="core", exclude_projects="core").run()
    assert read_warehouse_rows(refresh) == {
        "issues": [],
        "changes": complete["changes"],
        "issuesbyday": [],
    }
    assert collect_sorted_rows(repairs.backfill_issues(refresh)) == complete["issues"]
    files = list_warehouse_files(refresh)
    assert repairs.backfill_issues(refresh).isEmpty()
    assert list_warehouse_files(refresh) == files


def test_late_arriving_rows_rewrite_only_affected_partitions(refresh, tmp_path):
    with_extra_rows(
        refresh, tmp_path / "first", issues=[make_issue(9, january(4))]
    ).run()
    unaffected_files = refresh.warehouse.snapshot.read(
        [date(2024, 1, 2), date(2024, 1, 3)]
    ).inputFiles()
    late_refresh = with_extra_rows(
        refresh,
        tmp_path / "second",
        issues=[make_issue(9, january(4)), make_issue(3, january(4, 12))],
        journals=[make_journal(9, 2, january(3, 12))],
        journal_details=[make_detail(9, 9, "status_id", "1", "2")],
    )
    assert collect_sorted_rows(detect_warehouse_drift(late_refresh)) == [
        ("changes", 9, "missing"),
        ("issues", 3, "missing"),
        ("issuesbyday", 2, "different"),
        ("issuesbyday", 3, "missing"),
    ]

    revised_df = repairs.absorb_late_rows(late_refresh).selectExpr(
        "id", "day(date)", "status", "revision"
    )
    assert collect_sorted_rows(revised_df) == [
        (2, 4, "Doing", "updated"),
        (2, 5, "Doing", "updated"),
        (3, 5, "New", "inserted"),
    ]
    assert set(unaffected_files) <= set(
        late_refresh.warehouse.snapshot.read().inputFiles()
    )
    full_refresh = open_refresh(
        late_refresh.tracker.spark,
        late_refresh.tracker.folder,
        f"{tmp_path}/fresh",
        late_refresh.options,
    )
    full_refresh.run()
    assert read_warehouse_rows(late_refresh) == read_warehouse_rows(full_refresh)
    files = list_warehouse_files(late_refresh)
    assert repairs.absorb_late_rows(late_refresh).isEmpty()
    assert list_warehouse_files(late_refresh) == files


def test_repair_includes_backdated_rows_already_loaded_by_later_refresh(
    refresh, tmp_path
):
    refresh.run()
    late_refresh = with_extra_rows(
        refresh, tmp_path / "source", issues=[make_issue(3, january(4))]
    )
    late_refresh.run()
    revised_df = repairs.absorb_late_rows(late_refresh).selectExpr(
        "id", "day(date)", "revision"
    )
    assert collect_sorted_rows(revised_df) == [(3, 4, "inserted"), (3, 5, "inserted")]


def test_drift_detection_reports_source_renames_and_deletions(refresh, tmp_path):
    refresh.with_options(max_days=0).run()
    tables = make_example_tables()
    tables["users"][1]["lastname"] = "Platform Team"
    del tables["journals"][-1]
    changed_tracker = Tracker(
        refresh.tracker.spark, write_extract(tmp_path / "changed", **tables)
    )
    assert collect_sorted_rows(
        detect_warehouse_drift(replace(refresh, tracker=changed_tracker))
    ) == [
        ("changes", 11, "different"),
        ("changes", 13, "obsolete"),
        ("issues", 2, "different"),
    ]


def test_purge_removes_only_orphans(refresh, complete, tmp_path):
    refresh = with_extra_rows(
        refresh, tmp_path / "source", journals=[make_journal(9, 404, january(2))]
    )
    refresh.run()
    assert collect_sorted_rows(repairs.purge_orphans(refresh.warehouse)) == [
        (404, 1, 1, 9)
    ]
    assert read_warehouse_rows(refresh) == complete
    files = list_warehouse_files(refresh)
    assert repairs.purge_orphans(refresh.warehouse).isEmpty()
    assert list_warehouse_files(refresh) == files


def test_purge_preserves_unaffected_files_and_orphans_are_not_reloaded(
    refresh, complete, tmp_path
):
    refresh.run()
    unaffected_files = refresh.warehouse.changes.files()
    refresh = with_extra_rows(
        refresh, tmp_path / "source", journals=[make_journal(99, 404, january(5))]
    )
    refresh.run()
    assert collect_sorted_rows(repairs.purge_orphans(refresh.warehouse)) == [
        (404, 1, 1, 99)
    ]
    refresh.run()
    assert (read_warehouse_rows(refresh), refresh.warehouse.changes.files()) == (
        complete,
        unaffected_files,
    )


def test_backfill_produces_same_snapshot_as_full_load(refresh, complete, tmp_path):
    tables = {**make_example_tables(), "issues": make_example_tables()["issues"][1:]}
    partial_tracker = Tracker(
        refresh.tracker.spark, write_extract(tmp_path / "narrow", **tables)
    )
    replace(refresh, tracker=partial_tracker).run()
    repairs.backfill_issues(refresh)
    assert read_warehouse_rows(refresh) == complete


def test_incremental_snapshot_skips_old_change_files_and_orders_changes_by_id(
    refresh, tmp_path
):
    def add_status_change(journal_id, issue_id, created_on, status_id):
        detail = make_detail(journal_id, journal_id, "status_id", "1", status_id)
        extra_rows["journals"].append(make_journal(journal_id, issue_id, created_on))
        extra_rows["journal_details"].append(detail)

    extra_rows = {"journals": [], "journal_details": []}
    add_status_change(14, 2, january(5, 12), "5")
    with_extra_rows(refresh, tmp_path / "first", **extra_rows).run()
    for file in refresh.warehouse.changes.files():
        Path(refresh.warehouse.changes.path, file).write_text("damaged for the test")
    add_status_change(15, 1, january(1, 12), "2")
    with_extra_rows(refresh, tmp_path / "second", **extra_rows).with_options(
        as_of=date(2024, 1, 7)
    ).run()
    last_days_df = refresh.warehouse.snapshot.read([date(2024, 1, 5), AS_OF])
    assert collect_sorted_rows(
        last_days_df.selectExpr("id", "day(date)", "status")
    ) == [
        (1, 5, "Closed"),
        (1, 6, "Doing"),
        (2, 5, "New"),
        (2, 6, "Closed"),
    ]


def test_jobs_per_chunk_do_not_grow_with_backlog(spark, awkward, target, monkeypatch):
    refresh = open_refresh(spark, awkward, target, SyncOptions(chunk_size=500))
    original_append = LoadedTable.append
    scheduler = spark._jsc.sc().dagScheduler()
    job_counts = []

    def append_spy(table, df):
        original_append(table, df)
        job_counts.append(scheduler.numTotalJobs())

    monkeypatch.setattr(LoadedTable, "append", append_spy)
    refresh.load_changes()
    jobs_per_chunk = [
        after - before for before, after in zip(job_counts, job_counts[1:])
    ]
    assert len(jobs_per_chunk) >= 3 and max(jobs_per_chunk) <= min(jobs_per_chunk) + 3


def test_chunks_do_not_rescan_source(refresh, monkeypatch):
    original_append = LoadedTable.append
    chunk_inputs = []

    def append_spy(table, df):
        chunk_inputs.append(set(df.inputFiles()))
        original_append(table, df)

    monkeypatch.setattr(LoadedTable, "append", append_spy)
    refresh.with_options(chunk_size=2).load_changes()
    source_files = {
        *refresh.tracker.journals.inputFiles(),
        *refresh.tracker.details.inputFiles(),
    }
    assert len(chunk_inputs) == 3 and all(
        files and source_files.isdisjoint(files) for files in chunk_inputs
    )


def test_loads_default_to_today_and_do_not_require_arrival_times(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(defaults, "_current", defaults.Defaults())
    tables = make_example_tables()
    tables["issues"].append(make_issue(3, datetime(2025, 6, 1), arrived_on=None))
    source_dir = write_extract(tmp_path, **tables)
    assert load_issues(spark, source_dir).count() == 3
    assert upsert_latest_state(spark, source_dir, earlier_runs=[AS_OF]).count() == 3


def test_deduplication_removes_only_exact_duplicates_and_skips_clean_partitions(
    refresh,
):
    refresh.run()
    table = refresh.warehouse.snapshot
    jan_3_df = table.read([date(2024, 1, 3)])
    jan_4_df = table.read([date(2024, 1, 4)])
    table.replace_days(jan_3_df.union(jan_3_df.withColumn("status", F.upper("status"))))
    expected = collect_sorted_rows(table.read())
    table.replace_days(jan_4_df.union(jan_4_df).union(jan_4_df.filter("id = 1")))
    report_df = repairs.deduplicate_snapshot(table).withColumn("date", F.day("date"))
    assert collect_sorted_rows(report_df) == [
        (2, 2, 2, False),
        (3, 4, 4, False),
        (4, 5, 2, True),
        (5, 2, 2, False),
    ]
    assert collect_sorted_rows(table.read()) == expected
    files = list_warehouse_files(refresh)
    assert repairs.deduplicate_snapshot(table).filter("rewritten").isEmpty()
    assert list_warehouse_files(refresh) == files


def test_catalog_copy_is_incremental(spark, refresh, complete, tmp_path):
    spark.sql(f"CREATE NAMESPACE copied_story LOCATION '{tmp_path}/catalog'")
    for day in (date(2024, 1, 3), AS_OF, AS_OF):
        refresh.with_options(as_of=day).run()
        copies = copy_to_catalog(refresh.warehouse, "copied_story", "orc")
    assert {name: collect_sorted_rows(df) for name, df in copies.items()} == complete
    refresh.warehouse.changes.replace(
        refresh.warehouse.changes.read().filter("id != 11")
    )
    with pytest.raises(ValueError, match="no longer agrees"):
        copy_to_catalog(refresh.warehouse, "copied_story", "orc")


def test_free_text_is_not_written_to_warehouse(loaded):
    assert PRIVATE_TEXT in str(collect_sorted_rows(loaded.tracker.details))
    assert PRIVATE_TEXT not in read_all_file_contents(
        Path(loaded.warehouse.issues.path).parent
    )


def test_snapshot_files_are_sorted_by_issue_id_descending(loaded):
    files = list(Path(loaded.warehouse.snapshot.path).rglob("*.parquet"))
    assert len(files) == len(loaded.warehouse.snapshot.days()) > 0
    for path in files:
        ids = pq.ParquetFile(path).read(["id"])["id"].to_pylist()
        assert ids == sorted(ids, reverse=True)


def test_warehouse_tables_can_be_queried_in_sql(spark, loaded, awkward):
    loaded.warehouse.create_views()
    snapshot_df = spark.sql("SELECT * FROM issuesbyday")
    assert_matches_sql(snapshot_df, awkward, build_query("daily_snapshot"))


@pytest.mark.parametrize(
    "report",
    [
        backlog.overdue_by_day,
        backlog.stale_issues,
        flow.reopen_rates,
        activity.state_at_journal,
    ],
)
def test_reports_from_warehouse_match_reference_sql(spark, loaded, awkward, report):
    result_df = report(spark, History(loaded.tracker, SAMPLE.as_of, loaded.warehouse))
    assert not any("journal" in Path(path).name for path in result_df.inputFiles())
    assert_matches_sql(result_df, awkward, build_query(report.__name__))
