"""Test that jobs shuffle only the rows they process, not whole tables. All data is synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from issuetrail.definitions import build_query
from issuetrail.operators import sizing
from issuetrail.plans import corrections, loads, repairs, snapshot
from issuetrail.sources.tables import DailyTable, LoadedTable
from issuetrail.sources.warehouse import high_water_mark, open_warehouse
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import (
    assert_matches_sql,
    read_raw_table,
    collect_sorted_rows,
)
from tests.support.extracts import write_extract
from tests.support.settings import NO_BROADCAST, session_settings
from tests.support.story import (
    AS_OF,
    make_detail,
    make_issue,
    january,
    make_journal,
    make_example_tables,
)

N_ISSUES = 5000
DELETABLE_TABLES = ("journals", "users", "projects")
FRESH_LOAD = ("published_issues", "published_changes", "daily_snapshot")


def make_large_tables():
    """Return the example tables plus `N_ISSUES` issues with one edit each."""
    tables = make_example_tables()
    ids = range(100, 100 + 37 * N_ISSUES, 37)
    tables["issues"] += [make_issue(n, january(1)) for n in ids]
    tables["journals"] += [make_journal(n, n, january(3)) for n in ids]
    tables["journal_details"] += [
        make_detail(10 * n, n, "status_id", "1", "2") for n in ids
    ]
    return tables


@pytest.fixture
def shuffled(spark):
    """Return a function that runs an action and counts its shuffle write records."""
    sc = spark._jsc.sc()

    def count_shuffle_records(action):
        first_job_id = sc.dagScheduler().numTotalJobs()
        action()
        sc.listenerBus().waitUntilEmpty()
        status_tracker = spark.sparkContext.statusTracker()
        jobs = map(
            status_tracker.getJobInfo,
            range(first_job_id, sc.dagScheduler().numTotalJobs()),
        )
        stage_ids = filter(
            status_tracker.getStageInfo,
            {stage for job in jobs for stage in job.stageIds},
        )
        return sum(
            sc.statusStore().lastStageAttempt(n).shuffleWriteRecords()
            for n in stage_ids
        )

    return count_shuffle_records


@pytest.fixture
def refresh(spark, tmp_path, target):
    source = write_extract(tmp_path / "source", **make_large_tables())
    return loads.prepare_refresh(spark, source, target, AS_OF)


@pytest.fixture
def sixty_days(spark, target):
    """Yield 60 daily partitions of 500 IDs plus a null, with one read task per file."""
    ids_df = spark.range(501).selectExpr(
        "nullif(id, 500) * 1009 - 7000 AS id", "'New' AS status"
    )
    dates_df = spark.range(60).selectExpr(
        "date_add(DATE '2024-01-20', int(id)) AS date"
    )
    table = DailyTable(spark, target, "id bigint, date date, status string")
    table.append(ids_df.crossJoin(dates_df).repartition("date"))
    with session_settings(
        spark, NO_BROADCAST | {"spark.sql.files.maxPartitionBytes": "1m"}
    ):
        yield table.read()


def test_deletion_shuffles_affected_rows_and_preserves_others(
    spark, tmp_path, target, shuffled
):
    tables = make_large_tables()
    later_tables = {f"{name}_later": tables[name] for name in DELETABLE_TABLES}
    later_tables["journals_later"] = tables["journals"][1:]
    source = write_extract(tmp_path / "source", **tables, **later_tables)
    report = []
    load_shuffle_records = shuffled(
        loads.prepare_refresh(spark, source, None, AS_OF).run
    )
    total_shuffle_records = shuffled(
        lambda: report.extend(
            collect_sorted_rows(
                corrections.apply_source_deletions(spark, source, target, AS_OF)
            )
        )
    )
    assert report == [
        ("changes", 10, 1, 0, 0),
        ("issues", 1, 0, 1, 0),
        ("issuesbyday", 1, 0, 2, 2),
    ]
    stored_tables = open_warehouse(spark, target).read()
    assert (
        stored_tables["issuesbyday"].filter(F.col("id") >= 100).count() == 5 * N_ISSUES
    )
    agg_shuffle_records = sum(
        shuffled(df.groupBy("id").count().collect) for df in stored_tables.values()
    )
    assert total_shuffle_records - load_shuffle_records - agg_shuffle_records < N_ISSUES


@pytest.mark.parametrize("table", DELETABLE_TABLES)
def test_deletion_propagates_to_all_affected_rows(spark, tmp_path, target, table):
    tables = make_edge_case_tables(seed=1)
    remaining = tables | {
        table: [row for n, row in enumerate(tables[table]) if n % 40 != 1]
    }
    later_tables = {f"{name}_later": remaining[name] for name in DELETABLE_TABLES}
    source = write_extract(tmp_path / "source", **tables, **later_tables)
    assert not corrections.apply_source_deletions(spark, source, target).isEmpty()
    cleaned_source = write_extract(tmp_path / "cleaned", **remaining)
    for stored_table, definition in zip(
        open_warehouse(spark, target).tables().values(), FRESH_LOAD
    ):
        assert_matches_sql(
            read_raw_table(stored_table), cleaned_source, build_query(definition)
        )


def test_repair_shuffles_little_beyond_stale_snapshot_detection(refresh, shuffled):
    refresh.run()
    tables = refresh.warehouse.tables().values()
    expected = [collect_sorted_rows(table.read()) for table in tables]
    for table in tables:
        table.replace(table.read().filter("id != 137"))
    assert shuffled(lambda: repairs.absorb_late_rows(refresh)) < 10 * N_ISSUES
    assert [collect_sorted_rows(table.read()) for table in tables] == expected


def test_totals_do_not_shuffle_each_id_per_day(sixty_days, shuffled):
    totals = []
    shuffle_records = shuffled(
        lambda: totals.extend(
            collect_sorted_rows(loads.compute_content_totals({"days": sixty_days}))
        )
    )
    assert totals == [("days", 60 * 501, 500, 499 * 1009 - 7000, 60 * 501 * len("New"))]
    assert shuffle_records < 3 * 501


def test_long_intervals_are_shuffled_once_per_month_and_written_by_small_tasks(
    spark, target, shuffled, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_TASK_BYTES", 40_000)
    bounds = ("DATE '2024-01-03' AS valid_from", "DATE '2024-03-04' AS valid_to")
    intervals_df = spark.range(1000).selectExpr("id", *bounds)
    table = DailyTable(spark, target, "id bigint, date date")
    assert shuffled(lambda: snapshot.write_snapshot(intervals_df, table)) < 3 * 1000
    assert len(table.days()) == 61
    assert table.read().count() == table.read().distinct().count() == 61 * 1000
    rows_by_task = Counter()
    for file in (Path(target, file) for file in table.files()):
        rows_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert max(rows_by_task.values()) < 600


def test_summary_does_not_shuffle_each_id_per_file(sixty_days, shuffled):
    summary = []
    shuffle_records = shuffled(
        lambda: summary.extend(
            collect_sorted_rows(loads.warehouse_summary({"days": sixty_days}))
        )
    )
    assert [row[2:] for row in summary] == [(501, 500, 499 * 1009 - 7000)] * 60
    assert shuffle_records < 10 * 501


def test_catch_up_without_new_changes_reuses_materialized_log(refresh, target):
    capped_refresh = refresh.with_options(max_days=1)
    capped_refresh.run()
    log_files = set(Path(target, "_work", "folded-log").iterdir())
    while capped_refresh.extend_snapshot().written_through:
        assert set(Path(target, "_work", "folded-log").iterdir()) == log_files
    issues_df, changes_df, snapshot_df = refresh.warehouse.read().values()
    expected_df = snapshot.issues_by_day(issues_df, changes_df, None, january(5).date())
    assert collect_sorted_rows(snapshot_df) == collect_sorted_rows(expected_df)


def test_compaction_merges_adjacent_batches_without_shuffle(spark, target, shuffled):
    table = LoadedTable(spark, target, "id bigint, value string")
    for start in range(0, 6000, 1000):
        table.append(
            spark.range(start, start + 1000, 1, 1).selectExpr("*", "md5(hex(id)) value")
        )
    expected_rows = collect_sorted_rows(table.read())
    target_file_bytes = 2 * max(
        Path(target, file).stat().st_size for file in table.files()
    )
    assert shuffled(lambda: table.compact(target_file_bytes)) == 0
    ids_by_file = [
        sorted(pq.read_table(Path(target, file))["id"].to_pylist())
        for file in table.files()
    ]
    assert ids_by_file == [
        list(range(start, start + 2000)) for start in (0, 2000, 4000)
    ]
    assert (collect_sorted_rows(read_raw_table(table)), high_water_mark(table)) == (
        expected_rows,
        5999,
    )
