"""Live tables do not depend on arrival order, batch boundaries or failures."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from issuetrail.definitions import build_query
from issuetrail.schemas import TRACKER_SCHEMAS
from issuetrail.sources.tables import Table
from issuetrail.sources.tracker import Tracker
from issuetrail.streaming import activity, changes, state
from issuetrail.streaming.activity import LiveActivityWindows, LiveSessions
from issuetrail.streaming.changes import LiveChanges
from issuetrail.streaming.live_table import read_inbox
from issuetrail.streaming.state import LiveSnapshot, LiveStatusBoard
from tests.support.awkward import PRIVATE_TEXT
from tests.support.compare import (
    assert_matches_sql,
    read_all_file_contents,
    collect_sorted_rows,
)
from tests.support.extracts import write_extract
from tests.support.sample import SAMPLE
from tests.support.story import make_journal, make_example_tables

LIVE_TABLES = {
    "published_changes": lambda tracker, folder: LiveChanges(
        tracker, folder, SAMPLE.as_of
    ),
    "daily_snapshot": lambda tracker, folder: LiveSnapshot(
        tracker, folder, SAMPLE.as_of
    ),
    "status_board": LiveStatusBoard,
    "activity_windows": LiveActivityWindows,
    "user_sessions": lambda tracker, folder: LiveSessions(tracker.spark, folder),
}
JOBS = {
    changes.stream_changes: "published_changes",
    changes.stream_change_log_join: "matched_details",
    changes.stream_change_dump: "standing_change_lines",
    state.stream_issues_by_day: "daily_snapshot",
    state.stream_status_board: "status_board",
    activity.stream_activity_windows: "activity_windows",
    activity.stream_user_sessions: "user_sessions",
}


def crash_after_each_commit(monkeypatch):
    commit = Table._commit

    def commit_and_die(table, *write):
        commit(table, *write)
        raise OSError("made-up outage")

    monkeypatch.setattr(Table, "_commit", commit_and_die)


def retry_until_success(step, *arguments):
    for _ in range(10):
        with suppress(OSError):
            return step(*arguments)
    pytest.fail("retrying makes no progress")


@pytest.mark.parametrize("defined_by", LIVE_TABLES)
def test_shuffled_batches_that_die_after_every_write_count_once(
    spark, awkward, target, monkeypatch, defined_by
):
    tracker = Tracker(spark, awkward)
    live = LIVE_TABLES[defined_by](tracker, target)
    crash_after_each_commit(monkeypatch)
    retry_until_success(live.load_static_rows)
    for number in (1, 0):
        in_batch = F.pmod(F.xxhash64("id"), F.lit(2)) == number
        batch = live.prepare(tracker.table("journals").filter(in_batch))
        retry_until_success(live.apply, batch, f"batch-{number}")
    assert_matches_sql(live.read(), awkward, build_query(defined_by))


def test_jobs_that_die_with_input_pending_are_called_again_and_keep_no_prose(
    spark, awkward, tmp_path, monkeypatch
):
    commit = Table._commit
    doomed = {str(tmp_path / job.__name__) for job in JOBS}

    def die_once_in_the_second_batch(table, write, parts, replaced, tag=""):
        commit(table, write, parts, replaced, tag)
        folder = table.path.rpartition("/")[0]
        if tag == "batch-1" and folder in doomed:
            doomed.remove(folder)
            raise OSError("made-up outage")

    def stop_and_resume(job):
        target = str(tmp_path / job.__name__)
        with pytest.raises(StreamingQueryException, match="outage"):
            job(spark, awkward, target)
        for _ in range(2):
            assert_matches_sql(
                job(spark, awkward, target), awkward, build_query(JOBS[job])
            )

    monkeypatch.setattr(Table, "_commit", die_once_in_the_second_batch)
    with ThreadPoolExecutor() as pool:
        list(pool.map(stop_and_resume, JOBS))
    assert PRIVATE_TEXT not in read_all_file_contents(tmp_path)


def test_a_later_call_streams_the_rows_that_the_extract_has_gained(
    spark, tmp_path, target
):
    tables = make_example_tables()
    for name, journals in (
        ("first", tables["journals"][1:2]),
        ("second", tables["journals"]),
    ):
        source = write_extract(tmp_path / name, **{**tables, "journals": journals})
        matches = changes.stream_change_log_join(spark, source, target)
    assert collect_sorted_rows(matches.select("detail_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_a_failed_stream_resumes_in_bounded_batches(
    spark, awkward, tmp_path, monkeypatch
):
    tracker = Tracker(spark, awkward)
    inbox = str(tmp_path / "inbox")
    tracker.table("journals").repartition(3, "id").write.parquet(inbox)
    stream = read_inbox(spark, inbox, TRACKER_SCHEMAS["journals"], max_bytes=1)
    live = LiveActivityWindows(tracker, str(tmp_path / "live"))
    with monkeypatch.context() as outage, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        crash_after_each_commit(outage)
        live.follow(stream).awaitTermination()
    resumed = live.follow(stream)
    resumed.awaitTermination()
    assert [progress.batchId for progress in resumed.recentProgress] == [0, 1, 2]
    assert_matches_sql(live.read(), awkward, build_query("activity_windows"))


def test_a_running_stream_sees_details_that_were_added_after_its_start(
    spark, tmp_path, target
):
    tables = make_example_tables()
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    tracker = Tracker(spark, write_extract(tmp_path / "source"))
    live = LiveChanges(tracker, target)
    stream = read_inbox(spark, str(inbox), TRACKER_SCHEMAS["journals"])
    query = live.follow(stream, processingTime="100 milliseconds")
    try:
        for journal_id in (10, 12):
            details = [
                row
                for row in tables["journal_details"]
                if row["journal_id"] <= journal_id
            ]
            write_extract(tmp_path / "source", **{**tables, "journal_details": details})
            arrived = (
                tracker.reopened().table("journals").filter(F.col("id") == journal_id)
            )
            arrived.write.parquet(f"{inbox}/{journal_id}")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(live.read().select("detail_id")) == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_a_live_snapshot_goes_on_with_new_days_and_new_issues(spark, awkward, target):
    tracker = Tracker(spark, awkward)
    earlier = LiveSnapshot(tracker, target, SAMPLE.earlier_runs[0])
    earlier.load_static_rows()
    earlier.apply(earlier.prepare(tracker.table("journals")), "batch-0")
    later = LiveSnapshot(tracker, target, SAMPLE.as_of)
    later.load_static_rows()
    assert_matches_sql(later.read(), awkward, build_query("daily_snapshot"))


def test_a_status_board_takes_in_new_issues_at_each_start(spark, tmp_path, target):
    for n_issues in (1, 2, 2):
        tables = {
            **make_example_tables(),
            "issues": make_example_tables()["issues"][:n_issues],
        }
        board = LiveStatusBoard(
            Tracker(spark, write_extract(tmp_path, **tables)), target
        )
        board.load_static_rows()
    assert collect_sorted_rows(board.read()) == [("Closed", 1, 0), ("New", 1, 0)]


def test_a_late_journal_joins_two_sessions_across_midnight(spark, target):
    live = LiveSessions(spark, target)
    middle = datetime(2024, 1, 8)
    gap = timedelta(minutes=30)

    def deliver(tag, *times):
        rows = [make_journal(1, 1, time) for time in times]
        live.apply(
            live.prepare(spark.createDataFrame(rows, TRACKER_SCHEMAS["journals"])), tag
        )

    deliver("first", middle - gap, middle + gap)
    assert live.read().count() == 2
    deliver("late", middle)
    assert collect_sorted_rows(live.read()) == [(1, middle - gap, middle + gap, 3, 0)]
