"""End-to-end tests for the command-line interface."""

import shlex

import pytest

from issuetrail.cli import main
from issuetrail.sources.tracker import Tracker
from issuetrail.streaming.state import LiveStatusBoard
from tests.support.compare import collect_sorted_rows
from tests.support.databases import create_database_from_extract
from tests.support.extracts import write_extract
from tests.support.story import AS_OF, make_example_tables


@pytest.fixture
def source(tmp_path):
    return write_extract(tmp_path / "source", **make_example_tables())


@pytest.fixture
def run(spark, source, capsys):
    def run_command(command):
        main([*shlex.split(command), "--source", source, "--as-of", str(AS_OF)])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    "line",
    [
        "",
        "sync --source a",
        "sync --source a --target b --max-issues many",
        "report what",
    ],
)
def test_invalid_arguments_exit_with_usage_error(line):
    with pytest.raises(SystemExit) as exc_info:
        main(shlex.split(line))
    assert exc_info.value.code == 2


def test_sync_status_repair_and_report_end_to_end(spark, run, target, tmp_path):
    assert "started at 0, wrote through 11" in run(
        f"sync --target {target} --max-changes 2"
    )
    assert "|2|11|2024-01-04|0|4|" in run(f"status --target {target} --drift").replace(
        " ", ""
    )
    assert "issues: started at 2, no work" in run(f"sync --target {target}")
    assert "true" not in run(f"repair repeated-rows --target {target}")

    run(
        f"report daily_status_counts --warehouse {target} --output {tmp_path}/counts --format csv"
    )
    counts_df = spark.read.csv(f"{tmp_path}/counts", header=True).filter(
        "date = '2024-01-05'"
    )
    assert collect_sorted_rows(counts_df.drop("date")) == [
        ("Closed", "1", "0.5"),
        ("New", "1", "0.5"),
    ]


def test_extract_sync_and_publish_from_jdbc_source(spark, source, target, tmp_path):
    (tmp_path / "jdbc.json").write_text('{"fetchsize": "2"}')
    jdbc_args = [
        "--source",
        create_database_from_extract(spark, source),
        "--jdbc-options",
        f"{tmp_path}/jdbc.json",
    ]
    main(["extract", *jdbc_args, "--target", f"{tmp_path}/extract"])
    assert Tracker(spark, f"{tmp_path}/extract").details.count() == 5

    main(["sync", *jdbc_args, "--target", target, "--as-of", str(AS_OF)])
    spark.sql(f"CREATE NAMESPACE from_shell LOCATION '{tmp_path}/catalog'")
    main(["publish", "--target", target, "--namespace", "from_shell"])
    assert spark.table("from_shell.issuesbyday").count() == 8


def test_report_fails_for_missing_warehouse(run, target):
    with pytest.raises(FileNotFoundError):
        run(f"report daily_status_counts --warehouse {target}")


def test_follow_ingests_new_journals_incrementally(
    spark, run, source, target, tmp_path
):
    tracker = Tracker(spark, source)
    inbox = tmp_path / "inbox"
    for journal_id, status in ((10, "Doing"), (12, "Closed")):
        tracker.table("journals").filter(f"id = {journal_id}").write.parquet(
            f"{inbox}/{journal_id}"
        )
        run(f"follow status-board --inbox {inbox} --target {target}")
        assert collect_sorted_rows(LiveStatusBoard(tracker, target).read()) == [
            (status, 1, 1),
            ("New", 1, 0),
        ]
