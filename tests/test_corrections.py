"""Test that the warehouse matches a fresh load after renames, deletions and rewritten dumps."""

from datetime import date

import pytest

from issuetrail.definitions import build_query
from issuetrail.exchange.warehouse import DumpWarehouse
from issuetrail.plans.corrections import apply_source_deletions, refresh_stored_names
from issuetrail.schemas import DUMP_LINES_SCHEMA
from issuetrail.sources.tables import LoadedTable
from issuetrail.sources.warehouse import open_warehouse
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import (
    assert_matches_sql,
    read_raw_table,
    collect_sorted_rows,
)
from tests.support.extracts import write_extract
from tests.support.story import AS_OF, make_example_tables

FRESH_LOAD = ("published_issues", "published_changes", "daily_snapshot")


def test_refreshing_swapped_names_is_idempotent(spark, tmp_path, target):
    tables = make_example_tables()
    tables["users_later"] = [{"id": 1, "login": "Ops Team"}, {"id": 2, "login": "ann"}]
    source = write_extract(tmp_path / "source", **tables)
    report_df = refresh_stored_names(spark, source, target, AS_OF)
    assert collect_sorted_rows(
        report_df.filter("column_name NOT IN ('user', 'author')")
    ) == [
        ("changes", 11, "value", "Ops Team", "ann", 1),
        ("changes", 12, "old_value", "ann", "Ops Team", 1),
        ("issues", 1, "assigned_to", "ann", "Ops Team", 1),
        ("issues", 2, "assigned_to", "Ops Team", "ann", 1),
        ("issuesbyday", 1, "assigned_to", "ann", "Ops Team", 4),
        ("issuesbyday", 2, "assigned_to", "Ops Team", "ann", 4),
    ]
    assert refresh_stored_names(spark, source, target, AS_OF).isEmpty()


def test_journal_deletion_recomputes_initial_values_and_snapshots(
    spark, tmp_path, target
):
    tables = make_example_tables()
    tables |= {f"{name}_later": tables[name] for name in ("users", "projects")}
    source = write_extract(
        tmp_path / "source", **tables, journals_later=tables["journals"][1:]
    )
    assert collect_sorted_rows(
        apply_source_deletions(spark, source, target, AS_OF)
    ) == [
        ("changes", 10, 1, 0, 0),
        ("issues", 1, 0, 1, 0),
        ("issuesbyday", 1, 0, 2, 2),
    ]


def test_deletions_resume_after_failure_between_tables(
    spark, tmp_path, target, monkeypatch
):
    tables = make_edge_case_tables(seed=1)
    remaining = {name: tables[name][::2] for name in ("journals", "users", "projects")}
    later_tables = {f"{name}_later": rows for name, rows in remaining.items()}
    source = write_extract(tmp_path / "source", **tables, **later_tables)
    original_rewrite = LoadedTable.rewrite

    def fail_on_changes_rewrite(table, files, *args):
        if files and table.path.endswith("changes"):
            raise OSError("made-up outage")
        original_rewrite(table, files, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(LoadedTable, "rewrite", fail_on_changes_rewrite)
        apply_source_deletions(spark, source, target)
    retry_report_df = apply_source_deletions(spark, source, target)
    assert collect_sorted_rows(retry_report_df.select("table_name").distinct()) == [
        ("changes",)
    ]
    cleaned_source = write_extract(tmp_path / "cleaned", **tables | remaining)
    for table, definition in zip(
        open_warehouse(spark, target).tables().values(), FRESH_LOAD
    ):
        assert_matches_sql(
            read_raw_table(table), cleaned_source, build_query(definition)
        )


def test_rewritten_dumps_insert_update_and_delete_snapshot_rows(spark, target):
    def make_dump(batch_id, *rows):
        dump_rows = [
            (batch_id, line_no, None, "\t".join(row))
            for line_no, row in enumerate(rows, 1)
        ]
        return spark.createDataFrame(dump_rows, DUMP_LINES_SCHEMA)

    def make_issue(issue_id, day):
        return (
            issue_id,
            "Bug",
            "Core",
            "Low",
            "New",
            *["NULL"] * 4,
            f"2024-01-0{day} 00:00:00",
        )

    def make_done_change(issue_id):
        return (
            "5",
            issue_id,
            "ann",
            "",
            "attr",
            "status",
            "RG9uZQ==",
            "",
            "2024-01-03 00:00:00",
        )

    warehouse = DumpWarehouse(spark, target)
    warehouse.receive(
        make_dump(1, make_issue("1", 1), make_issue("2", 3)),
        make_dump(1, make_done_change("2")),
        date(2024, 1, 4),
    )
    for _ in range(2):
        warehouse.receive(
            make_dump(2, make_issue("1", 2)),
            make_dump(2, make_done_change("1")),
            date(2024, 1, 5),
        )
        assert collect_sorted_rows(
            read_raw_table(warehouse.snapshot).selectExpr("id", "day(date)", "status")
        ) == [
            (1, 2, "New"),
            (1, 3, "Done"),
            (1, 4, "Done"),
            (2, 3, "New"),
            (2, 4, "New"),
        ]
    assert warehouse.snapshot.days()[0] == date(2024, 1, 2)
