"""Test reading tracker tables over JDBC and copying the warehouse to a database."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from issuetrail.plans.catalog import copy_to_catalog
from issuetrail.plans.exports import export_changes, export_issues
from issuetrail.plans.options import SyncOptions
from issuetrail.plans.sync import open_refresh, sync
from issuetrail.schemas import TRACKER_SCHEMAS
from issuetrail.sources.database import (
    Database,
    RemoteTable,
    summarize_extract,
    extract_tables,
    jdbc_scan,
)
from issuetrail.sources.tracker import Tracker
from tests.support.awkward import PRIVATE_TEXT
from tests.support.compare import read_all_file_contents, collect_sorted_rows
from tests.support.databases import create_database_from_extract, create_empty_database
from tests.support.extracts import write_extract
from tests.support.sample import SAMPLE
from tests.support.story import AS_OF, make_example_tables

JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


@pytest.fixture(scope="module")
def database(spark, awkward):
    return Database(
        create_database_from_extract(spark, awkward),
        max_connections=5,
        min_rows_per_connection=20,
    )


def test_extract_preserves_rows_and_balances_jdbc_partitions(
    spark, awkward, database, target
):
    source = Tracker(spark, awkward)
    partition_counts_df = (
        jdbc_scan(spark, database, "journals").groupBy(F.spark_partition_id()).count()
    )
    assert [n for _, n in collect_sorted_rows(partition_counts_df)] == [
        pytest.approx(421, abs=40)
    ] * 5
    extracted = extract_tables(spark, database, target)
    for table in TRACKER_SCHEMAS:
        assert collect_sorted_rows(extracted.table(table)) == collect_sorted_rows(
            source.table(table)
        )
    assert ("trackers", 3, 3, 0, len("BugÉtude".encode())) in collect_sorted_rows(
        summarize_extract(extracted)
    )


def test_incremental_refresh_extracts_only_required_rows(
    spark, awkward, database, target
):
    previous_run = date(2024, 4, 10)
    sync(
        spark,
        awkward,
        target,
        SyncOptions(previous_run, max_days=0, arrived_before=previous_run),
    )
    refresh = open_refresh(
        spark, database, target, SyncOptions(SAMPLE.as_of, max_days=0)
    )
    full_source = Tracker(spark, awkward)
    assert refresh.tracker.journals.count() < full_source.journals.count() / 2
    for stage, export in zip(refresh.run(), (export_issues, export_changes)):
        appended_df = refresh.warehouse.read()[stage.name].filter(
            F.col("id") > stage.started_at
        )
        assert (
            collect_sorted_rows(appended_df)
            == collect_sorted_rows(export(full_source, SAMPLE.as_of, stage.started_at))
            != []
        )


@pytest.mark.parametrize("scope", [("platform", "platform-legacy"), ("", "storefront")])
def test_capped_refresh_stages_pages_without_private_text(
    spark, awkward, database, tmp_path, scope
):
    options = SyncOptions(
        SAMPLE.as_of, *scope, max_issues=5, max_changes=400, chunk_size=250
    )
    remote = open_refresh(spark, database, f"{tmp_path}/remote", options)
    local = open_refresh(spark, awkward, f"{tmp_path}/local", options)
    assert remote.run() == local.run()
    stored_tables = remote.warehouse.read()
    for name, df in local.warehouse.read().items():
        assert collect_sorted_rows(stored_tables[name]) == collect_sorted_rows(df)

    assert remote.tracker.issues.count() == 5
    initial_state_journals_df = remote.tracker.journals.join(
        stored_tables["changes"], "id", "left_anti"
    )
    assert (
        initial_state_journals_df.select("issue_id")
        .subtract(stored_tables["issues"].select("id"))
        .isEmpty()
    )
    assert PRIVATE_TEXT not in read_all_file_contents(remote.tracker.folder)


def test_large_table_is_read_in_batches_of_bounded_partitions(spark, database):
    journals = RemoteTable(
        spark, replace(database, max_rows_per_connection=300), "journals"
    )
    batches = [
        collect_sorted_rows(df.groupBy(F.spark_partition_id()).count())
        for df in journals.turns()
    ]
    assert list(map(len, batches)) == [5, 3]
    assert max(n for batch in batches for _, n in batch) == 300


def test_columns_resolve_case_insensitively_and_missing_columns_are_null(spark):
    url = create_empty_database(spark)
    spark.sql("SELECT 'High' AS NAME, 1 AS other, 3 AS ID").write.jdbc(
        url, "enumerations"
    )
    assert collect_sorted_rows(jdbc_scan(spark, Database(url), "enumerations")) == [
        (3, "High", None, None)
    ]


def test_copies_warehouse_to_jdbc_catalog(spark, tmp_path, target):
    spark.conf.set("spark.sql.catalog.remote", JDBC_CATALOG)
    spark.conf.set("spark.sql.catalog.remote.url", create_empty_database(spark))
    spark.conf.set("spark.sql.catalog.remote.preferTimestampNTZ", "true")
    source = write_extract(tmp_path / "story", **make_example_tables())
    for as_of in (date(2024, 1, 3), AS_OF):
        refresh = open_refresh(spark, source, target, SyncOptions(as_of))
        refresh.run()
        copies = copy_to_catalog(refresh.warehouse, "remote.APP", table_format=None)
    for name, df in refresh.warehouse.read().items():
        assert collect_sorted_rows(copies[name]) == collect_sorted_rows(df)


def test_repr_omits_credentials():
    # Dummy password for this test.
    database = Database(
        "jdbc:example://host?password=opensesame", {"password": "opensesame"}
    )
    assert "opensesame" not in repr(database)
