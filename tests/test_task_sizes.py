"""Tests that large jobs limit task size and shuffle volume. All text values are synthetic."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from issuetrail.attributes import ASSIGNEE, PROJECT
from issuetrail.definitions import build_query
from issuetrail.models.patterns import unusual_editing
from issuetrail.operators import sizing
from issuetrail.operators.differences import (
    find_differing_ids,
    filter_by_ids,
    split_candidates,
)
from issuetrail.operators.names import resolve_values
from issuetrail.operators.skew import fits_broadcast
from issuetrail.operators.spans import cluster_by_week, explode_spans_to_days
from issuetrail.plans import corrections, loads, repairs, snapshot
from issuetrail.plans.catalog import register_tables
from issuetrail.quality.loads import detect_warehouse_drift
from issuetrail.sources.scratch import materialize
from issuetrail.sources.tables import DailyTable
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.extracts import write_extract
from tests.support.settings import session_settings
from tests.support.story import AS_OF, make_issue, january, make_example_tables

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def shuffles_of(spark, capsys):
    def get_shuffles(df):
        capsys.readouterr()
        df.explain()
        return re.findall(
            r"\bExchange (.*)", re.sub(r"#\d+L?", "", capsys.readouterr().out)
        )

    return get_shuffles


@pytest.fixture
def shuffles_written(shuffles_of, monkeypatch):
    """Record the shuffles in the query plan of every subsequent Parquet write."""
    original_parquet = DataFrameWriter.parquet
    shuffles = []

    def parquet_spy(writer, *args, **kwargs):
        shuffles.extend(shuffles_of(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return shuffles


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "MAX_TASK_BYTES", 20_000)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    tables = make_example_tables()
    tables["issues"] += [
        make_issue(n, january(1 + n % 4, n % 24)) for n in range(3, 60)
    ]
    return write_extract(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def refresh(spark, source, target):
    return loads.prepare_refresh(spark, source, target, AS_OF)


def test_snapshot_tasks_are_small_enough_to_sort_in_memory(spark):
    spans_df = spark.range(3000).selectExpr(
        "id",
        "repeat('x', 1000) AS status",
        "DATE '2024-01-01' AS valid_from",
        "DATE '2024-03-11' AS valid_to",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}
    ):
        daily_df = explode_spans_to_days(cluster_by_week(spans_df))
        partition_sizes = [
            n for _, n in daily_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 3000 * 70
    assert max(partition_sizes) * 1000 <= 32 << 20


def test_all_loads_use_zstd_compression(refresh):
    loads.run_schedule(refresh, [date(2024, 1, 3)])
    for table in refresh.warehouse.tables().values():
        footers = [pq.read_metadata(Path(table.path, file)) for file in table.files()]
        codecs = {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }
        assert codecs == {"ZSTD"}


def test_separately_broadcast_lookups_do_not_shuffle_change_log(spark, shuffles_of):
    def make_lookup_df(prefix):
        return materialize(
            spark.range(2000).selectExpr("id", f"'{prefix}' || id AS name")
        )

    lookups = {PROJECT: make_lookup_df("p"), ASSIGNEE: make_lookup_df("u")}
    key_expr = "element_at(array('project_id', 'assigned_to_id', 'other'), int(id % 3 + 1)) AS prop_key"
    columns = ("id AS detail_id", "'attr' AS property", key_expr, "string(id) AS value")
    details_df = materialize(spark.range(30_000).selectExpr(*columns))
    for threshold in range(10_000, 100_000, 2_000):
        with session_settings(spark, {BROADCAST_THRESHOLD_SETTING: threshold}):
            if all(map(fits_broadcast, lookups.values())):
                break
    with session_settings(spark, {BROADCAST_THRESHOLD_SETTING: threshold}):
        resolved_df = resolve_values(details_df, lookups, ["value"]).select(
            "detail_id", "value"
        )
        assert shuffles_of(resolved_df) == []
        actual = collect_sorted_rows(resolved_df.filter("detail_id IN (3, 4, 5, 2001)"))
    assert actual == [(3, "p3"), (4, "u4"), (5, "5"), (2001, None)]


def test_summary_counts_distinct_ids_exactly_without_shuffling_each_id_date_pair(
    spark, shuffles_of
):
    early_date = date(1969, 12, 31)
    late_date = date(2024, 1, 7)
    rows = [(row_id, AS_OF) for row_id in (None, -1, 7, 7)] + [
        (7, late_date),
        (7, None),
        (None, early_date),
    ]
    summary_df = loads.warehouse_summary(
        {"days": spark.createDataFrame(rows, "id long, date date")}
    )
    assert not any(
        "table_name" in shuffle and " id" in shuffle
        for shuffle in shuffles_of(summary_df)
    )
    assert any(
        shuffle.startswith("hashpartitioning(id,")
        for shuffle in shuffles_of(summary_df)
    )
    assert collect_sorted_rows(summary_df.drop("table_name")) == [
        (None, 1, 1, 7),
        (early_date, 1, 0, None),
        (AS_OF, 4, 2, 7),
        (late_date, 1, 1, 7),
    ]


def test_resumed_snapshot_is_range_partitioned_by_issue_id(refresh, tiny_tasks):
    refresh.with_options(max_days=2).run()
    refresh.extend_snapshot()
    files = Path(refresh.warehouse.snapshot.path, "date=2024-01-05").glob("*.parquet")
    id_ranges = sorted(
        (pq.read_table(file)["id"].to_pylist() for file in files), reverse=True
    )
    assert len(id_ranges) > 1
    assert sum(id_ranges, []) == list(range(59, 0, -1))


def test_interrupted_write_of_split_weeks_recovers_without_loss_or_duplicates(
    refresh, tiny_tasks, monkeypatch
):
    def fail_commit(*args):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(DailyTable, "_commit", fail_commit)
        refresh.run()
    table = refresh.warehouse.snapshot
    assert table.is_empty()
    refresh.run()
    issues_df, changes_df, snapshot_df = refresh.warehouse.read().values()
    assert collect_sorted_rows(snapshot_df) == collect_sorted_rows(
        snapshot.issues_by_day(issues_df, changes_df, None, date(2024, 1, 5))
    )
    assert len(table.files()) > len(table.days())


def test_prefilter_prunes_most_rows_before_shuffle_when_ids_exceed_broadcast_threshold(
    spark,
):
    df = spark.range(-50_000, 50_000).union(spark.sql("SELECT NULL"))
    ids_df = materialize(df.filter("id % 20 = 0"))
    with session_settings(spark, {BROADCAST_THRESHOLD_SETTING: "16k"}):
        assert not fits_broadcast(ids_df)
        n_candidates, n_pruned = (
            split_df.count() for split_df in split_candidates(df, ids_df)
        )
        assert collect_sorted_rows(filter_by_ids(df, ids_df)) == collect_sorted_rows(
            ids_df
        )
    assert n_candidates + n_pruned == 100_001 and n_candidates < 10_000


def test_late_row_repair_compares_snapshots_with_explicit_partition_count(
    refresh, shuffles_written
):
    assert (
        repairs.absorb_late_rows(refresh).count()
        == refresh.warehouse.snapshot.read().count()
    )
    id_date_shuffles = [
        shuffle
        for shuffle in shuffles_written
        if shuffle.startswith("hashpartitioning(id, date")
    ]
    assert id_date_shuffles and all(
        "REPARTITION_BY_NUM" in shuffle for shuffle in id_date_shuffles
    )


def test_export_of_split_weeks_is_globally_sorted_without_checkpointing(
    spark, awkward, target, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_TASK_BYTES", 300_000)
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    exported_df = snapshot.deliver_snapshot(spark, awkward, target)
    assert_matches_sql(exported_df, awkward, build_query("ordered_snapshot"))
    files = sorted(Path(target).glob("part-*"))
    row_numbers = [
        row_no for file in files for row_no in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert row_numbers == list(range(1, exported_df.count() + 1))
    assert len(files) > len(snapshot.collect_dates(exported_df))
    with pytest.raises(FileExistsError):
        snapshot.deliver_snapshot(spark, awkward, target)


def test_deduplication_reuses_output_range_partitioning(refresh, shuffles_written):
    refresh.run()
    table = refresh.warehouse.snapshot
    expected = collect_sorted_rows(table.read())
    table.append(table.read([date(2024, 1, 5)]))
    shuffles_written.clear()
    report_df = repairs.deduplicate_snapshot(table)
    assert collect_sorted_rows(report_df.filter("rewritten")) == [
        (date(2024, 1, 5), 118, 59, True)
    ]
    assert collect_sorted_rows(table.read()) == expected
    assert not any("status" in shuffle for shuffle in shuffles_written)


def test_diff_distinguishes_triplicate_rows_from_single_rows(spark):
    reference_df = spark.createDataFrame(
        [(1, "a"), (2, None), (3, "c")], "id long, status string"
    )
    stored_df = spark.createDataFrame(
        [(1, "a")] * 3 + [(2, ""), (3, "c")], reference_df.schema
    )
    assert collect_sorted_rows(find_differing_ids(stored_df, reference_df)) == [
        (1,),
        (2,),
    ]


def test_rename_avoids_global_sort_and_preserves_anomalous_rows_of_other_issues(
    refresh, shuffles_written
):
    refresh.run()
    table = refresh.warehouse.snapshot
    anomalous_df = table.read().filter("id = 5").withColumn("status", F.lit("Edited"))
    table.append(anomalous_df.union(anomalous_df))
    renamed_df = table.read().replace("Ops Team", "Platform Team", "assigned_to")
    expected = collect_sorted_rows(renamed_df)
    users_df = refresh.tracker.table("users")
    tracker = refresh.tracker.with_tables(
        users=users_df.replace("Ops Team", "Platform Team")
    )
    shuffles_written.clear()
    corrections_by_table = corrections.correct_stored_rows(
        replace(refresh, tracker=tracker)
    )
    assert collect_sorted_rows(
        corrections_by_table["issuesbyday"].groupBy("stored.id").count()
    ) == [(2, 4)]
    assert collect_sorted_rows(table.read()) == expected
    assert not any(
        shuffle.startswith("rangepartitioning") for shuffle in shuffles_written
    )


def test_deletion_preserves_snapshot_keys_without_shuffling_by_date(
    refresh, shuffles_written, spark
):
    refresh.run()
    table = refresh.warehouse.snapshot
    table.replace_days(table.read().filter("id != 1 OR day(date) != 3"))
    expected_keys = collect_sorted_rows(table.read().select("id", "date"))
    journals_df = refresh.tracker.table("journals").filter("id != 10")
    refresh_after_delete = replace(
        refresh, tracker=refresh.tracker.with_tables(journals=journals_df)
    )
    shuffles_written.clear()
    with session_settings(spark, {BROADCAST_THRESHOLD_SETTING: "256"}):
        corrections_df = corrections.correct_stored_rows(refresh_after_delete)[
            "issuesbyday"
        ]
    assert collect_sorted_rows(
        corrections_df.selectExpr("stored.id", "day(fresh.date)", "fresh.status")
    ) == [(1, 2, "Doing")]
    assert collect_sorted_rows(table.read().select("id", "date")) == expected_keys
    assert not any(re.search(r"\bdate\b", shuffle) for shuffle in shuffles_written)


def test_repair_of_split_weeks_is_fully_visible_to_sql_readers(
    spark, refresh, tiny_tasks
):
    table_name = register_tables(refresh.warehouse, None)["issuesbyday"]
    revised_df = repairs.absorb_late_rows(refresh).drop("revision")
    table = refresh.warehouse.snapshot
    assert collect_sorted_rows(
        spark.table(table_name).select(*revised_df.columns)
    ) == collect_sorted_rows(revised_df)
    assert len(table.files()) > len(table.days())


def test_drift_detection_sums_hashes_of_both_sides_in_one_aggregation(refresh, capsys):
    refresh.run()
    drift_df = detect_warehouse_drift(refresh)
    drift_df.explain()
    partial_sum_counts = {
        line.count("partial_sum(") for line in capsys.readouterr().out.splitlines()
    }
    assert partial_sum_counts == {0, 9}
    assert drift_df.isEmpty()


def test_edits_are_grouped_with_explicit_partition_count(
    spark, tmp_path, shuffles_written
):
    journals = [
        {**make_example_tables()["journals"][0], "id": n} for n in range(100, 600)
    ]
    source_dir = write_extract(
        tmp_path, **make_example_tables() | {"journals": journals}
    )
    assert collect_sorted_rows(
        unusual_editing(spark, source_dir).select("user", "n_journals")
    ) == [("ann", 500)]
    assert any(
        re.match(r"hashpartitioning\(id, .*BY_NUM", shuffle)
        for shuffle in shuffles_written
    )
