"""Tests for table storage and scratch space."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from issuetrail.sources.filesystem import Folder
from issuetrail.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)
from issuetrail.sources.tables import DailyTable, LoadedTable, UpsertTable, Table
from issuetrail.sources.warehouse import high_water_mark
from tests.support.compare import read_raw_table, collect_sorted_rows

SCHEMA = "id bigint, part int"
DAILY_SCHEMA = "id bigint, date date"


def make_range_df(spark, start, end, part=0):
    return spark.range(start, end, numPartitions=4).withColumn("part", F.lit(part))


def make_daily_df(spark, ids_by_day):
    rows = [(row_id, date(2024, 1, day)) for day, row_id in ids_by_day.items()]
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("part").alias("part"))


def read_files(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_missing_table_reads_as_empty_with_schema(spark, target):
    df = Table(spark, target, SCHEMA).read()
    assert (df.dtypes, df.count()) == ([("id", "bigint"), ("part", "int")], 0)
    assert not Path(target).exists()


def test_append_resolves_columns_by_name(spark, target):
    table = Table(spark, target, SCHEMA)
    table.append(spark.sql("SELECT 'x' AS other, '2' AS part, 1 AS id"))
    table.append(spark.sql("SELECT 3 AS id"))
    assert collect_sorted_rows(table.read()) == [(1, 2), (3, None)]


def test_high_water_mark_is_computed_across_all_loads(spark, target):
    table = LoadedTable(spark, target, SCHEMA)
    high_water_marks = []
    for start, end in ((-5, -1), (7, 10), (2, 4), (0, 0), (11, 12), (11, 12)):
        table.append(make_range_df(spark, start, end))
        high_water_marks.append(high_water_mark(table))
    assert (high_water_marks, read_raw_table(table).count()) == (
        [0, 9, 9, 9, 11, 11],
        11,
    )


def test_reads_before_and_after_write_are_isolated_in_one_query(spark, target):
    table = LoadedTable(spark, target, SCHEMA)
    count_dfs = []
    for start in (0, 5):
        table.append(make_range_df(spark, start, start + 5))
        count_dfs.append(table.read().agg(F.count("*")))
    assert collect_sorted_rows(count_dfs[0].union(count_dfs[1])) == [(5,), (10,)]


def test_failed_write_task_leaves_table_unchanged(spark, target):
    table = Table(spark, target, SCHEMA)
    table.append(make_range_df(spark, 0, 2))
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            make_range_df(spark, 2, 99).filter(
                "assert_true(id < 98, 'made-up failure') IS NULL"
            )
        )
    table.append(make_range_df(spark, 2, 3))
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0), (2, 0)]


@pytest.mark.parametrize("n_moves", range(4))
def test_partition_overwrite_interrupted_at_any_move_recovers_without_gaps(
    spark, target, monkeypatch, n_moves
):
    table = DailyTable(spark, target, DAILY_SCHEMA)
    allowed_moves = [Folder.move] * n_moves
    table.replace_days(make_daily_df(spark, {1: 10}))
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(Folder, "move", lambda *args: allowed_moves.pop()(*args))
        table.replace_days(make_daily_df(spark, {3: 30, 2: 20}))
    all_ids = [(10,), (20,), (30,)]
    assert (
        collect_sorted_rows(read_raw_table(table).select("id"))
        == all_ids[: max(n_moves, 1)]
    )
    assert collect_sorted_rows(table.read().select("id")) == (
        all_ids if n_moves else all_ids[:1]
    )
    assert len(table.unused_folders()) == (n_moves == 0)


def test_tagged_append_is_idempotent_even_after_replace(spark, target):
    table = Table(spark, target, SCHEMA)
    table.append(make_range_df(spark, 0, 1), tag="batch-1")
    table.replace(table.read())
    table.append(make_range_df(spark, 0, 1), tag="batch-1")
    table.append(make_range_df(spark, 1, 2), tag="batch-10")
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0)]


def test_replaced_files_are_removed_from_table_but_retained_on_disk(spark, target):
    table = Table(spark, target, SCHEMA)
    table.append(make_range_df(spark, 0, 3))
    files = read_files(target)
    table.replace(table.read().filter("id > 1"))
    assert collect_sorted_rows(read_raw_table(table)) == [(2, 0)]
    (retained_dir,) = table.unused_folders()
    assert sorted(files.values()) == sorted(read_files(retained_dir).values())


def test_compaction_merges_small_files_once_and_skips_large_files(spark, target):
    table = LoadedTable(spark, target, SCHEMA)
    table.append(make_range_df(spark, 0, 20_000).coalesce(1))
    (large_file,) = table.files()
    for start in (20_000, 20_010):
        table.append(make_range_df(spark, start, start + 10))
    table.compact(target_bytes=20_000)
    files = table.files()
    assert len(files) == 2 and large_file in files and high_water_mark(table) == 20_019
    table.compact(target_bytes=20_000)
    assert table.files() == files
    assert collect_sorted_rows(read_raw_table(table)) == [(i, 0) for i in range(20_020)]


def test_replace_days_overwrites_only_partitions_in_input(spark, target):
    table = DailyTable(spark, target, DAILY_SCHEMA)
    for ids_by_day in ({1: 10, 2: 20}, {2: 21, 3: 31}, {}):
        table.replace_days(make_daily_df(spark, ids_by_day))
    assert table.days() == [date(2024, 1, day) for day in (1, 2, 3)]
    assert collect_sorted_rows(table.read([date(2024, 1, 2), date(2024, 1, 9)])) == [
        (21, date(2024, 1, 2))
    ]

    for folder in table.unused_folders():
        shutil.rmtree(folder)
    assert collect_sorted_rows(read_raw_table(table).select("id")) == [
        (10,),
        (21,),
        (31,),
    ]


def test_merge_rewrites_only_files_with_matching_keys(spark, target):
    table = UpsertTable(spark, target, SCHEMA, add_up)
    table.merge(make_range_df(spark, 0, 50_000, part=1))
    unaffected_files = set(table.files())
    for start, tag in ((50_000, "batch-1"), (50_000, "batch-1"), (50_001, "batch-2")):
        table.merge(make_range_df(spark, start, start + 2, part=1), tag)
    assert unaffected_files < set(table.files())
    highest_ids_df = read_raw_table(table).filter("id > 49998")
    assert collect_sorted_rows(highest_ids_df) == [
        (49_999, 1),
        (50_000, 1),
        (50_001, 2),
        (50_002, 1),
    ]


@pytest.mark.parametrize("name", ["with space", "wild[card]{s}*", "region=eu", "100%"])
def test_special_characters_in_paths_are_treated_literally(spark, tmp_path, name):
    table = DailyTable(spark, str(tmp_path / name / "table"), DAILY_SCHEMA)
    table.replace_days(make_daily_df(spark, {4: 0}))
    assert collect_sorted_rows(table.read()) == [(0, date(2024, 1, 4))]


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark)
    assert shared_dir == spark.conf.get(
        SHARED_FOLDER_SETTING, spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(shared_dir.removeprefix("file:") in path for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
