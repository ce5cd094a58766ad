"""Tests for dump and file import/export. All test data, including malformed input, is synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from issuetrail.definitions import build_query
from issuetrail.exchange import inbound, outbound
from issuetrail.plans.exports import export_changes
from issuetrail.plans.snapshot import deliver_snapshot
from issuetrail.sources.dumps import CHANGE_LAYOUT, parse_lines, read_dump, write_dump
from issuetrail.sources.text_files import text_safe_export, text_safe_import
from issuetrail.sources.tracker import Tracker
from tests.support.awkward import EDGE_CASE_TEXTS
from tests.support.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.support.sample import SAMPLE
from tests.support.settings import session_settings


def read_lines(directory):
    files = sorted(Path(directory).glob("part-*"))
    return [
        line for path in files for line in path.read_bytes().decode().split("\n")[:-1]
    ]


@pytest.mark.parametrize("encoded", [[], ["text"]])
def test_archive_round_trip_preserves_all_values(spark, target, encoded):
    schema = "head string, text string, raw binary, at timestamp_ntz, d date, x double, ok boolean"
    other_values = (
        b"\xff\t\n",
        datetime(2024, 3, 10, 2, 30, 0, 1),
        date(1, 1, 1),
        0.1 + 0.2,
        False,
    )
    texts = [
        "\ufeffmarked",
        *EDGE_CASE_TEXTS,
        "\r",
        "\x00",
        " padded ",
        "long\n" * 50_000,
    ]
    rows = [(text, text, *other_values) for text in texts] + [
        ("", "", b"", None, None, None, None)
    ]
    original_df = spark.createDataFrame(rows, schema)
    text_safe_export(original_df, target, encoded)
    assert len(read_lines(target)) == len(rows)
    assert collect_sorted_rows(
        text_safe_import(spark, target, schema, encoded)
    ) == collect_sorted_rows(original_df)


def test_import_fails_on_malformed_archive(spark, tmp_path):
    (tmp_path / "part-0.txt").write_text("1\ta\textra\n")
    with pytest.raises(Exception, match="does not have 2 fields"):
        text_safe_import(spark, str(tmp_path), "id bigint, text string", []).collect()


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("keep")
    with pytest.raises(Exception, match="already exists"):
        text_safe_export(spark.range(1), str(tmp_path), [])
    assert (tmp_path / "keep.txt").read_text() == "keep"


def test_change_dump_round_trip(spark, awkward, target):
    dumped_df = outbound.dump_changes(spark, awkward, target)
    assert sorted(read_lines(target)) == sorted(row.line for row in dumped_df.collect())
    parsed_df = parse_lines(
        spark.read.text(target, lineSep="\n").toDF("line"), CHANGE_LAYOUT
    )
    # The format cannot represent negative ids, fractional seconds or a user named NULL.
    lossy_columns = {
        "issue_id": F.when(F.col("issue_id") >= 0, F.col("issue_id")),
        "created_on": F.left(F.col("created_on").cast("string"), F.lit(19)).cast(
            "timestamp_ntz"
        ),
        "user": F.nullif("user", F.lit("NULL")),
    }
    expected_df = export_changes(Tracker(spark, awkward), SAMPLE.as_of).withColumns(
        lossy_columns
    )
    assert collect_sorted_rows(parsed_df.select(*CHANGE_LAYOUT)) == collect_sorted_rows(
        expected_df.select(*CHANGE_LAYOUT)
    )
    assert parsed_df.filter("(reason <=> 'bad_id') != (issue_id IS NULL)").isEmpty()


def test_single_pass_dump_writes_same_lines(spark, awkward, tmp_path):
    changes_df = export_changes(Tracker(spark, awkward), SAMPLE.as_of)
    written_df = write_dump(changes_df, CHANGE_LAYOUT, str(tmp_path / "dump [1]"))
    assert collect_sorted_rows(written_df) == collect_sorted_rows(
        outbound.dump_changes(spark, awkward).select("line")
    )


def test_every_line_position_is_either_loaded_or_quarantined(spark, awkward):
    loaded_df = inbound.load_change_dump(spark, awkward).select("batch_id", "line_no")
    quarantined_df = inbound.quarantine_change_dump(spark, awkward).select(
        "batch_id", "line_no"
    )
    positions = run_sql(awkward, "SELECT DISTINCT batch_id, line_no FROM change_dump")
    assert collect_sorted_rows(loaded_df.union(quarantined_df)) == collect_sorted_rows(
        positions
    )


def test_overlapping_dumps_load_incrementally(spark, awkward, tmp_path, target):
    lines_df = read_dump(spark, awkward, "change_dump")
    for name, predicate in (("first", "line_no < 12"), ("second", "line_no > 6")):
        lines_df.filter(predicate).write.parquet(
            f"{tmp_path}/{name}/change_dump.parquet"
        )
        loaded_df = inbound.load_change_dump(spark, f"{tmp_path}/{name}", target)
    assert_matches_sql(loaded_df, awkward, build_query("valid_change_lines"))


@pytest.mark.parametrize(
    "table, open_table, defined_by",
    [
        ("issue_dump", inbound.received_issues, "merged_issue_lines"),
        ("change_dump", inbound.received_changes, "standing_change_lines"),
    ],
)
def test_dump_merge_is_order_independent_and_idempotent(
    spark, awkward, target, table, open_table, defined_by
):
    lines_df = read_dump(spark, awkward, table)
    dump = open_table(spark, target)
    for predicate in (
        "batch_id > 1e7 OR line_no < 9",
        "batch_id <= 1e7",
        "batch_id <= 1e7",
    ):
        dump.merge(lines_df.filter(predicate))
    assert_matches_sql(dump.rows.read(), awkward, build_query(defined_by))
    quarantined_keys = collect_sorted_rows(
        dump.quarantine.read().select("batch_id", "line_no")
    )
    assert 0 < len(quarantined_keys) == len(set(quarantined_keys))


def test_snapshot_file_name_order_matches_row_order(spark, awkward, target):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        n_rows = deliver_snapshot(spark, awkward, target).count()
    files = sorted(Path(target).glob("part-*"))
    row_numbers = [
        number for path in files for number in pq.read_table(path)["row_no"].to_pylist()
    ]
    assert len(files) > 1
    assert row_numbers == list(range(1, n_rows + 1))
