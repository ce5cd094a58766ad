"""Ingest raw dump lines from another tracker and quarantine malformed ones.

Loads tolerate late, duplicate and rewritten files as well as malformed lines.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail import defaults
from issuetrail.functions.encoding import (
    extract_base64_groups,
    decode_base64_groups,
    to_base64,
    utf8_text,
)
from issuetrail.operators.paging import arrived_between
from issuetrail.operators.skew import skew_join
from issuetrail.schemas import ISSUES_SCHEMA
from issuetrail.sources.dumps import (
    CHANGE_LAYOUT,
    ISSUE_LAYOUT,
    POSITION_COLUMNS,
    FieldType,
    Layout,
    parse_lines,
    read_dump,
    split_lines,
)
from issuetrail.sources.scratch import cached, scratch_path
from issuetrail.sources.tables import Combine, UpsertTable, Table

RECEIVED_CHANGES_SCHEMA = """
    batch_id bigint, line_no int, id bigint, issue_id bigint, user string, notes string,
    property string, prop_key string, value string, old_value string, created_on timestamp_ntz"""
RECEIVED_ISSUES_SCHEMA = f"{ISSUES_SCHEMA}, batch_id bigint, line_no int"
QUARANTINE_SCHEMA = "batch_id bigint, line_no int, reason string, line string"


def load_change_dump(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load a change dump into the `changes` and `quarantine` tables; return the decoded changes."""
    changes_table, _ = _load_change_lines(
        read_dump(spark, source, "change_dump"), target
    )
    return changes_table.read()


def quarantine_change_dump(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load a change dump; return the quarantined lines with their reasons and delivery counts."""
    _, quarantine_table = _load_change_lines(
        read_dump(spark, source, "change_dump"), target
    )
    return quarantine_table.read()


def salvage_dump_values(spark: SparkSession, source: str) -> DataFrame:
    """Decode every base64 field of a change dump, valid or malformed, on a best-effort basis.

    `repaired` flags fields that differ from the canonical encoding of the recovered bytes.
    `decoded` is null if those bytes are not valid UTF-8.
    """
    lines_df = (
        read_dump(spark, source, "change_dump")
        .select(*POSITION_COLUMNS, "line")
        .distinct()
    )
    complete_df = split_lines(lines_df, CHANGE_LAYOUT).filter(
        F.col("n_fields") == len(CHANGE_LAYOUT)
    )
    base64_columns = [
        name
        for name, field_type in CHANGE_LAYOUT.items()
        if field_type == FieldType.BASE64
    ]
    field_map = F.map_from_arrays(F.lit(base64_columns), F.array(*base64_columns))
    return (
        complete_df.select(
            *POSITION_COLUMNS, F.explode(field_map).alias("field_name", "field")
        )
        .filter(F.col("field").isNotNull())
        .withColumn("groups", extract_base64_groups(F.col("field")))
        .withColumn("content", decode_base64_groups(F.col("groups")))
        .select(
            *POSITION_COLUMNS,
            "field_name",
            F.hex("content").alias("bytes_hex"),
            utf8_text(F.col("content")).alias("decoded"),
            (to_base64(F.col("content")) != F.col("field")).alias("repaired"),
        )
    )


class MergedDump:
    """A typed table and its quarantine table, loaded incrementally from batches of dump lines.

    `keep` receives all valid lines for a set of ids and returns the ones to retain.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout, schema: str, keep: Combine
    ):
        self.rows = UpsertTable(spark, path, schema, keep)
        self.quarantine = Table(spark, f"{path}_quarantine", QUARANTINE_SCHEMA)
        self._layout = layout

    def merge(self, lines_df: DataFrame, tag: str = "") -> None:
        """Upsert valid lines and quarantine the rest. Idempotent and independent of batch order."""
        distinct_df = lines_df.select(*POSITION_COLUMNS, "line").distinct()
        with cached(parse_lines(distinct_df, self._layout)) as parsed_df:
            _append_new_lines(self.quarantine, parsed_df.filter("reason IS NOT NULL"))
            self.rows.merge(parsed_df.filter("reason IS NULL"), tag)


def received_changes(spark: SparkSession, folder: str) -> MergedDump:
    """Open the inbound changes table.

    For each journal, it keeps the valid lines from the latest file that has any.
    """
    return MergedDump(
        spark,
        f"{folder}/changes",
        CHANGE_LAYOUT,
        RECEIVED_CHANGES_SCHEMA,
        _get_latest_file_lines,
    )


def received_issues(spark: SparkSession, folder: str) -> MergedDump:
    """Open the inbound issues table.

    For each issue, it keeps the latest valid line, ordered by file and then by line number.
    """
    return MergedDump(
        spark,
        f"{folder}/issues",
        ISSUE_LAYOUT,
        RECEIVED_ISSUES_SCHEMA,
        _get_latest_lines,
    )


def merge_issue_dump(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    earlier_runs: Sequence[date] | None = None,
) -> DataFrame:
    """Upsert an issue dump, so that corrected issues replace their earlier versions.

    Files written between consecutive runs are merged as one batch. Returns the final table.
    """
    issues = received_issues(spark, target or scratch_path(spark, "received-issues"))
    lines_df = read_dump(spark, source, "issue_dump")
    for start, end in pairwise(
        [None, *defaults.resolve_setting("earlier_runs", earlier_runs), None]
    ):
        issues.merge(lines_df.filter(arrived_between(start, end, "written_on")))
    return issues.rows.read()


def _load_change_lines(lines_df: DataFrame, target: str | None) -> tuple[Table, Table]:
    spark = lines_df.sparkSession
    folder = target or scratch_path(spark, "received-changes")
    changes_table = Table(spark, f"{folder}/changes", RECEIVED_CHANGES_SCHEMA)
    quarantine_table = Table(
        spark, f"{folder}/quarantine", f"{QUARANTINE_SCHEMA}, n_deliveries bigint"
    )
    distinct_df = lines_df.groupBy(*POSITION_COLUMNS, "line").agg(
        F.count("*").alias("n_deliveries")
    )
    with cached(parse_lines(distinct_df, CHANGE_LAYOUT)) as parsed_df:
        _append_new_lines(quarantine_table, parsed_df.filter("reason IS NOT NULL"))
        _append_new_lines(changes_table, parsed_df.filter("reason IS NULL"))
    return changes_table, quarantine_table


def _append_new_lines(table: Table, lines_df: DataFrame) -> None:
    """Append the lines whose positions are not already in the table."""
    table.append(lines_df.join(table.read(), list(POSITION_COLUMNS), "left_anti"))


def _get_latest_lines(rows: DataFrame) -> DataFrame:
    latest_row = F.max_by(F.struct(*rows.columns), F.struct(*POSITION_COLUMNS))
    return rows.groupBy("id").agg(latest_row.alias("last")).select("last.*")


def _get_latest_file_lines(rows: DataFrame) -> DataFrame:
    latest_batches_df = rows.groupBy("id").agg(F.max("batch_id").alias("batch_id"))
    join_keys = ["id", "batch_id"]
    distinct_df = rows.distinct()
    return skew_join(
        distinct_df,
        latest_batches_df,
        join_keys,
        "inner",
        spread_by="line_no",
        keys_like=rows,
    )
