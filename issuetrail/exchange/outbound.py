"""Export tables as text files, safely encoding tabs, quotes and line breaks in values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.attributes import EXPORTED
from issuetrail.operators.change_log import LOG_ORDER
from issuetrail.plans.history import Source, open_history
from issuetrail.schemas import TRACKER_SCHEMAS
from issuetrail.sources.dumps import (
    CHANGE_LAYOUT,
    ISSUE_LAYOUT,
    format_line,
    write_dump,
)
from issuetrail.sources.scratch import materialize, scratch_path
from issuetrail.sources.text_files import text_safe_export, text_safe_import


def dump_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the redacted change log as dump files in a new folder; return each row's `line`.

    Dump lines omit the detail id, so the result is also materialized in a scratch table. To write
    only the files, pass the log to `write_dump`.
    """
    log_df = open_history(spark, source).log()
    lines_df = materialize(
        log_df.select(*LOG_ORDER, format_line(CHANGE_LAYOUT).alias("line"))
    )
    lines_df.select("line").write.text(target or scratch_path(spark, "dump"))
    return lines_df


def dump_issues(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each issue's initial state to dump files in a new folder; return the lines."""
    issues_df = open_history(spark, source).issues(EXPORTED)
    lines_df = write_dump(
        issues_df, ISSUE_LAYOUT, target or scratch_path(spark, "dump")
    )
    return lines_df.select(
        F.substring_index("line", "\t", 1).cast("bigint").alias("id"), "line"
    )


def archive_table(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table: str = "journals",
) -> DataFrame:
    """Archive an unredacted tracker table in a new folder; return the rows read back from it."""
    folder = target or scratch_path(spark, "archive")
    df = open_history(spark, source).tracker.table(table)
    string_columns = [name for name, sql_type in df.dtypes if sql_type == "string"]
    text_safe_export(df, folder, encoded=string_columns)
    return text_safe_import(
        spark, folder, TRACKER_SCHEMAS[table], encoded=string_columns
    )
