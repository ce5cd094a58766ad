"""Serialize and parse the dump format that trackers use to exchange issues and changes.

Dumps are tab-separated with no header, and nulls are written as the literal NULL. Free text is
base64-encoded; short text is backslash-escaped. A layout lists the fields in order and is used for
both writing and reading.
"""

from collections.abc import Callable, Mapping
from enum import Enum, auto
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.functions.dates import day_of, format_time
from issuetrail.functions.encoding import (
    escape_field,
    from_base64,
    is_base64,
    to_base64,
    unescape_field,
)
from issuetrail.functions.text import has_text, parse_date, parse_id, parse_time
from issuetrail.schemas import DUMP_LINES_SCHEMA
from issuetrail.sources.filesystem import escape_glob
from issuetrail.sources.tracker import table_scan

NULL_FIELD = "NULL"
MAX_ID_DIGITS = 18

# Identifies a line in a dump file. Rows with the same position are duplicate deliveries.
POSITION_COLUMNS = ("batch_id", "line_no")


class FieldType(Enum):
    """A field's serialization format. Ids and times are required; other types are nullable."""

    ID = auto()
    TIME = auto()
    DATE = auto()
    TEXT = auto()
    BASE64 = auto()


Layout = Mapping[str, FieldType]

CHANGE_LAYOUT: Layout = {
    "id": FieldType.ID,
    "issue_id": FieldType.ID,
    "user": FieldType.TEXT,
    "notes": FieldType.BASE64,
    "property": FieldType.TEXT,
    "prop_key": FieldType.TEXT,
    "value": FieldType.BASE64,
    "old_value": FieldType.BASE64,
    "created_on": FieldType.TIME,
}

ISSUE_LAYOUT: Layout = {
    "id": FieldType.ID,
    "tracker": FieldType.TEXT,
    "project": FieldType.TEXT,
    "priority": FieldType.TEXT,
    "status": FieldType.TEXT,
    "resolution": FieldType.TEXT,
    "assigned_to": FieldType.TEXT,
    "due_date": FieldType.DATE,
    "author": FieldType.TEXT,
    "created_on": FieldType.TIME,
}

_FORMATTERS: dict[FieldType, Callable[[str], Column]] = {
    FieldType.ID: lambda name: F.col(name).cast("string"),
    FieldType.TIME: format_time,
    FieldType.DATE: lambda name: day_of(name).cast("string"),
    FieldType.TEXT: lambda name: escape_field(F.col(name)),
    FieldType.BASE64: lambda name: to_base64(F.col(name)),
}

_PARSERS: dict[FieldType, Callable[[Column], Column]] = {
    FieldType.ID: lambda field: parse_id(field, MAX_ID_DIGITS),
    FieldType.TIME: parse_time,
    FieldType.DATE: parse_date,
    FieldType.TEXT: unescape_field,
    FieldType.BASE64: from_base64,
}


def read_dump(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read raw dump lines, each with its position and the time its file was written."""
    return table_scan(spark, folder, table, DUMP_LINES_SCHEMA)


def format_line(layout: Layout) -> Column:
    """Serialize a row's columns as one dump line."""
    fields = [
        F.coalesce(_FORMATTERS[field_type](name), F.lit(NULL_FIELD))
        for name, field_type in layout.items()
    ]
    return F.concat_ws("\t", *fields)


def write_dump(df: DataFrame, layout: Layout, folder: str) -> DataFrame:
    """Write dump files to a new folder in one pass and read them back as a `line` column."""
    df.select(format_line(layout)).write.text(folder)
    return df.sparkSession.read.text(escape_glob(folder), lineSep="\n").toDF("line")


def split_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add `n_fields` and one raw string column per field. NULL or missing fields become null."""
    columns = {"n_fields": F.size("fields")}
    for index, name in enumerate(layout):
        columns[name] = F.nullif(F.get("fields", index), F.lit(NULL_FIELD))
    return (
        lines.withColumn("fields", F.split("line", "\t"))
        .withColumns(columns)
        .drop("fields")
    )


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add one typed column per field and a validation failure `reason` (null for valid lines).

    Malformed lines never raise an error.
    """
    typed_cols = [
        _PARSERS[field_type](F.col(name)).alias(name)
        for name, field_type in layout.items()
    ]
    parsed_lines = split_lines(lines, layout).withColumn("typed", F.struct(*typed_cols))

    def any_field(field_type: FieldType, predicate: Callable[[str], Column]) -> Column:
        return reduce(
            or_,
            [predicate(name) for name in layout if layout[name] == field_type],
            F.lit(False),
        )

    def is_parsed_null(name: str) -> Column:
        return F.col("typed")[name].isNull()

    def is_malformed(name: str) -> Column:
        return F.col(name).isNotNull() & is_parsed_null(name)

    reason = (
        F.when(~has_text(F.col("line")), "blank")
        .when(F.col("n_fields") != len(layout), "field_count")
        .when(any_field(FieldType.ID, is_parsed_null), "bad_id")
        .when(any_field(FieldType.TIME, is_parsed_null), "bad_time")
        .when(any_field(FieldType.DATE, is_malformed), "bad_date")
        .when(
            any_field(FieldType.BASE64, lambda name: ~is_base64(F.col(name))),
            "bad_base64",
        )
        .when(any_field(FieldType.BASE64, is_malformed), "bad_utf8")
    )
    return parsed_lines.select(*lines.columns, reason.alias("reason"), "typed.*")
