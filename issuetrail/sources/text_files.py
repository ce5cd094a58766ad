"""Lossless export and import of any flat table as tab-separated text, one line per row.

Spark's CSV reader cannot distinguish null from '' without quoting, and quoted line breaks make
files unsplittable. In this format fields never contain tabs or newlines, so files stay splittable.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.functions.encoding import escape_field, to_base64, unescape_field
from issuetrail.schemas import column_types
from issuetrail.sources.filesystem import escape_glob

NULL_FIELD = r"\N"


def text_safe_export(df: DataFrame, folder: str, encoded: Collection[str]) -> None:
    """Write `df` to a new folder, base64-encoding the `encoded` columns and escaping other text."""
    base64_columns = _base64_columns(df.dtypes, encoded)

    def serialize_field(name: str, sql_type: str) -> Column:
        if name in base64_columns:
            return to_base64(F.col(name))
        return (
            escape_field(F.col(name))
            if sql_type == "string"
            else F.col(name).cast("string")
        )

    fields = [
        F.coalesce(serialize_field(*column), F.lit(NULL_FIELD)) for column in df.dtypes
    ]
    df.select(F.concat_ws("\t", *fields)).write.text(folder)


def text_safe_import(
    spark: SparkSession, folder: str, schema: str, encoded: Collection[str]
) -> DataFrame:
    """Read files written by `text_safe_export`. A malformed line fails the read."""
    columns = column_types(schema)
    base64_columns = _base64_columns(columns, encoded)

    def parse_field(index: int, name: str, sql_type: str) -> Column:
        field = F.nullif(F.col("fields")[index], F.lit(NULL_FIELD))
        if name in base64_columns:
            field = F.to_binary(field, F.lit("base64"))
        elif sql_type == "string":
            field = unescape_field(field)
        return field.cast(sql_type).alias(name)

    fields = F.split("value", "\t")
    count_error = F.raise_error(
        f"a line in {folder} does not have {len(columns)} fields"
    )
    validated = F.when(F.size(fields) == len(columns), fields).otherwise(count_error)
    lines = spark.read.text(escape_glob(folder), lineSep="\n").select(
        validated.alias("fields")
    )
    return lines.select(
        *[parse_field(index, *column) for index, column in enumerate(columns)]
    )


def _base64_columns(
    columns: Sequence[tuple[str, str]], encoded: Collection[str]
) -> set[str]:
    """Return the columns to base64-encode: `encoded`, binary columns and a leading string column.

    A leading string column is encoded because readers would strip a byte-order mark from it.
    """
    binary_columns = [name for name, sql_type in columns if sql_type == "binary"]
    leading_string_columns = [
        name for name, sql_type in columns[:1] if sql_type == "string"
    ]
    return {*encoded, *binary_columns, *leading_string_columns}
