"""Strict parsing of change log values.

The change log stores ids, dates and free text in the same columns. Spark's casts accept padding,
signs and partial dates, so each parser validates the format first and returns null on a mismatch.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`, with no trailing line break allowed."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_id(text: Column, max_digits: int | None = None) -> Column:
    """Parse a string of ASCII digits as a bigint; return null if invalid."""
    pattern = "[0-9]+" if max_digits is None else f"[0-9]{{1,{max_digits}}}"
    return F.when(matches(text, pattern), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date; return null if invalid."""
    return F.when(matches(text, _DATE), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` timestamp; return null if invalid."""
    return F.when(
        matches(text, f"{_DATE} {_TIME_OF_DAY}"), text.try_cast("timestamp_ntz")
    )


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def has_text(text: Column) -> Column:
    """Check whether the string is neither null nor empty. Whitespace counts as text."""
    return text.isNotNull() & (text != "")


def total_text_bytes(df: DataFrame) -> Column:
    """Return a `text_bytes` aggregate that sums the UTF-8 byte lengths of all string columns."""
    string_columns = [name for name, sql_type in df.dtypes if sql_type == "string"]
    row_bytes = sum(
        F.zeroifnull(F.octet_length(name)).cast("bigint") for name in string_columns
    )
    return F.zeroifnull(F.sum(row_bytes)).alias("text_bytes")


def map_with_dict(column: str, mapping: Mapping[str, str]) -> Column:
    """Look up a column's values in a small static mapping; return null for missing keys."""
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup_map, column)
