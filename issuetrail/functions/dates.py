"""Date and time arithmetic on timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc`, `date_format` and `unix_seconds` convert through the session time zone and
shift times that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


def midnight(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz` literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def day_of(time: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(time).cast("date")


def effective_day(time: str) -> Column:
    """Return the first day starting at or after `time`, i.e. the first snapshot to reflect it."""
    return F.date_add((F.col(time) - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), 1)


def week_of(day: Column) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return F.trunc(day, "week")


def month_of(day: Column) -> Column:
    """Truncate a date to the start of its month."""
    return F.trunc(day, "month")


def date_spine(start: Column, end: Column, step_days: int = 1) -> Column:
    """Return an array of dates from `start` to `end` inclusive, or null if `start` > `end`."""
    return F.when(
        start <= end, F.sequence(start, end, F.expr(f"INTERVAL {step_days} DAY"))
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end`, truncating both to whole seconds first."""
    return _to_whole_seconds(end) - _to_whole_seconds(start)


def elapsed_seconds(start: str, end: str) -> Column:
    """Return `seconds_between`, clamped to 0 when backdating puts `end` before `start`."""
    return F.when(F.col(end) < F.col(start), 0).otherwise(seconds_between(start, end))


def floor_time(time: str, step: timedelta) -> Column:
    """Round a timestamp column down to a multiple of `step`, counted from midnight."""
    seconds = _to_whole_seconds(time)
    floored_seconds = seconds - seconds % int(step.total_seconds())
    return midnight(date.min) + floored_seconds * F.expr("INTERVAL 1 SECOND")


def format_time(time: str) -> Column:
    """Format a timestamp column as `yyyy-MM-dd HH:mm:ss`, dropping fractional seconds."""
    return F.substring_index(F.col(time).cast("string"), ".", 1)


def _to_whole_seconds(time: str) -> Column:
    return (F.col(time) - midnight(date.min)).cast("bigint")
