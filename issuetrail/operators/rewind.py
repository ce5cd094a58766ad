"""Reconstruct the initial state of issues from the change log.

The tracker stores only the current state, but the first change to a field records its previous
value. A single aggregation over the log finds these first changes. It uses a map-side combine, so
frequently updated issues cost no more to shuffle than rarely updated ones.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetrail.attributes import DUE_DATE, Attribute
from issuetrail.functions.text import parse_date, parse_id
from issuetrail.operators.change_log import LOG_ORDER


def first_old_value(condition: Column) -> Column:
    """Return an aggregate selecting the first change that matches `condition`.

    The result is a struct ending in `old_value`, which distinguishes a field that was initially
    null from one that never changed.
    """
    return F.min(F.when(condition, F.struct(*LOG_ORDER, "old_value")))


def first_nonempty_old_value(condition: Column) -> Column:
    """Return the `first_old_value` aggregate, skipping changes from null or an empty string."""
    return first_old_value(condition & (F.col("old_value") != ""))


def restore_initial_state(
    issues: DataFrame,
    change_log: DataFrame,
    log_keys: Mapping[Attribute, str | None],
    keep_nulls: bool = False,
) -> DataFrame:
    """Restore the attributes of tracker issues to their initial values.

    `log_keys` maps each attribute to its `prop_key` in `change_log`.

    A built-in field keeps its current value if it never changed, or if it was initially null and
    `keep_nulls` is not set. Custom fields are not stored with the issue, so they take the first
    non-empty old value in the log.
    """
    if not log_keys:
        return issues
    aggregates, initial_values = [], {}
    for attribute, key in log_keys.items():
        alias = f"first_{attribute.name}"
        matches_key = F.col("prop_key") == F.lit(key)
        if attribute.source_key is None:
            aggregates.append(first_nonempty_old_value(matches_key).alias(alias))
            initial_values[attribute.name] = F.col(alias)["old_value"]
        else:
            aggregates.append(first_old_value(matches_key).alias(alias))
            initial_values[attribute.source_key] = _creation_value(
                attribute, F.col(alias), keep_nulls
            )
    first_changes = change_log.groupBy("issue_id").agg(*aggregates)
    joined = issues.join(first_changes, F.col("id") == F.col("issue_id"), "left")
    return joined.withColumns(initial_values).drop(*first_changes.columns)


def _creation_value(
    attribute: Attribute, first_change: Column, keep_nulls: bool
) -> Column:
    parse = parse_date if attribute == DUE_DATE else parse_id
    null_check_column = first_change if keep_nulls else first_change["old_value"]
    current_value = F.col(attribute.source_key)
    return F.when(null_check_column.isNull(), current_value).otherwise(
        parse(first_change["old_value"])
    )
