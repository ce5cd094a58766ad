"""Resolve ids to display names using dimension tables."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetrail.attributes import (
    ASSIGNEE,
    AUTHOR,
    BUILT_IN_FIELD,
    NAMED,
    PRIORITY,
    PROJECT,
    STATUS,
    TRACKER,
    Attribute,
    matches_property_keys,
)
from issuetrail.functions.text import parse_id
from issuetrail.operators.skew import skew_join, fits_broadcast
from issuetrail.sources.tracker import Tracker

NAME_TABLES = {
    TRACKER: "trackers",
    PROJECT: "projects",
    PRIORITY: "enumerations",
    STATUS: "issue_statuses",
    ASSIGNEE: "users",
    AUTHOR: "users",
}

# Maps each attribute to its dimension table of `id` and `name`.
Dimensions = Mapping[Attribute, DataFrame]


def get_user_display_names(users: DataFrame) -> DataFrame:
    """Return each user's `id` and `name`: the login, or the last name for groups (empty login)."""
    name = F.when(F.col("login") == "", F.col("lastname")).otherwise(F.col("login"))
    return users.select("id", name.alias("name"))


def get_dimensions(
    tracker: Tracker, attributes: Sequence[Attribute]
) -> dict[Attribute, DataFrame]:
    """Return the dimension tables for the attributes that the tracker stores as ids."""

    def load_dimension(table_name: str) -> DataFrame:
        df = tracker.table(table_name)
        return (
            get_user_display_names(df)
            if table_name == "users"
            else df.select("id", "name")
        )

    return {
        attr: load_dimension(NAME_TABLES[attr])
        for attr in attributes
        if attr in NAME_TABLES
    }


def get_change_log_dimensions(
    tracker: Tracker, attributes: Sequence[Attribute]
) -> Dimensions:
    """Return the change log's dimension tables, excluding enumerations that are not priorities."""
    names = get_dimensions(tracker, [attr for attr in attributes if attr in NAMED])
    if PRIORITY in names:
        names[PRIORITY] = tracker.priorities.select("id", "name")
    return names


def enrich_dimensions(issues: DataFrame, names: Dimensions) -> DataFrame:
    """Add a name column for each dimension id column of `issues`. Unknown ids resolve to null."""
    enriched = issues
    for attribute, table in names.items():
        lookup = table.toDF(attribute.source_key, attribute.name)
        enriched = skew_join(enriched, lookup, attribute.source_key, keys_like=issues)
    return enriched


def resolve_values(
    details: DataFrame, names: Dimensions, columns: Sequence[str]
) -> DataFrame:
    """Replace the ids in `columns` of log details with names; `prop_key` selects the dimension.

    Malformed and unknown ids resolve to null, and other details pass through unchanged. Small
    dimensions are combined into one lookup if their union can be broadcast, and are otherwise
    joined one at a time. Dimensions too large to broadcast are joined only to the details that
    reference them, which avoids shuffling the rest of the log.
    """
    large_dims = {
        attr: table for attr, table in names.items() if not fits_broadcast(table)
    }
    small_dims = {
        attr: table for attr, table in names.items() if attr not in large_dims
    }
    if not large_dims:
        return _resolve_small_dimensions(details, small_dims, columns)
    needs_large_dim = _is_dimension_change(large_dims).eqNullSafe(True)
    return _resolve_small_dimensions(
        details.filter(~needs_large_dim), small_dims, columns
    ).unionByName(
        _resolve_dimensions(
            details.filter(_is_dimension_change(large_dims)), large_dims, columns
        )
    )


def _is_dimension_change(names: Dimensions) -> Column:
    return matches_property_keys(
        BUILT_IN_FIELD, [attribute.source_key for attribute in names]
    )


def _union_dimensions(names: Dimensions) -> DataFrame:
    tables = [
        table.select(F.lit(attr.source_key), "id", "name")
        for attr, table in names.items()
    ]
    return reduce(DataFrame.union, tables).toDF("prop_key", "named_id", "name")


def _resolve_small_dimensions(
    details: DataFrame, names: Dimensions, columns: Sequence[str]
) -> DataFrame:
    if not names or fits_broadcast(_union_dimensions(names)):
        return _resolve_dimensions(details, names, columns)
    for (attribute, table), column in product(names.items(), columns):
        needs_lookup = _is_dimension_change({attribute: table})
        keyed = details.withColumn(
            "named_id", F.when(needs_lookup, parse_id(F.col(column)))
        )
        joined = keyed.join(table.toDF("named_id", "name"), "named_id", "left")
        resolved_value = F.when(needs_lookup, F.col("name")).otherwise(F.col(column))
        details = joined.withColumn(column, resolved_value).drop("named_id", "name")
    return details


def _resolve_dimensions(
    details: DataFrame, names: Dimensions, columns: Sequence[str]
) -> DataFrame:
    if not names:
        return details
    lookup = _union_dimensions(names)
    needs_lookup = _is_dimension_change(names)
    ids = {column: F.when(needs_lookup, parse_id(F.col(column))) for column in columns}
    join_keys = details.select(
        "prop_key", F.explode(F.array(*ids.values())).alias("named_id")
    )
    for column, dimension_id in ids.items():
        joined = skew_join(
            details.withColumn("named_id", dimension_id),
            lookup,
            ["prop_key", "named_id"],
            spread_by="detail_id",
            keys_like=join_keys,
        )
        resolved_value = F.when(needs_lookup, F.col("name")).otherwise(F.col(column))
        details = joined.withColumn(column, resolved_value).drop("named_id", "name")
    return details
