"""Data quality checks for the tracker's source tables and change log."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.attributes import (
    AUTHOR,
    BUILT_IN_FIELD,
    CUSTOM_FIELD,
    DUE_DATE,
    NAMED,
    PRIORITY,
    matches_property_keys,
)
from issuetrail.functions.digests import digest, digest_sum
from issuetrail.functions.text import empty_to_null, map_with_dict, parse_id
from issuetrail.operators.change_log import LOG_ORDER, VALUE_COLUMNS, get_raw_changes
from issuetrail.operators.names import NAME_TABLES
from issuetrail.operators.ordering import forward_fill
from issuetrail.operators.skew import skew_join
from issuetrail.plans.history import Source, open_history
from issuetrail.sources.scratch import materialize
from issuetrail.sources.tracker import Tracker

# Maps each referential integrity check to the table that its foreign key references.
INTEGRITY_CHECKS = {
    **{
        f"issues.{attribute.source_key}": NAME_TABLES[attribute]
        for attribute in (*NAMED, AUTHOR)
    },
    "journals.journalized_id": "issues",
    "journals.user_id": "users",
    "journal_details.journal_id": "journals",
    f"{CUSTOM_FIELD}.prop_key": "custom_fields",
    **{
        f"{BUILT_IN_FIELD}.{attribute.source_key}": NAME_TABLES[attribute]
        for attribute in NAMED
    },
}

_ID_KEYS = [attribute.source_key for attribute in NAMED]


def source_integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the checked and orphaned foreign keys for each of `INTEGRITY_CHECKS`.

    Orphaned keys become nulls or missing rows in the warehouse. References are pre-aggregated by
    id before the lookup, and all checks share a single join.
    """
    tracker = open_history(spark, source).tracker
    parent_table = map_with_dict("check_name", INTEGRITY_CHECKS)
    reference_counts = (
        _get_referenced_ids(tracker)
        .groupBy("check_name", parent_table.alias("table"), "id")
        .count()
    )

    def get_table_ids(table: str) -> DataFrame:
        df = (
            tracker.priorities
            if table == NAME_TABLES[PRIORITY]
            else tracker.table(table)
        )
        return df.select(F.lit(table).alias("table"), "id", F.lit(True).alias("exists"))

    valid_ids = reduce(
        DataFrame.union, map(get_table_ids, sorted(set(INTEGRITY_CHECKS.values())))
    )
    all_checks = spark.tvf.explode(F.lit(list(INTEGRITY_CHECKS))).toDF("check_name")
    return (
        reference_counts.join(valid_ids, ["table", "id"], "left")
        .unionByName(all_checks, allowMissingColumns=True)
        .groupBy("check_name")
        .agg(
            F.zeroifnull(F.sum("count")).alias("n_checked"),
            F.zeroifnull(F.sum(F.when(F.isnull("exists"), F.col("count")))).alias(
                "n_failed"
            ),
        )
    )


def log_chain_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find changes whose old value differs from the value set by the previous change.

    A mismatch suggests lost or concurrent edits.
    """
    tracker = open_history(spark, source).tracker
    changes = get_raw_changes(tracker, matches_property_keys(BUILT_IN_FIELD, _ID_KEYS))
    partition_keys = ["issue_id", "prop_key"]
    lagged = forward_fill(
        changes.select(*partition_keys, *LOG_ORDER, *VALUE_COLUMNS),
        partition_keys,
        LOG_ORDER,
        {"previous": F.struct("detail_id", "value")},
        include_current=False,
    )
    return lagged.filter(
        "previous IS NOT NULL AND NOT old_value <=> previous.value"
    ).selectExpr(
        "detail_id",
        "id AS journal_id",
        *partition_keys,
        "old_value",
        "previous.detail_id AS previous_detail_id",
        "previous.value AS previous_value",
    )


def replay_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find fields whose current and last logged values differ, making the snapshot incorrect."""
    tracker = open_history(spark, source).tracker
    keys = [*_ID_KEYS, DUE_DATE.source_key]
    latest_changes = (
        get_raw_changes(tracker, matches_property_keys(BUILT_IN_FIELD, keys))
        .groupBy("issue_id", "prop_key")
        .agg(F.max(F.struct(*LOG_ORDER, "value")).alias("last"))
    )
    current_values = [
        F.when(F.col("prop_key") == key, F.col(key).cast("string")) for key in keys
    ]
    return (
        latest_changes.join(tracker.issues, F.col("issue_id") == F.col("id"))
        .select(
            "issue_id",
            "prop_key",
            F.col("last.id").alias("journal_id"),
            empty_to_null(F.col("last.value")).alias("logged_value"),
            F.coalesce(*current_values).alias("current_value"),
        )
        .filter("NOT logged_value <=> current_value")
    )


def double_submitted_journals(spark: SparkSession, source: Source) -> DataFrame:
    """Find journals that duplicate an earlier journal's issue, user, timestamp, notes and details.

    Text is compared by the SHA-256 of its full value to avoid shuffling free text. Details are
    compared by the sum of their digests, which is order-independent but sensitive to duplicates.
    """
    tracker = open_history(spark, source).tracker
    details = (
        tracker.details.withColumn(
            "digest", digest("property", "prop_key", *VALUE_COLUMNS)
        )
        .groupBy("id")
        .agg(F.count("*").alias("n_details"), digest_sum("digest").alias("details"))
    )
    headers = tracker.journals.withColumn(
        "header", digest("user_id", "created_on", "notes")
    )
    journals = materialize(
        headers.join(details, "id", "left").select(
            "id",
            "issue_id",
            F.unhex(digest("issue_id", "header", "n_details", "details")).alias(
                "content"
            ),
            F.zeroifnull("n_details").alias("n_details"),
        )
    )
    duplicate_groups = (
        journals.groupBy("content")
        .agg(F.min("id").alias("original_id"), F.count("*").alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )
    return (
        skew_join(journals, duplicate_groups, "content", "inner")
        .filter(F.col("id") > F.col("original_id"))
        .select("id", "issue_id", "original_id", "n_details")
    )


def _get_referenced_ids(tracker: Tracker) -> DataFrame:
    """Return one (`check_name`, `id`) row per non-null foreign key value."""

    def unpivot_foreign_keys(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
        ids_by_check = F.map_from_arrays(F.lit(list(checks)), F.array(*checks.values()))
        return df.select(F.explode(ids_by_check).alias("check_name", "id")).dropna()

    issue_columns = {f"issues.{key}": key for key in (*_ID_KEYS, AUTHOR.source_key)}
    journal_columns = {
        "journals.journalized_id": "issue_id",
        "journals.user_id": "user_id",
    }
    custom_field_ids = tracker.details.filter(F.col("property") == CUSTOM_FIELD).select(
        F.lit(f"{CUSTOM_FIELD}.prop_key"), parse_id(F.col("prop_key"))
    )
    logged_ids = (
        tracker.details.filter(matches_property_keys(BUILT_IN_FIELD, _ID_KEYS))
        .withColumn("text", F.explode(F.array(*VALUE_COLUMNS)))
        .filter(F.col("text").isNotNull())
        .select(F.concat_ws(".", "property", "prop_key"), parse_id(F.col("text")))
    )
    reference_dfs = [
        unpivot_foreign_keys(tracker.issues, issue_columns),
        unpivot_foreign_keys(tracker.journals, journal_columns),
        unpivot_foreign_keys(tracker.details, {"journal_details.journal_id": "id"}),
        custom_field_ids,
        logged_ids,
    ]
    return reduce(DataFrame.union, reference_dfs)
