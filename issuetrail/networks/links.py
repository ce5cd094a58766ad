"""Graph analyses of issue links and handoffs between assignees."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.attributes import ASSIGNEE, RELATION, matches_property_keys
from issuetrail.functions.text import parse_id
from issuetrail.operators.change_log import LOG_ORDER, VALUE_COLUMNS, get_raw_changes
from issuetrail.operators.graphs import connected_components, nearest_sources, page_rank
from issuetrail.operators.skew import skew_join
from issuetrail.plans.history import Source, open_history
from issuetrail.sources.scratch import materialize
from issuetrail.sources.tracker import Tracker


def linked_issue_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group issues into connected components over their "duplicates" and "relates" links.

    Each group is identified by its lowest issue id. Issues without such links are omitted.
    """
    tracker = open_history(spark, source).tracker
    links = get_active_links(tracker, ["duplicates", "relates"], tracker.issues)
    members = materialize(connected_components(links))
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(members, groups, "component", "inner").drop("component")


def blocker_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Find each blocked open issue's nearest root blocker: one that is open and not itself blocked.

    Root blockers are where work can start. `distance` and `head_id` are null for issues that are
    blocked only by a dependency cycle.
    """
    tracker = open_history(spark, source).tracker
    blocking_links = get_active_links(
        tracker, ["blocks"], tracker.issues.filter(tracker.is_open())
    )
    return nearest_sources(blocking_links).toDF(
        "id", "n_blockers", "distance", "head_id"
    )


def handoff_rank(
    spark: SparkSession, source: Source, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank assignees by how much reassigned work flows to them, using PageRank over handoffs."""
    handoffs = (
        open_history(spark, source)
        .changes([ASSIGNEE], VALUE_COLUMNS)
        .filter(F.col("old_value") != F.col("value"))
        .groupBy(F.col("old_value").alias("src"), F.col("value").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(handoffs, n_iterations, damping).toDF(
        "person", "n_given", "n_taken", "score"
    )


def get_active_links(
    tracker: Tracker, link_types: Collection[str], issues: DataFrame
) -> DataFrame:
    """Return the active links (`src`, `dst`) of the given types with both endpoints in `issues`.

    The log stores the linked issue in `value` when a link is added and in `old_value` when removed.
    """
    linked_issue_id = parse_id(F.coalesce(*VALUE_COLUMNS))
    links = materialize(
        get_raw_changes(tracker, matches_property_keys(RELATION, link_types))
        .groupBy(
            F.col("issue_id").alias("src"), linked_issue_id.alias("dst"), "prop_key"
        )
        .agg(F.max_by(F.col("value").isNotNull(), F.struct(*LOG_ORDER)).alias("stands"))
        .filter(F.col("stands") & (F.col("src") != F.col("dst")))
        .select("src", "dst")
    )
    filtered = links
    for join_key, salt_col in (("src", "dst"), ("dst", "src")):
        ids = issues.select(F.col("id").alias(join_key))
        filtered = skew_join(
            filtered, ids, join_key, "left_semi", spread_by=salt_col, keys_like=links
        )
    return filtered
