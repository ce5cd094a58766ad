"""Views of the project hierarchy."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail import defaults
from issuetrail.operators.hierarchy import (
    Scope,
    build_project_closure,
    resolve_project_scopes,
    build_root_paths,
)
from issuetrail.operators.ordering import collect_in_order
from issuetrail.plans.history import Source, open_history


def compare_scopes(
    spark: SparkSession,
    source: Source,
    scopes: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Return the projects matched by each named pair of include and exclude lists.

    `id_list` is for display and copy-paste only. Loads join to `resolve_project_scope` instead.
    """
    scopes = defaults.resolve_setting("candidate_scopes", scopes)
    projects = open_history(spark, source).tracker.table("projects")
    members = resolve_project_scopes(
        projects, {name: Scope(*lists) for name, lists in scopes.items()}
    )
    scope_names = spark.tvf.explode(F.lit(list(scopes))).toDF("scope_name")
    return scope_names.join(
        collect_id_lists(members, "scope_name"), "scope_name", "left"
    ).select("scope_name", F.zeroifnull("n_ids").alias("n_projects"), "id_list")


def collect_id_lists(df: DataFrame, key: str) -> DataFrame:
    """Aggregate distinct ids per key into `n_ids` and a comma-separated `id_list` in numeric order."""
    return collect_in_order(
        df.select(key, "id").distinct(), [key], ["id"], "id"
    ).select(
        key,
        F.size("id").cast("bigint").alias("n_ids"),
        F.array_join(F.col("id").cast("array<string>"), ",").alias("id_list"),
    )


def project_ancestors(spark: SparkSession, source: Source) -> DataFrame:
    """Return all ancestor-descendant pairs. Filter on `ancestor_id` to select a subtree."""
    return build_project_closure(open_history(spark, source).tracker.table("projects"))


def project_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each project's root, depth and full path, flagging broken hierarchies."""
    return build_root_paths(
        open_history(spark, source).tracker.table("projects"), separator=" / "
    )


def subtree_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up current issues, open issues and open estimated hours over each project's subtree.

    Issues are pre-aggregated per project, so only the totals are replicated for each ancestor.
    """
    tracker = open_history(spark, source).tracker
    project_totals = tracker.issues.groupBy("project_id").agg(
        F.count("*").alias("n_issues"),
        F.count_if(tracker.is_open()).alias("n_open"),
        F.sum(F.when(tracker.is_open(), F.col("estimated_hours"))).alias("hours"),
    )
    return (
        build_project_closure(tracker.table("projects"))
        .join(project_totals, "project_id", "left")
        .groupBy(F.col("ancestor_id").alias("id"))
        .agg(
            F.count("*").alias("n_projects"),
            F.zeroifnull(F.sum(F.when(F.col("distance") == 0, F.col("n_open")))).alias(
                "own_open"
            ),
            F.zeroifnull(F.sum("n_issues")).alias("subtree_issues"),
            F.zeroifnull(F.sum("n_open")).alias("subtree_open"),
            F.zeroifnull(F.sum("hours")).alias("open_hours"),
        )
    )
