"""Traverse the project hierarchy, which may be deep, have missing parents and contain cycles.

Each iteration doubles the traversal distance, so the number of iterations is logarithmic in the
depth. Iterations are materialized to truncate the query plan and tolerate executor failures.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetrail.operators.graphs import follow_pointers
from issuetrail.operators.skew import skew_join
from issuetrail.sources.scratch import materialize_and_measure


@dataclass(frozen=True)
class Scope:
    """Comma-separated project identifiers whose subtrees are included and excluded.

    Items match exactly and are not trimmed. Without an include list every project is included.
    """

    include: str = ""
    exclude: str = ""

    def identifiers(self) -> list[str]:
        """Return all identifiers in the include and exclude lists."""
        return _split_identifiers(self.include) + _split_identifiers(self.exclude)

    def covers(self, lineage: Column) -> Column:
        """Check whether a project is in scope, given its own and its ancestors' identifiers."""

        def is_listed(items: str) -> Column:
            return F.arrays_overlap(
                lineage, F.lit(_split_identifiers(items)).cast("array<string>")
            )

        is_included = is_listed(self.include) if self.include else F.lit(True)
        return is_included & ~is_listed(self.exclude)


def resolve_project_scope(projects: DataFrame, scope: Scope) -> DataFrame:
    """Return the `id` of every project in scope. The result is empty if no project matches."""
    if not scope.identifiers():
        return projects.select("id")
    return resolve_project_scopes(projects, {"scope": scope}).select("id")


def resolve_project_scopes(
    projects: DataFrame, scopes: Mapping[str, Scope]
) -> DataFrame:
    """Return a (`scope_name`, `id`) row for each project in each scope, using one traversal."""
    identifiers = {item for scope in scopes.values() for item in scope.identifiers()}
    lineages = _build_lineages(projects, identifiers)
    scope_names = [
        F.when(scope.covers(F.col("lineage")), name) for name, scope in scopes.items()
    ]
    return lineages.select(
        F.explode(F.array(*scope_names)).alias("scope_name"), "id"
    ).dropna()


def matches_project_identifiers(identifiers: Collection[str]) -> Column:
    """Check whether a project's identifier exactly matches one of `identifiers`."""
    return F.col("identifier").isin(sorted(identifiers))


def filter_issues_by_scope(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Return the issues whose current project is in `projects`."""
    project_ids = projects.select(F.col("id").alias("project_id"))
    return skew_join(issues, project_ids, "project_id", "left_semi")


def build_project_closure(projects: DataFrame) -> DataFrame:
    """Build the closure table of (`ancestor_id`, `project_id`) pairs with their minimum `distance`.

    Each project is included as its own ancestor at distance 0.
    """
    self_pairs = projects.selectExpr(
        "id AS ancestor_id", "id AS project_id", "0 AS distance"
    )
    parent_edges = projects.selectExpr(
        "parent_id AS ancestor_id", "id AS project_id", "1 AS distance"
    )
    closure, max_distance = self_pairs, 1
    candidates = skew_join(
        parent_edges,
        self_pairs.select("ancestor_id"),
        "ancestor_id",
        "left_semi",
        spread_by="project_id",
    )
    while True:
        grouped = closure.unionByName(candidates).groupBy("ancestor_id", "project_id")
        is_frontier = F.col("distance") == max_distance
        closure, frontier_size = materialize_and_measure(
            grouped.agg(F.min("distance").alias("distance")), F.count_if(is_frontier)
        )
        if not frontier_size:
            return closure
        frontier = closure.filter(is_frontier).selectExpr(
            "ancestor_id AS via", "project_id"
        )
        ancestors = closure.withColumnRenamed("project_id", "via")
        candidates = (
            skew_join(frontier, ancestors, "via", "inner", spread_by="project_id")
            .withColumn("distance", F.col("distance") + max_distance)
            .drop("via")
        )
        max_distance *= 2


def build_root_paths(projects: DataFrame, separator: str) -> DataFrame:
    """Return each project's `placement`, `root_id`, `depth` and `name_path` from its root.

    The placement is 'rooted', 'orphaned' if the topmost project references a missing parent, or
    'cyclic' if its ancestry contains a cycle. The other columns are null for cyclic projects.
    """
    paths = projects.selectExpr(
        "id",
        "parent_id AS next_id",
        "IF(parent_id IS NULL, 'rooted', NULL) AS placement",
        "id AS root_id",
        "0 AS depth",
        "name AS name_path",
    )
    has_ancestor = F.col("above").isNotNull()
    column_updates = {
        "next_id": F.col("above.next_id"),
        "placement": F.when(has_ancestor, F.col("above.placement")).otherwise(
            F.coalesce("placement", F.lit("orphaned"))
        ),
        "root_id": F.coalesce("above.root_id", "root_id"),
        "depth": F.col("depth") + F.coalesce(F.col("above.depth") + 1, F.lit(0)),
        "name_path": F.concat_ws(separator, "above.name_path", "name_path"),
    }
    paths = follow_pointers(paths, column_updates, progress=F.count("placement"))
    has_root = F.col("placement").isNotNull()
    return paths.select(
        "id",
        F.coalesce("placement", F.lit("cyclic")).alias("placement"),
        *[
            F.when(has_root, F.col(name)).alias(name)
            for name in ("root_id", "depth", "name_path")
        ],
    )


def _build_lineages(projects: DataFrame, identifiers: Collection[str]) -> DataFrame:
    """Build each project's `lineage`: an array of the `identifiers` matching it or an ancestor."""
    own_lineage = F.when(
        matches_project_identifiers(identifiers), F.array("identifier")
    ).otherwise(F.array())
    paths = projects.select(
        "id", F.col("parent_id").alias("next_id"), own_lineage.alias("lineage")
    )
    column_updates = {
        "next_id": F.col("above.next_id"),
        "lineage": F.coalesce(F.array_union("lineage", "above.lineage"), "lineage"),
    }
    return follow_pointers(paths, column_updates, progress=F.sum(F.size("lineage")))


def _split_identifiers(items: str) -> list[str]:
    return items.split(",") if items else []
