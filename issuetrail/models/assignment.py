"""Recommend assignees for new issues."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuetrail.attributes import ASSIGNEE, PROJECT, TRACKER
from issuetrail.functions.dates import midnight
from issuetrail.operators.change_log import LOG_ORDER
from issuetrail.operators.skew import skew_join
from issuetrail.plans.history import History, Source, open_history
from issuetrail.sources.scratch import materialize

# Every past assignee of an issue gets the base weight; the first assignee gets both weights.
PAST_ASSIGNEE_WEIGHT = 0.25
FIRST_ASSIGNEE_WEIGHT = 0.75


def recommend_assignees(
    spark: SparkSession, source: Source, split: date | None = None, n_people: int = 3
) -> DataFrame:
    """Rank assignees for each issue created on or after `split`, based on past assignments.

    An assignee's score is their weight for the issue's project and tracker plus the square root of
    their project-wide weight, so the more specific signal dominates as it grows. The top assignees
    overall fill any remaining slots. `split` defaults to the start of the last month.
    """
    history = open_history(spark, source)
    split = split or history.last_month
    is_training = F.col("created_on") < midnight(split)
    # Structs make the join keys null-safe, so unknown names are treated like any other value.
    issues = materialize(
        history.issues([PROJECT, TRACKER]).selectExpr(
            "id", "created_on", "struct(project) AS area", "struct(tracker) AS kind"
        )
    )
    past_assignees = _get_past_assignees(history, split)
    weights = materialize(
        skew_join(
            past_assignees,
            issues.filter(is_training),
            "id",
            "inner",
            spread_by="assignee",
        )
        .groupBy("area", "kind", "assignee")
        .agg(F.sum("weight").alias("weight"))
    )

    project_term = F.sqrt(F.sum("weight").over(Window.partitionBy("area", "assignee")))
    tracker_scores = weights.withColumn("score", F.col("weight") + project_term)
    project_scores = weights.groupBy("area", "assignee").agg(
        F.sqrt(F.sum("weight")).alias("score")
    )
    global_scores = weights.groupBy("assignee").agg(F.sum("weight").alias("score"))
    fallbacks = [
        name
        for name, _ in global_scores.orderBy(F.desc("score"), "assignee").take(n_people)
    ]

    new_issues = issues.filter(~is_training)
    for name, scores, keys in (
        ("close", tracker_scores, ["area", "kind"]),
        ("wide", project_scores, ["area"]),
    ):
        new_issues = skew_join(
            new_issues,
            _collect_top_assignees(scores, keys, n_people, name),
            keys,
            keys_like=issues,
        )
    ranked = F.sort_array(F.flatten(F.array_compact(F.array("close", "wide"))))[
        "assignee"
    ]
    candidates = F.array_union(ranked, F.lit(fallbacks).cast("array<string>"))
    recommendations = new_issues.select(
        "id", F.posexplode(F.slice(candidates, 1, n_people))
    )
    return recommendations.selectExpr("id", "pos + 1 AS place", "col AS assignee")


def _get_past_assignees(history: History, split: date) -> DataFrame:
    """Return weighted issue `id` and `assignee` pairs, counting repeat assignments only once."""
    assignees = materialize(
        history.changes([ASSIGNEE])
        .filter(F.col("value").isNotNull() & (F.col("created_on") < midnight(split)))
        .groupBy("issue_id", "value")
        .agg(F.min(F.struct(*LOG_ORDER)))
        .toDF("id", "assignee", "since")
    )
    first_assignees = assignees.groupBy("id").agg(
        F.min_by("assignee", "since"), F.lit(FIRST_ASSIGNEE_WEIGHT)
    )
    return assignees.select(
        "id", "assignee", F.lit(PAST_ASSIGNEE_WEIGHT).alias("weight")
    ).union(first_assignees)


def _collect_top_assignees(
    scores: DataFrame, keys: Sequence[str], n_people: int, output_col: str
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("score"), "assignee")
    )
    top_assignees = scores.withColumn("place", rank).filter(F.col("place") <= n_people)
    sortable_entry = F.struct((-F.col("score")).alias("order"), "assignee")
    return top_assignees.groupBy(*keys).agg(
        F.collect_list(sortable_entry).alias(output_col)
    )
