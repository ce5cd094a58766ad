"""Cluster similar projects and detect anomalies in users' daily editing activity."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuetrail.attributes import PROJECT, STATUS
from issuetrail.functions.dates import day_of, floor_time
from issuetrail.operators.change_log import LOG_ORDER
from issuetrail.operators.sizing import materialize_and_size, estimate_task_count
from issuetrail.operators.skew import skew_join, pieces_per_key
from issuetrail.plans.history import Source, open_history
from issuetrail.sources.scratch import materialize

# K-means can converge to a poor local optimum. Restart with a new seed until at most this fraction
# of the variance between projects is unexplained, or `MAX_ATTEMPTS` is reached.
TARGET_UNEXPLAINED_RATIO = 0.6
MAX_ATTEMPTS = 6

# Daily metrics compared for each user, mapped to the `reason` reported when they are too high.
EDITING_SIGNALS = {
    "n_journals": "volume",
    "n_issues": "breadth",
    "n_closings": "closing",
    "peak_per_minute": "speed",
}
# Prior strength: a user's own baseline gets half the weight at this many other active days.
PRIOR_DAYS = 5
# Lower bound on the standard deviation of log counts, so that low-variance users are not flagged
# for one extra edit.
MIN_SPREAD = 0.25


def cluster_projects(
    spark: SparkSession, source: Source, n_clusters: int = 5
) -> DataFrame:
    """Cluster projects by the time their open issues spend in each status.

    Projects in a cluster share a bottleneck. A project's profile is its share of open issue-days
    in each status, and `distance` is the Euclidean distance from it to the cluster centroid.
    """
    history = open_history(spark, source)
    status_days = materialize(
        history.spans([PROJECT, STATUS])
        .filter(F.col("project").isNotNull() & ~history.is_closed())
        .groupBy("project", "status")
        .agg(F.sum(F.datediff("valid_to", "valid_from")).alias("n_days"))
    )
    statuses = [
        row.status
        for row in status_days.select("status").distinct().orderBy("status").collect()
    ]

    def compute_share(status: str | None) -> Column:
        days_in_status = F.when(
            F.col("status").eqNullSafe(status), F.col("n_days")
        ).otherwise(0)
        return F.sum(days_in_status) / F.sum("n_days")

    shares = {
        f"share_{index}": compute_share(status)
        for index, status in enumerate(statuses or [None])
    }
    profiles = materialize(
        status_days.groupBy("project").agg(
            F.sum("n_days").alias("n_issue_days"),
            *[column.alias(name) for name, column in shares.items()],
        )
    )
    clustered = _cluster_with_kmeans(profiles, list(shares), n_clusters)
    centroid_cols = [F.avg(name).alias(f"mean_{name}") for name in shares]
    centroids = clustered.groupBy("cluster_no").agg(*centroid_cols)
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in shares)
    )
    return skew_join(
        clustered, centroids, "cluster_no", "inner", spread_by="project"
    ).select("project", "n_issue_days", "cluster_no", distance.alias("distance"))


def unusual_editing(
    spark: SparkSession, source: Source, threshold: float = 4.0
) -> DataFrame:
    """Score each user's active days by how far they exceed that user's baseline.

    `score` is the highest z-score among the `EDITING_SIGNALS`, and `reason` names that signal. The
    user's baseline excludes the scored day, so an outlier cannot mask itself; users with few days
    are compared mostly with the global baseline. Unknown users are grouped under a null name.
    """
    history = open_history(spark, source)
    is_closing = (
        STATUS.is_changed()
        & history.is_closed("value")
        & ~history.is_closed("old_value")
    )
    minute = floor_time("created_on", timedelta(minutes=1))
    edits = history.log().select(
        *LOG_ORDER,
        "user",
        "issue_id",
        minute.alias("minute"),
        is_closing.alias("closes"),
    )
    journals = _repartition_by_journal(edits).groupBy(
        "id", "user", "issue_id", "minute"
    )
    minute_keys = ["user", "day", "minute"]
    issue_keys = ["user", "day", "issue_id"]
    is_minute_group = F.col("minute").isNotNull()
    daily_stats = materialize(
        journals.agg(F.bool_or("closes").alias("closes"))
        .withColumn("day", day_of("minute"))
        .groupingSets([minute_keys, issue_keys], *minute_keys, "issue_id")
        .agg(F.count("*").alias("n"), F.count_if("closes").alias("closings"))
        .groupBy("user", "day")
        .agg(
            F.sum(F.when(is_minute_group, F.col("n"))).alias("n_journals"),
            F.count("issue_id").alias("n_issues"),
            F.sum(F.when(is_minute_group, F.col("closings"))).alias("n_closings"),
            F.max(F.when(is_minute_group, F.col("n"))).alias("peak_per_minute"),
        )
    )
    global_moments = daily_stats.agg(
        *[
            F.array(F.avg(F.log1p(name)), F.avg(F.log1p(name) ** 2)).alias(name)
            for name in EDITING_SIGNALS
        ]
    ).first()
    user_window = Window.partitionBy("user")

    def compute_baseline(value: Column, prior_mean: float | None) -> Column:
        smoothed_sum = (
            F.sum(value).over(user_window) - value + PRIOR_DAYS * (prior_mean or 0.0)
        )
        return smoothed_sum / (F.count("*").over(user_window) - 1 + PRIOR_DAYS)

    def score_signal(signal: str) -> Column:
        log_count, (global_mean, global_mean_square) = (
            F.log1p(signal),
            global_moments[signal],
        )
        mean = compute_baseline(log_count, global_mean)
        variance = F.greatest(
            compute_baseline(log_count**2, global_mean_square) - mean**2,
            F.lit(MIN_SPREAD**2),
        )
        z_score = (log_count - mean) / F.sqrt(variance)
        return F.struct(
            z_score.alias("score"), F.lit(EDITING_SIGNALS[signal]).alias("reason")
        )

    scored = daily_stats.withColumn(
        "worst", F.greatest(*map(score_signal, EDITING_SIGNALS))
    )
    is_unusual = F.col("worst.score") >= threshold
    return scored.select(
        *daily_stats.columns, "worst.*", is_unusual.alias("is_unusual")
    )


def _repartition_by_journal(edits: DataFrame) -> DataFrame:
    """Repartition log rows by journal, salted if needed, for grouping by journal, minute and issue.

    This also keeps the aggregation out of the tasks that hold both sides of the change log join.
    """
    edits, n_bytes = materialize_and_size(edits, copies=3)
    n_salts = pieces_per_key(edits, "id")
    salt = [] if n_salts is None else [F.pmod(F.xxhash64("detail_id"), n_salts)]
    return edits.repartition(
        estimate_task_count(edits.sparkSession, n_bytes), "id", *salt
    )


def _cluster_with_kmeans(
    df: DataFrame, feature_cols: Sequence[str], n_clusters: int
) -> DataFrame:
    total_sum_of_squares = df.agg(
        sum(map(F.var_pop, feature_cols)) * F.count("*")
    ).first()[0]
    if not total_sum_of_squares:
        return df.withColumn("cluster_no", F.lit(0))
    features_df = df.withColumn("features", array_to_vector(F.array(*feature_cols)))
    models = []
    for seed in range(MAX_ATTEMPTS):
        models.append(
            KMeans(k=n_clusters, seed=seed, predictionCol="cluster_no").fit(features_df)
        )
        if (
            models[-1].summary.trainingCost
            <= TARGET_UNEXPLAINED_RATIO * total_sum_of_squares
        ):
            break
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
