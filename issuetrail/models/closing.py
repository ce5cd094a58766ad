"""Predict, at creation time, how soon an issue will be closed.

Models train on issues created before the `split` date (default: the start of the last month) and
score those created on or after it. Features use only the initial values and the creation time.
"""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.attributes import (
    AUTHOR,
    PRIORITY,
    PROJECT,
    STATUS,
    TRACKER,
    get_column_names,
)
from issuetrail.functions.dates import day_of, elapsed_seconds, midnight
from issuetrail.operators.skew import skew_join
from issuetrail.plans.history import Source, open_history
from issuetrail.sources.scratch import cached, materialize_and_measure

# Attributes backed by small lookup tables are one-hot encoded.
LOW_CARDINALITY_ATTRIBUTES = (TRACKER, PRIORITY, STATUS)
# High-cardinality attributes are target encoded with a join, so the model size does not depend
# on the number of projects and users.
HIGH_CARDINALITY_ATTRIBUTES = (PROJECT, AUTHOR)
# Target encoding smoothing: a category with this many issues has its effect shrunk by half.
PRIOR_ISSUES = 25
REGULARIZATION = 0.01


def predict_timely_close(
    spark: SparkSession,
    source: Source,
    split: date | None = None,
    within: timedelta = timedelta(days=7),
) -> DataFrame:
    """Predict each new issue's `probability` of closing `within` a period, by logistic regression.

    `timely` is the actual outcome, or null until the period has elapsed. The training cutoff is
    `split` minus `within`, so every training label was already known at `split`.
    """
    history = open_history(spark, source)
    split = split or history.last_month
    is_timely = F.col("closed_on") <= F.col("created_on") + F.lit(within)
    is_outcome_known = F.col("created_on") < midnight(history.as_of) - F.lit(within)
    issues = history.outcomes(
        LOW_CARDINALITY_ATTRIBUTES + HIGH_CARDINALITY_ATTRIBUTES
    ).withColumn("timely", F.when(is_outcome_known, is_timely.eqNullSafe(True)))
    is_training = F.col("created_on") < midnight(split) - F.lit(within)
    label = F.when(is_training, F.col("timely").cast("double"))
    predictions = _fit_and_predict(
        issues, label, split, "binomial", without_training=0.5
    )
    return predictions.select("id", F.col("estimate").alias("probability"), "timely")


def predict_lead_time(
    spark: SparkSession, source: Source, split: date | None = None
) -> DataFrame:
    """Return the predicted and actual hours to close for each new issue.

    Lead times range from minutes to months, so the model fits their logarithm and estimates a
    median. It trains on issues closed before `split`, so predictions are conditional on closing.
    """
    history = open_history(spark, source)
    split = split or history.last_month
    hours = elapsed_seconds("created_on", "closed_on") / 3600
    outcomes = history.outcomes(
        LOW_CARDINALITY_ATTRIBUTES + HIGH_CARDINALITY_ATTRIBUTES
    )
    label = F.when(
        F.greatest("created_on", "closed_on") < midnight(split), F.log1p(hours)
    )
    return _fit_and_predict(
        outcomes, label, split, "gaussian", without_training=0.0
    ).select(
        "id",
        F.greatest(F.expm1("estimate"), F.lit(0.0)).alias("predicted_hours"),
        hours.alias("actual_hours"),
    )


def _fit_and_predict(
    issues: DataFrame, label: Column, split: date, family: str, without_training: float
) -> DataFrame:
    """Fit on non-null labels and return issues created on or after `split` with an `estimate`."""
    is_scored = F.col("created_on") >= midnight(split)
    labelled, (mean_label, min_label, max_label) = materialize_and_measure(
        issues.withColumn("label", label),
        F.array(F.avg("label"), F.min("label"), F.max("label")),
    )
    if min_label == max_label:
        constant = without_training if mean_label is None else mean_label
        return labelled.filter(is_scored).withColumn("estimate", F.lit(constant))
    features_df = _with_features(labelled, mean_label)
    regression = GeneralizedLinearRegression(
        family=family, regParam=REGULARIZATION, tol=1e-3
    )
    with cached(
        features_df.filter(F.col("label").isNotNull()).select("features", "label")
    ) as train_df:
        model = regression.fit(train_df)
    return model.setPredictionCol("estimate").transform(features_df.filter(is_scored))


def _with_features(issues: DataFrame, mean_label: float) -> DataFrame:
    features_df, encoded_cols = issues, []
    residual = F.col("label") - mean_label
    for name in get_column_names(HIGH_CARDINALITY_ATTRIBUTES):
        stats = issues.groupBy(name).agg(
            F.sum(residual).alias("total"), F.count("label").alias("n")
        )
        # Leave-one-out encoding: exclude each training row's own label to avoid target leakage.
        n_others = F.col("n") - F.col("label").isNotNull().cast("int")
        encoding = (F.col("total") - F.zeroifnull(residual)) / (n_others + PRIOR_ISSUES)
        encoded_cols.append(f"{name}_effect")
        joined = skew_join(features_df, stats, name, keys_like=issues)
        features_df = joined.withColumn(encoded_cols[-1], F.zeroifnull(encoding)).drop(
            "total", "n"
        )

    categorical_cols = [
        *map(F.col, get_column_names(LOW_CARDINALITY_ATTRIBUTES)),
        F.dayname(day_of("created_on")),
    ]
    train_df = issues.filter(F.col("label").isNotNull())
    categories = train_df.agg(
        *[F.sort_array(F.collect_set(column)) for column in categorical_cols]
    ).first()
    one_hot_cols = [
        column.eqNullSafe(value).cast("double")
        for column, values in zip(categorical_cols, categories)
        for value in values
    ]
    return features_df.withColumn(
        "features", array_to_vector(F.array(*one_hot_cols, *encoded_cols))
    )
