"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuetrail.sources.scratch import materialize

# A band spans 2 ** BAND_BITS consecutive values.
BAND_BITS = 14


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `n`, `mean` and linearly interpolated percentiles per group.

    `column` must contain non-null integers.

    Spark's `percentile` holds all distinct values of a group in one buffer. This function instead
    buckets values into bands, uses cumulative counts to find the bands containing the target
    ranks, and sorts only those bands.
    """
    value = F.col(column).cast("bigint").alias("value")
    histogram = materialize(df.groupBy(F.struct(*keys).alias("group"), value).count())
    histogram = histogram.withColumn("band", F.shiftright("value", BAND_BITS))

    group_window = Window.partitionBy("group")
    weighted_value = F.col("value").cast("double") * F.col("count")
    bands = (
        histogram.groupBy("group", "band")
        .agg(F.sum("count").alias("size"), F.sum(weighted_value).alias("total"))
        .withColumns(
            {
                "n": F.sum("size").over(group_window),
                "total": F.sum("total").over(group_window),
                "below": F.sum("size").over(group_window.orderBy("band"))
                - F.col("size"),
            }
        )
    )
    positions = {
        name: quantile * (F.col("n") - 1) for name, quantile in quantiles.items()
    }
    ranks = [
        to_rank(position)
        for position in positions.values()
        for to_rank in (F.floor, F.ceil)
    ]
    target_bands = bands.filter(
        reduce(or_, [_contains_rank(rank, "size") for rank in ranks])
    )

    band_window = Window.partitionBy("group", "band").orderBy("value")
    ranked = histogram.join(target_bands, ["group", "band"]).withColumn(
        "below", F.col("below") + F.sum("count").over(band_window) - F.col("count")
    )

    def get_value_at(rank: Column) -> Column:
        return F.max(F.when(_contains_rank(rank, "count"), F.col("value")))

    def interpolate(position: Column) -> Column:
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    results = ranked.groupBy("group", "n").agg(
        (F.max("total") / F.col("n")).alias("mean"),
        *[interpolate(position).alias(name) for name, position in positions.items()],
    )
    return results.select("group.*", "n", "mean", *quantiles)


def _contains_rank(rank: Column, count_column: str) -> Column:
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col(count_column))
