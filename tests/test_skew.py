"""Skew-aware operators match their standard equivalents and spread hot keys across partitions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from issuetrail.attributes import ASSIGNEE
from issuetrail.operators import paging
from issuetrail.operators.ordering import (
    forward_fill,
    collect_in_order,
    sort_with_row_numbers,
)
from issuetrail.operators.percentiles import exact_percentiles
from issuetrail.operators.skew import BLOCK, skew_join, pieces_per_key, split_hot_keys
from issuetrail.plans.exports import publish_issues
from issuetrail.sources.scratch import materialize
from issuetrail.sources.tracker import Tracker
from tests.support.compare import collect_sorted_rows
from tests.support.extracts import write_extract
from tests.support.settings import session_settings
from tests.support.story import make_detail, make_issue, january, make_journal

N_ROWS = 12_000
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Build rows where a third have key 7, a third have a null key, and `position` is highly skewed."""
    return materialize(
        spark.range(N_ROWS).selectExpr(
            "id",
            "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key",
            "id * id * id * id - 5 AS position",
            "IF(id % 997 < 5, id, NULL) AS rare",
        )
    )


def max_partition_fraction(df, *partition_cols):
    sizes = [row["count"] for row in df.groupBy(*partition_cols).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 8])
def test_salted_join_matches_standard_join(spark, skewed, no_broadcast, how, first_key):
    lookup_df = (
        spark.range(first_key, 1200)
        .filter("id % 10 > 0")
        .selectExpr("int(id) AS key", "-id")
    )
    assert collect_sorted_rows(
        skew_join(skewed, lookup_df, "key", how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, no_broadcast
):
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id")
    with session_settings(spark, NO_PARTITION_COALESCING):
        assert (
            max_partition_fraction(
                skewed.join(lookup_df, "key", "left"), F.spark_partition_id()
            )
            > 0.33
        )
        assert (
            max_partition_fraction(
                skew_join(skewed, lookup_df, "key"), F.spark_partition_id()
            )
            < 0.2
        )


def test_skewed_initial_assignee_is_spread_across_partitions(
    spark, tmp_path, no_broadcast
):
    ids = range(1, 4_001)
    source = write_extract(
        tmp_path,
        issues=[make_issue(i, january(1), assigned_to_id=i) for i in ids],
        users=[{"id": i, "login": f"user{i}"} for i in ids],
        journals=[make_journal(i, i, january(2)) for i in ids[::2]],
        journal_details=[
            make_detail(i, i, "assigned_to_id", "7", str(i)) for i in ids[::2]
        ],
    )
    tracker = Tracker(spark, source)
    with session_settings(spark, NO_PARTITION_COALESCING):
        published_df = publish_issues(tracker, tracker.issues, [ASSIGNEE])
        assert max_partition_fraction(published_df, F.spark_partition_id()) < 2 / 8


def test_keys_are_split_in_proportion_to_row_count(spark):
    df = spark.range(N_ROWS).selectExpr("IF(id < 4500, 0, greatest(id, 5600)) AS k")
    split_counts_df = (
        df.select("k", pieces_per_key(df, "k").alias("n")).filter("n > 1").distinct()
    )
    assert collect_sorted_rows(split_counts_df) == [(0, 16), (5600, 4)]


@pytest.mark.parametrize("order", [["position"], ["phase", "id"]])
def test_hot_keys_are_split_into_balanced_ordered_blocks(skewed, order):
    split_df = split_hot_keys(
        skewed.withColumn("phase", F.expr("id DIV 9000")), ["key"], order
    )
    assert max_partition_fraction(split_df, "key", BLOCK) < 0.04
    blocks = [
        row[0]
        for row in split_df.filter("key = 7")
        .orderBy("position")
        .select(BLOCK)
        .collect()
    ]
    assert blocks == sorted(blocks)
    assert split_df.filter(F.col(BLOCK).isNotNull() & (F.col("key") != 7)).isEmpty()


@pytest.mark.parametrize("include_current", [True, False])
def test_forward_fill_matches_single_window_per_key(skewed, include_current):
    values = {"last_rare": F.col("rare"), "last_row": F.struct("id", "rare")}
    window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    expected_df = skewed.select(
        "*", *[F.last(value, True).over(window) for value in values.values()]
    )
    filled_df = forward_fill(
        skewed, ["key"], ["position"], values, include_current=include_current
    )
    assert collect_sorted_rows(filled_df) == collect_sorted_rows(expected_df)


def test_collect_in_order_preserves_order_across_blocks(skewed):
    collected_df = collect_in_order(skewed, ["key"], ["position"], "id")
    expected_df = skewed.groupBy("key").agg(F.sort_array(F.collect_list("id")))
    assert collect_sorted_rows(collected_df) == collect_sorted_rows(expected_df)


def test_row_numbering_is_distributed_across_partitions(spark, skewed):
    with session_settings(spark, NO_PARTITION_COALESCING):
        numbered_df = sort_with_row_numbers(skewed, "key", F.desc("id"))
        assert max_partition_fraction(numbered_df, F.spark_partition_id()) < 0.25
    expected = skewed.orderBy("key", F.desc("id")).collect()
    assert numbered_df.collect() == [
        (*row, number) for number, row in enumerate(expected, 1)
    ]


def test_bucketed_percentiles_are_exact(skewed):
    df = skewed.selectExpr(
        "IF(key > 20, key, key % 2) AS key", "(id DIV 4) * id - 999 AS x"
    )
    fractions = {"lowest": 0.0, "middle": 0.5, "high": 0.85, "highest": 1.0}
    expected_df = df.groupBy("key").agg(
        F.count("*"),
        F.avg("x"),
        *[F.percentile("x", fraction) for fraction in fractions.values()],
    )
    actual = collect_sorted_rows(exact_percentiles(df, ["key"], "x", fractions))
    assert actual == [pytest.approx(row) for row in collect_sorted_rows(expected_df)]


@pytest.mark.parametrize(
    "limit", [1, 300, paging.HISTOGRAM_BINS + 1, 7_000, 11_999, 12_000, 50_000]
)
def test_get_page_returns_lowest_ids_up_to_limit_with_ties(spark, limit):
    rng = Random(0)
    ids = sorted([5_000] * 4_000 + [int(2 ** rng.uniform(0, 62)) for _ in range(8_000)])
    df = materialize(spark.createDataFrame([(row_id,) for row_id in ids], "id bigint"))
    last_id = ids[min(limit, len(ids)) - 1]
    assert collect_sorted_rows(paging.get_page(df, limit)) == [
        (row_id,) for row_id in ids if row_id <= last_id
    ]
