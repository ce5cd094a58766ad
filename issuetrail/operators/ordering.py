"""Order-dependent operations that avoid sending a whole hot key or table to a single task."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuetrail.functions.arrays import array_literal
from issuetrail.operators.skew import BLOCK, split_hot_keys
from issuetrail.session import shuffle_partitions
from issuetrail.sources.scratch import checkpoint, materialize

# Spark numbers output files with five digits; more would not sort by name.
MAX_RANGES = 100_000

_CARRY_OVER = "_handover"
# `monotonically_increasing_id` stores the row index within a partition in its low bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add each of `values` as a column, forward-filled with the last non-null value per key.

    Wrap a value in a struct to propagate nulls too; with `include_current=False` this returns the
    previous row's value. The `order_by` columns must be non-null integers.

    Hot keys are split into blocks that are windowed separately. Each block starts with an extra
    carry-over row holding the last values of the preceding blocks.
    """
    split_df = split_hot_keys(materialize(df), keys, order_by).withColumns(dict(values))

    def get_last_non_null(name: str) -> Column:
        return F.max_by(
            name, F.when(F.col(name).isNotNull(), F.struct(*order_by))
        ).alias(name)

    block_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_rows = (
        split_df.filter(F.col(BLOCK).isNotNull())
        .groupBy(*keys, BLOCK)
        .agg(F.lit(True).alias(_CARRY_OVER), *map(get_last_non_null, values))
        .withColumns(
            {name: F.last(name, ignorenulls=True).over(block_window) for name in values}
        )
    )
    fill_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*map(F.asc_nulls_first, order_by))
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        split_df.unionByName(carry_over_rows, allowMissingColumns=True)
        .withColumns(
            {name: F.last(name, ignorenulls=True).over(fill_window) for name in values}
        )
        .filter(F.col(_CARRY_OVER).isNull())
        .drop(BLOCK, _CARRY_OVER)
    )


def collect_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    shorten: Callable[[Column], Column] = lambda values: values,
) -> DataFrame:
    """Collect the values of `column` into one array per key, sorted by `order_by`.

    Hot keys are sorted block by block, so the final task only concatenates presorted arrays.
    `shorten` is applied to each block's array and again to the result, which must fit in one row.
    """

    def collect_sorted(*sort_columns: str) -> Column:
        items = F.collect_list(F.struct(*sort_columns, F.col(column).alias("item")))
        return F.sort_array(items)["item"]

    split_df = split_hot_keys(materialize(df), keys, order_by)
    block_arrays = split_df.groupBy(*keys, BLOCK).agg(
        shorten(collect_sorted(*order_by)).alias(column)
    )
    merged = block_arrays.groupBy(*keys).agg(
        F.flatten(collect_sorted(BLOCK)).alias(column)
    )
    return merged.withColumn(column, shorten(F.col(column)))


def sort_with_row_numbers(
    df: DataFrame, *order_by: str | Column, ranged: bool = False
) -> DataFrame:
    """Sort rows globally and add a 1-based `row_no` column.

    Each task numbers its own range; only per-partition counts are collected to compute offsets.
    The result stays sorted, so an unpartitioned write produces files in sort order.

    Set `ranged` to skip the shuffle for input that is already range-partitioned. Its partitioning
    must be fixed, and the first `order_by` column must be a non-null integer. For each value of
    that column, successive partitions must hold consecutive ranges. A write partitioned by that
    column then produces files in sort order.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    if ranged:
        offset = _get_partition_offset(df, order_by[0])
        return df.sortWithinPartitions(*order_by).withColumn(
            "row_no", offset + row_index
        )
    partition_cap = (
        [MAX_RANGES] if shuffle_partitions(df.sparkSession) > MAX_RANGES else []
    )
    sorted_df = checkpoint(
        df.repartitionByRange(*partition_cap, *order_by).sortWithinPartitions(*order_by)
    )
    counts = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    start_offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=1
    )
    start_offset = array_literal(list(start_offsets))[F.spark_partition_id()]
    return sorted_df.withColumn("row_no", start_offset + row_index)


def _get_partition_offset(df: DataFrame, group_column: str) -> Column:
    """Return the offset from a `ranged` row's index in its sorted partition to its row number."""
    counts = df.groupBy(group_column, F.spark_partition_id()).count().collect()
    offsets = defaultdict(dict)
    rows_seen = Counter()
    next_row_no = 1
    for value, partition_id, n_rows in sorted(counts):
        offsets[partition_id][value] = next_row_no - rows_seen[partition_id]
        rows_seen[partition_id] += n_rows
        next_row_no += n_rows
    offset_maps = [
        offsets[partition_id] for partition_id in range(max(offsets, default=0) + 1)
    ]

    def get_partition_array(extract: Callable[[dict], Iterable[int]]) -> Column:
        arrays = [list(extract(offset_map)) for offset_map in offset_maps]
        return array_literal(arrays, "array<bigint>")[F.spark_partition_id()]

    position = F.array_position(
        get_partition_array(dict.keys), F.col(group_column).cast("bigint")
    )
    return F.element_at(get_partition_array(dict.values), position.cast("int"))
