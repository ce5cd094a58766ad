"""Lookups in sorted boundary lists that are known at query planning time."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str = "bigint") -> Column:
    """Build a single array constant from numbers or lists of numbers.

    Uses JSON because `lit` would add one expression per element.
    """
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def count_boundaries_at_or_below(
    boundaries: Sequence, value: Column, element_type: str = "bigint"
) -> Column:
    """Count the sorted `boundaries` that are at or below `value`, using binary search."""
    boundary_array = array_literal(boundaries, element_type)

    def search_step(acc: Column, stride: Column) -> Column:
        candidate = acc + stride
        return F.when(
            F.get(boundary_array, candidate - 1) <= value, candidate
        ).otherwise(acc)

    strides = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]
    return F.aggregate(F.lit(strides), F.lit(0), search_step)
