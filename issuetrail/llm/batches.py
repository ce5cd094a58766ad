"""Apply NumPy functions to a DataFrame's text in size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from issuetrail.llm.words import run_offsets, run_starts

# Sized so that a slice's working arrays fit in the CPU cache. Longer texts are never split.
SLICE_BYTES = 1 << 20
# Result key that maps each output row to the index of its input row.
ROW_INDEX_COLUMN = "row"


class Slice:
    """Consecutive rows of a partition, backed by an Arrow record batch."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch

    def __len__(self) -> int:
        return self.batch.num_rows

    def __getitem__(self, column: str) -> np.ndarray:
        return self.batch[column].to_numpy(zero_copy_only=False)

    def texts(self, column: str = "text") -> list[bytes | None]:
        """Return the values of a column selected with `text_bytes`."""
        return self.batch[column].to_pylist()

    def nested(self, column: str) -> list[np.ndarray]:
        """Flatten an array-of-structs column into parent row indices, then one array per field."""
        list_array = self.batch[column]
        arrays = [pc.list_parent_indices(list_array), *list_array.flatten().flatten()]
        return [array.to_numpy(zero_copy_only=False) for array in arrays]


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes aliased as `text`, the input format that tasks expect."""
    return F.col(column).cast("binary").alias("text")


def iter_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[Slice]:
    """Split batches into slices of at most `size` bytes of `text`, not counting their last row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        boundaries = [
            *run_starts(run_offsets(lengths)[:-1] // size).tolist(),
            batch.num_rows,
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield Slice(batch.slice(start, end - start))


def map_slices(
    df: DataFrame,
    func: Callable[[Slice], Mapping[str, Any]],
    schema: str,
    *,
    keep: Iterable[str] = (),
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of `df`. It must return the columns of `schema`, keyed by name.

    The `keep` columns pass through from the input, aligned by the result's `ROW_INDEX_COLUMN` entry
    if present and by position otherwise. The closure of `func` is sent to each executor once, so
    its size must be bounded.
    """
    keep, result_schema = list(keep), StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in iter_slices(batches, size):
            result = func(batch_slice)
            passthrough = [batch_slice.batch[name] for name in keep]
            if ROW_INDEX_COLUMN in result:
                passthrough = [
                    column.take(pa.array(result[ROW_INDEX_COLUMN], pa.int64()))
                    for column in passthrough
                ]
            result_columns = [
                pa.array(result[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(
                passthrough + result_columns, keep + arrow_schema.names
            )

    return df.mapInArrow(
        process_partition,
        StructType([df.schema[name] for name in keep] + result_schema.fields),
    )


def build_list_array(
    values: np.ndarray | Mapping[str, Any], row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Build an Arrow list array by grouping `values` by `row_indices`, which must be sorted.

    If `values` maps field names to arrays, the list elements are structs.
    """
    if isinstance(values, Mapping):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    offsets = run_offsets(np.bincount(row_indices, minlength=n_rows))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
