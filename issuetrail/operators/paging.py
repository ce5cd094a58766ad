"""Filter and paginate rows for incremental loads."""

from collections.abc import Callable, Iterable, Iterator
from datetime import date
from functools import cache
from itertools import repeat
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuetrail.functions.dates import midnight

HISTOGRAM_BINS = 1_024

# The minimum id, maximum id and row count of an id range.
Bin = tuple[int, int, int]


class IdRankIndex:
    """Finds the id of the n-th row without sorting, using successively finer histograms.

    `histogram(low, high, width)` returns the bins of that width between two ids. Each histogram is
    cached and covers only one bin of the previous level.
    """

    def __init__(
        self, root_bin: Bin, histogram: Callable[[int, int, int], Iterable[Bin]]
    ):
        self._whole = root_bin
        self.n_rows = root_bin[2]
        self._bins = cache(
            lambda low, high: sorted(
                histogram(low, high, (high - low) // HISTOGRAM_BINS + 1)
            )
        )

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a rank index over the `id` column of `df`."""
        aggregates = [F.min("id"), F.max("id"), F.count("*")]

        def compute_histogram(low: int, high: int, width: int) -> Iterator[Bin]:
            bins = df.filter(F.col("id").between(low, high)).groupBy(
                F.expr(f"id DIV {width}")
            )
            return (row[1:] for row in bins.agg(*aggregates).collect())

        return cls(tuple(df.agg(*aggregates).first()), compute_histogram)

    def page_ends(self, limits: Iterable[int]) -> Iterator[int]:
        """Yield the last id of each page, extending the page to all rows that share that id."""
        n_consumed = 0
        for limit in limits:
            if n_consumed == self.n_rows:
                return
            last_id, n_consumed = self._at(n_consumed + limit)
            yield last_id

    def _at(self, rank: int) -> tuple[int, int]:
        """Return the id at a 1-based rank and the number of rows up to and including that id.

        A rank beyond the last row resolves to the highest id.
        """
        (low, high, bin_rows), n_preceding = self._whole, 0
        while low < high and rank < n_preceding + bin_rows:
            for low, high, bin_rows in self._bins(low, high):
                if rank <= n_preceding + bin_rows:
                    break
                n_preceding += bin_rows
        return high, n_preceding + bin_rows


def incremental_filter(df: DataFrame, last_id: int, as_of: date) -> DataFrame:
    """Return rows past the `last_id` cursor created before `as_of`, which is an incomplete day."""
    return df.filter((F.col("id") > last_id) & (F.col("created_on") < midnight(as_of)))


def arrived_between(
    start: date | None, end: date | None, time_column: str | None = None
) -> Column:
    """Check whether a row arrived in the date range [`start`, `end`). None means unbounded.

    Uses `time_column` if given, otherwise `arrived_on`, falling back to `created_on` for trackers
    that do not record arrival times. Rows with no timestamp match only when `end` is None.
    """
    arrival = (
        F.col(time_column) if time_column else F.coalesce("arrived_on", "created_on")
    )
    after_start = F.lit(True) if start is None else arrival >= midnight(start)
    if end is None:
        return after_start | arrival.isNull()
    return after_start & (arrival < midnight(end))


def get_id_range(df: DataFrame) -> tuple[int, int]:
    """Return the minimum and maximum id, or the empty range (1, 0) if there are no rows."""
    low, high = df.agg(F.min("id"), F.max("id")).first()
    return (1, 0) if low is None else (low, high)


def get_page(df: DataFrame, limit: int | None) -> DataFrame:
    """Return the `limit` rows with the lowest ids, including ties on the last id.

    Change log rows share their journal's id, which is also the cursor, so ending a page partway
    through a journal would skip its remaining rows. The page is a filter on `id`, which is pushed
    down to the scans and keeps the rows distributed across tasks.
    """
    if limit is None:
        return df
    return df.filter(F.col("id") <= F.lit(get_page_end_id(df, limit)))


def get_page_end_id(df: DataFrame, limit: int | None) -> int | None:
    """Return the last id of the page that `get_page` selects.

    This is the `limit`-th lowest id, the highest id if there are fewer rows, or None if empty.
    """
    rank_index = IdRankIndex.of(df)
    return next(
        rank_index.page_ends(iter_page_limits(limit, None, rank_index.n_rows)), None
    )


def iter_page_limits(
    total_limit: int | None, page_size: int | None, n_rows: int
) -> Iterator[int]:
    """Split `total_limit` into per-page limits for an input of `n_rows`. None means no limit."""
    if total_limit is None:
        return repeat(page_size or n_rows)
    size = page_size or max(total_limit, 1)
    return (min(size, total_limit - offset) for offset in range(0, total_limit, size))
