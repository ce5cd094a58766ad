"""Shared streaming utilities: file sources, idempotent micro-batches and historical replay."""

from abc import ABC, abstractmethod
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from issuetrail.functions.text import has_text
from issuetrail.operators.change_log import NOTES_MASK
from issuetrail.sources.filesystem import Folder, escape_glob
from issuetrail.sources.scratch import cached, scratch_path
from issuetrail.sources.tracker import Tracker

MAX_BYTES_PER_BATCH = 16 * 2**30


class LiveTable(ABC):
    """A result maintained by a streaming query. Its tables and checkpoint share one folder."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = (folder or scratch_path(spark, "stream")).rstrip("/")

    def load_static_rows(self) -> None:
        """Load non-streaming data, such as new issues. Called each time the query starts."""

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply row-level filters and projections to the raw streams ahead of `apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, tag: str) -> None:
        """Process a micro-batch. A failed batch is retried with the same idempotency key, `tag`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result over all batches processed so far."""

    def follow(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint.

        By default the query stops once it has caught up; pass `processingTime` to keep it running.
        """

        def apply_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                self.apply(batch, f"batch-{batch_id}")

        self.load_static_rows()
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(apply_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders in size-limited micro-batches."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(escape_glob(folder), recursiveFileLookup=True)


class Feed(NamedTuple):
    """Stored rows to replay as a stream, with their arrival-order column and key columns."""

    rows: DataFrame
    arrival: str
    key: tuple[str, ...] = ("id",)


def build_journal_feed(tracker: Tracker) -> Feed:
    """Build a feed of a tracker's journals, with non-blank notes masked."""
    notes = F.when(has_text(F.col("notes")), NOTES_MASK).otherwise(F.col("notes"))
    return Feed(tracker.table("journals").withColumn("notes", notes), "arrived_on")


def replay_into(table: LiveTable, *feeds: Feed, n_deliveries: int = 3) -> DataFrame:
    """Replay stored rows into a live table and return its result.

    Previously unseen rows are split into `n_deliveries` partitions, which are moved one at a time
    into an inbox next to the table's folder. After each delivery the query resumes from its
    checkpoint, catches up and stops, as a scheduled run would. An interrupted replay is safe to
    rerun.
    """
    inboxes = [
        _Inbox(f"{table.folder}.inbox/{i}", feed) for i, feed in enumerate(feeds)
    ]
    for inbox in inboxes:
        inbox.take_new_rows(n_deliveries)
    while True:
        n_pending = sum(inbox.deliver_next() for inbox in inboxes)
        table.follow(*[inbox.stream() for inbox in inboxes]).awaitTermination()
        if not n_pending:
            return table.read()


class _Inbox:
    """Landing area for one feed. Deliveries move from `waiting` to `arrived` to be streamed."""

    def __init__(self, path: str, feed: Feed):
        self._spark = feed.rows.sparkSession
        self._path = path
        self._feed = feed
        self._folder = Folder(self._spark, path)

    def take_new_rows(self, n_deliveries: int) -> None:
        df, load_id = self._feed.rows, uuid4().hex
        if self._folder.exists("rows"):
            reader = self._spark.read.schema(df.schema)
            existing = reader.parquet(
                escape_glob(f"{self._path}/rows"), recursiveFileLookup=True
            )
            df = df.join(existing, list(self._feed.key), "left_anti")
        deliveries = df.withColumn(
            "delivery", _assign_delivery_number(df, self._feed.arrival, n_deliveries)
        )
        deliveries.write.partitionBy("delivery").parquet(
            f"{self._path}/staged/{load_id}"
        )
        self._folder.move(f"staged/{load_id}", f"rows/waiting/{load_id}")
        Folder(self._spark, f"{self._path}/rows/arrived").create()

    def deliver_next(self) -> int:
        """Move the next pending delivery, if any, to `arrived` and return the number remaining."""
        pending = [
            f"{load_id}/{delivery}"
            for load_id in self._folder.names("rows/waiting")
            for delivery in self._folder.names(f"rows/waiting/{load_id}")
        ]
        for delivery in pending[:1]:
            self._folder.move(f"rows/waiting/{delivery}", f"rows/arrived/{uuid4().hex}")
        return len(pending[1:])

    def stream(self) -> DataFrame:
        return read_inbox(
            self._spark, f"{self._path}/rows/arrived", self._feed.rows.schema
        )


def _assign_delivery_number(df: DataFrame, order_col: str, n_deliveries: int) -> Column:
    quantiles = [(i + 1) / n_deliveries for i in range(n_deliveries)]
    bounds = df.agg(
        F.percentile_approx(order_col, quantiles, 100).cast("array<string>")
    ).first()[0]
    splits = [
        F.lit(bound).cast(df.schema[order_col].dataType)
        for bound in (bounds or [])[:-1]
    ]
    return sum(
        (F.when(F.col(order_col) > split, 1).otherwise(0) for split in splits), F.lit(0)
    )
