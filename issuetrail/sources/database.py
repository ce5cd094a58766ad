"""Extract a tracker's tables from its relational database over JDBC."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise, repeat
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.functions.text import total_text_bytes
from issuetrail.operators.paging import Bin, IdRankIndex
from issuetrail.schemas import TRACKER_SCHEMAS, column_types, conform_schema
from issuetrail.sources.tracker import Tracker, table_path

EVERY_ROW, NO_ROW = "1 = 1", "1 = 0"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and read parallelism limits.

    `options`, such as `user` and `password`, are passed to Spark's JDBC source. The options and URL
    are excluded from the repr. A task retry rereads at most `max_rows_per_connection` rows. A table
    with more partitions than `max_connections` is read in batches.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    min_rows_per_connection: int = 10_000
    max_rows_per_connection: int = 5_000_000

    def read(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read a table or subquery, one partition per predicate. Timestamps have no time zone."""
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )


class RemoteTable:
    """A tracker table in a database. `table["id"]` returns a qualified, quoted SQL column name."""

    def __init__(self, spark: SparkSession, database: Database, name: str):
        self.spark = spark
        self.database = database
        self.name = name
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            database.url
        )
        columns = database.read(spark, name).columns
        self._quoted = {
            column.lower(): dialect.quoteIdentifier(column) for column in columns
        }

    def __contains__(self, column: str) -> bool:
        return column in self._quoted

    def __getitem__(self, column: str) -> str:
        return f"{self.name}.{self._quoted[column]}"

    def aggregate(self, expression: str, condition: str = EVERY_ROW) -> DataFrame:
        """Push an aggregate over matching rows down to the database and return it as `value`."""
        query = (
            f"(SELECT {expression} AS v FROM {self.name} WHERE {condition}) computed"
        )
        return self.database.read(self.spark, query).toDF("value")

    def ranks(self, condition: str, join_clause: str = "") -> IdRankIndex:
        """Build an id rank index for matching rows from histograms computed in the database."""

        def fetch_bins(bin_expr: str, range_predicate: str) -> list[Bin]:
            source_sql = (
                f"{self.name} {join_clause} WHERE ({condition}) AND {range_predicate}"
            )
            ids_sql = (
                f"SELECT {self['id']} AS k, {bin_expr} AS bin_no FROM {source_sql}"
            )
            query = f"SELECT MIN(k) AS low_k, MAX(k) AS high_k, COUNT(*) AS n FROM ({ids_sql}) ids"
            rows = self.database.read(
                self.spark, f"({query} GROUP BY bin_no) bins"
            ).collect()
            return [(int(low), int(high), int(n)) for low, high, n in rows]

        def fetch_histogram(low: int, high: int, width: int) -> list[Bin]:
            key = self["id"]
            return fetch_bins(
                f"FLOOR(({key} - ({low})) / {width})", f"{key} BETWEEN {low} AND {high}"
            )

        return IdRankIndex(
            next(iter(fetch_bins("0", EVERY_ROW)), (1, 0, 0)), fetch_histogram
        )

    def turns(
        self,
        condition: str = EVERY_ROW,
        overrides: Mapping[str, str | None] | None = None,
    ) -> Iterator[DataFrame]:
        """Yield matching rows with the declared schema, in batches within the connection limit.

        `overrides` maps a column to a replacement SQL expression, or to None to leave it null.
        Partitions are id ranges with similar row counts, because Spark's equal-width ranges are
        heavily skewed when ids have large gaps. The first and last ranges are open-ended.
        """
        db = self.database
        schema = TRACKER_SCHEMAS[self.name]
        existing_columns = [name for name, _ in column_types(schema) if name in self]
        select_exprs = {
            c: sql
            for c in existing_columns
            if (sql := (overrides or {}).get(c, self[c]))
        }
        columns = ", ".join(
            f"{sql} AS {self._quoted[name]}" for name, sql in select_exprs.items()
        )
        query = f"(SELECT {columns} FROM {self.name} WHERE {condition}) chosen"

        def build_predicate(lower: int | None, upper: int | None) -> str:
            bounds = [
                (op, v) for op, v in ((">", lower), ("<=", upper)) if v is not None
            ]
            return (
                " AND ".join(f"{self._quoted['id']} {op} {v}" for op, v in bounds)
                or EVERY_ROW
            )

        ranks = self.ranks(condition)
        size = max(ceil(ranks.n_rows / db.max_connections), db.min_rows_per_connection)
        split_points = list(
            ranks.page_ends(repeat(min(size, db.max_rows_per_connection)))
        )[:-1]
        predicates = [
            build_predicate(*bounds) for bounds in pairwise([None, *split_points, None])
        ]
        for offset in range(0, len(predicates), db.max_connections):
            df = db.read(
                self.spark, query, predicates[offset : offset + db.max_connections]
            )
            yield conform_schema(df.toDF(*select_exprs), schema)

    def land(
        self,
        folder: str,
        condition: str = EVERY_ROW,
        overrides: Mapping[str, str | None] | None = None,
    ) -> None:
        """Write the batches from `turns` sequentially to a new Parquet table in `folder`."""
        for batch_index, df in enumerate(self.turns(condition, overrides)):
            df.write.parquet(
                table_path(folder, self.name), "append" if batch_index else "error"
            )


def extract_tables(spark: SparkSession, database: Database, folder: str) -> Tracker:
    """Extract all nine tables in full to a new Parquet folder that jobs can use as their source.

    The tracker stays live during extraction, so order matters. Each table is read after the tables
    that depend on it. This ensures that the log contains every change reflected in an issue's
    state, every journal has its details, and every id resolves to a name.
    """
    for table in TRACKER_SCHEMAS:
        RemoteTable(spark, database, table).land(folder)
    return Tracker(spark, folder)


def jdbc_scan(spark: SparkSession, database: Database, table: str) -> DataFrame:
    """Read a tracker table with its declared schema, staying within the connection limit."""
    batches = RemoteTable(spark, database, table).turns()
    return reduce(DataFrame.union, batches).coalesce(database.max_connections)


def summarize_extract(tracker: Tracker) -> DataFrame:
    """Return per-table control totals for reconciliation: rows, max id, nulls and text bytes."""

    def summarize_table(table: str) -> DataFrame:
        df = tracker.table(table)
        n_nulls = sum(F.col(name).isNull().cast("bigint") for name in df.columns)
        return df.agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.max("id").alias("max_id"),
            F.zeroifnull(F.sum(n_nulls)).alias("n_nulls"),
            total_text_bytes(df),
        )

    return reduce(DataFrame.union, map(summarize_table, TRACKER_SCHEMAS))
