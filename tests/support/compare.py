"""Compare Spark results with each other and with DuckDB query results."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted by their non-float values with nulls first."""
    if isinstance(result, DataFrame):
        rows = map(tuple, result.collect())
    else:
        rows = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        rows, key=lambda row: [(v is not None, v) for v in row if type(v) is not float]
    )


def read_raw_table(table) -> DataFrame:
    """Read a table using only its path and schema, as an external reader would."""
    df = table.spark.read.schema(table.schema).parquet(table.path)
    return df.select(StructType.fromDDL(table.schema).names)


def read_all_file_contents(directory: str | Path) -> str:
    """Recursively read all files, including hidden ones, into one string with Parquet decoded."""
    files = [path for path in Path(directory).rglob("*") if path.is_file()]
    tables = [
        pq.ParquetFile(path).read() for path in files if path.suffix == ".parquet"
    ]
    return str(
        [table.to_pydict() for table in tables] + [path.read_bytes() for path in files]
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match the query result, with a tolerance for doubles."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if type(v) is float else v for v in expected_row
        )
