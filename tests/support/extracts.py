"""Write small extracts from plain dictionaries."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from issuetrail.schemas import DUMP_LINES_SCHEMA, TRACKER_SCHEMAS

LATER_COPY_SCHEMAS = {
    f"{name}_later": TRACKER_SCHEMAS[name] for name in ("journals", "users", "projects")
}
SCHEMAS = {
    **TRACKER_SCHEMAS,
    **LATER_COPY_SCHEMAS,
    "change_dump": DUMP_LINES_SCHEMA,
    "issue_dump": DUMP_LINES_SCHEMA,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_extract(output_dir: Path, **tables: list[dict]) -> str:
    """Write all extract tables as Parquet. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(",")]
        schema = pa.schema(
            [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
        )
        arrow_table = pa.Table.from_pylist(tables.get(table_name, []), schema)
        pq.write_table(arrow_table, output_dir / f"{table_name}.parquet")
    return str(output_dir)
