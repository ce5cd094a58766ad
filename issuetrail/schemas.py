"""Explicit schemas for every table that is read or written. Schema inference is never used.

Timestamps are `timestamp_ntz` values in UTC, so results do not depend on the session time zone.
"""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

TRACKER_SCHEMAS = {
    "issues": """
        id bigint, tracker_id bigint, project_id bigint, priority_id bigint, status_id bigint,
        assigned_to_id bigint, author_id bigint, due_date date, created_on timestamp_ntz,
        start_date date, estimated_hours double, subject string, description string,
        arrived_on timestamp_ntz""",
    "journals": """
        id bigint, journalized_id bigint, journalized_type string, user_id bigint, notes string,
        created_on timestamp_ntz, arrived_on timestamp_ntz""",
    "journal_details": """
        id bigint, journal_id bigint, property string, prop_key string, value string,
        old_value string""",
    "projects": "id bigint, parent_id bigint, identifier string, name string",
    "users": "id bigint, login string, lastname string",
    "trackers": "id bigint, name string",
    "issue_statuses": "id bigint, name string, is_closed boolean",
    "enumerations": "id bigint, name string, type string, sort_order int",
    "custom_fields": "id bigint, type string, name string",
}

DUMP_LINES_SCHEMA = (
    "batch_id bigint, line_no int, written_on timestamp_ntz, line string"
)

ISSUES_SCHEMA = """
    id bigint, tracker string, project string, priority string, status string, resolution string,
    author string, assigned_to string, start_date timestamp_ntz, due_date timestamp_ntz,
    estimated_hours double, created_on timestamp_ntz"""

# `id` is the journal id and is not unique; `detail_id` orders the rows within a journal.
CHANGES_SCHEMA = """
    id bigint, issue_id bigint, user string, notes string, property string, prop_key string,
    value string, old_value string, created_on timestamp_ntz, detail_id bigint"""

SNAPSHOT_SCHEMA = """
    id bigint, date date, tracker string, project string, priority string, status string,
    assigned_to string, resolution string, created_on timestamp_ntz, updated_on timestamp_ntz"""


@cache
def column_types(schema: str) -> tuple[tuple[str, str], ...]:
    """Return the (name, SQL type) pairs of a DDL schema."""
    fields = StructType.fromDDL(schema)
    return tuple((field.name, field.dataType.simpleString()) for field in fields)


def conform_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast columns to a schema by name, filling missing columns with null and dropping extras."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    casts = [
        f"CAST({quoted_columns.get(name, 'NULL')} AS {sql_type}) AS `{name}`"
        for name, sql_type in column_types(schema)
    ]
    return df.selectExpr(*casts)
