"""Embedded in-memory Derby databases that require no server or open port."""

import os
from contextlib import closing
from uuid import uuid4

from issuetrail.schemas import TRACKER_SCHEMAS
from issuetrail.sources.tracker import Tracker


def create_empty_database(spark) -> str:
    """Return the JDBC URL of a new, empty database."""
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    return f"jdbc:derby:memory:db{uuid4().hex};create=true"


def create_database_from_extract(spark, extract_path: str) -> str:
    """Load an extract's tracker tables into a new database and return its JDBC URL."""
    url = create_empty_database(spark)
    for table in TRACKER_SCHEMAS:
        Tracker(spark, extract_path).table(table).write.jdbc(url, table)
        index_column = "journal_id" if table == "journal_details" else "id"
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(url)
        ) as connection:
            connection.createStatement().execute(
                f'CREATE INDEX of_{table} ON {table} ("{index_column}")'
            )
    return url
