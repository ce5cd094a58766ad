"""Readers for the nine source tables of an issue tracker's database."""

import logging
from collections.abc import Callable
from copy import copy
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.schemas import TRACKER_SCHEMAS
from issuetrail.sources.filesystem import Folder, escape_glob

logger = logging.getLogger(__name__)

# Discriminator values that identify issue-related rows in the tracker's shared tables.
ISSUE_JOURNAL = "Issue"
ISSUE_PRIORITY = "IssuePriority"
ISSUE_CUSTOM_FIELD = "IssueCustomField"
RESOLUTION_FIELD = "Resolution"


class Tracker:
    """A tracker extract: a folder with one `<table>.parquet` file or folder per table.

    `issues` holds only the current state. Each edit or comment is a row in `journals`, and each
    field it changed is a row in `journal_details`. The other six are id-to-name lookup tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a source table with its declared schema. Its files are listed only once."""
        if name not in self._tables:
            self._tables[name] = table_scan(
                self.spark, self.folder, name, TRACKER_SCHEMAS[name]
            )
        return self._tables[name]

    def reopened(self) -> Self:
        """Return a new tracker with fresh file listings, to pick up files added during a job."""
        return type(self)(self.spark, self.folder)

    def with_log(self, first_id: int, last_id: int) -> Self:
        """Return a copy with `journals` and `details` filtered to a range of journal ids.

        Ids increase over time, so scans can skip most files and the cost of an incremental job
        scales with the new rows rather than the whole log.
        """
        return self._with(
            journals=self.journals.filter(F.col("id").between(first_id, last_id)),
            details=self.details.filter(F.col("id").between(first_id, last_id)),
        )

    def with_details_of(self, journals: DataFrame) -> Self:
        """Return a copy with `details` filtered to the given journals, whose ids may be sparse."""
        first_id, last_id = journals.agg(F.min("id"), F.max("id")).first()
        details_in_range = self.details.filter(
            F.col("id").between(F.lit(first_id), F.lit(last_id))
        )
        return self._with(
            details=details_in_range.join(journals.select("id"), "id", "left_semi")
        )

    def with_log_filter(self, id_filter: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a copy with a filter on the journal `id` applied to `journals` and `details`."""
        return self._with(
            journals=id_filter(self.journals), details=id_filter(self.details)
        )

    def with_tables(self, **tables: DataFrame) -> Self:
        """Return a copy with the named tables overridden by the given DataFrames."""
        tracker = self.reopened()
        tracker._tables.update(self._tables, **tables)
        return tracker

    def with_issues(self, first_id: int, last_id: int) -> Self:
        """Return a copy with `issues` and `journals` filtered to a range of issue ids."""
        return self._with(
            issues=self.issues.filter(F.col("id").between(first_id, last_id)),
            journals=self.journals.filter(F.col("issue_id").between(first_id, last_id)),
        )

    def require_tables(self) -> None:
        """Raise `FileNotFoundError` if any of the nine tables is missing."""
        present = Folder(self.spark, self.folder).names()
        if missing := [
            name for name in TRACKER_SCHEMAS if f"{name}.parquet" not in present
        ]:
            raise FileNotFoundError(
                f"{self.folder} lacks the tables {', '.join(missing)}"
            )

    @cached_property
    def issues(self) -> DataFrame:
        """The current state of each issue."""
        return self.table("issues")

    @cached_property
    def journals(self) -> DataFrame:
        """Issue edits and comments; see `filter_issue_journals`."""
        return filter_issue_journals(self.table("journals"))

    @cached_property
    def details(self) -> DataFrame:
        """Field-level changes for all journals; see `key_by_journal`."""
        return key_by_journal(self.table("journal_details"))

    @cached_property
    def priorities(self) -> DataFrame:
        """Issue priorities from the `enumerations` table."""
        return self.table("enumerations").filter(F.col("type") == ISSUE_PRIORITY)

    @cached_property
    def issue_fields(self) -> DataFrame:
        """Custom fields defined for issues."""
        return self.table("custom_fields").filter(F.col("type") == ISSUE_CUSTOM_FIELD)

    @cached_property
    def closed_statuses(self) -> dict[int, str]:
        """Id-to-name mapping of closed statuses, small enough to collect to the driver."""
        return dict(
            self.table("issue_statuses")
            .filter("is_closed")
            .select("id", "name")
            .collect()
        )

    def is_open(self) -> Column:
        """Return a predicate matching `issues` rows whose status is not closed."""
        return ~F.col("status_id").isin(list(self.closed_statuses))

    @cached_property
    def resolution_key(self) -> str | None:
        """The change log key of the resolution field, if the tracker has one."""
        return find_custom_field_key(self.issue_fields, RESOLUTION_FIELD)

    def _with(self, **overrides: DataFrame) -> Self:
        """Return a shallow copy that overrides some cached properties and shares cached lookups."""
        tracker = copy(self)
        vars(tracker).update(overrides, resolution_key=self.resolution_key)
        return tracker


def table_path(folder: str, table: str) -> str:
    """Return the path of a table within an extract."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def table_scan(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    """Read a table from an extract. Schema columns missing from the files are null."""
    return spark.read.schema(schema).parquet(escape_glob(table_path(folder, table)))


def filter_issue_journals(journals: DataFrame) -> DataFrame:
    """Filter to issue journals and rename `journalized_id` to `issue_id`."""
    issue_journals = journals.filter(F.col("journalized_type") == ISSUE_JOURNAL)
    return issue_journals.drop("journalized_type").withColumnRenamed(
        "journalized_id", "issue_id"
    )


def key_by_journal(details: DataFrame) -> DataFrame:
    """Rename id columns to match the change log: `id` is the journal, `detail_id` the detail."""
    return details.selectExpr(
        "journal_id AS id",
        "property",
        "prop_key",
        "value",
        "old_value",
        "id AS detail_id",
    )


def find_custom_field_key(fields: DataFrame, name: str) -> str | None:
    """Return the change log key of the named custom field, or None if missing or ambiguous."""
    matches = fields.filter(F.col("name") == name).select("id").take(2)
    if len(matches) > 1:
        logger.warning(
            "several custom fields are named %r, so none of them is followed", name
        )
    return str(matches[0].id) if len(matches) == 1 else None
