"""The three warehouse tables and the incremental load cursors derived from them."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.functions.dates import ONE_DAY, day_of
from issuetrail.schemas import CHANGES_SCHEMA, ISSUES_SCHEMA, SNAPSHOT_SCHEMA
from issuetrail.sources.tables import DailyTable, LoadedTable, Table


@dataclass(frozen=True)
class Warehouse:
    """Issues in their initial state, their human-readable change log, and their daily snapshot.

    There is no separate checkpoint: loads derive their resume position from the stored data.
    """

    issues: LoadedTable
    changes: LoadedTable
    snapshot: DailyTable

    def tables(self) -> dict[str, Table]:
        """Return the tables, keyed by their name in storage."""
        return {
            "issues": self.issues,
            "changes": self.changes,
            "issuesbyday": self.snapshot,
        }

    def read(self) -> dict[str, DataFrame]:
        """Return the current contents of each table."""
        return {name: table.read() for name, table in self.tables().items()}

    def create_views(self) -> None:
        """Register each table's current contents as a temporary view of the same name."""
        for name, df in self.read().items():
            df.createOrReplaceTempView(name)

    def cursors(self) -> tuple[int, int]:
        """Return the high-water marks of the issues and changes tables."""
        return high_water_mark(self.issues), high_water_mark(self.changes)

    def last_snapshot_day(self) -> date | None:
        """Return the latest stored snapshot date, if any."""
        return max(self.snapshot.days(), default=None)

    def resume_date(self) -> date | None:
        """Return the next snapshot date to load.

        This is the day after the latest snapshot, falling back to the earliest issue's creation
        date, or None if there are no issues either.
        """
        if last_day := self.last_snapshot_day():
            return last_day + ONE_DAY
        return self.issues.read().agg(F.min(day_of("created_on"))).first()[0]


def get_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Return the warehouse at `folder`, which need not exist yet. Missing tables read as empty."""
    return Warehouse(
        issues=LoadedTable(spark, f"{folder}/issues", ISSUES_SCHEMA),
        changes=LoadedTable(spark, f"{folder}/changes", CHANGES_SCHEMA),
        snapshot=DailyTable(spark, f"{folder}/issuesbyday", SNAPSHOT_SCHEMA),
    )


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open an existing warehouse for reading. A wrong path raises instead of reading as empty."""
    warehouse = get_warehouse(spark, folder)
    if not all(table.exists() for table in warehouse.tables().values()):
        raise FileNotFoundError(f"there is no warehouse in {folder}")
    return warehouse


def create_tables(spark: SparkSession, folder: str) -> Warehouse:
    """Create any missing tables, keeping existing ones, and return the warehouse for loading."""
    warehouse = get_warehouse(spark, folder)
    for table in warehouse.tables().values():
        table.create()
    return warehouse


def high_water_mark(table: LoadedTable) -> int:
    """Return the highest id ever loaded, or 0, without a scan. The next load starts after it."""
    return max([0, *table.loads()])
