"""Build a full warehouse, including the daily snapshot, from a tracker's text dumps alone."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from issuetrail import defaults
from issuetrail.exchange.inbound import received_changes, received_issues
from issuetrail.functions.dates import ONE_DAY
from issuetrail.operators.paging import arrived_between
from issuetrail.plans.repairs import revise_snapshot
from issuetrail.plans.snapshot import build_snapshot_spans, write_snapshot
from issuetrail.schemas import SNAPSHOT_SCHEMA
from issuetrail.sources.dumps import CHANGE_LAYOUT, ISSUE_LAYOUT, parse_lines, read_dump
from issuetrail.sources.scratch import scratch_path
from issuetrail.sources.tables import DailyTable, Table


class DumpWarehouse:
    """Issue, change and snapshot tables in one folder, plus a quarantine table for each dump."""

    def __init__(self, spark: SparkSession, folder: str):
        self.issues = received_issues(spark, folder)
        self.changes = received_changes(spark, folder)
        self.snapshot = DailyTable(spark, f"{folder}/issuesbyday", SNAPSHOT_SCHEMA)
        # Issues whose snapshot rows may be stale. Recorded first, in case a run is interrupted.
        self._unrevised = Table(spark, f"{folder}/_work/unrevised-issues", "id bigint")

    def receive(
        self, issue_lines_df: DataFrame, change_lines_df: DataFrame, as_of: date
    ) -> None:
        """Merge dump lines, update the affected snapshot days, and add new days before `as_of`.

        Idempotent and independent of batch order.
        """
        for table in (self.issues.rows, self.changes.rows, self.snapshot):
            table.create()
        self._unrevised.append(self._affected_issues(issue_lines_df, change_lines_df))
        self.issues.merge(issue_lines_df)
        self.changes.merge(change_lines_df)

        issues_df = self.issues.rows.read()
        changes_df = self.changes.rows.read().withColumnRenamed("line_no", "detail_id")
        start = None
        if last_day := max(self.snapshot.days(), default=None):
            spans = build_snapshot_spans(issues_df, changes_df, None, last_day)
            revise_snapshot(self.snapshot, spans, self._unrevised.read())
            start = last_day + ONE_DAY
        if start is None or start < as_of:
            write_snapshot(
                build_snapshot_spans(issues_df, changes_df, start, as_of - ONE_DAY),
                self.snapshot,
            )
        self._unrevised.replace(self._unrevised.read().limit(0))

    def _affected_issues(
        self, issue_lines_df: DataFrame, change_lines_df: DataFrame
    ) -> DataFrame:
        """Return the ids of issues that the incoming lines reference or reassign a journal from."""
        incoming_df = (
            parse_lines(change_lines_df, CHANGE_LAYOUT)
            .select("id", "issue_id")
            .distinct()
        )
        stored_df = self.changes.rows.read().select("id", "issue_id").distinct()
        affected_journals_df = incoming_df.union(
            stored_df.join(incoming_df.select("id").distinct(), "id", "left_semi")
        )
        issue_ids_df = parse_lines(issue_lines_df, ISSUE_LAYOUT).select("id")
        return issue_ids_df.union(affected_journals_df.select("issue_id")).distinct()


def sync_from_dumps(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Load the dumps in two batches and return the snapshot.

    Dumps written before `run_day` are loaded with that run date, and the rest with `as_of`.
    """
    warehouse = DumpWarehouse(spark, target or scratch_path(spark, "warehouse"))
    dumps = [read_dump(spark, source, table) for table in ("issue_dump", "change_dump")]
    as_of = defaults.run_day(as_of)
    run_day = defaults.resolve_previous_run(run_day, as_of)
    for start, end, batch_as_of in ((None, run_day, run_day), (run_day, None, as_of)):
        in_batch = arrived_between(start, end, "written_on")
        warehouse.receive(
            *[lines_df.filter(in_batch) for lines_df in dumps], batch_as_of
        )
    return warehouse.snapshot.read()
