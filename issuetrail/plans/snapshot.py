"""The daily snapshot: every issue's tracked attributes at the start of each day.

A day's row reflects changes up to and including 00:00 on that day, so an issue created at 10:00
first appears the next day. Among those changes the latest in log order takes precedence,
regardless of timestamps. Closed issues remain in the snapshot.
"""

from datetime import date
from functools import reduce
from hashlib import sha256
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail import defaults
from issuetrail.attributes import TRACKED, get_column_names
from issuetrail.operators.differences import exclude_ids
from issuetrail.operators.ordering import sort_with_row_numbers
from issuetrail.operators.replay import (
    EVENTS_SCHEMA,
    resolve_asof_state,
    build_change_events,
    build_creation_events,
    fold_events,
    replay_timeline,
    timeline,
)
from issuetrail.operators.sizing import estimate_row_bytes, estimate_task_count
from issuetrail.operators.spans import (
    cluster_by_day,
    cluster_by_week,
    explode_spans_to_days,
    merge_consecutive_spans,
)
from issuetrail.plans.exports import get_exportable_issues, publish_issues
from issuetrail.plans.history import History, Source, open_history
from issuetrail.schemas import SNAPSHOT_SCHEMA, conform_schema
from issuetrail.sources.filesystem import Folder, escape_glob
from issuetrail.sources.scratch import cached, scratch_path
from issuetrail.sources.tables import COMPRESSION, DailyTable, Table
from issuetrail.sources.tracker import Tracker
from issuetrail.sources.warehouse import Warehouse, create_tables

VERSIONS_SCHEMA = """
    id bigint, version_no int, valid_from date, valid_to date, tracker string, project string,
    priority string, status string, assigned_to string, resolution string"""
# Change events plus checkpoint metadata: the start day, last loaded id and source file list hash.
_COMPACTED_LOG_SCHEMA = f"{EVENTS_SCHEMA}, valid_from date, basis struct<start: date, last_id: bigint, hash: string>"


def issues_by_day(
    issues: DataFrame,
    changes: DataFrame,
    start: date | None,
    end: date,
    keep_nulls: bool = False,
) -> DataFrame:
    """Build snapshot rows for published issues and changes from `start` (None: all) through `end`."""
    return explode_snapshot_spans(
        build_snapshot_spans(issues, changes, start, end, keep_nulls)
    )


def build_snapshot_spans(
    issues: DataFrame,
    changes: DataFrame,
    start: date | None,
    end: date,
    keep_nulls: bool = False,
) -> DataFrame:
    """Build the validity spans that `issues_by_day` explodes into daily rows."""
    return resolve_asof_state(
        replay_timeline(issues, changes, start, end), keep_nulls=keep_nulls
    )


def build_incremental_spans(
    warehouse: Warehouse, start: date, end: date, keep_nulls: bool = False
) -> DataFrame:
    """Build a warehouse's snapshot spans, reading only the changes loaded since the last call."""
    creation_events = build_creation_events(warehouse.issues.read(), start=start)
    events = creation_events.unionByName(
        _compact_log(warehouse, start), allowMissingColumns=True
    )
    return resolve_asof_state(timeline(events, end), keep_nulls=keep_nulls)


def collect_dates(df: DataFrame) -> list[date]:
    """Collect the distinct values of the `date` column in ascending order."""
    return sorted(day for (day,) in df.select("date").distinct().collect())


def explode_snapshot_spans(spans: DataFrame) -> DataFrame:
    """Explode snapshot spans into one row per issue and day."""
    return conform_schema(explode_spans_to_days(spans), SNAPSHOT_SCHEMA)


def write_snapshot(
    spans: DataFrame,
    table: DailyTable,
    days: list[date] | None = None,
    kept: DataFrame | None = None,
) -> None:
    """Overwrite `days` (None: all days covered by `spans`) in one commit, preserving other days.

    `kept` holds additional rows to include in the overwritten days.
    """
    with cluster_by_day(spans) as clustered_spans:
        daily_rows = explode_spans_to_days(clustered_spans)
        if days is not None:
            daily_rows = daily_rows.filter(F.col("date").isin(days))
        if kept is not None:
            daily_rows = conform_schema(daily_rows, SNAPSHOT_SCHEMA).unionByName(kept)
        table.replace_days(
            daily_rows.sortWithinPartitions("date", F.desc("id")), days or ()
        )


def rewrite_issues(
    spans: DataFrame, table: DailyTable, days: list[date], ids: DataFrame
) -> None:
    """Replace the issues in the materialized DataFrame `ids` with `spans` on the given days.

    Rows for other issues are copied to the new files without a replay or shuffle.
    """
    write_snapshot(
        spans, table, days, kept=exclude_ids(_read_days_for_sort(table, days), ids)
    )


def build_snapshot(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    start: date | None = None,
) -> DataFrame:
    """Build the snapshot in the warehouse `target`, and return the stored rows.

    Only the days from `start` (None: the first) up to the source's last day are replaced.
    """
    table = create_tables(spark, target or scratch_path(spark, "warehouse")).snapshot
    write_snapshot(open_history(spark, source).spans(TRACKED, start), table)
    return table.read()


def snapshot_with_nulls(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return the snapshot with unassigned and cleared attributes left null.

    By default an attribute that was empty at creation falls back to its current value, and a
    cleared one to its creation value. That avoids gaps in charts but overstates assignments.
    """
    history = History(Tracker(spark, source), defaults.run_day(as_of))
    exportable = get_exportable_issues(history.tracker, history.as_of)
    issues = publish_issues(history.tracker, exportable, TRACKED, keep_nulls=True)
    return issues_by_day(
        issues, history.changes(TRACKED), None, history.last_day, keep_nulls=True
    )


def issue_versions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Store the snapshot as an SCD Type 2 table, with one row per issue version.

    `valid_to` is exclusive, and null for the current version. The table is `versions` in the
    folder `target`.
    """
    table = Table(
        spark, f"{target or scratch_path(spark, 'history')}/versions", VERSIONS_SCHEMA
    )
    table.replace(
        merge_consecutive_spans(
            open_history(spark, source).spans(TRACKED), get_column_names(TRACKED)
        )
    )
    return table.read()


def deliver_snapshot(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the snapshot to a new folder, sorted by date and descending id, numbered in `row_no`.

    Rows are sorted within each file and across files in name order. Spans are exploded after the
    shuffle, so each task writes its range of issues once per day, and the files are then renamed
    in sort order. The output is staged and moved into place only once it is complete.
    """
    output_path = (target or scratch_path(spark, "delivery")).rstrip("/")
    parent, separator, name = output_path.rpartition("/")
    parent_folder = Folder(spark, parent + separator or "./")
    staging_subdir = f"_work/{name}/staged/{uuid4().hex}"
    if parent_folder.exists(name):
        raise FileExistsError(output_path)
    staging_path = parent + separator + staging_subdir
    with cached(
        cluster_by_week(open_history(spark, source).spans(TRACKED))
    ) as clustered_spans:
        daily_rows = explode_snapshot_spans(clustered_spans).withColumn(
            "day_no", F.unix_date("date")
        )
        sorted_rows = sort_with_row_numbers(
            daily_rows, "day_no", F.desc("id"), ranged=True
        )
        sorted_rows.write.parquet(
            f"{staging_path}/days", partitionBy="day_no", compression=COMPRESSION
        )
    staging_folder = Folder(spark, staging_path)
    output_rows = sorted_rows.drop("day_no")
    if _flatten_partition_files(staging_folder, "days", "files"):
        staging_folder.move("days/_SUCCESS", "files/_SUCCESS")
    else:
        output_rows.limit(0).write.parquet(f"{staging_path}/files")
    parent_folder.move(f"{staging_subdir}/files", name)
    return spark.read.schema(output_rows.schema).parquet(escape_glob(output_path))


def _read_days_for_sort(table: DailyTable, days: list[date]) -> DataFrame:
    """Read the given days with enough tasks for each to sort its rows in memory.

    Spark spreads each scan over all cores, so the days are split round-robin across enough scans
    to reach that task count.
    """
    spark, df = table.spark, table.read(days)
    n_tasks = estimate_task_count(
        spark, df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    )
    n_scans = min(ceil(n_tasks / spark.sparkContext.defaultParallelism), len(days))
    return reduce(
        DataFrame.union, [table.read(days[i::n_scans]) for i in range(n_scans)]
    )


def _flatten_partition_files(
    staging_folder: Folder, partitioned_dir: str, output_dir: str
) -> int:
    """Move files into one folder, numbered by partition value and then task; return the count."""
    files = sorted(
        (
            int(partition_name.partition("=")[2]),
            int(file_name.split("-")[1]),
            f"{partitioned_dir}/{partition_name}/{file_name}",
        )
        for partition_name in staging_folder.names(partitioned_dir)
        for file_name in staging_folder.names(f"{partitioned_dir}/{partition_name}")
    )
    for index, (*_, path) in enumerate(files):
        staging_folder.move(path, f"{output_dir}/part-{index:09d}.parquet")
    return len(files)


def _compact_log(warehouse: Warehouse, start: date) -> DataFrame:
    """Return stored changes as events, compacting those up to `start` to the latest per attribute.

    The result is checkpointed for the next call. Retained changes keep their log position, so the
    precedence of a back-dated change loaded later still depends on its id. The checkpoint is only
    an optimization: if it is missing or its source files have changed, the full log is compacted
    again. With no new loads it is reused, with earlier events' `valid_from` clamped to `start`.
    """
    changes = warehouse.changes
    warehouse_path = changes.path.rpartition("/")[0]
    checkpoint = Table(
        changes.spark, f"{warehouse_path}/_work/folded-log", _COMPACTED_LOG_SCHEMA
    )
    loads = changes.loads()

    def hash_file_list(last_id: int) -> str:
        return sha256(str(changes.files_through(last_id)).encode()).hexdigest()

    metadata = (
        None if checkpoint.is_empty() else checkpoint.read().select("basis.*").first()
    )
    if (
        metadata
        and metadata.start <= start
        and metadata.hash == hash_file_list(metadata.last_id)
    ):
        new_loads = [
            load for end_id, load in loads.items() if end_id > metadata.last_id
        ]
        valid_from = F.greatest("valid_from", F.lit(start))
        previous_events = (
            checkpoint.read()
            .drop("basis", "created")
            .withColumn("valid_from", valid_from)
        )
        if not new_loads:
            return previous_events
        new_events = build_change_events(changes.read_parts(new_loads), start=start)
        events = fold_events(previous_events.unionByName(new_events), "valid_from")
    else:
        events = build_change_events(changes.read(), start=start)
    last_id = max(loads, default=0)
    new_metadata = F.struct(*map(F.lit, (start, last_id, hash_file_list(last_id))))
    checkpoint.replace(events.withColumn("basis", new_metadata))
    return checkpoint.read().drop("basis")
