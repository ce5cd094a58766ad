"""Propagate renames and deletions in the tracker to stored rows and daily snapshots."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.attributes import NAMED
from issuetrail.functions.text import parse_id
from issuetrail.operators.change_log import LOG_ORDER, VALUE_COLUMNS
from issuetrail.operators.counts import read_by_id
from issuetrail.operators.differences import (
    find_differing_ids,
    filter_by_ids,
    exclude_ids,
    split_candidates,
)
from issuetrail.operators.names import NAME_TABLES
from issuetrail.operators.spans import days_to_spans
from issuetrail.plans.exports import (
    filter_to_issue_logs,
    filter_to_journals,
    publish_changes,
    publish_issues,
)
from issuetrail.plans.loads import prepare_refresh
from issuetrail.plans.snapshot import (
    collect_dates,
    rewrite_issues,
    explode_snapshot_spans,
    build_snapshot_spans,
)
from issuetrail.plans.sync import Refresh
from issuetrail.schemas import (
    CHANGES_SCHEMA,
    ISSUES_SCHEMA,
    TRACKER_SCHEMAS,
    conform_schema,
)
from issuetrail.sources.scratch import materialize
from issuetrail.sources.tables import DailyTable
from issuetrail.sources.tracker import Tracker, table_scan

# Columns that uniquely identify a row in each warehouse table.
ROW_KEYS = {"issues": ("id",), "changes": LOG_ORDER, "issuesbyday": ("id", "date")}
# Tracker columns that provide the display name for an id.
NAME_COLUMNS = {"users": ("login", "lastname"), "projects": ("name",)}
# In an extract, `users_later` is a copy of `users` that was taken afterwards, and so on.
LATER_COPY_TEMPLATE = "{}_later"


def correct_stored_rows(
    refresh: Refresh, candidate_ids: Mapping[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Reconcile stored rows with a fresh load, updating or deleting those that differ.

    No rows are inserted, and only affected files and date partitions are rewritten. Returns the
    corrections per table: each `stored` row and its `fresh` version, or null if deleted. The snapshot
    is corrected first, so an interrupted run leaves the differences the next run needs to finish.

    `candidate_ids` limits the check to these 'issues' and 'changes' ids; all others must be correct.
    """
    tracker = refresh.tracker
    warehouse = refresh.warehouse
    keep_nulls = refresh.options.keep_nulls
    stored = to_compare = warehouse.read()
    pending = refresh.pending_issues(0)
    issue_src = tracker
    change_src = tracker
    if candidate_ids is not None:
        to_compare = {
            name: filter_by_ids(stored[name], ids)
            for name, ids in candidate_ids.items()
        }
        pending = filter_by_ids(pending, candidate_ids["issues"])
        issue_src = filter_to_issue_logs(tracker, candidate_ids["issues"])
        change_src = filter_to_journals(tracker, candidate_ids["changes"])
    issues = publish_issues(issue_src, pending, keep_nulls=keep_nulls)
    changes = publish_changes(
        change_src, replace(refresh, tracker=change_src).pending_journals(0)
    )
    fresh = {
        "issues": conform_schema(issues, ISSUES_SCHEMA),
        "changes": conform_schema(changes, CHANGES_SCHEMA),
    }
    diffs = {
        name: _diff_rows(to_compare[name], df, ROW_KEYS[name])
        for name, df in fresh.items()
    }

    affected = (
        diffs["issues"]
        .select("stored.id")
        .union(diffs["changes"].select("stored.issue_id"))
    )
    issue_ids = materialize(affected.distinct())
    issues, changes = (_apply_corrections(stored[name], diffs[name]) for name in fresh)
    last_day = warehouse.last_snapshot_day() or refresh.options.as_of
    changes, _ = split_candidates(changes, issue_ids, "issue_id")
    spans = build_snapshot_spans(
        filter_by_ids(issues, issue_ids), changes, None, last_day, keep_nulls
    )
    diffs["issuesbyday"] = _correct_days(warehouse.snapshot, spans, issue_ids)

    for name, table in (("issues", warehouse.issues), ("changes", warehouse.changes)):
        if files := table.files_with(diffs[name].select("stored.id")):
            table.rewrite(
                files, _apply_corrections(table.read_parts(files), diffs[name])
            )
    return {name: corrections.drop("key") for name, corrections in diffs.items()}


def refresh_stored_names(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Refresh the warehouse, then update user and project names from the `*_later` tables.

    Names are matched by id, so swaps are handled and identical names on other ids or in free text
    are untouched. Returns the number of changed cells per table, id, column, old name and new name.
    """
    refresh = prepare_refresh(spark, source, target, as_of)
    refresh.run()
    renamed = {
        name: _apply_name_updates(refresh.tracker, name) for name in NAME_COLUMNS
    }
    diffs = correct_stored_rows(
        replace(refresh, tracker=refresh.tracker.with_tables(**renamed))
    )

    def unpivot_string_columns(name: str) -> DataFrame:
        dtypes = diffs[name].select("stored.*").dtypes
        cells = [
            f"struct('{c}' AS column_name, stored.{c} AS name_before, fresh.{c} AS name_after)"
            for c, sql_type in dtypes
            if sql_type == "string"
        ]
        unpivot_expr = f"inline(array({', '.join(cells)}))"
        return diffs[name].selectExpr(
            f"'{name}' AS table_name", "stored.id", unpivot_expr
        )

    cells = reduce(DataFrame.union, map(unpivot_string_columns, diffs))
    changed = cells.filter("NOT (name_before <=> name_after)")
    return changed.groupBy(*cells.columns).agg(F.count("*").alias("n_cells"))


def apply_source_deletions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Refresh the warehouse, then propagate deletions of journals, users and projects.

    A source row counts as deleted if it is missing from its `*_later` table. Returns the counts
    of removed, altered and unchanged rows for each affected table and id.
    """
    refresh = prepare_refresh(spark, source, target, as_of)
    is_initial_load = (
        refresh.warehouse.issues.is_empty() and refresh.warehouse.changes.is_empty()
    )
    refresh.run()
    tracker = refresh.tracker
    deleted = {
        name: _find_deleted_ids(tracker, name)
        for name in ("journals", "users", "projects")
    }
    remaining = {
        name: exclude_ids(tracker.table(name), ids) for name, ids in deleted.items()
    }
    # Only a deletion can invalidate rows just loaded from this extract; older rows need a full check.
    candidate_ids = _find_affected_ids(tracker, deleted) if is_initial_load else None

    def group_by_table_and_id(tables: dict[str, DataFrame], *columns: str):
        labeled = [
            df.selectExpr(f"'{n}' AS table_name", *columns) for n, df in tables.items()
        ]
        return reduce(DataFrame.union, labeled).groupBy("table_name", "id")

    stored = refresh.warehouse.read()
    stored["issuesbyday"] = read_by_id(stored["issuesbyday"])
    counts_before = materialize(group_by_table_and_id(stored, "id").count())
    without_deleted = replace(refresh, tracker=tracker.with_tables(**remaining))
    diffs = correct_stored_rows(without_deleted, candidate_ids)
    affected = group_by_table_and_id(
        diffs, "stored.id", "fresh IS NULL AS is_gone"
    ).agg(
        F.count_if("is_gone").alias("n_removed"),
        F.count_if(~F.col("is_gone")).alias("n_altered"),
    )
    unchanged = (F.col("count") - F.col("n_removed") - F.col("n_altered")).alias(
        "n_unchanged"
    )
    counts_before, _ = split_candidates(counts_before, affected)
    return affected.join(counts_before, ["table_name", "id"]).select(
        *affected.columns, unchanged
    )


def _read_later_copy(tracker: Tracker, table: str) -> DataFrame:
    schema = TRACKER_SCHEMAS[table]
    return table_scan(
        tracker.spark, tracker.folder, LATER_COPY_TEMPLATE.format(table), schema
    )


def _find_deleted_ids(tracker: Tracker, table: str) -> DataFrame:
    ids = tracker.table(table).select("id")
    return materialize(ids.join(_read_later_copy(tracker, table), "id", "left_anti"))


def _find_affected_ids(
    tracker: Tracker, deleted: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return all 'issues' and 'changes' ids affected by a deletion, plus a few false positives."""

    def find_references(df: DataFrame, column: str, table: str) -> DataFrame:
        return split_candidates(df, deleted[table], column)[0].select("id")

    def materialize_distinct(dfs: list[DataFrame]) -> DataFrame:
        return materialize(reduce(DataFrame.union, dfs).distinct())

    issues, edits = [], [deleted["journals"]]
    logged_ids = F.explode(
        F.array(*[parse_id(F.col(column)) for column in VALUE_COLUMNS])
    )
    for attribute, table in NAME_TABLES.items():
        if table not in deleted:
            continue
        issues.append(find_references(tracker.issues, attribute.source_key, table))
        if attribute in NAMED:
            details = tracker.details.filter(F.col("prop_key") == attribute.source_key)
            edits.append(
                find_references(
                    details.withColumn("named_id", logged_ids), "named_id", table
                )
            )
    edit_ids = materialize_distinct(edits)
    edited = split_candidates(tracker.journals, edit_ids)[0].select("issue_id")
    authored = find_references(tracker.journals, "user_id", "users")
    return {
        "issues": materialize_distinct([*issues, edited]),
        "changes": materialize_distinct([edit_ids, authored]),
    }


def _apply_name_updates(tracker: Tracker, table: str) -> DataFrame:
    columns = NAME_COLUMNS[table]
    updates = _read_later_copy(tracker, table).select(
        "id", F.struct(*columns).alias("later")
    )
    names = F.coalesce("later", F.struct(*columns))
    joined = tracker.table(table).join(updates, "id", "left")
    return materialize(joined.withColumns({c: names[c] for c in columns}).drop("later"))


def _pack_rows(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    return df.select(F.struct(*keys).alias("key"), F.struct(*df.columns).alias(alias))


def _diff_rows(stored: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    fresh = materialize(fresh)
    ids = find_differing_ids(stored, fresh)
    stored, fresh = (split_candidates(df, ids)[0] for df in (stored, fresh))
    joined = _pack_rows(stored, keys, "stored").join(
        _pack_rows(fresh, keys, "fresh"), "key", "left"
    )
    return materialize(joined.filter("NOT (stored <=> fresh)"))


def _apply_corrections(df: DataFrame, corrections: DataFrame) -> DataFrame:
    key = F.struct(*corrections.schema["key"].dataType.names)
    candidates, unaffected = split_candidates(df, corrections.select("key.id"))
    unchanged = (
        candidates.withColumn("key", key)
        .join(corrections, "key", "left_anti")
        .drop("key")
    )
    updated = corrections.filter("fresh IS NOT NULL").select("fresh.*")
    return unaffected.unionByName(unchanged).unionByName(updated)


def _correct_days(
    table: DailyTable, spans: DataFrame, candidate_ids: DataFrame
) -> DataFrame:
    """Reconcile the snapshot rows of `candidate_ids` with `spans` and return the corrections.

    Daily rows are shuffled only for issues whose stored rows differ from `spans`.
    """
    stored = table.read()
    if candidate_ids.isEmpty():
        stored, spans = stored.limit(0), spans.limit(0)
    spans = materialize(spans)
    candidates, _ = split_candidates(read_by_id(stored), candidate_ids)
    differing_ids = find_differing_ids(candidates, explode_snapshot_spans(spans))
    stale_ids = materialize(filter_by_ids(differing_ids, candidate_ids))
    stored_days = filter_by_ids(stored, stale_ids).select(
        "id", F.struct("*").alias("stored")
    )
    fresh_spans = filter_by_ids(spans, stale_ids).withColumnRenamed("id", "span_id")
    in_span = F.expr(
        "id = span_id AND stored.date >= valid_from AND stored.date < valid_to"
    )
    replayed = F.struct(
        *["stored.date" if name == "date" else name for name in stored.columns]
    )
    fresh = F.when(F.isnotnull("span_id"), replayed).alias("fresh")
    key = F.struct(*[f"stored.{name}" for name in ROW_KEYS["issuesbyday"]])
    joined = materialize(
        stored_days.join(fresh_spans, in_span, "left").select(
            key.alias("key"), "stored", fresh
        )
    )
    corrections = joined.filter("NOT (stored <=> fresh)")
    if days := collect_dates(corrections.select("stored.date")):
        corrected = days_to_spans(joined.filter("fresh IS NOT NULL").select("fresh.*"))
        rewrite_issues(corrected, table, days, stale_ids)
    return corrections
