"""Extract only the rows that one refresh needs from the tracker's database.

Cursors, cutoff, scope and limits are pushed down as predicates. Notes, subjects and descriptions
are masked or omitted in the select lists, so free text never leaves the database.
"""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from issuetrail.attributes import BUILT_IN_FIELD, DUE_DATE, NAMED
from issuetrail.functions.dates import effective_day
from issuetrail.operators.change_log import FIELD_MASKS, VALUE_COLUMNS
from issuetrail.operators.hierarchy import resolve_project_scope
from issuetrail.operators.paging import iter_page_limits
from issuetrail.plans.exports import EXCLUDED_COLUMNS
from issuetrail.plans.options import SyncOptions
from issuetrail.schemas import TRACKER_SCHEMAS
from issuetrail.sources.database import NO_ROW, Database, RemoteTable
from issuetrail.sources.scratch import materialize_and_measure, scratch_path
from issuetrail.sources.tracker import ISSUE_JOURNAL, Tracker

# The scope is pushed down as a list of included or excluded projects, whichever is shorter. If both
# exceed this size, Spark applies the scope and the issue limit after extraction.
MAX_LISTED_PROJECTS = 20_000
# Some databases limit an IN list to this many values.
_VALUES_PER_LIST = 1_000


class LandingResult(NamedTuple):
    """The landed extract and the earliest effective day of any row deferred by a limit."""

    tracker: Tracker
    first_incomplete_day: date | None


def land_pending(
    spark: SparkSession,
    database: Database,
    cursors: tuple[int, int],
    options: SyncOptions,
) -> LandingResult:
    """Land pending rows, the change history of new issues and lookup tables in scratch space.

    The history is needed to reconstruct each issue's state at creation. Issues are read first, then
    the change log, then the lookup tables, so each is at least as fresh as the data that needs it.
    """
    landed = Tracker(spark, scratch_path(spark, "landing"))
    tables = {name: RemoteTable(spark, database, name) for name in TRACKER_SCHEMAS}
    issues, journals, details = map(
        tables.pop, ("issues", "journals", "journal_details")
    )
    initial_max_journal_id = (
        journals.aggregate(f"MAX({journals['id']})").first()[0] or 0
    )

    in_scope, is_exact = _build_scope_predicate(issues, tables["projects"], options)
    is_pending_issue = (
        f"{_build_pending_predicate(issues, cursors[0], options)} AND {in_scope}"
    )
    issue_limit = options.max_issues if is_exact else None
    last_issue_id = _find_last_id(issues, is_pending_issue, issue_limit) or cursors[0]
    is_new_issue = f"{is_pending_issue} AND {issues['id']} <= {last_issue_id}"
    issues.land(landed.folder, is_new_issue, dict.fromkeys(EXCLUDED_COLUMNS))

    is_issue_journal = _build_like_any_predicate(
        journals["journalized_type"], [ISSUE_JOURNAL]
    )
    join_condition = f"{details['journal_id']} = {journals['id']}"
    is_pending_journal = f"{_build_pending_predicate(journals, cursors[1], options)} AND {is_issue_journal}"
    join_clause = (
        f"LEFT JOIN {details.name} ON {join_condition}" if options.max_changes else ""
    )
    last_journal_id = (
        _find_last_id(
            journals,
            is_pending_journal,
            options.max_changes,
            options.chunk_size,
            join_clause,
        )
        or cursors[1]
    )
    is_new_journal = f"{is_pending_journal} AND {journals['id']} <= {last_journal_id}"

    tables.pop("custom_fields").land(landed.folder)
    attribute_keys = [
        *(attr.source_key for attr in (*NAMED, DUE_DATE)),
        landed.resolution_key,
    ]
    is_attribute_change = _build_like_any_predicate(
        details["prop_key"], filter(None, attribute_keys)
    )
    issue_id = journals["journalized_id"]
    # An issue edited after it was read may now be out of scope, but its change log is still needed.
    edited_ids_query = f"SELECT {issue_id} FROM {journals.name} WHERE {journals['id']} > {initial_max_journal_id}"
    new_issue_exists = _build_exists_predicate(
        issues, f"{issues['id']} = {issue_id}", is_new_issue
    )
    belongs_to_new_issue = (
        f"{is_issue_journal} AND {issue_id} BETWEEN {cursors[0] + 1} AND {last_issue_id}"
        f" AND ({new_issue_exists} OR {issue_id} IN ({edited_ids_query}))"
    )
    journals.land(
        landed.folder,
        f"({is_new_journal}) OR ({belongs_to_new_issue} AND {_build_exists_predicate(details, join_condition, is_attribute_change)})",
        {"notes": f"CASE WHEN LENGTH({journals['notes']}) = 0 THEN '' ELSE NULL END"},
    )
    is_built_in = _build_like_any_predicate(details["property"], [BUILT_IN_FIELD])
    is_free_text = f"{is_built_in} AND {_build_like_any_predicate(details['prop_key'], FIELD_MASKS)}"
    details.land(
        landed.folder,
        _build_exists_predicate(
            journals,
            join_condition,
            f"({is_new_journal}) OR ({is_attribute_change} AND {belongs_to_new_issue})",
        ),
        {
            c: f"CASE WHEN {is_free_text} THEN NULL ELSE {details[c]} END"
            for c in VALUE_COLUMNS
        },
    )
    for table in tables.values():
        table.land(landed.folder)

    first_deferred_days = [
        _find_first_day(table, f"{is_pending} AND {table['id']} > {last_id}")
        for table, is_pending, last_id, stage_limit in (
            (issues, is_pending_issue, last_issue_id, issue_limit),
            (journals, is_pending_journal, last_journal_id, options.max_changes),
        )
        if stage_limit is not None
    ]
    return LandingResult(landed, min(filter(None, first_deferred_days), default=None))


def _build_pending_predicate(
    table: RemoteTable, cursor: int, options: SyncOptions
) -> str:
    created_col = table["created_on"]
    conditions = [
        f"{table['id']} > {cursor}",
        f"{created_col} < {_format_midnight_literal(options.as_of)}",
    ]
    if options.arrived_before:
        arrived_col = table["arrived_on"] if "arrived_on" in table else created_col
        conditions.append(
            f"COALESCE({arrived_col}, {created_col}) < {_format_midnight_literal(options.arrived_before)}"
        )
    return " AND ".join(conditions)


def _build_scope_predicate(
    issues: RemoteTable, projects: RemoteTable, options: SyncOptions
) -> tuple[str, bool]:
    """Return a predicate matching all in-scope issues, and whether it matches only those."""
    project_id = issues["project_id"]
    has_project = _build_exists_predicate(projects, f"{projects['id']} = {project_id}")
    if not options.include_projects and not options.exclude_projects:
        return has_project, True
    extract = Tracker(issues.spark, scratch_path(issues.spark, "projects"))
    projects.land(extract.folder)
    all_projects = extract.table("projects")
    scoped_projects = resolve_project_scope(all_projects, options.scope).select(
        "id", F.lit(True).alias("member")
    )
    flagged_projects, (n_in_scope, n_projects) = materialize_and_measure(
        all_projects.select("id").join(scoped_projects, "id", "left"),
        F.array(F.count("member"), F.count("*")),
    )
    if min(n_in_scope, n_projects - n_in_scope) > MAX_LISTED_PROJECTS:
        return has_project, False
    use_include_list = 2 * n_in_scope <= n_projects
    listed_projects = flagged_projects.filter(
        F.col("member").isNotNull() == use_include_list
    )
    ids = [str(row.id) for row in sorted(listed_projects.collect())]
    id_batches = [
        ids[offset : offset + _VALUES_PER_LIST]
        for offset in range(0, len(ids), _VALUES_PER_LIST)
    ]
    is_listed = (
        " OR ".join(f"{project_id} IN ({', '.join(batch)})" for batch in id_batches)
        or NO_ROW
    )
    return f"{has_project} AND {'' if use_include_list else 'NOT '}({is_listed})", True


def _find_last_id(
    table: RemoteTable,
    condition: str,
    row_limit: int | None,
    page_size: int | None = None,
    join_clause: str = "",
) -> int | None:
    ranks = table.ranks(condition, join_clause)
    page_limits = iter_page_limits(row_limit, row_limit and page_size, ranks.n_rows)
    return max(ranks.page_ends(page_limits), default=None)


def _find_first_day(table: RemoteTable, condition: str) -> date | None:
    earliest = table.aggregate(f"MIN({table['created_on']})", condition)
    return earliest.select(effective_day("value")).first()[0]


def _build_exists_predicate(table: RemoteTable, *conditions: str) -> str:
    return f"EXISTS (SELECT 1 FROM {table.name} WHERE ({') AND ('.join(conditions)}))"


def _build_like_any_predicate(column: str, patterns: Iterable[str]) -> str:
    """Build a predicate matching any pattern; unlike `=`, LIKE works on every text type.

    Patterns are not escaped, so pass only this library's own constants.
    """
    return "(" + " OR ".join(f"{column} LIKE '{pattern}'" for pattern in patterns) + ")"


def _format_midnight_literal(day: date) -> str:
    return f"{{ts '{day} 00:00:00'}}"
