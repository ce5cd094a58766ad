"""Data quality checks for incremental loads: skipped rows, drift and redaction coverage."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.attributes import ATTACHMENT
from issuetrail.functions.digests import digest, digest_sum
from issuetrail.operators.change_log import FIELD_MASKS, VALUE_COLUMNS
from issuetrail.operators.skew import skew_join
from issuetrail.plans.exports import publish_changes, publish_issues
from issuetrail.plans.history import Source, open_history
from issuetrail.plans.loads import prepare_refresh, run_schedule
from issuetrail.plans.snapshot import issues_by_day
from issuetrail.plans.sync import Refresh
from issuetrail.schemas import CHANGES_SCHEMA, ISSUES_SCHEMA, conform_schema
from issuetrail.sources.scratch import materialize


def journals_missed_by_cursor(spark: SparkSession, source: Source) -> DataFrame:
    """Find journals that nightly loads permanently skip because the id cursor is already past them.

    `due_day` is the first run eligible to load a journal: the day after the later of its creation
    and arrival. `passed_day` is the first run that loaded a higher id.

    The daily cursor position is derived from the maximum id due on each day. Only that calendar,
    with one entry per day, is sorted; journals are looked up in it, avoiding a global sort.
    """
    due_day = F.date_add(F.greatest("created_on", "arrived_on").cast("date"), 1)
    journals = (
        open_history(spark, source)
        .tracker.journals.filter(F.col("id") > 0)
        .select("id", "issue_id", "created_on", due_day.alias("due_day"))
    )
    daily_max_ids = journals.groupBy("due_day").agg(F.max("id").alias("last_id"))
    calendar = materialize(
        daily_max_ids.agg(
            F.sort_array(F.collect_list(F.struct("due_day", "last_id"))).alias("runs")
        )
    )
    cursors = calendar.select(
        "runs", F.posexplode("runs").alias("n_earlier", "run")
    ).select(
        "run.due_day",
        F.array_max(F.slice("runs.last_id", 1, "n_earlier")).alias("cursor"),
    )
    missed = skew_join(journals, cursors, "due_day").filter(
        F.col("id") < F.col("cursor")
    )
    runs_with_higher_id = F.filter("runs", lambda run: run["last_id"] > F.col("id"))
    return missed.withColumn("runs", calendar.scalar()).select(
        *journals.columns, F.get(runs_with_higher_id, 0)["due_day"].alias("passed_day")
    )


def detect_warehouse_drift(refresh: Refresh) -> DataFrame:
    """Find ids whose stored rows differ from a full reload, up to each table's high-water mark.

    `problem` is 'missing' if the cursor skipped the id, 'obsolete' if the source no longer
    produces it, and 'different' otherwise, for example after a rename or a backdated journal.
    """
    tracker = refresh.tracker
    warehouse = refresh.warehouse
    keep_nulls = refresh.options.keep_nulls
    issues = publish_issues(tracker, refresh.pending_issues(0), keep_nulls=keep_nulls)
    issues = materialize(conform_schema(issues, ISSUES_SCHEMA))
    changes = publish_changes(tracker, refresh.pending_journals(0))
    changes = materialize(conform_schema(changes, CHANGES_SCHEMA))
    last_issue_id, last_change_id = warehouse.cursors()
    expected = {
        "issues": issues.filter(F.col("id") <= last_issue_id),
        "changes": changes.filter(F.col("id") <= last_change_id),
    }
    if last_day := warehouse.last_snapshot_day():
        expected["issuesbyday"] = issues_by_day(
            issues, changes, None, last_day, keep_nulls
        )
    stored = warehouse.read()
    return reduce(
        DataFrame.union,
        [_detect_table_drift(name, stored[name], expected[name]) for name in expected],
    )


def drift_of_schedule(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    earlier_runs: Sequence[date] | None = None,
) -> DataFrame:
    """Simulate refreshes on `earlier_runs` and `as_of`, then run `detect_warehouse_drift`."""
    refresh = prepare_refresh(spark, source, None, as_of)
    run_schedule(refresh, earlier_runs)
    return detect_warehouse_drift(refresh)


def redaction_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report how many values the export masks and how much text it publishes, per logged field.

    Old and new values are counted separately. Attachments are keyed by id, so they share one group.
    """
    details = open_history(spark, source).log().filter(F.col("detail_id").isNotNull())
    field_name = F.when(F.col("property") == ATTACHMENT, "*").otherwise(
        F.col("prop_key")
    )
    values = [F.col(name) for name in VALUE_COLUMNS]
    masked = [value.isin(list(FIELD_MASKS.values())) for value in values]
    sizes = [
        F.when(~is_masked, F.octet_length(value))
        for value, is_masked in zip(values, masked)
    ]
    return details.groupBy("property", field_name.alias("field_name")).agg(
        F.count("*").alias("n_rows"),
        sum(F.count_if(value.isNull()) for value in values).alias("n_null"),
        sum(map(F.count_if, masked)).alias("n_masked"),
        sum(map(F.count, sizes)).alias("n_published"),
        sum(F.zeroifnull(F.sum(size)) for size in sizes).alias("published_bytes"),
        F.greatest(*map(F.max, sizes), F.lit(0)).cast("bigint").alias("longest_bytes"),
    )


def _detect_table_drift(
    table_name: str, stored: DataFrame, expected: DataFrame
) -> DataFrame:
    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            "id", digest(*df.columns).alias("digest"), F.lit(sign).alias("sign")
        )

    sign = F.col("sign")
    row_digests = hash_rows(stored, 1).union(hash_rows(expected, -1))
    compared = row_digests.groupBy("id").agg(
        F.count_if(sign > 0).alias("n_stored"),
        F.count_if(sign < 0).alias("n_fresh"),
        (F.size(F.array_remove(digest_sum("digest", sign), 0)) == 0).alias("is_same"),
    )
    drift_type = (
        F.when(F.col("n_stored") == 0, "missing")
        .when(F.col("n_fresh") == 0, "obsolete")
        .otherwise("different")
    )
    drifted = compared.filter(~F.col("is_same"))
    return drifted.select(
        F.lit(table_name).alias("table_name"), "id", drift_type.alias("problem")
    )
