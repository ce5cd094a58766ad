"""Register the warehouse in a Spark catalog for SQL users and other tools."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuetrail.functions.digests import digest, digest_sum
from issuetrail.plans.loads import (
    compute_content_totals,
    prepare_refresh,
    run_schedule,
    table_totals,
)
from issuetrail.plans.repairs import absorb_late_rows, purge_orphans
from issuetrail.sources.scratch import materialize, scratch_path
from issuetrail.sources.warehouse import Warehouse


def register_tables(warehouse: Warehouse, namespace: str | None) -> dict[str, str]:
    """Register the warehouse's files as external tables and return their qualified names.

    No data is copied, so later loads, repairs and purges are visible immediately. Missing tables
    are created and existing ones kept. If `namespace` is None, a new one is generated for a dry run.
    """
    spark = warehouse.issues.spark
    if namespace is None:
        namespace, location = f"issuetrail_{uuid4().hex}", scratch_path(
            spark, "catalog"
        )
        spark.sql(f"CREATE NAMESPACE {namespace} LOCATION {{home}}", home=location)
    else:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for name, table in warehouse.tables().items():
        table.register(f"{namespace}.{name}")
    return {name: f"{namespace}.{name}" for name in warehouse.tables()}


def refresh_into_catalog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Refresh the warehouse, register its tables in `namespace` and return their totals."""
    refresh = prepare_refresh(spark, source, target, as_of)
    refresh.run()
    return table_totals(
        _read_tables(spark, register_tables(refresh.warehouse, namespace))
    )


def maintain_sql_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
    earlier_runs: Sequence[date] | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Register the tables, then run a load, a repair, a purge and another refresh.

    Returns `compute_content_totals` for the tables as queried through SQL after each `phase`.
    """
    refresh = prepare_refresh(spark, source, target, as_of)
    names = register_tables(refresh.warehouse, namespace)

    def compute_phase_totals(phase: str) -> DataFrame:
        totals = compute_content_totals(_read_tables(spark, names))
        return materialize(totals.select(F.lit(phase).alias("phase"), "*"))

    reports = [compute_phase_totals("created")]
    for phase, step in {
        "loaded": lambda: run_schedule(refresh, earlier_runs),
        "repaired": lambda: absorb_late_rows(refresh),
        "purged": lambda: purge_orphans(refresh.warehouse),
        "rerun": refresh.run,
    }.items():
        step()
        reports.append(compute_phase_totals(phase))
    return reduce(DataFrame.union, reports)


def copy_to_catalog(
    warehouse: Warehouse, namespace: str, table_format: str | None = "parquet"
) -> dict[str, DataFrame]:
    """Incrementally copy the warehouse to same-named tables in `namespace` and return the copies.

    Use this for other table formats, or pass None as the format for a catalog with its own storage,
    such as a database behind Spark's JDBC catalog. Copies are append-only: only rows past their
    maximum id or date are written. Raises ValueError if the existing rows differ from the
    warehouse, as after a repair or a failed append; recreate the copy in that case.
    """
    copies = {}
    for name, table in warehouse.tables().items():
        spark = table.spark
        target_name = f"{namespace}.{name}"
        df = table.read()
        partition_columns = list(table.partition_columns)
        cursor = partition_columns[0] if partition_columns else "id"
        exists = spark.catalog.tableExists(target_name)
        if exists and (
            high_watermark := spark.table(target_name).agg(F.max(cursor)).first()[0]
        ):
            copied = spark.table(target_name).select(*df.columns)
            if _checksum(copied) != _checksum(
                df.filter(F.col(cursor) <= high_watermark)
            ):
                raise ValueError(f"{target_name} no longer agrees with the warehouse")
            df = df.filter(F.col(cursor) > high_watermark)
        if table_format:
            df.write.saveAsTable(target_name, table_format, "append", partition_columns)
        elif exists:
            df.writeTo(target_name).append()
        else:
            df.writeTo(target_name).create()
        copies[name] = spark.table(target_name).select(*df.columns)
    return copies


def _read_tables(spark: SparkSession, names: Mapping[str, str]) -> dict[str, DataFrame]:
    return {
        name: spark.sql(f"SELECT * FROM {full_name}")
        for name, full_name in names.items()
    }


def _checksum(df: DataFrame) -> list[int]:
    return df.select(digest(*df.columns).alias("row")).agg(digest_sum("row")).first()[0]
