"""Compact the small files produced by nightly loads."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuetrail.plans.loads import compute_content_totals
from issuetrail.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 << 20


def compact_warehouse(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files in the issues and changes tables, leaving rows and cursors unchanged.

    Returns `compute_content_totals` for each compacted table, with `files_before` and `files_after`.
    """
    reports = []
    for name, table in (("issues", warehouse.issues), ("changes", warehouse.changes)):
        counts = {"files_before": len(table.files())}
        table.compact(target_bytes)
        counts["files_after"] = len(table.files())
        columns = {
            column: F.lit(count).cast("bigint") for column, count in counts.items()
        }
        reports.append(
            compute_content_totals({name: table.read()}).withColumns(columns)
        )
    return reduce(DataFrame.union, reports)
