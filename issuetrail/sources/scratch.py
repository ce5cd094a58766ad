"""Persist intermediate results so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from issuetrail.sources.filesystem import Folder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch root paths, keyed by (application id, shared folder).
_scratch_roots: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    Local mode falls back to a temporary folder. On a cluster that would scatter files across the
    executors' local disks, so the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="issuetrail-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder that is cleaned up when the application exits."""
    shared_folder = get_shared_folder(spark).rstrip("/")
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _scratch_roots:
        root = f"{shared_folder}/issuetrail-{uuid4().hex}"
        Folder(spark, root).create_temporary()
        _scratch_roots[key] = root
    return f"{_scratch_roots[key]}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage and, unlike `checkpoint`, provides accurate size statistics for join
    planning and allows column pruning in later scans.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def materialize_and_measure(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize rows and compute an aggregate in the same pass, e.g. for a convergence check."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, measure.alias("measure")))
    return materialized, observation.get["measure"]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, preserving its partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
