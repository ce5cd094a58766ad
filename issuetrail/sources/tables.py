"""Plain Parquet tables with staged commits that protect against partial writes.

A table's folder contains only its current data, so any tool can read it. Spark stages writes in a
work folder next to it, and the commit moves the finished files in. Replaced files are archived in
the work folder. The moves are recorded in a manifest first, so if a job fails mid-commit, the next
access to the table completes them. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from issuetrail.schemas import conform_schema
from issuetrail.sources.filesystem import Folder, escape_glob
from issuetrail.sources.scratch import cached

COMPRESSION = "zstd"

_RECURSIVE_LOOKUP_OPTIONS = "OPTIONS (recursiveFileLookup 'true')"

Combine = Callable[[DataFrame], DataFrame]


class Table:
    """A folder of Parquet files whose rows are conformed to a schema by column name.

    Writes accept an optional `tag` as an idempotency key. A write is skipped if its tag is already
    committed, so a retried streaming batch is applied exactly once.
    """

    partition_columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        parent, slash, self._name = self.path.rpartition("/")
        self._home = parent + slash or "./"
        self._folder = Folder(spark, self._home)
        self._work = f"_work/{self._name}"

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._folder.exists(self._name)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        Folder(self.spark, self.path).create()

    def register(self, name: str) -> None:
        """Register the files as an external table in Spark's catalog, refreshed on every write."""
        self.create()
        partitions = ", ".join(self.partition_columns)
        layout = (
            f"PARTITIONED BY ({partitions})"
            if partitions
            else _RECURSIVE_LOOKUP_OPTIONS
        )
        statement = (
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema}) USING parquet {layout}"
        )
        self.spark.sql(f"{statement} LOCATION {{path}}", path=self.path)
        if not self._folder.exists(f"{self._work}/names/{name}"):
            self._folder.write_text(f"{self._work}/names/{name}", "")
        self._tell_catalog()

    def is_empty(self) -> bool:
        """Return whether the table has no files or partitions, without scanning any data."""
        return not self._entries()

    def files(self) -> list[str]:
        """List the data files as paths relative to the table's folder."""
        return self._files_in(self._entries())

    def read(self) -> DataFrame:
        """Read the current snapshot. The result is valid until one of its files is replaced."""
        return self.read_parts([] if self.is_empty() else [""])

    def read_parts(self, subpaths: Collection[str]) -> DataFrame:
        """Read the given files or partitions."""
        if not subpaths:
            return conform_schema(self.spark.range(0).limit(0).drop("id"), self.schema)
        # Set a unique option on each read. Otherwise Spark treats scans of a folder before and
        # after a write as identical and may reuse one's result for the other.
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, read=uuid4().hex
        )
        paths = [escape_glob(f"{self.path}/{subpath}") for subpath in subpaths]
        return conform_schema(reader.parquet(*paths), self.schema)

    def files_with(self, keys: DataFrame) -> list[str]:
        """List the files with a row that matches `keys`, using all its columns as the join key."""
        if self.is_empty():
            return []
        key = F.struct(*keys.columns).alias("key")
        path = F.col("_metadata.file_path")
        df = self.spark.read.schema(self.schema).parquet(escape_glob(self.path))
        key_files = df.select(
            key, F.substring_index(path, "/", -2).alias("file")
        ).distinct()
        matched = key_files.join(
            keys.select(key).distinct(), "key", "left_semi"
        ).select("file")
        return sorted(
            file.removeprefix(f"{self._name}/")
            for (file,) in matched.distinct().collect()
        )

    def has_write(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        self._finish_moves()
        return bool(tag) and self._folder.exists(f"{self._work}/finished/{tag}")

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append rows to the table."""
        self.rewrite([], rows, tag)

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self.rewrite(self.files(), rows, tag)

    def rewrite(self, files: Collection[str], rows: DataFrame, tag: str = "") -> None:
        """Replace the given files with `rows`, leaving all other files unchanged."""
        if not self.has_write(tag):
            self._commit(*self._stage(rows), files, tag)

    def unused_folders(self) -> list[str]:
        """List the folders that contain replaced files and uncommitted writes.

        Nothing is deleted here. A retention job may remove them while no write is in progress.
        """
        folders = [f"{self._work}/{subfolder}" for subfolder in ("replaced", "staged")]
        return [self._home + folder for folder in folders if self._folder.names(folder)]

    def _entries(self) -> list[str]:
        self._finish_moves()
        return self._folder.names(self._name)

    def _files_in(self, entries: Iterable[str]) -> list[str]:
        files = []
        for entry in entries:
            children = (
                self._folder.names(f"{self._name}/{entry}") if "=" in entry else None
            )
            files += (
                [entry]
                if children is None
                else [f"{entry}/{name}" for name in children]
            )
        return files

    def _stage(self, rows: DataFrame) -> tuple[str, dict[str, str]]:
        """Write rows to staging. Return the write id and a map of staged paths to target paths."""
        write_id = uuid4().hex
        folder = f"{self._work}/staged/{write_id}/rows"
        writer = conform_schema(rows, self.schema).write.partitionBy(
            *self.partition_columns
        )
        writer.parquet(self._home + folder, compression=COMPRESSION)
        return write_id, {f"rows/{name}": name for name in self._folder.names(folder)}

    def _commit(
        self,
        write_id: str,
        path_map: dict[str, str],
        replaced: Collection[str],
        tag: str = "",
    ) -> None:
        staging_folder = f"{self._work}/staged/{write_id}"
        entries = set(self._entries())
        added = {}
        for src, dst in path_map.items():
            names = (
                self._folder.names(f"{staging_folder}/{src}") if dst in entries else []
            )
            added |= {f"{src}/{name}": f"{dst}/{name}" for name in names} or {src: dst}
        empty_partitions = self._emptied(set(replaced)).difference(path_map.values())
        manifest = {
            "name": tag or write_id,
            "out": [*replaced, *sorted(empty_partitions)],
            "in": added,
        }
        self._folder.write_text(f"{staging_folder}/moves.json", json.dumps(manifest))
        self._folder.move(staging_folder, f"{self._work}/moving")
        self._finish_moves()

    def _emptied(self, replaced: set[str]) -> set[str]:
        partitions = {file.rpartition("/")[0] for file in replaced} - {""}
        return {p for p in partitions if replaced.issuperset(self._files_in([p]))}

    def _finish_moves(self) -> None:
        pending_folder = f"{self._work}/moving"
        if not self._folder.exists(pending_folder):
            return
        manifest = json.loads(self._folder.read_text(f"{pending_folder}/moves.json"))
        for entry in manifest["out"]:
            archive_path = (
                f"{self._work}/replaced/{manifest['name']}/{entry.replace('/', '.')}"
            )
            self._folder.move(f"{self._name}/{entry}", archive_path)
        for src, entry in manifest["in"].items():
            self._folder.move(f"{pending_folder}/{src}", f"{self._name}/{entry}")
        self._tell_catalog()
        self._folder.move(pending_folder, f"{self._work}/finished/{manifest['name']}")

    def _tell_catalog(self) -> None:
        catalog = self.spark.catalog
        for name in filter(
            catalog.tableExists, self._folder.names(f"{self._work}/names")
        ):
            if self.partition_columns:
                self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
            catalog.refreshTable(name)


class LoadedTable(Table):
    """A table loaded incrementally by `id`. Each write is a partition named after its maximum id.

    A load is therefore published in a single rename, and partition names track the high-water mark.
    """

    PARTITION = "through_id"

    def loads(self) -> dict[int, str]:
        """Return partition names, keyed and sorted by their maximum id at write time."""
        return dict(
            sorted((int(entry.partition("=")[2]), entry) for entry in self._entries())
        )

    def files_through(self, last_id: int) -> list[str]:
        """List the data files of loads whose maximum id is at most `last_id`."""
        return self._files_in(
            entry for max_id, entry in self.loads().items() if max_id <= last_id
        )

    def compact(self, target_bytes: int) -> None:
        """Compact small files from neighbouring loads until no two fit together in `target_bytes`.

        Each group is streamed into one file by a single task, without a shuffle or a sort, and is
        committed independently.
        """

        def compact_group(files: list[str]) -> tuple[str, dict[str, str]]:
            return self._stage(self.read_parts(files).coalesce(1))

        thread_wrapper = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(self.spark.sparkContext.defaultParallelism) as pool:
            while groups := self._small_groups(target_bytes):
                futures = [
                    pool.submit(thread_wrapper(compact_group), files)
                    for files in groups
                ]
                for files, future in zip(groups, futures):
                    self._commit(*future.result(), files)

    def _small_groups(self, target_bytes: int) -> list[list[str]]:
        groups, free_bytes = [], []
        for file in self._files_in(self.loads().values()):
            size = self._folder.size_of(f"{self._name}/{file}")
            index = next(
                (i for i, free in enumerate(free_bytes) if size <= free),
                len(free_bytes),
            )
            if index == len(free_bytes):
                groups.append([])
                free_bytes.append(target_bytes)
            groups[index].append(file)
            free_bytes[index] -= size
        return [group for group in groups if len(group) > 1]

    def _stage(self, rows: DataFrame) -> tuple[str, dict[str, str]]:
        observation = Observation()
        write_id, _ = super()._stage(
            rows.observe(observation, F.max("id").alias("last_id"))
        )
        last_id = observation.get["last_id"]
        return write_id, (
            {} if last_id is None else {"rows": f"{self.PARTITION}={last_id}"}
        )

    def _emptied(self, replaced: set[str]) -> set[str]:
        # Keep the last partition even if it is empty, so that purged ids are not reloaded.
        return super()._emptied(replaced).difference(list(self.loads().values())[-1:])


class UpsertTable(Table):
    """A table that supports batch upserts.

    `combine` reduces the union of existing and incoming rows to the rows to keep. It must be
    idempotent and handle each value of the `key` column independently. Files are range-partitioned
    by the key, and a merge rewrites only the files that contain a key from the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Combine,
        key: str = "id",
    ):
        super().__init__(spark, path, schema)
        self._combine = combine
        self._key = key

    def merge(self, rows: DataFrame, tag: str = "") -> None:
        """Upsert a batch."""
        if self.has_write(tag):
            return
        with cached(conform_schema(rows, self.schema)) as batch:
            files = self.files_with(batch.select(self._key))
            merged = self._combine(self.read_parts(files).union(batch))
            self.rewrite(files, merged.orderBy(self._key), tag)


class DailyTable(Table):
    """A table partitioned by `date`, whose partitions can be read and overwritten individually.

    New partitions are published whole and in date order, so there is never a gap before the latest.
    """

    partition_columns = ("date",)

    def days(self) -> list[date]:
        """List the partition dates in order, without scanning any data."""
        return [
            date.fromisoformat(entry.partition("=")[2]) for entry in self._entries()
        ]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given days."""
        if days is None:
            return super().read()
        return self.read_parts([f"date={day}" for day in self.days() if day in days])

    def replace_days(self, rows: DataFrame, days: Collection[date] = ()) -> None:
        """Overwrite the partitions present in `rows` or listed in `days`; keep all others."""
        write_id, path_map = self._stage(rows)
        partitions = {*path_map.values(), *(f"date={day}" for day in days)}
        self._commit(
            write_id, path_map, self._files_in(partitions.intersection(self._entries()))
        )
