"""Folder operations that the DataFrame API lacks, for any Hadoop-compatible filesystem."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. It need not exist yet.

    Entry names are paths relative to the folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._java = spark._jvm
        self._to_path = getattr(self._java, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._store = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._last_parent: str | None = None

    def exists(self, name: str = "") -> bool:
        """Return whether this path, or the named entry under it, exists."""
        return self._store.exists(self._at(name))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._store.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create a new folder that is removed when the Spark application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.create()
        self._store.deleteOnExit(self._path)

    def names(self, name: str = "") -> list[str]:
        """List this folder or a subfolder in sorted order, excluding hidden (`_`, `.`) entries."""
        if not self.exists(name):
            return []
        statuses = self._store.listStatus(self._at(name))
        paths = getattr(self._java, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        # Serialize the listing as "{a,b}" to fetch it in one Py4J call, regardless of its length.
        listing = getattr(self._java, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        folder = paths[0].toString().rpartition("/")[0] if len(paths) else ""
        entries = f",{listing[1:-1]}".split(f",{folder}/")[1:]
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def size_of(self, name: str) -> int:
        """Return a file's size in bytes."""
        return self._store.getFileStatus(self._at(name)).getLen()

    def move(self, source: str, destination: str) -> None:
        """Rename an entry without overwriting. A missing source is treated as already moved."""
        fs = self._store
        src_path = self._at(source)
        dst_path = self._at(destination)
        if not fs.exists(src_path):
            return
        if fs.exists(dst_path) and fs.exists(src_path):
            raise FileExistsError(dst_path.toString())
        if (parent := destination.rpartition("/")[0]) != self._last_parent:
            fs.mkdirs(dst_path.getParent())
            self._last_parent = parent
        if not fs.rename(src_path, dst_path) and fs.exists(src_path):
            raise OSError(f"cannot move {src_path.toString()}")

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._store.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file; fail if it exists."""
        with closing(self._store.create(self._at(name), False)) as stream:
            stream.write(text.encode())

    def _at(self, name: str):
        return self._to_path(self._path, name) if name else self._path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)
