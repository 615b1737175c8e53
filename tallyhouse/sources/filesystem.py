"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the folder's fully qualified URI, for use by other file system clients."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def list(self, name: str = "") -> list[str]:
        """Return a subfolder's sorted entry names, excluding those Spark treats as hidden."""
        if not self._files.exists(self._child(name)):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(name))
        )
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Return the content of a small file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Raises FileExistsError if it already exists."""
        temp_name = f".{uuid.uuid4().hex}.tmp"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def delete(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        self._files.delete(self._hadoop_path(self.path), True)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises FileExistsError instead of overwriting the target."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name}")


def to_glob_patterns(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """Escape paths that exist literally, such as `c[1].csv`; treat the rest as glob patterns."""
    patterns = []
    for path in [paths] if isinstance(paths, str) else paths:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        patterns.append(_escape_glob(path) if fs.exists(hadoop_path) else path)
    return patterns


def find_hidden_files(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """Find files and folders that Spark silently skips because their names start with `_` or `.`.

    Empty files, such as `_SUCCESS` markers, are ignored.
    """

    def glob_status(pattern: str) -> Sequence:
        fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
        return fs.globStatus(hadoop_path) or []

    candidates = []
    for pattern in to_glob_patterns(spark, paths):
        candidates += [entry for entry in glob_status(pattern) if entry.isFile()]
        while glob_status(f"{pattern}/*"):
            candidates += glob_status(f"{pattern}/[_.]*")
            pattern += "/*"
    with_content = (
        entry for entry in candidates if entry.isDirectory() or entry.getLen()
    )
    names = {entry.getPath().toString() for entry in with_content}
    return sorted(name for name in names if re.search(r"/(\.[^/]*|_[^/=]*)\Z", name))


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
