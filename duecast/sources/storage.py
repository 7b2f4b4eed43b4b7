"""Small-file access through the cluster's Hadoop file systems: local, HDFS or an object store."""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters that Spark and Hadoop would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def base_name(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


class Entry(NamedTuple):
    """A file or folder, identified by its fully qualified path."""

    path: str
    size: int
    is_folder: bool


class Storage:
    """Lists folders and stores markers, settings and checkpoints alongside the tables."""

    def __init__(self, spark: SparkSession):
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._scala = getattr(spark._jvm, "scala.Predef")
        self._written: set[str] = set()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def require(self, path: str) -> str:
        if not self.exists(path):
            raise FileNotFoundError(f"{path} does not exist")
        return path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def entry(self, path: str) -> Entry:
        fs, hadoop_path = self._locate(self.require(path))
        return _to_entry(fs.getFileStatus(hadoop_path))

    def entries(self, folder: str, pattern: str) -> list[Entry]:
        """Like ``find``, but return an ``Entry`` with the size and type of each match."""
        return sorted(map(_to_entry, self._glob(folder, pattern) or ()))

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match a glob pattern such as ``*/*.csv``."""
        if not (matches := self._glob(folder, pattern)):
            return []
        # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
        return sorted(
            self._scala.genericWrapArray(self._file_util.stat2Paths(matches))
            .mkString("\0")
            .split("\0")
        )

    def total_size(self, folder: str) -> int:
        fs, hadoop_path = self._locate(folder)
        return fs.getContentSummary(hadoop_path).getLength()

    def _glob(self, folder: str, pattern: str):
        fs, hadoop_path = self._locate(f"{escape_glob(folder)}/{pattern}")
        return fs.globStatus(hadoop_path)

    def read(self, path: str) -> bytes:
        fs, hadoop_path = self._locate(self.require(path))
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes = b"") -> None:
        """Write a new file atomically. Raise if the path already exists."""
        if self.exists(path):
            raise FileExistsError(f"{path} already exists")
        fs, hadoop_path = self._locate(path)
        write_path = hadoop_path
        if content:
            write_path = self._path_class(
                hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
            )
        stream = fs.create(write_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if content and not fs.rename(write_path, hadoop_path):
            raise OSError(f"Could not put {path} in place")
        self._written.add(path)

    def copy(self, source: str, target: str) -> str:
        """Copy a file or folder to a path that does not exist yet, and return that path."""
        self._file_util.copy(
            *self._locate(source), *self._locate(target), False, False, self._settings
        )
        return target

    def create_folder(self, path: str) -> None:
        """Create an empty folder. Raise if the path already exists."""
        if self.exists(path):
            raise FileExistsError(f"{path} already exists")
        fs, hadoop_path = self._locate(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"Could not create {path}")
        self._written.add(path)

    def discard(self, path: str) -> None:
        """Delete a file or folder created by this instance. Any other path is ignored."""
        if path in self._written:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)
            self._written.remove(path)


def _to_entry(status) -> Entry:
    return Entry(status.getPath().toString(), status.getLen(), status.isDirectory())
