"""Explicit lists of input files for a batch job or a streaming micro-batch.

Given a folder, Spark reads every file in it regardless of suffix, and silently skips those whose
names start with '_' or '.'. The loaders therefore never pass a landing folder directly to Spark.
They list the files first, and read exactly those.
"""

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import SparkSession

from duecast.runtime import work_folder
from duecast.sources.file_tasks import copy_files
from duecast.sources.storage import Entry, Storage, base_name

log = logging.getLogger(__name__)

# Files that Spark treats as hidden are read from copies whose names have this prefix.
UNHIDDEN_PREFIX = "unhidden-by-duecast-"
MAX_NAMES_IN_MESSAGE = 5


class DataFile(NamedTuple):
    """An input file. Folders such as ``year=2024`` between ``root`` and the file define partition columns."""

    path: str
    size: int
    root: str

    @property
    def name(self) -> str:
        return self.path.removeprefix(self.root).lstrip("/")


@dataclass(frozen=True)
class Manifest:
    spark: SparkSession
    files: tuple[DataFile, ...]

    @classmethod
    def below(cls, spark: SparkSession, path: str, pattern: str = "*") -> "Manifest":
        """List the file at ``path``, or recursively list the files in that folder whose names match ``pattern``.

        Hidden subfolders, such as ``_temporary``, are internal to writers and are skipped.
        """
        storage = Storage(spark)
        return cls(
            spark, tuple(_list_data_files(storage, storage.entry(path), pattern))
        )

    @classmethod
    def matching(
        cls,
        spark: SparkSession,
        folder: str,
        pattern: str,
        suffixes: tuple[str, ...] = ("",),
    ) -> "Manifest":
        """List the files that match ``pattern`` and a suffix; raise if the folder is missing or nothing matches.

        A matching folder, such as a table written by Spark, is expanded to its ``table_files``.
        """
        storage = Storage(spark)
        matches = storage.entries(storage.require(folder), pattern)
        data_entries = [
            entry
            for entry in matches
            if entry.path.endswith(suffixes) and not _is_internal_folder(entry)
        ]
        file_pattern = "*" if any(suffixes) else base_name(pattern)
        candidates = cls(
            spark,
            tuple(
                file
                for entry in data_entries
                for file in _list_data_files(storage, entry, file_pattern)
            ),
        )
        if not (manifest := candidates.table_files(suffixes)):
            raise FileNotFoundError(f"Nothing to read in {folder} matches {pattern!r}")
        return manifest

    def __len__(self) -> int:
        return len(self.files)

    def __str__(self) -> str:
        names = ", ".join(file.name for file in self.files[:MAX_NAMES_IN_MESSAGE])
        return (
            names
            if len(self) <= MAX_NAMES_IN_MESSAGE
            else f"{names} and {len(self) - MAX_NAMES_IN_MESSAGE} more"
        )

    @property
    def paths(self) -> list[str]:
        return [file.path for file in self.files]

    def with_suffix(self, suffixes: tuple[str, ...]) -> "Manifest":
        return replace(
            self,
            files=tuple(file for file in self.files if file.path.endswith(suffixes)),
        )

    def table_files(self, suffixes: tuple[str, ...]) -> "Manifest":
        """Select the files with a matching suffix that are in the table root or its partition folders.

        If any are selected, log the skipped files, except for hidden marker files left by writers.
        """
        selected, skipped = [], []
        for file in self.files:
            if file.path.endswith(suffixes) and all(
                "=" in folder for folder in file.name.split("/")[:-1]
            ):
                selected.append(file)
            elif file.path.endswith(suffixes) or not _is_hidden(file.path):
                skipped.append(file)
        if selected and skipped:
            log.warning(
                "Not read as part of %s: %s",
                skipped[0].root,
                replace(self, files=tuple(skipped)),
            )
        return replace(self, files=tuple(selected))

    def in_parts(self, max_bytes: int) -> Iterator["Manifest"]:
        """Yield the files in path order, in chunks of at most ``max_bytes``. A larger file gets its own chunk."""
        chunk, chunk_bytes = [], 0
        for file in sorted(self.files):
            if chunk and chunk_bytes + file.size > max_bytes:
                yield replace(self, files=tuple(chunk))
                chunk, chunk_bytes = [], 0
            chunk.append(file)
            chunk_bytes += file.size
        if chunk:
            yield replace(self, files=tuple(chunk))

    def readable(self) -> "Manifest":
        """Return a manifest with hidden files replaced by visible copies in the shared folder, preserving order."""
        hidden_files = [file for file in self.files if _is_hidden(file.path)]
        if not hidden_files:
            return self
        storage, copies = Storage(self.spark), {}
        staging_dirs = {
            root: storage.qualified(work_folder(self.spark, "unhidden"))
            for root in {f.root for f in hidden_files}
        }
        for file in hidden_files:
            parent_dir, _, name = f"{staging_dirs[file.root]}/{file.name}".rpartition(
                "/"
            )
            copies[file] = DataFile(
                f"{parent_dir}/{UNHIDDEN_PREFIX}{name}",
                file.size,
                staging_dirs[file.root],
            )
        copy_files(
            self.spark, [(file.path, copy.path) for file, copy in copies.items()]
        )
        return replace(self, files=tuple(copies.get(file, file) for file in self.files))


def _is_hidden(path: str) -> bool:
    return base_name(path).startswith(("_", "."))


def _is_internal_folder(entry: Entry) -> bool:
    """Return whether this is a hidden folder other than a partition (``_day=1``) or a table (``_new.parquet``)."""
    return (
        entry.is_folder
        and _is_hidden(entry.path)
        and not re.match("_.*[=.]", base_name(entry.path))
    )


def _list_data_files(storage: Storage, root: Entry, pattern: str) -> Iterator[DataFile]:
    if not root.is_folder:
        yield DataFile(root.path, root.size, root.path.rpartition("/")[0])
    folders = [root.path] if root.is_folder else []
    for folder in folders:
        children = storage.entries(folder, "*")
        matching_paths = (
            {entry.path for entry in children}
            if pattern == "*"
            else set(storage.find(folder, pattern))
        )
        for entry in children:
            if entry.is_folder and not _is_internal_folder(entry):
                folders.append(entry.path)
            elif not entry.is_folder and entry.path in matching_paths:
                yield DataFile(entry.path, entry.size, root.path)
