"""Versioned outputs that a rerun replaces atomically.

Each run writes a numbered version inside the output folder and marks it complete when it is done.
Readers use the latest complete version. An interrupted run therefore has no visible effect,
and no job ever deletes from a caller-supplied folder; old versions are left to the storage
retention policy.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from duecast.runtime import write_parquet
from duecast.sources.storage import Storage, base_name, escape_glob

COMPLETE_MARKER = "_COMPLETE"
# The leading underscore stops table readers from loading quarantined lines as data.
QUARANTINE_DIR = "_quarantine"
FILE_FORMATS = ("csv", "parquet")
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_VERSION_DIGITS = 8
_VERSION_NUMBER_GLOB = "v" + "[0-9]" * _VERSION_DIGITS
_VERSION_DIR_GLOB = f"{_VERSION_NUMBER_GLOB}*"


@contextmanager
def new_version(spark: SparkSession, folder: str, label: str = "") -> Iterator[str]:
    """Yield a path to write to; it becomes the current version if the block succeeds."""
    storage = Storage(spark)
    max_version = max(
        (parse_version_name(path)[0] for path in list_versions(storage, folder)),
        default=0,
    )
    path = f"{folder}/v{max_version + 1:0{_VERSION_DIGITS}d}" + (
        f"-{label}" if label else ""
    )
    yield path
    storage.create(f"{path}/{COMPLETE_MARKER}")


def list_versions(storage: Storage, folder: str, label: str | None = None) -> list[str]:
    """Return version paths, including incomplete ones, newest first. Lists the folder only once."""
    return storage.find(
        folder,
        _VERSION_DIR_GLOB if label is None else f"{_VERSION_NUMBER_GLOB}-{label}",
    )[::-1]


def is_complete(storage: Storage, version_path: str) -> bool:
    return storage.exists(f"{version_path}/{COMPLETE_MARKER}")


def iter_complete_versions(
    spark: SparkSession, folder: str, label: str | None = None
) -> Iterator[str]:
    """Iterate over the paths of complete versions, newest first. Completion markers are checked lazily."""
    storage = Storage(spark)
    return (
        path
        for path in list_versions(storage, folder, label)
        if is_complete(storage, path)
    )


def parse_version_name(path: str) -> tuple[int, str]:
    """Return the version number and label from a version path."""
    return (
        int(base_name(path)[1 : 1 + _VERSION_DIGITS]),
        base_name(path).partition("-")[2],
    )


def resolve_current_version(spark: SparkSession, path: str) -> str:
    """Return the latest complete version of an output folder, or ``path`` if it exists and is unversioned."""
    storage = Storage(spark)
    if latest_path := next(iter_complete_versions(spark, storage.require(path)), None):
        return latest_path
    if storage.find(path, f"{_VERSION_DIR_GLOB}/*"):
        raise FileNotFoundError(f"No run has completed its output in {path}")
    return path


def publish(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    quarantine: DataFrame | None = None,
) -> DataFrame:
    """Write ``df`` as the new current version in ``folder`` and return it as read back from storage.

    ``quarantine`` is stored in the same version, but only ``read_quarantine`` returns it.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; choose from {FILE_FORMATS}"
        )
    spark = df.sparkSession
    with new_version(spark, folder) as path:
        if file_format == "parquet":
            published_df = write_parquet(df, path, partition_by)
        else:
            df.write.partitionBy(*partition_by).csv(path, **CSV_DIALECT)
            published_df = spark.read.csv(escape_glob(path), df.schema, **CSV_DIALECT)
        if quarantine is not None:
            quarantine.write.parquet(f"{path}/{QUARANTINE_DIR}/lines")
    return published_df


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined lines of the output's current version."""
    return spark.read.parquet(
        escape_glob(f"{resolve_current_version(spark, folder)}/{QUARANTINE_DIR}/lines")
    )
