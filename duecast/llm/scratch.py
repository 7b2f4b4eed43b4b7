"""Intermediate tables for iterative operators, and skew-aware joins that use their stored key counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.operators.joins import HotKeys, Lookup
from duecast.operators.key_filter import mark_possible_keys
from duecast.runtime import estimate_size_bytes, session_setting, work_folder
from duecast.sources.storage import Storage, escape_glob

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def write_table(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back. Upstream shuffle files are cleaned up immediately."""
    spark = df.sparkSession
    with session_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.options(**PARQUET_OPTIONS, **(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def keep(df: DataFrame) -> DataFrame:
    """Materialize a table that must outlive the operator call because the operator's result reads from it."""
    return write_table(df, work_folder(df.sparkSession, "corpus"))


class Scratch:
    """Context manager for temporary tables in the shared directory, which are deleted on exit.

    Materializing a step truncates its lineage, so losing an executor only reruns tasks of the current step.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._storage = Storage(spark)
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        folder = work_folder(self._spark, "step")
        self._storage.create_folder(folder)
        table = write_table(df, f"{folder}/rows")
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables created by ``store`` early. They must not be read afterwards."""
        for table in tables:
            self._storage.discard(self._folders.pop(table))


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with one row per join key and a ``count`` of matching rows.

    The lookup table is broadcast if its measured size is small enough. Otherwise, hot keys are
    salted by the ``salt_by`` columns and the input partition ID.
    """
    if _is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return HotKeys.from_counts(lookup_df, on).join(
        df, lookup_df, how, F.xxhash64(*salt_by, F.spark_partition_id())
    )


def sparse_left_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join like ``skew_aware_join``, for wide, mostly unmatched rows. Rows that cannot match skip the shuffle."""
    if _is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), "left")
    flagged_df = mark_possible_keys(
        df, F.xxhash64(*on), lookup_df.select(F.xxhash64(*on)), "_may_match"
    )
    joined_df = HotKeys.from_counts(lookup_df, on).join(
        flagged_df.filter("_may_match"), lookup_df, "left", F.spark_partition_id()
    )
    return joined_df.unionByName(
        flagged_df.filter("NOT _may_match"), allowMissingColumns=True
    ).drop("_may_match")


def _is_broadcastable(df: DataFrame) -> bool:
    """Check that the files fit Spark's broadcast threshold and that any array columns stay small once decoded."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    has_arrays = any("array<" in dtype for _, dtype in df.dtypes)
    return estimate_size_bytes(df) <= threshold and (
        not has_arrays or Lookup.measure(df).is_small
    )
