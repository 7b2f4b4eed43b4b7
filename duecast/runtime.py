"""Spark session utilities for shared storage, parallelism and size estimation."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duecast.sources.storage import escape_glob

MAX_CHECKPOINT_BYTES = 16 * 2**20
MAX_CONCURRENT_ACTIONS = 8
MATRIX_ROWS_PER_GROUP = 512
MIN_PARTITION_BYTES = 2**20
MAX_PARTITION_BYTES = 16 * 2**20
T = TypeVar("T")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which must be accessible to all executors.

    Only local sessions may leave it unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] not in ("local", "local-cluster"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="duecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path under the shared directory."""
    return f"{get_shared_dir(spark)}/duecast/{prefix}-{uuid.uuid4().hex[:12]}"


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    writer = df.write.partitionBy(*partition_by)
    if any(dtype.startswith("array<array<") for _, dtype in df.dtypes):
        # Limit the read batch size: readers decode thousands of rows at once, but never more than one row group.
        writer = writer.option("parquet.block.row.count.limit", MATRIX_ROWS_PER_GROUP)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitioning."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory so that it survives executor loss.

    Small DataFrames use a checkpoint, which is faster to write. Larger ones use Parquet, which is much faster to read.
    """
    if estimate_size_bytes(df) <= MAX_CHECKPOINT_BYTES:
        return checkpoint(df)
    return write_parquet(df, work_folder(df.sparkSession, "stage"))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count to prevent AQE coalescing.

    AQE coalesces by shuffle size, which underestimates rows that grow or are expensive to process after the shuffle.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def estimate_num_partitions(df: DataFrame, row_bytes: Column) -> int:
    """Estimate the partition count needed to bound the data size per task. Requires one pass over ``df``.

    AQE only coalesces partitions, so with the session's partition count, task size grows with the table.
    """
    total_bytes = df.agg(F.sum(row_bytes)).collect()[0][0] or 1
    min_partitions = min(
        math.ceil(total_bytes / MIN_PARTITION_BYTES),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return max(math.ceil(total_bytes / MAX_PARTITION_BYTES), min_partitions)


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` so that the number of scan tasks scales with cluster size rather than table size.

    Sketches from all tasks are merged on a single node, so the task count must stay bounded.
    """
    spark = df.sparkSession
    return df.coalesce(
        2 * max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. The estimate is very large if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame, e.g. of fitted statistics, that can be read without a Spark job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
