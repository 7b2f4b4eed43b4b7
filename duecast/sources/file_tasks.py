"""Whole-file operations that have no Spark reader, distributed across the executors.

Tasks open the files with PyArrow. File systems that only Hadoop supports fall back to driver threads.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

from duecast.runtime import run_concurrently, create_local_dataframe
from duecast.sources.storage import Storage, escape_glob

# Maps Hadoop URI schemes to their PyArrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
QUALIFIED_PATH = re.compile(r"([^:]+):(?://([^/]*))?(/.*)", re.DOTALL)
# Parquet footer metadata key under which Spark stores its schema.
SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"

FileLocation = tuple[fs.FileSystem, str]


def copy_files(spark: SparkSession, copies: Sequence[tuple[str, str]]) -> None:
    """Copy each source to its new target, both fully qualified paths. Each target is written atomically."""
    _map_paths(spark, copies, _copy, Storage(spark).copy)


def get_parquet_schema_fingerprints(
    spark: SparkSession, paths: Sequence[str]
) -> list[str | None]:
    """Return a fingerprint of each file's column names and types, or None if the file is not Parquet."""

    def read_schema_json(path: str) -> str:
        return spark.read.parquet(escape_glob(path)).schema.json()

    return _map_paths(
        spark, [(path,) for path in paths], _hash_parquet_schema, read_schema_json
    )


def _map_paths(
    spark: SparkSession,
    calls: Sequence[tuple[str, ...]],
    in_task: Callable,
    on_driver: Callable,
) -> list[str | None]:
    """Apply a function to each tuple of paths and return the results in input order.

    ``in_task`` receives ``FileLocation`` tuples; the ``on_driver`` fallback receives path strings.
    """
    if any(
        path.partition(":")[0] not in ARROW_SCHEMES for paths in calls for path in paths
    ):
        return run_concurrently(spark, [partial(on_driver, *paths) for paths in calls])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_filesystem = cache(fs.FileSystem.from_uri)

        def resolve_path(path: str) -> FileLocation:
            scheme, authority, uri_path = QUALIFIED_PATH.fullmatch(path).groups("")
            filesystem, root = get_filesystem(
                f"{ARROW_SCHEMES[scheme]}://{quote(authority, safe=':@')}/"
            )
            return filesystem, root.rstrip("/") + uri_path

        for batch in batches:
            results = [
                in_task(*map(resolve_path, paths))
                for paths in batch["paths"].to_pylist()
            ]
            yield pa.record_batch(
                {"number": batch["number"], "result": pa.array(results, pa.string())}
            )

    calls_df = create_local_dataframe(
        spark, enumerate(calls), "number int, paths array<string>"
    )
    result_table = calls_df.mapInArrow(
        process_batches, "number int, result string"
    ).toArrow()
    return result_table.sort_by("number")["result"].to_pylist()


def _copy(source: FileLocation, target: FileLocation) -> None:
    (source_fs, source_path), (target_fs, target_path) = source, target
    target_dir = target_path.rpartition("/")[0]
    temp_path = f"{target_dir}/_draft-{uuid.uuid4().hex}"
    target_fs.create_dir(target_dir)
    fs.copy_files(
        source_path,
        temp_path,
        source_filesystem=source_fs,
        destination_filesystem=target_fs,
    )
    target_fs.move(temp_path, target_path)


def _hash_parquet_schema(file: FileLocation) -> str | None:
    try:
        footer = pq.read_metadata(file[1], filesystem=file[0])
    except pa.ArrowInvalid:
        return None
    columns = [
        (col.path, col.physical_type, str(col.logical_type), col.max_repetition_level)
        for col in footer.schema
    ]
    return hashlib.sha256(
        repr((columns, (footer.metadata or {}).get(SPARK_SCHEMA_KEY))).encode()
    ).hexdigest()
