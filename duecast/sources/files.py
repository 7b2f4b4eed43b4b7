"""Readers for CSV and Parquet files and folders."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from duecast.functions import csv_fields
from duecast.functions.columns import as_column
from duecast.runtime import materialize, create_local_dataframe
from duecast.sources import drift, exports, spanning
from duecast.sources.manifest import Manifest
from duecast.sources.outputs import resolve_current_version
from duecast.sources.storage import Storage, escape_glob

log = logging.getLogger(__name__)

CSV_SUFFIXES = (".csv",)
PARQUET_SUFFIXES = (".parquet", ".pq")
# A table's CSV files may also be compressed with a codec that Spark supports.
CSV_TABLE_SUFFIXES = (
    *CSV_SUFFIXES,
    *(f".csv.{codec}" for codec in ("bz2", "deflate", "gz", "lz4", "snappy", "zst")),
)


def read_parquet(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet file, the current version of a job's output, or a folder with possible schema drift."""
    if (version_path := resolve_current_version(spark, path)) == path:
        df = _read_parquet(Manifest.below(spark, path), path)
    else:
        df = spark.read.parquet(escape_glob(version_path))
    return df if columns is None else df.select(*map(as_column, columns))


def _read_parquet(manifest: Manifest, path: str) -> DataFrame:
    """Read the manifest's Parquet files, falling back to Spark's reader for Hive-style files with no suffix."""
    files = _select_table_files(manifest, path, PARQUET_SUFFIXES)
    return (
        drift.read_parquet_files(files)
        if files
        else manifest.spark.read.parquet(escape_glob(path))
    )


def read_csv(
    spark: SparkSession,
    path: str,
    row_limit: int | None = None,
    multi_line: bool = False,
    types: str = "",
    max_record_bytes: int = spanning.MAX_RECORD_BYTES,
) -> DataFrame:
    """Read a CSV file, or a folder of CSV files with the same header, failing on any malformed record.

    A record is malformed if it has invalid quoting, repeats the header, has more fields than the header,
    or has a value that does not match its type in ``types``, a DDL string such as 'amount double'.
    Other columns are inferred as bigint, double or string from all of their values. Common missing-value
    markers become null. Quoted fields may span lines only with ``multi_line``, in records of up to
    ``max_record_bytes``. ``row_limit`` caps the number of records returned.
    """
    manifest = Manifest.below(spark, resolve_current_version(spark, path))
    return _read_csv(manifest, path, multi_line, row_limit, types, max_record_bytes)


def _read_csv(
    manifest: Manifest,
    path: str,
    multi_line: bool,
    row_limit: int | None = None,
    types: str = "",
    max_record_bytes: int = spanning.MAX_RECORD_BYTES,
) -> DataFrame:
    if not (
        paths := _select_table_files(manifest, path, CSV_TABLE_SUFFIXES)
        .readable()
        .paths
    ):
        raise FileNotFoundError(f"There is no CSV file in {path}")
    if multi_line:
        lines_df = spanning.read_records(manifest.spark, paths, max_record_bytes)
        headers_df = lines_df.filter("is_first").selectExpr("line AS header")
    else:
        lines_df = exports.read_lines(manifest.spark, paths)
        headers_df = exports.get_header_lines(lines_df)
    names, records_df = _parse_csv_records(path, lines_df, headers_df, row_limit)

    declared_types = (
        {field.name: field.dataType for field in StructType.fromDDL(types)}
        if types
        else {}
    )
    raw_cols = [F.col(f"text{i}") for i in range(len(names))]
    declared_cols = [
        (col, declared_types[name])
        for name, col in zip(names, raw_cols)
        if name in declared_types
    ]
    invalid_value = F.coalesce(
        "malformed",
        *[F.when(col.try_cast(dtype).isNull(), col) for col, dtype in declared_cols],
    )
    type_ranks = [
        F.lit(None) if name in declared_types else exports.infer_type_rank(col)
        for name, col in zip(names, raw_cols)
    ]
    malformed_count, example, *max_ranks = records_df.agg(
        F.count(invalid_value),
        F.min(F.substring(invalid_value, 1, 200)),
        *map(F.max, type_ranks),
    ).first()
    if malformed_count:
        hint = "" if multi_line else "; if quoted text spans lines, ask for multi_line"
        raise ValueError(
            f"{path} has {malformed_count} malformed records, such as {example!r}{hint}"
        )
    inferred_types = [
        exports.INFERRED_TYPES[-1 if rank is None else rank] for rank in max_ranks
    ]
    dtypes = map(declared_types.get, names, inferred_types)
    return records_df.select(
        *[col.cast(dtype) for col, dtype in zip(raw_cols, dtypes)]
    ).toDF(*names)


def _select_table_files(
    manifest: Manifest, path: str, suffixes: tuple[str, ...]
) -> Manifest:
    """Select a folder's table files. A path to a single file is selected regardless of its suffix."""
    return (
        manifest.table_files(suffixes)
        if Storage(manifest.spark).entry(path).is_folder
        else manifest
    )


def _parse_csv_records(
    path: str, lines_df: DataFrame, headers_df: DataFrame, row_limit: int | None
) -> tuple[list[str], DataFrame]:
    """Return the header's column names and the materialized records.

    Fields are in ``text0``, ``text1`` and so on. ``malformed`` holds the raw line if parsing failed.
    """
    distinct_headers = (
        headers_df.groupBy("header")
        .count()
        .withColumn("names", csv_fields.column_names("header"))
        .take(2)
    )
    if len(distinct_headers) != 1 or distinct_headers[0]["names"] is None:
        raise ValueError(f"{path} does not have one well-formed header throughout")
    header, file_count, names = distinct_headers[0]
    records_df = lines_df.filter("line <> ''").withColumns(
        {"names": F.lit(names), "is_header": F.col("line") == header}
    )
    parsed_df = exports.with_parsed_fields(
        records_df
        if row_limit is None
        else records_df.filter("NOT is_header").limit(row_limit)
    )
    raw_cols = [
        csv_fields.extract_field_value(F.get("fields", i)).alias(f"text{i}")
        for i in range(len(names))
    ]
    materialized_df = materialize(
        parsed_df.select(
            "is_header",
            F.expr("if(fields IS NULL, line, NULL) AS malformed"),
            *raw_cols,
        )
    )
    if materialized_df.filter("is_header").count() > file_count:
        raise ValueError(f"{path} has malformed records that repeat the header")
    return names, materialized_df.filter("NOT is_header")


def read_data(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a file or folder as CSV or Parquet, detected by file suffix. Mixed formats raise an error."""
    manifest = Manifest.below(spark, path := resolve_current_version(spark, path))
    if not manifest.with_suffix(CSV_TABLE_SUFFIXES):
        return _read_parquet(manifest, path)
    if parquet_files := manifest.with_suffix(PARQUET_SUFFIXES):
        raise ValueError(
            f"Beside its CSV files, {path} holds {parquet_files}; load it as a mixed folder"
        )
    return _read_csv(manifest, path, multi_line)


@dataclass(frozen=True)
class FolderLoadResult:
    """A folder's loaded rows, rejected lines with their ``file_name``, and load statistics."""

    rows: DataFrame
    rejected: DataFrame
    files_read: int
    rows_loaded: int
    lines_left_out: int


def load_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    schema: str | None = None,
    header_names: Mapping[str, str] | None = None,
    required: Sequence[str] = (),
) -> FolderLoadResult:
    """Load a folder's CSV and Parquet files into one table, aligning columns by their exact names.

    Files with other suffixes are skipped, and ``source_format`` records each row's file format.
    With a ``schema`` only its columns are read; without one, all columns are read, each as its widest type
    across the files (see ``drift``). CSV lines that ``exports.parse_exports`` rejects are excluded
    and counted.
    """
    files = Manifest.matching(spark, folder, pattern, CSV_SUFFIXES + PARQUET_SUFFIXES)
    csv_files = files.with_suffix(CSV_SUFFIXES)
    parquet_files = files.with_suffix(PARQUET_SUFFIXES)
    declared_schema = None if schema is None else StructType.fromDDL(schema)
    parquet_groups = drift.group_files_by_schema(parquet_files) if parquet_files else []

    sources, rejected_df = [], create_local_dataframe(
        spark, [], "file_name string, raw_line string"
    )
    types = drift.resolve_common_types(parquet_groups, declared_schema)
    if csv_files:
        lines_df = exports.read_lines(spark, csv_files.readable().paths)
        number_format = csv_fields.DECIMAL_PATTERN
        csv_schema = declared_schema
        if declared_schema is None:
            number_format = csv_fields.SCIENTIFIC_PATTERN
            csv_schema = _infer_common_schema(lines_df, header_names or {}, types)
        records_df = exports.parse_exports(
            lines_df, csv_schema, header_names or {}, required, number_format
        )
        csv_group = drift.SchemaGroup(
            csv_files, records_df.filter(F.col("status") == exports.LOADED)
        )
        csv_data_group = csv_group._replace(
            rows=csv_group.rows.drop("file_name", "status", "raw_line")
        )
        types = drift.resolve_common_types(
            [csv_data_group, *parquet_groups], declared_schema
        )
        sources.append(
            ("csv", drift.conform_to_schema(csv_group, types, F.col("file_name")))
        )
        rejected_df = records_df.filter(F.col("status") == exports.REJECTED).select(
            rejected_df.columns
        )
    sources += [
        ("parquet", drift.conform_to_schema(group, types)) for group in parquet_groups
    ]

    combined_df = reduce(
        DataFrame.union,
        [df.select(F.lit(fmt).alias("source_format"), "*") for fmt, df in sources],
    )
    result = FolderLoadResult(
        combined_df, rejected_df, len(files), combined_df.count(), rejected_df.count()
    )
    log.info(
        "Read %d files: %d rows, %d lines left out",
        result.files_read,
        result.rows_loaded,
        result.lines_left_out,
    )
    return result


def _infer_common_schema(
    lines_df: DataFrame,
    header_names: Mapping[str, str],
    parquet_types: dict[str, DataType],
) -> StructType:
    """Infer a schema covering the columns of all CSV files, using each column's widest type.

    A string column carries no type information, so if a column is a string in either format,
    its type in ``parquet_types`` takes precedence.
    """
    has_values = F.col("row_count") > F.col("missing_count")
    type_rank = F.array_position(
        F.lit(list(exports.INFERRED_TYPES)), F.col("inferred_type")
    )
    widest_type = F.coalesce(
        F.max_by("inferred_type", F.when(has_values, type_rank)), F.lit("string")
    )
    column_types_df = (
        exports.infer_column_types(lines_df)
        .groupBy("column_name")
        .agg(widest_type, F.min("column_pos"))
    )
    header_to_name = {header: name for name, header in header_names.items()}
    fields = []
    for header, type_name, _ in sorted(
        column_types_df.collect(), key=lambda row: (row[2], row[0])
    ):
        name, inferred_type = header_to_name.get(header, header), DataType.fromDDL(
            type_name
        )
        is_string = "string" in (
            type_name,
            parquet_types.get(name, inferred_type).simpleString(),
        )
        fields.append(
            StructField(
                name,
                parquet_types.get(name, inferred_type) if is_string else inferred_type,
            )
        )
    return StructType(fields)
