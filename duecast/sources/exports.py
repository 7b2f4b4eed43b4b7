"""Parse CSV exports whose headers differ from file to file.

Files are read as splittable text, so large exports are processed in parallel. One pass finds each
file's header; the lines are then joined to their header and fields are extracted by column name.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from duecast.functions import csv_fields
from duecast.operators.joins import Lookup
from duecast.runtime import materialize
from duecast.sources.manifest import UNHIDDEN_PREFIX
from duecast.sources.storage import escape_glob

# Transaction schema for branch office exports, and the header names that differ from its column names.
EXPORT_SCHEMA = (
    "txn_id bigint, client_id bigint, txn_date timestamp_ntz, description string, amount double,"
    " send_flag string, target double"
)
EXPORT_HEADER_NAMES = {"txn_date": "date"}
EXPORT_REQUIRED = ("txn_id",)

LINES_PER_SPLIT = 100_000
LOADED, REJECTED = "loaded", "rejected"
INFERRED_TYPES = ("bigint", "double", "string")


def with_source_metadata(text: DataFrame) -> DataFrame:
    """Tag each line of a text source with its file ``path`` and ``split`` offset (0 for the first split)."""
    return text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return with_source_metadata(spark.read.text([escape_glob(path) for path in paths]))


def lines_from_table(archive: DataFrame) -> DataFrame:
    """Like ``read_lines``, for files that are archived as rows of ``file_name``, ``line_no`` and ``line_text``."""
    return archive.selectExpr(
        "replace(url_encode(file_name), '+', '%20') AS path",
        f"ceil(line_no / {LINES_PER_SPLIT}) AS split",
        "line_text AS line",
    )


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``path`` and ``header`` line."""
    first_split_lines = lines.filter("split = 0").withColumn(
        "read_order", F.monotonically_increasing_id()
    )
    return first_split_lines.groupBy("path").agg(
        F.min_by("line", "read_order").alias("header")
    )


def build_header_lookup(lines: DataFrame) -> Lookup:
    """Build a lookup from ``get_header_lines``, adding each ``file_name`` and the column ``names`` in its header."""
    encoded_name = F.regexp_replace(
        F.substring_index("path", "/", -1), f"^{UNHIDDEN_PREFIX}", ""
    )
    file_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    metadata_columns = {
        "file_name": file_name,
        "names": csv_fields.column_names("header"),
    }
    return Lookup.build(get_header_lines(lines).withColumns(metadata_columns))


def _find_repeated_headers(
    header_lines: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return duplicate header lines, excluding the actual header in each file's first split."""
    return (
        header_lines.groupBy("path", "split", *columns)
        .agg(F.expr("count(*) - int(split = 0) AS copies"))
        .filter("copies > 0")
        .withColumn("copy", F.expr("explode(sequence(1, copies))"))
        .select(*columns)
    )


def with_parsed_fields(records: DataFrame) -> DataFrame:
    """Add a ``fields`` array, which is null if the line has malformed quoting or more fields than the header."""
    parsed = records.withColumn("fields", csv_fields.split_fields(F.col("line")))
    return parsed.withColumn(
        "fields", F.expr("if(array_size(fields) <= array_size(names), fields, NULL)")
    )


def parse_exports(
    lines: DataFrame,
    schema: str | StructType = EXPORT_SCHEMA,
    header_aliases: Mapping[str, str] = EXPORT_HEADER_NAMES,
    required: Sequence[str] = EXPORT_REQUIRED,
    number_pattern: str = csv_fields.DECIMAL_PATTERN,
) -> DataFrame:
    """Parse each record into ``file_name``, ``status``, the typed ``schema`` columns and ``raw_line``.

    ``header_aliases`` maps column names to their CSV header names where the two differ.
    Columns missing from a file are null. A record is rejected if it has malformed quoting, has more
    fields than the header, repeats the header, has an unparseable value, or lacks a ``required``
    value. Rejected records keep the raw line and have null values. Parsing is much more expensive
    than reading, so the records are parsed once and materialized for reuse.
    """
    fields = list(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def get_raw_field(name: str) -> Column:
        position = F.array_position("names", name)
        if name in header_aliases:
            position = F.coalesce(
                F.nullifzero(F.array_position("names", header_aliases[name])), position
            )
        return F.get("fields", position.cast("int") - 1)

    temp_columns = {f"_text{index}": field for index, field in enumerate(fields)}
    raw_fields = with_parsed_fields(
        build_header_lookup(lines).join(lines.filter("line <> ''"), ["path"], "inner")
    ).select(
        "file_name",
        "line",
        F.expr("if(line = header, struct(path, split), NULL) AS as_header"),
        F.expr("fields IS NOT NULL AND line <> header AS well_formed"),
        *[
            get_raw_field(field.name).alias(temp_name)
            for temp_name, field in temp_columns.items()
        ],
    )
    string_values = raw_fields.withColumns(
        {
            temp_name: csv_fields.extract_field_value(F.col(temp_name))
            for temp_name in temp_columns
        }
    )
    typed_values = string_values.withColumns(
        {
            f"{temp_name}_value": csv_fields.parse_value(
                F.col(temp_name), field.dataType, number_pattern
            )
            for temp_name, field in temp_columns.items()
        }
    )
    checks = [F.col("well_formed")]
    for temp_name, field in temp_columns.items():
        if field.name in required:
            checks.append(F.expr(f"{temp_name}_value IS NOT NULL"))
        elif not isinstance(field.dataType, StringType):
            checks.append(
                F.expr(f"{temp_name} IS NULL OR {temp_name}_value IS NOT NULL")
            )
    is_valid = F.col("valid")
    parsed = typed_values.withColumn("valid", reduce(and_, checks)).select(
        "file_name",
        F.when(is_valid, LOADED).otherwise(REJECTED).alias("status"),
        *[
            F.when(is_valid, F.col(f"{temp_name}_value")).alias(field.name)
            for temp_name, field in temp_columns.items()
        ],
        F.when(~is_valid, F.col("line")).alias("raw_line"),
        "as_header",
    )
    materialized = materialize(parsed)
    header_lines = materialized.filter("as_header IS NOT NULL").select(
        "*", "as_header.*"
    )
    repeated_headers = _find_repeated_headers(
        header_lines, ["file_name", "status", "raw_line"]
    )
    return (
        materialized.filter("as_header IS NULL")
        .drop("as_header")
        .unionByName(repeated_headers, allowMissingColumns=True)
    )


def infer_type_rank(text: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits the value, or null for null input."""
    is_integer = (
        csv_fields.matches(text, csv_fields.INTEGER) & text.try_cast("long").isNotNull()
    )
    is_number = csv_fields.matches(text, csv_fields.SCIENTIFIC_PATTERN)
    return F.when(is_integer, 0).when(is_number, 1).when(text.isNotNull(), 2)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, per file.

    Malformed lines are ignored. Columns with no values default to string.
    """
    header_lookup = build_header_lookup(lines)
    joined = header_lookup.join(lines.filter("line <> ''"), ["path"], "inner")
    record_columns = ["file_name", "names", "line"]
    records = (
        joined.filter("line <> header")
        .select(record_columns)
        .union(_find_repeated_headers(joined.filter("line = header"), record_columns))
    )
    columns = F.posexplode("names").alias("column_pos", "column_name")
    field_values = (
        with_parsed_fields(records)
        .select("file_name", "fields", columns)
        .withColumn(
            "text", csv_fields.extract_field_value(F.get("fields", F.col("column_pos")))
        )
        .withColumns(
            {"breadth": infer_type_rank(F.col("text")), "row": F.array_size("fields")}
        )
    )
    max_type_rank = F.coalesce(F.max("breadth"), F.lit(INFERRED_TYPES.index("string")))
    return (
        field_values.unionByName(
            header_lookup.table.select("file_name", columns), allowMissingColumns=True
        )
        .groupBy("file_name", "column_name", "column_pos")
        .agg(
            F.get(F.lit(list(INFERRED_TYPES)), max_type_rank).alias("inferred_type"),
            F.count("row").alias("row_count"),
            (F.count("row") - F.count("breadth")).alias("missing_count"),
        )
    )
