"""Read Parquet files with schema drift (retyped, reordered or missing columns) as one table.

Spark reads a set of files with one schema. It silently drops columns missing from the sampled file and fails
on type mismatches. Here the executors read every footer, the files are grouped by schema, and each
group is read in one native scan and cast to the common types. No shuffle is needed, and predicate
pushdown and column pruning still apply.
"""

from collections import defaultdict
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructType

from duecast.functions.columns import as_column
from duecast.functions.widening import TIMESTAMP_TYPES, cast_lossless, wider_type
from duecast.sources.file_tasks import get_parquet_schema_fingerprints
from duecast.sources.manifest import UNHIDDEN_PREFIX, Manifest
from duecast.sources.storage import escape_glob


class SchemaGroup(NamedTuple):
    """Files that share a schema, and the DataFrame (``rows``) that reads them."""

    files: Manifest
    rows: DataFrame

    @property
    def types(self) -> dict[str, DataType]:
        return {field.name: field.dataType for field in self.rows.schema}


def group_files_by_schema(manifest: Manifest) -> list[SchemaGroup]:
    """Group Parquet files by schema, in order of first appearance. Raise an error if any file is not Parquet."""
    spark = manifest.spark
    readable_manifest = manifest.readable()
    if len(manifest) == 1:
        fingerprints = [""]
    elif None in (
        fingerprints := get_parquet_schema_fingerprints(spark, readable_manifest.paths)
    ):
        invalid_files = tuple(
            file
            for file, fingerprint in zip(manifest.files, fingerprints)
            if fingerprint is None
        )
        raise ValueError(
            f"These files in {invalid_files[0].root} are not Parquet: {replace(manifest, files=invalid_files)}"
        )
    paths_by_schema = defaultdict(dict)
    for file, readable_file, fingerprint in zip(
        manifest.files, readable_manifest.files, fingerprints
    ):
        partition_columns = tuple(
            folder.partition("=")[0] for folder in file.name.split("/")[:-1]
        )
        paths_by_schema[
            fingerprint, partition_columns, partition_columns and readable_file.root
        ][file] = escape_glob(readable_file.path)
    groups = []
    for (_, _, base_path), paths in paths_by_schema.items():
        reader = spark.read.option("basePath", base_path) if base_path else spark.read
        schema = reader.parquet(
            *(paths.values() if base_path else [min(paths.values())])
        ).schema
        groups.append(
            SchemaGroup(
                replace(manifest, files=tuple(paths)),
                reader.schema(schema).parquet(*paths.values()),
            )
        )
    return groups


def resolve_common_types(
    groups: list[SchemaGroup], declared_schema: StructType | None = None
) -> dict[str, DataType]:
    """Return the types in ``declared_schema`` if given, otherwise the widest type of each column.

    Columns are matched by exact name. Incompatible types raise a ``ValueError`` listing the files that use each type.
    """
    files_by_column_type = defaultdict(lambda: defaultdict(tuple))
    for group in groups:
        for name, dtype in group.types.items():
            files_by_column_type[name][dtype] += group.files.files
    common_types = (
        dict.fromkeys(files_by_column_type)
        if declared_schema is None
        else {field.name: field.dataType for field in declared_schema}
    )
    for name, declared_type in common_types.items():
        # A declared timestamp type resolves conflicts between timestamps with and without a time zone.
        overridden_types = (
            TIMESTAMP_TYPES if isinstance(declared_type, TIMESTAMP_TYPES) else ()
        )
        dtypes = [
            declared_type if isinstance(dtype, overridden_types) else dtype
            for dtype in files_by_column_type[name]
        ]
        try:
            widest_type = reduce(wider_type, dtypes, NullType())
        except TypeError as error:
            spark = groups[0].files.spark
            conflicts = "; ".join(
                f"{dtype.simpleString()} in {Manifest(spark, files)}"
                for dtype, files in files_by_column_type[name].items()
            )
            raise ValueError(
                f"The types of column {name!r} cannot be reconciled: {conflicts}"
            ) from error
        common_types[name] = widest_type if declared_type is None else declared_type
    return common_types


def conform_to_schema(
    group: SchemaGroup,
    target_types: dict[str, DataType],
    file_name: Column | None = None,
) -> DataFrame:
    """Select and cast the group's columns to match ``target_types``, filling missing columns with null.

    A value that does not fit its target type fails the job with an error naming the column and ``file_name``.
    """
    if file_name is None:
        file_name = F.replace("_metadata.file_name", F.lit(UNHIDDEN_PREFIX))

    def raise_cast_error(name: str, value: Column) -> Column:
        message = f" in column {name!r} does not fit {target_types[name].simpleString()}, in file "
        return F.raise_error(
            F.concat(
                F.lit("The value "), value.cast("string"), F.lit(message), file_name
            )
        )

    source_types = group.types
    columns = [
        cast_lossless(
            as_column(name),
            source_types.get(name, NullType()),
            dtype,
            partial(raise_cast_error, name),
        )
        for name, dtype in target_types.items()
    ]
    return group.rows.select(*columns).toDF(*target_types)


def read_parquet_files(
    manifest: Manifest, declared_schema: StructType | None = None
) -> DataFrame:
    """Read each file once into a single DataFrame, using the types from ``resolve_common_types``."""
    groups = group_files_by_schema(manifest)
    if len(groups) == 1 and declared_schema is None:
        return groups[0].rows
    common_types = resolve_common_types(groups, declared_schema)
    return reduce(
        DataFrame.union, [conform_to_schema(group, common_types) for group in groups]
    )
