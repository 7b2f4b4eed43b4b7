"""Count exact duplicate rows while keeping almost all unique rows out of the shuffle.

The first pass shuffles one hash per row to find duplicate hashes. The second pass broadcasts a Bloom filter of
these to the scan and shuffles only the full rows that match it. A single bounded filter is ineffective against
billions of duplicates, so files are hashed into *file groups* (the ``lot`` column), and each row hash tracks the
groups it occurs in. The second pass then reads the files in splits, each with a filter of only its own duplicates.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.operators.key_filter import bloom_filter_capacity, mark_possible_keys
from duecast.runtime import run_concurrently, materialize, work_folder, write_parquet
from duecast.sources.storage import escape_glob

# File groups form a square grid, so one 64-bit mask can record the grid rows and columns in which a hash occurs.
FILE_GROUP_GRID_SIZE = 32
NUM_FILE_GROUPS = FILE_GROUP_GRID_SIZE * FILE_GROUP_GRID_SIZE
# Two duplicates in different file groups set up to two grid rows and two columns, so they enter up to four filters.
FILTERS_PER_PAIR = 4


def with_file_group(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Rename the columns to ``column_names`` and add the file group as ``lot`` if file metadata is available."""
    try:
        file_path = df.metadataColumn("_metadata")["file_path"]
        return df.select(
            "*", F.pmod(F.xxhash64(file_path), NUM_FILE_GROUPS).cast("int")
        ).toDF(*column_names, "lot")
    except AnalysisException:
        return df.toDF(*column_names)


def count_duplicates(
    df: DataFrame, row_hash: Column, counts: Mapping[str, Column]
) -> DataFrame:
    """Aggregate ``counts``, which must be additive, for each group of identical rows flagged ``may_repeat``.

    All rows known to be unique share one extra group, which each task aggregates before the shuffle.
    Identical rows must have the same 64-bit ``row_hash``; collisions affect performance but not results.
    ``df`` comes from ``with_file_group``. If it has no ``lot`` column, a single filter covers all rows.
    """
    value_columns = [name for name in df.columns if name != "lot"]
    keys = ["may_repeat", *[f"value_{name}" for name in value_columns]]

    def count_split(split_df: DataFrame, duplicate_hashes: DataFrame) -> DataFrame:
        flagged_df = mark_possible_keys(
            split_df, row_hash, duplicate_hashes.select("fingerprint"), "may_repeat"
        )
        keyed_df = flagged_df.withColumns(
            {
                f"value_{name}": F.when(F.col("may_repeat"), F.col(name))
                for name in value_columns
            }
        )
        return keyed_df.groupBy(keys).agg(
            *[expr.alias(name) for name, expr in counts.items()]
        )

    def write_split_counts(index: int) -> None:
        count_split(*splits[index]).write.parquet(f"{work_dir}/part={index}")

    splits = split_with_duplicate_hashes(df, row_hash)
    if len(splits) == 1:
        return count_split(*splits[0])
    spark = df.sparkSession
    work_dir = work_folder(df.sparkSession, "copies")
    run_concurrently(
        spark, [partial(write_split_counts, index) for index in range(len(splits))]
    )
    return (
        spark.read.parquet(escape_glob(work_dir))
        .groupBy(keys)
        .agg(*[F.sum(name).alias(name) for name in counts])
    )


def split_with_duplicate_hashes(
    df: DataFrame, row_hash: Column
) -> list[tuple[DataFrame, DataFrame]]:
    """Split ``df`` on file boundaries into (rows, duplicate hashes) pairs, each sized for about one Bloom filter.

    A split's hashes include all that occur in it and more than once in ``df``. Each split scans only its own files.
    """
    grouped = df.groupBy(row_hash.alias("fingerprint"))
    max_splits = (
        min(len(df.inputFiles()), NUM_FILE_GROUPS) if "lot" in df.columns else 1
    )
    if max_splits <= 1:
        return [(df, grouped.count().filter("count > 1"))]

    bitmask = F.expr(
        f"bit_or(shiftleft(1L, lot % {FILE_GROUP_GRID_SIZE}) | shiftleft(1L, {FILE_GROUP_GRID_SIZE} + int(lot div {FILE_GROUP_GRID_SIZE}))) AS marks"
    )
    duplicate_hashes = materialize(
        grouped.agg(F.count("*").alias("count"), bitmask)
        .filter("count > 1")
        .drop("count")
    )
    filters_needed = duplicate_hashes.count() / bloom_filter_capacity(df.sparkSession)
    if filters_needed <= 1:
        return [(df, duplicate_hashes)]

    def explode_set_bits(offset: int) -> Column:
        return F.explode(
            F.expr(
                f"filter(sequence(0, {FILE_GROUP_GRID_SIZE - 1}), at -> bit_get(marks, {offset} + at) = 1)"
            )
        )

    num_splits = min(math.ceil(FILTERS_PER_PAIR * filters_needed), max_splits)
    grid_cells = duplicate_hashes.withColumn("across", explode_set_bits(0)).withColumn(
        "down", explode_set_bits(FILE_GROUP_GRID_SIZE)
    )
    hashes_by_split = grid_cells.selectExpr(
        "fingerprint",
        f"(down * {FILE_GROUP_GRID_SIZE} + across) % {num_splits} AS part",
    ).hint("rebalance", "part")
    stored_hashes = write_parquet(
        hashes_by_split, work_folder(df.sparkSession, "repeats"), ["part"]
    )
    return [
        (df.filter(f"lot % {num_splits} = {i}"), stored_hashes.filter(f"part = {i}"))
        for i in range(num_splits)
    ]
