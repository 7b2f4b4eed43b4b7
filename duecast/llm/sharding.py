"""Split an ordered corpus into contiguous shards of roughly equal byte size."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecast.functions.columns import (
    ColumnLike,
    array_literal,
    as_column,
    multiply_exact,
    integer_divide,
)
from duecast.llm.rows import pack_columns, unpack_columns
from duecast.llm.scratch import Scratch
from duecast.llm.text import coalesce_text
from duecast.operators.ordering import RANGES_PER_PARTITION, KeyRanges, sort_key
from duecast.runtime import get_shuffle_partitions


def stored_size(text: ColumnLike = "text") -> Column:
    """Return a text's UTF-8 byte length plus one for the separator, so null and empty texts have size 1."""
    return F.octet_length(coalesce_text(text)).cast("long") + 1


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    order_by: Sequence[ColumnLike] = ("doc_id",),
    size: ColumnLike | None = None,
) -> DataFrame:
    """Add each row's ``size``, ``byte_offset`` in the corpus, ``shard`` and ``slot`` (index within the shard).

    Rows are range-partitioned by sort key, and only per-range totals are collected. A row's offset is
    the total of the preceding ranges plus a running sum within its own. Each row goes to the shard
    containing its middle byte, so no shard deviates from the target size by more than the largest row.

    ``size`` defaults to ``stored_size`` of ``text``; nulls and values below 1 are treated as 1.
    Null keys sort first, ties are broken by size, and duplicate rows get adjacent slots. Texts are
    never split, so shards can be empty if a text exceeds the target size or there are too few rows.
    Empty input gives empty output. The four result columns overwrite input columns with the same names.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    row_size = F.greatest(
        stored_size() if size is None else as_column(size).cast("long"), F.lit(1)
    )
    packed_df = pack_columns(
        documents, _key=sort_key([*order_by, row_size]), size=row_size
    )
    num_partitions = get_shuffle_partitions(documents.sparkSession)

    with Scratch(documents.sparkSession) as scratch:
        sizes_df = scratch.store(packed_df.select("_key", "size"))
        ranges = KeyRanges.fit(
            sizes_df, sizes_df.count(), RANGES_PER_PARTITION * num_partitions
        )
        row_offsets, byte_offsets = _compute_prefix_sums(ranges, sizes_df)

        def add_shard_columns(keyed_df: DataFrame) -> DataFrame:
            range_window = (
                Window.partitionBy("_range")
                .orderBy("_key")
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            offsets_df = (
                ranges.assign(keyed_df)
                .repartitionById(num_partitions, "_range")
                .withColumns(
                    {
                        "position": _lookup_by_index(row_offsets, "_range")
                        + F.row_number().over(range_window)
                        - 1,
                        "byte_offset": _lookup_by_index(byte_offsets, "_range")
                        + F.sum("size").over(range_window)
                        - F.col("size"),
                    }
                )
            )
            scaled_midpoint = multiply_exact(
                F.expr("2 * byte_offset + size"), num_shards
            )
            return offsets_df.withColumn(
                "shard",
                integer_divide(scaled_midpoint, 2 * max(byte_offsets[-1], 1)).cast(
                    "int"
                ),
            )

        shard_starts = dict(
            add_shard_columns(sizes_df)
            .groupBy("shard")
            .agg(F.min("position"))
            .collect()
        )

    slot = F.col("position") - _lookup_by_index(
        [shard_starts.get(shard) for shard in range(num_shards)], "shard"
    )
    return unpack_columns(
        add_shard_columns(packed_df),
        {"size": "size", "byte_offset": "byte_offset", "shard": "shard", "slot": slot},
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_prefix_sums(
    ranges: KeyRanges, sizes_df: DataFrame
) -> tuple[list[int], list[int]]:
    """Return the cumulative row and byte counts before each range. The last entries are the totals."""
    row_counts = [0] * (len(ranges.cuts) + 1)
    byte_counts = [0] * (len(ranges.cuts) + 1)
    for index, count, total in (
        ranges.assign(sizes_df)
        .groupBy("_range")
        .agg(F.count("*"), F.sum("size"))
        .collect()
    ):
        row_counts[index], byte_counts[index] = count, total
    return list(accumulate(row_counts, initial=0)), list(
        accumulate(byte_counts, initial=0)
    )


def _lookup_by_index(values: Sequence[int | None], index_col: str) -> Column:
    return F.get(array_literal(values, "bigint"), F.col(index_col))
