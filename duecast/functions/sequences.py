"""Helpers for building, truncating and padding arrays ordered from oldest to newest."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecast.functions.columns import ColumnLike, as_column


def coalesce_to_empty_array(sequence: ColumnLike) -> Column:
    return F.coalesce(as_column(sequence), F.array())


def length(sequence: ColumnLike) -> Column:
    """Return the array length, or 0 for null."""
    return F.coalesce(F.array_size(as_column(sequence)), F.lit(0))


def take_last(sequence: ColumnLike, count: int) -> Column:
    """Return the last ``count`` elements in order, or the whole array if it is shorter."""
    return F.slice(
        coalesce_to_empty_array(sequence),
        F.greatest(length(sequence) - (count - 1), F.lit(1)),
        count,
    )


def collect_ordered_list(position: ColumnLike, value: ColumnLike) -> Column:
    """Aggregate a group's values, including nulls, into an array sorted by ascending ``position``.

    Groups must be bounded in size, and positions must be unique within each group.
    """
    entry = F.struct(
        as_column(position).alias("position"), as_column(value).alias("value")
    )
    return F.sort_array(F.collect_list(entry))["value"]


def pad_steps(
    steps: ColumnLike, padded_length: Column, width: int, pad_value: float = 0.0
) -> Column:
    """Right-pad ``steps`` to ``padded_length`` with vectors of length ``width`` filled with ``pad_value``."""
    pad_vector = F.array_repeat(F.lit(pad_value).cast("float"), width)
    return F.concat(
        coalesce_to_empty_array(steps),
        F.array_repeat(pad_vector, (padded_length - length(steps)).cast("int")),
    )


def padding_mask(seq_length: ColumnLike, padded_length: Column) -> Column:
    """Build a mask of ``padded_length`` booleans: true for the first ``seq_length`` steps, false for padding."""
    num_valid = as_column(seq_length).cast("int")
    num_padding = (padded_length - num_valid).cast("int")
    return F.concat(
        F.array_repeat(F.lit(True), num_valid),
        F.array_repeat(F.lit(False), num_padding),
    )
