"""Conversions between Arrow columns and NumPy matrices inside Spark tasks.

A batch of sequences is stored as one matrix of their concatenated steps, plus each sequence's length.
There is no padding, so the cost is proportional to the actual number of steps.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duecast.runtime import checkpoint, session_setting

POOLINGS = {"max": ("max",), "avg": ("avg",), "both": ("max", "avg")}
PARTIAL_SCHEMA = "slot bigint, piece bigint, numbers binary"

ARROW_BATCH_BYTES = 4 * 2**20
STEPS_PER_SLICE = 32_768
SUM_FAN_IN = 16
VALUES_PER_PIECE = 2**18


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a column of vectors to a matrix. Raise ``ValueError`` unless each has ``width`` values."""
    if np.any(list_lengths(vectors) != width):
        raise ValueError(f"Expected vectors of {width} values")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a flat array into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_vector_array(matrix: np.ndarray, dtype: type = np.float32) -> pa.Array:
    flat = np.ascontiguousarray(matrix, dtype).ravel()
    return to_list_array(pa.array(flat), np.full(len(matrix), matrix.shape[1]))


def time_major_order(
    lengths: np.ndarray, backwards: bool = False
) -> tuple[np.ndarray, list[slice]]:
    """Return step indices in time-major order, longest sequence first, and a slice per timestep.

    The active sequences at each timestep are a prefix of those at the previous one, so finished
    sequences need neither padding nor a mask.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = np.append(0, np.cumsum(batch_sizes))
    timesteps = np.arange(len(batch_sizes)).repeat(batch_sizes)
    sequence_indices = np.argsort(-lengths, kind="stable")[
        np.arange(offsets[-1]) - offsets[timesteps]
    ]
    sequence_ends = np.cumsum(lengths)[sequence_indices]
    order = (
        sequence_ends - 1 - timesteps
        if backwards
        else sequence_ends - lengths[sequence_indices] + timesteps
    )
    return order, [slice(*pair) for pair in pairwise(offsets.tolist())]


def reduce_sequences(
    ufunc: np.ufunc,
    matrix: np.ndarray,
    lengths: np.ndarray,
    rows: np.ndarray | None = None,
) -> np.ndarray:
    """Reduce each sequence's steps with ``ufunc``, returning zeros for empty sequences.

    The steps are ``matrix[rows]`` if ``rows`` is given, otherwise all rows of ``matrix``.
    """
    order, time_slices = time_major_order(lengths)
    order = order if rows is None else rows[order]
    reduced = np.zeros((len(lengths), matrix.shape[1]), matrix.dtype)
    for time_slice in time_slices:
        steps = matrix.take(order[time_slice], axis=0)
        acc = reduced[: len(steps)]
        (ufunc if time_slice.start else np.add)(acc, steps, out=acc)
    return reduced.take(np.argsort(np.argsort(-lengths, kind="stable")), axis=0)


def pool(steps: np.ndarray, lengths: np.ndarray, pooling: str) -> np.ndarray:
    """Apply max pooling, average pooling or both (concatenated in that order) to non-empty sequences."""
    pooled = [
        (
            reduce_sequences(np.maximum, steps, lengths)
            if mode == "max"
            else reduce_sequences(np.add, steps, lengths)
            / lengths[:, None].astype(steps.dtype)
        )
        for mode in POOLINGS[pooling]
    ]
    return np.hstack(pooled)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to about ``ARROW_BATCH_BYTES`` for actions in this context, regardless of history length."""
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES)
    )


def map_slices(
    df: DataFrame,
    input_columns: Sequence[str],
    batch_fn: Callable[[pa.RecordBatch], Iterable],
    output_schema: str,
    by_length: bool = False,
) -> DataFrame:
    """Replace ``input_columns`` with the ``output_schema`` columns computed by ``batch_fn``.

    Arrow batches are bounded by row count, not step count. When ``steps`` is an input, they are therefore
    split into slices of about ``STEPS_PER_SLICE`` steps to bound the size of a task's matrices. With ``by_length``,
    each batch is first sorted by sequence length, so that the sequences in a slice have similar lengths.
    """
    passthrough_fields = [
        field for field in df.schema if field.name not in input_columns
    ]
    schema = StructType(passthrough_fields + StructType.fromDDL(output_schema).fields)
    column_names = schema.names
    passthrough_count = len(passthrough_fields)
    has_steps = "steps" in input_columns

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = []
            if has_steps:
                if by_length:
                    batch = batch.take(
                        np.argsort(list_lengths(batch["steps"]), kind="stable")
                    )
                slice_ids = np.cumsum(list_lengths(batch["steps"])) // STEPS_PER_SLICE
                boundaries = (np.flatnonzero(np.diff(slice_ids)) + 1).tolist()
            for start, stop in zip([0, *boundaries], [*boundaries, len(batch)]):
                batch_slice = batch.slice(start, stop - start)
                columns = [
                    *batch_slice.select(column_names[:passthrough_count]).columns,
                    *batch_fn(batch_slice),
                ]
                yield pa.record_batch(columns, names=column_names)

    return df.mapInArrow(map_partition, schema)


def encode_partial_sum(slot: int, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Serialize one task's partial sum into chunks of bounded size for ``sum_partials``."""
    for start in range(0, values.size, VALUES_PER_PIECE):
        chunk = values.ravel()[start : start + VALUES_PER_PIECE].astype(np.float64)
        yield pa.record_batch(
            {"slot": [slot], "piece": [start], "numbers": [chunk.tobytes()]}
        )


def sum_partials(partials_df: DataFrame, num_slots: int, size: int) -> np.ndarray:
    """Sum arrays of ``size`` values from up to ``num_slots`` tasks.

    Chunks are tree-aggregated on the executors, so no task receives more than ``SUM_FAN_IN``
    chunks, and the driver collects at most that many or one full array. Chunks are summed in slot
    order, so the result is bitwise reproducible.
    """
    return add_partials(reduce_partials(partials_df, num_slots, size).toArrow(), size)


def reduce_partials(partials_df: DataFrame, num_slots: int, size: int) -> DataFrame:
    """Tree-aggregate partial sums until few enough rows remain to collect for ``add_partials``."""

    def sum_group(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "slot": [key[0].as_py()],
                "piece": [key[1].as_py()],
                "numbers": [_sum_chunks(table).tobytes()],
            }
        )

    chunk_offsets = range(0, size, VALUES_PER_PIECE)
    while num_slots > max(SUM_FAN_IN // len(chunk_offsets), 1):
        num_slots = math.ceil(num_slots / SUM_FAN_IN)
        keyed_df = partials_df.withColumn("group", F.expr(f"slot div {SUM_FAN_IN}"))
        repartitioned_df = keyed_df.repartition(
            num_slots * len(chunk_offsets), "group", "piece"
        )
        partials_df = repartitioned_df.groupBy("group", "piece").applyInArrow(
            sum_group, PARTIAL_SCHEMA
        )
    return partials_df


def add_partials(partials: pa.Table, size: int) -> np.ndarray:
    chunk_offsets = range(0, size, VALUES_PER_PIECE)
    return np.concatenate(
        [
            _sum_chunks(partials.filter(pc.field("piece") == offset))
            for offset in chunk_offsets
        ]
    )


def _sum_chunks(chunks: pa.Table) -> np.ndarray:
    return sum(
        np.frombuffer(chunk.as_buffer()) for chunk in chunks.sort_by("slot")["numbers"]
    )


class CachedDataset:
    """A dataset checkpointed once so that an optimizer can aggregate over it repeatedly."""

    def __init__(self, rows: DataFrame):
        self._rows = checkpoint(rows)
        self._tasks = self._rows.rdd.getNumPartitions()

    def total(
        self, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
    ) -> np.ndarray:
        """Sum ``batch_fn`` over all batches. It must return an array of ``size`` values."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sum = sum(map(batch_fn, filter(len, batches)), np.zeros(size))
            return encode_partial_sum(TaskContext.get().partitionId(), partial_sum)

        if not self._tasks:
            return np.zeros(size)
        return sum_partials(
            self._rows.mapInArrow(sum_partition, PARTIAL_SCHEMA), self._tasks, size
        )
