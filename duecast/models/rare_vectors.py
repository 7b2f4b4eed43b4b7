"""Rare category embeddings, stored in a partitioned table that is never collected to one machine.

The most frequent categories of a column are *resident*: their embeddings are part of the network parameters.
Every other category is a row of ``column_no``, ``hash`` and ``state``, where ``state`` is the embedding followed,
during training, by the two optimizer moments. Each task receives only the rows its examples use, merges them
into its local copy of the network, and returns the rows it updated. The hot keys that would skew these joins
are resident, so they are excluded from them.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.models.features import InputReader
from duecast.models.settings import ModelSettings
from duecast.operators.joins import salted_join
from duecast.operators.tensors import to_matrix, to_vector_array
from duecast.runtime import materialize, create_local_dataframe

KEY_COLUMNS = ["column_no", "hash"]
KEY_SCHEMA = "column_no int, hash bigint"
RARE_EMBEDDING_SCHEMA = f"{KEY_SCHEMA}, state array<float>"
USAGE_SCHEMA = f"{KEY_SCHEMA}, round int, shards array<int>"
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB
INIT_RANGE = 0.02


def init_embeddings(
    hashes: np.ndarray, column_no: int, width: int, seed: int
) -> np.ndarray:
    """Return small random embeddings that are deterministic per category, whether it is resident or rare."""
    offsets = np.random.default_rng([seed, column_no]).integers(
        2**64, size=width, dtype=np.uint64
    )
    mixed = hashes.astype(np.uint64)[:, None] * GOLDEN + offsets
    mixed = (mixed ^ (mixed >> 30)) * FIRST_MIXER
    mixed = (mixed ^ (mixed >> 27)) * SECOND_MIXER
    return (INIT_RANGE * (mixed / 2**63 - 1)).astype(np.float32)


def init_embedding_table(keys: DataFrame, reader: InputReader, seed: int) -> DataFrame:
    """Create the initial ``state`` for each distinct key."""
    widths = [table.width for table in reader.architecture().tables]

    def init_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column_no, width in enumerate(widths):
                hashes = batch["hash"].to_numpy()[
                    batch["column_no"].to_numpy() == column_no
                ]
                embeddings = init_embeddings(hashes, column_no, width, seed)
                yield to_record_batch(
                    column_no, hashes, np.pad(embeddings, ((0, 0), (0, 2 * width)))
                )

    return (
        keys.select(KEY_COLUMNS)
        .distinct()
        .mapInArrow(init_partition, RARE_EMBEDDING_SCHEMA)
    )


def compute_rare_category_usage(examples: DataFrame, reader: InputReader) -> DataFrame:
    """Return one row per ``round`` and rare category key used in it, listing the ``shards`` that use the key."""
    columns = enumerate(reader.settings.all_categories)
    resident_keys = [
        (column_no, value)
        for column_no, name in columns
        for value in reader.resident(name).tolist()
    ]
    usage = _distinct_category_keys(examples, reader.settings, "round", "shard")
    rare_usage = usage.join(
        F.broadcast(
            create_local_dataframe(examples.sparkSession, resident_keys, KEY_SCHEMA)
        ),
        KEY_COLUMNS,
        "anti",
    )
    return rare_usage.groupBy(*KEY_COLUMNS, "round").agg(
        F.collect_set("shard").alias("shards")
    )


def drop_optimizer_moments(embedding_table: DataFrame) -> DataFrame:
    return embedding_table.withColumn(
        "state", F.expr("slice(state, 1, int(size(state) / 3))")
    )


def attach_rare_vectors(
    examples: DataFrame, settings: ModelSettings, embedding_table: DataFrame | None
) -> DataFrame:
    """Add a ``rare`` column with the embedding rows needed to score each example, if the model has a rare table."""
    if embedding_table is None:
        return examples
    indexed_examples = materialize(
        examples.withColumn("_row", F.monotonically_increasing_id())
    )
    # Use a sort-merge join: training validates a new table every epoch, and a broadcast would collect each one.
    matched = salted_join(
        _distinct_category_keys(indexed_examples, settings, "_row"),
        drop_optimizer_moments(embedding_table).hint("merge"),
        KEY_COLUMNS,
        "inner",
    )
    embeddings_by_row = matched.groupBy("_row").agg(
        F.collect_list(F.struct(*KEY_COLUMNS, "state")).alias("rare")
    )
    return indexed_examples.join(embeddings_by_row, "_row", "left").drop("_row")


class LocalState:
    """Task-local ``state`` that merges resident parameters with rare embeddings, and a matching ``reader``.

    The state has one row for the parameters and, during training, one for each optimizer moment.
    """

    def __init__(
        self,
        reader: InputReader,
        resident_state: np.ndarray,
        rare_rows: pa.StructArray | None,
    ):
        self._hashes, known_hashes, segments, start = [], dict(reader.known), [], 0
        for column_no, table in enumerate(
            () if rare_rows is None else reader.architecture().tables
        ):
            column_rows = rare_rows.filter(
                rare_rows.field("column_no").to_numpy() == column_no
            )
            hashes, first_indices = np.unique(
                column_rows.field("hash").to_numpy(), return_index=True
            )
            states = to_matrix(
                column_rows.field("state").take(first_indices),
                len(resident_state) * table.width,
            )
            stop = start + table.vectors * table.width
            segments += [
                resident_state[:, start:stop],
                np.array(
                    [part.ravel() for part in np.hsplit(states, len(resident_state))]
                ),
            ]
            known_hashes[table.column], start = (
                np.append(reader.resident(table.column), hashes),
                stop,
            )
            self._hashes.append(hashes)
        segments.append(resident_state[:, start:])
        self.reader = replace(reader, known=known_hashes) if self._hashes else reader
        self.state = np.hstack(segments)
        self._cuts = np.cumsum([segment.shape[1] for segment in segments])[:-1]

    def resident_part(self, values: np.ndarray) -> np.ndarray:
        """Extract the resident entries from an array with the same layout as the state."""
        return np.concatenate(np.split(values, self._cuts, axis=-1)[::2], axis=-1)

    def rare_rows(self, is_changed: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield the rare embedding rows flagged by the ``is_changed`` mask."""
        states, masks = (
            np.split(values, self._cuts, axis=-1)[1::2]
            for values in (self.state, is_changed)
        )
        for column_no, (hashes, table) in enumerate(
            zip(self._hashes, self.reader.architecture().tables)
        ):
            row_mask = masks[column_no][:: table.width]
            changed_states = np.hstack(
                [part.reshape(-1, table.width)[row_mask] for part in states[column_no]]
            )
            yield to_record_batch(column_no, hashes[row_mask], changed_states)


def to_record_batch(
    column_no: int, hashes: np.ndarray, states: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [np.full(len(hashes), column_no, np.int32), hashes, to_vector_array(states)],
        [*KEY_COLUMNS, "state"],
    )


def _distinct_category_keys(
    examples: DataFrame, settings: ModelSettings, *keep: str
) -> DataFrame:
    """Explode each example into its distinct category keys, including step categories, with the ``keep`` columns."""
    step_exprs = [
        f"transform(step_categories, step -> step[{i}])"
        for i in range(len(settings.step_categories))
    ]
    example_exprs = [
        f"slice(categories, {i + 1}, 1)" for i in range(len(settings.categories))
    ]
    hash_arrays = F.array(
        *[F.array_distinct(F.expr(expr)) for expr in step_exprs + example_exprs]
    )
    hashes_by_column = examples.select(
        *keep, F.posexplode(hash_arrays).alias("column_no", "hashes")
    )
    return hashes_by_column.select(
        *keep, "column_no", F.explode("hashes").alias("hash")
    )
