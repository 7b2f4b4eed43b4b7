"""Saved networks and training checkpoints.

A saved network is a Parquet table with one row per layer: ``layer_name``, ``weights`` (an array per
output unit) and ``bias``. A checkpoint adds the optimizer state as extra columns and the metrics
history as file metadata. It is stored as a single file, which makes the write atomic. Rare-category
embeddings are stored in a separate table that is fully written before the checkpoint references it.
"""

import json
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from duecast.models.network import Architecture, Network
from duecast.operators.tensors import list_lengths, to_list_array, to_vector_array
from duecast.sources.storage import Storage, escape_glob

LAYER_COLUMNS = ("layer_name", "weights", "bias")
_MOMENT_COLUMNS = ("first_moment", "second_moment")


def read_network(layers: DataFrame, architecture: Architecture) -> Network:
    """Load a saved network, raising if its layers do not exactly match the architecture."""
    row_limit = len(architecture.shapes()) + 1
    return _to_network(
        layers.select(*LAYER_COLUMNS).limit(row_limit).toArrow(), architecture
    )


def _to_network(table: pa.Table, architecture: Architecture) -> Network:
    shapes = architecture.shapes()
    names = table["layer_name"].to_pylist()
    if sorted(names) != sorted(shapes):
        raise ValueError(
            f"The saved layers {sorted(names)} do not fit the expected {sorted(shapes)}"
        )
    parameter_arrays = []
    for name, (rows, columns, bias_size) in shapes.items():
        weights, bias = (
            table[column][names.index(name)].values for column in ("weights", "bias")
        )
        if list_lengths(weights).tolist() != [columns] * rows or len(bias) != bias_size:
            raise ValueError(
                f"The saved layer {name!r} does not fit the shape {rows} x {columns}"
            )
        parameter_arrays += [
            array.to_numpy(zero_copy_only=False) for array in (weights.flatten(), bias)
        ]
    parameters = np.concatenate(parameter_arrays, dtype=np.float32)
    if not np.isfinite(parameters).all():
        raise ValueError("The saved model has missing or infinite parameters")
    return Network(architecture, parameters)


@dataclass(frozen=True)
class Checkpoint:
    """State needed to resume training: the network, Adam state, per-epoch metrics and any rare embeddings."""

    network: Network
    moments: np.ndarray
    updates: float = 0.0
    history: tuple[dict, ...] = ()
    rare_table: str | None = None

    @property
    def epoch(self) -> int:
        return len(self.history)

    @property
    def best(self) -> dict | None:
        """The metrics of the best epoch so far."""
        return next(
            (record for record in reversed(self.history) if record["is_best"]), None
        )

    @property
    def epochs_without_gain(self) -> int:
        return self.epoch - (self.best["epoch"] if self.best else 0)


class CheckpointFolder:
    """Retains the best and the latest checkpoint of a training run."""

    def __init__(
        self, spark: SparkSession, run_folder: str, architecture: Architecture
    ):
        self._storage = Storage(spark)
        self._folder = f"{run_folder}/checkpoints"
        self._architecture = architecture
        self._spark, self._tables_by_epoch = spark, {}

    def store_table(self, df: DataFrame) -> str:
        """Write a table to the checkpoint folder and return its generated name."""
        name = f"table-{uuid.uuid4().hex[:12]}"
        self._storage.create_folder(f"{self._folder}/{name}")
        df.write.parquet(f"{self._folder}/{name}/rows")
        return name

    def table(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            escape_glob(f"{self._folder}/{name}/rows")
        )

    def discard_table(self, name: str | None) -> None:
        """Delete a table only if this instance wrote it."""
        self._storage.discard(f"{self._folder}/{name}")

    def save(self, checkpoint: Checkpoint) -> None:
        """Save a checkpoint, then delete those written by this instance except the best and the latest."""
        layers = checkpoint.network.layers
        layer_sizes = np.array(
            [weights.size + bias.size for weights, bias in layers.values()]
        )
        weight_rows = pa.concat_arrays(
            [to_vector_array(weights) for weights, _ in layers.values()]
        )
        columns = [
            pa.array(layers),
            to_list_array(
                weight_rows, np.array([len(weights) for weights, _ in layers.values()])
            ),
            pa.array([bias for _, bias in layers.values()], pa.list_(pa.float32())),
            *[
                to_list_array(pa.array(moment), layer_sizes)
                for moment in checkpoint.moments
            ],
        ]
        progress = json.dumps(
            {
                name: getattr(checkpoint, name)
                for name in ("updates", "history", "rare_table")
            }
        )
        table = pa.table(
            columns, [*LAYER_COLUMNS, *_MOMENT_COLUMNS], metadata={"progress": progress}
        )
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer, use_dictionary=False)
        self._storage.create(
            self.path(checkpoint.epoch), buffer.getvalue().to_pybytes()
        )
        self._tables_by_epoch[checkpoint.epoch] = checkpoint.rare_table
        for epoch in range(1, checkpoint.epoch):
            if not checkpoint.best or epoch != checkpoint.best["epoch"]:
                self._storage.discard(self.path(epoch))
                self.discard_table(self._tables_by_epoch.get(epoch))

    def last(self) -> Checkpoint | None:
        paths = self._storage.find(self._folder, "epoch-*.parquet")
        return self._read(paths[-1]) if paths else None

    def best(self) -> Checkpoint:
        latest = self.last()
        if latest is None:
            raise FileNotFoundError(f"There is no checkpoint in {self._folder}")
        return self._read(self.path(latest.best["epoch"]))

    def path(self, epoch: int) -> str:
        return f"{self._folder}/epoch-{epoch:05d}.parquet"

    def _read(self, path: str) -> Checkpoint:
        table = pq.ParquetFile(pa.BufferReader(self._storage.read(path))).read()
        progress = json.loads(table.schema.metadata[b"progress"])
        moments = np.array(
            [
                table[name].combine_chunks().flatten().to_numpy()
                for name in _MOMENT_COLUMNS
            ]
        )
        network = _to_network(table, self._architecture)
        return Checkpoint(
            network,
            moments,
            progress["updates"],
            tuple(progress["history"]),
            progress.get("rare_table"),
        )
