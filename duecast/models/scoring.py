"""Batch inference over a DataFrame of examples. All transformations are map-only, with no shuffle.

If the model has rare categories, examples must include their embeddings (see ``rare_vectors.attach_rare_vectors``).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duecast.models.features import InputReader
from duecast.models.network import Inputs, Network, sigmoid
from duecast.models.rare_vectors import LocalState
from duecast.operators.embedding import StepReader
from duecast.operators.tensors import (
    list_lengths,
    map_slices,
    to_list_array,
    to_matrix,
    to_vector_array,
)

SCORING_BATCH_SIZE = 256
# Limit memory use: the network holds a few kilobytes per step in a batch, and more in double precision.
STEPS_PER_BATCH = 16_384
EXACT_STEPS_PER_BATCH = 4096
PATH_POINTS = 16


def predict(
    examples: DataFrame,
    reader: InputReader,
    network: Network,
    batch_size: int = SCORING_BATCH_SIZE,
) -> DataFrame:
    """Replace the input columns with ``logit`` and ``score``, the probability of default."""

    def predict_batch(inputs: Inputs, local_network: Network) -> list[np.ndarray]:
        network_fp64 = local_network.in_double_precision()
        logits = _apply_in_batches(
            inputs, batch_size, lambda minibatch: network_fp64.forward(minibatch)[0]
        )
        return [logits, sigmoid(logits)]

    return _map_inputs(
        examples, reader, network, predict_batch, "logit double, score double"
    )


def embed(
    examples: DataFrame,
    reader: InputReader,
    network: Network,
    batch_size: int = SCORING_BATCH_SIZE,
) -> DataFrame:
    """Replace the input columns with ``embedding``, the encoded history that is fed to the dense layers."""
    if not network.architecture.recurrent_layers:
        raise ValueError(
            "This model has no encoder; its history vector is the pooled text vectors"
        )

    def embed_batch(inputs: Inputs, local_network: Network) -> list[pa.Array]:
        network_fp64 = local_network.in_double_precision()
        return [
            to_vector_array(
                _apply_in_batches(
                    inputs,
                    batch_size,
                    lambda minibatch: network_fp64.encode(minibatch)[0],
                )
            )
        ]

    return _map_inputs(examples, reader, network, embed_batch, "embedding array<float>")


def compute_attributions(
    examples: DataFrame,
    reader: InputReader,
    network: Network,
    path_points: int = PATH_POINTS,
    batch_size: int = SCORING_BATCH_SIZE,
) -> DataFrame:
    """Attribute each logit to the steps and numeric features using integrated gradients.

    The method (Sundararajan et al., 2017) integrates along the straight path from a baseline, whose steps
    and numeric features are all zero, to the actual input. ``step_importance`` and ``feature_importance``
    sum to approximately ``logit - blank_logit``; more ``path_points`` reduce the error.
    """

    def attribute_batch(inputs: Inputs, local_network: Network) -> list:
        network_fp64 = local_network.in_double_precision()
        logits = _apply_in_batches(
            inputs, batch_size, lambda minibatch: network_fp64.forward(minibatch)[0]
        )
        baseline_logits = np.zeros(len(logits), local_network.parameters.dtype)
        step_importance = np.zeros(len(inputs.steps))
        feature_importance = np.zeros_like(inputs.numbers)
        for indices in _batch_indices_by_length(inputs.lengths, batch_size):
            minibatch = inputs.take(indices)
            baseline_logits[indices] = local_network.forward(
                _scale_inputs(minibatch, 0)
            )[0]
            attributions = _integrate_gradients(local_network, minibatch, path_points)
            step_importance[inputs.step_rows(indices)], feature_importance[indices] = (
                attributions
            )
        return [
            sigmoid(logits),
            logits,
            baseline_logits.astype(np.float64),
            to_list_array(step_importance, inputs.lengths),
            to_vector_array(feature_importance, np.float64),
        ]

    output_schema = (
        "score double, logit double, blank_logit double,"
        " step_importance array<double>, feature_importance array<double>"
    )
    return _map_inputs(examples, reader, network, attribute_batch, output_schema)


def predict_with(
    examples: DataFrame,
    load_model: Callable[[], Callable[..., np.ndarray]],
    reader: StepReader,
    batch_size: int = SCORING_BATCH_SIZE,
) -> DataFrame:
    """Score assembled examples with a model from any other framework, adding ``score``.

    ``load_model`` runs once per task. It must return a callable that takes the keyword arguments
    ``steps`` (batch x time x width, zero-padded), ``mask``, ``lengths``, ``categorical_features`` and
    ``offer_features``, and returns one logit per example.
    """
    code_columns = ["categorical_features", "offer_features"]
    model_cache = []

    def predict_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        if not model_cache:
            model_cache.append(load_model())
        scores = np.empty(len(batch))
        for indices in _batch_indices_by_length(
            list_lengths(batch["steps"]), batch_size
        ):
            minibatch = batch.take(indices)
            steps, lengths = reader(minibatch["steps"])
            mask = np.arange(lengths.max()) < lengths[:, None]
            padded = np.zeros((*mask.shape, steps.shape[1]), np.float32)
            padded[mask] = steps
            codes = {
                name: to_matrix(minibatch[name], len(minibatch[name][0])).astype(
                    np.int64
                )
                for name in code_columns
            }
            logits = model_cache[0](steps=padded, mask=mask, lengths=lengths, **codes)
            scores[indices] = sigmoid(
                np.asarray(logits, np.float64).reshape(len(indices))
            )
        return [scores]

    return map_slices(examples, ["steps", *code_columns], predict_batch, "score double")


def _map_inputs(
    examples: DataFrame,
    reader: InputReader,
    network: Network,
    batch_fn: Callable[[Inputs, Network], list],
    output_schema: str,
) -> DataFrame:
    """Call ``batch_fn`` with each slice's inputs and a network extended with that slice's rare embeddings."""

    def process_batch(batch: pa.RecordBatch) -> list:
        local_state = LocalState(
            reader,
            network.parameters[None],
            batch["rare"].flatten() if reader.has_rare else None,
        )
        return batch_fn(
            local_state.reader(batch),
            Network(local_state.reader.architecture(), local_state.state[0]),
        )

    return map_slices(
        examples,
        [*reader.columns, "rare"],
        process_batch,
        output_schema,
        by_length=True,
    )


def _batch_indices_by_length(
    lengths: np.ndarray, batch_size: int, steps_per_batch: int = STEPS_PER_BATCH
) -> Iterator[np.ndarray]:
    """Yield length-sorted batches of ``batch_size`` row indices, split further at about ``steps_per_batch`` steps."""
    if batch_size < 1:
        raise ValueError(f"A batch holds at least one example, not {batch_size}")
    order = np.argsort(lengths, kind="stable")
    for indices in np.split(order, range(batch_size, len(order), batch_size)):
        yield from np.split(
            indices,
            np.flatnonzero(np.diff(np.cumsum(lengths[indices]) // steps_per_batch)) + 1,
        )


def _apply_in_batches(
    inputs: Inputs, batch_size: int, batch_fn: Callable[[Inputs], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_fn`` to batches of similar sequence length and return the results in input order."""
    batch_indices = list(
        _batch_indices_by_length(inputs.lengths, batch_size, EXACT_STEPS_PER_BATCH)
    )
    results = np.concatenate(
        [batch_fn(inputs.take(indices)) for indices in batch_indices]
    )
    return results[np.argsort(np.concatenate(batch_indices))]


def _integrate_gradients(
    network: Network, inputs: Inputs, path_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute step and numeric feature attributions using Gauss-Legendre quadrature along the path."""
    nodes, weights = np.polynomial.legendre.leggauss(path_points)
    step_gradients = np.zeros_like(inputs.steps)
    feature_gradients = np.zeros_like(inputs.numbers)
    for alpha, weight in zip((nodes + 1) / 2, weights / 2):
        logits, backward = network.forward(_scale_inputs(inputs, alpha))
        d_steps, d_features = backward(np.full_like(logits, weight), None)
        step_gradients += d_steps
        feature_gradients += d_features
    return (step_gradients * inputs.steps).sum(
        axis=1
    ), feature_gradients * inputs.numbers


def _scale_inputs(inputs: Inputs, alpha: float) -> Inputs:
    return inputs._replace(steps=inputs.steps * alpha, numbers=inputs.numbers * alpha)
