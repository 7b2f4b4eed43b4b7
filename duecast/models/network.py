"""NumPy forward and backward passes, run by a task on one batch of examples.

Step vectors are concatenated with their category embeddings, passed through GRU layers (Cho et
al., 2014) and pooled into one vector. Dense layers map that vector, the example's numeric features
and its category embeddings to a logit. Each stage returns its output and a backward function,
which is used for both training and feature attribution.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import numpy as np

from duecast.operators.tensors import POOLINGS, time_major_order

# Training sends every task three 32-bit floats per parameter: its value and the two optimizer moments.
MAX_STATE_BYTES = 256 * 2**20
MAX_PARAMETERS = MAX_STATE_BYTES // 12
GATES = "rzn"
# Approximate number of hidden state values a GRU layer processes at a time, sized to fit in the CPU cache.
VALUES_PER_CHUNK = 2**14
# Stored as an array so that NumPy does not convert a Python scalar on every call.
_HALF = np.array(0.5, np.float32)


class CategoryShape(NamedTuple):
    column: str
    vectors: int
    width: int


class Inputs(NamedTuple):
    """An input batch with one row per step in ``steps`` and ``step_codes``, and one per example in other fields."""

    steps: np.ndarray
    step_codes: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray
    codes: np.ndarray

    def step_rows(self, indices: np.ndarray) -> np.ndarray:
        lengths = self.lengths[indices]
        offsets = np.cumsum(self.lengths)[indices] - np.cumsum(lengths)
        return np.arange(lengths.sum()) + np.repeat(offsets, lengths)

    def take(self, indices: np.ndarray) -> "Inputs":
        step_indices = self.step_rows(indices) if len(self.steps) else indices[:0]
        return Inputs(
            self.steps[step_indices],
            self.step_codes[step_indices],
            *(array[indices] for array in self[2:]),
        )

    def split(self, sizes: Sequence[int]) -> Iterator["Inputs"]:
        """Split into consecutive batches with the given numbers of examples."""
        offsets = np.cumsum(sizes)[:-1]
        step_offsets = np.cumsum(self.lengths)[offsets - 1]
        return map(
            Inputs,
            *(
                np.split(array, idx)
                for array, idx in zip(self, [step_offsets] * 2 + [offsets] * 3)
            ),
        )


@dataclass(frozen=True)
class Architecture:
    """Network dimensions, which determine the layer names and shapes.

    Each GRU layer has input projections ``xr``, ``xz``, ``xn`` and hidden state projections ``hr``,
    ``hz``, ``hn``, for the reset gate, update gate and candidate state respectively. The dense
    layers are named ``d1``, ``d2`` and so on.
    """

    step_width: int
    number_width: int
    recurrent_layers: int
    hidden_size: int
    bidirectional: bool
    pooling: str
    dense_sizes: tuple[int, ...]
    step_categories: tuple[CategoryShape, ...] = ()
    categories: tuple[CategoryShape, ...] = ()

    def __post_init__(self):
        if self.parameter_count() > MAX_PARAMETERS:
            raise ValueError(
                f"{self.parameter_count()} parameters are too many to send to every task"
            )

    @property
    def tables(self) -> tuple[CategoryShape, ...]:
        return self.step_categories + self.categories

    def vector_values(self) -> int:
        """Return the number of category embedding parameters, which come first in the parameter array."""
        return sum(table.vectors * table.width for table in self.tables)

    def directions(self, layer_idx: int) -> list[str]:
        """Return the name suffixes of a GRU layer's projections, one per direction."""
        suffix = f"_{layer_idx + 1}" if layer_idx else ""
        return [suffix, f"{suffix}_back"] if self.bidirectional else [suffix]

    def shapes(self) -> dict[str, tuple[int, int, int]]:
        """Map each layer name to its weight rows, weight columns and bias size."""
        shapes = {
            f"vectors:{table.column}": (table.vectors, table.width, 0)
            for table in self.tables
        }
        hidden_size, encoder_width = self.hidden_size, 0
        width = self.step_width + sum(table.width for table in self.step_categories)
        for layer_idx in range(self.recurrent_layers):
            for suffix in self.directions(layer_idx):
                shapes |= {
                    f"x{gate}{suffix}": (hidden_size, width, hidden_size)
                    for gate in GATES
                }
                shapes |= {
                    f"h{gate}{suffix}": (hidden_size, hidden_size, hidden_size)
                    for gate in GATES
                }
            width = hidden_size * len(self.directions(layer_idx))
            encoder_width = width * len(POOLINGS[self.pooling])
        width = (
            encoder_width
            + self.number_width
            + sum(table.width for table in self.categories)
        )
        for layer_no, (input_size, output_size) in enumerate(
            pairwise([width, *self.dense_sizes, 1]), 1
        ):
            shapes[f"d{layer_no}"] = (output_size, input_size, output_size)
        return shapes

    def parameter_count(self) -> int:
        return sum(
            rows * columns + bias_size
            for rows, columns, bias_size in self.shapes().values()
        )


class Network:
    """An architecture and its parameters, stored in one flat array. ``layers`` holds views into that array."""

    def __init__(self, architecture: Architecture, parameters: np.ndarray):
        self.architecture = architecture
        self.parameters = parameters
        self.layers = {}
        start = 0
        for name, (rows, columns, bias_size) in architecture.shapes().items():
            bias_start = start + rows * columns
            self.layers[name] = (
                parameters[start:bias_start].reshape(rows, columns),
                parameters[bias_start : bias_start + bias_size],
            )
            start = bias_start + bias_size

    def __reduce__(self) -> tuple:
        """Pickle without the layer views, which the receiving task rebuilds from the flat array."""
        return Network, (self.architecture, self.parameters)

    def in_double_precision(self) -> "Network":
        return Network(self.architecture, self.parameters.astype(np.float64))

    @classmethod
    def untrained(cls, architecture: Architecture, seed: int) -> "Network":
        """Initialize a network with Glorot-uniform weights, and zeros for biases and category embeddings."""
        network = cls(
            architecture, np.zeros(architecture.parameter_count(), np.float32)
        )
        rng = np.random.default_rng(seed)
        for weights, _ in list(network.layers.values())[len(architecture.tables) :]:
            limit = np.sqrt(6 / sum(weights.shape))
            weights[:] = rng.uniform(-limit, limit, weights.shape)
        return network

    def category_table(self, column: str) -> np.ndarray:
        """Return a column's embedding matrix, with one row per category code."""
        return self.layers[f"vectors:{column}"][0]

    def forward(
        self, inputs: Inputs, dropout: Callable = lambda shape: 1
    ) -> tuple[np.ndarray, Callable]:
        """Run the forward pass and return the logits and ``backward(d_logits, gradient)``.

        ``backward`` accumulates parameter gradients into ``gradient``, if given, and returns the gradients
        of the steps and numeric features. ``dropout`` returns the dropout mask for an activation shape.
        """
        tables = self.architecture.categories
        encoded, encoder_backward = self.encode(inputs, dropout)
        parts = [encoded, inputs.numbers, *self._vectors(tables, inputs.codes)]
        activations, cache = np.hstack(parts, dtype=self.parameters.dtype), []
        for layer_no in range(1, len(self.architecture.dense_sizes) + 2):
            # Between dense layers, ReLU and dropout are fused into one elementwise mask.
            mask = (activations > 0) * dropout(activations.shape) if layer_no > 1 else 1
            layer_input = np.multiply(activations, mask, dtype=activations.dtype)
            weights, bias = self.layers[f"d{layer_no}"]
            activations = layer_input @ weights.T + bias
            cache.append((f"d{layer_no}", layer_input, mask))

        def backward(
            d_logits: np.ndarray, gradient: Network | None
        ) -> tuple[np.ndarray, np.ndarray]:
            d_activations = d_logits[:, None].astype(activations.dtype)
            for name, layer_input, mask in reversed(cache):
                _accumulate_layer_gradient(gradient, name, d_activations, layer_input)
                d_activations = np.multiply(
                    d_activations @ self.layers[name][0], mask, dtype=activations.dtype
                )
            d_encoded, d_features, *d_embeddings = _split_like(d_activations, parts)
            _accumulate_embedding_gradients(
                gradient, tables, inputs.codes, d_embeddings
            )
            return encoder_backward(d_encoded, gradient), d_features

        return activations[:, 0], backward

    def encode(
        self, inputs: Inputs, dropout: Callable = lambda shape: 1
    ) -> tuple[np.ndarray, Callable]:
        """Return one encoded vector per sequence, and a backward function that computes the step gradients."""
        architecture = self.architecture
        lengths = inputs.lengths
        if not architecture.recurrent_layers:
            return np.zeros(
                (len(lengths), 0)
            ), lambda d_encoded, gradient: np.zeros_like(inputs.steps)
        parts = [
            inputs.steps,
            *self._vectors(architecture.step_categories, inputs.step_codes),
        ]
        timeline = _Timeline(lengths)
        states = timeline.arrange(np.hstack(parts, dtype=self.parameters.dtype))
        cache = []
        for layer_idx in range(architecture.recurrent_layers):
            if np.ndim(dropout_mask := dropout(states.shape)):
                states *= (dropout_mask := timeline.arrange(dropout_mask))
            states, layer_backward = self._recur(
                architecture.directions(layer_idx), states, timeline
            )
            cache.append((dropout_mask, layer_backward))
        encoded, pool_backward = timeline.pool(states, architecture.pooling)

        def backward(d_encoded: np.ndarray, gradient: Network | None) -> np.ndarray:
            d_states = pool_backward(d_encoded)
            for dropout_mask, layer_backward in reversed(cache):
                d_states = layer_backward(d_states, gradient)
                if np.ndim(dropout_mask):
                    d_states *= dropout_mask
            d_steps, *d_embeddings = _split_like(timeline.restore(d_states), parts)
            _accumulate_embedding_gradients(
                gradient, architecture.step_categories, inputs.step_codes, d_embeddings
            )
            return d_steps

        return encoded, backward

    def _recur(
        self, suffixes: list[str], steps: np.ndarray, timeline: "_Timeline"
    ) -> tuple[np.ndarray, Callable]:
        """Run one GRU layer over all sequences, in all directions at once.

        Array axes are (gate, direction, step, unit), with the gate axis omitted where it does not apply.
        """
        (input_weights, input_bias), (hidden_weights, hidden_bias) = self._gates(
            "x", suffixes
        ), self._gates("h", suffixes)
        steps = timeline.by_direction([steps] * len(suffixes))
        state = np.zeros(
            (len(suffixes), timeline.running[0], self.architecture.hidden_size),
            steps.dtype,
        )
        input_proj = steps @ input_weights
        biases = hidden_bias + state
        states = [state]
        activations = []
        chunks = timeline.spans(VALUES_PER_CHUNK // state[:, 0].size)
        for rows, timesteps in chunks:
            input_proj[:, :, rows] += input_bias
            for step_rows, batch_size in zip(
                timeline.moments[timesteps], timeline.running[timesteps]
            ):
                if batch_size < state.shape[1]:
                    state = state[:, :batch_size]
                    biases = biases[:, :, :batch_size].copy()
                activation = state @ hidden_weights
                activation += biases
                gates, candidate = activation[:2], activation[2]
                gates += input_proj[:2, :, step_rows]
                candidate *= _fast_sigmoid_inplace(gates)[0]
                candidate += input_proj[2, :, step_rows]
                state = state - np.tanh(candidate, out=candidate)
                state *= gates[1]
                state += candidate
                states.append(state)
                activations.append(activation)

        def backward(d_outputs: np.ndarray, gradient: Network | None) -> np.ndarray:
            prev_states = np.concatenate(
                [h[:, :batch_size] for h, batch_size in zip(states, timeline.running)],
                axis=1,
            )
            # Derivatives of the new state with respect to the candidate's hidden projection, the reset and update
            # gate pre-activations, and the candidate's input projection (which bypasses the reset gate).
            d_gates = np.empty((4, *prev_states.shape), prev_states.dtype)
            np.matmul(prev_states, hidden_weights[2], out=d_gates[1])
            d_states = timeline.by_direction(np.hsplit(d_outputs, len(suffixes)))
            hidden_weights_t = hidden_weights[[2, 0, 1]].mT.copy()
            d_carry = d_states[:, :0]
            for rows, timesteps in reversed(chunks):
                (reset, update, candidate), partials = (
                    _concatenate(activations[timesteps], axis=2),
                    d_gates[:, :, rows],
                )
                one_minus_update = 1 - update
                np.multiply(
                    one_minus_update, 1 - candidate * candidate, out=partials[3]
                )
                np.multiply(
                    (prev_states[:, rows] - candidate) * update,
                    one_minus_update,
                    out=partials[2],
                )
                np.multiply(partials[3], reset, out=partials[0])
                np.multiply(
                    partials[0] * (1 - reset),
                    partials[1] + hidden_bias[2],
                    out=partials[1],
                )
                for step_rows, activation in zip(
                    reversed(timeline.moments[timesteps]),
                    reversed(activations[timesteps]),
                ):
                    d_state = d_states[:, step_rows].copy()
                    d_gate = d_gates[:, :, step_rows]
                    d_active = d_state[:, : d_carry.shape[1]]
                    d_active += d_carry
                    d_gate *= d_state
                    d_prev_by_gate = d_gate[:3] @ hidden_weights_t
                    d_carry = d_prev_by_gate[1] + d_prev_by_gate[2]
                    d_carry += d_prev_by_gate[0]
                    d_carry += np.multiply(d_state, activation[1], out=d_state)
            for direction, suffix in enumerate(suffixes if gradient else ()):
                for gate, hidden_idx, input_idx in zip(GATES, (1, 2, 0), (1, 2, 3)):
                    _accumulate_layer_gradient(
                        gradient,
                        f"h{gate}{suffix}",
                        d_gates[hidden_idx, direction],
                        prev_states[direction],
                    )
                    _accumulate_layer_gradient(
                        gradient,
                        f"x{gate}{suffix}",
                        d_gates[input_idx, direction],
                        steps[direction],
                    )
            d_steps = d_gates[1] @ input_weights[0].mT
            for d_gate, weights in zip(d_gates[2:], input_weights[1:]):
                d_steps += d_gate @ weights.mT
            return reduce(np.add, timeline.in_time(d_steps))

        outputs = np.concatenate(states[1:], axis=1)
        return _concatenate(timeline.in_time(outputs), axis=1), backward

    def _gates(self, prefix: str, suffixes: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Stack the parameters of all gates and directions so that ``rows @ weights + bias`` applies them at once."""
        layers = [
            [self.layers[f"{prefix}{gate}{suffix}"] for suffix in suffixes]
            for gate in GATES
        ]
        weights, biases = (
            np.array([[layer[i] for layer in gate_layers] for gate_layers in layers])
            for i in (0, 1)
        )
        return weights.mT.copy(), biases[:, :, None]

    def _vectors(
        self, tables: tuple[CategoryShape, ...], codes: np.ndarray
    ) -> list[np.ndarray]:
        return [
            self.category_table(table.column)[indices]
            for table, indices in zip(tables, codes.T)
        ]


class _Timeline:
    """The packed sequence layout of a batch (see ``time_major_order``), used from the first GRU layer to pooling."""

    def __init__(self, lengths: np.ndarray):
        self._lengths, (self._order, self.moments) = lengths, time_major_order(lengths)
        self.running = [step_rows.stop - step_rows.start for step_rows in self.moments]
        self._places = np.empty_like(self._order)
        self._places[self._order] = np.arange(len(self._order))

    def arrange(self, steps: np.ndarray) -> np.ndarray:
        return steps.take(self._order, axis=0)

    def restore(self, steps: np.ndarray) -> np.ndarray:
        return steps.take(self._places, axis=0)

    def in_time(self, directions: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Reverse every sequence of the second direction, if there is one."""
        return [
            directions[0],
            *(steps.take(self._mirror, axis=0) for steps in directions[1:]),
        ]

    def by_direction(self, directions: Sequence[np.ndarray]) -> np.ndarray:
        """Invert ``in_time`` and stack the directions into one array."""
        return _concatenate([steps[None] for steps in self.in_time(directions)], axis=0)

    def spans(self, chunk_size: int) -> list[tuple[slice, slice]]:
        """Group consecutive timesteps into chunks of about ``chunk_size`` rows, as (row slice, timestep slice)."""
        chunks, start = [], 0
        for stop, step_rows in enumerate(self.moments, 1):
            if step_rows.stop - self.moments[start].start >= chunk_size or stop == len(
                self.moments
            ):
                chunks.append(
                    (
                        slice(self.moments[start].start, step_rows.stop),
                        slice(start, stop),
                    )
                )
                start = stop
        return chunks

    def pool(self, states: np.ndarray, pooling: str) -> tuple[np.ndarray, Callable]:
        """Apply max pooling, average pooling or both to each sequence. Return the result and a backward function.

        A mean's gradient is split evenly across all steps, and a maximum's across the steps that tie for it.
        """
        length_order = np.argsort(-self._lengths, kind="stable")
        blocks = self._blocks(states)
        pooled = {}
        lengths = self._lengths[length_order, None].astype(states.dtype)
        if "max" in POOLINGS[pooling]:
            pooled["max"] = maxima = blocks[0].max(axis=0)
            for block in blocks[1:]:
                np.maximum(
                    maxima[: block.shape[1]],
                    block.max(axis=0),
                    out=maxima[: block.shape[1]],
                )
        if "avg" in POOLINGS[pooling]:
            sums = np.zeros_like(blocks[0][0])
            for block in blocks:
                active_sums = sums[: block.shape[1]]
                for state in block:
                    active_sums += state
            pooled["avg"] = sums / lengths

        def backward(d_pooled: np.ndarray) -> np.ndarray:
            d_by_pooling = dict(
                zip(pooled, np.hsplit(d_pooled[length_order], len(pooled)))
            )
            d_states = np.empty_like(states)
            d_per_step = (
                d_by_pooling["avg"] / lengths
                if "avg" in pooled
                else np.zeros_like(maxima)
            )
            for d_block in self._blocks(d_states):
                d_block[:] = d_per_step[: d_block.shape[1]]
            if "max" in pooled:
                max_indices = [
                    np.flatnonzero(block == maxima[: block.shape[1]])
                    for block in blocks
                ]
                pooled_indices = np.concatenate(
                    [idx % block[0].size for idx, block in zip(max_indices, blocks)]
                )
                offsets = np.cumsum([0, *(block.size for block in blocks)])
                state_indices = np.concatenate(
                    [idx + offset for idx, offset in zip(max_indices, offsets)]
                )
                tie_counts = np.bincount(pooled_indices).astype(states.dtype)
                d_states.ravel()[state_indices] += (
                    d_by_pooling["max"].ravel()[pooled_indices]
                    / tie_counts[pooled_indices]
                )
            return d_states

        return np.hstack([*pooled.values()])[np.argsort(length_order)], backward

    def _blocks(self, steps: np.ndarray) -> list[np.ndarray]:
        """Return a (timestep, sequence, unit) view for each run of timesteps with the same active sequences."""
        return [
            steps[rows].reshape(-1, batch_size, steps.shape[1])
            for rows, batch_size in self._stretches
        ]

    @cached_property
    def _stretches(self) -> list[tuple[slice, int]]:
        batch_sizes, row_counts = zip(
            *((size, sum(group)) for size, group in groupby(self.running))
        )
        return [
            (slice(*bounds), size)
            for bounds, size in zip(
                pairwise(accumulate(row_counts, initial=0)), batch_sizes
            )
        ]

    @cached_property
    def _mirror(self) -> np.ndarray:
        return self._places[time_major_order(self._lengths, backwards=True)[0]]


def _concatenate(arrays: Sequence[np.ndarray], axis: int) -> np.ndarray:
    """Concatenate arrays, avoiding a copy when there is only one."""
    return np.concatenate(arrays, axis) if len(arrays) > 1 else arrays[0]


def _accumulate_layer_gradient(
    gradient: Network | None, name: str, d_outputs: np.ndarray, inputs: np.ndarray
) -> None:
    if gradient:
        d_weights, d_bias = gradient.layers[name]
        d_weights += d_outputs.T @ inputs
        d_bias += d_outputs.sum(axis=0)


def _accumulate_embedding_gradients(
    gradient: Network | None,
    tables: tuple[CategoryShape, ...],
    codes: np.ndarray,
    d_embeddings: list,
) -> None:
    if gradient:
        for table, indices, d_embedding in zip(tables, codes.T, d_embeddings):
            np.add.at(gradient.category_table(table.column), indices, d_embedding)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def _fast_sigmoid_inplace(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place. Faster than ``sigmoid``, but imprecise for outputs very close to 0."""
    values *= _HALF
    np.tanh(values, out=values)
    values *= _HALF
    values += _HALF
    return values


def _split_like(matrix: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
    return np.hsplit(matrix, np.cumsum([part.shape[1] for part in parts])[:-1])
