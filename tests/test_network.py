import numpy as np
import pytest

from duecast.models.network import Architecture, CategoryShape, Inputs, Network
from duecast.operators.tensors import (
    PARTIAL_SCHEMA,
    list_lengths,
    map_slices,
    encode_partial_sum,
    sum_partials,
)

LENGTHS = np.array([3, 1, 5, 3])


def build(num_layers: int, bidirectional: bool, pooling: str) -> tuple[Network, Inputs]:
    rng = np.random.default_rng(0)
    step_embedding_shapes = (CategoryShape("flag", 3, 2),) if num_layers else ()
    static_embedding_shapes = (CategoryShape("kind", 4, 2),)
    architecture = Architecture(
        3,
        2,
        num_layers,
        4,
        bidirectional,
        pooling,
        (5, 3),
        step_embedding_shapes,
        static_embedding_shapes,
    )
    total_steps = LENGTHS.sum()
    inputs = Inputs(
        rng.normal(size=(total_steps, 3)),
        rng.integers(3, size=(total_steps, len(step_embedding_shapes))),
        LENGTHS,
        rng.normal(size=(4, 2)),
        rng.integers(4, size=(4, 1)),
    )
    return (
        Network(architecture, rng.normal(0, 0.6, architecture.parameter_count())),
        inputs,
    )


def numerical_gradient(values: np.ndarray, loss_fn) -> np.ndarray:
    """Estimate the gradient of ``loss_fn()`` by central differences, perturbing ``values`` in place."""
    gradient = np.zeros_like(values)
    for index in np.ndindex(values.shape):
        for delta in (1e-6, -1e-6):
            values[index] += delta
            gradient[index] += loss_fn() / (2 * delta)
            values[index] -= delta
    return gradient


@pytest.mark.parametrize(
    "shape",
    [(0, False, "both"), (1, False, "max"), (1, True, "avg"), (2, True, "both")],
)
def test_gradients_match_finite_differences(shape):
    network, inputs = build(*shape)
    d_outputs = np.array([1.0, -2.0, 0.5, 3.0])

    def forward_with_dropout():
        rng = np.random.default_rng(1)
        return network.forward(inputs, lambda size: (rng.random(size) > 0.2) / 0.8)

    gradient = Network(network.architecture, np.zeros_like(network.parameters))
    d_steps, d_numbers = forward_with_dropout()[1](d_outputs, gradient)
    assert np.count_nonzero(gradient.parameters) > len(gradient.parameters) / 3
    pairs = (
        (gradient.parameters, network.parameters),
        (d_steps, inputs.steps),
        (d_numbers, inputs.numbers),
    )
    for analytic_gradient, values in pairs:
        np.testing.assert_allclose(
            analytic_gradient,
            numerical_gradient(values, lambda: forward_with_dropout()[0] @ d_outputs),
            atol=1e-6,
        )


def test_individual_scores_match_batched_scores():
    network, inputs = build(2, True, "both")
    individual_scores = [
        network.forward(inputs.take(np.array([i])))[0][0] for i in range(4)
    ]
    np.testing.assert_allclose(
        individual_scores, network.forward(inputs)[0], atol=1e-12
    )


def test_rejects_architecture_with_too_many_parameters():
    with pytest.raises(ValueError, match="too many"):
        Architecture(50, 2, 4, 2048, True, "both", (512,))


def test_many_partial_sums_are_tree_aggregated(spark):
    rows = [
        chunk.to_pylist()[0]
        for slot in range(300)
        for chunk in encode_partial_sum(slot, np.array([slot, 0.5]))
    ]
    assert sum_partials(
        spark.createDataFrame(rows, PARTIAL_SCHEMA), 300, 2
    ).tolist() == [sum(range(300)), 150]


def test_long_partial_sums_are_aggregated_in_chunks(spark, monkeypatch):
    monkeypatch.setattr("duecast.operators.tensors.VALUES_PER_PIECE", 4)
    rows = [
        chunk.to_pylist()[0]
        for slot in range(3)
        for chunk in encode_partial_sum(slot, np.arange(50) * slot)
    ]
    assert max(len(row["numbers"]) for row in rows) == 4 * 8
    assert sum_partials(
        spark.createDataFrame(rows, PARTIAL_SCHEMA), 3, 50
    ).tolist() == list(range(0, 150, 3))


def test_bidirectional_layer_uses_single_pass_over_timesteps(monkeypatch):
    (network, inputs), original_tanh, calls = build(1, True, "both"), np.tanh, []
    monkeypatch.setattr(
        np,
        "tanh",
        lambda *args, **kwargs: calls.append(1) or original_tanh(*args, **kwargs),
    )
    network.forward(inputs)
    assert len(calls) == 2 * LENGTHS.max()


def test_slicing_by_length_groups_long_sequences_together(spark):
    def get_lengths_and_max(batch) -> list[np.ndarray]:
        return [
            list_lengths(batch["steps"]),
            np.full(len(batch), list_lengths(batch["steps"]).max()),
        ]

    df = spark.range(0, 5000, 1, 1).selectExpr(
        "if(id % 500 = 0, 550, 30) AS size", "array_repeat(1, size) AS steps"
    )
    rows = map_slices(
        df, ["steps"], get_lengths_and_max, "own bigint, longest bigint", by_length=True
    ).collect()
    assert len(rows) == 5000 and all(row.size == row.own for row in rows)
    assert sum(row.longest == 550 for row in rows) < 1100
