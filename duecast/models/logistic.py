"""Logistic regression for default prediction on dense features, fitting multiple models in shared passes.

Examples have a ``target`` of 0 or 1 and ``features``, an array of up to several hundred values. Each pass
aggregates the loss, gradient and Hessian of every model that has not yet converged. Newton's method
needs about ten passes, regardless of feature correlation or the number of models.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from duecast.models.losses import Loss
from duecast.models.network import sigmoid
from duecast.operators.metrics import evaluate_probabilities
from duecast.operators.tensors import (
    CachedDataset,
    map_slices,
    to_matrix,
    to_vector_array,
)
from duecast.sources.outputs import resolve_current_version, new_version
from duecast.sources.storage import Storage

WEIGHT_DECAY = 1e-4
TOLERANCE = 1e-9
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LinearModel:
    """Computes logits as ``intercept`` plus the dot product of ``coefficients`` and the features at ``positions``."""

    positions: list[int]
    coefficients: list[float]
    intercept: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this gives identical rows bitwise-identical logits, which preserves ties.
        return (features[:, self.positions] * self.coefficients).sum(
            axis=1
        ) + self.intercept


@dataclass
class _NewtonOptimizer:
    """Newton's method state for one model. Parameter vectors hold the coefficients followed by the intercept."""

    positions: list[int]
    weight_decay: float
    trial: np.ndarray = field(init=False)
    accepted: np.ndarray | None = None
    lowest: float = np.inf
    is_done: bool = False

    def __post_init__(self):
        self.trial = np.zeros(len(self.positions) + 1)

    def advance(self, means: np.ndarray, tolerance: float) -> None:
        """Take a Newton step using the mean loss, gradient and Hessian, or backtrack if the objective increased."""
        num_params = len(self.trial)
        penalty = np.append(np.full(num_params - 1, self.weight_decay), 0)
        objective = means[0] + penalty @ self.trial**2 / 2
        if objective > self.lowest * (1 + tolerance):
            self.trial = (self.trial + self.accepted) / 2
            return
        gradient = means[1 : 1 + num_params] + penalty * self.trial
        hessian = means[1 + num_params :].reshape(num_params, num_params) + np.diag(
            penalty
        )
        scale = 1 / np.sqrt(np.maximum(hessian.diagonal(), np.finfo(float).tiny))
        step = (
            scale
            * np.linalg.lstsq(scale[:, None] * hessian * scale, scale * gradient)[0]
        )
        self.accepted, self.lowest, self.trial = (
            self.trial,
            objective,
            self.trial - step,
        )
        self.is_done = gradient @ step / 2 <= tolerance * objective


def fit_logistic_models(
    train_df: DataFrame,
    model_specs: Sequence[tuple[Sequence[int], float]],
    weight_column: str | None = None,
    tolerance: float = TOLERANCE,
) -> list[LinearModel]:
    """Fit one model per ``(feature positions, weight decay)`` pair. Features are not scaled.

    The loss is the weighted mean cross-entropy plus half the weight decay times the squared L2 norm of
    the coefficients; the intercept is not regularized. A model converges when its estimated remaining
    relative loss reduction is within ``tolerance``.
    """
    weight = F.col(weight_column) if weight_column else F.lit(1.0)
    dataset = CachedDataset(
        train_df.select("features", "target", weight.alias("weight"))
    )
    optimizers = [
        _NewtonOptimizer(list(positions), weight_decay)
        for positions, weight_decay in model_specs
    ]
    for _ in range(MAX_ITERATIONS):
        if not (active := [opt for opt in optimizers if not opt.is_done]):
            return [
                LinearModel(
                    opt.positions, opt.trial[:-1].tolist(), float(opt.trial[-1])
                )
                for opt in optimizers
            ]
        offsets = np.cumsum(
            [1, *(1 + len(opt.trial) * (1 + len(opt.trial)) for opt in active)]
        )
        sums = dataset.total(
            partial(
                _compute_newton_sums, [(opt.positions, opt.trial) for opt in active]
            ),
            int(offsets[-1]),
        )
        if not (np.isfinite(sums).all() and sums[0] > 0):
            raise ArithmeticError(
                "A logistic model needs examples, with finite features and positive weights"
            )
        for optimizer, model_sums in zip(active, np.split(sums, offsets)[1:]):
            optimizer.advance(model_sums / sums[0], tolerance)
    raise ArithmeticError(
        f"No minimum was reached in {MAX_ITERATIONS} passes; try a higher weight decay"
    )


def fit_logistic(
    train_df: DataFrame,
    positions: Sequence[int],
    weight_decay: float = WEIGHT_DECAY,
    weight_column: str | None = None,
) -> LinearModel:
    return fit_logistic_models(train_df, [(positions, weight_decay)], weight_column)[0]


def _compute_newton_sums(
    points: list[tuple[list[int], np.ndarray]], batch: pa.RecordBatch
) -> np.ndarray:
    """Return the batch's total weight, followed by the weighted loss, gradient and Hessian at each point."""
    features = _to_feature_matrix(batch)
    targets = batch["target"].to_numpy()
    weights = batch["weight"].to_numpy()
    sums = [[weights.sum()]]
    for positions, params in points:
        design = np.column_stack([features[:, positions], np.ones(len(batch))])
        logits = design @ params
        losses, logit_gradients = Loss().with_slopes(logits, targets)
        scaled = design * np.sqrt(weights * sigmoid(logits) * sigmoid(-logits))[:, None]
        sums += [
            [weights @ losses],
            (weights * logit_gradients) @ design,
            np.ravel(scaled.T @ scaled),
        ]
    return np.concatenate(sums)


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return to_matrix(batch["features"], len(batch["features"][0]))


def score_logistic(examples: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Apply all models in a single pass, returning one row with a ``score`` per example and ``model_no``."""

    def score_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        features = _to_feature_matrix(batch)
        return [
            to_vector_array(
                sigmoid(np.column_stack([model.logits(features) for model in models])),
                np.float64,
            )
        ]

    scored_df = map_slices(examples, ["features"], score_batch, "scores array<double>")
    return scored_df.select(
        "*", F.posexplode("scores").alias("model_no", "score")
    ).drop("scores")


def evaluate_logistic(examples: DataFrame, models: Sequence[LinearModel]) -> list[Row]:
    """Return each model's ``gini`` and ``recall`` on the examples, using 0 for undefined metrics."""
    metrics_df = evaluate_probabilities(score_logistic(examples, models), ["model_no"])
    metrics_by_model = {
        row["model_no"]: row for row in metrics_df.fillna(0.0).collect()
    }
    return [
        metrics_by_model.get(model_no, Row(gini=0.0, recall=0.0))
        for model_no in range(len(models))
    ]


def save_logistic(
    spark: SparkSession, model: LinearModel, settings: dict, folder: str
) -> None:
    """Save the model and its settings to ``folder``, replacing the current version."""
    with new_version(spark, folder) as path:
        for name, content in {"model": asdict(model), "settings": settings}.items():
            Storage(spark).create(
                f"{path}/{name}.json", json.dumps(content, indent=2).encode()
            )


def load_logistic(spark: SparkSession, folder: str) -> tuple[LinearModel, dict]:
    path = resolve_current_version(spark, folder)
    model, settings = (
        json.loads(Storage(spark).read(f"{path}/{name}.json"))
        for name in ("model", "settings")
    )
    return LinearModel(**model), settings
