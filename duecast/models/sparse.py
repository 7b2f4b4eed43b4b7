"""Logistic regression for default risk on TF-IDF vectors, with L1 and L2 penalties and no word vectors.

A history's feature vector is the mean of its descriptions' L2-normalized TF-IDF vectors. It has one dimension
per vocabulary term, but only nonzero entries are stored. The saved model is a single table of
``token``, ``idf`` and ``coefficient``, where the row with a null token holds the intercept. Scoring is a join
with that table followed by a sum, with no Python UDFs.
"""

from collections import deque
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duecast.functions.sequences import length
from duecast.functions.text import estimate_row_bytes, tokens
from duecast.models.features import descriptions, fit_history_vocabulary
from duecast.models.losses import Loss
from duecast.models.model_folder import ModelFolder
from duecast.models.settings import Config, ModelSettings
from duecast.operators.joins import Lookup
from duecast.operators.ordering import with_position
from duecast.operators.tensors import CachedDataset, list_lengths
from duecast.runtime import materialize, estimate_num_partitions

# Convergence threshold on how far the next step would move the coefficients, and therefore any logit.
TOLERANCE = 1e-5
MAX_PASSES = 1000
# Nonmonotone line search: a step must improve on the worst of this many recent objectives, up to rounding error.
STEPS_REMEMBERED, ROUNDING = 8, 1e-12


@dataclass(frozen=True)
class SparseModel:
    """A saved model on TF-IDF vectors, with the same scoring interface as ``RiskModel``."""

    terms: DataFrame
    settings: ModelSettings

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SparseModel":
        folder = ModelFolder(spark, path)
        return cls(folder.table("terms"), folder.config().model)

    def score(
        self,
        subjects: DataFrame,
        keep: tuple[str, ...] = (),
        batch_size: int | None = None,
    ) -> DataFrame:
        """Return ``id``, the ``keep`` columns, ``logit`` and ``score``. Linear models ignore ``batch_size``."""
        intercept = self.terms.filter("token IS NULL").first()["coefficient"]
        lookup = Lookup.measure(
            self.terms.select("token", "idf", "coefficient").dropna()
        )
        grouped = compute_term_contributions(
            subjects, lookup, self.settings, keep
        ).groupBy("id", *keep)
        logits_df = grouped.agg(
            (
                F.coalesce(F.expr("sum(share * coefficient)"), F.lit(0.0)) + intercept
            ).alias("logit")
        )
        return logits_df.withColumn("score", F.expr("1 / (1 + exp(-logit))"))


def compute_term_contributions(
    subjects: DataFrame,
    vocabulary: Lookup,
    settings: ModelSettings,
    keep: tuple[str, ...],
) -> DataFrame:
    """Compute each token's contribution, per description, to its subject's mean TF-IDF vector as ``share``.

    The result includes ``id``, the ``keep`` columns and the vocabulary columns. Every subject has at least one row,
    with a null ``share`` if necessary. All operations are scoped to an ``id``, so they need at most one shuffle,
    sized to bound the amount of text per partition.
    """
    subject_columns = ["id", *keep, "steps"]
    texts = F.posexplode_outer(descriptions(settings)).alias("step", "text")
    subjects = materialize(subjects.select("id", *keep, "transactions"))
    row_bytes = F.aggregate(
        "transactions.description",
        F.lit(0).cast("long"),
        lambda acc, text: acc + estimate_row_bytes(text),
    )
    partitioned_df = subjects.repartition(
        estimate_num_partitions(subjects, row_bytes), "id"
    )
    steps_df = partitioned_df.withColumn("steps", length("transactions")).select(
        *subject_columns, texts
    )
    tokens_df = steps_df.select(
        *subject_columns,
        "step",
        F.explode_outer(tokens("text", settings.ascii_separators)).alias("token"),
    )
    grouped = vocabulary.join(tokens_df, ["token"]).groupBy(
        *subject_columns, "step", *vocabulary.table.columns
    )
    tfidf_df = grouped.agg(F.sum("idf").alias("product"))
    norm = F.sqrt(
        F.sum(F.col("product") * F.col("product")).over(
            Window.partitionBy("id", "step")
        )
    )
    return tfidf_df.withColumn("share", F.try_divide("product", norm * F.col("steps")))


def fit_term_coefficients(train_df: DataFrame, config: Config) -> DataFrame:
    """Fit the model on subjects with a binary ``target`` and a ``weight``, and return its coefficient table.

    Minimizes the weighted mean cross-entropy plus ``l1_weight`` times the coefficients' L1 norm
    and ``weight_decay / 2`` times their squared L2 norm. The intercept is not regularized.
    """
    vocabulary_df = materialize(fit_history_vocabulary(train_df, config.model))
    vocabulary = Lookup.build(
        with_position(vocabulary_df, ["token"], (), "term").select(
            "token", "idf", "term"
        )
    )
    contributions_df = compute_term_contributions(
        train_df, vocabulary, config.model, ("target", "weight")
    )
    features_df = contributions_df.groupBy("id", "target", "weight", "term").agg(
        F.sum("share").alias("value")
    )
    vectors_df = features_df.groupBy("id", "target", "weight").agg(
        F.expr(
            "collect_list(struct(term, value)) FILTER (WHERE term IS NOT NULL) AS features"
        )
    )
    penalties = config.training.l1_weight, config.training.weight_decay
    solution = _minimize(
        CachedDataset(vectors_df.drop("id")), vocabulary.rows, *penalties
    )
    coef_df = train_df.sparkSession.createDataFrame(
        pa.table({"term": np.arange(len(solution)), "coefficient": solution})
    )
    return coef_df.join(vocabulary.table, "term", "left").select(
        "token", "idf", "coefficient"
    )


def _minimize(
    dataset: CachedDataset, width: int, l1_weight: float, l2_weight: float
) -> np.ndarray:
    """Return the coefficients followed by the intercept, fitted by spectral proximal gradient (Wright et al., 2009).

    Features are implicitly centred and scaled, so convergence takes tens of passes instead of
    hundreds. The rows stay sparse and the penalties still apply to the unscaled coefficients.
    """
    (total, positives), sums, sq_sums = np.split(
        dataset.total(partial(_moments, width), 2 + 2 * width), [2, 2 + width]
    )
    base_rate, means = positives / total, sums / total
    l1, l2 = (np.append(np.full(width, weight), 0) for weight in (l1_weight, l2_weight))
    curvature = np.maximum(
        base_rate * (1 - base_rate) * np.append(sq_sums / total - means**2, 1) + l2,
        ROUNDING,
    )

    def undo_centring(point: np.ndarray) -> np.ndarray:
        return np.append(point[:-1], point[-1] - means @ point[:-1])

    def evaluate_objective(point: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the objective and the gradient of its smooth part, which excludes the L1 penalty."""
        loss_and_grad = (
            dataset.total(partial(_loss_and_gradient, undo_centring(point)), width + 2)
            / total
        )
        gradient = (
            loss_and_grad[1:] - loss_and_grad[-1] * np.append(means, 0) + l2 * point
        )
        return loss_and_grad[0] + l1 @ np.abs(point) + l2 @ point**2 / 2, gradient

    def take_proximal_step(
        point: np.ndarray, gradient: np.ndarray, inverse_step_size: np.ndarray
    ) -> np.ndarray:
        unthresholded = point - gradient / inverse_step_size
        return np.sign(unthresholded) * np.maximum(
            np.abs(unthresholded) - l1 / inverse_step_size, 0
        )

    point, damping = (
        np.append(np.zeros(width), np.log(base_rate / (1 - base_rate))),
        1.0,
    )
    objective, gradient = evaluate_objective(point)
    recent_objectives = deque([objective], STEPS_REMEMBERED)
    for _ in range(MAX_PASSES):
        if (
            np.linalg.norm(take_proximal_step(point, gradient, curvature) - point)
            <= TOLERANCE
        ):
            return undo_centring(point)
        trial_point = take_proximal_step(point, gradient, damping * curvature)
        objective, trial_gradient = evaluate_objective(trial_point)
        if objective > max(recent_objectives) + ROUNDING:
            damping *= 2
            continue
        delta = trial_point - point
        damping = max(
            delta @ (trial_gradient - gradient) / (curvature @ delta**2), ROUNDING
        )
        point, gradient = trial_point, trial_gradient
        recent_objectives.append(objective)
    raise ArithmeticError(
        f"No minimum was reached in {MAX_PASSES} passes; try a higher weight decay"
    )


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nonzero features in coordinate (COO) format: row indices, term indices and values."""
    terms, values = batch["features"].flatten().flatten()
    return (
        np.arange(len(batch)).repeat(list_lengths(batch["features"])),
        terms.to_numpy(),
        values.to_numpy(),
    )


def _moments(width: int, batch: pa.RecordBatch) -> np.ndarray:
    (rows, terms, values), weights = _entries(batch), batch["weight"].to_numpy()
    power_sums = [
        np.bincount(terms, weights[rows] * values**power, width) for power in (1, 2)
    ]
    return np.concatenate(
        [[weights.sum(), weights @ batch["target"].to_numpy()], *power_sums]
    )


def _loss_and_gradient(point: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    (rows, terms, values), weights = _entries(batch), batch["weight"].to_numpy()
    logits = np.bincount(rows, values * point[terms], len(batch)) + point[-1]
    losses, logit_gradients = Loss().with_slopes(logits, batch["target"].to_numpy())
    term_gradients = np.bincount(
        terms, values * (weights * logit_gradients)[rows], len(point) - 1
    )
    return np.concatenate(
        [[weights @ losses], term_gradients, [weights @ logit_gradients]]
    )
