"""Hyperparameter search for a logistic model on pooled sequences, ranked by validation Gini.

Features for all candidates are computed once, and each candidate selects its subset by index.
Candidates share every pass over the training data and are validated together in one extra pass.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions.missing import is_labelled
from duecast.functions.sequences import length
from duecast.models.logistic import (
    TOLERANCE,
    LinearModel,
    evaluate_logistic,
    fit_logistic,
    fit_logistic_models,
    load_logistic,
    save_logistic,
    score_logistic,
)
from duecast.models.model_folder import ModelFolder
from duecast.models.settings import ModelSettings
from duecast.operators import balancing
from duecast.operators.embedding import (
    StepReader,
    TextEmbedder,
    pool_steps,
    pool_with_embedders,
)
from duecast.operators.splits import SEED, TRAIN, VAL, only
from duecast.operators.tensors import POOLINGS, limit_arrow_batch_size
from duecast.operators.weights import with_class_weight
from duecast.runtime import run_concurrently, materialize, create_local_dataframe
from duecast.sources.storage import Storage

SEARCH_TYPES = ("grid", "random")
WEIGHT_DECAYS = (1e-6, 1e-5, 1e-4, 1e-3)
BALANCING_METHODS = ("none", "class_weight", *balancing.METHODS)

_POOLED_NAMES = {"max": "max", "avg": "mean"}


def pooled_feature_names(
    width: int, pooling: str = "both", use_tfidf: bool = False
) -> list[str]:
    prefix = "tfidf_" if use_tfidf else ""
    return [
        f"{prefix}{_POOLED_NAMES[pool_type]}_{i}"
        for pool_type in POOLINGS[pooling]
        for i in range(width)
    ]


@dataclass(frozen=True)
class FeatureLayout:
    """Layout of the ``features`` array: pooled steps, optional TF-IDF-weighted pooled steps, then ``extras``."""

    step_width: int
    has_tfidf: bool = False
    extras: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        tfidf_names = (
            pooled_feature_names(self.step_width, use_tfidf=True)
            if self.has_tfidf
            else []
        )
        return [*pooled_feature_names(self.step_width), *tfidf_names, *self.extras]

    def positions(self, pooling: str = "both", use_tfidf: bool = False) -> list[int]:
        selected_names = {
            *pooled_feature_names(self.step_width, pooling, use_tfidf),
            *self.extras,
        }
        return [
            position
            for position, name in enumerate(self.names)
            if name in selected_names
        ]


def build_example_features(
    examples: DataFrame, id_column: str, keep: Sequence[str] = ()
) -> tuple[DataFrame, FeatureLayout]:
    """Build features for the precomputed examples that have a label and at least one step."""
    valid_df = examples.filter(is_labelled() & (length("steps") > 0))
    widths_df = valid_df.select(
        F.array_size(F.get("steps", 0)), F.array_size("offer_features")
    )
    step_width, offer_width = widths_df.first() or (0, 0)
    input_df = valid_df.select(
        F.col(id_column).alias("id"), "target", *keep, "offer_features", "steps"
    )
    features = F.concat("pooled", F.col("offer_features").cast("array<double>"))
    pooled_df = pool_steps(input_df, StepReader(step_width)).select(
        "id", "target", *keep, features.alias("features")
    )
    return materialize(pooled_df), FeatureLayout(
        step_width, extras=tuple(f"offer_{i}" for i in range(offer_width))
    )


def build_history_features(
    subjects: DataFrame,
    word_vectors: DataFrame,
    vocabulary: DataFrame,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, FeatureLayout]:
    """Build unweighted and TF-IDF-weighted features from each subject's transaction descriptions."""
    plain_embedder = TextEmbedder(word_vectors)
    tfidf_embedder = TextEmbedder(word_vectors, vocabulary)
    texts_df = subjects.select(
        "id", *keep, F.col("transactions.description").alias("steps")
    )
    pooled_df = pool_with_embedders(
        texts_df, [plain_embedder, tfidf_embedder]
    ).withColumnRenamed("pooled", "features")
    with limit_arrow_batch_size(subjects.sparkSession):
        return materialize(pooled_df), FeatureLayout(
            plain_embedder.width, has_tfidf=True
        )


@dataclass(frozen=True)
class Candidate:
    pooling: str
    use_tfidf: bool
    weight_decay: float


def generate_candidates(
    search_type: str, layout: FeatureLayout, trials: int = 8, seed: int = SEED
) -> list[Candidate]:
    """Return the hyperparameter candidates in tie-breaking order.

    A 'grid' search covers every combination, highest weight decay first. A 'random' search cycles through
    the pooling and TF-IDF options in shuffled order, sampling a log-uniform weight decay for each trial.
    """
    if search_type not in SEARCH_TYPES:
        raise ValueError(
            f"Unknown search type {search_type!r}; choose from {SEARCH_TYPES}"
        )
    options = list(
        product(sorted(POOLINGS), (False, True) if layout.has_tfidf else (False,))
    )
    if search_type == "grid":
        return [
            Candidate(*option, decay)
            for decay in reversed(WEIGHT_DECAYS)
            for option in options
        ]
    rng = random.Random(seed)
    rng.shuffle(options)
    log_bounds = math.log(WEIGHT_DECAYS[0]), math.log(WEIGHT_DECAYS[-1])
    return [
        Candidate(*options[trial % len(options)], math.exp(rng.uniform(*log_bounds)))
        for trial in range(trials)
    ]


@dataclass(frozen=True)
class Trial:
    candidate: Candidate
    model: LinearModel
    val_gini: float
    is_best: bool


def run_search(
    examples: DataFrame,
    layout: FeatureLayout,
    candidates: Sequence[Candidate],
    path: str,
    tolerance: float = TOLERANCE,
) -> list[Trial]:
    """Fit each candidate on the 'train' split and save the one with the best 'val' Gini to ``path``.

    A fit converges when the remaining relative loss improvement is below ``tolerance``.
    """
    spark = examples.sparkSession
    train_df = only(examples, TRAIN)
    balancing.count_classes(train_df)
    model_specs = [
        (layout.positions(c.pooling, c.use_tfidf), c.weight_decay) for c in candidates
    ]
    with limit_arrow_batch_size(spark):
        models = fit_logistic_models(train_df, model_specs, tolerance=tolerance)
        ginis = [row["gini"] for row in evaluate_logistic(only(examples, VAL), models)]
    best_index = ginis.index(max(ginis))
    settings = {
        **asdict(candidates[best_index]),
        "val_gini": ginis[best_index],
        "features": layout.names,
    }
    save_logistic(spark, models[best_index], settings, path)
    return [
        Trial(*fields, i == best_index)
        for i, fields in enumerate(zip(candidates, models, ginis))
    ]


@dataclass(frozen=True)
class SearchedModel:
    """The best model saved by a search on client histories, with the same scoring interface as ``RiskModel``."""

    model: LinearModel
    word_vectors: DataFrame
    vocabulary: DataFrame
    settings: ModelSettings = ModelSettings()

    @staticmethod
    def is_saved_in(spark: SparkSession, path: str) -> bool:
        return all(
            Storage(spark).exists(f"{path}/{artifact}")
            for artifact in ("model", "vocabulary")
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, word_vectors: DataFrame | None = None
    ) -> "SearchedModel":
        folder = ModelFolder(spark, path)
        model, _ = load_logistic(spark, f"{path}/model")
        return cls(model, folder.word_vectors(word_vectors), folder.table("vocabulary"))

    def score(
        self,
        subjects: DataFrame,
        keep: tuple[str, ...] = (),
        batch_size: int | None = None,
    ) -> DataFrame:
        """Return ``id``, the ``keep`` columns and ``score``. Linear models ignore ``batch_size``."""
        examples, _ = build_history_features(
            subjects, self.word_vectors, self.vocabulary, keep
        )
        return score_logistic(examples, [self.model]).drop("model_no")


def trials_to_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    rows = [
        (i, *astuple(trial.candidate), trial.val_gini, trial.is_best)
        for i, trial in enumerate(trials)
    ]
    schema = "trial int, pooling string, use_tfidf boolean, weight_decay double, val_gini double, is_best boolean"
    return create_local_dataframe(spark, rows, schema)


def compare_balancing(examples: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Report the training row count and validation Gini and recall for each class balancing method.

    Only the training rows are rebalanced.
    """
    spark = examples.sparkSession
    train_df = only(examples, TRAIN)
    val_df = only(examples, VAL)
    class_counts = balancing.count_classes(train_df)

    def fit(method: str) -> LinearModel:
        if method == "class_weight":
            return fit_logistic(
                with_class_weight(train_df),
                layout.positions(),
                weight_column="class_weight",
            )
        fit_df = (
            train_df
            if method == "none"
            else materialize(balancing.rebalance(train_df, "id", method))
        )
        return fit_logistic(fit_df, layout.positions())

    models = run_concurrently(
        spark, [partial(fit, method) for method in BALANCING_METHODS]
    )
    resampled_counts = {
        "oversample": 2 * max(class_counts),
        "undersample": 2 * min(class_counts),
    }
    val_count = val_df.count()
    report = [
        (
            method,
            resampled_counts.get(method, sum(class_counts)),
            val_count,
            metrics["gini"],
            metrics["recall"],
        )
        for method, metrics in zip(BALANCING_METHODS, evaluate_logistic(val_df, models))
    ]
    schema = "method string, train_rows bigint, val_rows bigint, val_gini double, val_recall double"
    return create_local_dataframe(spark, report, schema)
