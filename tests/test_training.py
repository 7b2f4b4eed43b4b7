import csv
import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from duecast.models import logistic, search
from duecast.models.network import sigmoid
from duecast.models.settings import (
    Config,
    ModelSettings,
    TrainingSettings,
    list_presets,
)
from duecast.operators.metrics import evaluate_probabilities
from duecast.operators.splits import split_in_order, split_temporal
from duecast.operators.tensors import CachedDataset
from duecast.plans import training
from duecast.sources.tables import read_table
from tests import plain_python
from tests.plain_python import auc, read_rows
from tests.support import collect_sorted_tuples

FAST_TRAINING_SETTINGS = TrainingSettings(
    epochs=2, batch_size=4, learning_rate=0.01, shards=3
)
PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "filled_dir", ["small_dir", "bank_dir", "awkward_dir"], indirect=True
)


def assert_auc_above_threshold(scores: list[float], targets: list[int]) -> None:
    minority_count = min(sum(targets), len(targets) - sum(targets))
    assert auc(scores, targets) >= max(0.75 - 1 / math.sqrt(minority_count), 0.65)


def pooled_examples(data_dir: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, targets and weights of non-empty, labelled prepared examples, sorted by ID."""
    rows = [
        row
        for row in read_rows(data_dir, "prepared_examples")
        if row["steps"] and row["target"] in (0, 1)
    ]
    rows.sort(key=lambda row: row["example_id"])
    features = [
        [
            *np.max(row["steps"], axis=0),
            *np.mean(row["steps"], axis=0),
            *row["offer_features"],
        ]
        for row in rows
    ]
    return (
        np.array(features),
        np.array([row["target"] for row in rows]),
        np.array([row["weight"] or 1 for row in rows]),
    )


@pytest.mark.parametrize(
    "query", [training.train_risk_model, training.train_recurrent_network]
)
def test_client_models_rank_held_out_clients(spark, bank_dir, query):
    assert (
        min(Config.preset(name).training.shards for name in ("pooled", "recurrent"))
        >= 4
    )
    scored = query(spark, bank_dir).collect()
    expected = plain_python.client_splits(plain_python.client_histories(bank_dir))
    assert sorted((row.client_id, row.split) for row in scored) == sorted(
        expected.items()
    )
    assert_auc_above_threshold(
        *zip(
            *[
                (row.default_probability, row.target)
                for row in scored
                if row.split == "test"
            ]
        )
    )


def test_network_learns_from_prepared_examples(spark, bank_dir):
    scored = training.train_on_prepared_examples(spark, bank_dir).collect()
    assert len(scored) == sum(
        row["target"] is not None for row in read_rows(bank_dir, "prepared_examples")
    )
    assert_auc_above_threshold(
        *zip(
            *[
                (row.default_probability, row.target)
                for row in scored
                if row.split == "test"
            ]
        )
    )


def test_application_model_scores_every_application(spark, filled_dir, bank_dir):
    scored = {
        row.application_id: row
        for row in training.fit_application_model(spark, filled_dir).collect()
    }
    applications = read_rows(filled_dir, "loan_applications")
    labelled = [row for row in applications if row["target"] in (0, 1)]
    labelled.sort(
        key=lambda row: plain_python.time_sort_key(
            row["applied_at"], row["application_id"]
        )
    )
    splits = dict.fromkeys(
        (row["application_id"] for row in applications), "unlabelled"
    )
    splits |= dict(
        zip(
            (row["application_id"] for row in labelled),
            plain_python.assign_split_names(len(labelled)),
        )
    )
    assert {
        application_id: row.split for application_id, row in scored.items()
    } == splits
    assert all(0 <= row.default_probability <= 1 for row in scored.values())
    if filled_dir == bank_dir:
        test_rows = [row for row in labelled if splits[row["application_id"]] == "test"]
        scores = [
            scored[row["application_id"]].default_probability for row in test_rows
        ]
        assert_auc_above_threshold(scores, [row["target"] for row in test_rows])


@pytest.mark.parametrize(
    "query", [training.train_risk_model, training.fit_application_model]
)
def test_empty_input_returns_no_scores_and_logs_warning(
    spark, empty_dir, query, caplog
):
    assert query(spark, empty_dir).count() == 0
    assert "No model was trained" in caplog.text


def test_every_category_gets_embedding_sized_by_column_cardinality(spark, awkward_dir):
    vectors = training.fit_entity_vectors(spark, awkward_dir).collect()
    applications = read_rows(awkward_dir, "loan_applications")
    for column in ("product", "home_region", "employer"):
        rows = [row for row in vectors if row.column_name == column]
        assert sorted(str(row.category) for row in rows) == sorted(
            map(str, {application[column] for application in applications})
        )
        train_categories = [row for row in rows if row.train_rows]
        assert sorted(row.code for row in train_categories) == list(
            range(1, len(train_categories) + 1)
        )
        assert {len(row.vector) for row in rows} == {
            math.ceil(math.sqrt(len(train_categories)))
        }
        assert len({tuple(row.vector) for row in train_categories}) == len(
            train_categories
        )


@pytest.fixture(scope="module")
def examples(spark, awkward_dir):
    pooled_df, _ = search.build_example_features(
        read_table(spark, awkward_dir, "prepared_examples"), "example_id"
    )
    return split_in_order(pooled_df, ["id"]).withColumnRenamed("features", "numbers")


def test_resumed_training_respects_early_stopping(spark, bank_dir):
    epochs = sorted(training.resume_training(spark, bank_dir).collect())
    assert [(row.epoch, row.resumed) for row in epochs] == [
        (epoch, epoch > 5) for epoch in range(1, len(epochs) + 1)
    ]
    assert all(
        row.is_best
        == all(row.val_gini > prev.val_gini for prev in epochs[: row.epoch - 1])
        for row in epochs
    )
    assert len(epochs) == min(50, max(row.epoch for row in epochs if row.is_best) + 10)
    assert epochs[-1].train_loss < epochs[0].train_loss


@PARAMETRIZE_DATASETS
def test_logistic_coefficients_match_reference_solver(spark, filled_dir):
    fitted = training.fit_logistic_risk_model(spark, filled_dir).collect()
    assert [row.term for row in fitted] == [
        *search.pooled_feature_names(4),
        "offer_0",
        "offer_1",
        "intercept",
    ]
    expected_coefs = plain_python.fit_logistic_newton(
        *pooled_examples(filled_dir), 1e-4
    )
    np.testing.assert_allclose(
        [row.coefficient for row in fitted], expected_coefs, atol=1e-3
    )


def test_logistic_model_requires_both_classes(spark, empty_dir):
    assert training.fit_logistic_risk_model(spark, empty_dir).count() == 0
    for query in (
        training.tune_grid_search,
        training.tune_random_search,
        training.compare_balancing_methods,
    ):
        with pytest.raises(ValueError, match="Both classes"):
            query(spark, empty_dir)


@PARAMETRIZE_DATASETS
def test_grid_search_trials_match_reference_solver(spark, filled_dir):
    features, targets, _ = pooled_examples(filled_dir)
    splits = np.array(plain_python.assign_split_names(len(targets)))
    feature_indices = {
        "max": [0, 1, 2, 3, 8, 9],
        "avg": [4, 5, 6, 7, 8, 9],
        "both": list(range(10)),
    }
    trials = training.tune_grid_search(spark, filled_dir).collect()
    assert len({(row.pooling, row.weight_decay) for row in trials}) == 12
    best = min(trials, key=lambda row: (-row.val_gini, -row.weight_decay, row.pooling))
    for row in trials:
        selected_features = features[:, feature_indices[row.pooling]]
        train_mask = splits == "train"
        expected_coefs = plain_python.fit_logistic_newton(
            selected_features[train_mask],
            targets[train_mask],
            np.ones(train_mask.sum()),
            row.weight_decay,
        )
        scores = selected_features @ expected_coefs[:-1]
        val_gini, test_gini = (
            2 * auc(scores[splits == name], targets[splits == name]) - 1
            for name in ("val", "test")
        )
        assert row.val_gini == pytest.approx(val_gini, abs=0.002)
        assert row.is_best == (row == best)
        assert row.test_gini == (
            pytest.approx(test_gini, abs=0.002) if row.is_best else None
        )


def test_random_search_runs_eight_distinct_trials(spark, bank_dir):
    trials = sorted(training.tune_random_search(spark, bank_dir).collect())
    num_clients = len(
        plain_python.client_splits(plain_python.client_histories(bank_dir))
    )
    assert [row.trial for row in trials] == list(range(8))
    assert len({(row.pooling, row.use_tfidf, row.weight_decay) for row in trials}) == 8
    assert all(1e-6 <= row.weight_decay <= 1e-3 for row in trials)
    assert {(row.train_rows, row.val_rows) for row in trials} == {
        (num_clients * 3 // 5, num_clients - num_clients * 3 // 5)
    }
    best = max(trials, key=lambda row: row.val_gini)
    assert [row for row in trials if row.is_best] == [best] and best.val_gini > 0.4


def test_class_balancing_improves_recall(spark, bank_dir):
    _, targets, _ = pooled_examples(bank_dir)
    train_targets = targets[: len(targets) * 3 // 5]
    results = {
        row.method: row
        for row in training.compare_balancing_methods(spark, bank_dir).collect()
    }
    assert {method: row.train_rows for method, row in results.items()} == {
        "none": len(train_targets),
        "class_weight": len(train_targets),
        "oversample": 2 * (len(train_targets) - train_targets.sum()),
        "undersample": 2 * train_targets.sum(),
    }
    for method, row in results.items():
        assert row.val_rows == len(targets) - len(train_targets) and row.val_gini > 0.5
        assert method == "none" or row.val_recall > results["none"].val_recall


def test_saved_logistic_model_round_trips_and_matches_mllib(spark, tmp_path):
    examples_df = spark.range(40).selectExpr(
        "id", "int(id % 3 = 0) AS target", "array(id / 9, id % 3) AS features"
    )
    model = logistic.fit_logistic(examples_df, [0, 1], weight_decay=0.1)
    logistic.save_logistic(spark, model, {"weight_decay": 0.1}, str(tmp_path))
    assert logistic.load_logistic(spark, str(tmp_path)) == (
        model,
        {"weight_decay": 0.1},
    )
    vectors_df = examples_df.withColumn("features", array_to_vector(F.col("features")))
    mllib_model = LogisticRegression(
        labelCol="target", regParam=0.1, standardization=False, tol=1e-14
    ).fit(vectors_df)
    assert collect_sorted_tuples(
        logistic.score_logistic(examples_df, [model]), "id", "score"
    ) == [
        (row.id, pytest.approx(row.probability[1]))
        for row in mllib_model.transform(vectors_df).collect()
    ]


def test_data_passes_do_not_scale_with_candidate_count(spark, small_dir, monkeypatch):
    examples_df, layout = search.build_example_features(
        read_table(spark, small_dir, "prepared_examples"), "example_id"
    )
    passes, original_total = [], CachedDataset.total
    monkeypatch.setattr(
        CachedDataset,
        "total",
        lambda *args: passes.append(args[0]) or original_total(*args),
    )
    candidates = [
        (layout.positions(pooling), 10.0**-power)
        for power in range(6, 0, -1)
        for pooling in ("both", "max")
    ]
    logistic.fit_logistic_models(examples_df, candidates[:2])
    models = logistic.fit_logistic_models(examples_df, candidates)
    assert passes.count(passes[-1]) <= passes.count(passes[0]) + 1 <= 12
    features, targets, _ = pooled_examples(small_dir)
    for (feature_indices, weight_decay), model in zip(candidates, models):
        expected_coefs = plain_python.fit_logistic_newton(
            features[:, feature_indices], targets, np.ones(len(targets)), weight_decay
        )
        np.testing.assert_allclose(
            [*model.coefficients, model.intercept], expected_coefs, atol=1e-6
        )


def test_logistic_fit_converges_on_separable_data_with_duplicate_features(spark):
    examples_df = spark.range(60).selectExpr(
        "int(id > 56) AS target", "array(id * 1000D, id * 1000D, 0D) AS features"
    )
    model = logistic.fit_logistic(examples_df, [0, 1, 2], weight_decay=1e-3)
    features = np.arange(60)[:, None] * [1000.0, 1000.0, 0.0]
    targets = np.arange(60) > 56
    residuals = sigmoid(model.logits(features)) - targets
    np.testing.assert_allclose(
        residuals @ features / 60, -1e-3 * np.array(model.coefficients), atol=1e-7
    )


class TestSettings:
    @pytest.mark.parametrize(
        ("name", "text"),
        [
            ("run.toml", "[model]\ndense_sizes = [8]\n[training]\nepochs = 3\n"),
            ("run.json", '{"model": {"dense_sizes": [8]}, "training": {"epochs": 3}}'),
            ("run.yaml", "model:\n  dense_sizes: [8]\ntraining:\n  epochs: 3\n"),
        ],
    )
    def test_all_file_formats_load_same_config(self, spark, tmp_path, name, text):
        if name.endswith(".yaml"):
            pytest.importorskip("yaml")
        (tmp_path / name).write_text(text)
        expected = Config(ModelSettings(dense_sizes=(8,)), TrainingSettings(epochs=3))
        assert Config.load(spark, str(tmp_path / name)) == expected

    @pytest.mark.parametrize(
        "sections",
        [
            {"modle": {}},
            {"model": {"size": 1}},
            {"model": {"pooling": "sum"}},
            {"model": {"category_widths": {"absent": 4}}},
            {"model": {"text_embedding": "tfidf"}, "training": {"loss": "focal"}},
            {"training": {"epochs": 0}},
            {"training": {"pos_weight": 0}},
        ],
    )
    def test_invalid_config_raises(self, sections):
        with pytest.raises(ValueError):
            Config.from_dict(sections)

    def test_presets_load(self):
        assert (
            len({Config.preset(name) for name in list_presets()})
            == len(list_presets())
            >= 4
        )
        assert all(
            Config.from_dict(json.loads(config.to_json())) == config
            for config in map(Config.preset, list_presets())
        )

    def test_schedules_and_category_widths(self):
        cyclical = TrainingSettings(learning_rate=1, schedule="cyclical")
        assert [cyclical.rate(epoch) for epoch in range(1, 6)] == pytest.approx(
            [0.1, 0.55, 1, 0.55, 0.1]
        )
        cosine = TrainingSettings(epochs=2, learning_rate=1, schedule="cosine")
        assert [cosine.rate(epoch) for epoch in (1, 2)] == pytest.approx([1, 0.5])
        widths = [
            ModelSettings(category_sizing=rule).category_width(60)
            for rule in ("sqrt", "log2", "fixed")
        ]
        assert widths == [8, 6, 50]
