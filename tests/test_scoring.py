import csv
import logging
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecast.jobs import prediction
from duecast.models.features import build_client_subjects
from duecast.models.risk_model import RiskModel
from duecast.models.scoring import STEPS_PER_BATCH, predict_with
from duecast.models.settings import ModelSettings
from duecast.operators.embedding import StepReader
from duecast.plans import scoring
from duecast.sources.tables import read_table, table_path
from tests.plain_python import (
    SavedModel,
    auc,
    client_histories,
    read_rows,
    rows_by_client,
    sigmoid,
)
from tests.support import collect_sorted_tuples


def expected_probabilities(data_dir: str):
    return pytest.approx(
        SavedModel(data_dir).client_probabilities(client_histories(data_dir)), abs=1e-12
    )


def test_predictions_match_reference(spark, any_dir):
    predictions = scoring.predict_default_probability(spark, any_dir).collect()
    assert {
        row.id: row.default_probability for row in predictions
    } == expected_probabilities(any_dir)
    assert all(row.prediction == row.default_probability for row in predictions)


def test_predictions_match_reference_with_broadcast_disabled(
    spark, awkward_dir, no_broadcasts
):
    predictions_df = scoring.predict_default_probability(spark, awkward_dir)
    assert dict(
        collect_sorted_tuples(predictions_df, "id", "prediction")
    ) == expected_probabilities(awkward_dir)


def test_embeddings_match_reference(spark, any_dir):
    model = SavedModel(any_dir)
    histories = client_histories(any_dir)
    exported_rows = scoring.export_history_embeddings(spark, any_dir).collect()
    assert sorted(row.client_id for row in exported_rows) == sorted(histories)
    for row in exported_rows:
        assert row.seq_length == len(histories[row.client_id])
        np.testing.assert_allclose(
            row.embedding, model.embedding(histories[row.client_id]), atol=1e-7
        )


def test_applications_are_scored_from_earlier_transactions_only(spark, any_dir):
    model = SavedModel(any_dir)
    txns_by_client = rows_by_client(any_dir)
    expected = []
    for application in sorted(
        read_rows(any_dir, "loan_applications"), key=lambda row: row["application_id"]
    ):
        applied_at, txns = application["applied_at"], txns_by_client.get(
            application["client_id"], []
        )
        history = [
            row
            for row in txns
            if applied_at and row["txn_date"] and row["txn_date"] < applied_at
        ][-550:]
        probability = pytest.approx(model.probability(history, applied_at), abs=1e-12)
        expected.append((application["application_id"], len(history), probability))
    assert collect_sorted_tuples(scoring.score_applications(spark, any_dir)) == expected


def test_evaluation_metrics_match_reference_for_labelled_clients(spark, filled_dir):
    histories = {
        client: rows
        for client, rows in client_histories(filled_dir).items()
        if rows[-1]["target"] in (0, 1)
    }
    scores = np.array(
        list(SavedModel(filled_dir).client_probabilities(histories).values())
    )
    y_true = np.array([rows[-1]["target"] for rows in histories.values()])
    y_pred = scores >= 0.5
    f1 = 2 * (y_pred * y_true).sum() / (y_pred.sum() + y_true.sum())
    roc_auc = auc(scores, y_true)
    assert tuple(
        scoring.evaluate_saved_model(spark, filled_dir).first()
    ) == pytest.approx(
        (len(scores), np.mean(y_pred == y_true), f1, roc_auc, 2 * roc_auc - 1)
    )


def test_attributions_sum_to_logit_minus_baseline(spark, small_dir):
    histories = client_histories(small_dir)
    explanations = scoring.explain_predictions(spark, small_dir).collect()
    assert {
        row.client_id: row.default_probability for row in explanations
    } == expected_probabilities(small_dir)
    for row in explanations:
        history = histories[row.client_id]
        assert row.txn_ids == [txn["txn_id"] for txn in history]
        assert row.feature_names == ["month", "history_size"]
        assert sum(row.txn_importance + row.feature_importance) == pytest.approx(
            row.logit - row.blank_logit, abs=0.01
        )
        assert all(
            attribution == 0
            for attribution, txn in zip(row.txn_importance, history, strict=True)
            if not txn["description"]
        )


def test_more_path_points_reduce_attribution_error(spark, awkward_dir):
    model = RiskModel.from_layers(
        *[
            read_table(spark, awkward_dir, name)
            for name in ("model_layers", "word_vectors")
        ]
    )
    clients_df = build_client_subjects(
        read_table(spark, awkward_dir, "bank_txns"), model.settings
    )
    coarse_error, fine_error = (
        model.explain(clients_df, path_points=points)
        .agg(F.max(F.abs("unexplained")))
        .first()[0]
        for points in (2, 32)
    )
    assert fine_error < min(coarse_error / 4, 0.05)


def test_predict_reads_and_writes_csv_with_custom_batch_size(
    spark, small_dir, tmp_path, caplog
):
    input_path = tmp_path / "ledger.csv"
    output_path = tmp_path / "predictions.csv"
    with input_path.open("w", newline="") as file:
        rows = map(
            itemgetter("txn_id", "client_id", "txn_date", "description"),
            read_rows(small_dir, "bank_txns"),
        )
        csv.writer(file).writerows(
            [("txn_id", "client_id", "date", "description"), *rows]
        )
    model_path = table_path(small_dir, "model_layers")
    vectors_path = table_path(small_dir, "word_vectors")
    with caplog.at_level(logging.INFO, "duecast"):
        prediction.predict(
            spark,
            model_path,
            vectors_path,
            str(input_path),
            str(output_path),
            batch_size=3,
            multi_line=True,
        )

    output_rows = [
        row
        for part in output_path.glob("*/*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert {
        int(row["id"]): float(row["default_probability"]) for row in output_rows
    } == expected_probabilities(small_dir)
    assert "std_score" in caplog.text


@pytest.mark.parametrize(
    "damage",
    [
        lambda layers_df: layers_df.filter("layer_name <> 'hz'"),
        lambda layers_df: layers_df.union(layers_df),
        lambda layers_df: layers_df.withColumn("bias", F.slice("bias", 1, 10)),
        lambda layers_df: layers_df.withColumn(
            "weights", F.transform("weights", lambda row: F.slice(row, 2, 200))
        ),
    ],
    ids=["missing layer", "repeated layers", "short bias", "narrow weights"],
)
def test_rejects_model_with_malformed_layers(spark, awkward_dir, damage):
    layers_df = read_table(spark, awkward_dir, "model_layers")
    vectors_df = read_table(spark, awkward_dir, "word_vectors")
    with pytest.raises(ValueError, match="not fit"):
        RiskModel.from_layers(damage(layers_df), vectors_df)


def test_rejects_model_with_mismatched_settings_or_word_vectors(spark, awkward_dir):
    layers_df = read_table(spark, awkward_dir, "model_layers")
    vectors_df = read_table(spark, awkward_dir, "word_vectors")
    with pytest.raises(ValueError, match="not fit"):
        RiskModel.from_layers(layers_df, vectors_df, ModelSettings(hidden_size=32))
    with pytest.raises(ValueError, match="not fit"):
        RiskModel.from_layers(
            layers_df, vectors_df.withColumn("vector", F.slice("vector", 1, 20))
        )


def test_external_model_receives_padded_batches(spark):
    def load_model():
        def compute_logits(steps, mask, lengths, categorical_features, offer_features):
            assert steps.shape[:2] == mask.shape and not steps[~mask].any()
            return (
                steps.sum(axis=(1, 2)) / lengths
                + categorical_features[:, 0]
                - offer_features[:, 1]
            )

        return compute_logits

    examples_df = spark.createDataFrame(
        [
            (1, [[1.0, 2.0], [3.0, 0.0]], [1], [0, 2]),
            (2, [], [0], [0, 1]),
            (3, [[0.5, 0.0]], [0], [9, 0]),
        ],
        "id long, steps array<array<float>>, categorical_features array<long>, offer_features array<long>",
    )
    scored_df = predict_with(examples_df.coalesce(1), load_model, StepReader(2))
    assert [score for _, score in collect_sorted_tuples(scored_df)] == pytest.approx(
        sigmoid(np.array([2, -1, 0.5]))
    )


def test_scoring_limits_steps_per_batch_for_long_histories(spark):
    feature_exprs = [
        f"array(0) AS {name}" for name in ("categorical_features", "offer_features")
    ]
    examples_df = spark.range(0, 120, 1, 1).selectExpr(
        "id", "array_repeat(1D, 550) AS steps", *feature_exprs
    )

    def compare_to_step_limit(lengths: np.ndarray, **_) -> np.ndarray:
        return np.full(len(lengths), np.sign(lengths.sum() - STEPS_PER_BATCH - 550))

    assert (
        predict_with(examples_df, lambda: compare_to_step_limit, StepReader(1))
        .filter("score < 0.5")
        .count()
        == 120
    )


def test_embedding_export_limits_arrow_batch_bytes(spark, awkward_dir, monkeypatch):
    def add_batch_row_count(batches):
        return (
            batch.append_column("batch_rows", np.full(len(batch), len(batch)))
            for batch in batches
        )

    def fake_embed(model, subjects, keep):
        return subjects.select("id").mapInArrow(
            add_batch_row_count, "id bigint, batch_rows bigint"
        )

    monkeypatch.setattr("duecast.operators.tensors.ARROW_BATCH_BYTES", 1)
    monkeypatch.setattr(RiskModel, "embed", fake_embed)
    assert {
        row.batch_rows
        for row in scoring.export_history_embeddings(spark, awkward_dir).collect()
    } == {1}
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") != "1"
