"""Tests for jobs that fit and save models or bucket edges, then apply them to new data."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecast.functions.text import clean_text
from duecast.jobs import prediction
from duecast.jobs.batches import build_padded_batches
from duecast.jobs.edges import bucket_histories, save_edges
from duecast.operators.embedding import TextEmbedder
from duecast.plans import features, training
from duecast.sources.tables import read_table, table_path
from tests import plain_python
from tests.support import physical_plan, collect_sorted_tuples


def is_before_cutoff(application: dict) -> bool:
    return (application["applied_at"] or datetime.max) < datetime(2024, 1, 1)


def auc_by_split(scored_rows: list, data_dir: str) -> dict[str, float]:
    """Return the AUC of each labelled split, asserting that every client is present in the expected split."""
    histories = plain_python.client_histories(data_dir)
    expected_splits = dict.fromkeys(
        histories, "unlabelled"
    ) | plain_python.client_splits(histories)
    assert sorted((row.client_id, row.split) for row in scored_rows) == sorted(
        expected_splits.items()
    )
    assert all(0 <= row.default_probability <= 1 for row in scored_rows)
    return {
        split: plain_python.auc(
            *zip(
                *[
                    (row.default_probability, histories[row.client_id][-1]["target"])
                    for row in rows
                ]
            )
        )
        for split, rows in plain_python.group_by(
            scored_rows, lambda row: row.split
        ).items()
        if split != "unlabelled"
    }


def test_saved_edges_apply_to_histories_before_and_after_cutoff(spark, any_dir):
    histories = plain_python.application_histories(any_dir)
    feature_sequences = [
        [[row["amount"] for row in rows] for _, rows in histories],
        [
            [(application["applied_at"] - row["txn_date"]).days for row in rows]
            for application, rows in histories
        ],
    ]

    def bucketize(sequences: list[list]) -> list[list]:
        train_values = [
            value
            for (application, _), seq in zip(histories, sequences)
            if is_before_cutoff(application)
            for value in seq
        ]
        finite_values = list(filter(plain_python.is_finite, train_values))
        edges = (
            plain_python.exact_quantile_edges(finite_values)[1:-1]
            if finite_values
            else None
        )
        distinct_values = {
            value
            for seq in sequences
            for value in seq
            if edges and plain_python.is_finite(value)
        }
        buckets = {
            value: sum(edge < value for edge in edges) for value in distinct_values
        }
        return [list(map(buckets.get, seq)) for seq in sequences]

    ids = [application["application_id"] for application, _ in histories]
    assert collect_sorted_tuples(features.apply_saved_edges(spark, any_dir)) == list(
        zip(ids, *map(bucketize, feature_sequences))
    )


def test_missing_features_are_skipped_and_unfitted_features_are_null(
    spark, awkward_dir, tmp_path
):
    applications_path = table_path(awkward_dir, "loan_applications")
    edges_path = str(tmp_path / "edges")
    txns_path = str(tmp_path / "data")
    read_table(spark, awkward_dir, "bank_txns").drop("amount").write.parquet(txns_path)
    save_edges(spark, applications_path, txns_path, edges_path, before="1900-01-01")
    result_df = bucket_histories(
        spark, edges_path, applications_path, txns_path, str(tmp_path / "out")
    )
    assert result_df.columns == ["application_id", "age_buckets"]
    assert {bucket for row in result_df.collect() for bucket in row.age_buckets} == {
        None
    }


def test_tuned_model_scores_all_clients_and_reproduces_validation_gini(spark, bank_dir):
    scored_rows = training.score_with_searched_model(spark, bank_dir).collect()
    aucs = auc_by_split(scored_rows, bank_dir)
    ((trial, val_gini),) = {(row.trial, row.val_gini) for row in scored_rows}
    assert (
        trial in range(8)
        and val_gini == pytest.approx(2 * aucs["val"] - 1)
        and aucs["test"] > 0.65
    )


def test_raw_ledger_training_is_invariant_to_prior_cleaning_and_test_labels(
    spark, bank_dir, tmp_path, monkeypatch
):
    scored_rows = sorted(training.train_from_raw_ledger(spark, bank_dir).collect())
    assert auc_by_split(scored_rows, bank_dir)["test"] > 0.6

    is_test_client = F.col("client_id").isin(
        [row.client_id for row in scored_rows if row.split == "test"]
    )
    flipped_target = F.when(
        is_test_client & F.col("target").isin(0, 1), 1 - F.col("target")
    ).otherwise(F.col("target"))
    modified_df = read_table(spark, bank_dir, "bank_txns").withColumns(
        {"description": clean_text("description"), "target": flipped_target}
    )
    ledger_path = table_path(str(tmp_path), "bank_txns")
    model_path = str(tmp_path / "model")
    modified_df.repartition(3).write.parquet(ledger_path)
    monkeypatch.setattr(training, "work_folder", lambda *_: model_path)
    assert collect_sorted_tuples(
        training.train_from_raw_ledger(spark, str(tmp_path))
    ) == [(*row[:2], pytest.approx(row[2])) for row in scored_rows]
    with pytest.raises(ValueError, match="no encoder"):
        prediction.explain(spark, model_path, None, ledger_path, str(tmp_path / "out"))
    with pytest.raises(ValueError, match="has its own word vectors"):
        prediction.load_model(spark, model_path, table_path(bank_dir, "word_vectors"))


@pytest.mark.parametrize("filled_dir", ["small_dir", "bank_dir"], indirect=True)
def test_transfer_learning_classifier_converges_to_unique_optimum(spark, filled_dir):
    encoder = plain_python.SavedModel(filled_dir)
    histories = plain_python.application_histories(filled_dir)
    inputs = np.array(
        [
            [
                *encoder.embedding(rows),
                application["applied_at"].month - 1 if application["applied_at"] else 0,
                min(len(rows) // 50, 10),
            ]
            for application, rows in histories
        ]
    )
    targets = np.array(
        [
            math.nan if application["target"] is None else application["target"]
            for application, _ in histories
        ]
    )
    train_mask = np.isin(targets, (0, 1)) & [
        is_before_cutoff(application) for application, _ in histories
    ]
    coefs = plain_python.fit_logistic_newton(
        inputs[train_mask], targets[train_mask], np.ones(train_mask.sum()), 1e-4
    )
    expected = plain_python.sigmoid(inputs @ coefs[:-1] + coefs[-1])
    assert collect_sorted_tuples(
        training.transfer_saved_encoder(spark, filled_dir)
    ) == [
        (application["application_id"], is_train, pytest.approx(probability, rel=0.005))
        for (application, _), is_train, probability in zip(
            histories, train_mask, expected
        )
    ]


def test_training_batches_are_not_sorted_or_shuffled_after_embedding(
    spark, awkward_dir
):
    clients_df = spark.range(50).selectExpr(
        "id AS client_id",
        "'val' AS split",
        "0D AS target",
        "1 AS seq_length",
        "array('a') AS steps",
        "localtimestamp() AS last_date",
    )
    plan = physical_plan(
        build_padded_batches(
            clients_df,
            "val",
            8,
            TextEmbedder(read_table(spark, awkward_dir, "word_vectors")),
            1,
        )
    )
    downstream_plan, embedding_node, _ = plan.partition("MapInArrow")
    assert (
        embedding_node
        and "Sort" not in downstream_plan
        and "Exchange" not in downstream_plan
    )
