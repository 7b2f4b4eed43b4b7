import math
from collections import Counter

import numpy as np
import pytest

from duecast.jobs import prediction, training
from duecast.models.settings import ModelSettings
from duecast.models.sparse import SparseModel, compute_term_contributions
from duecast.operators.joins import Lookup
from duecast.plans.training import train_sparse_tfidf_model
from duecast.sources.tables import table_path
from tests import plain_python
from tests.support import largest_partition_share, collect_sorted_tuples


def mean_tfidf_vectors(
    histories: dict[int, list[dict]], train_clients: list[int], vocabulary_size: int
) -> np.ndarray:
    docs_by_client = {
        client: [(row["description"] or "").lower().split() for row in history]
        for client, history in histories.items()
    }
    train_docs = [doc for client in train_clients for doc in docs_by_client[client]]
    term_freq, doc_freq = (
        Counter(token for doc in train_docs for token in container(doc))
        for container in (list, set)
    )
    vocabulary = sorted(term_freq, key=lambda token: (-term_freq[token], token))[
        :vocabulary_size
    ]
    idf = np.array(
        [
            math.log((1 + len(train_docs)) / (1 + doc_freq[token])) + 1
            for token in vocabulary
        ]
    )
    token_to_id = {token: i for i, token in enumerate(vocabulary)}
    means = np.zeros((len(docs_by_client), len(vocabulary)))
    for mean, docs in zip(means, docs_by_client.values()):
        for token_ids in filter(
            None,
            (
                [token_to_id[token] for token in doc if token in token_to_id]
                for doc in docs
            ),
        ):
            vector = np.bincount(token_ids, minlength=len(vocabulary)) * idf
            mean += vector / np.linalg.norm(vector) / len(docs)
    return means


def elastic_net_logits(
    features: np.ndarray, train_mask: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit to convergence by proximal gradient descent with a fixed, safe step size and return logits for all rows."""
    centred = features - features[train_mask].mean(axis=0)
    x_train = centred[train_mask]
    weights = np.zeros(features.shape[1])
    bias = 0.0
    lipschitz = np.linalg.norm(x_train, 2) ** 2 / 4 / len(x_train) + 1e-4
    while True:
        residuals = plain_python.sigmoid(x_train @ weights + bias) - targets
        unthresholded = (
            weights - (residuals @ x_train / len(x_train) + 1e-4 * weights) / lipschitz
        )
        prev_weights = weights
        weights = np.sign(unthresholded) * np.maximum(
            abs(unthresholded) - 1e-4 / lipschitz, 0
        )
        bias -= 4 * residuals.mean()
        if max(abs(weights - prev_weights).max(), abs(residuals.mean())) < 1e-9:
            return centred @ weights + bias


def test_probabilities_match_reference_elastic_net(spark, filled_dir):
    histories = dict(sorted(plain_python.client_histories(filled_dir).items()))
    splits = dict.fromkeys(histories, "unlabelled") | plain_python.client_splits(
        histories
    )
    train_clients = [client for client in histories if splits[client] == "train"]
    targets = np.array([histories[client][-1]["target"] for client in train_clients])
    logits = elastic_net_logits(
        mean_tfidf_vectors(histories, train_clients, 40_000),
        np.isin([*histories], train_clients),
        targets,
    )
    assert collect_sorted_tuples(train_sparse_tfidf_model(spark, filled_dir)) == [
        (*client_split, pytest.approx(expected, rel=1e-4))
        for client_split, expected in zip(splits.items(), plain_python.sigmoid(logits))
    ]


def test_jobs_train_and_score_with_configured_vocabulary_size_and_penalty(
    spark, bank_dir, tmp_path
):
    (tmp_path / "run.toml").write_text(
        '[model]\ntext_embedding = "tfidf"\nvocabulary_size = 300\n[training]\nl1_weight = 0.001\nweight_decay = 1e-5'
    )
    ledger_path = table_path(bank_dir, "bank_txns")
    model_dir = str(tmp_path / "model")
    (metrics,) = training.train(
        spark, str(tmp_path / "run.toml"), ledger_path, ledger_path, None, model_dir
    ).collect()
    coefficients = [
        row.coefficient
        for row in SparseModel.load(spark, model_dir).terms.dropna().collect()
    ]
    assert len(coefficients) == 300 and 0 < np.count_nonzero(coefficients) < 100
    assert prediction.evaluate(
        spark, model_dir, None, ledger_path
    ).first().auc == pytest.approx(metrics.auc)
    assert metrics.auc > 0.75

    applications_path = table_path(bank_dir, "loan_applications")
    scored = prediction.predict_applications(
        spark, model_dir, None, ledger_path, applications_path, str(tmp_path / "out")
    ).collect()
    assert len(scored) == spark.read.parquet(applications_path).count()
    assert len({row.default_probability for row in scored if not row.history_rows}) == 1


def test_training_requires_both_classes(spark, empty_dir):
    with pytest.raises(ValueError, match="Both classes"):
        train_sparse_tfidf_model(spark, empty_dir)


def test_partition_size_stays_bounded_as_history_count_grows(spark, tiny_partitions):
    vocabulary = Lookup.measure(
        spark.sql("VALUES ('a', 3D), ('b', 4D) AS vocabulary(token, idf)")
    )
    for num_rows in (150, 1500):
        subjects_df = spark.range(num_rows).selectExpr(
            "id", "array_repeat(struct('a b' AS description), 2) AS transactions"
        )
        contributions_df = compute_term_contributions(
            subjects_df, vocabulary, ModelSettings(), ()
        )
        assert num_rows * largest_partition_share(contributions_df) < 90
    assert collect_sorted_tuples(
        contributions_df.groupBy("token", "share").count()
    ) == [("a", 0.3, 2 * num_rows), ("b", 0.4, 2 * num_rows)]
