"""Simple, unoptimized row-by-row reference implementations used to verify the library's results."""

import math
import re
from collections import defaultdict
from datetime import datetime
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def time_sort_key(timestamp: datetime | None, tie_breaker: int) -> tuple:
    return timestamp or datetime.max, tie_breaker


def rows_by_client(data_dir: str) -> dict[int, list[dict]]:
    """Return all transactions for each client, oldest first."""
    sorted_txns = sorted(
        read_rows(data_dir, "bank_txns"),
        key=lambda row: time_sort_key(row["txn_date"], row["txn_id"]),
    )
    txns_by_client = defaultdict(list)
    for row in sorted_txns:
        txns_by_client[row["client_id"]].append(row)
    txns_by_client.pop(None, None)
    return txns_by_client


def client_histories(data_dir: str) -> dict[int, list[dict]]:
    return {
        client_id: rows[-550:]
        for client_id, rows in rows_by_client(data_dir).items()
        if len(rows) >= 9
    }


def application_histories(data_dir: str) -> list[tuple[dict, list[dict]]]:
    """Return each application, ordered by ID, with up to 550 of the client's most recent prior transactions."""
    txns_by_client = rows_by_client(data_dir)
    histories = []
    for application in sorted(
        read_rows(data_dir, "loan_applications"), key=lambda row: row["application_id"]
    ):
        applied_at, client_txns = application["applied_at"], txns_by_client.get(
            application["client_id"], []
        )
        histories.append(
            (
                application,
                [
                    row
                    for row in client_txns
                    if applied_at and row["txn_date"] and row["txn_date"] < applied_at
                ][-550:],
            )
        )
    return histories


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def tokens(text: str | None) -> list[str]:
    """Lowercase the text and split on Unicode whitespace, which, unlike Python's definition, excludes U+001C to U+001F."""
    return re.findall(r"[\S\x1c-\x1f]+", (text or "").lower())


def cleaned(text: str | None) -> str:
    return " ".join(re.sub(r"[^а-яa-z0-9\s]", "", (text or "").lower()).split())


def assign_split_names(num_rows: int) -> list[str]:
    num_train = num_rows * 3 // 5
    num_val = num_rows // 5
    return (
        ["train"] * num_train
        + ["val"] * num_val
        + ["test"] * (num_rows - num_train - num_val)
    )


def client_splits(histories: dict[int, list[dict]]) -> dict[int, str]:
    labelled_clients = [
        client_id
        for client_id, rows in histories.items()
        if rows[-1]["target"] in (0, 1)
    ]
    labelled_clients.sort(
        key=lambda client_id: time_sort_key(
            histories[client_id][-1]["txn_date"], client_id
        )
    )
    return dict(zip(labelled_clients, assign_split_names(len(labelled_clients))))


def exact_quantile_edges(values: list, num_buckets: int = 10) -> list[Fraction]:
    sorted_values = sorted(map(Fraction, values))
    edges = []
    for edge_index in range(num_buckets + 1):
        lower_index, remainder = divmod(
            edge_index * (len(sorted_values) - 1), num_buckets
        )
        step = (
            sorted_values[lower_index + 1] - sorted_values[lower_index]
            if remainder
            else 0
        )
        edges.append(
            sorted_values[lower_index] + step * Fraction(remainder, num_buckets)
        )
    return edges


def auc(scores, targets) -> float:
    scores = np.asarray(scores)
    targets = np.asarray(targets)
    differences = scores[targets == 1][:, None] - scores[targets == 0]
    return float(np.mean((differences > 0) + (differences == 0) / 2))


def sigmoid(value):
    return 1 / (1 + np.exp(-value))


def fit_logistic_newton(features, targets, weights, weight_decay: float) -> np.ndarray:
    """Fit logistic regression with Newton's method and return the coefficients followed by the unregularized intercept."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    normalized_weights = np.asarray(weights) / np.sum(weights)
    penalty = np.append(np.full(design_matrix.shape[1] - 1, weight_decay), 0)
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probs = sigmoid(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ (normalized_weights * (probs - targets))
            + penalty * coefficients
        )
        hessian = design_matrix.T @ (
            design_matrix * (normalized_weights * probs * (1 - probs))[:, None]
        ) + np.diag(penalty)
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


class SavedModel:
    """Run inference on one history at a time using the weights in the ``model_layers`` table."""

    def __init__(self, data_dir: str):
        self._words = {
            row["token"]: np.array(row["vector"])
            for row in read_rows(data_dir, "word_vectors")
        }
        self._layers = {
            row["layer_name"]: (np.array(row["weights"]), np.array(row["bias"]))
            for row in read_rows(data_dir, "model_layers")
        }

    def embedding(self, history: list[dict]) -> np.ndarray:
        state, states = np.zeros(64), []
        for description in [row["description"] for row in history] or [None]:
            word_vectors = [
                self._words[word] for word in tokens(description) if word in self._words
            ]
            input_vector = (
                np.mean(word_vectors, axis=0) if word_vectors else np.zeros(50)
            )
            reset_gate = sigmoid(
                self._apply("xr", input_vector) + self._apply("hr", state)
            )
            update_gate = sigmoid(
                self._apply("xz", input_vector) + self._apply("hz", state)
            )
            candidate = np.tanh(
                self._apply("xn", input_vector) + reset_gate * self._apply("hn", state)
            )
            state = (1 - update_gate) * candidate + update_gate * state
            states.append(state)
        return np.concatenate([np.max(states, axis=0), np.mean(states, axis=0)])

    def probability(self, history: list[dict], timestamp: datetime | None) -> float:
        offer_features = [
            timestamp.month - 1 if timestamp else 0,
            min(len(history) // 50, 10),
        ]
        hidden = np.maximum(
            self._apply("d1", np.append(self.embedding(history), offer_features)), 0
        )
        return float(
            sigmoid(self._apply("d3", np.maximum(self._apply("d2", hidden), 0)))[0]
        )

    def client_probabilities(
        self, histories: dict[int, list[dict]]
    ) -> dict[int, float]:
        return {
            client_id: self.probability(rows, rows[-1]["txn_date"])
            for client_id, rows in histories.items()
        }

    def _apply(self, layer: str, inputs: np.ndarray) -> np.ndarray:
        weights, bias = self._layers[layer]
        return weights @ inputs + bias
