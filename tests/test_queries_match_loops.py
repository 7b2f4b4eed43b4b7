"""Check reporting and reshaping queries against Python references on edge-case data, independently of their SQL."""

import math
import re
from collections import Counter
from itertools import batched
from statistics import fmean, pstdev

import numpy as np
import pytest

from duecast.plans import evaluation, examples, features, histories, sampling, text
from tests import plain_python
from tests.plain_python import (
    auc,
    exact_quantile_edges,
    group_by,
    is_finite,
    read_rows,
    tokens,
)


@pytest.fixture
def table(awkward_dir):
    return lambda name: read_rows(awkward_dir, name)


@pytest.fixture
def check(spark, awkward_dir):
    """Return a function that compares query output with an expected mapping of keys to values.

    ``key_cols`` and ``value_cols`` are space-separated column names.
    """

    def assert_query_matches(
        query, key_cols: str, value_cols: str, expected: dict
    ) -> None:
        rows_by_key = {
            tuple(row[name] for name in key_cols.split()): row
            for row in query(spark, awkward_dir).collect()
        }
        expected = {
            key if isinstance(key, tuple) else (key,): value
            for key, value in expected.items()
        }
        assert rows_by_key and set(rows_by_key) == set(expected)
        for key, expected_values in expected.items():
            for name, value in zip(value_cols.split(), expected_values, strict=True):
                actual, value = (
                    np.array(x, dtype=float) for x in (rows_by_key[key][name], value)
                )
                np.testing.assert_allclose(
                    actual,
                    value,
                    rtol=1e-6,
                    atol=1e-7,
                    err_msg=f"{name} of {key}",
                    strict=True,
                )

    return assert_query_matches


@pytest.fixture
def embed(table):
    vectors = {row["token"]: row["vector"] for row in table("word_vectors")}

    def mean_vector(description: str | None) -> np.ndarray:
        return np.mean(
            [vectors[word] for word in tokens(description) if word in vectors]
            or [[0] * 50],
            axis=0,
        )

    return mean_vector


def cleaned_tokens(description: str | None) -> list[str]:
    return list(
        filter(
            None, (re.sub("[^а-яa-z0-9]", "", token) for token in tokens(description))
        )
    )


def group_by_model(rows: list[dict], score_col: str = "score") -> dict[str, list[dict]]:
    return group_by(
        [row for row in rows if is_finite(row[score_col]) and row["target"] in (0, 1)],
        lambda row: row["model_name"],
    )


def column(rows: list[dict], name: str) -> list:
    return [row[name] for row in rows]


def gini(rows: list[dict]) -> float | None:
    return (
        2 * auc(column(rows, "score"), column(rows, "target")) - 1
        if len(set(column(rows, "target"))) == 2
        else None
    )


def group_by_decile(rows: list, value_fn) -> dict[int, list]:
    edges = exact_quantile_edges(list(map(value_fn, rows)))[1:-1]
    return group_by(rows, lambda row: sum(edge < value_fn(row) for edge in edges))


def validation_metrics_by_run(table) -> dict[int, list[dict]]:
    entries = sorted(table("metric_log"), key=lambda row: row["entry_id"])
    return group_by(
        [row for row in entries if (row["stage"], row["metric"]) == ("val", "gini")],
        lambda row: row["run_id"],
    )


def test_score_summaries_curves_and_deciles(check, table):
    summary, curves, deciles = {}, {}, {}
    for model, rows in group_by(
        table("score_log"), lambda row: row["model_name"]
    ).items():
        scores = list(filter(is_finite, column(rows, "score")))
        summary[model] = (
            len(scores),
            len(rows) - len(scores),
            *(
                agg_fn(scores) if scores else None
                for agg_fn in (fmean, pstdev, min, max)
            ),
        )
    for model, rows in group_by_model(table("score_log")).items():
        totals = Counter(column(rows, "target"))
        for threshold in column(rows, "score"):
            counts_above = Counter(
                row["target"] for row in rows if row["score"] >= threshold
            )
            rates = [
                counts_above[label] / totals[label] if totals[label] else None
                for label in (1, 0)
            ]
            curves[model, threshold] = (
                counts_above[1],
                counts_above[0],
                *rates,
                counts_above[1] / counts_above.total(),
            )
        for bucket, group in group_by_decile(rows, lambda row: row["score"]).items():
            deciles[model, bucket] = (
                len(group),
                fmean(column(group, "target")),
                fmean(column(group, "score")),
            )
    check(
        evaluation.prediction_summary,
        "model_name",
        "score_count missing_count mean_score std_score min_score max_score",
        summary,
    )
    check(
        evaluation.threshold_curves,
        "model_name threshold",
        "tp fp tpr fpr precision_value",
        curves,
    )
    check(
        evaluation.default_rate_by_score_bucket,
        "model_name bucket",
        "row_count default_rate mean_score",
        deciles,
    )


def test_log_loss_and_imbalance_losses(check, table):
    log_losses, imbalance_losses = {}, {}
    for model, rows in group_by_model(table("score_log"), "logit").items():
        logits, targets = (np.array(column(rows, name)) for name in ("logit", "target"))
        weights = np.array(
            [weight if is_finite(weight) else 1 for weight in column(rows, "weight")]
        )
        losses = np.logaddexp(0, np.where(targets, -logits, logits))
        log_losses[model] = (
            losses.mean(),
            losses.mean() * weights.mean(),
            losses @ weights / weights.sum() if weights.sum() else None,
        )
        pos_weight = (1 - targets).sum() / targets.sum() if targets.any() else None
        focal = np.where(targets, 0.25, 0.75) * (1 - np.exp(-losses)) ** 2 * losses
        imbalance_losses[model] = (
            focal.mean(),
            pos_weight,
            (
                None
                if pos_weight is None
                else (losses * np.where(targets, pos_weight, 1)).mean()
            ),
        )
    check(
        evaluation.log_loss,
        "model_name",
        "plain_loss scaled_loss weighted_loss",
        log_losses,
    )
    check(
        evaluation.imbalance_losses,
        "model_name",
        "focal_loss pos_weight pos_weighted_loss",
        imbalance_losses,
    )


def test_gini_by_segment_and_by_period(check, table):
    valid_rows = [
        row for rows in group_by_model(table("score_log")).values() for row in rows
    ]
    segments = {
        row["application_id"]: (
            row["product"],
            row["applied_at"] and row["applied_at"].year,
        )
        for row in table("loan_applications")
    }
    matched_rows = [row for row in valid_rows if row["application_id"] in segments]
    by_segment = group_by(
        matched_rows, lambda row: (row["model_name"], *segments[row["application_id"]])
    )
    expected = {
        key: (sum(column(rows, "target")), gini(rows))
        for key, rows in by_segment.items()
    }
    check(
        evaluation.gini_by_segment,
        "model_name product applied_year",
        "positives gini",
        expected,
    )

    dated_rows = [row for row in valid_rows if row["scored_at"]]
    upper_median = sorted(column(dated_rows, "scored_at"))[len(dated_rows) // 2]
    by_period = group_by(
        dated_rows,
        lambda row: (
            row["model_name"],
            "before" if row["scored_at"] < upper_median else "after",
        ),
    )
    expected = {
        key: (len(rows), fmean(column(rows, "target")), gini(rows))
        for key, rows in by_period.items()
    }
    check(
        evaluation.out_of_time_backtest,
        "model_name side",
        "row_count default_rate gini",
        expected,
    )


def test_best_epochs_and_configurations(check, table):
    runs = {row["run_id"]: row for row in table("training_runs")}
    early_stopping = {}
    max_gini = {}
    for run_id, entries in validation_metrics_by_run(table).items():
        patience = max(runs.get(run_id, {}).get("patience") or 0, 0) or 10
        best, num_evals = (0, None, -math.inf), 0
        while num_evals < len(entries) and num_evals - best[0] < patience:
            entry = entries[num_evals]
            num_evals = num_evals + 1
            if is_finite(entry["metric_value"]) and entry["metric_value"] > best[2]:
                best = num_evals, entry["epoch"], entry["metric_value"]
        early_stopping[run_id] = (
            patience,
            num_evals - best[0] == patience,
            num_evals,
            *(best if best[0] else [None] * 3),
        )
        max_gini[run_id] = max(
            filter(is_finite, column(entries, "metric_value")), default=None
        )
    check(
        evaluation.best_epoch,
        "run_id",
        "patience stopped_early validations_used best_validation best_epoch best_gini",
        early_stopping,
    )

    config_cols = "rnn_type hidden_size optimizer scheduler"
    expected = {}
    for key, run_ids in group_by(
        sorted(runs),
        lambda run_id: tuple(runs[run_id][name] for name in config_cols.split()),
    ).items():
        scored_runs = [run_id for run_id in run_ids if max_gini.get(run_id) is not None]
        expected[key] = (
            len(run_ids),
            fmean(map(max_gini.get, scored_runs)) if scored_runs else None,
            max(scored_runs, key=max_gini.get, default=None),
        )
    check(
        evaluation.compare_configurations,
        config_cols,
        "run_count mean_gini top_run_id",
        expected,
    )


def test_conforming_truncation_and_padding(check, table):
    rows = sorted(table("prepared_examples"), key=lambda row: row["example_id"])
    sequences = {row["example_id"]: row["steps"] or [] for row in rows}

    def pad_sequence(steps: list, size: int) -> tuple:
        return (
            steps + [[0] * 4] * (size - len(steps)),
            [i < len(steps) for i in range(size)],
            len(steps),
        )

    conformed = {
        row["example_id"]: (
            row["steps"],
            1 if row["stated_length"] is None else row["stated_length"],
            row["weight"] or 1,
        )
        for row in rows
        if None not in (row["steps"], row["target"])
    }
    check(examples.conform_examples, "example_id", "steps seq_length weight", conformed)
    truncated = {
        example_id: (steps[-550:], len(steps[:-550]))
        for example_id, steps in sequences.items()
    }
    check(examples.truncate_sequences, "example_id", "steps dropped_steps", truncated)
    check(
        examples.pad_fixed,
        "example_id",
        "steps mask seq_length",
        {
            example_id: pad_sequence(steps, 550)
            for example_id, (steps, _) in truncated.items()
        },
    )
    padded_batches = {
        (example_id, batch_id, batch_pos): pad_sequence(
            steps, max(len(sequence) for _, sequence in batch)
        )
        for batch_id, batch in enumerate(batched(sequences.items(), 256))
        for batch_pos, (example_id, steps) in enumerate(batch)
    }
    check(
        examples.pad_variable,
        "example_id batch_id batch_pos",
        "steps mask seq_length",
        padded_batches,
    )


def test_batch_counts_and_padding_waste(check, table):
    lengths = [
        len(row["steps"] or [])
        for row in sorted(table("prepared_examples"), key=lambda row: row["example_id"])
    ]
    edges = exact_quantile_edges(lengths)
    buckets = group_by(
        lengths, lambda length: (sum(edge < length for edge in edges) - 1) % 10
    )
    counts = {
        (size, bucket): divmod(len(buckets[bucket]), size)
        for size in (64, 128)
        for bucket in range(10)
    }
    check(
        examples.count_batches,
        "batch_size bucket",
        "full_batches leftover_examples",
        counts,
    )

    def compute_padding_stats(groups) -> tuple:
        batches = [batch for group in groups for batch in batched(group, 128)]
        return (
            len(batches),
            sum(max(batch) * len(batch) - sum(batch) for batch in batches),
            0,
        )

    fixed_stats = math.ceil(len(lengths) / 128), *(
        sum(max(sign * (550 - length), 0) for length in lengths) for sign in (1, -1)
    )
    waste = {
        "fixed": fixed_stats,
        "variable": compute_padding_stats([lengths]),
        "bucket": compute_padding_stats(buckets.values()),
    }
    check(
        examples.padding_waste, "pad_mode", "batch_count padding_steps cut_steps", waste
    )


def test_application_examples(check, embed, awkward_dir):
    category_codes = {name: {} for name in ("product", "home_region", "employer")}
    expected = {}
    for application, rows in plain_python.application_histories(awkward_dir):
        offer_features = (
            application["applied_at"].month - 1 if application["applied_at"] else 0
        ), min(len(rows) // 50, 10)
        encoded = [
            codes.setdefault(application[name], len(codes))
            for name, codes in category_codes.items()
        ]
        expected[application["application_id"]] = (
            list(map(embed, column(rows, "description") or [None])),
            encoded,
            offer_features,
        )
    check(
        examples.assemble_application_examples,
        "application_id",
        "steps categorical_features offer_features",
        expected,
    )


def test_client_examples(check, table, awkward_dir):
    rows = table("bank_txns")
    vectors = {row["token"]: row["vector"] for row in table("word_vectors")}
    doc_freq = Counter(
        token for row in rows for token in set(tokens(row["description"]))
    )
    channels = list(
        dict.fromkeys(
            row["channel"] for row in sorted(rows, key=lambda row: row["txn_id"])
        )
    )

    def embed_tfidf(description: str | None) -> np.ndarray:
        known_words = [word for word in tokens(description) if word in vectors]
        weights = [
            math.log((1 + len(rows)) / (1 + doc_freq[word])) + 1 for word in known_words
        ]
        return (
            np.average([vectors[word] for word in known_words], 0, weights)
            if known_words
            else np.zeros(50)
        )

    expected = {}
    for client_id, history in plain_python.client_histories(awkward_dir).items():
        steps = list(map(embed_tfidf, column(history, "description")))
        last_txn = history[-1]
        offer_features = (
            last_txn["txn_date"].month - 1 if last_txn["txn_date"] else 0
        ), min(len(history) // 50, 10)
        expected[client_id] = (
            steps,
            [channels.index(last_txn["channel"])],
            offer_features,
        )
    check(
        examples.assemble_client_examples,
        "client_id",
        "steps categorical_features offer_features",
        expected,
    )


def test_normalized_steps(check, table):
    rows = table("prepared_examples")
    steps = np.array([step for row in rows for step in row["steps"] or []])
    mean = steps.mean(axis=0)
    std = np.where(np.ptp(steps, axis=0), steps.std(axis=0), 1)
    expected = {
        row["example_id"]: [row["steps"] and (row["steps"] - mean) / std]
        for row in rows
    }
    check(features.normalize_steps, "example_id", "steps", expected)


def test_entity_embeddings_are_appended_to_text_embedding(check, embed, table):
    entities_by_feature = group_by(table("entity_vectors"), lambda row: row["feature"])
    expected = {}

    def lookup_entity(feature: str, category: str | None) -> dict:
        return min(
            entities_by_feature[feature],
            key=lambda row: (row["category"] != category, row["code"] != 0),
        )

    for row in table("bank_txns"):
        flag = lookup_entity(
            "send_flag", "unknown" if row["send_flag"] is None else row["send_flag"]
        )
        channel = lookup_entity("channel", row["channel"])
        expected[row["txn_id"]] = (
            flag["code"],
            channel["code"],
            [
                *embed(row["description"]),
                *flag["vector"],
                *channel["vector"],
            ],
        )
    check(text.entity_embed, "txn_id", "flag_code channel_code embedding", expected)


def test_tfidf_and_vocabulary_coverage(check, table):
    rows = table("bank_txns")
    vocab = set(column(table("word_vectors"), "token"))
    tfidf = {}
    coverage = {}
    doc_freq = Counter(
        token for row in rows for token in set(tokens(row["description"]))
    )
    for row in rows:
        term_freq = Counter(tokens(row["description"]))
        raw_tfidf = {
            token: count * (math.log((1 + len(rows)) / (1 + doc_freq[token])) + 1)
            for token, count in term_freq.items()
        }
        tfidf |= {
            (row["txn_id"], token): (
                term_freq[token],
                raw_tfidf[token] / math.hypot(*raw_tfidf.values()),
            )
            for token in term_freq
        }
    check(text.tfidf_descriptions, "txn_id token", "term_count tfidf", tfidf)

    for month, txns in group_by(
        rows, lambda row: row["txn_date"] and row["txn_date"].date().replace(day=1)
    ).items():
        for variant, tokenize in (("lowered", tokens), ("cleaned", cleaned_tokens)):
            docs = list(map(tokenize, column(txns, "description")))
            all_tokens = [token for doc in docs for token in doc]
            coverage[variant, month] = (
                len(all_tokens),
                sum(token in vocab for token in all_tokens),
                len(set(all_tokens) - vocab),
                sum(map(vocab.isdisjoint, docs)),
            )
    check(
        text.vocabulary_coverage,
        "variant txn_month",
        "token_count known_count unknown_distinct zero_rows",
        coverage,
    )


def test_class_counts_and_default_rates(check, table, awkward_dir):
    applications = sorted(
        table("loan_applications"),
        key=lambda row: plain_python.time_sort_key(
            row["applied_at"], row["application_id"]
        ),
    )
    splits = plain_python.assign_split_names(len(applications))
    class_counts = Counter(
        (split, target if target == target else None)
        for split, target in zip(splits, column(applications, "target"))
    )
    expected = {
        ("class", *key): (count, count / splits.count(key[0]))
        for key, count in class_counts.items()
    }
    expected |= {
        ("split", split, None): (count, count / len(splits))
        for split, count in Counter(splits).items()
    }
    check(
        sampling.class_distribution,
        "scope split target",
        "row_count share",
        expected | {("all", None, None): (len(splits), 1)},
    )

    rates = {}
    for bucket, group in group_by_decile(
        list(plain_python.client_histories(awkward_dir).values()), len
    ).items():
        labels = [
            history[-1]["target"]
            for history in group
            if history[-1]["target"] in (0, 1)
        ]
        rates[bucket] = len(group), len(labels), fmean(labels) if labels else None
    check(
        histories.default_rate_by_history_length,
        "bucket",
        "client_count labelled default_rate",
        rates,
    )
