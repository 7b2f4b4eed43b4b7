import csv
import math
import random

import pytest
from pyspark.sql import functions as F

from duecast.jobs.metric_history import export_history
from duecast.operators import metrics
from duecast.plans import evaluation, evaluation_sql
from duecast.sources.tables import table_path
from tests.plain_python import auc
from tests.support import largest_partition_share, sql_rows

SCHEMA = "score double, target int"


def test_metrics_match_hand_computed_values(spark):
    scored_df = spark.createDataFrame(
        zip([0.9, 0.8, 0.5, 0.5, 0.3, 0.1], [1, 0, 1, 0, 1, 0]), SCHEMA
    )
    ranking_row = metrics.ranking_metrics(scored_df).first()
    threshold_row = metrics.threshold_metrics(scored_df).first()
    assert (
        ranking_row.auc,
        ranking_row.gini,
        ranking_row.ks,
        ranking_row.ks_threshold,
    ) == pytest.approx((11 / 18, 2 / 9, 1 / 3, 0.9))
    assert threshold_row == pytest.approx((2, 2, 1, 1, 1 / 2, 1 / 2, 2 / 3, 4 / 7))
    single_pass_row = metrics.evaluate_probabilities(scored_df).first()
    assert single_pass_row == pytest.approx((6, 1 / 2, 2 / 3, 4 / 7, 11 / 18, 2 / 9))


def test_both_auc_implementations_match_pairwise_reference(spark):
    rng = random.Random(4)
    scores = [
        rng.choice([0.0, 1.0, 0.5, rng.random(), 0.3 + rng.random() / 1e9])
        for _ in range(3000)
    ]
    targets = [int(rng.random() < 0.2 + score / 2) for score in scores]
    scored_df = spark.createDataFrame(zip(scores, targets), SCHEMA)
    scaled_df = scored_df.withColumn("score", F.col("score") * 64)
    expected = pytest.approx(auc(scores, targets), abs=1e-12)
    assert metrics.evaluate_probabilities(scored_df).first().auc == expected
    assert metrics.ranking_metrics(scaled_df).first().auc == expected


def test_metrics_with_no_valid_rows(spark):
    invalid_df = spark.createDataFrame([(math.nan, 1), (0.5, 2)], SCHEMA)
    assert tuple(metrics.evaluate_probabilities(invalid_df).first()) == (
        0,
        None,
        0.0,
        0.0,
        None,
        None,
    )
    assert metrics.ranking_metrics(invalid_df).first().auc is None


def test_approx_ranking_metrics_are_within_tolerance(spark, any_dir):
    approx_by_model = {
        row.model_name: row
        for row in evaluation.approx_ranking_metrics(spark, any_dir).collect()
    }
    exact_sql = f"FROM ({evaluation_sql.ROC_AUC_GINI}) JOIN ({evaluation_sql.KS_STATISTIC}) USING (model_name)"
    exact_rows = sql_rows(exact_sql, any_dir)
    assert len(approx_by_model) == len(exact_rows)
    for expected in exact_rows:
        estimate = approx_by_model[expected["model_name"]]
        assert (estimate.positives, estimate.negatives) == (
            expected["positives"],
            expected["negatives"],
        )
        assert (estimate.auc, estimate.ks) == pytest.approx(
            (expected["auc"], expected["ks"]), abs=0.0012
        )


@pytest.mark.parametrize(
    ("stage", "series"),
    [
        (None, ["Val/gini", "test/f0.5", "train/loss", "val/f1", "val/gini (2)"]),
        ("train", ["train/loss"]),
    ],
)
def test_exported_history_has_one_column_per_series(
    spark, awkward_dir, tmp_path, stage, series
):
    export_history(spark, table_path(awkward_dir, "metric_log"), str(tmp_path), stage)
    with next(tmp_path.glob("*/*.csv")).open() as file:
        assert next(csv.reader(file)) == ["run_id", "epoch", *series]


def test_nearly_equal_scores_are_distributed_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", False)
    scored_df = spark.range(320_000).selectExpr(
        "0.3 + id / 1e12 AS score", "int(id >= 300000) AS target"
    )
    assert (
        largest_partition_share(
            metrics.aggregate_by_score(scored_df, (), metrics.MIN_EVALUATION_RANGE)
        )
        < 0.4
    )
    assert metrics.evaluate_probabilities(scored_df).first().auc == 1
