"""Evaluation queries for production models and their training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.jobs.metric_history import export_history
from duecast.operators import metrics, run_logs
from duecast.operators.joins import Lookup
from duecast.operators.splits import split_by_date
from duecast.runtime import work_folder
from duecast.sources.tables import read_table, table_path

BY_MODEL = ["model_name"]
RUN_SETTINGS = ["rnn_type", "hidden_size", "optimizer", "scheduler"]
MAIN_SERIES = [
    ("train", "loss"),
    ("val", "loss"),
    ("val", "accuracy"),
    ("val", "auc"),
    ("val", "gini"),
    ("val", "f1"),
]


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of each model's predicted probabilities."""
    return (
        read_table(spark, data_dir, "score_log")
        .groupBy(BY_MODEL)
        .agg(*metrics.score_summary())
    )


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1 at threshold 0.5."""
    return metrics.threshold_metrics(read_table(spark, data_dir, "score_log"), BY_MODEL)


def roc_auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and Gini coefficient."""
    metrics_df = metrics.ranking_metrics(
        read_table(spark, data_dir, "score_log"), BY_MODEL
    )
    return metrics_df.select("model_name", "positives", "negatives", "auc", "gini")


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Kolmogorov-Smirnov statistic (defaulters vs. non-defaulters) and its threshold."""
    metrics_df = metrics.ranking_metrics(
        read_table(spark, data_dir, "score_log"), BY_MODEL
    )
    return metrics_df.selectExpr("model_name", "ks", "ks_threshold AS threshold")


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC, Gini and KS in a single pass."""
    return metrics.sketch_ranking_metrics(
        read_table(spark, data_dir, "score_log"), BY_MODEL
    )


def threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return metrics.threshold_curves(read_table(spark, data_dir, "score_log"), BY_MODEL)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cross-entropy: unweighted, scaled by the mean weight, and sample-weighted."""
    return metrics.log_losses(read_table(spark, data_dir, "score_log"), BY_MODEL)


def imbalance_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's focal loss and positive-weighted cross-entropy."""
    return metrics.imbalance_losses(read_table(spark, data_dir, "score_log"), BY_MODEL)


def default_rate_by_score_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates in each model's score deciles."""
    return metrics.calibration_table(read_table(spark, data_dir, "score_log"), BY_MODEL)


def gini_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC and Gini by loan product and application year."""
    segments_df = read_table(spark, data_dir, "loan_applications").select(
        "application_id", "product", F.year("applied_at").alias("applied_year")
    )
    scores_df = metrics.filter_valid_scores(read_table(spark, data_dir, "score_log"))
    group_by = ["model_name", "product", "applied_year"]
    metrics_df = metrics.ranking_metrics(
        Lookup.measure(segments_df).join(scores_df, ["application_id"], "inner"),
        group_by,
    )
    return metrics_df.select(*group_by, "positives", "negatives", "auc", "gini")


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's ranking metrics before and after the median scoring time."""
    split_df = split_by_date(
        metrics.filter_valid_scores(read_table(spark, data_dir, "score_log")),
        "scored_at",
    )
    return metrics.ranking_metrics(split_df, ["model_name", "side"]).selectExpr(
        "model_name",
        "side",
        "positives + negatives AS row_count",
        "positives / (positives + negatives) AS default_rate",
        "mean_score",
        "gini",
        "ks",
    )


def export_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every run's metrics as wide CSV, and return the main series per run and epoch."""
    history = export_history(
        spark, table_path(data_dir, "metric_log"), work_folder(spark, "metric-history")
    )
    return history.rows.select(
        "run_id",
        "epoch",
        *[history.series(*series).alias("_".join(series)) for series in MAIN_SERIES]
    )


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping to find each training run's stopping point and best checkpoint."""
    metric_log_df, runs_df = (
        read_table(spark, data_dir, name) for name in ("metric_log", "training_runs")
    )
    return run_logs.replay_early_stopping(metric_log_df, runs_df)


def compare_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hyperparameter configurations by the peak validation Gini of their runs."""
    metric_log_df, runs_df = (
        read_table(spark, data_dir, name) for name in ("metric_log", "training_runs")
    )
    return run_logs.compare_settings(runs_df, metric_log_df, RUN_SETTINGS)
