"""Queries for dataset splits, class rebalancing and sample weights."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions.missing import nan_to_null
from duecast.operators import profiling, splits, weights
from duecast.operators.balancing import rebalance
from duecast.operators.transactions import MIN_TRANSACTIONS, get_last_transactions
from duecast.runtime import materialize, work_folder
from duecast.sources.outputs import publish
from duecast.sources.tables import read_table

log = logging.getLogger(__name__)


def split_by_date(
    spark: SparkSession, data_dir: str, cutoff: date | str | None = None
) -> DataFrame:
    """Mark dated transactions as 'before' or 'after' the cutoff, which defaults to their median timestamp."""
    return splits.split_by_date(
        _read_transaction_dates(spark, data_dir), "txn_date", cutoff
    )


def split_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transactions chronologically in an exact 60/20/20 ratio."""
    return splits.split_temporal(
        _read_transaction_dates(spark, data_dir), "txn_date", "txn_id"
    )


def approx_split_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transactions roughly 60/20/20 at two time cutoffs, keeping equal dates in the same split."""
    return splits.split_temporal_approx(
        _read_transaction_dates(spark, data_dir), "txn_date"
    )


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split applications randomly in an exact 60/20/20 ratio."""
    applications = read_table(spark, data_dir, "loan_applications")
    return splits.split_random(applications.select("application_id"), "application_id")


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split applications randomly, stratified by class, and save each split's class counts."""
    applications = read_table(spark, data_dir, "loan_applications").select(
        "application_id", "target"
    )
    assignments = materialize(splits.split_stratified(applications, "application_id"))
    report_dir = work_folder(spark, "class-counts")
    publish(assignments.groupBy("split", "target").count(), report_dir)
    log.info("The class counts of every split are in %s", report_dir)
    return assignments


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications per class in each temporal split to show drift in the default rate."""
    applications = read_table(spark, data_dir, "loan_applications")
    return profiling.class_distribution(
        splits.split_temporal(applications, "applied_at", "application_id")
    )


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance labelled applications by oversampling the minority class to the majority class size."""
    return _rebalance_applications(spark, data_dir, "oversample")


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance labelled applications by undersampling the majority class to the minority class size."""
    return _rebalance_applications(spark, data_dir, "undersample")


def temporal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's age and a recency weight that decays with age toward a floor."""
    weighted = weights.with_recency_weight(
        _read_transaction_dates(spark, data_dir), "txn_date"
    )
    return weighted.selectExpr("txn_id", "age_days", "recency_weight AS weight")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight applications so that every class has the same total weight."""
    applications = read_table(spark, data_dir, "loan_applications")
    weighted = weights.with_class_weight(
        applications.withColumn("target", nan_to_null("target"))
    )
    return weighted.selectExpr("application_id", "target", "class_weight AS weight")


def combined_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the applications' recency and class weights and their 70/30 weighted combination."""
    applications = read_table(spark, data_dir, "loan_applications").dropna(
        subset=["applied_at", "target"]
    )
    weighted = weights.with_sample_weight(
        applications, "combined", "applied_at", scale="row_count"
    )
    return weighted.select("application_id", "recency_weight", "class_weight", "weight")


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one sample weight per weighting method for each active client with a date and a label."""
    last_transactions = get_last_transactions(
        read_table(spark, data_dir, "bank_txns"), MIN_TRANSACTIONS
    )
    clients = materialize(last_transactions.dropna(subset=["last_date", "target"]))
    row_count = clients.count()
    weights_by_method = weights.with_sample_weight(
        clients, "combined", "last_date"
    ).select(
        "client_id",
        *[
            (weights.unit_weight(name) * row_count).cast("float").alias(name)
            for name in weights.METHODS
        ]
    )
    return weights_by_method.unpivot(
        "client_id", list(weights.METHODS), "method", "weight"
    )


def _read_transaction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_txns").select("txn_id", "txn_date")


def _rebalance_applications(
    spark: SparkSession, data_dir: str, method: str
) -> DataFrame:
    applications = read_table(spark, data_dir, "loan_applications").select(
        "application_id", "client_id", "target"
    )
    balanced = rebalance(applications, "application_id", method)
    return balanced.withColumn("target", F.col("target").cast("int"))
