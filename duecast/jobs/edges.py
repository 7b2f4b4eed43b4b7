"""Fit and save bucket edges for application histories, and apply them to later applications."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions.dates import timestamp
from duecast.operators import buckets
from duecast.operators.prior_history import with_prior_transactions
from duecast.operators.transactions import standardize_columns
from duecast.sources.files import read_data, read_parquet
from duecast.sources.outputs import publish


def save_edges(
    spark: SparkSession,
    applications: str,
    data: str,
    output: str,
    before: date | str | None = None,
) -> DataFrame:
    """Fit and save decile edges for transaction amount and age from application histories.

    If ``before`` is set, only applications submitted before that date are used.
    """
    applications_df = _requests(spark, applications)
    train_df = (
        applications_df
        if before is None
        else applications_df.filter(F.col("applied_at") < timestamp(before))
    )
    edges = buckets.fit_history_edges(
        _build_histories(train_df, read_data(spark, data)), "applied_at"
    )
    return publish(buckets.edges_to_table(spark, edges), output)


def bucket_histories(
    spark: SparkSession, edges: str, applications: str, data: str, output: str
) -> DataFrame:
    """Bucketize each application's history using saved edges and write the result, oldest entry first.

    Saved features that are missing from the input are skipped.
    """
    transactions = read_data(spark, data)
    feature_columns = buckets.history_feature_columns("applied_at")
    if "amount" not in transactions.columns:
        del feature_columns["amount"]
    histories = _build_histories(_requests(spark, applications), transactions)
    features_df = histories.withColumns(feature_columns).select(
        "application_id", *feature_columns
    )
    saved_edges = buckets.edges_from_table(
        read_parquet(spark, edges), buckets.HISTORY_FEATURES
    )
    return publish(
        buckets.apply_buckets(features_df, saved_edges).drop(*feature_columns), output
    )


def _requests(spark: SparkSession, applications: str) -> DataFrame:
    applied_at = F.col("applied_at").cast("timestamp_ntz")
    return read_data(spark, applications).select(
        "application_id", "client_id", applied_at
    )


def _build_histories(applications_df: DataFrame, transactions: DataFrame) -> DataFrame:
    standardized_df = standardize_columns(
        transactions, required=("client_id", "txn_date")
    )
    return with_prior_transactions(applications_df, standardized_df, ["amount"])
