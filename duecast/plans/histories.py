"""Queries for the transaction histories of clients and loan applications."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions.dates import age_days, month_start, timestamp
from duecast.functions.missing import is_labelled
from duecast.jobs.histories import HistoryStore, prepare_histories
from duecast.operators import buckets
from duecast.operators.histories import MAX_LENGTH
from duecast.operators.prior_history import with_prior_transactions
from duecast.operators.transactions import (
    MIN_TRANSACTIONS,
    get_last_transactions,
    count_rows_per_client,
)
from duecast.runtime import materialize, work_folder
from duecast.sources.outputs import publish
from duecast.sources.tables import read_table, table_path

REFRESH_FROM = date(2024, 7, 1)


def prepare_client_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save one time-ordered, labelled history per active client."""
    return prepare_histories(
        spark, table_path(data_dir, "bank_txns"), work_folder(spark, "histories")
    )


def bucket_history_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active client's history length decile with its bounds, and save the edges."""
    counts = count_rows_per_client(read_table(spark, data_dir, "bank_txns"))
    clients = materialize(
        counts.filter(F.col("row_count") >= MIN_TRANSACTIONS).select(
            "client_id", _seq_length()
        )
    )
    edges = buckets.fit_discrete_edges(clients, "seq_length")
    publish(
        buckets.edges_to_table(spark, {"seq_length": edges}),
        work_folder(spark, "length-edges"),
    )
    bounds = F.lit(edges).cast("array<double>")
    bucket = F.col("bucket")
    return clients.withColumn(
        "bucket", buckets.bucket_index("seq_length", edges)
    ).withColumns(
        {"lower_edge": F.get(bounds, bucket), "upper_edge": F.get(bounds, bucket + 1)}
    )


def default_rate_by_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for each history length decile."""
    last_transactions = get_last_transactions(
        read_table(spark, data_dir, "bank_txns"), MIN_TRANSACTIONS
    )
    clients = materialize(last_transactions.select("target", _seq_length()))
    bucket = buckets.bucket_index(
        "seq_length", buckets.fit_discrete_edges(clients, "seq_length")
    )
    return (
        clients.groupBy(bucket.alias("bucket"))
        .agg(
            F.count("*").alias("client_count"),
            F.min("seq_length").alias("min_length"),
            F.max("seq_length").alias("max_length"),
            F.count_if(is_labelled()).alias("labelled"),
            F.count_if(F.col("target") == 1).alias("defaults"),
        )
        .withColumn("default_rate", F.try_divide("defaults", "labelled"))
    )


def application_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's prior transactions and their ages in days at application time."""
    applications = read_table(spark, data_dir, "loan_applications")
    histories = with_prior_transactions(
        applications.select("application_id", "client_id", "applied_at"),
        read_table(spark, data_dir, "bank_txns"),
    )
    days_before = F.transform(
        "transactions.txn_date",
        lambda txn_date: age_days(txn_date, "applied_at").cast("int"),
    )
    return histories.select(
        "application_id",
        "client_id",
        F.array_size("transactions").alias("seq_length"),
        F.col("transactions.txn_id").alias("txn_ids"),
        days_before.alias("days_before"),
    )


def refresh_client_histories(
    spark: SparkSession, data_dir: str, since: date = REFRESH_FROM
) -> DataFrame:
    """Build histories from rows loaded before ``since``, upsert the rest, and return each client's merge outcome."""
    transactions = read_table(spark, data_dir, "bank_txns")
    is_new = F.col("loaded_at") >= timestamp(since)
    store = HistoryStore(spark, work_folder(spark, "history-store"))
    store.merge(transactions.filter(~is_new), f"before-{since}")
    store.merge(transactions.filter(is_new), f"since-{since}")
    return store.outcomes(f"since-{since}").select(
        "client_id",
        F.col("transactions.txn_id").alias("txn_ids"),
        "seq_length",
        "target",
        "outcome",
    )


def merge_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest month's loads into a store of all earlier loads, and return the affected active clients.

    This is a small incremental load into a large store; it reads and writes only the affected clients.
    """
    transactions = read_table(spark, data_dir, "bank_txns")
    load_month = month_start("loaded_at")
    is_latest = load_month == F.lit(transactions.agg(F.max(load_month)).first()[0])
    store = HistoryStore(spark, work_folder(spark, "history-store"))
    store.merge(transactions.filter(~is_latest), "earlier")
    store.merge(transactions.filter(is_latest), "latest")
    return store.histories(touched_by="latest").selectExpr(
        "client_id",
        "rows_seen",
        "transactions.txn_id AS txn_ids",
        "last_date",
        "target",
    )


def _seq_length() -> Column:
    return F.least("row_count", F.lit(MAX_LENGTH)).cast("int").alias("seq_length")
