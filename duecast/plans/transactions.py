"""Cleaning, filtering and profiling the raw tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duecast.operators import histories, profiling, transactions
from duecast.runtime import run_concurrently
from duecast.sources.tables import read_table, table_path

RECORD_COLUMNS = [
    "txn_id",
    "client_id",
    "txn_date",
    "description",
    "amount",
    "send_flag",
    "target",
]
NUMERIC_COLUMNS = [
    "amount",
    "requested_amount",
    "term_months",
    "monthly_income",
    "filing_fee",
    "target",
]


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize transactions: lowercase descriptions, fill missing send flags, and replace NaN with null."""
    return transactions.normalize(read_table(spark, data_dir, "bank_txns")).select(
        RECORD_COLUMNS
    )


def filter_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for clients with at least nine transactions, the minimum required for scoring."""
    ledger = read_table(spark, data_dir, "bank_txns")
    return transactions.keep_active_clients(ledger.select(RECORD_COLUMNS))


def last_n_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's latest 550 transactions, one per row, numbered in chronological order."""
    steps = histories.get_numbered_steps(read_table(spark, data_dir, "bank_txns"))
    return steps.select("client_id", "step_no", "txn_id", "txn_date", "amount")


def latest_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's label, taken from the target of their latest transaction."""
    return transactions.get_last_transactions(
        read_table(spark, data_dir, "bank_txns")
    ).drop("row_count")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table size, data types, missing values and duplicate rows for transactions and applications."""
    return _union_input_table_reports(spark, data_dir, profiling.quality_report)


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, range and exact quartiles of the numeric input columns."""
    return _union_input_table_reports(
        spark, data_dir, partial(profiling.column_statistics, columns=NUMERIC_COLUMNS)
    )


def approx_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct client and description counts and amount quartiles per month using sketches."""
    return profiling.monthly_profile(read_table(spark, data_dir, "bank_txns"))


def _union_input_table_reports(
    spark: SparkSession, data_dir: str, report_fn: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    def build_report(table_name: str) -> DataFrame:
        return report_fn(
            spark.read.parquet(table_path(data_dir, table_name)), table_name
        )

    reports = run_concurrently(
        spark,
        [partial(build_report, name) for name in ("bank_txns", "loan_applications")],
    )
    return reports[0].union(reports[1])
