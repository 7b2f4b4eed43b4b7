"""Queries for quantile bucketing, categorical encoding and feature scaling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions.dates import timestamp
from duecast.functions.offers import history_size_bucket, offer_month
from duecast.jobs.edges import bucket_histories, save_edges
from duecast.operators import buckets, categories
from duecast.operators.prior_history import with_prior_transactions
from duecast.operators.scaling import Normalizer
from duecast.runtime import materialize, work_folder
from duecast.sources.outputs import publish
from duecast.sources.tables import read_table, table_path

CATEGORY_COLUMNS = ["product", "home_region", "employer"]
NUMERIC_COLUMNS = ["requested_amount", "term_months", "monthly_income", "filing_fee"]
FIT_BEFORE = date(2024, 1, 1)
SCORING_DATE = date(2024, 7, 1)


def amount_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact decile edges of transaction amounts."""
    edges = buckets.fit_edges(read_table(spark, data_dir, "bank_txns"), ["amount"])
    return buckets.edges_to_table(spark, edges).drop("feature")


def recency_edges(
    spark: SparkSession, data_dir: str, scoring_date: date = SCORING_DATE
) -> DataFrame:
    """Compute exact decile edges of transaction age as of the latest transaction and as of ``scoring_date``."""
    transactions = read_table(spark, data_dir, "bank_txns")
    edges = {
        basis: buckets.fit_discrete_edges(
            transactions, buckets.age_in_days(transactions, "txn_date", as_of)
        )
        for basis, as_of in (("latest", None), ("given", scoring_date))
    }
    return buckets.edges_to_table(spark, edges).withColumnRenamed("feature", "basis")


def approx_bucket_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate decile edges of amount and age in a single pass."""
    return buckets.sketch_amount_and_age_edges(read_table(spark, data_dir, "bank_txns"))


def bucket_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction to amount and age deciles, and save the edges for reuse."""
    bucketed, edges = buckets.bucket_amount_and_age(
        read_table(spark, data_dir, "bank_txns")
    )
    publish(
        buckets.edges_to_table(spark, edges), work_folder(spark, "transaction-edges")
    )
    return bucketed.select("txn_id", *[f"{name}_bucket" for name in edges])


def apply_saved_edges(
    spark: SparkSession, data_dir: str, fit_before: date = FIT_BEFORE
) -> DataFrame:
    """Bucket all application histories by saved amount and age deciles fitted on applications before ``fit_before``."""
    input_paths = table_path(data_dir, "loan_applications"), table_path(
        data_dir, "bank_txns"
    )
    output_dir = work_folder(spark, "history-buckets")
    save_edges(spark, *input_paths, f"{output_dir}/edges", fit_before)
    return bucket_histories(
        spark, f"{output_dir}/edges", *input_paths, f"{output_dir}/buckets"
    )


def offer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's month and its fixed-width and decile buckets of history length."""
    applications = read_table(spark, data_dir, "loan_applications")
    histories = with_prior_transactions(
        applications.select("application_id", "client_id", "applied_at"),
        read_table(spark, data_dir, "bank_txns"),
    )
    lengths = materialize(
        histories.selectExpr(
            "application_id", "applied_at", "array_size(transactions) AS rows"
        )
    )
    return lengths.select(
        "application_id",
        offer_month("applied_at").alias("offer_month"),
        history_size_bucket("rows").alias("history_bucket"),
        buckets.count_edges_below(
            "rows", buckets.fit_discrete_edges(lengths, "rows")
        ).alias("edge_bucket"),
    )


def fit_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save category codes for product, region and employer, in order of first appearance."""
    applications = read_table(spark, data_dir, "loan_applications")
    codes = categories.fit_codes(applications, CATEGORY_COLUMNS, "application_id")
    return publish(codes, work_folder(spark, "category-codes"))


def encode_categories(
    spark: SparkSession, data_dir: str, fit_before: date = FIT_BEFORE
) -> DataFrame:
    """Encode all applications with codes fitted on those before ``fit_before``; unseen values map to 0."""
    applications = read_table(spark, data_dir, "loan_applications")
    train_applications = applications.filter(
        F.col("applied_at") < timestamp(fit_before)
    )
    codes = categories.fit_codes(train_applications, CATEGORY_COLUMNS, "application_id")
    encoded = categories.encode(applications, codes, CATEGORY_COLUMNS)
    return encoded.select("application_id", "codes", "unseen_count")


def fit_normalizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the mean and standard deviation of each step dimension in the prepared examples."""
    normalizer = _fit_step_normalizer(read_table(spark, data_dir, "prepared_examples"))
    saved_stats = publish(
        normalizer.to_table(spark), work_folder(spark, "step-scaling")
    )
    return saved_stats.selectExpr(
        "dim_no", "value_count AS step_count", "mean_value", "std_value"
    )


def normalize_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each step dimension in the prepared examples."""
    examples = read_table(spark, data_dir, "prepared_examples")
    standardize = _fit_step_normalizer(examples).transform_vector
    return examples.select(
        "example_id", F.transform("steps", standardize).alias("steps")
    )


def normalize_applications(
    spark: SparkSession, data_dir: str, fit_before: date = FIT_BEFORE
) -> DataFrame:
    """Standardize all applications' numeric columns with saved statistics fitted on those before ``fit_before``."""
    applications = read_table(spark, data_dir, "loan_applications")
    normalizer = Normalizer.fit(
        applications.filter(F.col("applied_at") < timestamp(fit_before)),
        NUMERIC_COLUMNS,
    )
    saved_stats = publish(
        normalizer.to_table(spark), work_folder(spark, "application-scaling")
    )
    scaled = Normalizer.from_table(saved_stats).transform(applications)
    return scaled.select("application_id", *[f"{name}_z" for name in NUMERIC_COLUMNS])


def _fit_step_normalizer(examples: DataFrame) -> Normalizer:
    return Normalizer.fit_vectors(
        examples.select(F.explode("steps").alias("step")), "step"
    )
