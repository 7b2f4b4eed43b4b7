"""Schemas and readers for the bank's tables, each stored as Parquet inside a data folder."""

from pyspark.sql import DataFrame, SparkSession

from duecast.sources.storage import escape_glob

SCHEMAS = {
    "bank_txns": (
        "txn_id bigint, client_id bigint, txn_date timestamp_ntz, description string, amount double,"
        " send_flag string, channel string, target double, loaded_at timestamp_ntz"
    ),
    "export_lines": "file_name string, line_no bigint, line_text string, delivered_at timestamp_ntz",
    "loan_applications": (
        "application_id bigint, client_id bigint, applied_at timestamp_ntz, product string, home_region string,"
        " employer string, requested_amount double, term_months int, monthly_income double, filing_fee double,"
        " target double"
    ),
    "prepared_examples": (
        "example_id bigint, steps array<array<double>>, categorical_features array<int>,"
        " offer_features array<int>, target int, stated_length int, weight double"
    ),
    "score_log": (
        "score_id bigint, model_name string, application_id bigint, scored_at timestamp_ntz, logit double,"
        " score double, target double, weight double"
    ),
    "training_runs": (
        "run_id bigint, started_at timestamp_ntz, rnn_type string, hidden_size int, optimizer string,"
        " scheduler string, learning_rate double, patience int"
    ),
    "metric_log": (
        "entry_id bigint, run_id bigint, stage string, metric string, epoch int, metric_value double,"
        " logged_at timestamp_ntz"
    ),
    "word_vectors": "token string, vector array<float>",
    "entity_vectors": "feature string, code bigint, category string, vector array<float>",
    "model_layers": "layer_name string, weights array<array<float>>, bias array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Use ``files.read_parquet`` to read it with its stored schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )
