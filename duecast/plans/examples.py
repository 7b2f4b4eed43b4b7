"""Queries that assemble, batch and pad model-ready examples."""

import logging

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.sequences import length
from duecast.jobs.batches import write_batches
from duecast.operators import batching, examples
from duecast.operators.categories import fit_codes
from duecast.operators.embedding import TextEmbedder
from duecast.operators.histories import aggregate_histories
from duecast.operators.prior_history import with_prior_transactions
from duecast.operators.tfidf import fit_vocabulary
from duecast.plans.features import CATEGORY_COLUMNS
from duecast.runtime import run_concurrently, materialize, work_folder
from duecast.sources.outputs import publish
from duecast.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

STEP_WIDTH = 4
PADDED_COLUMNS = [
    "steps",
    "mask",
    "seq_length",
    "categorical_features",
    "offer_features",
    "target",
    "weight",
]


def assemble_application_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save one example per loan application, with the category codes saved alongside."""
    applications = read_table(spark, data_dir, "loan_applications").select(
        "application_id", "client_id", "applied_at", "target", *CATEGORY_COLUMNS
    )
    output_dir = work_folder(spark, "application-examples")
    histories, codes, embedder = run_concurrently(
        spark,
        [
            lambda: with_prior_transactions(
                applications, read_table(spark, data_dir, "bank_txns"), ["description"]
            ),
            lambda: publish(
                fit_codes(applications, CATEGORY_COLUMNS, "application_id"),
                f"{output_dir}/codes",
            ),
            lambda: TextEmbedder(read_table(spark, data_dir, "word_vectors")),
        ],
    )
    assembled = examples.assemble_examples(
        histories, "application_id", "applied_at", embedder, codes, CATEGORY_COLUMNS
    )
    return publish(assembled, f"{output_dir}/examples")


def assemble_client_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one example per active client, with TF-IDF-weighted steps and their latest channel's code."""
    transactions = read_table(spark, data_dir, "bank_txns")
    codes, embedder = run_concurrently(
        spark,
        [
            lambda: fit_codes(transactions, ["channel"], "txn_id"),
            lambda: TextEmbedder(
                read_table(spark, data_dir, "word_vectors"),
                fit_vocabulary(transactions),
            ),
        ],
    )
    histories = aggregate_histories(
        transactions, ["description"], carry=["channel", "target"]
    )
    return examples.assemble_examples(
        histories, "client_id", "last_date", embedder, codes, ["channel"]
    )


def write_training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write padded train, validation and test batches, and return each client's split and batch assignment."""
    transactions_path = table_path(data_dir, "bank_txns")
    vectors_path = table_path(data_dir, "word_vectors")
    return write_batches(
        spark, transactions_path, vectors_path, work_folder(spark, "batches")
    ).select(
        "client_id",
        "split",
        "target",
        "weight",
        "seq_length",
        "bucket",
        "batch_id",
        "padded_length",
    )


def conform_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast complete examples to the model's types; quarantine incomplete ones and log their count."""
    prepared = read_table(spark, data_dir, "prepared_examples")
    quarantine_dir = work_folder(spark, "incomplete-examples")
    quarantined = publish(prepared.filter(~examples.is_complete()), quarantine_dir)
    log.info(
        "Set %d examples without steps or target aside in %s",
        quarantined.count(),
        quarantine_dir,
    )
    return examples.conform(prepared, "example_id")


def truncate_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the prepared sequences to their most recent 550 steps."""
    return batching.truncate_to_length(
        read_table(spark, data_dir, "prepared_examples").select("example_id", "steps")
    )


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each prepared example to a sequence length bucket for batching."""
    return batching.with_length_bucket(materialize(_lengths(spark, data_dir)))


def assign_batches(
    spark: SparkSession, data_dir: str, drop_last: bool = False
) -> DataFrame:
    """Shuffle examples within their length buckets and assign them to batches of 128."""
    assignments = batching.batch_by_bucket(
        length_buckets(spark, data_dir), "example_id", drop_last=drop_last
    )
    return assignments.select("example_id", "bucket", "batch_id", "batch_pos")


def count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each length bucket's batches per epoch and the examples lost if partial batches are dropped."""
    return batching.count_batches(
        length_buckets(spark, data_dir), batch_sizes=[64, 128]
    )


def pad_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scoring batches of 256 in ID order, each padded to its longest sequence."""
    assignments = batching.batch_in_order(
        materialize(_lengths(spark, data_dir)), ["example_id"], batch_size=256
    )
    padded = batching.pad_to_batch(
        _read_typed_examples(spark, data_dir), assignments, "example_id", STEP_WIDTH
    )
    return padded.select("example_id", "batch_id", "batch_pos", *PADDED_COLUMNS)


def pad_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate or pad every example to exactly 550 steps."""
    return batching.pad_to_length(
        _read_typed_examples(spark, data_dir), STEP_WIDTH
    ).select("example_id", *PADDED_COLUMNS)


def pad_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build shuffled, length-bucketed batches of 64, each padded to its longest sequence."""
    assignments = batching.batch_by_bucket(
        length_buckets(spark, data_dir), "example_id", batch_size=64
    )
    padded = batching.pad_to_batch(
        _read_typed_examples(spark, data_dir), assignments, "example_id", STEP_WIDTH
    )
    return padded.select("example_id", "bucket", "batch_id", *PADDED_COLUMNS)


def collate_batches(
    spark: SparkSession, data_dir: str, mode: str = "variable"
) -> DataFrame:
    """Collate each batch of 128 into one row of stacked, padded training fields."""
    return batching.collate(
        _read_typed_examples(spark, data_dir), "example_id", STEP_WIDTH, mode
    ).select(
        "batch_id",
        "example_ids",
        "steps",
        "mask",
        "lengths",
        "categorical_features",
        "offer_features",
        "targets",
        "weights",
    )


def padding_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the padding overhead of the fixed, variable and bucket modes."""
    return batching.compute_padding_costs(length_buckets(spark, data_dir), "example_id")


def _read_typed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.cast_to_model_types(
        read_table(spark, data_dir, "prepared_examples"), "example_id"
    )


def _lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = read_table(spark, data_dir, "prepared_examples")
    return prepared.select("example_id", length("steps").alias("seq_length"))
