"""Convert raw transactions into padded batches, stored in a format that any trainer can read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duecast.functions.missing import is_labelled
from duecast.functions.offers import offer_vector
from duecast.operators import batching, splits
from duecast.operators.embedding import TextEmbedder, to_step_vectors
from duecast.operators.histories import MAX_LENGTH, aggregate_histories
from duecast.operators.transactions import MIN_TRANSACTIONS, standardize_columns
from duecast.operators.weights import fill_null_dates_with_latest, with_sample_weight
from duecast.runtime import run_concurrently, work_folder, write_parquet
from duecast.sources.files import read_data, read_parquet
from duecast.sources.outputs import new_version
from duecast.sources.storage import escape_glob


def write_batches(
    spark: SparkSession,
    data: str,
    word_vectors: str,
    output: str,
    ratios: splits.SplitRatios = splits.DEFAULT_RATIOS,
    train_batch_size: int = 128,
    eval_batch_size: int = 256,
    min_transactions: int = MIN_TRANSACTIONS,
    max_length: int = MAX_LENGTH,
    seed: int = splits.SEED,
) -> DataFrame:
    """Write train, validation and test batches for labelled clients and return the stored table.

    Clients are split by last transaction time, weighted by recency for training, and batched by
    similar sequence length. The output is partitioned by split and has one row per client; each
    batch's rows are contiguous and ordered within a single file. Transactions are read and aggregated
    once. Histories are shuffled and sorted as text, then embedded and padded only at write time.
    """
    transactions = standardize_columns(read_data(spark, data))
    histories = aggregate_histories(
        transactions, ["description"], min_transactions, max_length
    )
    text_histories = (
        histories.filter(is_labelled())
        .withColumn("steps", F.col("transactions.description"))
        .drop("transactions")
    )
    materialized_df = write_parquet(text_histories, work_folder(spark, "histories"))
    clients = splits.split_temporal(materialized_df, "last_date", "client_id", ratios)
    embedder = TextEmbedder(read_parquet(spark, word_vectors))
    batch_sizes = {
        splits.TRAIN: train_batch_size,
        splits.VAL: eval_batch_size,
        splits.TEST: eval_batch_size,
    }

    with new_version(spark, output) as path:

        def write_split(split: str) -> DataFrame:
            return write_parquet(
                build_padded_batches(
                    clients, split, batch_sizes[split], embedder, seed
                ),
                f"{path}/split={split}",
            )

        split_dfs = run_concurrently(
            spark, [partial(write_split, split) for split in batch_sizes]
        )
    return spark.read.schema(
        StructType([*split_dfs[0].schema]).add("split", "string")
    ).parquet(escape_glob(path))


def build_padded_batches(
    clients: DataFrame, split: str, batch_size: int, embedder: TextEmbedder, seed: int
) -> DataFrame:
    """Return one split's clients with their sample weight, length bucket, batch, and embedded, padded ``steps``."""
    split_df = splits.only(clients, split)
    if split == splits.TRAIN:
        dated_df = split_df.withColumn(
            "weight_date", fill_null_dates_with_latest(split_df, "last_date")
        )
        weighted_df = with_sample_weight(dated_df, "temporal", "weight_date")
    else:
        weighted_df = split_df.withColumn("weight", F.lit(1.0))
    offer_features = offer_vector("last_date", "seq_length").alias("offer_features")
    examples = weighted_df.select(
        "client_id", "target", "seq_length", "weight", "steps", offer_features
    )
    bucketed_df = batching.with_length_bucket(examples)
    batches = batching.batch_by_bucket(bucketed_df, "client_id", batch_size, seed=seed)
    sorted_df = batching.with_padded_length(embedder.readable(batches))
    return batching.pad(
        to_step_vectors(sorted_df, embedder.reader),
        F.col("padded_length"),
        embedder.width,
    )
