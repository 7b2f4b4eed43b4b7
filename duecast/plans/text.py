"""Queries that clean, weight and embed transaction descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions.text import clean_text
from duecast.jobs.words import learn_words
from duecast.operators import tfidf
from duecast.operators.categories import with_category_vectors
from duecast.operators.embedding import TextEmbedder, coverage_by_month
from duecast.operators.histories import aggregate_histories
from duecast.operators.transactions import UNKNOWN_FLAG
from duecast.runtime import materialize, work_folder
from duecast.sources.outputs import publish
from duecast.sources.tables import read_table, table_path


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize descriptions to lowercase Russian and Latin letters, digits and single spaces."""
    transactions = read_table(spark, data_dir, "bank_txns")
    return transactions.select("txn_id", clean_text("description").alias("clean_text"))


def fit_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the description vocabulary with IDF weights; U+001C to U+001F also delimit tokens."""
    vocabulary = tfidf.fit_vocabulary(
        read_table(spark, data_dir, "bank_txns"), ascii_separators=True
    )
    return publish(vocabulary, work_folder(spark, "vocabulary"))


def tfidf_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each transaction's description as a sparse, unit-length TF-IDF vector."""
    transactions = read_table(spark, data_dir, "bank_txns")
    return tfidf.compute_tfidf_terms(
        transactions, materialize(tfidf.fit_vocabulary(transactions)), "txn_id"
    )


def embed_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each description as the mean of its word vectors; U+001C to U+001F also delimit tokens."""
    embedder = TextEmbedder(
        read_table(spark, data_dir, "word_vectors"), ascii_separators=True
    )
    embedded = embedder.embed_texts(read_table(spark, data_dir, "bank_txns"))
    return embedded.select("txn_id", "known_tokens", "embedding")


def embed_descriptions_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each description as the TF-IDF-weighted mean of its word vectors."""
    transactions = read_table(spark, data_dir, "bank_txns")
    embedder = TextEmbedder(
        read_table(spark, data_dir, "word_vectors"), tfidf.fit_vocabulary(transactions)
    )
    return embedder.embed_texts(transactions).select("txn_id", "embedding")


def entity_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each transaction's encoder input by concatenating its text, flag and channel embeddings."""
    transactions = read_table(spark, data_dir, "bank_txns").fillna(
        {"send_flag": UNKNOWN_FLAG}
    )
    embedded = _load_embedder(spark, data_dir).embed_texts(transactions)
    vectors = read_table(spark, data_dir, "entity_vectors")
    return with_category_vectors(
        embedded, vectors, ["send_flag", "channel"]
    ).selectExpr(
        "txn_id",
        "send_flag_code AS flag_code",
        "channel_code",
        "concat(embedding, send_flag_vector, channel_vector) AS embedding",
    )


def embed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each active client's history as a sequence of text vectors, oldest first."""
    return _load_embedder(spark, data_dir).embed_sequences(
        _load_history_texts(spark, data_dir)
    )


def pool_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the max-pooled and mean-pooled text vectors of each active client's history."""
    pooled = _load_embedder(spark, data_dir).pool(_load_history_texts(spark, data_dir))
    return pooled.withColumn("pooled", F.col("pooled").cast("array<float>"))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly word vector coverage of the descriptions, with and without text cleaning."""
    transactions = read_table(spark, data_dir, "bank_txns")
    return coverage_by_month(transactions, read_table(spark, data_dir, "word_vectors"))


def fit_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors on all descriptions and save them as a (token, vector) table."""
    return learn_words(
        spark, table_path(data_dir, "bank_txns"), work_folder(spark, "word-vectors")
    )


def _load_embedder(spark: SparkSession, data_dir: str) -> TextEmbedder:
    return TextEmbedder(read_table(spark, data_dir, "word_vectors"))


def _load_history_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    histories = aggregate_histories(
        read_table(spark, data_dir, "bank_txns"), ["description"], carry=()
    )
    return histories.selectExpr(
        "client_id", "seq_length", "transactions.description AS steps"
    )
