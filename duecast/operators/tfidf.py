"""Term frequencies and smoothed inverse document frequencies of a text column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecast.functions.text import estimate_row_bytes, tokens
from duecast.operators.joins import Lookup
from duecast.runtime import estimate_num_partitions

VOCABULARY_SIZE = 40_000


def fit_vocabulary(
    df: DataFrame,
    text_column: str = "description",
    size: int = VOCABULARY_SIZE,
    ascii_separators: bool = False,
    weight_column: str | None = None,
) -> DataFrame:
    """Return the ``size`` most frequent tokens, with ``occurrences``, ``doc_count`` and ``idf``.

    Ties are broken by ascending code point order. Every row is a document, even an empty one,
    and ``idf`` is ``ln((1 + num_documents) / (1 + doc_count)) + 1``. With ``ascii_separators``, U+001C to
    U+001F also delimit tokens; use the same setting when applying the vocabulary. If given, ``weight_column``
    holds the number of documents each row represents.
    """
    weight = F.col(weight_column) if weight_column else F.lit(1)
    num_documents = df.agg(F.sum(weight)).collect()[0][0] or 0
    # Compute both counts from one array per document: its tokens, followed by its distinct tokens.
    # In the common case of no repeated tokens the two parts are identical, so only one is included.
    tokens_df = (
        df.select(
            tokens(text_column, ascii_separators).alias("tokens"),
            weight.alias("copies"),
        )
        .selectExpr("tokens", "copies", "array_distinct(tokens) AS once")
        .selectExpr(
            "copies",
            "size(tokens) AS occurrences_end",
            "if(size(once) = size(tokens), 0, size(tokens)) AS distinct_start",
            "posexplode(if(size(once) = size(tokens), tokens, concat(tokens, once))) AS (place, token)",
        )
    )
    return (
        tokens_df.groupBy("token")
        .agg(
            F.expr("sum(if(place < occurrences_end, copies, 0)) AS occurrences"),
            F.expr("sum(if(place >= distinct_start, copies, 0)) AS doc_count"),
        )
        .orderBy(F.desc("occurrences"), "token")
        .limit(size)
        .withColumn("idf", F.log((1 + num_documents) / (1 + F.col("doc_count"))) + 1)
    )


def compute_tfidf_terms(
    df: DataFrame,
    vocab_df: DataFrame,
    id_column: str,
    text_column: str = "description",
    ascii_separators: bool = False,
) -> DataFrame:
    """Return sparse L2-normalized vectors: a row per document and ``token`` with ``term_count`` and ``tfidf``.

    Rows are deduplicated by id. This is the only shuffle, since later steps reuse the partitioning by id.
    The amount of text per partition is bounded because a task holds its tokens in memory.
    """
    partitioned_df = df.select(id_column, text_column).repartition(
        estimate_num_partitions(df, estimate_row_bytes(text_column)), id_column
    )
    deduplicated_df = partitioned_df.dropDuplicates([id_column])
    tokens_df = deduplicated_df.select(
        id_column, F.explode(tokens(text_column, ascii_separators)).alias("token")
    )
    weighted_df = Lookup.measure(vocab_df.select("token", "idf")).join(
        tokens_df, ["token"], "inner"
    )
    terms_df = weighted_df.groupBy(id_column, "token", "idf").agg(
        F.count("*").cast("int").alias("term_count")
    )
    raw_tfidf = F.col("term_count") * F.col("idf")
    norm = F.sqrt(F.sum(raw_tfidf * raw_tfidf).over(Window.partitionBy(id_column)))
    return terms_df.select(
        id_column, "token", "term_count", (raw_tfidf / norm).alias("tfidf")
    )
