"""Model-ready examples: step vectors, category codes, offer features, length, target and weight."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.functions.missing import nan_to_null
from duecast.functions.offers import history_size_bucket, offer_month
from duecast.functions.sequences import length
from duecast.operators.buckets import count_edges_below
from duecast.operators.categories import encode
from duecast.operators.embedding import TextEmbedder

MODEL_TYPES = {
    "steps": "array<array<float>>",
    "categorical_features": "array<bigint>",
    "offer_features": "array<bigint>",
    "target": "float",
}


def is_complete() -> Column:
    """Return whether an example has a non-null sequence and target."""
    return F.col("steps").isNotNull() & F.col("target").isNotNull()


def cast_to_model_types(
    examples: DataFrame, id_column: str, seq_length: Column | None = None
) -> DataFrame:
    """Cast prebuilt examples to 32-bit floats and 64-bit codes, defaulting a missing weight to 1.

    ``seq_length`` defaults to the number of steps.
    """
    weight = F.col("weight") if "weight" in examples.columns else F.lit(None)
    return examples.select(
        id_column,
        *[F.col(name).cast(data_type) for name, data_type in MODEL_TYPES.items()],
        (length("steps") if seq_length is None else seq_length)
        .cast("long")
        .alias("seq_length"),
        F.coalesce(weight, F.lit(1.0)).cast("float").alias("weight"),
    )


def conform(
    examples: DataFrame, id_column: str, length_column: str = "stated_length"
) -> DataFrame:
    """Drop incomplete examples and cast the rest to the model's types, using the length declared by the source.

    The declared length is not validated and defaults to 1 when missing.
    """
    declared_length = (
        F.col(length_column) if length_column in examples.columns else F.lit(None)
    )
    return cast_to_model_types(
        examples.filter(is_complete()), id_column, F.coalesce(declared_length, F.lit(1))
    )


def assemble_examples(
    histories: DataFrame,
    id_column: str,
    date_column: str,
    embedder: TextEmbedder,
    category_codes: DataFrame,
    categories: Sequence[str],
    length_edges: Sequence[float] | None = None,
) -> DataFrame:
    """Build one example per row of ``histories``, a DataFrame of clients or applications.

    The descriptions in ``transactions`` become the steps. The target is 0 if that column is
    absent, as when scoring. With ``length_edges``, the second offer feature is the number
    of edges below the history's length instead of its fixed size bucket.
    """
    seq_length = length("transactions")
    size_bucket = (
        history_size_bucket(seq_length)
        if length_edges is None
        else count_edges_below(seq_length, length_edges)
    )
    target = nan_to_null("target") if "target" in histories.columns else F.lit(0)
    features = encode(histories, category_codes, categories).select(
        id_column,
        F.col("transactions.description").alias("steps"),
        F.col("codes").alias("categorical_features"),
        F.array(offer_month(date_column), size_bucket)
        .cast("array<bigint>")
        .alias("offer_features"),
        target.cast("float").alias("target"),
    )
    return embedder.embed_sequences(features).select(
        id_column,
        "steps",
        "categorical_features",
        "offer_features",
        length("steps").cast("long").alias("seq_length"),
        "target",
    )
