"""Embed descriptions and arrays of descriptions as vectors.

A text's embedding is the mean of the word vectors of its lowercased tokens, including repeats and
skipping out-of-vocabulary tokens; without a known token it is all zeros. Text is several times smaller than
its embedding, so embed after shuffling, not before.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.functions.dates import month_start
from duecast.functions.sequences import collect_ordered_list
from duecast.functions.text import (
    ARROW_WHITE_SPACE,
    ASCII_SEPARATORS,
    ALLOWED_CHARACTERS,
    clean_text,
    lowered,
    estimate_row_bytes,
    tokens,
    remove_special_characters,
    words,
)
from duecast.operators.joins import HotKeys, Lookup
from duecast.operators.tensors import (
    POOLINGS,
    list_lengths,
    map_slices,
    pool,
    reduce_sequences,
    to_list_array,
    to_matrix,
    to_vector_array,
)
from duecast.runtime import materialize, estimate_num_partitions

TEXT_WIDTH = 50

_SPECIAL_CHARS_PATTERN = re.compile(f"[^{ALLOWED_CHARACTERS}]")


@dataclass(frozen=True)
class StepReader:
    """Converts a ``steps`` column of texts, token IDs, vectors or numbers to a matrix inside a task.

    With ``clean``, texts are normalized as by ``clean_text``, cleaning each distinct word only once per batch.
    """

    width: int
    word_vectors: Broadcast | None = None
    ascii_separators: bool = False
    clean: bool = False

    @classmethod
    def for_vectors(cls, df: DataFrame) -> "StepReader":
        """Create a reader for precomputed vectors, inferring the width from the first one found."""
        first_row = df.selectExpr("array_size(get(steps, 0)) AS width").dropna().first()
        return cls(first_row["width"] if first_row else TEXT_WIDTH)

    def __call__(self, sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all steps as one matrix, plus the sequence lengths. An empty sequence becomes one zero vector."""
        lengths = list_lengths(sequences)
        steps = sequences.flatten()
        if steps.type in (pa.string(), pa.large_string()):
            matrix, _ = self.embed(steps)
        elif (
            self.word_vectors
            and pa.types.is_nested(steps.type)
            and pa.types.is_integer(steps.type.value_type)
        ):
            matrix = self._means(steps.flatten().to_numpy(), list_lengths(steps))
        elif pa.types.is_nested(steps.type):
            matrix = to_matrix(steps, self.width).astype(np.float64)
        else:
            matrix = steps.to_numpy(zero_copy_only=False).astype(np.float64)[:, None]
        if not lengths.all():
            matrix = np.insert(matrix, np.cumsum(lengths)[lengths == 0], 0.0, axis=0)
        return matrix, np.maximum(lengths, 1)

    def embed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's embedding and in-vocabulary token count."""
        token_ids, token_counts = self._known_tokens(texts)
        return self._means(token_ids, token_counts), token_counts

    def tokenized(self, df: DataFrame) -> DataFrame:
        """Pre-tokenize the texts in ``steps`` into token IDs for repeated reads. The embeddings are unchanged."""
        if dict(df.dtypes).get("steps") != "array<string>":
            return df

        def tokenize_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            return [
                to_list_array(
                    to_list_array(*self._known_tokens(batch["steps"].flatten())),
                    list_lengths(batch["steps"]),
                )
            ]

        return map_slices(df, ["steps"], tokenize_batch, "steps array<array<int>>")

    def _known_tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened IDs (embedding matrix rows) of in-vocabulary tokens, and their count per text."""
        token_to_id, _, _ = self.word_vectors.value
        token_lists = self._split(texts.fill_null(""))
        encoded = token_lists.flatten().dictionary_encode()
        batch_words = [
            word.lower() for word in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        if self.clean:
            batch_words = [_SPECIAL_CHARS_PATTERN.sub("", word) for word in batch_words]
        token_ids = np.array(
            [token_to_id.get(word, -1) for word in batch_words], np.int32
        )[encoded.indices.to_numpy()]
        text_ids = np.repeat(np.arange(len(texts)), list_lengths(token_lists))[
            token_ids >= 0
        ]
        return token_ids[token_ids >= 0], np.bincount(text_ids, minlength=len(texts))

    def _means(self, token_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        _, weights, weighted_vectors = self.word_vectors.value
        text_ids = np.arange(len(counts)).repeat(counts)
        means = reduce_sequences(np.add, weighted_vectors, counts, token_ids)
        means /= np.where(
            counts, np.bincount(text_ids, weights[token_ids], len(counts)), 1.0
        )[:, None]
        return means

    def _split(self, texts: pa.Array) -> pa.Array:
        """Split texts on whitespace. Arrow's splitter is much faster but always splits on ASCII separators too."""
        split_on_separators = self.ascii_separators or self.clean
        if (
            not split_on_separators
            and pc.any(pc.match_substring_regex(texts, f"[{ASCII_SEPARATORS}]")).as_py()
        ):
            return pc.split_pattern_regex(texts, f"[{ARROW_WHITE_SPACE}]+")
        # Arrow's splitter reads past the end of a text with trailing whitespace, so trim first.
        return pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))


class TextEmbedder:
    """Embeds text using a lookup table of ``token`` and ``vector``.

    A table that fits the broadcast limit is broadcast, so embedding needs no shuffle.
    A larger one is joined to the tokens. With a TF-IDF ``vocabulary``, each occurrence is weighted by its
    token's ``idf``, and tokens outside that vocabulary are skipped. With ``ascii_separators``, text
    is also split on U+001C to U+001F.
    """

    def __init__(
        self,
        word_vectors: DataFrame,
        vocabulary: DataFrame | None = None,
        ascii_separators: bool = False,
    ):
        self._ascii_separators = ascii_separators
        if vocabulary is None:
            lookup_df = word_vectors.select("token", "vector", F.lit(1.0).alias("idf"))
            self._words = Lookup.measure(lookup_df)
        else:
            lookup_df = word_vectors.join(
                vocabulary.select("token", "idf"), "token", "left"
            )
            self._words = Lookup.build(lookup_df.select("token", "vector", "idf"))
        self.reader = (
            self._share() if self._words.is_small else StepReader(self._measure_width())
        )

    @property
    def width(self) -> int:
        return self.reader.width

    def embed_texts(self, df: DataFrame, text_column: str = "description") -> DataFrame:
        """Add ``known_tokens`` and ``embedding`` for a text column."""
        if not self._words.is_small:
            indexed_df = _with_row_id(df)
            embeddings = self._join_means(
                indexed_df.select("_row", F.col(text_column).alias("text"))
            )
            embeddings = embeddings.withColumn(
                "embedding", F.col("embedding").cast("array<float>")
            )
            return indexed_df.join(embeddings, "_row").drop("_row")
        reader = self.reader

        @F.arrow_udf("struct<known_tokens:int, embedding:array<float>>")
        def embed(texts: pa.Array) -> pa.Array:
            embeddings, token_counts = reader.embed(texts)
            field_arrays = [
                pa.array(token_counts, pa.int32()),
                to_vector_array(embeddings),
            ]
            return pa.StructArray.from_arrays(
                field_arrays, ["known_tokens", "embedding"]
            )

        return (
            df.withColumn("_text", embed(text_column))
            .select("*", "_text.*")
            .drop("_text")
        )

    def readable(self, df: DataFrame) -> DataFrame:
        """Prepare the texts in ``steps`` for ``reader``, embedding them by join if the table is not broadcast."""
        if self._words.is_small:
            return df
        indexed_df = _with_row_id(df)
        texts = indexed_df.select(
            "_row", F.posexplode("steps").alias("step_no", "text")
        )
        sequences = (
            self._join_means(texts)
            .groupBy("_row")
            .agg(collect_ordered_list("step_no", "embedding").alias("steps"))
        )
        return indexed_df.drop("steps").join(sequences, "_row", "left").drop("_row")

    def embed_sequences(self, df: DataFrame) -> DataFrame:
        """Replace each text in ``steps`` with its embedding. An empty sequence becomes one zero vector."""
        return to_step_vectors(self.readable(df), self.reader)

    def pool(
        self, df: DataFrame, pooling: str = "both", clean: bool = False
    ) -> DataFrame:
        """Replace the texts in ``steps`` with one ``pooled`` vector, optionally applying ``clean_text`` first."""
        if clean and not self._words.is_small:
            df = df.withColumn(
                "steps", F.transform("steps", lambda text: clean_text(text))
            )
        return pool_steps(self.readable(df), replace(self.reader, clean=clean), pooling)

    def _share(self) -> StepReader:
        table = self._words.table.toArrow()
        width = len(table["vector"][0]) if len(table) else TEXT_WIDTH
        table = table.filter(pc.field("idf").is_valid() & (pc.field("token") != ""))
        weights = table["idf"].to_numpy()
        weighted_vectors = (
            to_matrix(table["vector"].combine_chunks(), width) * weights[:, None]
        )
        token_to_id = {
            token: token_id for token_id, token in enumerate(table["token"].to_pylist())
        }
        sc = self._words.table.sparkSession.sparkContext
        return StepReader(
            width,
            sc.broadcast((token_to_id, weights, weighted_vectors)),
            self._ascii_separators,
        )

    def _measure_width(self) -> int:
        return self._words.table.select(F.array_size("vector")).first()[0]

    def _join_means(self, texts: DataFrame) -> DataFrame:
        """Compute ``known_tokens`` and ``embedding`` for each ``text`` with a join, grouping by the other columns."""
        keys = [name for name in texts.columns if name != "text"]
        tokens_df = texts.select(
            *keys,
            F.explode_outer(tokens("text", self._ascii_separators)).alias("token"),
        )
        joined_df = self._words.join(tokens_df, ["token"])
        means_sql = ", ".join(
            f"coalesce(sum(idf * vector[{dim}]) / sum(idf), 0)"
            for dim in range(self.width)
        )
        return joined_df.groupBy(*keys).agg(
            F.count("idf").cast("int").alias("known_tokens"),
            F.expr(f"array({means_sql}) AS embedding"),
        )


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a generated ``_row`` ID and materialize it so that it is stable across task retries."""
    return materialize(df.withColumn("_row", F.monotonically_increasing_id()))


def to_step_vectors(df: DataFrame, reader: StepReader) -> DataFrame:
    """Convert ``steps`` to the model's input format: a non-empty array of float32 vectors."""

    def convert_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        steps, lengths = reader(batch["steps"])
        return [to_list_array(to_vector_array(steps), lengths)]

    return map_slices(df, ["steps"], convert_batch, "steps array<array<float>>")


def pool_steps(df: DataFrame, reader: StepReader, pooling: str = "both") -> DataFrame:
    """Replace ``steps`` with ``pooled`` using max pooling ('max'), mean pooling ('avg') or 'both'."""
    if pooling not in POOLINGS:
        raise ValueError(f"Unknown pooling {pooling!r}; choose from {tuple(POOLINGS)}")

    def pool_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [to_vector_array(pool(*reader(batch["steps"]), pooling), np.float64)]

    return map_slices(df, ["steps"], pool_batch, "pooled array<double>")


def pool_with_embedders(df: DataFrame, embedders: Sequence[TextEmbedder]) -> DataFrame:
    """Replace the texts in ``steps`` with ``pooled``, concatenating each embedder's max- and mean-pooled vectors.

    Broadcast tables share one pass, since each extra pass costs a task another Python process and copy of the texts.
    """
    readers = [embedder.reader for embedder in embedders]

    def pool_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            to_vector_array(
                np.hstack(
                    [pool(*reader(batch["steps"]), "both") for reader in readers]
                ),
                np.float64,
            )
        ]

    if all(reader.word_vectors for reader in readers):
        return map_slices(df, ["steps"], pool_batch, "pooled array<double>")
    pooled_columns = [f"_pooled{index}" for index in range(len(embedders))]
    for column_name, embedder in zip(pooled_columns, embedders):
        pooled_df = embedder.pool(df.withColumn("_texts", F.col("steps")))
        df = pooled_df.withColumnsRenamed({"pooled": column_name, "_texts": "steps"})
    return df.withColumn("pooled", F.concat(*pooled_columns)).drop(
        "steps", *pooled_columns
    )


def count_texts(texts: DataFrame) -> DataFrame:
    """Count each distinct row as ``copies``, bounding the amount of ``description`` text per partition.

    A hot row is salted and appears once per ``_part``, each time with a partial count.
    """
    salted_df = HotKeys.find(texts, texts.columns).scatter(
        texts, F.spark_partition_id()
    )
    salted_df = salted_df.withColumnRenamed("_salt", "_part")
    partitioned_df = salted_df.repartition(
        estimate_num_partitions(texts, estimate_row_bytes("description")),
        *salted_df.columns,
    )
    return partitioned_df.groupBy(salted_df.columns).agg(F.count("*").alias("copies"))


def coverage_by_month(transactions: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Compute monthly word vector coverage for the 'lowered' and 'cleaned' text variants.

    A description that repeats within a month is tokenized once, or once per salt if it is a hot key.
    The amount of text per partition is bounded because a task holds all of its tokens.
    """
    text = F.col("text")
    variants = F.create_map(
        F.lit("lowered"), text, F.lit("cleaned"), remove_special_characters(text)
    )
    text_counts = count_texts(
        transactions.select(month_start("txn_date").alias("txn_month"), "description")
    )
    group_keys = [*text_counts.columns, "variant"]
    tokens_df = (
        text_counts.withColumn("text", lowered("description"))
        .select(*group_keys[:-1], F.explode(variants).alias("variant", "text"))
        .select(*group_keys, F.posexplode_outer(words(text)).alias("place", "token"))
    )
    vocabulary = Lookup.measure(
        word_vectors.select("token", F.lit(True).alias("known"))
    )
    # Each text gets one group per unknown token and one for all its known tokens. This needs no
    # shuffle, since the rows are still partitioned by month, description and salt.
    token_counts = (
        vocabulary.join(tokens_df, ["token"])
        .groupBy(*group_keys, F.expr("if(known, NULL, token) AS unknown"))
        .agg(
            F.expr("count_if(coalesce(place, 0) = 0) AS texts"),
            F.expr("count(token) AS tokens"),
            F.expr("count(known) AS known"),
        )
    )
    return token_counts.groupBy("variant", "txn_month").agg(
        F.expr("sum(copies * texts) AS row_count"),
        F.expr("sum(copies * tokens) AS token_count"),
        F.expr("sum(copies * known) AS known_count"),
        F.expr("count(DISTINCT unknown) AS unknown_distinct"),
        F.expr("sum(copies * (texts - int(known > 0))) AS zero_rows"),
    )
