"""Build network inputs from clients or applications and their transaction histories.

A *subject* is a row with an ``id``, an array of ``transactions``, a ``scoring_date``, the columns
listed in the model settings and, for training, a ``target``.
"""

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.functions.missing import finite_or_null
from duecast.functions.offers import offer_vector
from duecast.functions.sequences import length, take_last
from duecast.functions.text import clean_text
from duecast.models.network import MAX_PARAMETERS, Architecture, CategoryShape, Inputs
from duecast.models.settings import ModelSettings
from duecast.operators.buckets import (
    HISTORY_FEATURES,
    NUM_BUCKETS,
    Edges,
    apply_buckets,
    history_feature_columns,
)
from duecast.operators.categories import category_rows
from duecast.operators.embedding import (
    StepReader,
    TextEmbedder,
    count_texts,
    pool_steps,
)
from duecast.operators.histories import aggregate_histories
from duecast.operators.ordering import with_position
from duecast.operators.prior_history import with_prior_transactions
from duecast.operators.tensors import POOLINGS, list_lengths, to_matrix
from duecast.operators.tfidf import fit_vocabulary
from duecast.runtime import materialize

OFFER_FEATURES = ("month", "history_size")


def build_client_subjects(
    transactions: DataFrame,
    settings: ModelSettings,
    fields: tuple[str, ...] = (),
    labelled: bool = False,
) -> DataFrame:
    """Return active clients as of their last transaction, reading ``target`` only if ``labelled``."""
    histories = aggregate_histories(
        transactions,
        [
            *settings.transaction_fields,
            *(["txn_date"] if settings.bucket_shares else []),
            *fields,
        ],
        settings.min_transactions,
        settings.max_length,
        carry=[
            *settings.categories,
            *settings.numbers,
            *(["target"] if labelled else []),
        ],
    )
    return histories.withColumnsRenamed(
        {"client_id": "id", "last_date": "scoring_date"}
    )


def build_application_subjects(
    applications: DataFrame, transactions: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Return all applications, each joined to only the transactions that precede it."""
    typed_df = applications.withColumn(
        "applied_at", F.col("applied_at").cast("timestamp_ntz")
    )
    histories = with_prior_transactions(
        typed_df, transactions, settings.transaction_fields, settings.max_length
    )
    return histories.withColumn(
        "seq_length", length("transactions")
    ).withColumnsRenamed({"application_id": "id", "applied_at": "scoring_date"})


def descriptions(settings: ModelSettings) -> Column:
    """Return a subject's array of transaction descriptions, cleaned if ``clean_text`` is enabled."""
    texts = F.col("transactions.description")
    return (
        F.transform(texts, lambda text: clean_text(text))
        if settings.clean_text
        else texts
    )


def extract_history_texts(subjects: DataFrame, settings: ModelSettings) -> DataFrame:
    """Return each transaction ``description``, cleaned if configured, with an occurrence count in ``copies``."""
    text_counts = count_texts(
        subjects.select(F.explode("transactions.description").alias("description"))
    )
    text = clean_text("description") if settings.clean_text else F.col("description")
    return text_counts.select(text.alias("description"), "copies")


def to_examples(
    subjects: DataFrame,
    settings: ModelSettings,
    embedder: TextEmbedder,
    passthrough: tuple[str, ...] = (),
    edges: Edges | None = None,
) -> DataFrame:
    """Build examples with ``id``, the ``passthrough`` columns and the features that ``InputReader`` expects."""
    shares = []
    if settings.bucket_shares:
        arrays = {
            f"_{name}": values
            for name, values in history_feature_columns("scoring_date").items()
        }
        subjects = apply_buckets(
            subjects.withColumns(arrays),
            {f"_{name}": edges[name] for name in HISTORY_FEATURES},
        )
        shares = [
            _share(f"_{name}_buckets", bucket)
            for name in HISTORY_FEATURES
            for bucket in range(NUM_BUCKETS)
        ]
    # Log-transform amounts because they span orders of magnitude, and add a missing-value flag for each.
    values = [finite_or_null(name) for name in settings.numbers]
    log_values = [F.signum(value) * F.log1p(F.abs(value)) for value in values]
    missing_flags = [value.isNull().cast("double") for value in values]
    offer = offer_vector("scoring_date", length("transactions")).cast("array<double>")
    steps = (
        descriptions(settings)
        if settings.recurrent_layers
        else F.col("transactions.description")
    )
    columns = {
        "steps": steps,
        "numbers": F.concat(offer, F.array(*log_values, *missing_flags, *shares)),
    }
    if settings.categories:
        columns["categories"] = F.array(
            *[category_hash(F.col(name)) for name in settings.categories]
        )
    if settings.step_categories:
        columns["step_categories"] = F.transform(
            "transactions",
            lambda row: F.array(
                *[category_hash(row[name]) for name in settings.step_categories]
            ),
        )
    examples = subjects.select(
        "id", *passthrough, *[column.alias(name) for name, column in columns.items()]
    )
    if settings.recurrent_layers:
        return embedder.readable(examples)
    return _merge_pooled_into_numeric(
        embedder.pool(examples, settings.pooling, settings.clean_text)
    )


def assembled_to_examples(
    assembled: DataFrame,
    id_column: str,
    settings: ModelSettings,
    steps: StepReader,
    passthrough: tuple[str, ...] = (),
) -> DataFrame:
    """Like ``to_examples``, but for preassembled examples or stored batches whose steps are already vectors.

    ``settings.categories`` maps to the leading elements of ``categorical_features``. If a ``mask``
    column is present, padding is stripped, because the network skips padding instead of masking it.
    """
    if settings.use_tfidf or settings.step_categories or settings.numbers:
        raise ValueError(
            "Assembled examples have no text, step categories or further numbers to read"
        )
    unpadded_steps = F.col("steps")
    if "mask" in assembled.columns:
        unpadded_steps = F.slice(
            "steps", 1, F.array_size(F.array_remove("mask", False))
        )
    columns = [
        take_last(unpadded_steps, settings.max_length).alias("steps"),
        F.col("offer_features").cast("array<double>").alias("numbers"),
    ]
    if settings.categories:
        category_codes = F.slice("categorical_features", 1, len(settings.categories))
        columns.append(F.transform(category_codes, category_hash).alias("categories"))
    examples = assembled.select(F.col(id_column).alias("id"), *passthrough, *columns)
    return (
        examples
        if settings.recurrent_layers
        else _merge_pooled_into_numeric(pool_steps(examples, steps, settings.pooling))
    )


def _share(buckets: str, bucket: int) -> Column:
    return (length(buckets) - length(F.array_remove(buckets, bucket))) / F.greatest(
        length(buckets), F.lit(1)
    )


def _merge_pooled_into_numeric(examples: DataFrame) -> DataFrame:
    return examples.withColumn("numbers", F.concat("pooled", "numbers")).drop("pooled")


def get_numeric_feature_names(settings: ModelSettings, embedding_dim: int) -> list[str]:
    """Return the feature name for each element of ``numbers``."""
    pooling_ops = () if settings.recurrent_layers else POOLINGS[settings.pooling]
    pooled = [
        f"text_{op}_{index}" for op in pooling_ops for index in range(embedding_dim)
    ]
    bucketed = HISTORY_FEATURES if settings.bucket_shares else ()
    shares = [
        f"{name}_share_{bucket}" for name in bucketed for bucket in range(NUM_BUCKETS)
    ]
    return [
        *pooled,
        *OFFER_FEATURES,
        *settings.numbers,
        *(f"{name}_missing" for name in settings.numbers),
        *shares,
    ]


def fit_history_vocabulary(
    subjects: DataFrame, settings: ModelSettings, texts: DataFrame | None = None
) -> DataFrame:
    """Fit a TF-IDF vocabulary on the subjects' transaction histories.

    If the output of ``extract_history_texts`` is already available, passing it as ``texts`` is faster.
    """
    if texts is None:
        texts = subjects.select(
            F.explode(descriptions(settings)).alias("description"),
            F.lit(1).alias("copies"),
        )
    return fit_vocabulary(
        texts,
        "description",
        settings.vocabulary_size,
        settings.ascii_separators,
        "copies",
    )


def category_hash(value: Column) -> Column:
    """Hash a category so that tasks use a fixed eight-byte key regardless of the value's length."""
    return F.xxhash64(value.cast("string"))


def fit_category_codes(subjects: DataFrame, settings: ModelSettings) -> DataFrame:
    """Return ``column_name``, ``category``, ``train_rows`` and ``code`` for each category in the training data.

    Within each column, codes start at 1 in descending frequency order. Code 0 is reserved for unseen categories.
    """
    category_df = category_rows(subjects, settings.categories)
    if settings.step_categories:
        category_df = category_df.union(
            category_rows(
                subjects.select(F.inline("transactions")), settings.step_categories
            )
        )
    counts = materialize(
        category_df.groupBy("column_name", "category").agg(
            F.count("*").alias("train_rows")
        )
    )
    order = [-F.col("train_rows"), category_hash(F.col("category"))]
    ranked = with_position(counts, order, ["column_name"], "code")
    return ranked.withColumn("code", F.col("code") + 1)


def collect_known_categories(
    codes: DataFrame, settings: ModelSettings
) -> tuple[dict[str, np.ndarray], dict[str, int]]:
    """Collect each column's resident category hashes, ordered by code, and its total cardinality.

    Raises before collecting any hashes if the resident embeddings are too large for a task.
    """
    counts = dict(codes.groupBy("column_name").count().collect())
    limit = settings.resident_categories
    if (
        sum(
            min(n, limit) * settings.category_width(n, name)
            for name, n in counts.items()
        )
        > MAX_PARAMETERS
    ):
        raise ValueError(
            f"The vectors of {counts} categories are too large for a task; lower resident_categories"
        )
    resident = codes.filter(F.col("code") <= limit)
    table = resident.select(
        "column_name", "code", category_hash(F.col("category")).alias("hash")
    ).toArrow()
    sorted_table = table.sort_by("code")
    return {
        name: sorted_table.filter(pc.field("column_name") == name)["hash"].to_numpy()
        for name in counts
    }, counts


@dataclass(frozen=True)
class InputReader:
    """Converts a batch of examples to network inputs, applying the fitted category codes and scaling.

    ``known`` holds the hashes of categories whose embeddings are stored in the network.
    ``category_counts`` also includes each column's rare categories (see ``rare_vectors``).
    """

    settings: ModelSettings
    steps: StepReader
    number_width: int
    known: dict[str, np.ndarray] = field(default_factory=dict)
    means: np.ndarray | float = 0.0
    deviations: np.ndarray | float = 1.0
    category_counts: dict[str, int] = field(default_factory=dict)

    @property
    def has_rare(self) -> bool:
        return any(
            count > self.settings.resident_categories
            for count in self.category_counts.values()
        )

    def resident(self, column: str) -> np.ndarray:
        return self.known.get(column, np.zeros(0, np.int64))

    @property
    def columns(self) -> list[str]:
        settings = self.settings
        optional = {
            "steps": settings.recurrent_layers,
            "step_categories": settings.step_categories,
            "categories": settings.categories,
        }
        return ["numbers", *(name for name, enabled in optional.items() if enabled)]

    def architecture(self) -> Architecture:
        def get_category_shapes(columns: tuple[str, ...]) -> tuple[CategoryShape, ...]:
            widths = {
                name: settings.category_width(self.category_counts.get(name, 0), name)
                for name in columns
            }
            return tuple(
                CategoryShape(name, len(self.resident(name)) + 1, width)
                for name, width in widths.items()
            )

        settings = self.settings
        return Architecture(
            self.steps.width,
            self.number_width,
            settings.recurrent_layers,
            settings.hidden_size,
            settings.bidirectional,
            settings.pooling,
            settings.dense_sizes,
            get_category_shapes(settings.step_categories),
            get_category_shapes(settings.categories),
        )

    def __call__(self, batch: pa.RecordBatch) -> Inputs:
        """Convert a batch, mean-imputing missing numeric values and encoding an empty history as one zero step."""
        settings = self.settings
        steps = np.zeros((0, 0))
        lengths = np.zeros(len(batch), np.int64)
        if settings.recurrent_layers:
            steps, lengths = self.steps(batch["steps"])
        step_codes = np.zeros((len(steps), len(settings.step_categories)), np.int64)
        if settings.step_categories:
            valid_mask = (list_lengths(batch["step_categories"]) > 0).repeat(lengths)
            step_codes[valid_mask] = self._codes(
                batch["step_categories"].flatten(), settings.step_categories
            )
        codes = np.zeros((len(batch), 0), np.int64)
        if settings.categories:
            codes = self._codes(batch["categories"], settings.categories)
        standardized = (
            to_matrix(batch["numbers"], self.number_width) - self.means
        ) / self.deviations
        return Inputs(
            steps,
            step_codes,
            lengths,
            np.where(np.isfinite(standardized), standardized, 0.0),
            codes,
        )

    def _codes(self, hashes: pa.Array, columns: tuple[str, ...]) -> np.ndarray:
        codes = []
        for name, values in zip(columns, to_matrix(hashes, len(columns)).T):
            sorted_hashes, lookup_codes = self._sorted_hashes[name]
            indices = np.searchsorted(sorted_hashes, values)
            codes.append(
                np.where(sorted_hashes[indices] == values, lookup_codes[indices], 0)
            )
        return np.column_stack(codes)

    @cached_property
    def _sorted_hashes(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Sorted hashes and their codes per column, with a trailing sentinel to keep binary searches in bounds."""
        sentinel = np.iinfo(np.int64).max
        tables = {name: self.resident(name) for name in self.settings.all_categories}
        return {
            name: (
                np.append(np.sort(hashes), sentinel),
                np.append(hashes.argsort() + 1, 0),
            )
            for name, hashes in tables.items()
        }
