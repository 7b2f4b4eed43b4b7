"""Test parameter averaging, sparse updates, and category embeddings stored in a partitioned table."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from duecast.models import rare_vectors
from duecast.models.settings import ModelSettings, TrainingSettings
from duecast.operators.embedding import TextEmbedder
from duecast.operators.metrics import evaluate_probabilities
from duecast.plans.training import fit_description_vectors
from duecast.runtime import create_local_dataframe
from tests import plain_python
from tests.support import physical_plan, collect_sorted_tuples

TRAINING_SETTINGS = TrainingSettings(
    epochs=2,
    batch_size=8,
    learning_rate=0.02,
    shards=3,
    shard_rows=50,
    sample_weights="none",
)
MODEL_SETTINGS = ModelSettings(
    hidden_size=3,
    dense_sizes=(4,),
    step_categories=("payee",),
    categories=("product", "employer"),
    category_widths=(("employer", 5),),
)


@pytest.fixture(scope="module")
def word_vectors(spark) -> DataFrame:
    return create_local_dataframe(
        spark, [("rent", [1.0])], "token string, vector array<float>"
    )


def make_subjects(
    spark: SparkSession, num_rows: int, num_train_rows: int, employer_expr: str
) -> DataFrame:
    step_expr = "named_struct('description', 'rent', 'payee', nullif(string((id + step) % 31), '0'))"
    return spark.range(num_rows).selectExpr(
        "id",
        f"transform(slice(array(1, 2, 3), 1, int(id % 4)), step -> {step_expr}) AS transactions",
        "TIMESTAMP_NTZ '2024-01-01' AS scoring_date",
        "string(id % 3) AS product",
        f"string({employer_expr}) AS employer",
        "double(hash(id) > 0) AS target",
        f"if(id < {num_train_rows}, 'train', 'val') AS split",
    )


def test_every_training_description_gets_embedding(spark, small_dir):
    histories = plain_python.client_histories(small_dir)
    train_clients = [
        client
        for client, split in plain_python.client_splits(histories).items()
        if split == "train"
    ]
    counts = Counter(
        row["description"] for client in train_clients for row in histories[client]
    )
    embeddings = fit_description_vectors(spark, small_dir).collect()
    assert {row.description: row.train_rows for row in embeddings} == counts and len(
        embeddings
    ) == len(counts)
    assert len(
        {
            tuple(row.vector)
            for row in embeddings
            if len(row.vector) == 4 and math.hypot(*row.vector)
        }
    ) == len(counts)


def test_pretokenized_and_raw_texts_produce_same_embeddings(spark):
    vectors_df = create_local_dataframe(
        spark,
        [("rent", [1.0, 0.3]), ("fee", [0.1, 7.0])],
        "token string, vector array<float>",
    )
    histories = [
        (1, ["Rent fee rent", None, "other"]),
        (2, []),
        (3, None),
        (4, [" FEE "]),
    ]
    texts_df = create_local_dataframe(spark, histories, "id int, steps array<string>")
    reader = TextEmbedder(vectors_df).reader
    raw_steps, tokenized_steps = (
        df.sort("id").toArrow()["steps"].combine_chunks()
        for df in (texts_df, reader.tokenized(texts_df))
    )
    assert tokenized_steps.to_pylist() == [[[0, 1, 0], [], []], [], [], [[1]]]
    np.testing.assert_equal(reader(tokenized_steps), reader(raw_steps))


def test_rare_vectors_are_joined_to_examples_without_broadcast(spark):
    embeddings_df = create_local_dataframe(
        spark,
        [(0, 7, [1.0, 0.0, 0.0]), (2, 7, [2.0, 0.0, 0.0])],
        rare_vectors.RARE_EMBEDDING_SCHEMA,
    )
    schema = "id int, step_categories array<array<bigint>>, categories array<bigint>"
    examples_df = create_local_dataframe(
        spark,
        [(1, [[7], [8], [7]], [7, 8]), (2, None, [8, 7]), (3, [], [7, 9])],
        schema,
    )
    joined_df = rare_vectors.attach_rare_vectors(
        examples_df, MODEL_SETTINGS, embeddings_df
    )
    assert "SortMergeJoin [column_no" in physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df, "id", "rare.state") == [
        (1, [[1.0]]),
        (2, [[2.0]]),
        (3, None),
    ]
