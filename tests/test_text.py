import re
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duecast.functions.text import clean_text, tokens
from duecast.models.search import build_history_features
from duecast.operators import tfidf
from duecast.operators.embedding import (
    StepReader,
    TextEmbedder,
    to_step_vectors,
    coverage_by_month,
    pool_steps,
)
from duecast.plans.text import embed_descriptions, fit_word_vectors
from tests import plain_python
from tests.plain_python import read_rows
from tests.support import largest_partition_share, physical_plan, collect_sorted_tuples


@pytest.fixture
def ascii_separators():
    return False


@pytest.fixture(params=["broadcast", "joined"])
def embedder(request, spark, ascii_separators):
    if request.param == "joined":
        request.getfixturevalue("no_broadcasts")
    word_vectors = [
        ("a", [3.0, 0.0]),
        ("b", [0.0, -3.0]),
        ("οδος", [1.0, 1.0]),
        ("i\u0307", [2.0, 2.0]),
        ("", [9.0, 9.0]),
    ]
    return TextEmbedder(
        spark.createDataFrame(word_vectors, "token string, vector array<float>"),
        None,
        ascii_separators,
    )


@pytest.mark.parametrize(
    ("text", "options", "cleaned"),
    [
        ("Оплата  ЗА-кофе №5!", {}, "оплата закофе 5"),
        ("Ёлка\u00a0café\x1f", {}, "лка caf"),
        (None, {}, ""),
        ("Web-Shop", {"lowercase": False}, "ebhop"),
        (" Web-Shop\n№7 ", {"remove_special": False}, "web-shop №7"),
    ],
)
def test_clean_text(spark, text, options, cleaned):
    assert (
        spark.range(1)
        .select(clean_text(F.lit(text).cast("string"), **options))
        .first()[0]
        == cleaned
    )


@pytest.mark.parametrize("ascii_separators", [False, True])
def test_all_tokenizers_split_on_same_separators(spark, embedder, ascii_separators):
    characters = [
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    ] + list("\u200b\u180e\ufeff\0")
    texts_df = spark.createDataFrame(
        [(f"{char}A{char}b{char}",) for char in characters], "description string"
    )
    for row in (
        embedder.embed_texts(texts_df)
        .withColumn("tokens", tokens("description", ascii_separators))
        .collect()
    ):
        assert row.tokens == (str.split if ascii_separators else plain_python.tokens)(
            row.description.lower()
        )
        assert row.known_tokens == (2 if row.tokens == ["a", "b"] else 0)


def test_last_token_is_unaffected_by_trailing_buffer_bytes(spark):
    reader = TextEmbedder(
        spark.createDataFrame([("a", [1.0])], "token string, vector array<float>")
    ).reader
    # The byte after the end of the string is deliberately invalid UTF-8.
    texts = pa.StringArray.from_buffers(
        1, pa.py_buffer(np.int32([0, 2])), pa.py_buffer(b"a \xff")
    )
    assert reader.embed(texts)[1].tolist() == [1]


def test_text_embedding_is_mean_of_known_token_vectors(spark, embedder):
    texts_df = spark.createDataFrame(
        enumerate(["a A b zz", "zz", None, "ΟΔΟΣ İ"]), "id long, description string"
    )
    assert collect_sorted_tuples(
        embedder.embed_texts(texts_df), "id", "known_tokens", "embedding"
    ) == [
        (0, 3, [2.0, -1.0]),
        (1, 0, [0.0, 0.0]),
        (2, 0, [0.0, 0.0]),
        (3, 2, [1.5, 1.5]),
    ]


def test_empty_sequence_embeds_as_single_zero_vector(spark, embedder):
    sequences_df = spark.createDataFrame(
        enumerate([[], ["b", None, "a"], None, ["b"]]), "id long, steps array<string>"
    )
    zero = [0.0, 0.0]
    assert collect_sorted_tuples(
        embedder.embed_sequences(sequences_df.coalesce(1))
    ) == [
        (0, [zero]),
        (1, [[0.0, -3.0], zero, [3.0, 0.0]]),
        (2, [zero]),
        (3, [[0.0, -3.0]]),
    ]
    assert [
        pooled
        for _, pooled in collect_sorted_tuples(embedder.pool(sequences_df, "max"))
    ] == [zero, [3.0, 0.0], zero, [0.0, -3.0]]


def test_precomputed_vectors_and_scalars_pass_through(spark):
    vectors_df = spark.createDataFrame(
        [([[1.0, 2.0], [3.0, 0.0]],)], "steps array<array<double>>"
    )
    assert pool_steps(vectors_df, StepReader(2), "avg").first().pooled == [2.0, 1.0]
    scalars_df = spark.createDataFrame([([1, 2],)], "steps array<int>")
    assert to_step_vectors(scalars_df, StepReader(1)).first().steps == [[1.0], [2.0]]
    with pytest.raises(ValueError, match="pooling"):
        pool_steps(vectors_df, StepReader(2), "sum")


def test_embedding_does_not_shuffle(spark, bank_dir):
    assert "Exchange" not in physical_plan(embed_descriptions(spark, bank_dir))


def test_vocabulary_keeps_most_frequent_tokens_and_breaks_ties_by_code_point(spark):
    texts_df = spark.createDataFrame(
        [("z z z я",), ("b a",), (None,)], "description string"
    )
    assert collect_sorted_tuples(tfidf.fit_vocabulary(texts_df, size=2)) == [
        ("a", 1, 1, pytest.approx(np.log(2) + 1)),
        ("z", 3, 1, pytest.approx(np.log(2) + 1)),
    ]


def test_frequent_tokens_get_finite_nonzero_vectors(spark, any_dir):
    rows = read_rows(any_dir, "bank_txns")
    counts = Counter(
        word for row in rows for word in plain_python.tokens(row["description"])
    )
    word_vectors = fit_word_vectors(spark, any_dir).collect()
    assert {row.token: row.occurrences for row in word_vectors} == {
        word: n for word, n in counts.items() if n >= 5
    }
    assert all(
        len(row.vector) == 50 and np.isfinite(row.vector).all() and np.any(row.vector)
        for row in word_vectors
    )


def test_nearest_neighbour_tokens_have_similar_cooccurrence(spark, bank_dir):
    top_tokens = sorted(
        fit_word_vectors(spark, bank_dir).collect(),
        key=lambda row: (-row.occurrences, row.token),
    )[:200]
    docs = [
        set((row["description"] or "").lower().split())
        for row in read_rows(bank_dir, "bank_txns")
    ]
    doc_term_matrix = np.array(
        [[row.token in doc for row in top_tokens] for doc in docs], float
    )
    cooccurrence = doc_term_matrix.T @ doc_term_matrix
    np.fill_diagonal(cooccurrence, 0)

    def compute_cosine_similarity(vectors: np.ndarray) -> np.ndarray:
        unit_vectors = vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
        )
        return np.where(np.eye(len(vectors)), np.nan, unit_vectors @ unit_vectors.T)

    context_similarity = compute_cosine_similarity(cooccurrence)
    nearest = np.nanargmax(
        compute_cosine_similarity(np.array([row.vector for row in top_tokens])), axis=1
    )
    assert (
        np.mean(
            context_similarity[np.arange(200), nearest]
            > np.nanmedian(context_similarity, axis=1)
        )
        >= 0.9
    )


def test_tfidf_partition_size_stays_bounded_as_input_grows(spark, tiny_partitions):
    vocabulary_df = spark.sql("VALUES ('a', 3D), ('b', 2D) AS vocabulary(token, idf)")
    for num_rows in (300, 3000):
        terms_df = tfidf.compute_tfidf_terms(
            spark.range(num_rows).selectExpr("id", "'a b b' AS description"),
            vocabulary_df,
            "id",
        )
        assert num_rows * largest_partition_share(terms_df) < 150
    assert collect_sorted_tuples(
        terms_df.groupBy("token", "term_count", "tfidf").count()
    ) == [("a", 1, 0.6, num_rows), ("b", 2, 0.8, num_rows)]


def test_coverage_scales_partitions_with_text_size_and_counts_duplicate_descriptions(
    spark, tiny_partitions
):
    ledger_df = spark.range(3000).selectExpr(
        "make_timestamp_ntz(2024, 1, int(1 + id % 28), 0, 0, 0) AS txn_date",
        "if(id % 2 = 0, 'Rent!', concat('rent ', id)) AS description",
    )
    coverage_df = coverage_by_month(ledger_df, spark.sql("SELECT 'rent' AS token"))
    assert (
        int(
            re.search(
                r"hashpartitioning\(txn_month[^)]*description[^)]*, (\d+)\)",
                physical_plan(coverage_df),
            )[1]
        )
        > 30
    )
    expected = [
        ("cleaned", 3000, 4500, 3000, 1500, 0),
        ("lowered", 3000, 4500, 1500, 1501, 1500),
    ]
    assert collect_sorted_tuples(coverage_df.drop("txn_month")) == expected


def test_pooling_with_cleaning_matches_clean_text(spark, embedder):
    # Synthetic texts with special characters and separators within and between words.
    texts = [
        "A! (b)",
        "a\x1fb\xa0-a-",
        "a-b ёa",
        "?! ΟΔΟΣ İ",
        "\u200ba b\u0301\x85a ",
        "",
        None,
    ]
    histories_df = spark.createDataFrame(
        [(i, [text]) for i, text in enumerate(texts)], "id int, steps array<string>"
    )
    cleaned_df = histories_df.withColumn(
        "steps", F.transform("steps", lambda text: clean_text(text))
    )
    assert collect_sorted_tuples(
        embedder.pool(histories_df, clean=True)
    ) == collect_sorted_tuples(embedder.pool(cleaned_df))


@pytest.mark.parametrize("lookup", ["broadcast", "joined"])
def test_unweighted_and_weighted_features_use_single_map_in_arrow(
    spark, request, monkeypatch, lookup
):
    if lookup == "joined":
        request.getfixturevalue("no_broadcasts")
    monkeypatch.setattr("duecast.models.search.materialize", lambda df: df)
    words_df = spark.sql(
        "VALUES ('a', array(4F), 3D), ('b', array(8F), 1D) AS words(token, vector, idf)"
    )
    history_expr = "array(struct('a b' AS description), struct('c' AS description)) AS transactions"
    features_df, _ = build_history_features(
        spark.range(1).selectExpr("id", history_expr),
        words_df.drop("idf"),
        words_df.drop("vector"),
    )
    assert physical_plan(features_df).count("MapInArrow") == 1
    assert features_df.first().features == [6.0, 3.0, 5.0, 2.5]
