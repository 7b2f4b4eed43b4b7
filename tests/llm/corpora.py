"""Helpers for building small test corpora from synthetic words."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.runtime import create_local_dataframe
from tests.plain_python import read_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "_key",
    "_range",
    "_salt",
    "count",
    "path",
    "seq",
    "site",
    "text_key",
    "first",
    "tokens",
    "a.b",
)


def generate_words(seed, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        f"w{int(rng.paretovariate(0.3)) % 10**6}{rng.choice('aéß')}"
        for _ in range(n_words)
    ]


def text(seed, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from an ID-to-text mapping, or from rows that may have duplicate IDs."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("theirs").alias(name)
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
        ],
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "theirs" for row in rows for name in CONFLICTING_COLUMNS
    )


def read_column_by_key(data_dir: str, table: str, key_col: str, value_col: str) -> dict:
    return {row[key_col]: row[value_col] for row in read_rows(data_dir, table)}
