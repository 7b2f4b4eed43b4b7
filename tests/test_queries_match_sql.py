"""Check every query that has a SQL equivalent against the result of running that SQL in DuckDB."""

import importlib
import inspect
from functools import partial

import pytest

from duecast.runtime import run_concurrently
from tests.support import assert_matches_sql

TOPICS = (
    "exports",
    "transactions",
    "histories",
    "features",
    "text",
    "sampling",
    "examples",
    "evaluation",
)
QUERIES_USING_LOOKUPS = (
    "filter_active_clients",
    "application_histories",
    "encode_categories",
    "tfidf_descriptions",
    "embed_descriptions",
    "embed_descriptions_tfidf",
    "entity_embed",
    "pool_history",
    "vocabulary_coverage",
    "class_weights",
    "assemble_application_examples",
    "gini_by_segment",
)


def find_queries_with_sql() -> dict:
    queries = {}
    for topic in TOPICS:
        query_module = importlib.import_module(f"duecast.plans.{topic}")
        sql_module = importlib.import_module(f"duecast.plans.{topic}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if query.__module__ == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                queries[name] = query, getattr(sql_module, name.upper())
    return queries


QUERIES = find_queries_with_sql()


def compare(spark, name: str, data_dir: str) -> None:
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, bank_dir, awkward_dir, empty_dir, name):
    run_concurrently(
        spark,
        [
            partial(compare, spark, name, data_dir)
            for data_dir in (bank_dir, awkward_dir, empty_dir)
        ],
    )


@pytest.mark.parametrize("name", QUERIES_USING_LOOKUPS)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, no_broadcasts, name
):
    compare(spark, name, awkward_dir)
