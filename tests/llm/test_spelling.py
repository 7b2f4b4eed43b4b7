import random
import re
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duecast.llm.acceptors import Acceptor
from duecast.llm.spelling import count_words, group_variants, extract_letter_runs
from duecast.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import collect_sorted_tuples

VOCABULARY_SCHEMA = "word string, n bigint"
WORD_LISTS = st.sets(st.text("abé", max_size=5), max_size=40).map(sorted)


@settings(deadline=None, max_examples=300)
@given(WORD_LISTS)
def test_acceptor_finds_each_one_edit_pair_once(words):
    actual = sorted(
        tuple(sorted((words[i], words[j]))) for i, j in Acceptor(words).one_edit_pairs()
    )
    assert actual == [
        pair for pair in combinations(words, 2) if brute_force.is_one_edit_apart(*pair)
    ]


@settings(deadline=None)
@given(WORD_LISTS.filter(len))
def test_acceptor_has_one_state_per_suffix_set(words):
    prefixes = {word[:end] for word in words for end in range(len(word) + 1)}
    suffix_sets = {
        frozenset(word[len(prefix) :] for word in words if word.startswith(prefix))
        for prefix in prefixes
    }
    assert len(Acceptor(words).arcs) == len(suffix_sets) + 1


def test_repeated_partition_splits_do_not_drop_or_duplicate_pairs(spark, no_broadcasts):
    rng = random.Random(1)
    words = [
        "".join(letters) for size in range(6) for letters in product("abé", repeat=size)
    ]
    counts = {word: 2 ** rng.randrange(9) for word in rng.sample(words, 280)}
    grouped_df = group_variants(
        create_local_dataframe(spark, counts.items(), VOCABULARY_SCHEMA),
        partition_words=9,
    )
    assert collect_sorted_tuples(grouped_df) == brute_force.spelling_variants(counts)


def test_handles_variant_chains_ties_and_edge_case_rows(spark):
    long_word = "ab" * 20_000
    counts = {"x" * size: 2**size for size in range(12)} | {
        "cat": 3,
        "cut": 6,
        "cät": 6,
        "c😀t": 4,
        "alone": 1,
    }
    counts |= {long_word: 9, long_word[1:]: 4}
    rows = [
        *(counts | {"cut": 4}).items(),
        ("cut", 1),
        ("cut", 1),
        (None, 5),
        ("cot", None),
        ("cit", 0),
    ]
    grouped_rows = collect_sorted_tuples(
        group_variants(
            with_conflicting_columns(
                create_local_dataframe(spark, rows, VOCABULARY_SCHEMA), "root", "prefix"
            )
        )
    )
    assert grouped_rows == brute_force.spelling_variants(counts)
    assert {
        ("", "x", "x" * 11, 1, 1, 2),
        ("cat", "cut", "cut", 3, 3, 6),
        ("c😀t", None, "c😀t", 4, 3, None),
    } < {*grouped_rows}


def test_counts_words_without_truncating_texts(spark):
    texts = [
        None,
        "",
        "Éclair éCLAIR éclair, ÉCLAIR3éclair tiny tiny tiny",
        "filler " * 50_000 + "Éclair",
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, [(1, text) for text in texts]), "word", "n"
    )
    counts = Counter(
        word
        for text in texts
        for word in re.findall("[a-z\xc0-\xff]{5,}", brute_force.ascii_lower(text))
    )
    assert collect_sorted_tuples(
        count_words(corpus_df, F.explode(extract_letter_runs("text")))
    ) == sorted(counts.items())


def test_handles_empty_input_and_rejects_invalid_min_ratio(spark):
    assert (
        group_variants(create_local_dataframe(spark, [], VOCABULARY_SCHEMA)).collect()
        == []
    )
    with pytest.raises(ValueError):
        group_variants(
            create_local_dataframe(spark, [], VOCABULARY_SCHEMA), min_ratio=1
        )
