import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duecast.llm.chosen_path import ChosenPathJoin
from duecast.llm.components import connected_components
from duecast.llm.near_duplicates import NearDuplicates
from duecast.llm.queries import near_duplicate_groups
from duecast.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from duecast.llm.scratch import Scratch
from duecast.llm.shingles import (
    compute_child_nodes,
    find_local_components,
    build_shingle_set,
)
from duecast.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    read_column_by_key,
    text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_sorted_tuples


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_query_matches_brute_force(spark, small_dir):
    texts = read_column_by_key(small_dir, "documents", "doc_id", "text")
    result_df = near_duplicate_groups(spark, small_dir)
    assert collect_sorted_tuples(result_df) == brute_force.near_duplicate_groups(
        texts, 4
    )
    assert_matches_sql(result_df, NEAR_DUPLICATE_GROUPS, small_dir)


@pytest.mark.parametrize("leaf_sets", [2, 20])
def test_dense_clusters_chains_and_threshold_pairs_match_brute_force(spark, leaf_sets):
    rng = random.Random(1)
    base_words = generate_words("crowd", 120)
    texts = []
    for variant_id in range(150):
        edited_words = list(base_words)
        for i in rng.sample(range(120), rng.choice([0, 1, 1, 2, 4, 5])):
            edited_words[i] = f"edit{variant_id % 100}"
        texts.append(" ".join(edited_words))
    texts += [
        make_numbered_words("chain", 8 * step, 8 * step + 100) for step in range(12)
    ]
    for pair_id in range(20):
        # Even-numbered pairs share 80 of 100 shingles, and odd-numbered pairs share 79.
        texts += [
            make_numbered_words(f"p{pair_id}_", 0, 103),
            make_numbered_words(f"p{pair_id}_", 0, 83 - pair_id % 2),
        ]
    # These texts overlap only in a common passage, except for the near-duplicate pairs among them.
    texts += [
        f"{make_numbered_words('passage', 0, 40)} {make_numbered_words(f'own{i % 130}_', 0, 60)} {i}"
        for i in range(150)
    ]
    rng.shuffle(texts)
    near_duplicates = NearDuplicates(
        documents(spark, list(enumerate(texts))), 4, ChosenPathJoin(leaf_sets=leaf_sets)
    )
    assert collect_sorted_tuples(
        near_duplicates.membership()
    ) == brute_force.near_duplicate_groups(dict(enumerate(texts)), 4)


def test_maintains_recall_when_dense_cluster_exceeds_planned_depth(spark, monkeypatch):
    # With zero planned branchings, a few hundred sets are enough to exceed the planned tree depth.
    monkeypatch.setattr("duecast.llm.chosen_path.PLANNED_BRANCHINGS", 0)
    # Jaccard similarity is 80/100 for near-duplicate pairs and 78/102 for all other pairs.
    texts = {
        doc_id: f"{make_numbered_words('template', 0, 78)} {make_numbered_words(f'twin{doc_id // 2}_', 0, 2)} {make_numbered_words(f'own{doc_id}_', 0, 10)}"
        for doc_id in range(600)
    }
    result = (
        NearDuplicates(documents(spark, texts), 1, ChosenPathJoin(leaf_sets=10))
        .membership()
        .collect()
    )
    assert all(row.component_id // 2 == row.doc_id // 2 for row in result)
    assert sum(not row.kept for row in result) >= 299


def test_handles_edge_case_rows(spark, no_broadcasts):
    long_text = text("long", 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, ""),
        (5, "Two  Words"),
        (6, "two\twords"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (9, long_text),
        (10, long_text + " more"),
        (11, "twin"),
        (11, "twin"),
        (None, "twin"),
        (None, "nameless"),
    ]
    near_duplicates = NearDuplicates(
        with_conflicting_columns(documents(spark, rows), "kept")
    )
    assert collect_sorted_tuples(
        near_duplicates.membership(), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (None, 11, False),
        *[
            (doc_id, {6: 5, 10: 9}.get(doc_id, doc_id), doc_id not in (6, 10))
            for doc_id in (*range(1, 12), 11)
        ],
    ]
    deduplicated_rows = near_duplicates.survivors().orderBy("doc_id").collect()
    assert [row.doc_id for row in deduplicated_rows] == [
        None,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        11,
    ]
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_empty_table(spark):
    near_duplicates = NearDuplicates(documents(spark, []))
    assert (
        near_duplicates.membership().collect()
        == near_duplicates.survivors().collect()
        == []
    )


def test_connected_components_of_path_and_star_graphs(spark):
    vertices = random.Random(2).sample(range(1000), 240)
    edges = [
        *zip(vertices[:20], vertices[1:21]),
        *[(999_999, vertex) for vertex in vertices[30:]],
    ]
    with Scratch(spark) as scratch:
        actual = dict(
            connected_components(
                create_local_dataframe(spark, edges, "one bigint, other bigint"),
                scratch,
            ).collect()
        )
    assert actual == brute_force.components(
        {vertex for edge in edges for vertex in edge}, edges
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text("abA \n", min_size=1, max_size=24).filter(str.strip),
        min_size=2,
        max_size=8,
    )
)
def test_local_components_match_brute_force(texts):
    shingle_sets = [build_shingle_set(content.encode(), 2) for content in texts]
    expected = brute_force.near_duplicate_groups(dict(enumerate(texts)), 2)
    assert list(
        zip(map(len, shingle_sets), find_local_components(shingle_sets, Fraction(4, 5)))
    ) == [row[1:3] for row in expected]


def test_collision_rate_follows_jaccard_similarity():
    left, right = (
        build_shingle_set(make_numbered_words("w", 0, size).encode(), 1)
        for size in (100, 80)
    )
    assert np.mean(
        compute_child_nodes(left, 7, 20_000, 2)
        == compute_child_nodes(right, 7, 20_000, 2)
    ) == pytest.approx(0.64, abs=0.015)
    assert (
        ChosenPathJoin(recall=0.9).trees < ChosenPathJoin().trees
        and ChosenPathJoin(similarity=1).trees == 1
    )
