import random
from collections import Counter

import pytest

from duecast.llm.hamming_join import find_hamming_edges
from duecast.llm.queries import simhash_groups
from duecast.llm.scratch import Scratch
from duecast.llm.simhash import SimHashGroups
from duecast.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    read_column_by_key,
    text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def find_similar_pairs(
    spark, fingerprints: set[int], distance: int, bucket_rows: int
) -> list[tuple]:
    fingerprints_df = create_local_dataframe(
        spark,
        [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints],
        "fingerprint bigint",
    )
    with Scratch(spark) as scratch:
        edges = find_hamming_edges(
            fingerprints_df, distance, scratch, bucket_rows
        ).collect()
    return [(src % 2**64, dst % 2**64) for src, dst in edges]


def test_query_matches_brute_force(spark, bank_dir):
    texts = read_column_by_key(bank_dir, "documents", "doc_id", "text")
    fingerprints = {
        doc_id: brute_force.simhash(content) for doc_id, content in texts.items()
    }
    roots = brute_force.hamming_components(fingerprints, 2)
    assert collect_sorted_tuples(simhash_groups(spark, bank_dir)) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", root, doc_id == root)
        for doc_id, root in roots.items()
    )


def test_groups_near_duplicates_with_different_fingerprints(spark, no_broadcasts):
    texts = {
        doc_id: f"{text(doc_id % 3, 600)} {text(f'end {doc_id}', doc_id % 7)}"
        for doc_id in range(150)
    }
    fingerprints = {
        doc_id: brute_force.simhash(content) for doc_id, content in texts.items()
    }
    roots = brute_force.hamming_components(fingerprints, 2)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, root in roots.items()
    )
    assert (
        dict(
            collect_sorted_tuples(
                SimHashGroups(documents(spark, texts)).membership(),
                "doc_id",
                "component_id",
            )
        )
        == roots
    )


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(1, 1), (2, 1), (2, 12), (2, 1024), (3, 1), (4, 6)]
)
def test_preserves_connected_components_at_any_index_depth(
    spark, no_broadcasts, distance, bucket_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value: int, num_flips: int, bits: range = range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, num_flips))

    fingerprints = {
        0,
        1,
        2**63,
        2**64 - 1,
        *(flip_random_bits(7, rng.randrange(2 * distance + 2)) for _ in range(250)),
    }
    # Add isolated pairs so no transitive path can hide a missed edge. Flipped bits are clustered or spread out.
    for pair_index in range(400):
        value, width = rng.getrandbits(64), rng.choice((8, 16, 32, 64))
        start = rng.randrange(0, 64, width)
        fingerprints |= {
            value,
            flip_random_bits(
                value, 1 + pair_index % (distance + 1), range(start, start + width)
            ),
        }
    expected = brute_force.hamming_components(
        {value: value for value in fingerprints}, distance
    )
    assert (
        brute_force.components(
            fingerprints, find_similar_pairs(spark, fingerprints, distance, bucket_rows)
        )
        == expected
    )


def test_dense_cluster_is_connected_with_few_edges_per_fingerprint(spark):
    cluster = {1 << i | 1 << j for i in range(64) for j in range(64)}
    edges = find_similar_pairs(spark, cluster, 2, 256)
    assert set(brute_force.components(cluster, edges).values()) == {1} and len(
        edges
    ) < 10 * len(cluster)


def test_handles_edge_case_rows(spark):
    long_text = text("long", 70_000)
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A  B"),
        (4, "A  B"),
        (5, long_text),
        (6, f"{long_text} end"),
    ]
    rows += [(7, "one two three four"), (7, "É"), (8, "é"), (None, "only here")]
    groups = SimHashGroups(
        with_conflicting_columns(documents(spark, rows), "identity", "kept")
    )
    actual = Counter(
        (doc_id, fingerprint % 2**64, *rest)
        for doc_id, fingerprint, *rest in groups.membership().collect()
    )
    roots = [4, 1, 1, 1, 4, 4, 5, 5, 7, 7, 8, None]
    assert actual == Counter(
        (doc_id, brute_force.simhash(content), root, doc_id == root)
        for (doc_id, content), root in zip(rows, roots)
    )
    deduplicated_rows = groups.survivors().orderBy("doc_id").collect()
    assert [row.doc_id for row in deduplicated_rows] == [None, 1, 4, 5, 7, 7, 8]
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_handles_empty_input_and_rejects_invalid_options(spark):
    groups = SimHashGroups(documents(spark, []))
    assert groups.membership().collect() == groups.survivors().collect() == []
    for options in ({"shingle_words": 0}, {"max_distance": 20}):
        with pytest.raises(ValueError):
            SimHashGroups(documents(spark, []), **options)
