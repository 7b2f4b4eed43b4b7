import hashlib
import random

from duecast.llm.decontamination import (
    PositionalIndex,
    extract_benchmark_phrases,
    compute_contamination,
    drop_contaminated,
)
from duecast.llm.queries import benchmark_contamination
from duecast.llm.queries_sql import BENCHMARK_CONTAMINATION
from duecast.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    read_column_by_key,
    text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"
REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def test_query_matches_brute_force(spark, bank_dir):
    texts = read_column_by_key(bank_dir, "documents", "doc_id", "text")
    expected = brute_force.contamination(
        texts,
        list(read_column_by_key(bank_dir, "benchmark", "item_id", "text").items()),
    )
    assert any(row[-1] for row in expected)
    result_df = benchmark_contamination(spark, bank_dir)
    assert_matches_sql(result_df, BENCHMARK_CONTAMINATION, bank_dir)
    assert collect_sorted_tuples(result_df) == [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, item_ids, is_contaminated in expected
    ]


def test_edge_case_texts_and_items_match_brute_force(spark, no_broadcasts):
    rng, passage = random.Random(6), text("item", 20)
    items = [
        (9, passage),
        (10, passage.upper()),
        (100, passage),
        (100, "Élan, vital"),
        (None, "lonely"),
        (1, None),
    ]
    items += [
        (2, "?!"),
        (3, "a " * 30),
        (4, "never seen"),
        *[(20 + size, " ".join(rng.choices("ab", k=size))) for size in (7, 16)],
    ]
    texts = [
        None,
        "",
        "élan vital",
        "ÉLAN_vital",
        "Élan vital",
        "a " * 500,
        f"{text('long', 50_000)} {passage}",
    ]
    texts += ["lonely" + " x" * size for size in (19, 20)] + [
        " ".join(passage.split()[:size]) for size in (12, 13, 13)
    ]
    texts += ["-".join(rng.choices("abAB", k=60)) for _ in range(60)]
    index = PositionalIndex.build(documents(spark, list(enumerate(texts))))
    result_df = compute_contamination(
        index, create_local_dataframe(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_sorted_tuples(
        result_df, *REPORT_COLUMNS
    ) == brute_force.contamination(dict(enumerate(texts)), items)


def test_saved_index_finds_exact_and_proximity_matches(spark, tmp_path):
    texts = ["x a b c", "a x b x c", "a x x b x c", "c b a", "a a b c", "a b x x c"]
    PositionalIndex.build(
        documents(spark, list(enumerate(texts))), str(tmp_path / "index")
    )
    index = PositionalIndex.load(spark, str(tmp_path / "index"))
    matches_df = index.search(
        extract_benchmark_phrases(
            create_local_dataframe(spark, [(1, "a b c")], BENCHMARK_SCHEMA)
        ),
        slop=2,
    )
    assert collect_sorted_tuples(
        matches_df.join(index.documents, "doc"), "doc_id", "start", "stop", "exact"
    ) == [
        (0, 1, 4, True),
        (1, 0, 5, False),
        (4, 0, 4, False),
        (4, 1, 4, True),
        (5, 0, 5, False),
    ]


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    rows = [
        (None, "a b"),
        (None, "clean"),
        (1, "a x"),
        (1, "x b"),
        (2, "a b"),
        (2, "a b"),
        (3, None),
        (3, None),
    ]
    clean_df = drop_contaminated(
        with_conflicting_columns(documents(spark, rows)),
        create_local_dataframe(spark, [(1, "a b")], BENCHMARK_SCHEMA),
    )
    result = clean_df.orderBy("doc_id", "text").collect()
    assert [(row.doc_id, row.text) for row in result] == [
        row for row in rows if row[1] != "a b"
    ]
    assert_conflicting_columns_preserved(result)


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, {1: "a"}),
            create_local_dataframe(spark, [], BENCHMARK_SCHEMA),
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, []),
            create_local_dataframe(spark, [(1, "a")], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
