import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from duecast.llm.line_dedup import remove_repeated_lines
from duecast.llm.prefix_doubling import find_repeated_prefixes
from duecast.llm.queries import repeated_line_removal
from duecast.llm.scratch import Scratch
from duecast.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

RESULT_COLUMNS = ("doc_id", "text", "n_removed_lines")


def test_query_matches_brute_force(spark, small_dir):
    texts = read_column_by_key(small_dir, "documents", "doc_id", "text")
    expected = brute_force.remove_duplicate_lines(texts, 1, None)
    assert (
        collect_sorted_tuples(repeated_line_removal(spark, small_dir), *RESULT_COLUMNS)
        == expected
    )


def test_keeps_only_first_occurrence_of_isolated_short_line(spark):
    texts = {
        doc_id: f"start {doc_id}\nRead more\nmiddle {doc_id}\n*\nend {doc_id}"
        for doc_id in range(40)
    }
    assert collect_sorted_tuples(
        remove_repeated_lines(documents(spark, texts)), *RESULT_COLUMNS
    ) == [
        (0, texts[0], 0),
        *[
            (doc_id, f"start {doc_id}\nmiddle {doc_id}\nend {doc_id}", 2)
            for doc_id in range(1, 40)
        ],
    ]


def test_repeated_prefixes_are_ranked_lexicographically(spark):
    words = ["mississippi", "missis"]
    rows = [
        (seq, i, letter, i, i + 1)
        for seq, word in enumerate(words)
        for i, letter in enumerate(word)
    ]
    symbols_df = create_local_dataframe(
        spark, rows, "seq int, position int, symbol string, start int, stop int"
    )
    with Scratch(spark) as scratch:
        result = (
            find_repeated_prefixes(symbols_df, F.col("seq"), scratch)
            .orderBy("span", "rank")
            .collect()
        )
    counts = Counter(
        word[i : i + span]
        for word in words
        for span in (1, 2, 4, 8)
        for i in range(len(word) - span + 1)
    )
    expected = sorted(
        (prefix for prefix in counts.elements() if counts[prefix] > 1),
        key=lambda x: (len(x), x),
    )
    assert [words[row.seq][row.start : row.stop] for row in result] == expected


def test_random_lines_match_brute_force_and_runs_reference_valid_sources(
    spark, no_broadcasts
):
    rng = random.Random(3)
    texts = {
        doc_id: "\n".join(
            rng.choices([*"abcdefg", " a\r", "", "long one"], k=doc_id % 14)
        )
        for doc_id in range(150)
    }
    result = (
        remove_repeated_lines(documents(spark, texts), min_lines=3, lone_line_chars=8)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        tuple(row[name] for name in RESULT_COLUMNS) for row in result
    ] == brute_force.remove_duplicate_lines(texts, 3, 8)
    lines = {
        doc_id: [line.strip() for line in text.split("\n") if line.strip()]
        for doc_id, text in texts.items()
    }
    for row in result:
        for start, stop, source_id, source_start in row.repeated_runs:
            assert (source_id, source_start) < (row.doc_id, start)
            assert (
                lines[row.doc_id][start:stop]
                == lines[source_id][source_start : source_start + stop - start]
            )


def test_repeated_runs_equal_maximal_repeats(spark):
    rng = random.Random(8)
    sequences = ["ABX", "YBC", "ABC", "ABC", "z" * 23]
    for _ in range(60):
        slices = [
            (seq, *sorted(rng.choices(range(len(seq) + 1), k=2)))
            for seq in rng.choices(sequences[4:], k=3)
        ]
        sequences.append(
            "".join(seq[start:stop] + rng.choice("abc") for seq, start, stop in slices)
        )
    result_df = remove_repeated_lines(
        documents(spark, dict(enumerate(map("\n".join, sequences))))
    )
    actual = [
        runs for _, runs in collect_sorted_tuples(result_df, "doc_id", "repeated_runs")
    ]
    assert actual == brute_force.find_maximal_repeats(sequences) and actual[3] == [
        (0, 3, 2, 0)
    ]


def test_handles_edge_case_rows_and_reports_maximal_run(spark):
    block = "a\nb\nc\nd\ne"
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (None, block),
        (1, None),
        (2, ""),
        (3, f"x\n{block}"),
        (3, f"x\n{block}"),
        (4, f"{long_text}\n{block}\n\ny"),
    ]
    result = (
        remove_repeated_lines(with_conflicting_columns(documents(spark, rows), "runs"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        "",
        None,
        "",
        f"x\n{block}",
        f"x\n{block}",
        f"{long_text}\ny",
    ]
    assert result[-1].repeated_runs == [(30_000, 30_005, 3, 1)]
    assert_conflicting_columns_preserved(result)


def test_handles_empty_table_and_rejects_invalid_min_lines(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_lines(documents(spark, []), min_lines=0)
