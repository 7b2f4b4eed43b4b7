import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from duecast.llm.phrases import Phrasing
from duecast.llm.queries import repeated_substring_removal
from duecast.llm.substring_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def assert_matches_brute_force(result: list, texts: list, min_bytes: int) -> None:
    expected = brute_force.remove_duplicate_substrings(texts, min_bytes)
    assert [(row.removed_spans, row.kept_bytes) for row in result] == expected
    for row, text in zip(result, texts):
        data = (text or "").encode()
        boundaries = [
            0,
            *[offset for span in row.removed_spans for offset in span],
            len(data),
        ]
        retained_segments = [
            data[start:stop].decode(errors="ignore")
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
        assert row.text == (text and "".join(retained_segments))
        assert (row.n_bytes, row.n_removed) == (
            len(data),
            len(data) - len(row.kept_bytes),
        )


def test_query_matches_brute_force(spark, small_dir):
    texts = read_column_by_key(small_dir, "documents", "doc_id", "text")
    result_df = repeated_substring_removal(spark, small_dir)
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_shared_passages", "has_repeated_passage"
    ) == sorted(
        (doc_id, count, count > 0)
        for doc_id, count in zip(
            texts, brute_force.count_shared_ngrams([*texts.values()], 51)
        )
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == sorted(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(),
            brute_force.remove_duplicate_substrings([*texts.values()], 400),
        )
    )


def test_handles_threshold_lengths_frequent_repeats_periodic_text_and_edge_case_rows(
    spark,
):
    rng = random.Random(4)

    def generate_text(size: int, alphabet: str = "abcdefgh ") -> str:
        return "".join(rng.choices(alphabet, k=size))

    texts = [
        None,
        "",
        "short",
        "short",
        "x" * 400,
        "y" * 401,
        "ab" * 200 + "a",
        "uvw" * 900,
        generate_text(70) * 9,
    ]
    for size in (399, 400, 401, 450):
        shared_text = generate_text(size)
        texts += [
            f"{generate_text(90)}<{shared_text}>{generate_text(300)}",
            f"{shared_text}]{generate_text(30)}",
            f"[{shared_text}",
        ]
    split_text = generate_text(600)
    frequent_text = generate_text(430)
    duplicate_text = generate_text(500)
    accented_text = generate_text(300, "éèñü")
    texts += [
        split_text,
        split_text[:300],
        split_text[300:],
        duplicate_text,
        duplicate_text,
        f"é{accented_text}é",
        f"©{accented_text}è",
        generate_text(200_000) + frequent_text,
    ]
    texts += [
        generate_text(rng.randrange(60), "ab")
        + frequent_text[i % 50 :]
        + generate_text(20, "ab")
        for i in range(150)
    ]
    rows = [
        (None if i < 3 else i // 2, text, f"{i:03}") for i, text in enumerate(texts)
    ]
    result = (
        remove_repeated_substrings(
            with_conflicting_columns(documents(spark, rows), "spans")
        )
        .orderBy("lang")
        .collect()
    )
    assert_matches_brute_force(result, texts, 400)
    assert_conflicting_columns_preserved(result)


def test_removes_dense_short_repeats(spark, no_broadcasts):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("abé", [5, 4, 1], k=rng.randrange(120))) for _ in range(300)
    ]
    result = (
        remove_repeated_substrings(documents(spark, list(enumerate(texts))), 17)
        .orderBy("doc_id")
        .collect()
    )
    assert_matches_brute_force(result, texts, 17)


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


@settings(deadline=None, max_examples=300)
@given(
    *[
        st.text("abc", min_size=min_size, max_size=80).map(str.encode)
        for min_size in (0, 1, 0)
    ]
)
def test_window_core_boundaries_are_independent_of_context(prefix, window, suffix):
    def get_core_boundaries(data: bytes, start: int) -> list[int]:
        phrasing = Phrasing.of(data, len(window))
        block_index = (phrasing.starts <= start).sum() - 1
        first_cut = phrasing.first_cuts[block_index]
        num_phrases = phrasing.phrases[block_index]
        return (
            (phrasing.cuts[first_cut : first_cut + num_phrases + 1] - start).tolist()
            if num_phrases
            else []
        )

    assert get_core_boundaries(
        prefix + window + suffix, len(prefix)
    ) == get_core_boundaries(window, 0)
