import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from duecast.llm.encoders import Encoder, TokenizerFile, dictionary_encode_words
from duecast.llm.queries import ALIGNED_TOKENIZERS, tokenizer_alignment
from duecast.llm.shared_cuts import find_group_ends
from duecast.llm.token_alignment import TokenAlignment, groups_digest
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    read_column_by_key,
    text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

TEXT_FRAGMENTS = [
    *" \n\t\xa0 　\x85\x1c\x00'.é😀中1",
    "  ",
    " the",
    "'s",
    "ing",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS
    ]


@pytest.fixture(scope="module")
def encoders(files) -> list[Encoder]:
    return [TokenizerFile.read(path).load() for path in files]


@pytest.fixture(scope="module")
def plain_groups(files):
    """Return a function that computes reference alignment groups by encoding a full text with both tokenizer libraries."""
    byte_tokenizer = Tokenizer.from_file(files[0])
    sp_tokenizer = SentencePieceProcessor(model_file=files[1])
    byte_tokenizer.encode_special_tokens = True

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(content: str | None) -> list[tuple]:
        encoding = byte_tokenizer.encode(f" {content}", add_special_tokens=False)
        # Byte-level tokens have one character per byte, and only their lengths matter here.
        a_tokens = [
            (token_id, bytes(len(token)))
            for token_id, token in zip(encoding.ids, encoding.tokens)
        ]
        b_tokens = [
            (token_id, piece_to_bytes(sp_tokenizer.id_to_piece(token_id)))
            for token_id in sp_tokenizer.encode(content or "")
        ]
        is_lossless = b"".join(data for _, data in b_tokens) == f" {content}".encode()
        return brute_force.align_tokens(a_tokens, b_tokens) if is_lossless else []

    return compute_groups


def test_query_matches_brute_force(spark, bank_dir, plain_groups):
    texts = read_column_by_key(bank_dir, "documents", "doc_id", "text")
    expected = brute_force.alignment_summaries(
        [plain_groups(content) for content in texts.values()]
    )
    assert collect_sorted_tuples(tokenizer_alignment(spark, bank_dir)) == sorted(
        (doc_id, *summary) for doc_id, summary in zip(texts, expected)
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "ab"]), max_size=60), max_size=4))
def test_bisection_finds_all_shared_token_boundaries(markers_by_doc):
    # Each marker lists the tokenizers that end a token at that byte. Both end a token at the end of a text.
    markers = [
        marker
        for doc_markers in markers_by_doc
        if doc_markers
        for marker in [*doc_markers, "ab"]
    ]
    a_ends, b_ends = (
        np.flatnonzero([side in marker for marker in markers]) for side in "ab"
    )
    a_bounds = np.cumsum(
        [
            0,
            *(
                sum("a" in marker for marker in doc_markers) + bool(doc_markers)
                for doc_markers in markers_by_doc
            ),
        ]
    )
    last_a, last_b = find_group_ends(a_ends, b_ends, a_bounds)
    assert (
        a_ends[last_a].tolist()
        == b_ends[last_b].tolist()
        == [offset for offset, marker in enumerate(markers) if marker == "ab"]
    )


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1, max_size=12).map("".join),
        max_size=3,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    arrays = [
        pa.array([b""]),
        pa.array([b" unused", *(f" {content}".encode() for content in texts)])[1:],
    ]
    words, (_, word_indices) = dictionary_encode_words(arrays, keep_whole=False)
    for encoder in encoders:
        token_ids = encoder.token_ids(words)[0].to_pylist()
        actual = [
            [token_id for index in indices for token_id in token_ids[index]]
            for indices in word_indices.to_pylist()
        ]
        assert actual == encoder.encode([f" {content}" for content in texts])


def test_skips_word_splitting_for_vocabulary_with_multiword_tokens(encoders):
    assert Encoder(pa.array([b" of the"]), list).joins_words and not any(
        encoder.joins_words for encoder in encoders
    )
    assert dictionary_encode_words([pa.array([b" of the", b""])], keep_whole=True)[
        0
    ].to_pylist() == [b" of the"]


def test_handles_edge_case_rows(spark, files, plain_groups):
    texts = [
        None,
        "",
        " ",
        "a ▁ b",
        "twice over",
        "twice over",
        "".join(TEXT_FRAGMENTS),
        "中" * 3000,
        text("long", 70_000),
    ]
    corpus_df = documents(
        spark, [(None if i < 2 else i // 2, content) for i, content in enumerate(texts)]
    )
    # The last text is deliberately invalid UTF-8.
    invalid_utf8_df = corpus_df.limit(1).withColumns(
        {"doc_id": F.lit(9), "text": F.lit(b"a \xff b").cast("string")}
    )
    alignment = TokenAlignment(
        with_conflicting_columns(corpus_df.union(invalid_utf8_df), "a_ids", "data"),
        *files,
    )
    actual = alignment.summarize(
        "*", alignment.link_scores().alias("scores"), groups_digest().alias("sha")
    ).collect()
    groups_by_doc = [*map(plain_groups, texts), []]
    expected = [
        (
            *[
                [token_id for group in doc_groups for token_id in group[side]]
                for side in (0, 1)
            ],
            *[[len(group[side]) for group in doc_groups] for side in (0, 1)],
            summary[4:6],
            summary[6],
        )
        for doc_groups, summary in zip(
            groups_by_doc, brute_force.alignment_summaries(groups_by_doc)
        )
    ]
    assert sorted(row[1:] for row in actual) == sorted(expected)
    assert sorted(row.doc_id or 0 for row in actual if not row.a_ids) == [0, 0, 1, 9]


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(spark, files):
    alignment = TokenAlignment(documents(spark, []), *files)
    assert (
        alignment.groups.select(alignment.link_scores()).collect()
        == alignment.link_counts.collect()
        == []
    )
    with pytest.raises(ValueError):
        TokenAlignment(documents(spark, []), files[0], "ranks.txt")
