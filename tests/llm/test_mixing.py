from collections import Counter
from struct import pack

import pytest
from xxhash import xxh64_intdigest

from duecast.llm.mixing import (
    MixtureLevel,
    allocate_budget,
    mix_sources,
    warn_of_missed_shares,
)
from duecast.llm.queries import DOMAIN_WEIGHTS, source_mixture
from duecast.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    read_column_by_key,
    text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (40, {"ax": 5, "ay": 15, "bx": 10, "by": 10}),
        # The shortfall in ax is reallocated to its sibling, so b is unaffected.
        (160, {"ax": 10, "ay": 70, "bx": 40, "by": 40}),
        (400, {"ax": 10, "ay": 100, "bx": 145, "by": 145}),
        (9000, {"ax": 10, "ay": 100, "bx": 200, "by": 1000}),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, budget, expected):
    available_tokens = {"ax": 5, "ay": 50, "az": 999, "bx": 100, "by": 500}
    leaves_df = create_local_dataframe(
        spark,
        [(list(path), n_tokens) for path, n_tokens in available_tokens.items()],
        "path array<string>, supply long",
    )
    levels = [
        MixtureLevel("domain"),
        MixtureLevel("source", {("a", "y"): 3, "y": 1, "z": 0}),
    ]
    assert {
        "".join(row.path): row.quota
        for row in allocate_budget(leaves_df, levels, budget, 2).collect()
    } == expected


def test_each_leaf_samples_in_seeded_epoch_order_up_to_quota(spark, no_broadcasts):
    rows = [
        (doc_id, text(doc_id, 5 + doc_id % 7), "en", "big" if doc_id % 10 else "small")
        for doc_id in range(400)
    ]

    def spark_hash(*values: bytes) -> int:
        state = 42
        for value in values:
            state = xxh64_intdigest(value, state)
        return state - (state >> 63 << 64)

    def compute_sort_key(epoch: int, doc_id: int, content: str) -> int:
        return spark_hash(
            b"mix:42",
            pack("<i", epoch),
            pack("<q", spark_hash(pack("<q", doc_id), content.encode())),
        )

    cumulative_tokens, expected = Counter(), []
    for epoch, _, doc_id, *_, source in sorted(
        (epoch, compute_sort_key(epoch, *row[:2]), *row)
        for epoch in range(3)
        for row in rows
    ):
        cumulative_tokens[source] += 5 + doc_id % 7
        if cumulative_tokens[source] - (5 + doc_id % 7) / 2 <= 800:
            expected.append((doc_id, epoch))
    df = documents(spark, rows).repartition(5)
    mixed_rows = (
        mix_sources(df, [MixtureLevel("source")], 1600, max_epochs=3)
        .orderBy("epoch", "draw")
        .collect()
    )
    assert [(row.doc_id, row.epoch) for row in mixed_rows] == expected
    assert {(row.source, row.epoch) for row in mixed_rows} == {
        ("big", 0),
        ("small", 0),
        ("small", 1),
        ("small", 2),
    }


def test_query_meets_token_budget_and_domain_weights(spark, bank_dir):
    budget = sum(
        len(brute_force.words(content))
        for content in read_column_by_key(
            bank_dir, "documents", "doc_id", "text"
        ).values()
    )
    tokens_by_domain = dict(
        source_mixture(spark, bank_dir).groupBy("domain").sum("n_tokens").collect()
    )
    assert {
        domain: n_tokens / budget for domain, n_tokens in tokens_by_domain.items()
    } == pytest.approx(DOMAIN_WEIGHTS, abs=0.02)


def test_reports_missed_target_share_when_tokens_are_insufficient(spark, caplog):
    df = documents(
        spark,
        [
            (doc_id, "word", "en" if doc_id > 9 else "de", "ab"[doc_id % 2])
            for doc_id in range(200)
        ],
    )
    reports = []
    mix_sources(
        df,
        [MixtureLevel("lang"), MixtureLevel("source", {"a": 2})],
        budget=100,
        on_report=reports.append,
    )
    assert {"/".join(row.path): row[1:] for row in reports[0].collect()} == {
        "de": pytest.approx((10, 10, 1 / 2, 0.1)),
        "en": pytest.approx((90, 90, 1 / 2, 0.9)),
        "de/a": pytest.approx((5, 5, 1 / 3, 0.05)),
        "de/b": pytest.approx((5, 5, 1 / 6, 0.05)),
        "en/a": pytest.approx((60, 60, 1 / 3, 0.6)),
        "en/b": pytest.approx((30, 30, 1 / 6, 0.3)),
    }
    warn_of_missed_shares(reports[0])
    assert "['de'] got 0.100 of the mixture for a target of 0.500" in caplog.text


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "en"),
        (2, "", "en"),
        (None, "a b", "en"),
        (3, "c", None),
        (3, "c", None),
        (4, "x " * 10**5, "de"),
    ]
    df = with_conflicting_columns(documents(spark, rows), "epoch", "identity")
    mixed_rows = (
        mix_sources(df, [MixtureLevel("lang"), MixtureLevel("source")], budget=3000)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.n_tokens, row.epoch) for row in mixed_rows] == [
        (None, 2, 0),
        (3, 1, 0),
        (3, 1, 0),
    ]
    assert_conflicting_columns_preserved(mixed_rows)


def test_handles_empty_table_and_rejects_negative_weight(spark):
    assert mix_sources(documents(spark, []), [MixtureLevel("source")]).collect() == []
    with pytest.raises(ValueError):
        MixtureLevel("source", {"a": -1})
