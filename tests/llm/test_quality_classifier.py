import pickle
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from duecast.llm import urls
from duecast.llm.quality_classifier import (
    NUM_SHAPE_FEATURES,
    TERM_SPACE_SIZE,
    DefectModel,
    QualityClassifier,
    featurize_text,
    pool,
)
from duecast.llm.queries import (
    fit_quality_classifier,
    quality_posteriors,
    read_corpus_table,
)
from duecast.runtime import create_local_dataframe
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    text,
    with_conflicting_columns,
)
from tests.plain_python import group_by, sigmoid
from tests.support import physical_plan

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_predicts_held_out_labels(spark, bank_dir):
    corpus_df, labels_df = (
        read_corpus_table(spark, bank_dir, name) for name in ("documents", "labels")
    )
    classified_df = fit_quality_classifier(
        corpus_df, labels_df.filter("doc_id % 4 > 0")
    ).classify(corpus_df, "source", "lang")
    held_out = classified_df.join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    ).collect()
    assert (
        np.mean([(row.junk_probability > 0.5) != row.quality for row in held_out])
        >= 0.97
    )
    assert (
        np.mean([(row.toxic_probability > 0.5) == row.toxic for row in held_out])
        >= 0.93
    )
    assert (
        np.mean([row.kept for row in held_out if row.quality and not row.toxic]) >= 0.97
    )


def test_detects_held_out_toxic_text_in_every_language(spark, large_dir):
    corpus_df, labels_df = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    classified_df = fit_quality_classifier(
        corpus_df, labels_df.filter("doc_id % 4 > 0")
    ).classify(corpus_df, "source", "lang")
    toxic_df = classified_df.join(
        labels_df.filter("doc_id % 4 = 0 AND toxic = 1"), "doc_id"
    )
    recalls = dict(
        toxic_df.selectExpr("lang", "int(toxic_probability > 0.5) AS found")
        .groupBy("lang")
        .avg()
        .collect()
    )
    assert len(recalls) == 4 and min(recalls.values()) >= 0.6, recalls


def test_detects_toxic_text_in_languages_with_few_labels(spark):
    # These insults are made-up words used only for this test.
    insults = {"en": "grobble", "de": "knurzig", "fr": "flouque", "es": "zarrapo"}
    labelled = [(lang, 1) for lang in insults for _ in range(20 if lang == "en" else 3)]
    labelled += [(lang, 0) for lang in insults for _ in range(50)]
    labels_df = create_local_dataframe(
        spark,
        [(doc_id, 1, toxic) for doc_id, (_, toxic) in enumerate(labelled)],
        LABELS_SCHEMA,
    )
    unlabelled = [(lang, int(i < 5)) for lang in insults for i in range(30)]
    rows = [
        (
            doc_id,
            f"{text(doc_id, 40)} {insults[lang] if toxic else 'welcome' if doc_id % 2 else ''}",
            lang,
            "a",
        )
        for doc_id, (lang, toxic) in enumerate(labelled + unlabelled)
    ]
    corpus_df = documents(spark, rows)
    result_df = (
        fit_quality_classifier(corpus_df, labels_df)
        .classify(corpus_df, "source", "lang")
        .filter(f"doc_id >= {len(labelled)}")
    )
    rejected_counts = Counter(
        (row.lang, insults[row.lang] in row.text)
        for row in result_df.collect()
        if not row.kept
    )
    assert rejected_counts == {(lang, True): 5 for lang in insults}


def test_query_classifies_every_document(spark, small_dir):
    classified_df = quality_posteriors(spark, small_dir)
    assert "Python" not in physical_plan(classified_df)
    result = classified_df.collect()
    assert (
        len({row.doc_id for row in result})
        == len(result)
        == read_corpus_table(spark, small_dir, "documents").count()
    )
    assert all(
        row.kept == (max(row.junk_probability, row.toxic_probability) <= 0.5)
        for row in result
    )


def test_site_priors_resolve_ambiguous_texts_with_shrinkage_for_sparse_sites(
    spark, no_broadcasts
):
    terms = [featurize_text(word)[1] for word in ("bad", "good")]
    weights = np.zeros(TERM_SPACE_SIZE, np.float32)
    weights[terms[0]], weights[terms[1]] = 1, 0.25
    pooled_weights = np.linalg.pinv(
        [pool(term_ids, weights[term_ids]) for term_ids in terms]
    ) @ [9.0, -9.0]
    model = DefectModel(np.zeros(NUM_SHAPE_FEATURES), weights, pooled_weights, 0.0, 0.5)
    assert [
        model.log_odds(*featurize_text(word)) for word in ("bad", "good", "doubtful")
    ] == pytest.approx([9, -9, 0])
    site_counts = {
        f"clean{host}.example/{path}": (2 + 2 * path, 38)
        for host in range(4)
        for path in range(2)
    }
    site_counts |= {
        "spam.example/a": (38, 2),
        "spam.example/b": (34, 6),
        "spam.example/new": (0, 0),
    }
    site_counts |= {
        "clean0.example/forum": (36, 4),
        "clean1.example/new": (0, 0),
        "new.example/a": (0, 0),
        "tiny.example/a": (1, 0),
    }
    rows = [
        (f"https://{site}/page", word)
        for site, (num_bad, num_good) in site_counts.items()
        for word in ["doubtful", *["bad"] * num_bad, *["good"] * num_good]
    ]
    pages_df = create_local_dataframe(spark, rows, "url string, text string")
    classified_df = QualityClassifier({"junk": model}).classify(
        pages_df, urls.host("url"), urls.extract_url_section("url")
    )
    ambiguous_by_site = {
        row.url[8:-5]: row for row in classified_df.collect() if row.text == "doubtful"
    }
    expected_order = [
        "clean1.example/new",
        "new.example/a",
        "tiny.example/a",
        "spam.example/new",
        "spam.example/a",
    ]
    assert (
        sorted(expected_order, key=lambda site: ambiguous_by_site[site].junk_prior)
        == expected_order
    )
    corpus_rate = (
        sum(num_bad for num_bad, _ in site_counts.values()) + len(site_counts) / 2
    ) / len(rows)
    assert ambiguous_by_site["new.example/a"].junk_prior == pytest.approx(
        corpus_rate, abs=1e-3
    )
    assert (
        ambiguous_by_site["clean0.example/0"].kept
        and not ambiguous_by_site["clean0.example/forum"].kept
    )


def test_posteriors_match_reference(spark):
    model = DefectModel(
        np.eye(NUM_SHAPE_FEATURES)[-4] * 2,
        np.zeros(TERM_SPACE_SIZE, np.float32),
        np.zeros(4),
        -4.0,
        0.3,
    )
    rows = [
        (
            doc_id,
            "x" * (doc_id % 7 + doc_id % 4 * 5 + doc_id % 3 * 3),
            str(doc_id % 3),
            str(doc_id % 4),
        )
        for doc_id in range(100)
    ]
    log_odds = np.array([model.log_odds(*featurize_text(row[1])) for row in rows])
    probs = sigmoid(log_odds)
    doc_ids = range(len(rows))
    ids_by_host = group_by(doc_ids, lambda doc_id: rows[doc_id][3])
    ids_by_site = group_by(doc_ids, lambda doc_id: rows[doc_id][2:])

    def estimate_prior_strength(deviations: list[np.ndarray]) -> float:
        covariance_sum = sum(
            (group.sum() ** 2 - group @ group) / (len(group) - 1)
            for group in deviations
        )
        return max(sum(group @ group for group in deviations) / covariance_sum - 1, 1)

    corpus_strength = estimate_prior_strength(
        [probs[ids] - probs.mean() for ids in ids_by_host.values()]
    )
    host_strength = estimate_prior_strength(
        [
            probs[ids] - probs[ids_by_host[host]].mean()
            for (_, host), ids in ids_by_site.items()
        ]
    )
    expected = []
    for doc_id, _, path, host in rows:
        other_site_docs = np.setdiff1d(ids_by_host[host], ids_by_site[path, host])
        same_site_docs = np.setdiff1d(ids_by_site[path, host], doc_id)
        host_rate = (probs[other_site_docs].sum() + corpus_strength * probs.mean()) / (
            len(other_site_docs) + corpus_strength
        )
        prior = (probs[same_site_docs].sum() + host_strength * host_rate) / (
            len(same_site_docs) + host_strength
        )
        expected.append(
            sigmoid(log_odds[doc_id] - np.log(0.3 / 0.7) + np.log(prior / (1 - prior)))
        )
    result_df = (
        QualityClassifier({"junk": model})
        .classify(documents(spark, rows), "source", "lang")
        .orderBy("doc_id")
    )
    assert [row.junk_probability for row in result_df.collect()] == pytest.approx(
        expected
    )


def test_keeps_rows_at_threshold_and_treats_conflicting_labels_as_defective(spark):
    neutral_model = DefectModel(
        np.zeros(NUM_SHAPE_FEATURES),
        np.zeros(TERM_SPACE_SIZE, np.float32),
        np.zeros(4),
        0.0,
        0.5,
    )
    corpus_df = documents(spark, {1: "both labels", 2: "twin", 3: "twin", 4: "fine"})
    predictions = (
        QualityClassifier({"junk": neutral_model})
        .classify(corpus_df, "source", "lang")
        .collect()
    )
    assert {(row.junk_probability, row.kept) for row in predictions} == {(0.5, True)}
    labels_df = create_local_dataframe(
        spark, [(1, 0, 0), (1, 1, 0), (2, 1, 0), (3, 0, 0), (4, 1, 0)], LABELS_SCHEMA
    )
    assert fit_quality_classifier(corpus_df, labels_df).models[
        "junk"
    ].labelled_rate == pytest.approx(2 / 3)


def test_handles_edge_case_rows_and_defect_without_positive_examples(
    spark, no_broadcasts
):
    # Every third document is synthetic junk.
    rows = [
        (
            doc_id,
            text(doc_id, 30).replace(" ", "$$$ " if doc_id % 3 == 0 else " "),
            "en",
            "a",
        )
        for doc_id in range(30)
    ]
    edge_case_rows = [
        (40, None),
        (41, ""),
        (None, text("long", 80_000)),
        rows[1],
        rows[3],
    ]
    labels_df = create_local_dataframe(
        spark,
        [(doc_id, int(doc_id % 3 > 0), 0) for doc_id in (*range(30), 1, 99)]
        + [(None,) * 3],
        LABELS_SCHEMA,
    )
    corpus_df = with_conflicting_columns(
        documents(spark, rows + edge_case_rows), "kept", "log_odds"
    )
    classifier = fit_quality_classifier(corpus_df, labels_df)
    result = classifier.classify(corpus_df, "source", "lang").collect()
    assert len(result) == 35 and all(
        0 <= row.junk_probability <= 1 and row.toxic_probability is None
        for row in result
    )
    assert all(row.kept == (row.doc_id % 3 > 0) for row in result if row.lang)
    assert len({row.junk_probability for row in result if not row.text}) == 1
    accepted_rows = classifier.drop_rejected(corpus_df, "source", "lang").collect()
    assert (
        len(accepted_rows) == sum(row.kept for row in result)
        and accepted_rows[0].kept == "theirs"
    )
    assert_conflicting_columns_preserved(accepted_rows)
    assert classifier.classify(corpus_df.limit(0), "source", "lang").collect() == []


def test_driver_does_not_allocate_memory_for_unseen_terms(spark):
    corpus_df = documents(spark, {doc_id: text(doc_id, 30) for doc_id in range(30)})
    labels_df = create_local_dataframe(
        spark,
        [(doc_id, doc_id % 2, int(doc_id % 3 == 0)) for doc_id in range(30)],
        LABELS_SCHEMA,
    )
    tracemalloc.start()
    try:
        classifier = fit_quality_classifier(corpus_df, labels_df)
        assert classifier.classify(corpus_df, "source", "lang").count() == 30
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * TERM_SPACE_SIZE
    for model in classifier.models.values():
        assert np.isfinite(model.log_odds(*featurize_text(text(0, 30))))
        assert len(pickle.dumps(model)) < TERM_SPACE_SIZE // 4


@pytest.mark.parametrize("words", [0, 5])
def test_term_weights_are_derived_from_term_counts(spark, words):
    texts = {
        doc_id: f"{text(doc_id, words)} {text(doc_id % 6, words)} {text('all', words)} {'.' * doc_id}"
        for doc_id in range(300)
    }
    labels_df = create_local_dataframe(
        spark, [(doc_id, int(doc_id % 4 > 0), 0) for doc_id in texts], LABELS_SCHEMA
    )
    total_counts = Counter(
        term for doc_id in texts for term in featurize_text(texts[doc_id])[1]
    )
    junk_counts = Counter(
        term
        for doc_id in texts
        if doc_id % 4 == 0
        for term in featurize_text(texts[doc_id])[1]
    )
    expected = np.zeros(TERM_SPACE_SIZE, np.float32)
    for term in total_counts:
        odds = (
            0.001
            / 0.999
            * 3.7 ** junk_counts[term]
            * 0.1 ** (total_counts[term] - junk_counts[term])
        )
        expected[term] = odds / (1 + odds)
    weights = (
        fit_quality_classifier(documents(spark, texts), labels_df)
        .models["junk"]
        .term_weights
    )
    np.testing.assert_allclose(
        weights[np.arange(TERM_SPACE_SIZE)], expected, rtol=1e-6, atol=1e-15
    )


def test_keeps_all_documents_when_labels_are_empty(spark):
    corpus_df = documents(spark, {1: "a", 2: None})
    assert (
        fit_quality_classifier(
            corpus_df, create_local_dataframe(spark, [], LABELS_SCHEMA)
        )
        .drop_rejected(corpus_df, "source", "lang")
        .count()
        == 2
    )


def test_extracts_url_host_and_section(spark):
    cases = [
        ("HTTP://me@Shop.Example:80/en/a?x=/y/", "shop.example", "en"),
        ("//a.example/b", "a.example", ""),
    ]
    cases += [("no address", None, ""), (None, None, None)]
    urls_df = create_local_dataframe(spark, [case[:1] for case in cases], "url string")
    assert (
        urls_df.select(
            "url", urls.host("url"), urls.extract_url_section("url")
        ).collect()
        == cases
    )
