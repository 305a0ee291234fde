"""Tests that fitted sampling rates produce the target token counts."""

import random

import numpy as np
import pytest

from tests.builders import make_df, get_executed_plan
from tests.llm.corpus import (
    collect_and_assert_preserved,
    documents,
    edge_case_documents,
    generate_text,
)
from tierflow.llm.mixing import (
    Mixture,
    sample_mixture,
    fit_sampling_rates,
    train_domain_classifier,
)


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(13)
    examples = [(generate_text(rng, 80, lang), lang) for lang in ["en", "de"] * 20] + [
        (None, "en"),
        ("th an", None),
    ]
    return train_domain_classifier(
        make_df(spark, "text string, domain string", *examples)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus of 600 English documents, 100 German documents and 300 that mix both languages equally."""
    rng = random.Random(14)
    word_counts = [(20, 0)] * 600 + [(0, 20)] * 100 + [(10, 10)] * 300
    return documents(
        spark,
        [
            f"{generate_text(rng, en_count)}\n{generate_text(rng, de_count, 'de')}"
            for en_count, de_count in word_counts
        ],
    )


def expected_tokens(rate_rows, domain, column="rate"):
    return sum(row[column] * row.tokens * row.posteriors[domain] for row in rate_rows)


def test_expected_tokens_match_targets_with_soft_domain_assignments(corpus, classifier):
    rates_df = fit_sampling_rates(corpus, classifier, Mixture({"en": 2, "de": 3}))
    rate_rows = rates_df.orderBy("doc_id").collect()
    en_posteriors = np.array([row.posteriors["en"] for row in rate_rows])
    assert (
        en_posteriors[:600].min() > 0.99
        and en_posteriors[600:700].max() < 0.01
        and np.median(abs(en_posteriors[700:] - 0.5)) < 0.45
    )

    assert [
        expected_tokens(rate_rows, domain) for domain in ("en", "de")
    ] == pytest.approx([8000, 12_000], rel=1e-3)
    assert expected_tokens(rate_rows, "de", "copies") == pytest.approx(12_000, rel=0.05)
    assert all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rate_rows
    )
    assert sample_mixture(rates_df).count() == sum(row.copies for row in rate_rows)
    assert "Python" not in get_executed_plan(rates_df)


def test_clips_sampling_rates_to_bounds(corpus, classifier):
    rate_rows = fit_sampling_rates(
        corpus, classifier, Mixture({"en": 1, "de": 5}, max_rate=1, token_budget=5280)
    ).collect()
    assert [
        expected_tokens(rate_rows, domain) for domain in ("en", "de")
    ] == pytest.approx([880, 4400], rel=0.01)
    assert (
        min(row.rate for row in rate_rows) >= 0
        and max(row.rate for row in rate_rows) == 1
    )

    german_only = fit_sampling_rates(
        corpus, classifier, Mixture({"de": 1}, max_rate=1, max_steps=10)
    ).collect()
    assert (
        min(row.rate for row in german_only),
        max(row.rate for row in german_only),
    ) == (0, 1)


def test_approximates_and_logs_infeasible_target(spark, classifier, caplog):
    docs = documents(spark, ["th an re " * 10, "sch ei ung " * 10])
    rates_df = fit_sampling_rates(
        docs, classifier, Mixture({"en": 1, "de": 9}, max_rate=2, token_budget=150)
    ).orderBy("doc_id")
    assert [row.rate for row in rates_df.collect()] == pytest.approx([0.5, 2])
    assert "from its target" in caplog.text


def test_handles_edge_case_rows(spark, classifier):
    rate_rows = collect_and_assert_preserved(
        fit_sampling_rates(
            edge_case_documents(spark), classifier, Mixture({"en": 1, "unheard of": 1})
        )
    )
    rows_by_id = {row.doc_id: row for row in rate_rows}
    assert [
        (rows_by_id[doc_id].tokens, rows_by_id[doc_id].rate) for doc_id in (1, 2, 3)
    ] == [(0, 0)] * 3
    assert (
        rows_by_id[4].tokens,
        rows_by_id[2**62].tokens,
        round(rows_by_id[2**62].rate, 3),
    ) == (4, 500_000, 1)
    assert all(sum(row.posteriors.values()) == pytest.approx(1) for row in rate_rows)


def test_handles_empty_corpus_and_empty_training_data(spark, classifier):
    assert (
        fit_sampling_rates(
            documents(spark, []), classifier, Mixture({"en": 1})
        ).collect()
        == []
    )
    untrained_classifier = train_domain_classifier(
        make_df(spark, "text string, domain string")
    )
    assert fit_sampling_rates(
        documents(spark, ["th an"]), untrained_classifier, Mixture({"en": 1})
    ).first()[-3:] == ({}, 1, 1)
