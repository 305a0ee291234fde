"""Tests for the sharded language model against a reference implementation, and for filtering held-out text."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, rows, values
from tests.llm.corpus import (
    SCHEMA,
    collect_and_assert_preserved,
    documents,
    edge_case_documents,
    generate_text,
)
from tierflow.llm.kneser_ney import FALLBACK_DISCOUNTS
from tierflow.llm.language_model import UNSEEN_WORDS, NgramSettings, score, train
from tierflow.llm.quality import QualityRule, _apply_quality_rule, mark_quality
from tierflow.llm.rows import row_key, uniform
from tierflow.sources.files import read_dataset


class ReferenceKneserNeyModel:
    def __init__(self, texts, order):
        frequent_words = [
            word
            for word, count in Counter(" ".join(texts).split()).items()
            if count > 1
        ]
        self.order = order
        self.vocabulary = {"<s>", "<unk>", *frequent_words}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = (
                0,
                *self.estimate_discounts(Counter(counts.values())),
            )
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate_discounts(n):
        if not all(n[count] for count in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        y = n[1] / (n[1] + 2 * n[2])
        discounts = (
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        )
        return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def ngrams(self, text):
        words = ["<s>"] * (self.order - 1) + [
            word if word in self.vocabulary else "<unk>" for word in text.split()
        ]
        return list(zip(*([*words, "<s>"][start:] for start in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / len(self.vocabulary)
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.following[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (
            (count - discounts[min(count, 3)] + backoff_mass * backoff_prob)
            / sum(next_counts.values())
            if next_counts
            else backoff_prob
        )

    def log_perplexity(self, text):
        probs = [
            self.probability(ngram) / (UNSEEN_WORDS if ngram[-1] == "<unk>" else 1)
            for ngram in self.ngrams(text)
        ]
        return -sum(map(math.log, probs)) / len(probs)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_sharded_perplexities_match_reference_model(spark, tmp_path, order):
    rng = random.Random(order)
    train_texts = {
        "en": [generate_text(rng, rng.randrange(120)) for _ in range(80)],
        "de": ["ei ei ung", "ung tz"],
    }
    eval_rows = [
        (text, lang)
        for lang in train_texts
        for text in (*train_texts[lang][:2], generate_text(rng, 70, lang), "", "? ! ?")
    ]
    train_df = make_df(
        spark,
        "text string, lang string",
        *((text, lang) for lang in train_texts for text in train_texts[lang]),
    )
    model = train(train_df, str(tmp_path / "model"), NgramSettings(order, shards=5))
    corpus = make_df(
        spark,
        SCHEMA,
        *((doc_id, *pair, "web") for doc_id, pair in enumerate(eval_rows)),
    )

    reference_models = {
        lang: ReferenceKneserNeyModel(texts, order)
        for lang, texts in train_texts.items()
    }
    actual = [
        row.log_perplexity
        for row in score(corpus.union(corpus), model).orderBy("key.doc_id").collect()
    ]
    assert actual == pytest.approx(
        [reference_models[lang].log_perplexity(text) for text, lang in eval_rows],
        rel=1e-5,
    )
    context = reference_models["en"].ngrams(train_texts["en"][0])[-1][:-1]
    assert sum(
        reference_models["en"].probability((*context, word))
        for word in reference_models["en"].vocabulary
    ) == pytest.approx(1)


def test_training_counts_all_words_and_scales_shards_with_corpus_size(spark, tmp_path):
    texts = [f"w{i % 7} v{i // 2} u{i % 11}" for i in range(30_000)]
    model = train(
        documents(spark, texts),
        str(tmp_path / "model"),
        NgramSettings(shard_words=1_000),
    )

    assert model.settings.shards == model.counts(spark).count() + 1 == 90
    assert dict(list(rows(model.vocabulary(spark), "word", "count"))) == Counter(
        " ".join(texts).split()
    )
    eval_texts = [*texts[::3_000], "w1 unheard u3"]
    reference_model = ReferenceKneserNeyModel(texts, 3)
    actual = [
        row.log_perplexity
        for row in score(documents(spark, eval_texts), model)
        .orderBy("key.doc_id")
        .collect()
    ]
    assert actual == pytest.approx(
        list(map(reference_model.log_perplexity, eval_texts)), rel=1e-5
    )


@pytest.mark.parametrize(("order", "joined"), [(3, False), (4, True)])
def test_supports_large_vocabulary_and_long_words(
    spark, tmp_path, monkeypatch, order, joined
):
    if joined:
        monkeypatch.setattr("tierflow.llm.vocabulary.BROADCAST_BYTES", 0)
    # Generate more synthetic words than 16-bit IDs can represent.
    words = [*(f"w{i}" for i in range(70_000)), "long" * 50]
    tokens = [*words, *random.Random(3).sample(words, len(words)), *words[:500], "once"]
    texts = [
        " ".join(tokens[start : start + 50]) for start in range(0, len(tokens), 50)
    ]
    model = train(
        documents(spark, texts), str(tmp_path / "model"), NgramSettings(order)
    )

    assert model.vocabulary(spark).count() == len(words)
    eval_texts = [*texts[::100], words[-1], "w69999 unheard w3", "unheard", ""]
    reference_model = ReferenceKneserNeyModel(texts, order)
    actual = [
        row.log_perplexity
        for row in score(documents(spark, eval_texts), model)
        .orderBy("key.doc_id")
        .collect()
    ]
    assert actual == pytest.approx(
        list(map(reference_model.log_perplexity, eval_texts)), rel=1e-5
    )


def test_joined_vocabulary_matches_broadcast_vocabulary_on_edge_case_rows(
    spark, monkeypatch
):
    corpus = edge_case_documents(spark)
    columns = ("doc_id", "words", "perplexity", "repetition", "kept")
    broadcast_rows = rows(mark_quality(corpus, corpus), *columns)
    monkeypatch.setattr("tierflow.llm.vocabulary.BROADCAST_BYTES", -1)
    assert rows(mark_quality(corpus, corpus), *columns) == broadcast_rows


def test_rejects_synthetic_junk_using_per_language_thresholds(spark):
    rng = random.Random(11)
    clean_rows = [
        (generate_text(rng, rng.randrange(3, 300), lang), lang)
        for lang in ["en", "en", "de"] * 130
    ]
    junk_texts = [
        generate_text(rng, 90).upper(),
        generate_text(rng, 90).replace(" ", "### "),
        "th " * 90,
        generate_text(rng, 90, "de"),
        "",
    ]
    corpus = make_df(
        spark,
        SCHEMA,
        *(
            (doc_id, *pair, "web")
            for doc_id, pair in enumerate(
                clean_rows + [(text, "en") for text in junk_texts]
            )
        ),
    )
    marked_rows = (
        mark_quality(corpus, corpus.filter("doc_id < 240")).orderBy("doc_id").collect()
    )

    assert [row.kept for row in marked_rows] == [True] * len(clean_rows) + [
        False
    ] * len(junk_texts)
    assert (
        len({(row.lang, row.max_perplexity) for row in marked_rows if row.words >= 100})
        == 2
    )


def test_relaxed_threshold_for_short_texts_still_rejects_gibberish(spark):
    scores = make_df(
        spark,
        "key int, words long, log_perplexity double",
        (0, 6, 13.7),
        (1, 6, 11.0),
        (2, 200, 11.0),
    )
    scores = scores.withColumns(
        {"median": F.lit(8.0), "upper": F.lit(9.0), "repetition": F.lit(0.0)}
    )
    assert [
        row.kept
        for row in _apply_quality_rule(scores, QualityRule()).orderBy("key").collect()
    ] == [False, True, False]


def test_duplicate_held_out_texts_do_not_change_threshold(spark):
    rng = random.Random(12)
    corpus = documents(spark, [generate_text(rng, 150) for _ in range(80)])
    held_out_text = (
        corpus.filter(uniform(row_key("lang")["content"]) < QualityRule().held_out)
        .first()
        .text
    )
    with_duplicates = corpus.union(
        make_df(
            spark,
            SCHEMA,
            *((doc_id, held_out_text, "en", "web") for doc_id in range(80, 600)),
        )
    )
    thresholds = [
        set(values(mark_quality(df, df), "max_perplexity"))
        for df in (corpus, with_duplicates)
    ]
    assert thresholds[0] == thresholds[1] != {None}


def test_classifies_unseen_labeled_documents(spark, data_root):
    corpus, labels = (
        read_dataset(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    is_unseen = F.col("doc_id") % 4 == 0
    marked_df = mark_quality(
        corpus, labels.filter("quality = 1").filter(~is_unseen)
    ).join(labels, "doc_id")
    pass_rates_df = (
        marked_df.filter(is_unseen | (F.col("quality") == 0))
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    pass_rates = dict(list(rows(pass_rates_df)))
    assert pass_rates[1] >= 0.97 and pass_rates[0] <= 0.1


def test_handles_edge_case_rows(spark):
    corpus = edge_case_documents(spark)
    rows_by_id = {
        row.doc_id: row
        for row in collect_and_assert_preserved(mark_quality(corpus, corpus))
    }
    assert {doc_id for doc_id, row in rows_by_id.items() if not row.kept} == {1, 2, 3}
    assert [rows_by_id[doc_id].words for doc_id in (1, 4, 2**62)] == [0, 4, 500_000]
    assert rows_by_id[-5].perplexity is rows_by_id[-5].max_perplexity is None


def test_rejects_nothing_when_training_set_or_corpus_is_empty(spark):
    empty_df = documents(spark, [])
    assert [
        row.kept
        for row in mark_quality(documents(spark, ["some words"]), empty_df).collect()
    ] == [True]
    assert mark_quality(empty_df, empty_df).collect() == []
