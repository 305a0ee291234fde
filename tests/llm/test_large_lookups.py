"""Tests that operators return the same results when lookup tables are too large to broadcast."""

import random
import sys

import pytest

from tests.builders import make_df, rows
from tests.llm.corpus import SCHEMA, generate_text
from tierflow.llm import recipe
from tierflow.llm.line_dedup import drop_recurring_lines
from tierflow.llm.near_dedup import mark_near_duplicates
from tierflow.llm.quality import mark_quality
from tierflow.operators import skew

OPERATORS = {
    "lines": lambda docs: rows(
        drop_recurring_lines(docs).filter("lines_removed > 0"), "doc_id", "text"
    ),
    "near copies": lambda docs: rows(
        mark_near_duplicates(docs).filter("NOT kept"), "doc_id", "component_id"
    ),
    "quality": lambda docs: rows(
        mark_quality(docs, docs.filter("doc_id < 70")),
        "doc_id",
        "max_perplexity",
        "kept",
    ),
    "mixing": lambda docs: rows(
        recipe.rate(docs, docs.filter("doc_id < 70")), "doc_id", "copies"
    ),
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build synthetic texts in two languages, each with a signature line. A quarter of them have a near duplicate."""
    rng = random.Random(8)
    texts = [(generate_text(rng, 150, lang), lang) for lang in ["en", "de"] * 40]
    signed_texts = [
        (f"{text}\nPosted by {generate_text(rng, 1)} on the board", lang)
        for text, lang in texts + texts[:20]
    ]
    return make_df(
        spark,
        SCHEMA,
        *(
            (doc_id or None, *text_and_lang, "web")
            for doc_id, text_and_lang in enumerate(signed_texts)
        ),
    )


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_results_do_not_depend_on_broadcasting(corpus, monkeypatch, operator):
    broadcast_result = operator(corpus)
    monkeypatch.setattr(skew, "measure_bytes", lambda _: sys.maxsize)
    assert broadcast_result and operator(corpus) == broadcast_result
