"""Tests that incremental token rollups match a full recount."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

from tests.builders import multiset, make_df, rows, values
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, edge_case_documents
from tierflow.errors import DataQualityError
from tierflow.llm.token_counts import (
    TokenRollup,
    count_tokens,
    delete_deltas,
    update_deltas,
)
from tierflow.llm.tokenizing import TokenizerFile
from tierflow.queries.drills import DrillStop, FaultInjectingLog
from tierflow.sources.tables import Lake

INITIAL_DOCUMENTS = [
    (1, "one two three", "en", "web"),
    (2, "vier fünf", "de", "web"),
    (3, "six, seven!", "en", "books"),
]


@pytest.fixture(scope="module")
def tokenizers():
    return [
        TokenizerFile.read(name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
    ]


@pytest.fixture
def counts(spark, tokenizers):
    return lambda *corpus: count_tokens(make_df(spark, SCHEMA, *corpus), tokenizers)


def expected_totals(corpus, tokenizers):
    doc_counts = Counter()
    token_counts = Counter()
    byte_counts = Counter()
    for tokenizer in tokenizers:
        reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
        for _, text, lang, source in corpus:
            key = (source, lang, tokenizer.version)
            doc_counts[key] += 1
            token_counts[key] += len(reference_tokenizer.encode(text or "").ids)
            byte_counts[key] += len((text or "").encode())
    return multiset(
        *(
            (*key, doc_counts[key], token_counts[key], byte_counts[key])
            for key in doc_counts
        )
    )


def test_totals_match_recount_after_inserts_deletes_and_updates(
    lake, counts, tokenizers
):
    rollup = TokenRollup(lake)
    updated_doc = (3, "six, seven, eight and nine", "en", "web")
    first_version = rollup.commit("first", counts(*INITIAL_DOCUMENTS)).version
    rollup.commit(
        "second",
        delete_deltas(counts(INITIAL_DOCUMENTS[1])),
        update_deltas(counts(INITIAL_DOCUMENTS[2]), counts(updated_doc)),
    )

    assert rows(rollup.totals()) == expected_totals(
        [INITIAL_DOCUMENTS[0], updated_doc], tokenizers
    )
    assert rows(rollup.totals(as_of=first_version)) == expected_totals(
        INITIAL_DOCUMENTS, tokenizers
    )
    assert values(rollup.deltas().filter("batch_id = 'second'"), "documents") == [
        -1,
        -1,
        -1,
        -1,
        1,
        1,
    ]


def test_batch_commit_is_idempotent(spark, lake, counts, tokenizers):
    with pytest.raises(DrillStop):
        TokenRollup(
            Lake(spark, lake.root, FaultInjectingLog(lake.log, "token_totals"))
        ).commit("first", counts(*INITIAL_DOCUMENTS))
    assert TokenRollup(lake).commit("first", counts(*INITIAL_DOCUMENTS)).loads
    assert (
        not TokenRollup(Lake(spark, lake.root))
        .commit("first", counts(*INITIAL_DOCUMENTS))
        .loads
    )
    assert rows(TokenRollup(lake).totals()) == expected_totals(
        INITIAL_DOCUMENTS, tokenizers
    )


def test_rejects_delete_without_prior_insert(lake, counts):
    with pytest.raises(DataQualityError, match="never added"):
        TokenRollup(lake).commit(
            "first",
            counts(INITIAL_DOCUMENTS[0]),
            delete_deltas(counts(INITIAL_DOCUMENTS[1])),
        )
    assert TokenRollup(lake).totals().isEmpty()


def test_handles_edge_case_rows_and_empty_batch(spark, lake, counts, tokenizers):
    rollup = TokenRollup(lake)
    assert rollup.commit("nothing", counts()).loads
    rollup.commit("odd", count_tokens(edge_case_documents(spark), tokenizers[:1]))
    assert rows(rollup.totals()) == expected_totals(EDGE_CASE_ROWS, tokenizers[:1])
