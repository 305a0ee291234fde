"""Tests that tokenization matches the reference tokenizer and that packing round-trips exactly."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    generate_text,
)
from tierflow.llm.packing import (
    PackingLayout,
    attention_cost,
    pack_documents,
    plan_steps,
)
from tierflow.llm.tokenizing import CachingEncoder, TokenizerFile

EOS_TOKEN_ID = 1
FRAGMENTS = [*" \t\n\r\x0b\x85\xa0 　̸́aÉΣİ7.!=_漢\x00", "'s", "word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.read("word_bpe_49k.json")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_encoders(request):
    definition = TokenizerFile.read(request.param).definition
    return CachingEncoder(definition, memo_bytes=20_000), Tokenizer.from_str(definition)


def assert_same_ids(encoder, reference_tokenizer, texts):
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=20),
        max_size=4,
    )
)
def test_caching_encoder_matches_reference_tokenizer(both_encoders, texts):
    assert both_encoders[0].by_word
    assert_same_ids(*both_encoders, texts)


def test_encodes_whole_texts_when_tokens_span_whitespace():
    reference_tokenizer = Tokenizer.from_str(
        TokenizerFile.read("byte_bpe_50k.json").definition
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    encoder = CachingEncoder(reference_tokenizer.to_str())
    assert not encoder.by_word
    assert_same_ids(encoder, reference_tokenizer, ["one\n\ntwo three", ""])


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 100), max_size=80))
def test_plan_covers_every_token_exactly_once(lengths):
    steps = list(plan_steps(lengths, PackingLayout((4, 16, 32), devices=2)))
    pieces = [piece for _, windows in steps for window in windows for piece in window]
    tokens = sorted(
        (piece.document, piece.start + offset)
        for piece in pieces
        for offset in range(piece.length)
    )
    assert tokens == [
        (document, position)
        for document, length in enumerate(lengths)
        for position in range(length)
    ]
    pad_lengths = [
        tier - sum(piece.length for piece in window)
        for tier, windows in steps
        for window in windows
    ]
    assert (
        min(pad_lengths, default=0) >= 0
        and sum(pad_length > 0 for pad_length in pad_lengths) <= 3
    )


def test_plan_uses_tiers_balances_steps_and_splits_few_documents():
    rng, layout = random.Random(7), PackingLayout()
    lengths = [int(rng.lognormvariate(5.8, 1)) + 1 for _ in range(8000)]
    steps = list(plan_steps(lengths, layout))
    assert {tier for tier, _ in steps} >= {512, 1024, 2048}
    assert (
        sum(len(windows) != layout.windows_per_step(tier) for tier, windows in steps)
        <= 1
    )

    costs = [list(map(attention_cost, windows)) for _, windows in steps]
    assert sum(map(sum, costs)) > 0.97 * sum(
        max(step_costs) * len(step_costs) for step_costs in costs
    )
    piece_counts = Counter(
        piece.document for _, windows in steps for window in windows for piece in window
    )
    assert sum(
        count > 1 and lengths[doc] <= 2048 for doc, count in piece_counts.items()
    ) < 0.03 * len(lengths)


def test_packing_round_trips_documents_regardless_of_partitioning(spark, tokenizer):
    rng = random.Random(8)
    texts = [generate_text(rng, int(rng.lognormvariate(2.5, 1.2))) for _ in range(300)]
    corpus = documents(spark, texts)
    options = {"layout": PackingLayout((16, 64), devices=2), "pool_bytes": 20_000}
    sequences = pack_documents(corpus, tokenizer, EOS_TOKEN_ID, **options).collect()

    parts_by_doc = defaultdict(dict)
    for sequence in sequences:
        tokens = np.frombuffer(sequence.tokens, "<u4").tolist()
        ends = list(accumulate((piece.length for piece in sequence.pieces), initial=0))
        assert [piece.offset for piece in sequence.pieces] == ends[:-1] and ends[
            -1
        ] == len(tokens) <= sequence.tier
        for piece in sequence.pieces:
            parts_by_doc[piece.doc_id][piece.start] = tokens[
                piece.offset : piece.offset + piece.length
            ]
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    for doc_id, text in enumerate(texts):
        assert sum((part for _, part in sorted(parts_by_doc[doc_id].items())), []) == [
            *reference_tokenizer.encode(text).ids,
            EOS_TOKEN_ID,
        ]

    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sorted(
        pack_documents(
            corpus.repartition(3), tokenizer, EOS_TOKEN_ID, **options
        ).collect()
    ) == sorted(sequences)


def test_packs_all_edge_case_rows(spark, tokenizer):
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    expected = Counter()
    for doc_id, text, _, _ in EDGE_CASE_ROWS:
        expected[doc_id] += len(reference_tokenizer.encode(text or "").ids) + 1
    pieces = pack_documents(
        edge_case_documents(spark), tokenizer, EOS_TOKEN_ID
    ).selectExpr("inline(pieces)")
    assert dict(list(rows(pieces.groupBy("doc_id").sum("length")))) == expected


def test_handles_empty_input_and_rejects_non_divisible_tiers(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer, EOS_TOKEN_ID).collect() == []
    with pytest.raises(ValueError, match="multiple"):
        PackingLayout((300, 1000))
