"""Tests for near-duplicate clustering against brute-force pairwise Jaccard similarity of full shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.builders import multiset, rows
from tests.llm.corpus import (
    LONG_TEXT,
    collect_and_assert_preserved,
    documents,
    edge_case_documents,
    generate_text,
)
from tierflow.llm import near_dedup
from tierflow.llm.near_dedup import LshConfig, half_keys, mark_near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(texts):
    shingle_sets, component_ids = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return multiset(
        *(
            (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
            for doc_id, component_id in enumerate(component_ids)
        )
    )


def run_near_dedup(spark, texts):
    return rows(
        mark_near_duplicates(documents(spark, texts)),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_matches_brute_force_for_clusters_transitive_chains_and_threshold_ties(spark):
    rng = random.Random(3)
    base_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 100)]
    shared_passage = generate_text(rng, 60)
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(80)),
    ]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(80)
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "Two WORDS",
        "two\twords",
        "É",
        "é",
    ]
    texts += ["", "", None, *[generate_text(rng, 30)] * 60]
    rng.shuffle(texts)
    assert run_near_dedup(spark, texts) == brute_force_near_dedup(texts)


def test_finds_pair_when_neither_document_is_a_bucket_representative(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_dedup,
        "half_keys",
        lambda shingle_sets, lsh_config: np.tile(np.arange(24), (len(shingle_sets), 1)),
    )
    rng = random.Random(4)
    texts = [
        apply_random_edits(rng, base_text, 1)
        for base_text in (generate_text(rng, 90), generate_text(rng, 120))
        for _ in range(3)
    ]
    texts += ["the smallest set", generate_text(rng, 100)]
    assert run_near_dedup(spark, texts) == brute_force_near_dedup(texts)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def count_and_confirm_pairs(pairs, shingle_sets, lsh_config):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, shingle_sets, lsh_config)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_confirm_pairs)
    rng = random.Random(5)
    shared_passage = generate_text(rng, 60)
    base_text = generate_text(rng, 200)
    texts = [f"{shared_passage} {generate_text(rng, 16)}" for _ in range(1000)] + [
        apply_random_edits(rng, base_text, 1) for _ in range(1000)
    ]
    assert sum(kept for *_, kept in run_near_dedup(spark, texts)) == 1001
    assert sum(pair_counts) < 25 * len(texts)


def test_lsh_collision_rate_matches_theoretical_recall():
    lsh_config = LshConfig(halves=2)
    rng = np.random.default_rng(6)
    shingle_hashes = rng.integers(2**63, size=(3000, 80), dtype=np.uint64)
    key_matches = half_keys(list(shingle_hashes[:, :70]), lsh_config) == half_keys(
        list(shingle_hashes[:, 10:]), lsh_config
    )
    is_candidate = key_matches[:, :2].any(axis=1) & key_matches[:, 2:].any(axis=1)
    assert is_candidate.mean() == pytest.approx(lsh_config.recall(0.75), abs=0.03)
    assert LshConfig().recall(0.75) > 0.9999


def test_handles_edge_case_rows(spark):
    marked_rows = collect_and_assert_preserved(
        mark_near_duplicates(edge_case_documents(spark))
    )
    assert multiset(
        *(
            (row.doc_id, row.n_shingles, row.component_id, row.kept)
            for row in marked_rows
        )
    ) == multiset(
        *[
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, 1, 4, True),
            (4, 1, 4, True),
            (-5, 1, -5, True),
        ],
        *[
            (None, 1, None, True),
            (None, 1, None, True),
            (2**62, len(shingles(LONG_TEXT)), 2**62, True),
        ],
    )


def test_handles_empty_input(spark):
    assert not run_near_dedup(spark, [])
