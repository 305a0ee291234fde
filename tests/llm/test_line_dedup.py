"""Tests for line deduplication, using handwritten cases and a pure Python reference implementation."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.builders import multiset, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_assert_preserved,
    documents,
    edge_case_documents,
)
from tierflow.llm.line_dedup import TemplateTree, drop_recurring_lines


def run_line_dedup(spark, texts, **options):
    return [
        row.text
        for row in drop_recurring_lines(documents(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    ]


def test_removes_templated_lines_and_preserves_other_lines(spark):
    texts = [
        "Posted by Ann on 3 May\nFirst story\n\n1 2 3\nPage 1 of 9\nPosted by carrier pigeon last year",
        "Posted by Bo on 17 May\nSecond story\n\n4 5 6\nPage 2 of 9\nseen only twice\n",
        "  Posted by Cy  on 2 May\r\nThird story\n\n7 8 9\nPage 30 of 90\nseen only twice",
        "Page 4 of 9\nPage 4 of 9",
        *["a text that\nhas many copies"] * 4,
    ]
    expected_rest = [
        "Second story\n\n4 5 6\nseen only twice\n",
        "Third story\n\n7 8 9\nseen only twice",
        "",
        *texts[4:],
    ]
    assert run_line_dedup(spark, texts) == [texts[0], *expected_rest]
    expected_first = "First story\n\n1 2 3\nPosted by carrier pigeon last year"
    assert run_line_dedup(spark, texts, keep_first=False) == [
        expected_first,
        *expected_rest,
    ]


def test_deduplicates_lines_over_fifty_words_shared_by_two_distinct_texts(spark):
    long_line = "passage " * 51
    short_line = "short " * 50
    duplicate_text = "copied " * 51
    signed_lines = [f"{'letter ' * 50}{name}" for name in ("Ann", "Bo")]
    texts = [
        f"One\n{long_line}\n{short_line}\n{signed_lines[0]}",
        f"Two\n{long_line}\n{short_line}\n{signed_lines[1]}",
        duplicate_text,
        duplicate_text,
    ]
    assert run_line_dedup(spark, texts) == [
        texts[0],
        f"Two\n{short_line}",
        duplicate_text,
        duplicate_text,
    ]


@pytest.mark.parametrize(
    "tree", [TemplateTree(), TemplateTree(leading_tokens=1, similarity=0.5)]
)
def test_large_leaf_nodes_match_python_reference(spark, tree):
    rng = random.Random(2)
    line_lengths = [
        [rng.randint(1, 7) for _ in range(rng.randint(1, 6))] for _ in range(400)
    ]
    texts = [
        [
            tuple(rng.choices("abcdefgh", range(8, 0, -1), k=length))
            for length in lengths
        ]
        for lengths in line_lengths
    ]

    def get_token_keys(line):
        return [
            (len(line), line[: tree.leading_tokens], *indexed_token)
            for indexed_token in enumerate(line)
        ]

    def get_min_matches(line):
        return math.ceil(round(tree.similarity * len(line), 6))

    def get_blocking_keys(line):
        suffix = line[tree.leading_tokens :]
        num_blocks = len(line) - get_min_matches(line) + 1
        bounds = pairwise(
            block * len(suffix) // num_blocks for block in range(num_blocks + 1)
        )
        return [
            (get_token_keys(line)[0], block, suffix[start:end])
            for block, (start, end) in enumerate(bounds)
        ]

    block_counts = Counter(
        key for line in set().union(*texts) for key in get_blocking_keys(line)
    )
    candidate_lines = [
        line
        for line in set().union(*texts)
        if max(map(block_counts.get, get_blocking_keys(line))) > 1
    ]
    support = Counter(key for line in candidate_lines for key in get_token_keys(line))

    def extract_template(line):
        min_support = sorted(support[key] for key in get_token_keys(line))[
            -get_min_matches(line)
        ]
        return tuple(key for key in get_token_keys(line) if support[key] >= min_support)

    texts_by_template = defaultdict(dict)
    for text in texts:
        for line in text:
            texts_by_template[extract_template(line)][tuple(text)] = None

    def should_keep(line, text):
        return len(texts_by_template[extract_template(line)]) < 3 or next(
            iter(texts_by_template[extract_template(line)])
        ) == tuple(text)

    expected_texts = [
        [line for line in text if should_keep(line, text)] for text in texts
    ]
    result_df = drop_recurring_lines(
        documents(spark, ("\n".join(map(" ".join, text)) for text in texts)), tree
    )
    assert rows(result_df, "doc_id", "text", "lines_removed") == multiset(
        *(
            (doc_id, "\n".join(map(" ".join, lines)), len(texts[doc_id]) - len(lines))
            for doc_id, lines in enumerate(expected_texts)
        )
    )
    assert expected_texts != texts


def test_leaves_edge_case_rows_unchanged(spark):
    result_rows = collect_and_assert_preserved(
        drop_recurring_lines(edge_case_documents(spark))
    )
    assert multiset(
        *((row.text, row.lines_removed) for row in result_rows)
    ) == multiset(*((row[1], 0) for row in EDGE_CASE_ROWS))


def test_handles_empty_input(spark):
    assert run_line_dedup(spark, []) == []
