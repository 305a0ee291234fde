"""Tests for exact deduplication against a pure Python reference implementation."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.builders import multiset, get_executed_plan, rows
from tests.llm.corpus import (
    collect_and_assert_preserved,
    documents,
    edge_case_documents,
    generate_text,
)
from tierflow.llm import exact_dedup
from tierflow.llm.exact_dedup import mark_exact_duplicates


def expected_dedup_rows(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return multiset(
        *(
            (doc_id, text, ids[0], len(ids), doc_id == ids[0])
            for text, ids in groups.items()
            for doc_id in ids
        )
    )


def run_exact_dedup(spark, texts):
    marked_df = mark_exact_duplicates(documents(spark, texts))
    return rows(marked_df, "doc_id", "normalized_text", "keep_id", "group_size", "kept")


def mixed_texts():
    rng = random.Random(1)
    shared_prefix_texts = [
        f"{'a long opening that many texts share ' * 2}{generate_text(rng, 1)}"
        for _ in range(1000)
    ]
    whitespace_variants = [
        "a b",
        "a  b",
        "a\tb",
        "a \r\n\x0b\x0cb",
        " a b",
        "a b\n",
        "a\N{NO-BREAK SPACE}b",
        "A b",
        "",
        None,
        "\n",
    ]
    texts = (
        shared_prefix_texts
        + ["a third of all rows"] * 1000
        + whitespace_variants
        + [generate_text(rng, 2) for _ in range(1000)]
    )
    rng.shuffle(texts)
    return texts


def test_merges_groups_split_across_range_boundaries(spark):
    assert run_exact_dedup(spark, mixed_texts()) == expected_dedup_rows(mixed_texts())


def test_hash_collisions_do_not_create_false_duplicates(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda _: F.lit(0).cast("bigint"))
    assert run_exact_dedup(spark, mixed_texts()) == expected_dedup_rows(mixed_texts())


def test_handles_edge_case_rows(spark):
    marked_rows = collect_and_assert_preserved(
        mark_exact_duplicates(
            edge_case_documents(spark).withColumn("KEPT", F.lit("replaced"))
        )
    )
    assert multiset(
        *((row.doc_id, row.keep_id, row.group_size, row.kept) for row in marked_rows)
    ) == multiset(
        *[
            (1, 1, 2, True),
            (2, 1, 2, False),
            (3, 3, 1, True),
            (4, 4, 3, True),
            (4, 4, 3, False),
            (None, 4, 3, False),
        ],
        *[(None, None, 1, True), (-5, -5, 1, True), (2**62, 2**62, 1, True)],
    )


def test_handles_empty_input_and_avoids_python_udfs(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
    assert "Python" not in get_executed_plan(
        mark_exact_duplicates(documents(spark, ["a"]))
    )
