"""Tests that top-k inner product search matches brute force."""

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import multiset, make_df, rows
from tests.llm.corpus import with_conflicting_columns
from tierflow.errors import LimitExceededError
from tierflow.llm.top_k import Bucket, top_inner_products


def make_vectors_df(spark, *pairs, kind="long"):
    return make_df(spark, f"vec_id long, embedding array<{kind}>", *pairs)


def generate_clustered_vectors(count):
    """Generate integer vectors clustered around a few directions, with widely varying norms and many duplicates."""
    rng = np.random.default_rng(9)
    directions = rng.normal(size=(20, 6))[rng.integers(20, size=count)] + rng.normal(
        0, 0.05, (count, 6)
    )
    matrix = np.floor(directions * 100 * rng.lognormal(0, 0.7, (count, 1))).astype(
        np.int64
    )
    matrix[::3], matrix[10] = matrix[0], 0
    return matrix


@pytest.mark.parametrize("kind", ["long", "double"])
def test_results_and_ties_match_brute_force_across_blocks(spark, kind):
    matrix = generate_clustered_vectors(1500)
    vectors = make_vectors_df(spark, *enumerate(matrix.tolist()), kind=kind)
    queries = vectors.filter("vec_id % 10 = 0")
    result = top_inner_products(
        queries, vectors, 5, skip_own_id=True, bucket_size=64, block_bytes=10_000
    )

    expected = []
    for query_id in range(0, len(matrix), 10):
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert rows(result) == multiset(*expected)


@pytest.mark.parametrize(
    ("cosine", "by_coordinates"), [(0.999, True), (0.3, False), (-0.5, False)]
)
def test_local_threshold_selects_pruning_strategy_without_false_negatives(
    monkeypatch, cosine, by_coordinates
):
    unit_vectors = np.random.default_rng(10).normal(size=(1000, 3))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    norms = np.linspace(1, 0.9995, len(unit_vectors))
    bucket = Bucket(
        pa.table(
            {
                "vec_id": range(1000),
                "embedding": list(unit_vectors * norms[:, None]),
                "norm": norms,
            }
        ),
        3,
    )
    empty = np.empty(0, int)
    monkeypatch.setattr(
        bucket,
        "_by_length" if by_coordinates else "_by_coordinates",
        lambda *_: (empty, empty),
    )

    candidates = set(zip(*bucket.candidates(unit_vectors[:50], np.full(50, cosine))))
    true_matches = set(zip(*np.nonzero(unit_vectors[:50] @ bucket.values.T >= cosine)))
    assert true_matches <= candidates and len(candidates) < 2 * len(true_matches)


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [None, 9.0]),
        (7, [float("nan")]),
        (8, [float("inf")]),
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, []),
        (4, [1.0, 1.0, 7.0]),
    ]
    vectors = with_conflicting_columns(
        make_vectors_df(spark, *valid_rows, *invalid_rows, kind="double")
    )
    result = top_inner_products(
        vectors.filter("vec_id IS NULL OR vec_id IN (1, 2, 5, 7)"),
        vectors,
        9,
        skip_own_id=True,
    )
    assert rows(result) == multiset(
        *[(1, 1, 4, 3), (1, 2, 3, 0), (1, 3, 2, -3)],
        *[(2, 1, 3, 0), (2, 2, 1, -3), (2, 3, 1, -3), (2, 4, 4, -3)],
    )


def test_scores_are_exact_beyond_double_precision_and_overflow_raises(spark):
    vectors = make_vectors_df(spark, (1, [2**30, 1]), (2, [2**30, 2]))
    assert rows(top_inner_products(vectors.limit(1), vectors, 1)) == multiset(
        (1, 1, 2, 2**60 + 2)
    )
    with pytest.raises(LimitExceededError):
        top_inner_products(vectors, make_vectors_df(spark, (1, [2**40])), 1)


def test_empty_queries_or_vectors_return_no_rows(spark):
    vectors = make_vectors_df(spark, (1, [1]))
    empty_df = make_vectors_df(spark)
    assert (
        top_inner_products(empty_df, vectors, 3).collect()
        == top_inner_products(vectors, empty_df, 3).collect()
        == []
    )
