"""Test root finding, connected components and pair counts against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.builders import multiset, make_df, item, orders, rows
from tierflow.operators.graph import connected_components, find_roots
from tierflow.operators.pairs import count_pairs
from tierflow.plans.marts.baskets import (
    prune_baskets,
    product_families,
    group_equivalent_products,
)


def make_baskets_df(spark, baskets):
    return make_df(
        spark, "basket_id long, products array<long>", *enumerate(map(sorted, baskets))
    )


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1, node == 30) for node in range(1, 41)]
    cycles = [
        (50, 50, False),
        (60, 61, False),
        (61, 62, True),
        (62, 60, False),
        (63, 62, False),
    ]
    roots_df = find_roots(
        make_df(
            spark,
            "node long, parent long, marked boolean",
            *chain,
            *cycles,
            (70, None, True),
        )
    )
    assert rows(roots_df, "node", "root", "hops", "passes_marked") == multiset(
        *((node, 1, node - 1, node > 30) for node, _, _ in chain),
        *((node, None, None, None) for node, _, _ in cycles),
        (70, 70, 0, False),
    )


def test_connected_components_match_brute_force(spark):
    rng = random.Random(5)
    path_edges = list(pairwise(rng.sample(range(40), 40)))
    star_edges = [(150, leaf) for leaf in range(100, 200)]
    random_edges = [
        (rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(35)
    ]
    edges = path_edges + star_edges + random_edges + path_edges[:3]

    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if nodes & set(edge)]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    expected = multiset(
        *((node, min(nodes)) for nodes in components for node in nodes - {min(nodes)})
    )
    assert (
        rows(connected_components(make_df(spark, "a long, b long", *edges))) == expected
    )


@pytest.mark.parametrize("min_together", [1, 3])
def test_prefix_filter_preserves_all_pairs_and_counts(spark, min_together):
    rng = random.Random(min_together)
    baskets = [
        rng.sample(range(-5, 35), rng.choice([1, 2, 3, 4, 4, 5, 9, 20]))
        for _ in range(45)
    ]
    baskets += baskets[:5]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = multiset(
        *(
            (*pair, count)
            for pair, count in pair_counts.items()
            if count >= min_together
        )
    )
    assert (
        rows(count_pairs(make_baskets_df(spark, baskets), min_together, small_basket=4))
        == expected
    )


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    baskets = [range(100_000), range(100_000), [5, 6], [7, 200_000]]
    assert rows(count_pairs(make_baskets_df(spark, baskets), 3)) == multiset((5, 6, 3))


def test_products_that_always_cooccur_are_collapsed_before_pairing(spark):
    baskets = [[*range(5000), 9000 + i, 9999] for i in range(3)] + [[9999, 9000]]
    baskets_df = make_baskets_df(spark, baskets)
    candidates_df = count_pairs(
        prune_baskets(baskets_df, group_equivalent_products(baskets_df, 3), 3), 1
    )
    assert rows(
        candidates_df, "product_a.product_id", "product_b.product_id"
    ) == multiset((0, 9999))

    families_df = product_families(
        orders(spark, *({"products": list(map(item, basket))} for basket in baskets))
    )
    assert rows(families_df, "family_id", "family_size", "link_count") == Counter(
        {(0, 5001, 5000): 5001, (9000, 1, 0): 1, (9001, 1, 0): 1, (9002, 1, 0): 1}
    )
