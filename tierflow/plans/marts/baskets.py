"""Market basket analysis: product pairs, frequent itemsets and product families, with no limit on basket size."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.columns import coalesce_zero
from tierflow.operators.graph import connected_components
from tierflow.operators.pairs import PAIR_COLUMNS, count_pairs, join_product_attribute
from tierflow.operators.sales import order_baskets
from tierflow.operators.skew import join_lookup
from tierflow.session import get_shuffle_partitions
from tierflow.sources.scratch import ScratchSpace, materialize, materialize_with_count

MIN_COOCCURRENCES = 3


def product_pairs(
    orders: DataFrame, min_together: int = MIN_COOCCURRENCES
) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_together`` baskets, with confidence and lift."""
    baskets, basket_count = _materialize_baskets(orders)
    pair_count = F.col("together")
    count_a = F.col("baskets_a")
    count_b = F.col("baskets_b")
    items = baskets.select(F.explode("products").alias("product_id"))
    product_counts = materialize(
        items.groupBy("product_id").agg(F.count("*").alias("baskets")), "products"
    )
    pairs = join_product_attribute(count_pairs(baskets, min_together), product_counts)
    return pairs.select(
        *PAIR_COLUMNS, "together", "baskets_a", "baskets_b"
    ).withColumns(
        {
            "confidence_ab": pair_count / count_a,
            "confidence_ba": pair_count / count_b,
            "lift": pair_count.cast("double")
            * basket_count
            / (count_a.cast("double") * count_b),
        }
    )


def frequent_itemsets(
    orders: DataFrame, min_baskets: int = 10, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return the itemsets of two or more products that meet both the ``min_baskets`` and ``min_support`` thresholds."""
    baskets, basket_count = _materialize_baskets(orders)
    min_count = max(min_baskets, math.ceil(basket_count * min_support))
    # FPGrowth converts the support fraction back to a count; subtracting 0.5 avoids a rounding error.
    support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    num_partitions = get_shuffle_partitions(orders.sparkSession)
    itemsets = (
        FPGrowth(itemsCol="products", minSupport=support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter((F.size("items") > 1) & (F.col("freq") >= min_count)).select(
        F.array_join(F.sort_array("items").cast("array<string>"), ",").alias(
            "product_ids"
        ),
        F.size("items").alias("set_size"),
        F.col("freq").alias("basket_count"),
        F.try_divide("freq", F.lit(basket_count)).alias("support"),
    )


def product_families(
    orders: DataFrame,
    min_together: int = MIN_COOCCURRENCES,
    min_jaccard: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Assign each sold product to a family: its connected component in the co-occurrence graph.

    An edge requires at least ``min_together`` shared baskets and a Jaccard similarity of at least ``min_jaccard``.
    Before pairing, infrequent products are pruned and products that always co-occur are collapsed into one.
    """
    baskets, _ = _materialize_baskets(orders)
    products = group_equivalent_products(baskets, min_together)
    a = F.col("product_a")
    b = F.col("product_b")
    pair_count = F.col("together")
    # A pair's count is bounded by the basket count of its less frequent product, which is always product_a.
    is_candidate = (
        a["baskets"] * min_jaccard.denominator >= b["baskets"] * min_jaccard.numerator
    )
    is_similar = (
        pair_count * min_jaccard.denominator
        >= (a["baskets"] + b["baskets"] - pair_count) * min_jaccard.numerator
    )
    pairs = count_pairs(
        prune_baskets(baskets, products, min_together),
        min_together,
        wanted=is_candidate,
    )
    edges = materialize(pairs.filter(is_similar).select(*PAIR_COLUMNS), "links")

    endpoints = F.array(
        *(
            F.struct(src["product_id"].alias("leader"), dst["twins"])
            for src, dst in ((a, b), (b, a))
        )
    )
    degrees = (
        edges.select(F.inline(endpoints))
        .groupBy("leader")
        .agg(F.sum("twins").alias("linked"))
    )
    components = connected_components(
        edges.select(a["product_id"].alias("a"), b["product_id"].alias("b"))
    )
    vertices = materialize(
        degrees.join(components.toDF("leader", "family_id"), "leader", "left"),
        "linked-products",
    )
    assignments = join_lookup(products, vertices, ["leader"]).select(
        "product_id",
        F.coalesce("family_id", "leader").alias("family_id"),
        (coalesce_zero("linked") + F.col("twins") - 1).alias("link_count"),
    )
    sizes = assignments.groupBy("family_id").agg(F.count("*").alias("family_size"))
    return join_lookup(assignments, sizes, ["family_id"]).select(
        "product_id", "family_id", "family_size", "link_count"
    )


def group_equivalent_products(baskets: DataFrame, min_together: int) -> DataFrame:
    """Group products that appear in exactly the same baskets (at least ``min_together``) and so form the same pairs.

    Returns a materialized DataFrame with each ``product_id``, its basket count (``baskets``), the smallest product ID
    in its group (``leader``) and the group size (``twins``). Basket sets are compared by a 128-bit hash.
    """
    items = baskets.select("basket_id", F.explode("products").alias("product_id"))
    hashes = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "basket_id")) for seed in (1, 2))
    )
    stats = items.groupBy("product_id").agg(
        F.count("*").alias("baskets"), hashes.alias("hashes")
    )
    singleton_key = F.when(F.col("baskets") < min_together, F.col("product_id"))
    with ScratchSpace(baskets.sparkSession, "basket-sets") as scratch:
        keyed = scratch.store(
            stats.select(
                "product_id", "baskets", F.struct("hashes", singleton_key).alias("set")
            )
        )
        groups = keyed.groupBy("set").agg(
            F.min("product_id").alias("leader"), F.count("*").alias("twins")
        )
        assignments = join_lookup(
            keyed, scratch.store(groups.filter(F.col("twins") > 1)), ["set"]
        )
        group_columns = {
            "leader": F.coalesce("leader", "product_id"),
            "twins": F.coalesce("twins", F.lit(1)),
        }
        return materialize(
            assignments.withColumns(group_columns).drop("set"), "products"
        )


def prune_baskets(
    baskets: DataFrame, products: DataFrame, min_together: int
) -> DataFrame:
    """Materialize ``baskets`` with only the group representatives that are frequent enough to form a pair.

    Each product becomes a struct of ``baskets``, ``product_id`` and ``twins``, so its pairs need no lookup join.
    """
    representatives = products.filter(
        (F.col("product_id") == F.col("leader")) & (F.col("baskets") >= min_together)
    )
    items = baskets.filter(F.size("products") > 1).select(
        "basket_id", F.explode("products").alias("product_id")
    )
    product_structs = F.sort_array(
        F.collect_list(F.struct("baskets", "product_id", "twins"))
    ).alias("products")
    pruned = (
        join_lookup(items, representatives, ["product_id"], "inner")
        .groupBy("basket_id")
        .agg(product_structs)
    )
    return materialize(pruned.filter(F.size("products") > 1), "baskets")


def _materialize_baskets(orders: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_count(
        order_baskets(orders).select("basket_id", "products"), "baskets"
    )
