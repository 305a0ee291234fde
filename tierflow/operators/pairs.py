"""Compute exact product co-occurrence counts without enumerating every pair in large baskets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.operators.skew import (
    join_lookup,
    measure_bytes,
    bloom_prefilter,
    get_salt_bucket_count,
)
from tierflow.sources.scratch import materialize

SMALL_BASKET_MAX_SIZE = 64
PAIR_COLUMNS = ["product_a", "product_b"]


def count_pairs(
    baskets: DataFrame,
    min_support: int,
    small_basket: int = SMALL_BASKET_MAX_SIZE,
    wanted: Column | str = "true",
) -> DataFrame:
    """Return the pairs ``product_a < product_b`` whose shared basket count, ``together``, is at least ``min_support``.

    ``baskets`` must have a unique ``basket_id`` and sorted, distinct ``products``. It is scanned several times, so it
    should be materialized. The ``wanted`` predicate filters pairs as they are generated, before they are shuffled.

    Small baskets produce a bounded number of pairs per product. Large baskets use prefix filtering, as in
    set-similarity joins: each product defers its ``min_support - 1`` largest baskets. A frequent pair still
    co-occurs in its smallest shared basket, which neither product can have deferred. Candidates are therefore
    generated only from the remaining baskets, and deferred baskets are only probed for those candidates.
    """
    is_large = F.size("products") > small_basket
    small_pairs = _explode_pairs(
        baskets.filter(~is_large), "products", "products"
    ).filter(wanted)
    if baskets.filter(is_large).isEmpty():
        return _count_by_pair(small_pairs).filter(F.col("together") >= min_support)

    basket_items = baskets.filter(is_large).select(
        "basket_id",
        F.size("products").alias("size"),
        F.explode("products").alias("product"),
    )
    size_rank = F.row_number().over(
        Window.partitionBy("product").orderBy(F.desc("size"), "basket_id")
    )
    largest = basket_items.withColumn("place", size_rank).filter(
        F.col("place") < min_support
    )
    deferred = materialize(
        largest.groupBy("product").agg(F.collect_list("basket_id").alias("aside")),
        "aside",
    )
    remaining = basket_items.join(
        deferred.withColumn("basket_id", F.explode("aside")),
        ["basket_id", "product"],
        "left_anti",
    )

    large_pairs = _generate_tiled_pairs(remaining, small_basket).filter(wanted)
    candidates = materialize(
        _count_by_pair(small_pairs.union(large_pairs)), "candidate-pairs"
    )
    # Most candidates are in no deferred basket and stay below min_support, so drop them before the next shuffle.
    frequent = candidates.union(
        _recount_with_deferred_baskets(candidates, deferred, basket_items)
    ).filter(F.col("together") >= min_support)
    return frequent.groupBy(*PAIR_COLUMNS).agg(F.max("together").alias("together"))


def join_product_attribute(pairs: DataFrame, attribute_df: DataFrame) -> DataFrame:
    """Join the second column of ``attribute_df`` to both products in each pair, suffixed with ``_a`` and ``_b``."""
    size_bytes, (_, attribute) = measure_bytes(attribute_df), attribute_df.columns
    for side in ("a", "b"):
        join_key = f"product_{side}"
        pairs = join_lookup(
            pairs,
            attribute_df.toDF(join_key, f"{attribute}_{side}"),
            [join_key],
            lookup_bytes=size_bytes,
        )
    return pairs


def _count_by_pair(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("together"))


def _explode_pairs(df: DataFrame, left_column: str, right_column: str) -> DataFrame:
    exploded = df.select(F.explode(left_column).alias("product_a"), right_column)
    return exploded.select(
        "product_a", F.explode(right_column).alias("product_b")
    ).filter("product_a < product_b")


def _generate_tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate the product pairs in each basket, using tiles to spread a large basket across many tasks."""
    num_tiles = F.ceil(F.col("size") / tile_size)
    grouped = basket_items.groupBy(
        "basket_id",
        num_tiles.alias("tiles"),
        F.pmod(F.xxhash64("product"), num_tiles).alias("tile"),
    )
    tiles = grouped.agg(F.collect_list("product").alias("products"))
    other_tile = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    join_keys = ["basket_id", "row", "column"]
    left = tiles.select("basket_id", "tile", other_tile, "products").toDF(
        *join_keys, "lower"
    )
    right = tiles.select("basket_id", other_tile, "tile", "products").toDF(
        *join_keys, "upper"
    )
    tile_pairs = left.repartition(get_salt_bucket_count(basket_items), *join_keys).join(
        right.hint("merge"), join_keys
    )
    return _explode_pairs(tile_pairs, "lower", "upper")


def _recount_with_deferred_baskets(
    candidates: DataFrame, deferred: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return total counts for the candidate pairs that also share a basket deferred by either product.

    Each product's deferred baskets are probed for the other product. Nearly all probes miss, so a Bloom filter
    prunes them before the join.
    """
    directions = (
        F.struct(F.col(owner).alias("owner"), F.col(other).alias("product"))
        for owner, other in (PAIR_COLUMNS, PAIR_COLUMNS[::-1])
    )
    directed_pairs = candidates.select(F.inline(F.array(*directions)), "together")
    probes = join_lookup(
        directed_pairs,
        deferred.withColumnRenamed("product", "owner"),
        ["owner"],
        "inner",
        sieve=True,
    )
    probes = probes.select(
        "owner", "product", "together", F.explode("aside").alias("basket_id")
    )
    join_keys = ["basket_id", "product"]
    filtered_probes = materialize(
        bloom_prefilter(probes, basket_items, join_keys), "probes"
    )
    matches = join_lookup(
        filtered_probes, basket_items.select(*join_keys), join_keys, "left_semi"
    )
    pair_keys = F.least("owner", "product").alias("product_a"), F.greatest(
        "owner", "product"
    ).alias("product_b")
    return matches.groupBy(*pair_keys).agg(
        (F.max("together") + F.count_distinct("basket_id")).alias("together")
    )
