"""Per-customer product recommendations based on association rules."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tierflow.functions.columns import pack_integers, unpack_integers
from tierflow.operators.pairs import (
    SMALL_BASKET_MAX_SIZE,
    count_pairs,
    join_product_attribute,
)
from tierflow.operators.sales import order_baskets
from tierflow.operators.skew import join_lookup, with_global_row_number
from tierflow.plans.marts.baskets import prune_baskets, group_equivalent_products
from tierflow.session import COMPRESSION_CONF, default_settings, get_shuffle_partitions
from tierflow.sources.scratch import materialize, materialize_with_count, small_tasks

# Thresholds for a rule A -> B: the number of baskets containing both, and their share of A's baskets.
MIN_SUPPORT = 3
MIN_CONFIDENCE = 0.03
# Pseudocount of baskets without B, which prevents overconfident rules for rare products.
CONFIDENCE_SMOOTHING = 10
# Customers with more distinct products than this are treated as skewed and scored across multiple tasks.
MANY_PURCHASES = 5_000

_RANKS_PER_ROW = 500
_RULE_ARRAY_COLUMNS = ["also", "also_baskets", "together"]


def recommend_products(
    orders: DataFrame,
    cutoff_date: date,
    offers: int = 10,
    *,
    min_support: int = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend the top ``offers`` unpurchased products per customer, using orders ingested before ``cutoff_date``.

    A product's score is its share of all baskets plus the confidence of the association rules from the customer's
    purchases to that product. The share acts as a popularity fallback when the rules yield too few candidates.
    """
    with small_tasks(orders), default_settings(orders.sparkSession, COMPRESSION_CONF):
        training = (
            order_baskets(orders)
            .filter(F.col("ingest_date") < cutoff_date)
            .drop("ingest_date")
        )
        baskets, basket_count = materialize_with_count(training, "baskets")
        products = group_equivalent_products(baskets, min_support)
        rules = _association_rules(
            baskets, products, offers, min_support, min_confidence
        )
        ranked_products = _rank_by_popularity(products)

        purchases = baskets.select(
            "customer_id", F.explode("products").alias("product_id")
        ).dropna()
        purchases = materialize(
            purchases.groupBy("customer_id", "product_id").count(), "purchases"
        )
        product_counts = purchases.groupBy("customer_id").count()
        skewed_customers = materialize(
            product_counts.filter(F.col("count") > MANY_PURCHASES).drop("count"),
            "large-customers",
        )
        regular_purchases, skewed_purchases = (
            join_lookup(purchases, skewed_customers, ["customer_id"], how)
            for how in ("left_anti", "left_semi")
        )
        recommendations = _select_top_candidates(
            _candidates_for_regular_customers(
                regular_purchases, rules, ranked_products, offers
            ),
            basket_count,
            offers,
        )
        if not skewed_customers.isEmpty():
            recommendations = recommendations.union(
                _select_top_candidates(
                    _candidates_for_skewed_customers(
                        skewed_purchases, rules, ranked_products, offers
                    ),
                    basket_count,
                    offers,
                )
            )
        return materialize(recommendations, "offers")


def _select_top_candidates(
    candidates: DataFrame, basket_count: int, offers: int
) -> DataFrame:
    """Aggregate candidate scores by customer and product, and keep the top ``offers`` per customer."""
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        candidates.groupBy("customer_id", "product_id")
        .agg(
            (F.sum("pull") + F.try_divide(F.max("baskets"), F.lit(basket_count))).alias(
                "score"
            )
        )
        .filter(F.col("score") > 0)
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("place"),
            "product_id",
            "score",
        )
        .filter(F.col("place") <= offers)
    )


def _candidate_struct(
    product_id: Column, basket_count: Column, rule_score: Column
) -> Column:
    return F.struct(
        product_id.alias("product_id"),
        basket_count.cast("bigint").alias("baskets"),
        rule_score.alias("pull"),
    )


def _candidates_for_purchase() -> Column:
    """Return a purchase's rule-based candidates, plus a ``-inf`` entry that excludes the purchased product."""

    def to_candidate(consequent: Column, index: Column) -> Column:
        rule_score = _confidence(F.col("together")[index], F.col("baskets")) * F.col(
            "twins"
        )
        return _candidate_struct(
            consequent, F.col("also_baskets")[index], F.col("count") * rule_score
        )

    exclusion = _candidate_struct(F.col("product_id"), F.lit(0), F.lit(float("-inf")))
    return F.concat(
        F.coalesce(F.transform("also", to_candidate), F.array()), F.array(exclusion)
    )


def _candidates_for_regular_customers(
    purchases: DataFrame, rules: DataFrame, ranked_products: DataFrame, offers: int
) -> DataFrame:
    """Generate candidates for non-skewed customers, exploding after the shuffle by customer to avoid another one.

    If a customer bought n products, any recommendation without a rule must be among the n + ``offers`` most popular.
    Each purchase is therefore joined to one of those products, and the first purchase to ``offers`` more.
    """
    popular_candidates = (
        ranked_products.filter(F.col("popularity") <= MANY_PURCHASES + offers)
        .groupBy(F.greatest(F.col("popularity") - offers, F.lit(1)).alias("number"))
        .agg(
            F.collect_list(
                _candidate_struct(F.col("product_id"), F.col("baskets"), F.lit(0.0))
            ).alias("popular")
        )
    )
    return (
        join_lookup(purchases, rules, ["product_id"])
        .withColumn(
            "number",
            F.row_number().over(
                Window.partitionBy("customer_id").orderBy("product_id")
            ),
        )
        .join(F.broadcast(popular_candidates), "number", "left")
        .transform(_decode_rules)
        .select(
            "customer_id",
            F.inline(
                F.concat(_candidates_for_purchase(), F.coalesce("popular", F.array()))
            ),
        )
    )


def _candidates_for_skewed_customers(
    purchases: DataFrame, rules: DataFrame, ranked_products: DataFrame, offers: int
) -> DataFrame:
    """Generate rule-based and popularity candidates for customers with too many purchases for one task."""
    # Each purchase fans out into its rules, so this step needs more tasks than the size of its input suggests.
    repartitioned = purchases.repartition(
        get_shuffle_partitions(purchases.sparkSession), "customer_id", "product_id"
    )
    with_rules = _decode_rules(join_lookup(repartitioned, rules, ["product_id"]))
    rule_candidates = with_rules.select(
        "customer_id", F.inline(_candidates_for_purchase())
    )
    popular_candidates = join_lookup(
        _candidate_popularity_ranks(purchases, offers),
        ranked_products,
        ["popularity"],
        "inner",
    )
    return rule_candidates.union(
        popular_candidates.select("customer_id", "product_id", "baskets", F.lit(0.0))
    )


def _confidence(pair_count: Column, antecedent_count: Column) -> Column:
    return pair_count / (antecedent_count + CONFIDENCE_SMOOTHING)


def _association_rules(
    baskets: DataFrame,
    products: DataFrame,
    offers: int,
    min_support: int,
    min_confidence: float,
) -> DataFrame:
    """Mine association rules, returning one encoded row per antecedent ``product_id``.

    The antecedent represents ``twins`` equivalent products and appears in ``baskets`` baskets. Three parallel arrays
    hold the consequents (``also``), their basket counts (``also_baskets``) and co-occurrence counts (``together``).
    Equivalent products are always bought together and score the same, so only the first ``offers`` can be recommended.
    """

    def rule_struct(antecedent: str, consequent: str) -> Column:
        ids = F.col(f"product_{antecedent}").alias("product_id"), F.col(
            f"product_{consequent}"
        ).alias("leader")
        return F.struct(
            *ids,
            *(
                F.col(f"facts_{antecedent}")[name].alias(name)
                for name in ("baskets", "twins")
            ),
        )

    frequent_products = products.filter(F.col("baskets") >= min_support)
    representatives = frequent_products.filter(F.col("product_id") == F.col("leader"))
    # Small baskets yield few pairs and need no pruning. Pairs with non-representative products are dropped after counting.
    is_large_basket = F.size("products") > SMALL_BASKET_MAX_SIZE
    pruned_baskets = prune_baskets(
        baskets.filter(is_large_basket), products, min_support
    )
    baskets_to_pair = baskets.filter(~is_large_basket).select("basket_id", "products")
    baskets_to_pair = baskets_to_pair.union(
        pruned_baskets.select("basket_id", F.sort_array("products.product_id"))
    )
    pairs = materialize(count_pairs(baskets_to_pair, min_support), "pairs")
    rules = (
        join_product_attribute(
            pairs,
            representatives.select(
                "product_id", F.struct("baskets", "twins").alias("facts")
            ),
        )
        .select(
            F.inline(F.array(rule_struct("a", "b"), rule_struct("b", "a"))), "together"
        )
        .filter(_confidence(F.col("together"), F.col("baskets")) >= min_confidence)
    )
    rank = F.row_number().over(Window.partitionBy("leader").orderBy("product_id"))
    equivalent_products = (
        frequent_products.filter(F.col("twins") > 1)
        .withColumn("place", rank)
        .filter(F.col("place") <= offers)
    )
    consequents = frequent_products.filter(F.col("twins") == 1).union(
        equivalent_products.drop("place")
    )
    consequents = consequents.select(
        "leader",
        F.col("product_id").alias("also"),
        F.col("baskets").alias("also_baskets"),
    )
    rules_by_product = (
        join_lookup(materialize(rules, "rules"), consequents, ["leader"], "inner")
        .groupBy("product_id", "baskets", "twins")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_RULE_ARRAY_COLUMNS))).alias("rules")
        )
        .withColumns({name: F.col("rules")[name] for name in _RULE_ARRAY_COLUMNS})
    )
    return materialize(_encode_rules(rules_by_product.drop("rules")), "rules")


def _encode_rules(rules: DataFrame) -> DataFrame:
    """Pack each product's rules into one value, as they are shuffled with every purchase. No-op unless ids are bigint."""
    if rules.schema["product_id"].dataType != LongType():
        return rules
    values = F.concat(F.array("baskets", "twins"), *_RULE_ARRAY_COLUMNS)
    return rules.select("product_id", pack_integers(values).alias("packed"))


def _decode_rules(rows: DataFrame) -> DataFrame:
    """Restore the columns packed by :func:`_encode_rules`. They are null for a product without rules."""
    if "packed" not in rows.columns:
        return rows
    values = F.col("numbers")
    rule_count = ((F.array_size(values) - 2) / len(_RULE_ARRAY_COLUMNS)).cast("int")
    rule_arrays = {
        name: F.slice(values, 3 + index * rule_count, rule_count)
        for index, name in enumerate(_RULE_ARRAY_COLUMNS)
    }
    rows = rows.withColumn("numbers", unpack_integers(F.col("packed")))
    return rows.withColumns({"baskets": values[0], "twins": values[1], **rule_arrays})


def _candidate_popularity_ranks(purchases: DataFrame, offers: int) -> DataFrame:
    """Generate enough ``popularity`` ranks per customer to cover ``offers`` unpurchased products.

    A customer who bought n products needs the first n + offers ranks. The guest account has bought nearly the whole
    catalog, so the ranks are split into chunks and distributed across tasks.
    """
    max_ranks = purchases.groupBy("customer_id").agg(
        (F.count("*") + offers).alias("last")
    )
    chunk_starts = F.explode(F.sequence(F.lit(1), "last", F.lit(_RANKS_PER_ROW)))
    num_partitions = get_shuffle_partitions(purchases.sparkSession)
    chunks = max_ranks.withColumn("first", chunk_starts).repartition(
        num_partitions, "customer_id", "first"
    )
    ranks = F.sequence("first", F.least("last", F.col("first") + _RANKS_PER_ROW - 1))
    return chunks.select("customer_id", F.explode(ranks).alias("popularity"))


def _rank_by_popularity(products: DataFrame) -> DataFrame:
    """Rank products by descending basket count."""
    ranked_products = with_global_row_number(
        products.withColumn("rarity", -F.col("baskets")), ["rarity", "product_id"]
    )
    return materialize(
        ranked_products.select(
            F.col("place").alias("popularity"), "product_id", "baskets"
        ),
        "popularity",
    )
