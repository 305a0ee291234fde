"""Tests for recommendation shuffle cost and score consistency across code paths. All purchases are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY_2, item, orders
from tests.costs import collect_job_metrics
from tierflow.plans.models.recommendations import recommend_products


def make_orders_from_baskets(spark, baskets):
    return orders(
        spark,
        *(
            {"userId": customer_id, "products": list(map(item, basket))}
            for customer_id, basket in enumerate(baskets)
        ),
    )


def test_shuffle_size_per_purchase_is_bounded_regardless_of_rule_count(spark):
    rng = random.Random(1)
    num_customers = 4_000
    basket_size = 6
    orders_df = make_orders_from_baskets(
        spark, [rng.sample(range(40), basket_size) for _ in range(num_customers)]
    )
    metrics = collect_job_metrics(
        spark, lambda: recommend_products(orders_df, DAY_2).collect()
    )
    assert metrics.shuffled_rows < 4 * num_customers * basket_size
    assert metrics.shuffled_bytes < 80 * num_customers * basket_size


def test_scores_are_consistent_for_high_volume_customers_and_any_product_ids(
    spark, monkeypatch
):
    rng = random.Random(2)
    product_ids = [-(2**63), 2**63 - 1, *range(-4, 6)]
    orders_df = make_orders_from_baskets(
        spark, [*(rng.sample(product_ids, 3) for _ in range(60)), [77]]
    )
    products_with_string_ids = F.col("products").cast(
        "array<struct<productId: string, quantity: long, supplierId: long>>"
    )

    def collect_scores(df):
        recommendations = recommend_products(
            df, DAY_2, offers=len(product_ids)
        ).collect()
        return {
            (row.customer_id, int(row.product_id)): row.score for row in recommendations
        }

    baseline_scores = collect_scores(orders_df)
    assert {product_id for _, product_id in baseline_scores} == {*product_ids, 77}
    assert collect_scores(
        orders_df.withColumn("products", products_with_string_ids)
    ) == pytest.approx(baseline_scores)
    monkeypatch.setattr("tierflow.plans.models.recommendations.MANY_PURCHASES", 2)
    assert collect_scores(orders_df) == pytest.approx(baseline_scores)
