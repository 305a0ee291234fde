"""Tests for results with no exact SQL equivalent: approximation error bounds and model accuracy on holdout data."""

import bisect
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables, write_input_tables
from tests.builders import BARCODE, DAY_2, DAY_3, item, orders, rows, values
from tests.compare import run_sql
from tierflow.plans.models.anomalies import order_anomaly_scores
from tierflow.plans.models.demand import demand_forecast
from tierflow.plans.models.recommendations import (
    CONFIDENCE_SMOOTHING,
    recommend_products,
)
from tierflow.plans.models.repeat_purchases import repeat_purchase_scores
from tierflow.plans.models.segments import FEATURE_COLUMNS, customer_segments
from tierflow.plans.models.shipping_fees import impute_shipping_fee
from tierflow.queries import estimates, sql, upkeep
from tierflow.queries.estimates import FORECAST_WEEK, HOLDOUT_START
from tierflow.queries.workspace import read_orders


@pytest.fixture(scope="module")
def shop_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", params=["shop", "awkward"])
def data_dir(request, shop_dir, tmp_path_factory):
    """Return the shop or edge-case data directory. Invariants hold on both; accuracy is checked only on shop data."""
    if request.param == "shop":
        return shop_dir
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=3)
    )


def exact(query, data_dir):
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    expected_rows = exact(
        """SELECT grain, date_trunc(grain, ingest_date)::DATE, count(*), count(DISTINCT userId), count(DISTINCT id)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM bronze_orders) GROUP BY ALL""",
        data_dir,
    )
    estimated_rows = estimates.approx_distinct_customers(spark, data_dir).collect()
    for actual, expected in zip(
        sorted(estimated_rows), sorted(expected_rows), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = f"""{sql.WITH_SALES}
        SELECT date_trunc('week', ingest_date)::DATE, list(value ORDER BY value)
        FROM (SELECT id, ingest_date, sum(quantity) * 10::DOUBLE AS value FROM sold GROUP BY ALL) GROUP BY ALL"""
    values_by_week = dict(exact(query, data_dir))
    estimated_rows = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimated_rows) == [
        (week, percentile)
        for week in sorted(values_by_week)
        for percentile in (50, 90, 99)
    ]
    for week, percentile, count, value in estimated_rows:
        assert count == len(values_by_week[week]) and value in values_by_week[week]
        assert (
            bisect.bisect_left(values_by_week[week], value)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            bisect.bisect_right(values_by_week[week], value)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    line_items = exact(
        "SELECT userId, unnest(products).productId FROM bronze_orders", data_dir
    )
    heavy_hitters = estimates.approx_heavy_keys(spark, data_dir).collect()
    for key_kind, keys in zip(
        ("customer", "product"), zip(*line_items, strict=True), strict=True
    ):
        counts = Counter(key for key in keys if key is not None)
        total = counts.total()
        rows_by_key = {
            row.key_id: row for row in heavy_hitters if row.key_kind == key_kind
        }
        assert {
            key for key, count in counts.items() if count >= 0.005 * total
        } <= rows_by_key.keys()
        for key, row in rows_by_key.items():
            assert row.total_lines == total and counts[key] >= 0.004 * total
            assert abs(row.line_estimate - counts[key]) <= 0.001 * total


def test_seen_orders_filter_has_no_false_negatives(spark, data_dir):
    stored_ids = {
        order_id for (order_id,) in exact("SELECT id FROM bronze_orders", data_dir)
    }
    fetched_counts = exact(
        f"{sql.WITH_FETCHED_ORDERS} SELECT id, count(*) FROM fetched_orders WHERE id IS NOT NULL GROUP BY id",
        data_dir,
    )
    results = estimates.approx_seen_orders(spark, data_dir).collect()
    assert sorted(row[:2] for row in results) == sorted(fetched_counts)
    assert all(row.maybe_stored for row in results if row.id in stored_ids)
    false_positive_flags = [
        row.maybe_stored for row in results if row.id not in stored_ids
    ]
    assert sum(false_positive_flags) <= max(5, 0.01 * len(false_positive_flags))


def test_dev_sample_keeps_all_rows_of_sampled_customers(spark, data_dir):
    all_rows = exact(
        "SELECT row_id, userId FROM bronze_orders WHERE userId IS NOT NULL", data_dir
    )
    sample = rows(upkeep.sample_dev_copy(spark, data_dir), "row_id", "userId")
    customers = {customer for _, customer in all_rows}
    sampled_customers = {customer for _, customer in sample}
    assert sample == Counter(row for row in all_rows if row[1] in sampled_customers)
    assert abs(len(sampled_customers) - len(customers) / 10) <= 1.5 * math.sqrt(
        len(customers)
    )


def test_compaction_preserves_rows_and_writes_one_file_per_partition(spark, data_dir):
    expected_rows = exact(
        """SELECT ingest_date, count(*), count(DISTINCT id), count(DISTINCT load_id), sum(len(products))::BIGINT
           FROM bronze_orders GROUP BY ALL""",
        data_dir,
    )
    partition_stats = upkeep.compact_partitions(spark, data_dir).collect()
    assert sorted(row[:5] for row in partition_stats) == sorted(expected_rows)
    assert all(
        row.files_before >= row.load_count and row.files_after == 1
        for row in partition_stats
    )


def test_recommendations_exclude_purchases_fill_top_k_and_beat_popularity_baseline(
    spark, data_dir, shop_dir
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, day in exact(
        f"{sql.WITH_SALES} SELECT userId, product_id, ingest_date FROM sold", data_dir
    ):
        (train if day < HOLDOUT_START else holdout)[customer].add(product)
    catalog = set().union(*train.values())
    train.pop(None, None)

    recs = defaultdict(list)
    for row in sorted(estimates.recommend_products(spark, data_dir).collect()):
        recs[row.customer_id].append(row)
    assert recs.keys() <= train.keys()
    for customer, purchased in train.items():
        products = {row.product_id for row in recs[customer]}
        scores = [row.score for row in recs[customer]]
        assert products <= catalog - purchased and len(products) == min(
            10, len(catalog - purchased)
        )
        assert [row.place for row in recs[customer]] == list(
            range(1, len(products) + 1)
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )

    if data_dir == shop_dir:
        buyer_counts = Counter(
            product for purchased in train.values() for product in purchased
        )
        popular = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        hits = sum(
            any(row.product_id in holdout[customer] for row in recs[customer])
            for customer in train
        )
        baseline_hits = sum(
            not holdout[customer].isdisjoint(
                islice((product for product in popular if product not in purchased), 10)
            )
            for customer, purchased in train.items()
        )
        assert hits >= 1.1 * baseline_hits


def test_segments_are_compact_and_converged(spark, data_dir, shop_dir):
    customers = estimates.customer_segments(spark, data_dir).collect()
    query = f"""{sql.WITH_SALES}
        SELECT userId, count(DISTINCT id), sum(quantity)::BIGINT, count(DISTINCT product_id)
        FROM sold WHERE userId IS NOT NULL GROUP BY ALL"""
    assert sorted(row[:4] for row in customers) == sorted(exact(query, data_dir))

    features = np.log([[row[name] for name in FEATURE_COLUMNS] for row in customers])
    points = (features - features.mean(0)) / features.std(0)
    segments = np.array([row.segment for row in customers])
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segments).mean() >= 0.95
    if data_dir == shop_dir:
        assert ((points - centroids[segments]) ** 2).sum() <= 0.3 * (points**2).sum()


def test_five_distinct_feature_vectors_yield_five_segments(spark):
    quantities = [1, 1, 1000, 1001, 1002, 1003]
    df = orders(
        spark,
        *(
            {"userId": user_id, "products": [item(1, units)]}
            for user_id, units in enumerate(quantities)
        ),
    )
    assert values(customer_segments(df), "segment") == [0, 0, 1, 2, 3, 4]


def test_predicted_fees_beat_median_baseline(spark, data_dir, shop_dir):
    fees = estimates.impute_shipping_fee(spark, data_dir).collect()
    query = f"""{sql.WITH_SALES}
        SELECT id, CASE WHEN fee IS NULL THEN 'imputed' WHEN ingest_date < DATE '{HOLDOUT_START}' THEN 'train'
                        ELSE 'test' END, fee
        FROM (SELECT *, CASE WHEN isfinite(shipping_fee) AND shipping_fee >= 0 THEN shipping_fee END AS fee
              FROM current_orders)"""
    assert Counter(row[:3] for row in fees) == Counter(exact(query, data_dir))
    assert all(0 <= row.predicted_fee < math.inf for row in fees)
    if data_dir == shop_dir:
        median = np.median([row.known_fee for row in fees if row.role == "train"])
        actual, predicted = np.array([row[2:] for row in fees if row.role == "test"]).T
        assert np.abs(actual - predicted).mean() <= 0.6 * np.abs(actual - median).mean()


def test_imputation_preserves_known_fees_and_does_not_train_on_holdout(spark):
    fees = [
        {"shipping_fee": 4.0},
        {"shipping_fee": -1.0},
        {"shipping_fee": 90.0, "ingest_date": DAY_3},
    ]
    results = impute_shipping_fee(orders(spark, *fees), DAY_2).orderBy("id").collect()
    assert [row.shipping_fee for row in results] == pytest.approx([4.0, 4.0, 90.0])
    assert [row.fee_imputed for row in results] == [False, True, False]


def test_imputation_extrapolates_linear_fees_despite_outlier(spark):
    labeled = [
        {"products": [item(1, units)], "shipping_fee": units / 10}
        for units in range(1, 600, 7)
    ]
    unlabeled = [{"products": [item(1, units)]} for units in (130, 500, 1000)]
    outlier = {"products": [item(1, 300)], "shipping_fee": 1e9}
    imputed_df = impute_shipping_fee(
        orders(spark, *labeled, outlier, *unlabeled), DAY_2
    ).filter("fee_imputed")
    assert values(imputed_df, "shipping_fee") == pytest.approx([13, 50, 100], rel=0.02)


def test_forecast_tracks_steady_bulk_demand_and_ignores_single_spike(spark):
    days = [str(FORECAST_WEEK - timedelta(weeks=lag)) for lag in range(1, 21)]
    sales = [
        {
            "date": day,
            "products": [item(1, 100), item(2, 5000 if day == days[0] else 2)],
        }
        for day in days
    ]
    assert values(
        demand_forecast(orders(spark, *sales), FORECAST_WEEK), "forecast_units"
    ) == [2, 100]


def test_recommendation_scores_match_reference_formula(spark):
    rng = random.Random(3)
    baskets = [
        (rng.randrange(25), set(rng.choices(range(30), range(30, 0, -1), k=4)))
        for _ in range(90)
    ]
    baskets += [(90, {1, 40, 41, 42, 43})] * 3
    sales = (
        {"userId": customer, "products": [item(product) for product in basket]}
        for customer, basket in baskets
    )
    recs = recommend_products(
        orders(spark, *sales), DAY_2, offers=3, min_confidence=0.1
    ).collect()

    support = Counter(product for _, basket in baskets for product in basket)
    pair_counts = Counter(
        pair for _, basket in baskets for pair in permutations(basket, 2)
    )
    rules = {
        pair: n / (support[pair[0]] + CONFIDENCE_SMOOTHING)
        for pair, n in pair_counts.items()
        if n >= 3
    }
    for customer in {customer for customer, _ in baskets}:
        purchases = Counter(
            product
            for buyer, basket in baskets
            if buyer == customer
            for product in basket
        )
        scores = {
            product: count / len(baskets)
            for product, count in support.items()
            if product not in purchases
        }
        for (antecedent, consequent), confidence in rules.items():
            if consequent in scores and confidence >= 0.1:
                scores[consequent] += purchases[antecedent] * confidence
        customer_recs = sorted(row for row in recs if row.customer_id == customer)
        assert [row.score for row in customer_recs] == pytest.approx(
            sorted(scores.values(), reverse=True)[:3]
        )
        assert [row.score for row in customer_recs] == pytest.approx(
            [scores[row.product_id] for row in customer_recs]
        )


def test_repeat_purchase_scores_rank_returning_customers_higher(
    spark, data_dir, shop_dir
):
    scores = estimates.repeat_purchase_scores(spark, data_dir).collect()
    query = f"""{sql.WITH_SALES}
        SELECT userId, count(*) FILTER (age > 0) AS past, min(age) FILTER (age > 0), bool_or(age BETWEEN -13 AND 0)
        FROM (SELECT userId, DATE '{HOLDOUT_START}' - ingest_date AS age FROM current_orders)
        WHERE userId IS NOT NULL GROUP BY ALL HAVING past > 0"""
    assert sorted(row[:4] for row in scores) == sorted(exact(query, data_dir))
    assert all(0 <= row.probability <= 1 for row in scores)
    if data_dir == shop_dir:
        positive_scores, negative_scores = (
            np.array([row.probability for row in scores if row.ordered_again is label])
            for label in (True, False)
        )
        assert (
            np.sign(positive_scores[:, None] - negative_scores).mean() + 1
        ) / 2 >= 0.75


def test_forecast_beats_naive_last_week_baseline(spark, data_dir, shop_dir):
    forecasts = estimates.demand_forecast(spark, data_dir).collect()
    query = f"""{sql.WITH_SALES}
        SELECT product_id, sum(if(day BETWEEN -7 AND -1, quantity, 0))::BIGINT,
               sum(if(day BETWEEN 0 AND 6, quantity, 0))::BIGINT
        FROM (SELECT *, order_day - DATE '{FORECAST_WEEK}' AS day FROM sold) GROUP BY ALL HAVING min(day) < 0"""
    assert sorted(row[:3] for row in forecasts) == sorted(exact(query, data_dir))
    assert all(0 <= row.forecast_units < math.inf for row in forecasts)
    if data_dir == shop_dir:
        last_week, actual, forecast = np.array([row[1:] for row in forecasts]).T
        assert (
            np.abs(forecast - actual).sum() <= 0.95 * np.abs(last_week - actual).sum()
        )


def test_models_do_not_leak_future_data(spark, data_root):
    df = read_orders(spark, str(data_root / "sf0.001")).withColumn(
        "id", F.col("row_id")
    )

    def get_forecasts(orders_df):
        return values(demand_forecast(orders_df, FORECAST_WEEK), "forecast_units")

    def get_probabilities(orders_df):
        return values(repeat_purchase_scores(orders_df, HOLDOUT_START), "probability")

    assert get_forecasts(df) == pytest.approx(
        get_forecasts(df.filter(F.col("date") < str(FORECAST_WEEK)))
    )
    assert get_probabilities(df) == pytest.approx(
        get_probabilities(df.filter(F.col("ingest_date") < HOLDOUT_START))
    )


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    rng = random.Random(9)

    def make_order():
        products = [item(1, rng.randint(1, 4)) for _ in range(rng.randint(1, 5))]
        return {
            "products": products,
            "shipping_fee": rng.uniform(2, 9),
            "discount": rng.choice([0.0, 0.0, 1.0]),
        }

    anomalies = {
        "largest_quantity": {"products": [item(), item(2, BARCODE)]},
        "discount_percent": {"discount": 900.0},
        "shipping_fee": {"shipping_fee": -5.0},
        "line_count": {"products": [item()] * 300},
    }
    df = orders(
        spark,
        *({**make_order(), **patch} for patch in anomalies.values()),
        *(make_order() for _ in range(996)),
    )
    ranked_df = order_anomaly_scores(df, review_share=0.004)
    assert rows(ranked_df.filter("needs_review"), "order_id", "reason") == Counter(
        enumerate(anomalies, 1)
    )
    assert values(ranked_df, "place") == list(range(1, 1001))
