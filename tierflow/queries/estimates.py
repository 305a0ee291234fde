"""Sketch and ML model queries. These have no SQL equivalent, so the tests check error bounds and holdout accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.records import successful_responses, parse_records
from tierflow.plans.marts import sketches
from tierflow.plans.models import (
    anomalies,
    demand,
    recommendations,
    repeat_purchases,
    segments,
    shipping_fees,
)
from tierflow.queries.workspace import (
    create_scratch_lake,
    read_orders,
    read_responses,
    stored,
)
from tierflow.schemas import ORDER_RECORD_SCHEMA

# Models are trained only on data before these dates; the rest is held out for evaluation.
HOLDOUT_START = date(2025, 3, 18)
FORECAST_WEEK = date(2025, 3, 17)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct customers and orders per day, week and month."""
    sketch_table = create_scratch_lake(spark).table("daily_sketches", partition_by=None)
    sketches.write_daily_sketches(read_orders(spark, data_dir), sketch_table)
    return sketches.estimate_distinct_per_period(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per ingest week."""
    return sketches.order_value_quantiles(read_orders(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers and products that account for at least 0.5% of all order lines."""
    return sketches.find_heavy_hitters(read_orders(spark, data_dir))


def approx_seen_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of bronze order ids and probe it to flag fetched orders that may already exist."""
    id_filter = create_scratch_lake(spark).table("order_id_filter", partition_by=None)
    sketches.build_id_bloom_filter(read_orders(spark, data_dir), id_filter)
    fetched_orders = parse_records(
        successful_responses(read_responses(spark, data_dir), "orders"),
        ORDER_RECORD_SCHEMA,
    )
    id_counts = (
        fetched_orders.groupBy("id")
        .agg(F.count("id").alias("record_count"))
        .filter(F.col("record_count") > 0)
    )
    return sketches.probe_id_bloom_filter(id_counts, id_filter)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each customer, excluding those they have already purchased."""
    return recommendations.recommend_products(
        read_orders(spark, data_dir), HOLDOUT_START
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchasing behaviour."""
    return segments.customer_segments(read_orders(spark, data_dir))


def impute_shipping_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current orders with missing shipping fees imputed, and return the known and predicted fees."""
    imputed_df = stored(
        shipping_fees.impute_shipping_fee(read_orders(spark, data_dir), HOLDOUT_START),
        "orders_with_fee",
    )
    known_fee = F.when(~F.col("fee_imputed"), F.col("shipping_fee")).alias("known_fee")
    return imputed_df.select(
        F.col("id").alias("order_id"), "role", known_fee, "predicted_fee"
    )


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted probability of reordering within two weeks, with the actual outcome."""
    return repeat_purchases.repeat_purchase_scores(
        read_orders(spark, data_dir), HOLDOUT_START
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-week demand forecast per product, with prior-week and actual sales."""
    return demand.demand_forecast(read_orders(spark, data_dir), FORECAST_WEEK)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all current orders by descending anomaly score, each with its most anomalous feature."""
    return anomalies.order_anomaly_scores(read_orders(spark, data_dir))
