"""Derive sales from the latest version of each bronze order.

``orders`` always refers to bronze rows with a unique ``row_id`` that increases with arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.columns import count_where
from tierflow.functions.orders import (
    compute_amount,
    is_sold,
    amount_or_zero,
    order_day,
    sold_units,
)
from tierflow.operators.lines import ITEM_COLUMN_MAPPING, ORDER_COLUMN_MAPPING
from tierflow.operators.nested import explode_items, extract_fields
from tierflow.operators.skew import get_latest_per_key


def current_orders(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest row by ``row_id`` for each non-null ``id``, plus ``extra_aggs`` over all rows of that id."""
    return get_latest_per_key(
        orders.filter(F.col("id").isNotNull()), ["id"], "row_id", *extra_aggs
    )


def delivery_facts(orders: DataFrame) -> DataFrame:
    """Project each bronze row to fixed-width facts, which are much cheaper to shuffle than the products array."""
    return orders.select(
        "id",
        "row_id",
        "userId",
        "ingest_date",
        order_day(F.col("date")).alias("order_day"),
        count_where("products", is_sold).cast("bigint").alias("line_count"),
        sold_units(F.col("products")).alias("units"),
        "shipping_fee",
        "discount",
    )


def order_facts(orders: DataFrame) -> DataFrame:
    """Return :func:`delivery_facts` for each current order, with ids renamed to ``order_id`` and ``customer_id``."""
    return current_orders(delivery_facts(orders)).withColumnsRenamed(
        ORDER_COLUMN_MAPPING
    )


def is_dated_sale() -> Column:
    """Return a predicate for order facts that have an order date and at least one sold line item."""
    return F.col("order_day").isNotNull() & (F.col("units") > 0)


def net_amount() -> Column:
    """Compute the net amount from order facts: the subtotal plus order-level shipping, minus order-level discount."""
    return (
        compute_amount(F.col("units"))
        + amount_or_zero(F.col("shipping_fee"))
        - amount_or_zero(F.col("discount"))
    )


def sold_lines(orders: DataFrame) -> DataFrame:
    """Return one row per sold line item of each current order, with its ids, ``order_day`` and ``ingest_date``."""
    dated_df = orders.withColumn("order_day", order_day(F.col("date")))
    projected_df = dated_df.select(
        "id", "row_id", "userId", "ingest_date", "order_day", "products"
    )
    items = explode_items(
        current_orders(projected_df).withColumnsRenamed(ORDER_COLUMN_MAPPING),
        "products",
    )
    return extract_fields(
        items.filter(is_sold(F.col("item"))), "item", ITEM_COLUMN_MAPPING
    ).drop("row_id", "products", "item")


def order_baskets(orders: DataFrame) -> DataFrame:
    """Return ``basket_id``, customer, ingest date and sorted distinct ``products`` per current order with a sale."""
    product_ids = F.sort_array(
        F.array_distinct(F.filter("products", is_sold)["productId"])
    )
    projected_df = orders.select(
        "id", "row_id", "userId", "ingest_date", product_ids.alias("products")
    )
    baskets = (
        current_orders(projected_df).filter(F.array_size("products") > 0).drop("row_id")
    )
    return baskets.withColumnsRenamed({**ORDER_COLUMN_MAPPING, "id": "basket_id"})
