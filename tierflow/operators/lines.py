"""Transform orders into order lines without shuffling line-level data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierflow.functions.orders import (
    UNIT_PRICE,
    compute_amount,
    product_count,
    quantity_fits_int32,
)
from tierflow.operators.conform import with_missing_columns
from tierflow.operators.nested import explode_items, extract_fields, select_rename
from tierflow.schemas import ORDER_LINE_SCHEMA, ORDER_RECORD_SCHEMA, build_schema

# Mappings from API field names to order line column names.
ORDER_COLUMN_MAPPING = {"id": "order_id", "userId": "customer_id"}
ITEM_COLUMN_MAPPING = {"productId": "product_id", "quantity": "quantity"}

_OPTIONAL_ORDER_FIELDS = build_schema(
    ORDER_RECORD_SCHEMA["date"],
    ORDER_RECORD_SCHEMA["shipping_fee"],
    ORDER_RECORD_SCHEMA["discount"],
)


def with_line_amount(lines: DataFrame, unit_price: float = UNIT_PRICE) -> DataFrame:
    """Add ``total_amount``: quantity times the unit price, excluding shipping fee and discount."""
    return lines.withColumn(
        "total_amount", compute_amount(F.col("quantity"), unit_price)
    )


def explode_order_items(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode ``products`` into one row per item, keeping nulls and duplicates, with order line column names.

    The order's date, fee and discount repeat on each of its rows, so they must not be summed over lines.
    """
    prepared = with_missing_columns(orders, _OPTIONAL_ORDER_FIELDS)
    if isinstance(orders.schema["products"].dataType.elementType, StructType):
        # Project the required fields first for nested column pruning; otherwise explode reads whole elements.
        item_fields = (
            F.col("products")[name].alias(name) for name in ITEM_COLUMN_MAPPING
        )
        prepared = prepared.withColumn("products", F.arrays_zip(*item_fields))
    renamed = select_rename(
        prepared,
        ORDER_COLUMN_MAPPING,
        ["products", *_OPTIONAL_ORDER_FIELDS.names, "ingest_date", *keep],
    )
    return extract_fields(
        explode_items(renamed, "products"), "item", ITEM_COLUMN_MAPPING
    ).drop("products", "item")


def to_silver_lines(
    items: DataFrame, unit_price: float = UNIT_PRICE, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert order items to the silver schema, dropping items whose quantity would overflow int32."""
    priced = with_line_amount(
        items.filter(quantity_fits_int32(F.col("quantity"))), unit_price
    )
    return priced.select(
        *(F.col(field.name).cast(field.dataType) for field in ORDER_LINE_SCHEMA), *keep
    )


def build_order_lines(
    orders: DataFrame, unit_price: float = UNIT_PRICE, keep: Sequence[str] = ()
) -> DataFrame:
    """Build silver order lines from ``orders``, appending the order columns in ``keep``."""
    return to_silver_lines(explode_order_items(orders, keep), unit_price, keep)


def compare_daily_checksums(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return expected (``wanted``) and actual (``held``) line counts per ingest date, and whether the data ``differs``.

    Compares sums of row hashes, which takes one scan of each side and shuffles only partial aggregates.
    """
    checksum = F.xxhash64(*expected.columns, *map(F.isnull, expected.columns)).cast(
        "decimal(38, 0)"
    )

    def compute_signed_checksums(lines: DataFrame, sign: int) -> DataFrame:
        return lines.select(
            "ingest_date",
            F.lit(sign).alias("sign"),
            (checksum * sign).alias("checksum"),
        )

    return (
        compute_signed_checksums(expected, 1)
        .union(compute_signed_checksums(actual, -1))
        .groupBy("ingest_date")
        .agg(
            F.count_if(F.col("sign") > 0).alias("wanted"),
            F.count_if(F.col("sign") < 0).alias("held"),
            ((F.sum("sign") != 0) | (F.sum("checksum") != 0)).alias("differs"),
        )
    )


def get_rejected_items(orders: DataFrame) -> DataFrame:
    """Return the order items that :func:`build_order_lines` drops."""
    return explode_order_items(orders).filter(~quantity_fits_int32(F.col("quantity")))


def explode_order_items_outer(orders: DataFrame) -> DataFrame:
    """Explode order items with line numbers, keeping orders without items. ``line_kind`` classifies each row."""
    line_kind = (
        F.when(F.col("product_count").isNull(), "no_array")
        .when(F.col("product_count") == 0, "empty_array")
        .when(F.col("item").isNull(), "null_item")
        .otherwise("item")
    )
    renamed = select_rename(
        orders, ORDER_COLUMN_MAPPING, ["row_id", "products"]
    ).select("*", product_count())
    items = extract_fields(
        explode_items(renamed, "products", outer=True), "item", ITEM_COLUMN_MAPPING
    )
    return items.select(
        "row_id",
        "line_number",
        *ORDER_COLUMN_MAPPING.values(),
        *ITEM_COLUMN_MAPPING.values(),
        line_kind.alias("line_kind")
    )
