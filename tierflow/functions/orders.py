"""Business rules for individual orders and order lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.functions.columns import is_finite, coalesce_zero

# Default unit price for all products when no price list is used.
UNIT_PRICE = 10.0

MAX_QUANTITY = 2**31 - 1

# Order attributes from the source system. Records with the same id that match on these columns are duplicates.
ORDER_CONTENT_COLUMNS = ("userId", "date", "products", "shipping_fee", "discount")


def compute_amount(quantity: Column, unit_price: float = UNIT_PRICE) -> Column:
    """Return ``quantity * unit_price`` as an unrounded double."""
    return quantity * float(unit_price)


def order_day(raw_date: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix of ``raw_date``, or return null if invalid. Time and time zone are ignored."""
    return F.when(
        raw_date.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d"),
        F.substring(raw_date, 1, 10).try_cast("date"),
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return F.trunc(date_col, "week")


def product_count() -> Column:
    """Return the length of ``products``, or null for a null array."""
    return F.array_size("products").alias("product_count")


def quantity_fits_int32(quantity: Column) -> Column:
    """Return whether ``quantity`` is null or a whole number in the 32-bit integer range."""
    return quantity.isNull() | (
        quantity.between(-MAX_QUANTITY - 1, MAX_QUANTITY)
        & (quantity == F.floor(quantity))
    )


def is_sale_quantity(quantity: Column) -> Column:
    """Return whether ``quantity`` is valid for a sale, excluding nulls, returns and barcodes scanned as quantities."""
    return quantity.isNotNull() & quantity.between(1, MAX_QUANTITY)


def is_sold(item: Column) -> Column:
    """Return whether an element of ``products`` has a product id and a valid sale quantity."""
    return item["productId"].isNotNull() & is_sale_quantity(item["quantity"])


def sold_units(products: Column) -> Column:
    """Return the total quantity of an order's sold items, or 0 if there are none."""

    def add_sold_quantity(acc: Column, item: Column) -> Column:
        return F.when(is_sold(item), acc + item["quantity"]).otherwise(acc)

    return coalesce_zero(
        F.aggregate(products, F.lit(0).cast("bigint"), add_sold_quantity)
    )


def amount_or_zero(amount: Column) -> Column:
    """Replace null and non-finite monetary amounts with 0."""
    return F.when(is_finite(amount), amount).otherwise(0.0)
