"""Names and declared schemas of the feeds and tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BRONZE_ORDERS = "bronze_orders"
BRONZE_POSTS = "bronze_posts"
BRONZE_PRODUCTS = "bronze_products"
SILVER_ORDERS = "silver_orders"
GOLD_ORDERS = "gold_orders"
GOLD_ORDER_TOTALS = "gold_order_totals"
GOLD_DAILY_REVENUE = "gold_daily_revenue"
GOLD_CUSTOMERS = "gold_customers"

# Bronze column that holds a record's JSON when any value does not match its column type; null otherwise.
RESCUED_COLUMN = "rescued_record"


def build_schema(*fields: StructField, **types: DataType) -> StructType:
    """Build a schema from ``fields``, followed by one nullable field per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, data_type) for name, data_type in types.items())]
    )


REQUEST_SCHEMA = build_schema(
    request_id=LongType(),
    feed=StringType(),
    run_date=DateType(),
    page=IntegerType(),
    url=StringType(),
    requested_at=TimestampNTZType(),
)

RESPONSE_SCHEMA = build_schema(
    response_id=LongType(),
    request_id=LongType(),
    feed=StringType(),
    run_date=DateType(),
    url=StringType(),
    attempt=IntegerType(),
    fetched_at=TimestampNTZType(),
    latency_ms=IntegerType(),
    status=IntegerType(),
    body=StringType(),
)

ORDER_RECORD_SCHEMA = build_schema(
    id=LongType(),
    userId=LongType(),
    date=StringType(),
    products=ArrayType(
        build_schema(productId=LongType(), quantity=LongType(), supplierId=LongType())
    ),
    shipping_fee=DoubleType(),
    discount=DoubleType(),
)

BRONZE_ORDER_SCHEMA = build_schema(
    StructField("row_id", LongType()),
    *ORDER_RECORD_SCHEMA,
    ingest_date=DateType(),
    load_id=LongType()
)

BRONZE_POST_SCHEMA = build_schema(
    userId=StringType(),
    id=StringType(),
    title=StringType(),
    body=StringType(),
    ingest_date=DateType(),
)

ORDER_LINE_SCHEMA = build_schema(
    order_id=StringType(),
    customer_id=StringType(),
    product_id=StringType(),
    quantity=IntegerType(),
    total_amount=DoubleType(),
    shipping_fee=DoubleType(),
    discount=DoubleType(),
    date=StringType(),
    ingest_date=DateType(),
)
