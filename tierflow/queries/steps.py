"""Individual steps of the layer jobs, exposed as standalone queries for inspecting intermediate results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.orders import product_count
from tierflow.operators import lines, nested, records
from tierflow.operators.lines import ITEM_COLUMN_MAPPING, ORDER_COLUMN_MAPPING
from tierflow.operators.versions import rows_as_of
from tierflow.plans.layers import gold
from tierflow.queries import sql
from tierflow.queries.ingest import order_record_columns
from tierflow.queries.workspace import (
    create_file_warehouse,
    create_scratch_lake,
    read_log,
    read_orders,
    read_responses,
)
from tierflow.schemas import (
    BRONZE_ORDERS,
    BRONZE_POSTS,
    ORDER_RECORD_SCHEMA,
    BRONZE_POST_SCHEMA,
)
from tierflow.sources import catalog
from tierflow.sources.files import read_dataset, generate_unique_name
from tierflow.sources.scratch import new_scratch_path

RUN_DATE = date(2025, 4, 1)


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order records from all successful responses into typed rows without writing them."""
    successful_responses = records.successful_responses(
        read_responses(spark, data_dir), "orders"
    )
    return records.parse_records(successful_responses, ORDER_RECORD_SCHEMA).select(
        *order_record_columns()
    )


PARSED_ORDERS_SQL = f"""{sql.WITH_FETCHED_ORDERS}
SELECT response_id, position, id, userId, date, {sql.PRODUCT_COUNT}, shipping_fee, discount FROM fetched_orders
"""


def stamp_ingest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts with ``ingest_date`` overwritten by ``RUN_DATE``."""
    return nested.with_ingest_date(
        read_dataset(spark, data_dir, BRONZE_POSTS), RUN_DATE
    )


POSTS_WITH_INGEST_DATE_SQL = (
    f"SELECT * REPLACE (DATE '{RUN_DATE}' AS ingest_date) FROM bronze_posts"
)


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load posts into a new partitioned catalog table, then repeat the creation step to show it preserves the data."""
    name = f"{BRONZE_POSTS}_{generate_unique_name()}"
    location = new_scratch_path(spark, "catalog-table")
    catalog.ensure_table(spark, name, BRONZE_POST_SCHEMA, location=location)
    catalog.append_by_name(
        read_dataset(spark, data_dir, BRONZE_POSTS).hint("rebalance", "ingest_date"),
        name,
    )
    catalog.ensure_table(spark, name, BRONZE_POST_SCHEMA, location=location)
    return spark.table(name)


POSTS_SQL = "SELECT userId, id, title, body, ingest_date FROM bronze_posts"


def append_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append posts to a new table and return the row counts recorded in the load log for each ingest date."""
    lake = create_scratch_lake(spark)
    posts_table = lake.table(BRONZE_POSTS, BRONZE_POST_SCHEMA)
    posts_table.append(posts_table.regroup(read_dataset(spark, data_dir, BRONZE_POSTS)))
    return (
        lake.log.read()
        .filter(F.col("row_count") > 0)
        .select("table_name", "ingest_date", "mode", "row_count")
    )


APPENDED_POSTS_SQL = """
SELECT 'bronze_posts' AS table_name, ingest_date, 'append' AS mode, count(*) AS row_count
FROM bronze_posts GROUP BY ingest_date
"""


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current snapshot of bronze orders, excluding rows from replaced and failed loads."""
    snapshot = rows_as_of(
        read_orders(spark, data_dir), read_log(spark, data_dir), BRONZE_ORDERS
    )
    return snapshot.select(
        "row_id",
        "id",
        "userId",
        "date",
        product_count(),
        "shipping_fee",
        "discount",
        "ingest_date",
    )


LIVE_ORDERS_SQL = f"""
SELECT row_id, id, userId, date, {sql.PRODUCT_COUNT}, shipping_fee, discount, ingest_date
FROM bronze_orders WHERE load_id IN (SELECT load_id FROM {sql.live_loads(BRONZE_ORDERS)})
"""


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the order-level columns used in silver and rename them to match its schema."""
    passthrough_columns = ["date", "ingest_date", "shipping_fee", "discount"]
    return nested.select_rename(
        read_orders(spark, data_dir), ORDER_COLUMN_MAPPING, passthrough_columns
    )


RENAMED_ORDERS_SQL = """
SELECT id AS order_id, userId AS customer_id, date, ingest_date, shipping_fee, discount FROM bronze_orders
"""


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each order's ``products`` into one row per item, flattened into ``item_`` columns."""
    items = nested.explode_items(read_orders(spark, data_dir), "products")
    return nested.flatten_structs(
        items.select("row_id", "id", "line_number", "item"), separator="_"
    )


ORDER_ITEMS_SQL = """
SELECT row_id, id, generate_subscripts(products, 1)::INTEGER AS line_number,
       unnest(products).productId AS item_productId, unnest(products).quantity AS item_quantity,
       unnest(products).supplierId AS item_supplierId
FROM bronze_orders
"""


def explode_items_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode order items with their line numbers, retaining orders with no items, which silver drops."""
    return lines.explode_order_items_outer(read_orders(spark, data_dir))


ORDER_POSITIONS_SQL = """
SELECT row_id, place::INTEGER AS line_number, id AS order_id, userId AS customer_id, item.productId AS product_id,
       item.quantity, if(item IS NULL, 'null_item', 'item') AS line_kind
FROM (SELECT *, unnest(products) AS item, generate_subscripts(products, 1) AS place FROM bronze_orders)
UNION ALL
SELECT row_id, 0, id, userId, NULL, NULL, if(products IS NULL, 'no_array', 'empty_array')
FROM bronze_orders WHERE coalesce(len(products), 0) = 0
"""


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product ID and quantity of each order item into top-level columns."""
    items = nested.explode_items(read_orders(spark, data_dir), "products")
    return nested.extract_fields(items, "item", ITEM_COLUMN_MAPPING).select(
        "row_id", "line_number", *ITEM_COLUMN_MAPPING.values()
    )


ITEM_FIELDS_SQL = f"""
SELECT row_id, line_number, item_productId AS product_id, item_quantity AS quantity FROM ({ORDER_ITEMS_SQL})
"""


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order item's amount at the fixed unit price, including items that silver rejects."""
    return lines.with_line_amount(extract_fields(spark, data_dir))


ITEM_AMOUNTS_SQL = (
    f"SELECT *, quantity * 10::DOUBLE AS total_amount FROM ({ITEM_FIELDS_SQL})"
)


def refused_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order items that silver rejects for quantity overflow, so they can be corrected at the source."""
    rejected_items = lines.get_rejected_items(read_orders(spark, data_dir))
    return rejected_items.select(
        "order_id", "line_number", "product_id", "quantity", "ingest_date"
    )


REJECTED_ITEMS_SQL = f"""
SELECT id AS order_id, line_number, product_id, quantity, ingest_date
FROM ({ITEM_FIELDS_SQL}) JOIN bronze_orders USING (row_id) WHERE quantity NOT BETWEEN -2147483648 AND 2147483647
"""


def publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the posts to a target in a different format (ORC) and read them back."""
    warehouse = create_file_warehouse(create_scratch_lake(spark), "orc")
    gold.publish(
        read_dataset(spark, data_dir, BRONZE_POSTS), warehouse, gold.PRODUCTION
    )
    return warehouse.read(spark, BRONZE_POST_SCHEMA)
