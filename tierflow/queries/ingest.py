"""Ingestion queries that load API pages into bronze: fetching, parsing, flattening and schema evolution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType, StructType

from tierflow.functions.columns import count_where, named, total
from tierflow.functions.json_values import keys_of
from tierflow.functions.orders import product_count
from tierflow.operators import inference, records
from tierflow.operators.records import RECORD_KEY, successful_responses
from tierflow.plans.ingest import fetch
from tierflow.plans.ingest.bronze import ORDERS, PRODUCTS, Feed, load_bronze
from tierflow.plans.ingest.fixed_schema import (
    load_conforming_records,
    load_text_records,
)
from tierflow.plans.ingest.normalize import normalize_feeds, summarize_links
from tierflow.queries import sql
from tierflow.queries.workspace import (
    create_scratch_lake,
    read_orders_by_day,
    read_requests,
    read_responses,
)
from tierflow.schemas import (
    BRONZE_ORDERS,
    BRONZE_POSTS,
    BRONZE_PRODUCTS,
    ORDER_RECORD_SCHEMA,
    BRONZE_POST_SCHEMA,
)
from tierflow.sources.files import read_dataset
from tierflow.sources.http import RecordedTransport


def order_record_columns() -> list[Column | str]:
    """Return the flat projection of a fetched order, shared by several queries."""
    return [
        *RECORD_KEY,
        "id",
        "userId",
        "date",
        product_count(),
        "shipping_fee",
        "discount",
    ]


def fetch_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every requested page by replaying recorded responses, and return each request's outcome."""
    transport = RecordedTransport(read_responses(spark, data_dir))
    return fetch.fetch_json(
        read_requests(spark, data_dir),
        transport,
        create_scratch_lake(spark).landing_zone,
    ).outcomes


FETCH_OUTCOMES_SQL = """
WITH answers AS (
    SELECT * FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY response_id) = 1),
calls AS (
    SELECT request_id, attempt AS attempts,
           CASE WHEN status IS NULL THEN 'timeout' WHEN status >= 400 THEN 'http_error'
                WHEN json_valid(body) THEN 'ok' ELSE 'bad_json' END AS outcome,
           status, CASE WHEN status IS NOT NULL THEN length(body) END AS body_chars
    FROM (SELECT request_id, unnest([1, 2, 3]) AS attempt FROM api_requests WHERE url <> '')
    LEFT JOIN answers USING (request_id, attempt))
SELECT * FROM calls WHERE outcome = 'ok' OR attempts = 3
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempts) = 1
UNION ALL
SELECT request_id, 0, 'missing_url', NULL, NULL FROM api_requests WHERE coalesce(url, '') = ''
"""


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order responses into a new bronze table and read its main columns back."""
    lake = create_scratch_lake(spark)
    bronze = lake.table(BRONZE_ORDERS)
    load_bronze(read_responses(spark, data_dir), ORDERS, bronze, lake.landing_zone)
    return bronze.read().select(
        *order_record_columns(),
        named("buyer.name").alias("buyer_name"),
        named("buyer.geo.nation").alias("buyer_nation"),
        "ingest_date",
    )


LOADED_ORDERS_SQL = f"""{sql.WITH_FETCHED_ORDERS}
SELECT response_id, position, id, userId, date, {sql.PRODUCT_COUNT}, shipping_fee, discount,
       {sql.json_text("record->'buyer'->'name'")} AS buyer_name,
       {sql.json_integer("record->'buyer'->'geo'->'nation'")} AS buyer_nation, ingest_date
FROM fetched_orders
"""


def bronze_flat_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append schema-compatible post responses to a copy of the string-typed posts table and return all its rows."""
    lake = create_scratch_lake(spark)
    posts = lake.table(BRONZE_POSTS, BRONZE_POST_SCHEMA)
    posts.append(posts.regroup(read_dataset(spark, data_dir, BRONZE_POSTS)))
    load_text_records(
        read_responses(spark, data_dir), "posts", posts, lake.landing_zone
    )
    return posts.read()


LOADED_POSTS_SQL = f"""{sql.WITH_NODES}
SELECT record->>'userId' AS userId, record->>'id' AS id, record->>'title' AS title, record->>'body' AS body,
       run_date AS ingest_date
FROM records
WHERE feed = 'posts'
  AND response_id NOT IN (SELECT response_id FROM body_values WHERE json_type(record) IS DISTINCT FROM 'OBJECT')
  AND response_id NOT IN (SELECT response_id FROM nodes WHERE path NOT IN ('userId', 'id', 'title', 'body')
                                                           OR kind NOT IN ('string', 'bigint', 'null'))
UNION ALL BY NAME
SELECT * FROM bronze_posts
"""


def unwrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the products feed, unwrapping records from the response envelope, and read its main columns back."""
    lake = create_scratch_lake(spark)
    products = lake.table(BRONZE_PRODUCTS)
    load_bronze(read_responses(spark, data_dir), PRODUCTS, products, lake.landing_zone)
    return products.read().select(
        *RECORD_KEY,
        "page",
        "productId",
        "title",
        "category",
        "price",
        named("box.grams").alias("box_grams"),
        named("box.cm.width").alias("box_width"),
        "ingest_date",
    )


LOADED_PRODUCTS_SQL = f"""{sql.WITH_RESPONSES}
SELECT response_id, (place - 1)::INTEGER AS position, {sql.json_integer("document->'page'")} AS page,
       {sql.json_integer("item->'productId'")} AS productId, {sql.json_text("item->'title'")} AS title,
       {sql.json_text("item->'category'")} AS category, {sql.json_number("item->'price'")} AS price,
       {sql.json_integer("item->'box'->'grams'")} AS box_grams,
       {sql.json_number("item->'box'->'cm'->'width'")} AS box_width, run_date AS ingest_date
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place
      FROM (SELECT *, {sql.json_elements("document->'rows'")} AS items FROM responses WHERE feed = 'products'))
WHERE json_type(item) = 'OBJECT'
"""


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path in each feed with the common type inferred from its values."""
    return inference.describe_feeds(
        successful_responses(read_responses(spark, data_dir))
    )


FEED_SCHEMAS_SQL = f"""{sql.WITH_NODES}
SELECT feed, path,
       CASE WHEN kinds IS NULL THEN 'null' WHEN len(kinds) = 1 THEN kinds[1]
            WHEN list_sort(kinds) = ['bigint', 'double'] THEN 'double' ELSE 'string' END AS data_type,
       value_count, null_count
FROM (SELECT feed, path, list(DISTINCT kind) FILTER (kind <> 'null') AS kinds,
             count(*) FILTER (kind <> 'null') AS value_count, count(*) FILTER (kind = 'null') AS null_count
      FROM nodes GROUP BY feed, path)
"""


def flatten_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten order records into dotted columns, returned in long format because the columns depend on the data."""
    return records.list_flat_cells(
        successful_responses(read_responses(spark, data_dir), "orders")
    )


FLAT_CELLS_SQL = f"""{sql.WITH_NODES}
SELECT response_id, position, path AS column_name,
       CASE WHEN kind IN ('bigint', 'double') THEN 'number' ELSE kind END AS kind,
       CASE WHEN nodes.kind IN ('string', 'boolean') THEN json_extract_string(value, '$') END AS text_value,
       coalesce({sql.json_number("value")}, len({sql.json_elements("value")})) AS number_value
FROM nodes WHERE feed = 'orders' AND place = '' AND nodes.kind NOT IN ('null', 'object')
"""


def normalize_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all feeds into root and child tables, and summarize their row counts and relationships."""
    return summarize_links(
        spark,
        normalize_feeds(read_responses(spark, data_dir), create_scratch_lake(spark)),
    )


LINKED_TABLES_SQL = rf"""{sql.WITH_NODES},
families AS (
    SELECT feed || '.' || path AS table_name,
           rtrim(feed || '.' || regexp_extract(path[:-3], '(?s)^.*\[\]'), '.') AS parent_table, count(*) AS children
    FROM nodes WHERE ends_with(path, '[]')
    GROUP BY feed, path, response_id, position, regexp_replace(place, '/\d+$', ''))
SELECT table_name, parent_table, sum(children)::BIGINT AS row_count, count(*) AS parent_count,
       max(children) AS max_children
FROM families GROUP BY ALL
UNION ALL
SELECT feed, NULL, count(*), NULL, NULL FROM records GROUP BY feed
"""


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order records that match the fixed schema, quarantine the rest, and return each validation result."""
    lake = create_scratch_lake(spark)
    accepted = lake.table(BRONZE_ORDERS)
    rejected = lake.table("refused_orders")
    load_conforming_records(
        read_responses(spark, data_dir),
        "orders",
        ORDER_RECORD_SCHEMA,
        accepted,
        rejected,
    )
    accepted_df = accepted.read().select(
        *RECORD_KEY, F.lit("accepted").alias("verdict")
    )
    return accepted_df.unionByName(
        rejected.read().select(*RECORD_KEY, "verdict", "path"), allowMissingColumns=True
    )


RECORD_VALIDATION_SQL = rf"""{sql.WITH_NODES},
declared(path, kinds) AS (VALUES
    ('id', ['bigint']), ('userId', ['bigint']), ('date', ['string']), ('shipping_fee', ['bigint', 'double']),
    ('discount', ['bigint', 'double']), ('products', ['array']), ('products[]', ['object']),
    ('products[].productId', ['bigint']), ('products[].quantity', ['bigint']),
    ('products[].supplierId', ['bigint'])),
faults AS (
    SELECT response_id, position, min(path) FILTER (kind <> 'null' AND NOT list_contains(kinds, kind)) AS conflict,
           min(path) FILTER (kinds IS NULL AND regexp_full_match(path, '(products\[\]\.)?[^.\[]*')) AS extra
    FROM nodes LEFT JOIN declared USING (path) GROUP BY ALL)
SELECT response_id, position,
       CASE WHEN conflict IS NOT NULL THEN 'type_conflict' WHEN extra IS NOT NULL THEN 'extra_field'
            ELSE 'accepted' END AS verdict,
       coalesce(conflict, extra) AS path
FROM records LEFT JOIN faults USING (response_id, position) WHERE feed = 'orders'
"""


def detect_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per run date: order fields that are missing from bronze or have a conflicting type."""
    orders_df = successful_responses(read_responses(spark, data_dir), "orders")
    return inference.detect_new_fields(
        orders_df, read_dataset(spark, data_dir, BRONZE_ORDERS).schema
    )


NEW_FIELDS_SQL = f"""{sql.WITH_NODES},
stored(path, old_type) AS (VALUES
    ('row_id', 'bigint'), ('id', 'bigint'), ('userId', 'bigint'), ('date', 'string'), ('products', 'array'),
    ('products[]', 'object'), ('products[].productId', 'bigint'), ('products[].quantity', 'bigint'),
    ('products[].supplierId', 'bigint'), ('shipping_fee', 'double'), ('discount', 'double'),
    ('ingest_date', 'date'), ('load_id', 'bigint'))
SELECT run_date, path, kind AS new_type, CASE WHEN old_type IS NULL THEN 'added' ELSE 'type_conflict' END AS change,
       old_type, count(DISTINCT (response_id, position)) AS non_null_rows
FROM nodes LEFT JOIN stored USING (path)
WHERE feed = 'orders' AND kind NOT IN ('null', 'array', 'object') AND kind IS DISTINCT FROM old_type
  AND (kind, old_type) IS DISTINCT FROM ('bigint', 'double')
GROUP BY ALL
"""


def evolve_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append fetched orders to a copy of bronze with schema evolution, and count old and new field values per day."""
    lake = create_scratch_lake(spark)
    bronze = lake.table(BRONZE_ORDERS)
    bronze.append(read_orders_by_day(spark, data_dir))
    load_bronze(
        read_responses(spark, data_dir), Feed("orders"), bronze, lake.landing_zone
    )

    schema = bronze.schema()
    buyer_name, coupon_code = (
        _get_inferred_field(F.struct("*"), schema, keys, StringType())
        for keys in (("buyer", "name"), ("coupon", "code"))
    )

    def is_gift(item: Column) -> Column:
        return _get_inferred_field(
            item, schema["products"].dataType.elementType, ("giftWrap",), BooleanType()
        )

    return (
        bronze.read()
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count("discount").alias("with_discount"),
            F.count(buyer_name).alias("with_buyer_name"),
            F.count(coupon_code).alias("with_coupon_code"),
            total(
                count_where("products", lambda item: item["supplierId"].isNotNull())
            ).alias("supplier_lines"),
            total(count_where("products", is_gift)).alias("gift_lines"),
        )
    )


def _get_inferred_field(
    parent: Column, schema: StructType, keys: tuple[str, ...], data_type: DataType
) -> Column:
    """Return the field of ``parent`` matching the JSON path ``keys`` and ``data_type``, or null if there is none."""
    for field in schema:
        if keys_of(field) == keys and field.dataType == data_type:
            return parent[field.name]
    return F.lit(None).cast(data_type)


FIELD_COUNTS_SQL = f"""{sql.WITH_FETCHED_ORDERS}
SELECT ingest_date, count(*) AS row_count, count(discount) AS with_discount,
       count({sql.json_text("record->'buyer'->'name'")}) AS with_buyer_name,
       count({sql.json_text("record->'coupon'->'code'")}) AS with_coupon_code,
       coalesce(sum(len(list_filter(products, lambda item: item.supplierId IS NOT NULL))), 0)::BIGINT
           AS supplier_lines,
       coalesce(sum(len(list_filter({sql.json_elements("record->'products'")},
                                    lambda item: json_extract(item, 'giftWrap')::VARCHAR = 'true'))), 0)::BIGINT
           AS gift_lines
FROM (FROM bronze_orders UNION ALL BY NAME FROM fetched_orders) GROUP BY ingest_date
"""
