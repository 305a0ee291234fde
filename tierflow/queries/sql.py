"""Building blocks for the DuckDB statements that stand beside the queries."""


def json_integer(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({value} AS BIGINT) END"


def json_number(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({value} AS DOUBLE) END"


def json_text(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def json_elements(value: str) -> str:
    return (
        f"CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END"
    )


def live_loads(table_name: str, as_of: str = "infinity") -> str:
    """A subquery for the loads of a table that no ``replace`` had superseded at the time ``as_of``."""
    return f"""(
        SELECT * FROM load_log load
        WHERE table_name = '{table_name}' AND committed_at <= TIMESTAMP '{as_of}' AND NOT EXISTS (
            SELECT 1 FROM load_log later
            WHERE later.table_name = load.table_name AND later.ingest_date = load.ingest_date
              AND later.mode = 'replace' AND later.committed_at <= TIMESTAMP '{as_of}'
              AND (later.committed_at, later.load_id) > (load.committed_at, load.load_id)))"""


def order_lines_subquery(orders: str) -> str:
    """A subquery for the silver lines of the bronze-shaped relation ``orders``, with their origin."""
    return f"""(
        SELECT id::VARCHAR AS order_id, userId::VARCHAR AS customer_id, item.productId::VARCHAR AS product_id,
               item.quantity::INTEGER AS quantity, item.quantity * 10::DOUBLE AS total_amount,
               shipping_fee, discount, date, ingest_date, line_number::INTEGER AS line_number, load_id
        FROM (SELECT *, unnest(products) AS item, generate_subscripts(products, 1) AS line_number FROM {orders})
        WHERE item.quantity IS NULL OR item.quantity BETWEEN -2147483648 AND 2147483647)"""


LINE_COLUMNS = "order_id, customer_id, product_id, quantity, total_amount, shipping_fee, discount, date, ingest_date"
LINES = order_lines_subquery("bronze_orders")
PRODUCT_COUNT = "len(products)::INTEGER AS product_count"

WITH_RESPONSES = r"""
WITH responses AS (
    SELECT *, CASE WHEN status < 400 AND json_valid(body) THEN body::JSON END AS document,
           CASE WHEN status IS NULL THEN 'timeout'
                WHEN status >= 400 THEN 'http_error'
                WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty_body'
                WHEN document IS NULL THEN 'invalid_json'
                WHEN json_type(document) NOT IN ('OBJECT', 'ARRAY') THEN 'not_records' END AS problem
    FROM (SELECT DISTINCT * FROM api_responses))"""

WITH_RECORDS = f"""{WITH_RESPONSES},
body_values AS (
    SELECT response_id, feed, run_date, fetched_at, unnest(parts) AS record,
           (generate_subscripts(parts, 1) - 1)::INTEGER AS position
    FROM (SELECT *, coalesce({json_elements("document")}, [document]) AS parts
          FROM responses WHERE problem IS NULL)),
records AS (SELECT * FROM body_values WHERE json_type(record) = 'OBJECT')"""

WITH_FETCHED_ORDERS = f"""{WITH_RECORDS},
fetched_orders AS (
    SELECT response_id, position, record, run_date AS ingest_date, NULL::BIGINT AS load_id,
           {json_integer("record->'id'")} AS id,
           {json_integer("record->'userId'")} AS userId,
           {json_text("record->'date'")} AS date,
           list_transform({json_elements("record->'products'")}, lambda item: {{
               'productId': {json_integer("json_extract(item, 'productId')")},
               'quantity': {json_integer("json_extract(item, 'quantity')")},
               'supplierId': {json_integer("json_extract(item, 'supplierId')")}}}) AS products,
           {json_number("record->'shipping_fee'")} AS shipping_fee,
           {json_number("record->'discount'")} AS discount
    FROM records WHERE feed = 'orders')"""

WITH_NODES = f"""{WITH_RECORDS},
nodes AS (
    WITH RECURSIVE walk AS (
        SELECT response_id, position, '' AS trail, '' AS place, record AS value FROM records
        UNION ALL
        SELECT response_id, position,
               trail || CASE json_type(walk.value) WHEN 'ARRAY' THEN '[]' ELSE '.' || child.key END,
               place || CASE json_type(walk.value) WHEN 'ARRAY' THEN '/' || child.key ELSE '' END,
               coalesce(child.value, 'null'::JSON)
        FROM walk, json_each(walk.value) child WHERE json_type(walk.value) IN ('OBJECT', 'ARRAY'))
    SELECT response_id, position, feed, run_date, fetched_at, substr(trail, 2) AS path, place, value,
           CASE WHEN ({json_integer("value")}) IS NOT NULL THEN 'bigint'
                WHEN json_type(value) IN ('UBIGINT', 'DOUBLE') THEN 'double'
                WHEN json_type(value) = 'VARCHAR' THEN 'string'
                ELSE lower(json_type(value)) END AS kind
    FROM walk JOIN records USING (response_id, position) WHERE trail <> '')"""

WITH_SALES = r"""
WITH dated_orders AS (
    SELECT *, CASE WHEN regexp_matches(date, '^\d{4}-\d\d-\d\d') AND NOT starts_with(date, '0000')
                   THEN TRY_CAST(left(date, 10) AS DATE) END AS order_day
    FROM bronze_orders),
current_orders AS (
    SELECT * FROM dated_orders WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1),
sold AS (
    SELECT id, userId, order_day, ingest_date, line_number, item.productId AS product_id, item.quantity
    FROM (SELECT *, unnest(products) AS item, generate_subscripts(products, 1) AS line_number
          FROM current_orders)
    WHERE item.productId IS NOT NULL AND item.quantity BETWEEN 1 AND 2147483647),
totals AS (
    SELECT id AS order_id, userId AS customer_id, order_day,
           coalesce(sold_lines, 0) AS line_count, coalesce(sold_units, 0)::BIGINT AS units,
           units * 10::DOUBLE AS goods_amount,
           CASE WHEN isfinite(shipping_fee) THEN shipping_fee ELSE 0 END AS fee,
           CASE WHEN isfinite(discount) THEN discount ELSE 0 END AS rebate,
           goods_amount + fee - rebate AS net_amount
    FROM current_orders
    LEFT JOIN (SELECT id, count(*) AS sold_lines, sum(quantity) AS sold_units FROM sold GROUP BY id) USING (id))"""
