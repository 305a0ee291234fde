"""Data quality checks for API responses, orders and loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.plans.quality import feeds, loads, orders
from tierflow.queries import sql
from tierflow.queries.workspace import (
    create_scratch_lake,
    read_log,
    read_orders,
    read_requests,
    read_responses,
)
from tierflow.schemas import (
    BRONZE_ORDERS,
    GOLD_ORDERS,
    ORDER_RECORD_SCHEMA,
    SILVER_ORDERS,
)


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the unusable responses aside, and read back why and whether another attempt made up for each."""
    quarantine = create_scratch_lake(spark).table(
        "quarantined_responses", partition_by="run_date"
    )
    feeds.quarantine_responses(read_responses(spark, data_dir), quarantine)
    return quarantine.read().select(
        "response_id", "request_id", "feed", "run_date", "reason", "recovered"
    )


UNUSABLE_RESPONSES_SQL = f"""{sql.WITH_RESPONSES}
SELECT response_id, request_id, feed, run_date, problem AS reason,
       request_id IN (SELECT request_id FROM responses WHERE problem IS NULL) AS recovered
FROM responses WHERE problem IS NOT NULL
"""


def feed_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of requested pages that must be refetched."""
    return feeds.find_page_gaps(
        read_requests(spark, data_dir), read_responses(spark, data_dir)
    )


PAGE_GAPS_SQL = f"""{sql.WITH_RESPONSES},
missing AS (
    SELECT feed, run_date, page, page - row_number() OVER (PARTITION BY feed, run_date ORDER BY page) AS gap
    FROM api_requests GROUP BY feed, run_date, page
    HAVING NOT bool_or(request_id IN (SELECT request_id FROM responses WHERE problem IS NULL)))
SELECT feed, run_date, min(page) AS first_page, max(page) AS last_page, count(*) AS page_count
FROM missing GROUP BY feed, run_date, gap
"""


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze orders into clean and quarantine tables and return each quarantined order's rule violations."""
    lake = create_scratch_lake(spark)
    quarantine = lake.table("quarantined_orders", partition_by=None)
    orders.validate_orders(
        read_orders(spark, data_dir), lake.table("clean_orders"), quarantine
    )
    return quarantine.read().select("row_id", F.inline("rules"), "id", "ingest_date")


RULE_VIOLATIONS_SQL = f"""{sql.WITH_SALES},
checks AS (
    SELECT row_id, id, ingest_date, (id IS NULL)::BIGINT AS missing_id, (userId IS NULL)::BIGINT AS missing_customer,
           (order_day IS NULL)::BIGINT AS bad_date, (order_day > ingest_date)::BIGINT AS future_date,
           (coalesce(len(products), 0) = 0)::BIGINT AS no_products,
           (shipping_fee < 0 OR discount < 0 OR NOT isfinite(shipping_fee) OR NOT isfinite(discount))::BIGINT
               AS bad_money,
           len(list_filter(products, lambda item: item.productId IS NULL)) AS missing_product,
           len(list_filter(products, lambda item: coalesce(item.quantity, 0) NOT BETWEEN 1 AND 2147483647))
               AS bad_quantity
    FROM dated_orders)
SELECT row_id, rule, offences::INTEGER AS offences, id, ingest_date
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (row_id, id, ingest_date)) INTO NAME rule VALUE offences)
WHERE offences > 0
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, distinct and most-frequent-value counts per order field and ingest date."""
    return orders.profile_columns(
        read_orders(spark, data_dir), ORDER_RECORD_SCHEMA.names
    )


FIELD_PROFILES_SQL = """
WITH cells AS (
    SELECT ingest_date, unnest(['id', 'userId', 'date', 'shipping_fee', 'discount']) AS field,
           unnest([id::VARCHAR, userId::VARCHAR, date, if(shipping_fee = 0, '0', shipping_fee::VARCHAR),
                   if(discount = 0, '0', discount::VARCHAR)]) AS value, 1 AS times
    FROM bronze_orders
    UNION ALL
    SELECT ingest_date, 'products[].' || unnest(['productId', 'quantity', 'supplierId']),
           unnest([item.productId, item.quantity, item.supplierId])::VARCHAR, times
    FROM (SELECT ingest_date, unnest(products) AS item, 1 AS times FROM bronze_orders
          UNION ALL SELECT ingest_date, NULL, 0 FROM bronze_orders))
SELECT ingest_date, field, sum(times)::BIGINT AS value_count,
       coalesce(sum(times) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
       coalesce(max(times) FILTER (value IS NOT NULL), 0)::BIGINT AS top_count
FROM (SELECT ingest_date, field, value, sum(times) AS times FROM cells GROUP BY ALL) GROUP BY ALL
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between order date and first arrival in bronze for each ingest date."""
    return orders.late_arrivals(read_orders(spark, data_dir))


ARRIVAL_LAGS_SQL = f"""{sql.WITH_SALES},
arrivals AS (
    SELECT ingest_date, (ingest_date - order_day)::INTEGER AS days FROM dated_orders WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_date, row_id) = 1)
SELECT ingest_date,
       CASE WHEN days IS NULL THEN 'unknown' WHEN days < 0 THEN 'future' WHEN days <= 1 THEN 'on_time'
            WHEN days <= 7 THEN 'week' WHEN days <= 30 THEN 'month' ELSE 'older' END AS lag_band,
       count(*) AS order_count, max(days) AS max_lag_days,
       count(*) / sum(count(*)) OVER (PARTITION BY ingest_date) AS share
FROM arrivals GROUP BY ingest_date, lag_band
"""


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze, silver and gold order line counts per ingest date using the load log."""
    return loads.reconcile_layers(
        read_log(spark, data_dir), read_orders(spark, data_dir)
    )


LAYER_RECONCILIATION_SQL = f"""
WITH bronze AS (
    SELECT load_id, count(*) AS lines FROM {sql.LINES} JOIN load_log USING (load_id)
    WHERE table_name = 'bronze_orders' GROUP BY load_id),
silver AS (SELECT log.load_id, lines FROM load_log log JOIN bronze ON bronze.load_id = source_load_id
           WHERE table_name = 'silver_orders'),
gold AS (SELECT log.load_id, lines FROM load_log log JOIN silver ON silver.load_id = source_load_id
         WHERE table_name = 'gold_orders')
SELECT ingest_date, coalesce(sum(bronze.lines), 0)::BIGINT AS bronze_lines,
       coalesce(sum(silver.lines), 0)::BIGINT AS silver_lines, coalesce(sum(gold.lines), 0)::BIGINT AS gold_lines,
       bronze_lines = silver_lines AND silver_lines = gold_lines AS balanced
FROM ({" UNION ALL ".join(sql.live_loads(name) for name in (BRONZE_ORDERS, SILVER_ORDERS, GOLD_ORDERS))})
LEFT JOIN bronze USING (load_id) LEFT JOIN silver USING (load_id) LEFT JOIN gold USING (load_id)
GROUP BY ingest_date
"""


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each calendar day's order count with the median of the preceding 14 days."""
    return loads.volume_anomalies(read_orders(spark, data_dir))


DAILY_VOLUMES_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE AS ingest_date
    FROM bronze_orders),
counts AS (
    SELECT ingest_date, count(DISTINCT id) AS order_count
    FROM calendar LEFT JOIN bronze_orders USING (ingest_date) GROUP BY ALL)
SELECT *, CASE WHEN order_count = 0 THEN 'missed' WHEN baseline IS NULL THEN 'no_baseline'
               WHEN order_count < baseline / 2 THEN 'low' WHEN order_count > baseline * 2 THEN 'high'
               ELSE 'normal' END AS verdict
FROM (SELECT *, CASE WHEN count(*) OVER earlier = 14 THEN median(order_count) OVER earlier END AS baseline
      FROM counts WINDOW earlier AS (ORDER BY ingest_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
"""
