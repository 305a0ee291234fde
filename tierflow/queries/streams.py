"""Queries that replay full input tables through the streaming jobs in batches, restarting the job between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierflow.functions.orders import product_count
from tierflow.plans.layers.gold import ORDER_LINE_WITH_LOAD_ID, PRODUCTION
from tierflow.queries import sql
from tierflow.queries.drills import FaultInjectingWarehouse, until_stopped
from tierflow.queries.ingest import order_record_columns
from tierflow.queries.workspace import (
    create_file_warehouse,
    create_scratch_lake,
    read_orders,
    read_requests,
    read_responses,
)
from tierflow.schemas import REQUEST_SCHEMA, RESPONSE_SCHEMA, BRONZE_ORDER_SCHEMA
from tierflow.streaming import feeds, layers, orders
from tierflow.streaming.replay import Replay, run_replays


def stream_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order responses into bronze and return the final table."""
    lake = create_scratch_lake(spark)
    run_replays(
        partial(layers.start_bronze, lake=lake), _replay_responses(spark, data_dir)
    )
    return layers.feed_table(lake).read().select(*order_record_columns(), "ingest_date")


STREAMED_ORDERS_SQL = f"""{sql.WITH_FETCHED_ORDERS}
SELECT response_id, position, id, userId, date, {sql.PRODUCT_COUNT}, shipping_fee, discount, ingest_date
FROM fetched_orders
"""


def stream_silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze to silver and gold, injecting one failure between the two writes, and return all gold rows."""
    lake = create_scratch_lake(spark)
    replay = _replay_orders(spark, data_dir)
    warehouse = create_file_warehouse(lake)
    start_query = partial(
        layers.start_silver_to_gold, lake=lake, environment=PRODUCTION
    )
    with until_stopped():
        run_replays(
            partial(
                start_query,
                warehouse=FaultInjectingWarehouse(warehouse.format, warehouse.options),
            ),
            replay,
        )
    run_replays(partial(start_query, warehouse=warehouse), replay)
    return warehouse.read(spark, ORDER_LINE_WITH_LOAD_ID).drop("load_id")


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream by dropping unchanged redeliveries and return the remaining rows."""
    lake = create_scratch_lake(spark)
    run_replays(
        partial(orders.start_deduplication, lake=lake), _replay_orders(spark, data_dir)
    )
    deduplicated = orders.deliveries_table(lake).read()
    return deduplicated.select(
        "id", "userId", "date", product_count(), "shipping_fee", "discount"
    )


DISTINCT_DELIVERIES_SQL = f"""
SELECT id, userId, date, {sql.PRODUCT_COUNT}, shipping_fee, discount
FROM (SELECT DISTINCT id, userId, date, products, shipping_fee, discount, if(id IS NULL, row_id, NULL)
      FROM bronze_orders)
"""


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order stream into the open orders table and return its final state."""
    lake = create_scratch_lake(spark)
    run_replays(
        partial(orders.start_open_orders, lake=lake), _replay_orders(spark, data_dir)
    )
    df = orders.open_orders(lake).read()
    return df.select(
        "id",
        "row_id",
        "userId",
        "date",
        product_count(),
        "shipping_fee",
        "discount",
        "ingest_date",
    )


OPEN_ORDERS_SQL = f"""{sql.WITH_SALES}
SELECT id, row_id, userId, date, {sql.PRODUCT_COUNT}, shipping_fee, discount, ingest_date
FROM current_orders WHERE len(products) > 0
"""


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update revenue per order date from the stream and return the final table."""
    lake = create_scratch_lake(spark)
    run_replays(
        partial(orders.start_daily_revenue, lake=lake), _replay_orders(spark, data_dir)
    )
    return orders.read_daily_revenue(lake)


REVENUE_PER_DAY_SQL = f"""{sql.WITH_SALES}
SELECT order_day, count(*) AS order_count, sum(units)::BIGINT AS units, sum(net_amount) AS net_amount
FROM totals WHERE order_day IS NOT NULL AND line_count > 0 GROUP BY order_day
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the response stream per feed in 15-minute windows and return the final health metrics."""
    lake = create_scratch_lake(spark)
    run_replays(
        partial(feeds.start_feed_health, lake=lake), _replay_responses(spark, data_dir)
    )
    return feeds.health_table(lake).read().drop("day")


FEED_HEALTH_SQL = f"""{sql.WITH_RESPONSES}
SELECT feed, time_bucket(INTERVAL 15 MINUTE, fetched_at) AS window_start, count(*) AS calls,
       count(*) FILTER (status IS NULL) AS timeouts, count(*) FILTER (status >= 400) AS http_errors,
       count(*) FILTER (attempt > 1) AS retries, avg(latency_ms) AS mean_latency_ms,
       max(latency_ms) AS max_latency_ms, 2 * (timeouts + http_errors) > calls AS unhealthy
FROM responses GROUP BY feed, window_start
"""


def stream_schema_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every field and data type observed per feed in the response stream and return the final registry."""
    lake = create_scratch_lake(spark)
    run_replays(
        partial(feeds.start_schema_watch, lake=lake), _replay_responses(spark, data_dir)
    )
    return feeds.registry_table(lake).read()


FIELD_REGISTRY_SQL = f"""{sql.WITH_NODES}
SELECT feed, path, kind AS data_type, count(DISTINCT response_id) AS response_count,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes WHERE kind NOT IN ('null', 'array', 'object') GROUP BY ALL
"""


def stream_request_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the request stream with the response stream and return each request's final outcome."""
    lake = create_scratch_lake(spark)
    request_replay = Replay.shuffled(read_requests(spark, data_dir), REQUEST_SCHEMA)
    run_replays(
        partial(feeds.start_request_matching, lake=lake),
        request_replay,
        _replay_responses(spark, data_dir),
    )
    return feeds.outcomes_table(lake).read().drop("requested_at", "hour")


REQUEST_OUTCOMES_SQL = f"""{sql.WITH_RESPONSES}
SELECT request.request_id, request.feed, count(response_id) AS calls,
       min(fetched_at) FILTER (status < 400) AS answered_at, answered_at IS NULL AS overdue
FROM api_requests request LEFT JOIN responses
  ON responses.request_id = request.request_id AND fetched_at BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTE
GROUP BY request.request_id, request.feed
"""


def _replay_orders(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.in_order(
        read_orders(spark, data_dir), BRONZE_ORDER_SCHEMA, by="row_id"
    )


def _replay_responses(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.shuffled(read_responses(spark, data_dir), RESPONSE_SCHEMA)
