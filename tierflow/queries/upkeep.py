"""Rerun, merge and table maintenance queries, each run against a scratch copy of the input."""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from tierflow.functions.columns import count_where, named, coalesce_zero, total
from tierflow.functions.json_values import is_object, make_json_field
from tierflow.functions.orders import product_count
from tierflow.functions.responses import top_level_values
from tierflow.operators.bounded import distinct_values, create_local_df
from tierflow.operators.lines import build_order_lines
from tierflow.operators.records import distinct_responses, get_document_column
from tierflow.operators.skew import join_lookup
from tierflow.operators.versions import get_committed_loads
from tierflow.parallel import run_in_parallel
from tierflow.plans.ingest.bronze import Feed, load_bronze
from tierflow.plans.upkeep import (
    current_orders,
    erasure,
    expiry,
    landed_erasure,
    widening,
)
from tierflow.plans.upkeep.compaction import compact_table, get_partition_file_stats
from tierflow.plans.upkeep.reload import apply_batches, restore_table
from tierflow.plans.upkeep.sampling import write_dev_copy
from tierflow.queries import sql
from tierflow.queries.workspace import (
    bronze_table,
    read_bronze_loads,
    create_scratch_lake,
    read_log,
    read_orders,
    read_orders_by_day,
    read_responses,
)
from tierflow.schemas import (
    BRONZE_ORDERS,
    BRONZE_POSTS,
    GOLD_ORDERS,
    ORDER_LINE_SCHEMA,
    ORDER_RECORD_SCHEMA,
    SILVER_ORDERS,
    build_schema,
)
from tierflow.session import COMPRESSION_CONF, default_settings
from tierflow.sources.files import read_dataset
from tierflow.sources.landing import landed_responses
from tierflow.sources.load_log import Load
from tierflow.sources.tables import Table

RESTORE_POINT = EXPIRY_CUTOFF = datetime(2025, 3, 15)
FIRST_MERGED_DAY = date(2025, 3, 1)
WIDENED_TYPES = {
    "userId": StringType(),
    "products[].quantity": DoubleType(),
    "coupon.percent": DoubleType(),
}


def idempotent_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's first load, apply all reruns, resubmit the last batch, and return the resulting table."""
    orders = read_orders(spark, data_dir)
    batches = read_bronze_loads(spark, data_dir)
    bronze = bronze_table(create_scratch_lake(spark))
    first_loads = {batch.ingest_date: batch for batch in reversed(batches)}
    for submitted_batches in (list(first_loads.values()), batches, batches[-1:]):
        apply_batches(bronze, submitted_batches, orders)
    return bronze.read().select(
        "row_id", "id", "userId", "date", product_count(), "load_id", "ingest_date"
    )


RELOADED_ORDERS_SQL = f"""
SELECT row_id, id, userId, date, {sql.PRODUCT_COUNT}, load_id, live.ingest_date
FROM bronze_orders JOIN {sql.live_loads(BRONZE_ORDERS)} live USING (load_id)
"""


def rollback_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore bronze to ``RESTORE_POINT`` and compare row counts per ingest date before and after."""
    bronze = bronze_table(create_scratch_lake(spark))
    apply_batches(
        bronze, read_bronze_loads(spark, data_dir), read_orders(spark, data_dir)
    )
    counts_before = (
        bronze.read().groupBy("ingest_date").agg(F.count("*").alias("rows_before"))
    )
    restored_dates = [
        load.ingest_date for load in restore_table(bronze, RESTORE_POINT).loads
    ]
    counts_after = (
        bronze.read()
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("rows_after"),
            F.sum(F.array_size("products")).alias("lines_after"),
        )
    )
    ingest_dates = (
        get_committed_loads(read_log(spark, data_dir), BRONZE_ORDERS)
        .select("ingest_date")
        .distinct()
    )
    return (
        ingest_dates.join(counts_before, "ingest_date", "left")
        .join(counts_after, "ingest_date", "left")
        .fillna(0)
        .withColumn("restored", F.col("ingest_date").isin(restored_dates))
    )


RESTORED_DAYS_SQL = f"""
WITH loads AS (
    SELECT load_id, ingest_date,
           load_id IN (SELECT load_id FROM {sql.live_loads(BRONZE_ORDERS)}) AS was_live,
           load_id IN (SELECT load_id FROM {sql.live_loads(BRONZE_ORDERS, str(RESTORE_POINT))}) AS is_live
    FROM load_log WHERE table_name = 'bronze_orders')
SELECT loads.ingest_date, count(row_id) FILTER (was_live) AS rows_before, count(row_id) FILTER (is_live) AS rows_after,
       coalesce(sum(len(products)) FILTER (is_live), 0)::BIGINT AS lines_after,
       bool_or(was_live <> is_live) AS restored
FROM loads LEFT JOIN bronze_orders USING (load_id) GROUP BY ALL
"""


def deduplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze to the latest row per order and return the resulting table."""
    lake = create_scratch_lake(spark)
    current_table = lake.table("current_orders", partition_by=None)
    missing_id_table = lake.table("orders_without_id", partition_by=None)
    current_orders.deduplicate_orders(
        read_orders(spark, data_dir), current_table, missing_id_table
    )
    order_columns = [
        "row_id",
        "userId",
        "date",
        product_count(),
        "shipping_fee",
        "discount",
        "ingest_date",
    ]
    return current_table.read().select(
        "id", *order_columns, "copies", "first_ingest_date"
    )


CURRENT_ORDERS_SQL = f"""
SELECT id, row_id, userId, date, {sql.PRODUCT_COUNT}, shipping_fee, discount, ingest_date,
       count(*) OVER deliveries AS copies, min(ingest_date) OVER deliveries AS first_ingest_date
FROM bronze_orders WHERE id IS NOT NULL WINDOW deliveries AS (PARTITION BY id)
QUALIFY row_id = max(row_id) OVER deliveries
"""


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the current orders table, upsert the fetched orders, and return the result."""
    lake = create_scratch_lake(spark)
    current_table = current_orders.current_orders_table(lake)
    current_orders.seed_current_orders(read_orders(spark, data_dir), current_table)
    current_orders.upsert_orders(
        read_responses(spark, data_dir), current_table, lake.table("records_without_id")
    )
    df = current_table.read()
    return df.select(
        "id",
        "userId",
        "date",
        product_count(),
        "shipping_fee",
        "discount",
        "ingest_date",
        "origin",
    )


MERGED_ORDERS_SQL = f"""{sql.WITH_FETCHED_ORDERS}
SELECT id, userId, date, {sql.PRODUCT_COUNT}, shipping_fee, discount, ingest_date,
       CASE WHEN row_id IS NOT NULL THEN 'stored' WHEN count(row_id) OVER (PARTITION BY id) > 0 THEN 'updated'
            ELSE 'inserted' END AS origin
FROM (FROM bronze_orders UNION ALL BY NAME FROM fetched_orders) WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY row_id DESC NULLS FIRST, ingest_date DESC, response_id DESC, position DESC) = 1
"""


def merge_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current order lines before ``FIRST_MERGED_DAY``, merge in the remaining loads, and return them."""
    orders = read_orders(spark, data_dir)
    lines = current_orders.current_lines_table(create_scratch_lake(spark))
    is_incremental = F.col("ingest_date") >= FIRST_MERGED_DAY
    current_orders.merge_order_lines(orders.filter(~is_incremental), lines)
    current_orders.merge_order_lines(orders.filter(is_incremental), lines)
    return lines.read().select("order_id", "line_number", *ORDER_LINE_SCHEMA.names[1:])


CURRENT_LINES_SQL = f"""{sql.WITH_SALES}
SELECT order_id, line_number, * EXCLUDE (order_id, line_number, load_id) FROM {sql.order_lines_subquery("current_orders")}
"""


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history (SCD Type 2) of each order."""
    versions = create_scratch_lake(spark).table("order_versions", partition_by=None)
    versions.overwrite(current_orders.order_versions(read_orders(spark, data_dir)))
    version_columns = [
        "from_row_id",
        "from_load_id",
        "to_load_id",
        "is_current",
        "copies",
    ]
    return versions.read().select(
        "id", "version", *version_columns, "date", product_count(), "discount"
    )


ORDER_VERSIONS_SQL = f"""
WITH deliveries AS (
    SELECT *, (userId, date, products, shipping_fee, discount) AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY row_id) AS differs
    FROM bronze_orders WHERE id IS NOT NULL),
numbered AS (SELECT *, count_if(differs) OVER (PARTITION BY id ORDER BY row_id)::INTEGER AS version FROM deliveries),
versions AS (SELECT *, count(*) OVER (PARTITION BY id, version) AS copies FROM numbered QUALIFY differs)
SELECT id, version, row_id AS from_row_id, load_id AS from_load_id,
       lead(load_id) OVER (PARTITION BY id ORDER BY version) AS to_load_id, to_load_id IS NULL AS is_current,
       copies, date, {sql.PRODUCT_COUNT}, discount
FROM versions
"""


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze with separate files per load, compact it, and report row and file counts per partition."""
    bronze = bronze_table(create_scratch_lake(spark))
    bronze.log.commit(_stage_with_original_loads(bronze, read_orders(spark, data_dir)))
    file_stats = {"files_before": get_partition_file_stats(bronze)}
    compact_table(bronze)
    file_stats["files_after"] = get_partition_file_stats(bronze)

    daily_stats = (
        bronze.read()
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("order_count"),
            F.count_distinct("load_id").alias("load_count"),
            total(F.array_size("products")).alias("line_count"),
        )
    )
    for name, stats_df in file_stats.items():
        counts = stats_df.select(
            F.col("partition").cast("date").alias("ingest_date"),
            F.col("file_count").alias(name),
        )
        daily_stats = daily_stats.join(counts, "ingest_date")
    return daily_stats


def expire_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze with superseded and failed loads, expire at ``EXPIRY_CUTOFF``, and count rows left in storage."""
    orders = read_orders(spark, data_dir)
    batches = read_bronze_loads(spark, data_dir)
    bronze = bronze_table(create_scratch_lake(spark))
    apply_batches(bronze, batches, orders)
    _stage_with_original_loads(
        bronze,
        orders.filter(~F.col("load_id").isin([batch.load_id for batch in batches])),
    )
    report = expiry.expire_versions(bronze, EXPIRY_CUTOFF)

    load_id = F.col("load_id")
    superseded_ids = distinct_values(
        expiry.get_superseded_loads(bronze, EXPIRY_CUTOFF), "load_id", "loads"
    )
    action = F.when(load_id.isin(superseded_ids), "expired").when(
        load_id.isin(report.orphaned), "orphan"
    )
    tagged_dfs = [
        orders.select("load_id", F.lit("before").alias("when")),
        bronze.scan_storage().select("_load_id", F.lit("after")),
        get_committed_loads(read_log(spark, data_dir), BRONZE_ORDERS).select(
            "load_id", F.lit("logged")
        ),
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("load_id", action.otherwise("kept").alias("action"))
        .agg(
            *(
                F.count_if(F.col("when") == phase).alias(f"rows_{phase}")
                for phase in ("before", "after")
            )
        )
    )


EXPIRED_LOADS_SQL = f"""
WITH stored AS (SELECT load_id, count(*) AS row_count, max(ingest_date) AS last_day FROM bronze_orders GROUP BY ALL),
logged AS (
    SELECT *, load_id IN (SELECT load_id FROM {sql.live_loads(BRONZE_ORDERS, str(EXPIRY_CUTOFF))}) AS was_live
    FROM load_log WHERE table_name = 'bronze_orders')
SELECT load_id,
       CASE WHEN committed_at <= TIMESTAMP '{EXPIRY_CUTOFF}' AND NOT was_live THEN 'expired'
            WHEN committed_at IS NULL AND last_day < DATE '{EXPIRY_CUTOFF.date()}' THEN 'orphan'
            ELSE 'kept' END AS action,
       coalesce(row_count, 0) AS rows_before, CASE action WHEN 'kept' THEN rows_before ELSE 0 END AS rows_after
FROM stored FULL JOIN logged USING (load_id)
"""


def _stage_with_original_loads(bronze: Table, orders: DataFrame) -> list[Load]:
    """Stage ``orders`` under their original ingest dates and load IDs, without committing them."""
    loads = [
        Load(load_id, bronze.name)
        for load_id in distinct_values(orders, "load_id", "loads")
    ]
    return bronze.stage_loads(
        bronze.regroup(orders.withColumn("_load_id", F.col("load_id"))), loads
    )


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four tables, apply the customer erasure requests, and report counts per table and ingest date."""
    lake = create_scratch_lake(spark)
    requests = read_dataset(spark, data_dir, "erasure_requests")

    def write_table(name: str, df: DataFrame) -> list[Load]:
        with default_settings(spark, COMPRESSION_CONF):
            return [
                load for load in lake.table(name).append(df).loads if load.row_count
            ]

    order_loads = write_table(BRONZE_ORDERS, read_orders_by_day(spark, data_dir))
    # Bronze is already partitioned by ingest date, so writing its order lines needs no extra shuffle.
    lines = build_order_lines(lake.table(BRONZE_ORDERS).read())
    post_loads, silver_loads, gold_loads = run_in_parallel(
        [
            partial(
                write_table,
                BRONZE_POSTS,
                read_dataset(spark, data_dir, BRONZE_POSTS).hint(
                    "rebalance", "ingest_date"
                ),
            ),
            partial(write_table, SILVER_ORDERS, lines),
            partial(write_table, GOLD_ORDERS, lines),
        ]
    )
    targets = [
        (BRONZE_ORDERS, order_loads, "userId"),
        (BRONZE_POSTS, post_loads, "userId"),
        (SILVER_ORDERS, silver_loads, "customer_id"),
        (GOLD_ORDERS, gold_loads, "customer_id"),
    ]
    schema = build_schema(
        table_name=StringType(),
        ingest_date=DateType(),
        rows_before=LongType(),
        customers_erased=LongType(),
    )

    def erase_from_table(
        name: str, loads: list[Load], customer_column: str
    ) -> DataFrame:
        table = lake.table(name)
        erased_counts = erasure.erase_customers(
            table, customer_column, requests
        ).customers
        rows = (
            (
                name,
                load.ingest_date,
                load.row_count,
                erased_counts.get(load.partition, 0),
            )
            for load in loads
        )
        return create_local_df(spark, rows, schema).join(
            table.read().groupBy("ingest_date").count(), "ingest_date", "left"
        )

    reports = run_in_parallel(partial(erase_from_table, *target) for target in targets)
    return reduce(DataFrame.union, reports).select(
        "table_name",
        "ingest_date",
        "rows_before",
        coalesce_zero("count").alias("rows_after"),
        "customers_erased",
    )


ERASED_ROWS_SQL = f"""
WITH stored AS (
    SELECT 'bronze_orders' AS table_name, ingest_date, userId::VARCHAR AS customer FROM bronze_orders
    UNION ALL SELECT 'bronze_posts', ingest_date, userId FROM bronze_posts
    UNION ALL SELECT unnest(['silver_orders', 'gold_orders']), ingest_date, customer_id FROM {sql.LINES})
SELECT table_name, ingest_date, count(*) AS rows_before, count(*) - count(leaver) AS rows_after,
       count(DISTINCT leaver) AS customers_erased
FROM stored LEFT JOIN (SELECT DISTINCT customer_id::VARCHAR AS leaver FROM erasure_requests) ON leaver = customer
GROUP BY ALL
"""


def sample_dev_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the full history of a 10% customer sample to a separate table and return it."""
    dev_table = create_scratch_lake(spark).table(BRONZE_ORDERS)
    write_dev_copy(read_orders(spark, data_dir), dev_table)
    return dev_table.read().select(
        "row_id", "id", "userId", "date", product_count(), "ingest_date"
    )


def erase_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all responses, apply the customer erasure requests, and return each resulting body."""
    responses = read_responses(spark, data_dir)
    landing_table = landed_responses(spark, create_scratch_lake(spark).landing_zone)
    landing_table.append(landing_table.regroup(responses))
    changed = landed_erasure.erase_landed_responses(
        landing_table, read_dataset(spark, data_dir, "erasure_requests")
    ).changed

    record_count = count_where(
        top_level_values(get_document_column(responses)), is_object
    ).cast("bigint")
    original_responses = distinct_responses(
        join_lookup(responses, changed, ["response_id"], "inner")
    )
    counts_before = original_responses.select(
        "response_id", "action", record_count.alias("records_before")
    )
    return (
        distinct_responses(landing_table.read())
        .withColumn("records_after", record_count)
        .join(counts_before, "response_id", "left")
        .withColumn("records_before", F.coalesce("records_before", "records_after"))
        .fillna({"action": "kept"})
        .select(
            "response_id",
            "feed",
            "run_date",
            "action",
            "records_before",
            "records_after",
            "body",
        )
    )


def widen_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze, widen three of its integer fields, and count their non-null values before and after."""
    lake = create_scratch_lake(spark)
    bronze = lake.table(BRONZE_ORDERS)
    bronze.append(read_orders_by_day(spark, data_dir))
    narrow_feed = Feed(
        "orders",
        build_schema(
            *ORDER_RECORD_SCHEMA,
            make_json_field("coupon.percent", LongType(), ["coupon", "percent"]),
        ),
    )
    load_bronze(read_responses(spark, data_dir), narrow_feed, bronze, lake.landing_zone)
    narrow_version = bronze.version()
    widening.widen_field_types(bronze, WIDENED_TYPES)

    def unpivot_fields(df: DataFrame, is_after: bool) -> DataFrame:
        user_ids = F.array(F.col("userId").cast("string"))
        empty_numbers = F.array().cast("array<double>")
        field_values = [
            (user_ids, empty_numbers),
            (F.array(), F.coalesce(F.col("products.quantity"), empty_numbers)),
            (F.array(), F.array(named("coupon.percent"))),
        ]
        field_structs = (
            F.struct(
                F.lit(path).alias("path"),
                F.arrays_zip(text.alias("text"), number.alias("number")).alias("cells"),
            )
            for path, (text, number) in zip(WIDENED_TYPES, field_values)
        )
        by_path = df.select(
            "ingest_date",
            F.lit(is_after).alias("is_after"),
            F.inline(F.array(*field_structs)),
        )
        return by_path.select(
            "ingest_date", "path", "is_after", F.inline_outer("cells")
        )

    is_after = F.col("is_after")
    has_value = F.col("text").isNotNull() | F.col("number").isNotNull()
    return (
        unpivot_fields(bronze.read(narrow_version), False)
        .union(unpivot_fields(bronze.read(), True))
        .groupBy("ingest_date", "path")
        .agg(
            F.count_if(has_value & ~is_after).alias("values_before"),
            F.count_if(has_value & is_after).alias("values_after"),
            F.count_distinct(
                F.when(has_value & is_after, F.struct("text", "number"))
            ).alias("distinct_after"),
            F.when(
                F.col("path") != "userId", total(F.when(is_after, F.col("number")))
            ).alias("sum_after"),
        )
    )


WIDENED_VALUES_SQL = f"""{sql.WITH_FETCHED_ORDERS},
sent AS (
    SELECT ingest_date, record FROM fetched_orders
    UNION ALL SELECT ingest_date, json_object('userId', userId, 'products', products) FROM bronze_orders),
cells AS (
    SELECT ingest_date, 'userId' AS path, record->'userId' AS value FROM sent
    UNION ALL SELECT ingest_date, 'coupon.percent', record->'coupon'->'percent' FROM sent
    UNION ALL SELECT ingest_date, 'products[].quantity', NULL FROM sent
    UNION ALL SELECT ingest_date, 'products[].quantity', item->'quantity'
              FROM (SELECT ingest_date, unnest({sql.json_elements("record->'products'")}) AS item FROM sent)),
typed AS (
    SELECT *, {sql.json_integer("value")} AS narrow, if(path = 'userId', NULL, {sql.json_number("value")}) AS number,
           if(path = 'userId', coalesce(narrow::VARCHAR, {sql.json_text("value")}), NULL) AS text
    FROM cells)
SELECT ingest_date, path, count(narrow) AS values_before, count(number) + count(text) AS values_after,
       count(DISTINCT number) + count(DISTINCT text) AS distinct_after,
       if(path = 'userId', NULL, coalesce(sum(number), 0)) AS sum_after
FROM typed GROUP BY ingest_date, path
"""
