"""Queries that build silver and gold from bronze: full, daily and incremental loads, and failure recovery."""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from tierflow.functions.columns import coalesce_zero, total
from tierflow.operators.bounded import (
    distinct_values,
    create_local_df,
    join_number_lookup,
)
from tierflow.operators.lines import build_order_lines
from tierflow.operators.skew import join_lookup
from tierflow.operators.versions import get_committed_loads, pending_loads
from tierflow.parallel import run_in_parallel
from tierflow.plans.ingest import recovery
from tierflow.plans.ingest.fetch import fetch_json
from tierflow.plans.ingest.relational import import_orders, nest_orders
from tierflow.plans.layers import silver as silver_jobs
from tierflow.plans.layers.daily import (
    run_downstream_layers,
    gold_table,
    run_daily_pipeline,
)
from tierflow.plans.layers.gold import (
    ORDER_LINE_WITH_LOAD_ID,
    PRODUCTION,
    SyncReport,
    publish_pending,
    publish_silver,
    sync_warehouse,
)
from tierflow.plans.layers.silver import (
    partition_by_order_day,
    load_pending,
    silver_table,
)
from tierflow.plans.upkeep.reload import apply_batches
from tierflow.queries import sql
from tierflow.queries.drills import FaultInjectingLog, until_stopped
from tierflow.queries.stand_in_warehouse import stand_in_warehouse
from tierflow.queries.workspace import (
    bronze_table,
    create_file_warehouse,
    create_lake_with_history,
    read_bronze_loads,
    create_scratch_lake,
    read_log,
    read_orders,
    read_orders_by_day,
    read_requests,
    read_responses,
    build_silver_table,
)
from tierflow.schemas import (
    BRONZE_ORDERS,
    GOLD_ORDERS,
    ORDER_LINE_SCHEMA,
    SILVER_ORDERS,
    build_schema,
)
from tierflow.sources.files import read_dataset, generate_unique_name
from tierflow.sources.http import RecordedTransport
from tierflow.sources.named import NamedLake
from tierflow.sources.scratch import materialize, new_scratch_path
from tierflow.sources.tables import ExternalTable, Lake

IMPORT_DAY = date(2024, 1, 1)
FIRST_STAGE_END = datetime(2025, 2, 15)
FIRST_PUBLISHED_AT = datetime(2025, 2, 16, 6)
REPRICED_FROM = date(2025, 2, 1)
REPRICED_TO = date(2025, 2, 14)
CORRECTED_PRICE = 12.5

_RECOVERY_COUNTS = ("recovery_calls", "recovered", "still_missing")


def silver_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from all of bronze, one row per ordered product, and read it back."""
    return build_silver_table(spark, data_dir, create_scratch_lake(spark)).read()


ORDER_LINES_SQL = f"SELECT {sql.LINE_COLUMNS} FROM {sql.LINES}"


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish silver in four environments and read the warehouse back. Only the production run writes."""
    lake = create_scratch_lake(spark)
    silver = build_silver_table(spark, data_dir, lake)
    warehouse = create_file_warehouse(lake)
    for environment in (None, "dev", "PROD", PRODUCTION):
        publish_silver(silver, warehouse, environment)
    return warehouse.read(spark, ORDER_LINE_SCHEMA)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily bronze, silver and gold pipeline for every fetched date, and read gold back."""
    lake = create_scratch_lake(spark)
    run_daily_pipeline(read_responses(spark, data_dir), lake, environment=PRODUCTION)
    return gold_table(lake).read()


FETCHED_LINES_SQL = f"{sql.WITH_FETCHED_ORDERS} SELECT {sql.LINE_COLUMNS} FROM {sql.order_lines_subquery('fetched_orders')}"


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the last daily run before silver commits, resume it, rerun it in full, and count each layer's rows."""
    responses_df = read_responses(spark, data_dir)
    lake = create_scratch_lake(spark)
    run_dates = distinct_values(
        responses_df.filter(F.col("feed") == "orders"), "run_date", "run dates"
    )
    run_daily_pipeline(responses_df, lake, run_dates[:-1], PRODUCTION)
    with until_stopped():
        run_daily_pipeline(
            responses_df,
            Lake(spark, lake.root, FaultInjectingLog(lake.log, SILVER_ORDERS)),
            run_dates[-1:],
            PRODUCTION,
        )
    run_daily_pipeline(responses_df, lake, run_dates[-1:], PRODUCTION)
    run_daily_pipeline(responses_df, lake, run_dates[-1:], PRODUCTION, rerun=True)

    layers = {
        "bronze": lake.table(BRONZE_ORDERS)
        .read()
        .select("ingest_date", F.col("id").cast("string").alias("order_id")),
        "silver": silver_table(lake).read(),
        "gold": gold_table(lake).read(),
    }
    layer_dfs = (
        df.select(F.lit(layer).alias("layer"), "ingest_date", "order_id")
        for layer, df in layers.items()
    )
    return (
        reduce(DataFrame.union, layer_dfs)
        .groupBy("layer", "ingest_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )


LAYER_COUNTS_SQL = f"""{sql.WITH_FETCHED_ORDERS}
SELECT layer, ingest_date, count(*) AS row_count, count(DISTINCT order_id) AS order_count
FROM (SELECT 'bronze' AS layer, ingest_date, id::VARCHAR AS order_id FROM fetched_orders
      UNION ALL
      SELECT unnest(['silver', 'gold']), ingest_date, order_id FROM {sql.order_lines_subquery("fetched_orders")})
GROUP BY ALL
"""


def import_relational_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest ``orders`` and ``lineitem`` into the API record format, load bronze and silver, and read silver back."""
    orders_df = read_dataset(spark, data_dir, "orders").select(
        F.col("o_orderkey").alias("id"),
        F.col("o_custkey").alias("userId"),
        F.col("o_orderdate").cast("date").cast("string").alias("date"),
    )
    lines_df = read_dataset(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("id"),
        F.col("l_partkey").alias("productId"),
        F.col("l_quantity").try_cast("int").cast("bigint").alias("quantity"),
    )
    lake = create_scratch_lake(spark)
    bronze = lake.table(BRONZE_ORDERS)
    silver = silver_table(lake)
    import_orders(
        nest_orders(orders_df, lines_df), bronze, lake.landing_zone, IMPORT_DAY
    )
    load_pending(bronze, silver)
    return silver.read()


IMPORTED_LINES_SQL = f"""
SELECT o_orderkey::VARCHAR AS order_id, o_custkey::VARCHAR AS customer_id, l_partkey::VARCHAR AS product_id,
       TRY_CAST(trunc(l_quantity) AS INTEGER) AS quantity, quantity * 10::DOUBLE AS total_amount,
       NULL::DOUBLE AS shipping_fee, NULL::DOUBLE AS discount, strftime(o_orderdate, '%Y-%m-%d') AS date,
       DATE '{IMPORT_DAY}' AS ingest_date
FROM orders JOIN lineitem ON l_orderkey = o_orderkey
"""


def incremental_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the log's pending bronze loads into silver, run again, and return the rows written by both runs."""
    silver = silver_table(create_lake_with_history(spark, data_dir))
    bronze = ExternalTable(BRONZE_ORDERS, read_orders_by_day(spark, data_dir))
    first_run = load_pending(bronze, silver)
    second_run = load_pending(bronze, silver)
    new_loads = [*first_run.loads, *second_run.loads]

    pending_df = pending_loads(read_log(spark, data_dir), BRONZE_ORDERS, SILVER_ORDERS)
    pending_ids = set(distinct_values(pending_df, "load_id", "loads"))
    source_ids = {
        load.load_id: load.source_load_id
        for load in new_loads
        if load.source_load_id in pending_ids
    }
    return join_number_lookup(
        silver.read_loads(new_loads), "source_load_id", "load_id", source_ids
    ).drop("load_id")


PENDING_LINES_SQL = f"""
SELECT {sql.LINE_COLUMNS}, load_id AS source_load_id
FROM {sql.LINES}
WHERE load_id IN (SELECT load_id FROM {sql.live_loads(BRONZE_ORDERS)}
                  EXCEPT SELECT source_load_id FROM load_log WHERE table_name = 'silver_orders')
"""


def incremental_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending silver loads to gold, fail once before the log commit, retry, and return totals per load."""
    log_df = read_log(spark, data_dir)
    lake = create_lake_with_history(spark, data_dir)
    orders_df = read_orders(spark, data_dir).withColumnRenamed(
        "load_id", "source_load_id"
    )
    lineage_df = get_committed_loads(log_df, SILVER_ORDERS).select(
        "source_load_id", "load_id"
    )
    lines_df = build_order_lines(
        join_lookup(orders_df, lineage_df, ["source_load_id"], "inner"),
        keep=["load_id"],
    )

    silver = ExternalTable(SILVER_ORDERS, lines_df)
    warehouse = create_file_warehouse(lake)
    with until_stopped():
        publish_pending(
            silver, warehouse, FaultInjectingLog(lake.log, GOLD_ORDERS), PRODUCTION
        )
    publish_pending(silver, warehouse, lake.log, PRODUCTION)

    lines_by_load = warehouse.read(spark, ORDER_LINE_WITH_LOAD_ID).groupBy("load_id")
    totals_df = lines_by_load.agg(
        F.count("*").alias("line_count"), F.sum("total_amount").alias("total_amount")
    )
    return (
        pending_loads(log_df, SILVER_ORDERS, GOLD_ORDERS)
        .join(totals_df, "load_id", "left")
        .select(
            "load_id",
            "ingest_date",
            *(
                coalesce_zero(name).alias(name)
                for name in ("line_count", "total_amount")
            ),
        )
    )


PUBLISHED_LOADS_SQL = f"""
SELECT silver.load_id, silver.ingest_date, count(line.load_id) AS line_count,
       coalesce(sum(total_amount), 0) AS total_amount
FROM {sql.live_loads(SILVER_ORDERS)} silver
ANTI JOIN load_log gold ON gold.table_name = 'gold_orders' AND gold.source_load_id = silver.load_id
LEFT JOIN {sql.LINES} line ON line.load_id = silver.source_load_id
GROUP BY ALL
"""


def backfill_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, backfill two weeks with a corrected price, and return totals per ingest date."""
    silver = build_silver_table(spark, data_dir, create_scratch_lake(spark))
    bronze = ExternalTable(BRONZE_ORDERS, read_orders_by_day(spark, data_dir))
    silver_jobs.backfill_silver(
        bronze, silver, REPRICED_FROM, REPRICED_TO, CORRECTED_PRICE
    )
    return (
        silver.read()
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("line_count"),
            total("quantity").alias("units"),
            total("total_amount").alias("total_amount"),
        )
    )


REPRICED_DAYS_SQL = f"""
SELECT ingest_date, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       units::DOUBLE * CASE WHEN ingest_date BETWEEN DATE '{REPRICED_FROM}' AND DATE '{REPRICED_TO}'
                            THEN {CORRECTED_PRICE} ELSE 10 END AS total_amount
FROM {sql.LINES} GROUP BY ingest_date
"""


def repartition_by_order_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver order lines partitioned by order date, and return totals per partition."""
    target = create_scratch_lake(spark).table(
        "silver_by_order_day", partition_by="order_day"
    )
    partition_by_order_day(build_order_lines(read_orders(spark, data_dir)), target)
    return (
        target.read()
        .groupBy("order_day")
        .agg(
            F.count("*").alias("line_count"),
            total("total_amount").alias("total_amount"),
            F.count_distinct("ingest_date").alias("ingest_days"),
            F.max("ingest_date").alias("last_ingest_date"),
        )
    )


ORDER_DAY_PARTITIONS_SQL = f"""{sql.WITH_SALES}
SELECT coalesce(days.order_day::VARCHAR, 'unknown') AS order_day, count(*) AS line_count,
       coalesce(sum(total_amount), 0) AS total_amount, count(DISTINCT ingest_date) AS ingest_days,
       max(ingest_date) AS last_ingest_date
FROM {sql.LINES} LEFT JOIN (SELECT DISTINCT date, order_day FROM dated_orders) days USING (date) GROUP BY 1
"""


def connector_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync silver through a connector in mid-February and after the final load, and report on the second sync.

    One target supports overwriting by date and the other is append-only. Totals are read directly from each target.
    """
    lake = create_scratch_lake(spark)
    batches = read_bronze_loads(spark, data_dir)
    bronze = bronze_table(lake)
    silver = silver_table(lake)
    targets = {
        name: stand_in_warehouse(
            spark,
            f"{lake.root}/{name}",
            f"{GOLD_ORDERS}_{name}",
            replaceable=replaceable,
        )
        for name, replaceable in (("replaceable", True), ("append_only", False))
    }
    days = set()
    for committed_batches in (
        [batch for batch in batches if batch.committed_at <= FIRST_PUBLISHED_AT],
        batches,
    ):
        apply_batches(bronze, committed_batches, read_orders(spark, data_dir))
        days |= {
            load.ingest_date
            for load in load_pending(bronze, silver).loads
            if load.row_count
        }
        reports = run_in_parallel(
            partial(sync_warehouse, silver, target, lake.log, PRODUCTION)
            for target in targets.values()
        )

    def summarize_sync(name: str, report: SyncReport) -> DataFrame:
        schema = build_schema(
            target=StringType(),
            ingest_date=DateType(),
            action=StringType(),
            lines_sent=LongType(),
        )
        actions = (
            (
                name,
                day,
                report.action.get(day, "unchanged"),
                report.lines_sent.get(day, 0),
            )
            for day in days
        )
        target_df = (
            spark.read.format(targets[name].format)
            .options(**targets[name].options)
            .schema(ORDER_LINE_SCHEMA)
            .load()
        )
        totals_df = target_df.groupBy("ingest_date").agg(
            F.count("*").alias("line_count"), F.sum("quantity").alias("units")
        )
        joined_df = create_local_df(spark, actions, schema).join(
            totals_df, "ingest_date", "left"
        )
        return joined_df.select(*schema.names, "line_count", "units").fillna(0)

    return reduce(DataFrame.union, map(summarize_sync, targets, reports))


SYNCED_DAYS_SQL = f"""
WITH loads AS (
    SELECT load_id, ingest_date AS day,
           load_id IN (SELECT load_id FROM {sql.live_loads(BRONZE_ORDERS, str(FIRST_PUBLISHED_AT))}) AS was_live,
           load_id IN (SELECT load_id FROM {sql.live_loads(BRONZE_ORDERS)}) AS is_live
    FROM load_log WHERE table_name = 'bronze_orders'),
counted AS (
    SELECT day, quantity, count(*) FILTER (was_live) AS was, count(*) FILTER (is_live) AS now
    FROM {sql.LINES} JOIN loads USING (load_id) WHERE was_live OR is_live
    GROUP BY day, order_id, customer_id, product_id, quantity, shipping_fee, discount, date)
SELECT target, day AS ingest_date,
       CASE WHEN bool_and(now = was) THEN 'unchanged' WHEN bool_and(now >= was) THEN 'appended'
            WHEN target = 'replaceable' THEN 'replaced' ELSE 'refused' END AS action,
       (CASE action WHEN 'appended' THEN sum(now - was) WHEN 'replaced' THEN sum(now) ELSE 0 END)::BIGINT AS lines_sent,
       if(action = 'refused', sum(was), sum(now))::BIGINT AS line_count,
       coalesce(if(action = 'refused', sum(was * quantity), sum(now * quantity)), 0)::BIGINT AS units
FROM (SELECT *, unnest(['replaceable', 'append_only']) AS target FROM counted) GROUP BY target, day
"""


def named_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three layers up to mid-February, then in full, counting rows via the catalog after each stage."""
    namespace = f"shop_{generate_unique_name()}"
    lake = NamedLake(spark, new_scratch_path(spark, "lake"), namespace)
    orders_df = read_orders(spark, data_dir)
    bronze = bronze_table(lake)
    batches = read_bronze_loads(spark, data_dir)
    bronze.stage(
        bronze.regroup(
            orders_df.filter(
                ~F.col("load_id").isin([batch.load_id for batch in batches])
            )
        )
    )
    for table in (bronze, silver_table(lake), gold_table(lake)):
        lake.expose(table)

    line_measures = "count(DISTINCT order_id), coalesce(sum(total_amount), 0)"
    measures = {
        BRONZE_ORDERS: "count(DISTINCT id), NULL",
        SILVER_ORDERS: line_measures,
        GOLD_ORDERS: line_measures,
    }
    counts_sql = " UNION ALL ".join(
        f"SELECT :stage, '{name}', ingest_date, count(*), {agg_exprs} FROM {namespace}.{name} GROUP BY ingest_date"
        for name, agg_exprs in measures.items()
    )
    columns = [
        "stage",
        "table_name",
        "ingest_date",
        "row_count",
        "order_count",
        "total_amount",
    ]
    count_dfs = []
    for stage, cutoff in enumerate((FIRST_STAGE_END, datetime.max), 1):
        apply_batches(
            bronze,
            [batch for batch in batches if batch.committed_at <= cutoff],
            orders_df,
        )
        run_downstream_layers(lake, PRODUCTION)
        count_dfs.append(
            materialize(
                spark.sql(counts_sql, {"stage": stage}).toDF(*columns), "layer-counts"
            )
        )
    spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
    return reduce(DataFrame.union, count_dfs)


NAMED_LAYER_COUNTS_SQL = f"""
WITH live AS (
    SELECT 1 AS stage, load_id, ingest_date AS day FROM {sql.live_loads(BRONZE_ORDERS, str(FIRST_STAGE_END))}
    UNION ALL SELECT 2, load_id, ingest_date FROM {sql.live_loads(BRONZE_ORDERS)})
SELECT stage, 'bronze_orders' AS table_name, day AS ingest_date, count(*) AS row_count,
       count(DISTINCT id) AS order_count, NULL::DOUBLE AS total_amount
FROM bronze_orders JOIN live USING (load_id) GROUP BY stage, day
UNION ALL
SELECT stage, unnest(['silver_orders', 'gold_orders']), day, count(*), count(DISTINCT order_id),
       coalesce(sum(total_amount), 0)
FROM {sql.LINES} JOIN live USING (load_id) GROUP BY stage, day
"""


def recover_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline without fetch retries, recover the failed order pages, and return counts per run date."""
    lake = create_scratch_lake(spark)
    transport = RecordedTransport(read_responses(spark, data_dir))
    requests_df = read_requests(spark, data_dir).filter(F.col("feed") == "orders")
    fetch_result = fetch_json(
        requests_df, transport, lake.landing_zone, retries=0, records_only=True
    )
    run_daily_pipeline(fetch_result.responses, lake, environment=PRODUCTION)
    bronze_before_df = lake.table(BRONZE_ORDERS).read()
    pages_df = recovery.recover_missing_pages(
        requests_df, transport, lake, PRODUCTION
    ).pages

    recovered = F.col("recovered").cast("int")
    dfs_to_count = {
        "bronze_before": bronze_before_df,
        "bronze_after": lake.table(BRONZE_ORDERS).read(),
    }
    dfs_to_count["gold_lines"] = gold_table(lake).read()
    metric_dfs = [
        requests_df.select("run_date"),
        pages_df.select("run_date", "calls", recovered, 1 - recovered).toDF(
            "run_date", *_RECOVERY_COUNTS
        ),
        *(
            df.select(F.col("ingest_date").alias("run_date"), F.lit(1).alias(name))
            for name, df in dfs_to_count.items()
        ),
    ]
    metrics_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return metrics_df.groupBy("run_date").agg(
        *(total(name).alias(name) for name in (*_RECOVERY_COUNTS, *dfs_to_count))
    )


RECOVERED_DAYS_SQL = f"""{sql.WITH_RECORDS},
answers AS (FROM responses QUALIFY row_number() OVER (PARTITION BY request_id, attempt ORDER BY response_id) = 1),
served AS (
    SELECT request_id, min(attempt) AS attempt, arg_min(response_id, attempt) AS response_id
    FROM answers WHERE problem IS NULL AND attempt BETWEEN 1 AND 4 GROUP BY request_id),
sizes AS (
    SELECT response_id, count(*) AS record_count, sum(len(list_filter(
        {sql.json_elements("record->'products'")},
        lambda item: coalesce({sql.json_integer("json_extract(item, 'quantity')")}, 0)
                     BETWEEN -2147483648 AND 2147483647))) AS line_count
    FROM records GROUP BY response_id)
SELECT run_date, coalesce(sum(coalesce(attempt, 4) - 1) FILTER (url <> ''), 0)::BIGINT AS recovery_calls,
       count(*) FILTER (attempt > 1) AS recovered, count(*) FILTER (attempt IS NULL) AS still_missing,
       coalesce(sum(record_count) FILTER (attempt = 1), 0)::BIGINT AS bronze_before,
       coalesce(sum(record_count), 0)::BIGINT AS bronze_after, coalesce(sum(line_count), 0)::BIGINT AS gold_lines
FROM api_requests request
LEFT JOIN served ON served.request_id = request.request_id AND url <> '' LEFT JOIN sizes USING (response_id)
WHERE feed = 'orders' GROUP BY run_date
"""
