"""Load log queries: latest versions, time travel, version diffs, schema history and lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierflow.functions.orders import product_count
from tierflow.operators.versions import rows_as_of
from tierflow.plans import history
from tierflow.queries import sql
from tierflow.queries.workspace import read_log, read_orders
from tierflow.schemas import BRONZE_ORDERS, GOLD_ORDERS, SILVER_ORDERS

EXPECTED_TABLES = [BRONZE_ORDERS, SILVER_ORDERS, GOLD_ORDERS, "gold_returns"]
MID_FEBRUARY = datetime(2025, 2, 15)
MID_MARCH = datetime(2025, 3, 15)


def latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return each table's latest version and commit time, with nulls for tables that have no history."""
    latest_df = history.latest_loads(read_log(spark, data_dir), EXPECTED_TABLES)
    history.print_latest_loads(latest_df)
    return latest_df


LATEST_LOADS_SQL = f"""
SELECT table_name, load_id, committed_at
FROM (SELECT unnest({EXPECTED_TABLES}) AS table_name) FULL JOIN load_log USING (table_name)
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, load_id DESC) = 1
"""


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each bronze version with its added rows, the resulting table row count, and whether it is still live."""
    return history.load_history(
        read_log(spark, data_dir), BRONZE_ORDERS, read_orders(spark, data_dir)
    )


LOAD_HISTORY_SQL = """
WITH loads AS (
    SELECT *, row_number() OVER (ORDER BY committed_at, load_id) AS version,
           (SELECT count(*) FROM bronze_orders WHERE load_id = log.load_id) AS added_rows
    FROM load_log log WHERE table_name = 'bronze_orders'),
spans AS (
    SELECT *, (SELECT min(version) FROM loads later WHERE later.ingest_date = loads.ingest_date
               AND later.mode = 'replace' AND later.version > loads.version) AS ended_by
    FROM loads)
SELECT load_id, version, ingest_date, mode, committed_at, added_rows,
       (SELECT sum(added_rows) FROM spans live WHERE live.version <= spans.version
        AND (live.ended_by IS NULL OR live.ended_by > spans.version))::BIGINT AS total_rows,
       ended_by IS NULL AS is_live
FROM spans
"""


def read_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze snapshot as of mid-February."""
    df = rows_as_of(
        read_orders(spark, data_dir),
        read_log(spark, data_dir),
        BRONZE_ORDERS,
        MID_FEBRUARY,
    )
    return df.select(
        "row_id",
        "id",
        "userId",
        "date",
        product_count(),
        "shipping_fee",
        "ingest_date",
        "load_id",
    )


EARLIER_ORDERS_SQL = f"""
SELECT row_id, id, userId, date, {sql.PRODUCT_COUNT}, shipping_fee, ingest_date, load_id
FROM bronze_orders WHERE load_id IN (SELECT load_id FROM {sql.live_loads(BRONZE_ORDERS, str(MID_FEBRUARY))})
"""


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders added, removed or changed in bronze between mid-February and mid-March."""
    return history.version_diff(
        read_orders(spark, data_dir), read_log(spark, data_dir), MID_FEBRUARY, MID_MARCH
    )


def _orders_as_of_sql(as_of: datetime) -> str:
    return f"""(
        SELECT ingest_date, id, row_id, (userId, date, products, shipping_fee, discount) AS content
        FROM bronze_orders WHERE load_id IN (SELECT load_id FROM {sql.live_loads(BRONZE_ORDERS, str(as_of))})
        AND id IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY ingest_date, id))"""


VERSION_DIFF_SQL = f"""
SELECT ingest_date, id,
       CASE WHEN earlier.row_id IS NULL THEN 'added' WHEN later.row_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       earlier.row_id AS old_row_id, later.row_id AS new_row_id
FROM {_orders_as_of_sql(MID_FEBRUARY)} earlier FULL JOIN {_orders_as_of_sql(MID_MARCH)} later USING (ingest_date, id)
WHERE earlier.content IS DISTINCT FROM later.content
"""


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's schema changes over time: added fields, dropped fields and type changes."""
    return history.schema_history(read_log(spark, data_dir))


SCHEMA_HISTORY_SQL = """
WITH parsed AS (SELECT *, CASE WHEN json_valid(schema_json) THEN schema_json::JSON END AS types FROM load_log),
loads AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at, load_id) AS version
    FROM parsed
    WHERE json_type(types) = 'OBJECT' AND NOT EXISTS (SELECT 1 FROM json_each(types) WHERE type <> 'VARCHAR')),
fields AS (
    SELECT table_name, version, field.key AS path, json_extract_string(field.value, '$') AS type
    FROM loads, json_each(types) field)
SELECT load_id, path, table_name, committed_at,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
       old_type, new_type
FROM (SELECT table_name, version + 1 AS version, path, type AS old_type FROM fields)
FULL JOIN (SELECT table_name, version, path, type AS new_type FROM fields) USING (table_name, version, path)
JOIN loads USING (table_name, version)
WHERE old_type IS DISTINCT FROM new_type
"""


def load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each load back to its origin and flag it as stale if an upstream load has since been replaced."""
    return history.load_lineage(read_log(spark, data_dir), read_orders(spark, data_dir))


LOAD_LINEAGE_SQL = """
WITH RECURSIVE loads AS (
    SELECT *, EXISTS (SELECT 1 FROM load_log later
                      WHERE later.table_name = load.table_name AND later.ingest_date = load.ingest_date
                        AND later.mode = 'replace'
                        AND (later.committed_at, later.load_id) > (load.committed_at, load.load_id)) AS superseded
    FROM load_log load),
walk AS (
    SELECT load_id, [load_id] AS visited, source_load_id AS next_id, false AS stale FROM loads
    UNION ALL
    SELECT walk.load_id, list_append(visited, next_id), loads.source_load_id, stale OR superseded
    FROM walk JOIN loads ON loads.load_id = next_id WHERE NOT list_contains(visited, next_id)),
origins AS (
    SELECT walk.load_id, visited[-1] AS origin_load_id, (len(visited) - 1)::INTEGER AS hops,
           (SELECT count(*) FROM bronze_orders WHERE bronze_orders.load_id = visited[-1]) AS origin_rows, stale
    FROM walk ANTI JOIN loads ON loads.load_id = next_id)
SELECT load_id, table_name, origin_load_id, hops, origin_rows, stale FROM loads LEFT JOIN origins USING (load_id)
"""
