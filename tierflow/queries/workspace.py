"""Input readers for the queries, and the scratch tables they write to so that the inputs are never modified."""

from pyspark.sql import DataFrame, SparkSession

from tierflow.operators.versions import get_committed_loads
from tierflow.plans.layers.silver import build_silver, silver_table
from tierflow.schemas import (
    BRONZE_ORDERS,
    GOLD_ORDERS,
    REQUEST_SCHEMA,
    RESPONSE_SCHEMA,
    BRONZE_ORDER_SCHEMA,
)
from tierflow.sources.files import dataset_path, read_dataset
from tierflow.sources.load_log import Load, collect_loads, read_log_files
from tierflow.sources.scratch import new_scratch_path
from tierflow.sources.tables import Lake, Table
from tierflow.sources.warehouse import Warehouse


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, BRONZE_ORDERS, BRONZE_ORDER_SCHEMA)


def read_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unpartitioned input orders, rebalanced by ingest date to mimic a partitioned bronze table."""
    return read_orders(spark, data_dir).hint("rebalance", "ingest_date")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "api_responses", RESPONSE_SCHEMA)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "api_requests", REQUEST_SCHEMA)


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_files(spark, dataset_path(data_dir, "load_log"))


def read_bronze_loads(spark: SparkSession, data_dir: str) -> list[Load]:
    return collect_loads(get_committed_loads(read_log(spark, data_dir), BRONZE_ORDERS))


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake(spark, new_scratch_path(spark, "lake"))


def create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake seeded with a copy of the input's load log. Data files are not copied."""
    lake = create_scratch_lake(spark)
    read_log(spark, data_dir).write.parquet(lake.log.path)
    return lake


def bronze_table(lake: Lake) -> Table:
    return lake.table(BRONZE_ORDERS, BRONZE_ORDER_SCHEMA)


def build_silver_table(spark: SparkSession, data_dir: str, lake: Lake) -> Table:
    """Build the silver table in ``lake`` from all input orders."""
    silver = silver_table(lake)
    build_silver(read_orders_by_day(spark, data_dir), silver)
    return silver


def create_file_warehouse(lake: Lake, file_format: str = "parquet") -> Warehouse:
    """Create a file-based stand-in for an external warehouse table."""
    return Warehouse(file_format, {"path": f"{lake.root}/warehouse/{GOLD_ORDERS}"})


def stored(df: DataFrame, table_name: str) -> DataFrame:
    """Write ``df`` to ``table_name`` in a new scratch lake and read it back."""
    table = create_scratch_lake(df.sparkSession).table(table_name, partition_by=None)
    table.overwrite(df)
    return table.read()
