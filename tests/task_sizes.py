"""Measure how a query's largest task scales with input size in a session configured for large tasks."""

from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from tests.costs import collect_job_metrics, generate_orders
from tierflow.session import clone_session

LARGE_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "2",
}


def measure_task_growth(
    spark: SparkSession, base_dir: Path, query: Callable[[SparkSession, str], DataFrame]
) -> float:
    """Return the factor by which the largest task's row count grows when the number of synthetic orders quadruples."""
    session = clone_session(spark, LARGE_TASK_CONF)
    catalog = session.range(500).selectExpr(
        "id AS entry_id", "string(id) AS product_id", "string(id % 9) AS category"
    )

    def measure_max_task_rows(num_orders: int) -> int:
        generate_orders(session, num_orders).write.parquet(
            f"{base_dir}/{num_orders}/bronze_orders.parquet"
        )
        catalog.write.parquet(f"{base_dir}/{num_orders}/product_catalog.parquet")
        return collect_job_metrics(
            session, lambda: query(session, f"{base_dir}/{num_orders}").collect()
        ).most_rows_in_a_task

    with patch("tierflow.sources.scratch.SMALL_TASK_BYTES", 2**16, create=True):
        growth_factor = measure_max_task_rows(16_000) / measure_max_task_rows(4_000)
    assert LARGE_TASK_CONF.items() <= session.conf.getAll.items()
    return growth_factor
