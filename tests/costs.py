"""Helpers for collecting job metrics from the Spark event log and generating synthetic orders as job input."""

import json
from collections import Counter
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tierflow.schemas import BRONZE_ORDER_SCHEMA


class JobMetrics(NamedTuple):
    shuffled_rows: int
    shuffled_bytes: int
    written_bytes: int
    most_rows_in_a_task: int
    most_memory_of_a_writer: int
    most_rows_in_a_task_that_holds_memory: int
    scanned_rows: int
    stages_using_a_cache: int
    operators: Counter[str]


def collect_job_metrics(spark: SparkSession, job: Callable[[], object]) -> JobMetrics:
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            job()
            sc.listenerBus().waitUntilEmpty(120_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = list(map(json.loads, Path(log_dir, "job").read_bytes().splitlines()))
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    stages = [
        event["Stage Info"]
        for event in events
        if event["Event"] == "SparkListenerStageSubmitted"
    ]
    scopes = {
        rdd["Scope"] for stage in stages for rdd in stage["RDD Info"] if "Scope" in rdd
    }
    return JobMetrics(
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks),
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks),
        sum(task["Output Metrics"]["Bytes Written"] for task in tasks),
        max(map(_rows_read, tasks)),
        max(
            (
                task["Peak Execution Memory"]
                for task in tasks
                if task["Output Metrics"]["Records Written"]
            ),
            default=0,
        ),
        max(
            (_rows_read(task) for task in tasks if task["Peak Execution Memory"]),
            default=0,
        ),
        sum(task["Input Metrics"]["Records Read"] for task in tasks),
        sum(
            any(rdd["Storage Level"]["Use Memory"] for rdd in stage["RDD Info"])
            for stage in stages
        ),
        Counter(json.loads(scope)["name"] for scope in scopes),
    )


def _rows_read(task: dict) -> int:
    return (
        task["Input Metrics"]["Records Read"]
        + task["Shuffle Read Metrics"]["Total Records Read"]
    )


def generate_orders(spark: SparkSession, num_orders: int) -> DataFrame:
    """Generate synthetic orders with three products each, across four ingest dates, at 1,000 rows per partition."""
    item_expr = "named_struct('productId', pmod(xxhash64(id, line), 500), 'quantity', line, 'supplierId', id % 7)"
    orders_df = spark.range(0, num_orders, 1, num_orders // 1_000).selectExpr(
        "id AS row_id",
        "xxhash64(id) AS id",
        "pmod(xxhash64(id, 0), 100000) AS userId",
        "'2025-01-01' AS date",
        f"transform(array(1L, 2L, 3L), line -> {item_expr}) AS products",
        "1D AS shipping_fee",
        "0D AS discount",
        "date_add(DATE '2025-01-01', int(id % 4)) AS ingest_date",
        "id % 4 AS load_id",
    )
    return orders_df.to(BRONZE_ORDER_SCHEMA)
