"""Tests for column profiling at scale, using synthetic orders with unique IDs."""

import pytest
from pyspark.sql import functions as F

from tests.costs import collect_job_metrics, generate_orders
from tests.task_sizes import LARGE_TASK_CONF, measure_task_growth
from tierflow.plans.quality.orders import profile_columns
from tierflow.queries import quality
from tierflow.session import clone_session

NUM_ORDERS = 24_000


def test_task_size_stays_bounded_as_cardinality_grows(spark, tmp_path):
    assert measure_task_growth(spark, tmp_path, quality.profile_columns) < 2


@pytest.mark.parametrize("days", [1, 4])
def test_large_row_group_is_aggregated_across_multiple_tasks(
    spark, tmp_path, monkeypatch, days
):
    monkeypatch.setattr("tierflow.sources.scratch.SMALL_TASK_BYTES", 2**16)
    session = clone_session(spark, LARGE_TASK_CONF)
    ingest_date = F.expr(f"date_add(DATE '2025-01-01', int(row_id % {days}))")
    orders_df = generate_orders(session, NUM_ORDERS).withColumn(
        "ingest_date", ingest_date
    )
    orders_df.coalesce(1).write.parquet(f"{tmp_path}/bronze_orders.parquet")

    profile = []
    metrics = collect_job_metrics(
        session,
        lambda: profile.extend(
            quality.profile_columns(session, str(tmp_path)).collect()
        ),
    )
    assert metrics.most_rows_in_a_task_that_holds_memory < NUM_ORDERS / 2
    orders_per_day = NUM_ORDERS // days
    assert [row[2:] for row in profile if row.field == "id"] == [
        (orders_per_day, 0, orders_per_day, 1)
    ] * days
    assert [row[2:] for row in profile if row.field == "products[].quantity"] == [
        (3 * orders_per_day, 0, 3, orders_per_day)
    ] * days


def test_profiles_map_columns_and_ingest_date(spark):
    df = spark.range(6).selectExpr(
        "DATE '2025-01-01' AS ingest_date", "map('size', id % 2) AS `box.sides`"
    )
    profile = {row.field: row[2:] for row in profile_columns(df, df.columns).collect()}
    assert profile == {"ingest_date": (6, 0, 1, 6), "box.sides": (6, 0, 2, 3)}
