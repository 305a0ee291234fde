"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from tests.builders import DAY_1, DAY_2, orders, get_executed_plan
from tierflow.operators.lines import build_order_lines
from tierflow.operators.records import parse_records
from tierflow.operators.sales import order_facts
from tierflow.plans.marts import sales
from tierflow.queries import history, marts
from tierflow.queries.workspace import read_orders, read_responses
from tierflow.schemas import ORDER_RECORD_SCHEMA


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_silver_plan_has_no_shuffle_or_python_udfs(spark, data_dir):
    plan = get_executed_plan(build_order_lines(read_orders(spark, data_dir)))
    assert "Exchange" not in plan and "Python" not in plan
    assert "row_id" not in plan and "load_id" not in plan and "supplierId" not in plan


def test_response_body_is_parsed_once_without_python_udfs(spark, data_dir):
    plan = get_executed_plan(
        parse_records(read_responses(spark, data_dir), ORDER_RECORD_SCHEMA)
    )
    # The second parse covers only the body's structure, and runs only for a long body that failed the first parse.
    primary_plan, fallback_plan = plan.split("octet_length")
    assert primary_plan.count("parseJson") == fallback_plan.count("parseJson") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_order_deduplication_uses_partial_aggregation(spark, data_dir):
    plan = get_executed_plan(sales.order_totals(read_orders(spark, data_dir)))
    assert plan.count("Exchange") == 1 and "partial_max_by" in plan
    assert "Window" not in plan and "Sort" not in plan


def test_order_facts_prunes_unused_products_column(spark, data_dir):
    assert "products" not in get_executed_plan(
        order_facts(read_orders(spark, data_dir)).select("customer_id", "order_day")
    )


def test_read_as_of_pushes_down_load_id_filter(spark, data_dir):
    plan = get_executed_plan(history.read_as_of(spark, data_dir))
    assert "PushedFilters: [In(load_id" in plan and "Join" not in plan


def test_top_products_applies_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .*10, Partial",
        get_executed_plan(marts.top_products(spark, data_dir)),
    )


def test_reading_by_partition_or_load_prunes_files(spark, lake):
    table = lake.table("orders")
    table.append(orders(spark, {}, {"ingest_date": DAY_2}))
    second_append = table.append(orders(spark, {"ingest_date": DAY_2}))
    assert len(table.read_loads(second_append.loads).inputFiles()) == 1
    assert len(table.read(partitions=[DAY_1]).inputFiles()) == 1
    assert re.search(
        r"PartitionFilters: \[.*ingest_date",
        get_executed_plan(table.read().filter(f"ingest_date = '{DAY_1}'")),
    )
