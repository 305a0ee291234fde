"""End-to-end tests for the order jobs, using a bronze table that the library ingested from API responses."""

from datetime import date

import pytest

from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    multiset,
    item,
    page,
    responses,
    rows,
    values,
)
from tierflow.plans.history import load_history, version_diff
from tierflow.plans.ingest.bronze import read_deliveries
from tierflow.plans.layers.daily import run_daily_pipeline
from tierflow.plans.marts import baskets, customers, sales
from tierflow.plans.models.anomalies import order_anomaly_scores
from tierflow.plans.quality.loads import reconcile_layers
from tierflow.plans.quality.orders import late_arrivals
from tierflow.plans.upkeep import current_orders
from tierflow.schemas import BRONZE_ORDERS
from tierflow.sources.tables import Lake


def order(order_id, quantity):
    return {
        "id": order_id,
        "userId": 7,
        "date": "2024-12-30",
        "products": [item(1, quantity), item(2)],
        "a": {"b": 1},
    }


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Build a lake where order 1 is updated on day 2 and day 1 is then rerun."""
    orders_lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    responses_df = responses(
        spark, page(order(1, 1), order(2, 1)), page(order(1, 5), run_date=DAY_2)
    )
    run_daily_pipeline(responses_df, orders_lake, environment="prod")
    run_daily_pipeline(
        responses_df, orders_lake, [DAY_1], environment="prod", rerun=True
    )
    return orders_lake


@pytest.fixture(scope="module")
def deliveries(lake):
    return read_deliveries(lake.table(BRONZE_ORDERS))


def test_rerunning_earlier_day_does_not_revert_later_update(deliveries):
    assert rows(sales.order_totals(deliveries), "order_id", "units") == multiset(
        (1, 6), (2, 2)
    )
    history = current_orders.order_versions(deliveries, hot_rows=1)
    assert rows(history, "id", "version", "is_current") == multiset(
        (1, 1, False), (1, 2, True), (2, 1, True)
    )


def test_reports_and_models_run_on_ingested_table(deliveries):
    assert rows(sales.daily_revenue(deliveries), "order_day", "net_amount") == multiset(
        (date(2024, 12, 30), 80.0)
    )
    assert values(customers.customer_order_sequence(deliveries), "running_amount") == [
        60.0,
        80.0,
    ]
    assert values(baskets.product_pairs(deliveries, min_together=2), "together") == [2]
    assert rows(late_arrivals(deliveries), "ingest_date", "order_count") == multiset(
        (DAY_1, 2)
    )
    assert order_anomaly_scores(deliveries).count() == 2


def test_current_tables_can_be_seeded_from_ingested_table(spark, lake, deliveries):
    orders_table = current_orders.current_orders_table(lake)
    lines_table = current_orders.current_lines_table(lake)
    current_orders.seed_current_orders(deliveries, orders_table)
    current_orders.upsert_orders(
        responses(spark, page(order(2, 9), run_date=DAY_3)),
        orders_table,
        lake.table("no_id"),
    )
    assert rows(orders_table.read(), "id", "origin") == multiset(
        (1, "stored"), (2, "updated")
    )
    current_orders.merge_order_lines(deliveries, lines_table)
    assert values(lines_table.read(), "quantity") == [1, 1, 1, 5]
    assert (
        current_orders.deduplicate_orders(
            deliveries, lake.table("once"), lake.table("aside")
        ).row_count
        == 2
    )


def test_log_reports_run_on_lake_commit_log(lake):
    bronze = lake.table(BRONZE_ORDERS)
    log = lake.log.read()
    all_deliveries = read_deliveries(bronze, loads=bronze.all_loads())
    assert rows(
        load_history(log, BRONZE_ORDERS), "version", "total_rows", "is_live"
    ) == multiset((1, 2, False), (2, 3, True), (3, 3, True))
    assert rows(reconcile_layers(log, all_deliveries)) == multiset(
        (DAY_1, 4, 4, 4, True), (DAY_2, 2, 2, 2, True)
    )
    changes = version_diff(all_deliveries, log, old=bronze.all_loads()[0].load_id)
    assert rows(changes, "ingest_date", "id", "change") == multiset((DAY_2, 1, "added"))
