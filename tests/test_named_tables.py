"""Tests for querying layers by catalog name with plain SQL."""

import pytest

from tests.builders import DAY_1, DAY_2, item, page, responses, rows, values
from tierflow.plans.ingest.bronze import ORDERS, load_bronze
from tierflow.plans.layers.daily import run_downstream_layers, run_daily_pipeline
from tierflow.plans.layers.silver import silver_table
from tierflow.plans.upkeep.compaction import compact_table
from tierflow.schemas import BRONZE_ORDERS, GOLD_ORDERS, SILVER_ORDERS
from tierflow.sources.files import generate_unique_name
from tierflow.sources.named import NamedLake
from tierflow.sources.tables import Lake


@pytest.fixture
def lake(spark, tmp_path):
    return NamedLake(
        spark, str(tmp_path / "it's a lake"), f"shop_{generate_unique_name()}"
    )


def make_order_response(spark, order_id, run_date=DAY_1, **extra_fields):
    return responses(
        spark,
        page({"id": order_id, "products": [item()], **extra_fields}, run_date=run_date),
    )


def test_another_session_sees_reruns_and_new_fields_but_no_uncommitted_rows(
    spark, lake
):
    reader_session = spark.newSession()
    silver = silver_table(lake)
    initial_version = run_daily_pipeline(make_order_response(spark, 1), lake).versions[
        SILVER_ORDERS
    ]
    assert values(reader_session.table(lake.full_name(BRONZE_ORDERS)), "id") == [1]
    assert not reader_session.catalog.tableExists(lake.full_name(GOLD_ORDERS))

    silver.stage(silver.read())
    run_daily_pipeline(
        make_order_response(spark, 2, coupon={"code": "X"}),
        lake,
        environment="prod",
        rerun=True,
    )
    assert values(
        reader_session.table(lake.full_name(BRONZE_ORDERS)), "`coupon.code`"
    ) == ["X"]
    for name in (SILVER_ORDERS, GOLD_ORDERS):
        catalog_df = reader_session.sql(f"SELECT * FROM {lake.full_name(name)}")
        assert (catalog_df.schema, rows(catalog_df)) == (
            silver.schema(),
            rows(silver.read()),
        )
    assert values(silver.read(), "order_id") + values(
        silver.read(as_of=initial_version), "order_id"
    ) == ["2", "1"]


def test_stale_catalog_entry_is_refreshed_before_downstream_read(spark, lake):
    run_daily_pipeline(make_order_response(spark, 1), lake)
    path_lake = Lake(spark, lake.root)
    for order_id, day in ((2, DAY_1), (3, DAY_2)):
        load_bronze(
            make_order_response(spark, order_id, day),
            ORDERS,
            path_lake.table(BRONZE_ORDERS),
            path_lake.landing_zone,
        )
    run_downstream_layers(lake)
    compact_table(silver_table(lake))
    assert values(spark.table(lake.full_name(SILVER_ORDERS)), "order_id") == [
        "1",
        "2",
        "3",
    ]
