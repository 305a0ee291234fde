"""Tests for bronze type widening and its effect on earlier versions and subsequent loads."""

import pytest
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from tests.builders import (
    DAY_2,
    DAY_3,
    multiset,
    make_df,
    item,
    page,
    responses,
    rows,
    values,
)
from tierflow.errors import SchemaError
from tierflow.plans.ingest.bronze import ORDERS, load_bronze
from tierflow.plans.layers.silver import load_pending, silver_table
from tierflow.plans.upkeep.erasure import erase_customers
from tierflow.plans.upkeep.reload import restore_table
from tierflow.plans.upkeep.widening import widen_field_types

WIDENED_TYPES = {
    "userId": StringType(),
    "coupon.percent": DoubleType(),
    "products[].quantity": DoubleType(),
}


@pytest.fixture
def load(spark, lake):
    return lambda *pages: load_bronze(
        responses(spark, *pages), ORDERS, lake.table("bronze_orders"), None
    )


@pytest.fixture
def bronze(lake, load):
    load(page({"id": 1, "userId": 7, "coupon": {"percent": 10}}))
    order_with_wider_types = {
        "id": 2,
        "userId": "u8",
        "coupon": {"percent": 12.5},
        "products": [item(), None, item(2, 1.5)],
    }
    load(
        page(
            order_with_wider_types,
            {"id": 3, "userId": "7", "coupon": {"percent": "5"}},
            {"id": 4, "userId": 2.0},
            run_date=DAY_2,
        )
    )
    return lake.table("bronze_orders")


def test_widening_recovers_compatible_values_in_one_version(lake, bronze, load):
    pre_widening_version = bronze.version()
    assert (
        len({entry.load_id for entry in widen_field_types(bronze, WIDENED_TYPES).loads})
        == 1
    )
    assert widen_field_types(bronze, WIDENED_TYPES).version is None
    assert not load(
        page({"id": 5, "userId": 9, "coupon": {"percent": 0.5}}, run_date=DAY_3)
    ).refused

    columns = ["id", "userId", "`coupon.percent`"]
    expected = [
        (1, "7", 10.0),
        (2, "u8", 12.5),
        (3, "7", None),
        (4, None, None),
        (5, "9", 0.5),
    ]
    assert rows(bronze.read(), *columns) == multiset(*expected)
    assert bronze.read().filter("id = 2").first().products == [
        (1, 1.0, None),
        None,
        (2, 1.5, None),
    ]
    assert rows(
        bronze.read(pre_widening_version).filter("id < 3"), *columns
    ) == multiset((1, 7, 10), (2, None, None))
    assert load_pending(bronze, silver_table(lake)).refused == {"quantity_overflow": 1}


def test_widening_rejects_narrower_types_and_unknown_paths(bronze):
    for target_types in (
        {"userId": IntegerType()},
        {"discount": LongType()},
        {"nothing": StringType()},
    ):
        with pytest.raises(SchemaError):
            widen_field_types(bronze, target_types)


def test_erasure_and_restore_apply_to_pre_widening_versions(spark, bronze):
    pre_widening_version = bronze.version()
    bronze.stage(bronze.read())
    widen_field_types(bronze, WIDENED_TYPES)
    assert not erase_customers(
        bronze, "userId", make_df(spark, "customer_id long", (7,))
    ).left_to_delete
    assert set(values(bronze.scan_storage(), "id")) == {2, 4}
    assert rows(bronze.read(pre_widening_version), "id", "userId") == multiset(
        (2, None), (4, None)
    )

    restore_table(bronze, pre_widening_version)
    assert rows(bronze.read(), "id", "userId") == multiset((2, None), (4, None))
