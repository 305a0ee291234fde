"""Tests for bronze ingestion: writes, load reports and rejections. Malformed bodies are synthetic and intentional."""

import json
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    multiset,
    data_files,
    make_df,
    item,
    page,
    responses,
    rows,
    values,
)
from tierflow.errors import DataQualityError
from tierflow.operators.versions import REPLACE
from tierflow.plans.ingest.bronze import ORDERS, Feed, load_bronze, read_deliveries
from tierflow.plans.ingest.fixed_schema import (
    load_conforming_records,
    load_text_records,
)
from tierflow.plans.ingest.normalize import normalize_feeds
from tierflow.plans.ingest.relational import import_orders, nest_orders
from tierflow.plans.marts.sales import order_totals
from tierflow.schemas import ORDER_RECORD_SCHEMA, RESCUED_COLUMN, BRONZE_POST_SCHEMA


@pytest.fixture
def bronze(lake):
    return lake.table("bronze_orders")


@pytest.fixture
def load(spark, lake, bronze):
    def load_pages(*pages, feed=ORDERS, **options):
        return load_bronze(
            responses(spark, *pages), feed, bronze, lake.landing_zone, **options
        )

    return load_pages


def test_load_stores_undeclared_fields_and_reports_rejections(
    spark, lake, bronze, load
):
    ok_page = page(
        {
            "id": 1,
            "coupon": {"code": "X"},
            "discount": "ten",
            "ingest_date": "1999-01-01",
        }
    )
    report = load(
        ok_page,
        {**ok_page, "response_id": 1, "request_id": 1},
        {"status": 500},
        {"body": "[{"},
    )

    assert rows(
        bronze.read(), "id", "`coupon.code`", "discount", "ingest_date"
    ) == multiset((1, "X", None, DAY_1))
    assert report.refused == {
        "http_error": 1,
        "invalid_json": 1,
        "mistyped discount": 1,
    }
    assert (report.version, report.row_count) == (bronze.version(), 1)
    landed_df = spark.read.option("recursiveFileLookup", True).parquet(
        lake.landing_zone
    )
    assert values(landed_df, "body") == sorted([ok_page["body"], "[]", "[{"])


@pytest.mark.parametrize(
    "bad", [{"status": 404}, {"body": "<html>"}, page({"discount": "ten"})]
)
def test_strict_mode_commits_nothing_on_invalid_input(bronze, load, bad):
    with pytest.raises(DataQualityError):
        load(page({"id": 1}), bad, strict=True)
    assert bronze.version() is None


def test_schema_evolves_per_day_without_rewriting_existing_data(bronze, load):
    load(page({"id": 1, "percent": 5, "note": None, "products": [item()]}))
    files_before = data_files(bronze)
    report = load(
        page(
            {"id": 2, "percent": 2.5, "products": [{**item(), "giftWrap": True}]},
            run_date=DAY_2,
        ),
        page({"id": 3, "note": "hi"}, run_date=DAY_3),
    )

    stored_df = bronze.read().select(
        "id", "percent", "note", F.get("products.giftWrap", 0)
    )
    assert rows(stored_df) == multiset(
        (1, 5, None, None), (2, None, None, True), (3, None, "hi", None)
    )
    assert report.refused == {"mistyped percent": 1}
    assert data_files(bronze, DAY_1) == files_before
    fields = [
        json.loads(entry.schema_json).keys() & {"note", "products[].giftWrap"}
        for entry in bronze.all_loads()
    ]
    assert fields == [set(), {"products[].giftWrap"}, {"note", "products[].giftWrap"}]


def test_replace_mode_overwrites_only_selected_run_dates(bronze, load):
    load(page({"id": 1}), page({"id": 2}, run_date=DAY_2))
    load(
        page({"id": 3}),
        page({"id": 4}, run_date=DAY_2),
        run_dates=[DAY_2],
        mode=REPLACE,
    )
    assert values(bronze.read(), "id") == [1, 4]


def test_replace_mode_keeps_partition_on_outage_and_clears_it_on_empty_response(
    bronze, load
):
    load(page({"id": 1}), page({"id": 2}, run_date=DAY_2))
    load({"status": 503}, page(run_date=DAY_2), run_dates=[DAY_1, DAY_2], mode=REPLACE)
    assert values(bronze.read(), "id") == [1]


def test_envelope_record_array_is_configurable(bronze, load):
    envelope = {"carts": [{"id": 1, "box": {"kg": 2}}, 5], "rows": [{"id": 9}]}
    load(
        {"body": json.dumps(envelope)},
        page(envelope),
        feed=Feed("orders", record_array="carts"),
    )
    assert rows(bronze.read(), "position", "id", "`box.kg`") == multiset((0, 1, 2))


def test_text_records_load_atomically_per_response(spark, lake):
    posts = lake.table("bronze_posts", BRONZE_POST_SCHEMA)
    pages = [
        page({"userId": 7, "title": ""}, {"id": "x"}),
        page({"id": 1}, {"id": 2.0}),
        page({"id": 1}, None),
    ]
    report = load_text_records(
        responses(spark, *pages), "orders", posts, lake.landing_zone
    )
    assert rows(posts.read()) == multiset(
        ("7", None, "", None, DAY_1), (None, "x", None, None, DAY_1)
    )
    assert report.refused == {"schema_mismatch": 2}


def test_rejected_records_are_quarantined_with_their_json(spark, lake, bronze):
    quarantine = lake.table("refused")
    invalid = {"id": 2, "products": [{"quantity": 1.0}]}
    report = load_conforming_records(
        responses(spark, page({"id": 1}, invalid)),
        "orders",
        ORDER_RECORD_SCHEMA,
        bronze,
        quarantine,
    )
    assert rows(bronze.read(), *ORDER_RECORD_SCHEMA.names) == multiset(
        (1, None, None, None, None, None)
    )
    assert [
        (row.path, json.loads(row.json)) for row in quarantine.read().collect()
    ] == [("products[].quantity", invalid)]
    assert report.refused == {"records": 1}


def test_child_tables_reference_parents_and_preserve_all_scalars(spark, lake):
    record = {
        "id": 1,
        "ship": {
            "to": "x",
            "parcels": [{"size": 3, "scans": [7, None]}, {"size": "XL"}],
        },
    }
    tables = {
        link.table.name: link.table.read()
        for link in normalize_feeds(responses(spark, page(record)), lake)
    }
    assert {name: rows(df) for name, df in tables.items()} == {
        "orders": multiset(("1/0", 1, "x")),
        "orders.ship.parcels[]": multiset(
            ("1/0/0", "1/0", 0, "3"), ("1/0/1", "1/0", 1, "XL")
        ),
        "orders.ship.parcels[].scans[]": multiset(
            ("1/0/0/0", "1/0/0", 0, 7), ("1/0/0/1", "1/0/0", 1, None)
        ),
    }


def test_large_order_is_imported_as_single_record_readable_by_marts(
    spark, lake, bronze
):
    headers_df = make_df(spark, "id long, userId long", (1, 7), (2, 8), (3, 9))
    lines_df = spark.range(25_002).selectExpr(
        "if(id < 2, 2L, 1L) AS id", "5L AS productId", "1L AS quantity"
    )
    assert (
        import_orders(
            nest_orders(headers_df, lines_df), bronze, lake.landing_zone, DAY_1
        ).row_count
        == 3
    )
    assert rows(
        order_totals(read_deliveries(bronze)), "order_id", "line_count"
    ) == multiset((1, 25_000), (2, 2), (3, 0))


@pytest.mark.parametrize(
    "value",
    ['"' + "x" * 20_000_001 + '"', "1" * 1200, "[" * 1100 + "]" * 1100],
    ids=len,
)
def test_valid_json_over_parser_limits_raises_but_truncated_json_is_rejected(
    bronze, load, value
):
    body = f'{{"id": 1, "note": {value}}}'
    with pytest.raises(PySparkException, match="response 1 is valid JSON"):
        load({"body": body})
    assert bronze.version() is None
    assert load({"body": body[:-1]}).refused == {"invalid_json": 1}


def test_load_uses_no_python_udfs_and_does_not_shuffle_unique_bodies(spark, load):
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.sparkContext.setJobDescription("a clean load")
    load(page({"id": 1, "products": [item()]}), page({"id": 2, "tags": ["new"]}))
    spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()

    recent_executions = status_store.executionsList(
        max(status_store.executionsCount() - 20, 0), 20
    )
    executions = (
        recent_executions.apply(index) for index in range(recent_executions.size())
    )
    plans = "".join(
        run.physicalPlanDescription()
        for run in executions
        if run.description() == "a clean load"
    )
    assert "parseJson" in plans and "Python" not in plans
    assert not re.search(r"\) Exchange\nInput .*(body|document|record)#", plans)


def test_only_records_with_type_mismatches_are_rescued(bronze, load):
    invalid = {"id": 2, "products": [item(), {"quantity": 1.5}]}
    assert load(page({"id": 1}, invalid)).refused == {"mistyped products[].quantity": 1}
    assert [
        text and json.loads(text) for text in values(bronze.read(), RESCUED_COLUMN)
    ] == [None, invalid]
