"""Tests for flattening structs, exploding orders into lines and conforming to a schema."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, ArithmeticException

from tests.builders import (
    BARCODE,
    DAY_1,
    DAY_2,
    multiset,
    make_df,
    item,
    orders,
    rows,
    values,
)
from tierflow.errors import SchemaError
from tierflow.operators.conform import conform_schema
from tierflow.operators.lines import (
    explode_order_items_outer,
    build_order_lines,
    get_rejected_items,
)
from tierflow.operators.nested import flatten_structs, with_ingest_date
from tierflow.schemas import ORDER_LINE_SCHEMA, ORDER_RECORD_SCHEMA, BRONZE_POST_SCHEMA


def test_flattens_structs_and_preserves_arrays(spark):
    nested_df = spark.sql(
        "SELECT 1 id, struct('a' name, struct(3 nation) geo) buyer, array(struct(1 n)) tags, struct() meta"
    )
    flat_df = flatten_structs(nested_df)
    assert flat_df.columns == ["id", "buyer.name", "buyer.geo.nation", "tags"]
    assert flat_df.collect() == [(1, "a", 3, [(1,)])]


def test_colliding_struct_paths_fail(spark):
    with pytest.raises(SchemaError):
        flatten_structs(spark.sql("SELECT 1 `a.b`, struct(2 b) a"))


def test_ingest_date_overwrites_existing_column_and_defaults_to_today(spark):
    stale_df = make_df(spark, "ingest_date string", ("never",))
    assert rows(with_ingest_date(stale_df, DAY_2)) == multiset((DAY_2,))
    start_date = datetime.now(UTC).date()
    assert (
        start_date
        <= with_ingest_date(stale_df).first().ingest_date
        <= datetime.now(UTC).date()
    )


def test_order_lines_keep_duplicates_and_nulls_and_reject_overflow(spark):
    bronze_df = orders(
        spark,
        {"products": [item(11, 3), item(11, 3), item(12, -1)], "shipping_fee": 2.5},
        {"products": [None, item(13, None), item(14, BARCODE)]},
        {"products": []},
        {"products": None},
    )
    assert rows(
        build_order_lines(bronze_df, 2.0),
        "order_id",
        "product_id",
        "quantity",
        "total_amount",
        "shipping_fee",
    ) == multiset(
        ("1", "11", 3, 6.0, 2.5),
        ("1", "11", 3, 6.0, 2.5),
        ("1", "12", -1, -2.0, 2.5),
        ("2", None, None, None, None),
        ("2", "13", None, None, None),
    )
    assert values(get_rejected_items(bronze_df), "quantity") == [BARCODE]


def test_missing_fee_and_discount_become_typed_nulls(spark):
    lines_df = build_order_lines(orders(spark, {}).drop("shipping_fee", "discount"))
    assert lines_df.schema.toNullable() == ORDER_LINE_SCHEMA
    assert rows(lines_df) == multiset(
        ("1", "7", "1", 1, 10.0, None, None, "2025-01-01", DAY_1)
    )


def test_map_and_struct_items_explode_to_the_same_rows(spark):
    baskets = [[item(5, 2), None], [], None]
    structs_df = orders(spark, *({"products": basket} for basket in baskets))
    maps_df = make_df(
        spark,
        "row_id long, id long, userId long, products array<map<string, long>>",
        *(
            (order_id, order_id, 7, basket)
            for order_id, basket in enumerate(baskets, 1)
        ),
    )
    assert rows(explode_order_items_outer(maps_df)) == rows(
        explode_order_items_outer(structs_df)
    )
    assert rows(
        explode_order_items_outer(maps_df),
        "row_id",
        "line_number",
        "product_id",
        "line_kind",
    ) == multiset(
        (1, 1, 5, "item"),
        (1, 2, None, "null_item"),
        (2, 0, None, "empty_array"),
        (3, 0, None, "no_array"),
    )


def test_columns_are_matched_by_name_cast_and_null_filled(spark):
    conformed_df = conform_schema(
        make_df(spark, "title string, userId long", ("t", 7)), BRONZE_POST_SCHEMA
    )
    assert conformed_df.columns == BRONZE_POST_SCHEMA.names
    assert conformed_df.collect() == [("7", None, "t", None, None)]


@pytest.mark.parametrize(
    "columns",
    ["1 AS colour", "array(struct(1L AS productId, true AS gift)) AS products"],
)
def test_rejects_fields_not_in_target_schema(spark, columns):
    with pytest.raises(SchemaError, match="no place"):
        conform_schema(spark.sql(f"SELECT {columns}"), ORDER_RECORD_SCHEMA)


def test_rejects_lossy_casts(spark):
    with pytest.raises(AnalysisException):
        conform_schema(
            make_df(spark, "quantity string", ("3",)), ORDER_LINE_SCHEMA
        ).collect()
    with pytest.raises(SchemaError, match="fractions"):
        conform_schema(make_df(spark, "quantity double", (1.5,)), ORDER_LINE_SCHEMA)
    with pytest.raises(ArithmeticException):
        conform_schema(
            make_df(spark, "quantity long", (BARCODE,)), ORDER_LINE_SCHEMA
        ).collect()
