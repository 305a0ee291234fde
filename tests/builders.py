"""Test data builders and helpers for inspecting results. All orders, customers and URLs are synthetic."""

import json
from collections import Counter
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierflow.operators.bounded import create_local_df
from tierflow.schemas import REQUEST_SCHEMA, RESPONSE_SCHEMA, BRONZE_ORDER_SCHEMA
from tierflow.sources.tables import Table

DAY_1 = date(2025, 1, 1)
DAY_2 = date(2025, 1, 2)
DAY_3 = date(2025, 1, 3)
NOON = datetime(2025, 1, 1, 12)
BARCODE = 4_000_000_000_001


def make_df(
    spark: SparkSession, schema: str | StructType, *records: tuple
) -> DataFrame:
    return create_local_df(
        spark,
        records,
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
    )


def item(
    product_id: int | None = 1, quantity: int | None = 1, supplier_id: int | None = None
) -> dict:
    return {"productId": product_id, "quantity": quantity, "supplierId": supplier_id}


def orders(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one bronze order per dict in ``overrides``, defaulting to single-item orders with IDs starting at 1."""
    defaults = {
        "userId": 7,
        "date": "2025-01-01",
        "products": [item()],
        "ingest_date": DAY_1,
        "load_id": 1,
    }
    return _make_df_with_defaults(
        spark, BRONZE_ORDER_SCHEMA, defaults, ["row_id", "id"], overrides
    )


def responses(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one response per dict in ``overrides``, defaulting to HTTP 200, the orders feed and IDs starting at 1."""
    defaults = {
        "feed": "orders",
        "run_date": DAY_1,
        "url": "https://shop.example/",
        "attempt": 1,
        "fetched_at": NOON,
    }
    return _make_df_with_defaults(
        spark,
        RESPONSE_SCHEMA,
        {**defaults, "status": 200, "body": "[]"},
        ["response_id", "request_id"],
        overrides,
    )


def requests(spark: SparkSession, *overrides: dict) -> DataFrame:
    defaults = {
        "feed": "orders",
        "run_date": DAY_1,
        "url": "https://shop.example/",
        "requested_at": NOON,
    }
    return _make_df_with_defaults(
        spark, REQUEST_SCHEMA, defaults, ["request_id", "page"], overrides
    )


def page(*records: object, **overrides: object) -> dict:
    """Return the overrides for a response whose body is a JSON array of ``records``."""
    return {"body": json.dumps(records), **overrides}


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows of ``df`` into an unordered multiset, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def multiset(*expected: tuple) -> Counter:
    return Counter(expected)


def values(df: DataFrame, column: str) -> list:
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def data_files(table: Table, partition: object = "") -> dict[Path, int]:
    """Return the modification time of each data file in the table, optionally filtered to one partition."""
    parquet_files = Path(table.path).rglob("*.parquet")
    return {
        file: file.stat().st_mtime_ns
        for file in parquet_files
        if f"={partition}" in str(file)
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _make_df_with_defaults(
    spark: SparkSession,
    schema: StructType,
    defaults: dict,
    sequence_columns: list[str],
    overrides: tuple,
) -> DataFrame:
    records = (
        {**defaults, **dict.fromkeys(sequence_columns, row_number), **override}
        for row_number, override in enumerate(overrides, 1)
    )
    return create_local_df(
        spark, ([row.get(name) for name in schema.names] for row in records), schema
    )
