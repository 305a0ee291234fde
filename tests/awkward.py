"""Generators for small input tables that cover many edge cases.

All data is synthetic. The truncated and incorrectly typed JSON is intentional.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tierflow.schemas import (
    REQUEST_SCHEMA,
    RESPONSE_SCHEMA,
    BRONZE_ORDER_SCHEMA,
    BRONZE_POST_SCHEMA,
    build_schema,
)

NAN, INFINITY = float("nan"), float("inf")
LOAD_DAYS = [
    date(2025, *month_day)
    for month_day in [(1, 5), (2, 1), (2, 14), (3, 1), (3, 15), (3, 20)]
]
RUN_DATES = [date(2025, 3, 20), date(2025, 4, 1), date(2025, 4, 2)]
COMMIT_TIMES = [
    datetime(2025, *month_day)
    for month_day in [(1, 9), (2, 15), (3, 1), (3, 15), (4, 1)]
]
ORDER_DATES = [
    *(
        "2025-01-05",
        "2025-01-06T23:59:59-08:00",
        "2025-01-12",
        "2025-01-13 x",
        "2025-03-11",
        "2025-03-31",
    ),
    *("2024-02-29", "2025-02-29", "2025-1-5", " 2025-01-05", "05/01/2025", "", None),
    *("0000-00-00", "1500-03-01", "2099-01-01"),
]
QUANTITIES = [
    1,
    1,
    1,
    1,
    2,
    2,
    3,
    3,
    5,
    0,
    -2,
    None,
    2**31 - 1,
    2**31,
    -(2**31),
    -(2**31) - 1,
]
AMOUNTS = [0.0, -0.0, 2.5, 0.1, 4.75, -3.0, None, None, NAN, INFINITY]
TEXTS = [
    "",
    " padded ",
    "Åsa \N{PACKAGE}",
    'quote " and \\',
    "two\nlines",
    "7",
    "NaN",
    "null",
    '{"id": 1}',
]
MALFORMED_BODIES = [
    None,
    "",
    " \t\r\n",
    "<html>",
    '[{"id": 1}',
    '{"id": 1} x',
    '[{"id": 1}]]',
    "1, 2",
    '"text"',
    "null",
    "7",
]

LONG = LongType()
TEXT = StringType()
DOUBLE = DoubleType()
DAY = DateType()
TIME = TimestampNTZType()
SCHEMAS = {
    "bronze_orders": BRONZE_ORDER_SCHEMA,
    "bronze_posts": BRONZE_POST_SCHEMA,
    "api_requests": REQUEST_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    "load_log": build_schema(
        load_id=LONG,
        table_name=TEXT,
        ingest_date=DAY,
        mode=TEXT,
        source_load_id=LONG,
        schema_json=TEXT,
        committed_at=TIME,
    ),
    "product_catalog": build_schema(
        entry_id=LONG,
        product_id=TEXT,
        title=TEXT,
        category=TEXT,
        price=DOUBLE,
        valid_from=DAY,
    ),
    "erasure_requests": build_schema(
        ticket_id=LONG, customer_id=LONG, requested_at=TIME
    ),
    "orders": build_schema(o_orderkey=LONG, o_custkey=LONG, o_orderdate=TIME),
    "lineitem": build_schema(l_orderkey=LONG, l_partkey=LONG, l_quantity=DOUBLE),
}


def write_input_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice
    product_ids = ["1", "2", "3", "4", "-5", "06", " 6", "x", None]
    categories = [" Tools", "tools ", "\tÉTÉ", "ALL", "unknown", "", None]
    catalog = [
        (
            entry_id,
            choice(product_ids),
            choice(TEXTS),
            choice(categories),
            choice(AMOUNTS),
            choice([*LOAD_DAYS, None]),
        )
        for entry_id in range(40)
    ]
    requests = [
        (
            request_id,
            choice(["orders", "Orders"]),
            choice(RUN_DATES),
            choice([1, 2, 3, 4, 6, 2**16 - 1, 2**16, 2**31 - 1]),
        )
        + (choice([None, "", *["https://shop.example/"] * 8]), datetime(2025, 4, 1))
        for request_id in range(150)
    ]
    return {
        "bronze_orders": _generate_orders(rng),
        "bronze_posts": [
            (
                choice(["1", "01", "2 ", None]),
                "5",
                choice(TEXTS),
                None,
                choice(LOAD_DAYS),
            )
            for _ in range(30)
        ],
        "api_requests": requests,
        "api_responses": _generate_responses(rng),
        "load_log": _log(rng),
        "product_catalog": catalog + catalog[:9],
        "erasure_requests": [
            (ticket_id, customer_id, COMMIT_TIMES[0])
            for ticket_id, customer_id in enumerate([1, 1, 2, None, 999])
        ],
        "orders": [
            (key, choice([1, None]), choice([None, datetime(1995, 3, 26, 23, 30)]))
            for key in range(8)
        ],
        "lineitem": [
            (
                rng.randint(2, 9),
                choice([4, None]),
                choice([1.0, 2.9, -2.9, None, NAN, INFINITY, 2.0**31, 2.0**31 - 0.5]),
            )
            for _ in range(50)
        ],
    }


def _generate_orders(rng: random.Random) -> list[tuple]:
    choice = rng.choice

    def generate_products() -> list | None:
        product_ids = choice(
            [[1, 2, 3, 4], [1, 2, 3, -5, 6, None], [20, 21], [21, 22], [22, 2**62]]
        )
        items = [
            (choice(product_ids), choice(QUANTITIES), choice([None, 9]))
            for _ in range(rng.randint(1, 6))
        ]
        return choice([None, [], [None], [None, *items], *[items] * 8])

    payloads = []
    for _ in range(400):
        order_id = choice([None, 0, -1, 2**63 - 1, *[rng.randint(1, 400)] * 12])
        new_payload = (
            order_id,
            choice([None, 1, 1, 1, *range(12)]),
            choice(ORDER_DATES),
            generate_products(),
            choice(AMOUNTS),
            choice(AMOUNTS),
        )
        payloads.append(
            choice(payloads) if payloads and rng.random() < 0.25 else new_payload
        )
    row_ids = rng.sample(range(-1000, 2**40), len(payloads))
    load_ids = [rng.randint(1, 24) for _ in payloads]
    return [
        (
            row_id,
            *payload,
            LOAD_DAYS[load_id % 6] if rng.random() < 0.97 else choice(LOAD_DAYS),
            load_id,
        )
        for row_id, payload, load_id in zip(row_ids, payloads, load_ids, strict=True)
    ]


def _log(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    schemas = [
        '{"a": "int"}',
        '{ "b":"x", "a":"long" }',
        '{"A": "int", "a": ""}',
        "{}",
        '{"a": 1}',
        '{"a": null}',
        "[]",
        "{",
    ]
    load_ids = {
        "bronze_orders": range(4, 27),
        "silver_orders": range(30, 50),
        "gold_orders": range(50, 62),
        "Other ": range(62, 70),
    }
    source_load_ids = {
        "bronze_orders": [None],
        "silver_orders": range(30),
        "gold_orders": range(25, 55),
        "Other ": range(58, 70),
    }
    return [
        (
            load_id,
            table,
            LOAD_DAYS[load_id % 6],
            choice(["append", "append", "replace"]),
        )
        + (
            choice([None, *source_load_ids[table]]),
            choice(schemas),
            choice(COMMIT_TIMES),
        )
        for table in load_ids
        for load_id in load_ids[table]
    ]


def _generate_responses(rng: random.Random) -> list[tuple]:
    choice = rng.choice

    def generate_record(**field_options: list) -> dict:
        fields = [
            (name, choice(options))
            for name, options in field_options.items()
            if rng.random() < 0.8
        ]
        return dict(rng.sample(fields, len(fields)))

    def generate_int_cases() -> list:
        return [
            *[rng.randint(1, 400)] * 12,
            -(2**63),
            2**63,
            2.0,
            1.5,
            1e21,
            "3",
            True,
            None,
            [1],
        ]

    def generate_order() -> dict:
        items = [
            generate_record(
                productId=generate_int_cases(),
                quantity=[*QUANTITIES, "3", 1.0],
                supplierId=[9],
            )
            for _ in range(3)
        ]
        known_fields = generate_record(
            id=generate_int_cases(),
            userId=generate_int_cases(),
            date=[*ORDER_DATES, 20250105],
            products=[
                *[items] * 6,
                [],
                None,
                "none",
                [None, 5, [], *items],
                [{**items[0], "giftWrap": choice([True, False])}],
            ],
            shipping_fee=[2, 2.5, 0.1, 1e-7, 10**25, "4.50", None],
            discount=[0, 0, 1.25, "ten"],
        )
        extra_fields = generate_record(
            buyer=[
                {
                    "name": choice(TEXTS),
                    "geo": {"nation": choice(generate_int_cases())},
                },
                {},
                None,
                "anonymous",
            ],
            ID=[5],
            position=["left"],
            ingest_date=["1999-01-01"],
            grid=[[[1, 2], [], [3.5, None]], [{"cells": [{"on": True}]}], 0],
            meta=[
                {},
                {"a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": {"i": [1]}}}}}}}}},
            ],
        )
        return {
            **known_fields,
            **dict(list(extra_fields.items())[: choice([0, 0, 1, 3])]),
        }

    def generate_post() -> dict:
        fields = generate_record(
            userId=[7, -7, "007", None],
            id=[1, 2**63 - 1],
            title=TEXTS,
            body=[*TEXTS, None],
        )
        return {
            **fields,
            **choice(
                [
                    *[{}] * 20,
                    {"id": 1.0},
                    {"id": 2**63},
                    {"Title": "x"},
                    {"x": None},
                    {"title": []},
                ]
            ),
        }

    def generate_product_page() -> dict:
        box_options = [
            {
                "grams": choice(generate_int_cases()),
                "cm": {"width": choice([3, 2.5, "3"])},
            },
            {"cm": 4},
            None,
        ]
        product = generate_record(
            productId=generate_int_cases(),
            title=[*TEXTS, 5],
            category=TEXTS,
            price=[3, 2.5, "2"],
            box=box_options,
            page=[0],
        )
        return generate_record(
            page=generate_int_cases(),
            rows=[*[[product, None, "x", product, {}]] * 4, [], product],
        )

    responses = []
    for response_id in range(220):
        feed, factory = choice(
            [
                ("orders", generate_order),
                ("orders", generate_order),
                ("posts", generate_post),
                ("products", generate_product_page),
            ]
        )
        payloads = [
            factory(),
            factory(),
            [factory() for _ in range(3)],
            [factory()],
            [None, factory(), "x", [factory()]],
            [],
            {},
        ]
        valid_json = json.dumps(
            choice(payloads),
            ensure_ascii=choice([True, False]),
            indent=choice([None, 1]),
        )
        request_fields = (
            rng.randint(0, 160),
            feed,
            choice(RUN_DATES),
            "https://shop.example/",
            choice([1, 1, 2, 3, 4]),
        )
        fetched_at = datetime(2025, 4, 1) + timedelta(
            seconds=choice([-1, 0, 5, 600, 601, 899, 900, 90_000])
        )
        response_fields = (
            choice([None, 5, 80]),
            choice([*[200] * 9, 204, 399, 400, 503, None]),
        )
        responses.append(
            (
                response_id,
                *request_fields,
                fetched_at,
                *response_fields,
                choice([choice(MALFORMED_BODIES), *[f" {valid_json}\n"] * 4]),
            )
        )
    return responses + rng.choices(responses, k=60)
