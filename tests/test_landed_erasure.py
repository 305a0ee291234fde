"""Tests for erasing customer data from raw responses. Bodies are synthetic, and some are intentionally malformed."""

import json
import re

from tests.builders import (
    DAY_2,
    multiset,
    data_files,
    make_df,
    page,
    responses,
    rows,
    values,
)
from tests.compare import run_sql
from tierflow.plans.ingest.bronze import ORDERS, load_bronze
from tierflow.plans.upkeep.landed_erasure import erase_landed_responses
from tierflow.queries import upkeep
from tierflow.sources.landing import landed_responses

ERASURE_CASES = {
    '[{"userId": 7}, null, "a\\"b", 2.0, [{"userId": 7}], {"userId": 7.0, "x": 1e2}, {"userId": "7"}]': (
        '[null,"a\\"b",2.0,[{"userId": 7}],{"userId": 7.0, "x": 1e2}]'
    ),
    '{"userId": 7, "id": 1}': "[]",
    '[{"id": 1, "userId" : "7", "da': None,
    '[{"userId": 7': None,
    '[{"userId": 71': '[{"userId": 71',
    ' [ {"userId": "07", "id": 5} ] ': ' [ {"userId": "07", "id": 5} ] ',
    None: None,
}


def test_erasure_removes_only_matching_records_and_rewrites_only_affected_partitions(
    spark, lake
):
    zone = landed_responses(spark, lake.landing_zone)
    erasure_df = make_df(spark, "customer_id long", (7,), (7,), (None,))
    raw_df = responses(
        spark,
        *({"body": body} for body in ERASURE_CASES),
        page({"id": 9, "userId": 8}, run_date=DAY_2),
    )
    zone.append(raw_df.union(raw_df))
    zone.stage(raw_df)
    files_before = data_files(zone, DAY_2)

    report = erase_landed_responses(zone, erasure_df)
    assert rows(report.changed) == multiset(
        (1, "rewritten"), (2, "rewritten"), (3, "blanked"), (4, "blanked")
    )
    stored_df = zone.scan_storage().filter(f"run_date < '{DAY_2}'")
    assert rows(stored_df, "response_id", "body") == multiset(
        *2 * list(enumerate(ERASURE_CASES.values(), 1))
    )
    assert data_files(zone, DAY_2) == files_before

    files_before = data_files(zone)
    bronze = lake.table("bronze_orders")
    assert erase_landed_responses(zone, erasure_df).changed.isEmpty()
    load_bronze(zone.read(), ORDERS, bronze, lake.landing_zone)
    assert values(bronze.read(), "id") == [None, 5, 9]
    assert data_files(zone) == files_before


def test_erasure_query_matches_python_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    erasure_ids = set(
        run_sql("SELECT customer_id::VARCHAR FROM erasure_requests", data_dir)[0]
        .drop_null()
        .to_pylist()
    )

    def apply_erasure(body):
        try:
            document = json.loads(body or "")
        except ValueError:
            user_ids = set(re.findall(r'"userId"\s*:\s*"?(-?\d+)', body or ""))
            return (
                ("blanked", 0, 0, None)
                if user_ids & erasure_ids
                else ("kept", 0, 0, body)
            )
        elements = document if isinstance(document, list) else [document]
        retained = [
            x
            for x in elements
            if not (isinstance(x, dict) and str(x.get("userId")) in erasure_ids)
        ]
        record_counts = [
            sum(isinstance(x, dict) for x in items) for items in (elements, retained)
        ]
        return (
            ("kept", *record_counts, body)
            if retained == elements
            else ("rewritten", *record_counts, retained)
        )

    response_rows = run_sql(
        "SELECT DISTINCT response_id, body FROM api_responses", data_dir
    ).to_pylist()
    result = {
        row.response_id: (
            *row[3:6],
            json.loads(row.body) if row.action == "rewritten" else row.body,
        )
        for row in upkeep.erase_landed_responses(spark, data_dir).collect()
    }
    assert result == {
        row["response_id"]: apply_erasure(row["body"]) for row in response_rows
    }
    assert any(action == "rewritten" for action, *_ in result.values())
