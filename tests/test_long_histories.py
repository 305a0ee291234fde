"""Tests that table history reports return the same rows whether or not the history is split into blocks."""

import json
import random
from datetime import timedelta
from functools import partial

import pytest

from tests.builders import DAY_1, NOON, make_df, get_executed_plan, rows
from tierflow.operators.versions import APPEND, REPLACE
from tierflow.plans.history import load_history, schema_history
from tierflow.sources.load_log import LOG_SCHEMA, Load


@pytest.fixture(scope="module")
def loads():
    """Generate loads of one to three partitions each, in commit order, with tied timestamps and schema drift."""
    rng, entries = random.Random(3), []
    for load_id in range(400):
        common_fields = {
            "mode": rng.choice([APPEND, APPEND, REPLACE]),
            "committed_at": NOON + timedelta(minutes=load_id // 3),
            "schema_json": json.dumps(
                {name: rng.choice(["int", "string"]) for name in rng.sample("abcd", 3)}
            ),
        }
        for day in (
            DAY_1 + timedelta(offset)
            for offset in rng.sample(range(20), rng.randint(1, 3))
        ):
            entries.append(
                Load(
                    load_id,
                    "orders",
                    str(day),
                    day,
                    row_count=rng.randrange(50),
                    **common_fields
                )
            )
    return entries


@pytest.fixture(scope="module")
def log(spark, loads):
    return make_df(
        spark,
        LOG_SCHEMA,
        *([getattr(load, name) for name in LOG_SCHEMA.names] for load in loads)
    )


def test_long_history_reports_versions_and_total_rows(log, loads):
    partition_counts, expected = {}, {}
    for load in loads:
        partition_counts[load.partition] = load.row_count + (
            partition_counts.get(load.partition, 0) if load.mode == APPEND else 0
        )
        expected[load.load_id] = (
            load.load_id,
            load.load_id + 1,
            sum(partition_counts.values()),
        )
    actual = rows(
        load_history(log, "orders", hot_rows=10), "load_id", "version", "total_rows"
    )
    assert sorted(actual.elements()) == [expected[load.load_id] for load in loads]


@pytest.mark.parametrize(
    "report", [partial(load_history, table_name="orders"), schema_history]
)
def test_splitting_into_blocks_preserves_results(log, report):
    unsplit_df = report(log)
    split_df = report(log, hot_rows=10)
    assert "_block" in get_executed_plan(
        split_df
    ) and "_block" not in get_executed_plan(unsplit_df)
    assert rows(split_df) == rows(unsplit_df)
