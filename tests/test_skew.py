"""Compare skew-handling code paths, triggered by low thresholds, with their standard equivalents."""

import bisect
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables, write_input_tables
from tests.builders import make_df, get_executed_plan, rows, values
from tests.compare import assert_same_table, run_sql
from tierflow.errors import LimitExceededError
from tierflow.functions.columns import bucket_index
from tierflow.functions.orders import product_count
from tierflow.operators.bounded import collect_bounded, semi_join
from tierflow.operators.skew import (
    find_hot_keys,
    hot_key_blocks,
    join_lookup,
    scan_in_order,
)
from tierflow.plans.marts.customers import customer_order_sequence
from tierflow.plans.upkeep.current_orders import order_versions
from tierflow.queries.marts import ORDER_SEQUENCES_SQL
from tierflow.queries.upkeep import ORDER_VERSIONS_SQL
from tierflow.queries.workspace import read_orders

HOT_KEY = 0


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: about half share one key, and positions are very unevenly distributed."""
    rng = random.Random(3)
    positions = [*range(150), *rng.sample(range(1000, 2**52), 150)]
    keys = [HOT_KEY] * 20 + [None, *range(1, 20)]
    records = (
        (rng.choice(keys), position, rng.choice([None, 1, 5])) for position in positions
    )
    return make_df(spark, "key long, position long, value long", *records)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, events, how):
    lookup_df = make_df(
        spark,
        "key long, name string",
        (HOT_KEY, "a"),
        (HOT_KEY, "b"),
        (1, None),
        (None, "c"),
        (99, "d"),
    )
    salted_df = join_lookup(
        events, lookup_df, ["key"], how, broadcast_bytes=0, hot_rows=50
    )
    assert "_salt" in get_executed_plan(
        salted_df
    ) and "Broadcast" not in get_executed_plan(salted_df)
    assert rows(salted_df) == rows(events.join(lookup_df, "key", how))


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, events):
    def get_join_plan(text):
        return get_executed_plan(
            join_lookup(
                events,
                make_df(spark, "key long, name string", (1, text)),
                ["key"],
                broadcast_bytes=500,
            )
        )

    assert "BroadcastHashJoin" in get_join_plan("short")
    assert "SortMergeJoin" in get_join_plan("long" * 500)


def test_only_hot_keys_are_split_into_balanced_blocks(events):
    assert find_hot_keys(events, ["key"], hot_rows=1000) is None
    blocks_df = events.withColumn(
        "block", hot_key_blocks(events, ["key"], ["position"], hot_rows=50)
    )
    block_sizes = (
        blocks_df.filter(F.col("block").isNotNull())
        .groupBy("key", "block")
        .count()
        .collect()
    )
    assert {row.key for row in block_sizes} == {HOT_KEY}
    assert max(row["count"] for row in block_sizes) <= 10


def test_blockwise_scan_matches_window_functions(events):
    keyed_df = events.filter("key IS NOT NULL")
    value_col = F.col("value")
    actual_df = scan_in_order(
        keyed_df,
        ["key"],
        ["position"],
        hot_key_blocks(keyed_df, ["key"], ["position"], hot_rows=50),
        running={"so_far": value_col},
        totals={"overall": value_col},
        previous={"before": value_col},
        following={"after": value_col},
    )
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("position")
    value_or_zero = F.coalesce(value_col, F.lit(0))
    expected_cols = [
        F.sum(value_or_zero).over(ordered_window),
        F.sum(value_or_zero).over(key_window),
        F.lag(value_col).over(ordered_window),
        F.lead(value_col).over(ordered_window),
    ]
    assert rows(actual_df) == rows(keyed_df.select("*", *expected_cols))


def test_order_versions_match_sql_when_hot_keys_are_split(spark, awkward_dir):
    expected = run_sql(ORDER_VERSIONS_SQL, awkward_dir)
    versions_df = order_versions(read_orders(spark, awkward_dir), hot_rows=2).select(
        "*", product_count()
    )
    assert "_block" in get_executed_plan(versions_df)
    assert_same_table(versions_df.select(expected.column_names), expected)


def test_order_sequence_matches_sql_when_hot_keys_are_split(spark, awkward_dir):
    sequence_df = customer_order_sequence(read_orders(spark, awkward_dir), hot_rows=30)
    assert "_block" in get_executed_plan(sequence_df)
    assert_same_table(sequence_df, run_sql(ORDER_SEQUENCES_SQL, awkward_dir))


def test_bucket_index_matches_bisect(spark):
    cases = [
        (value, list(range(0, 2 * size, 2)))
        for size in range(18)
        for value in range(-1, 2 * size + 1)
    ]
    buckets_df = make_df(
        spark, "value int, bounds array<int>", *cases, (1, None)
    ).select(bucket_index(F.col("value"), F.col("bounds")))
    assert [bucket for (bucket,) in buckets_df.collect()] == [
        *(bisect.bisect(bounds, value) for value, bounds in cases),
        0,
    ]


def test_semi_join_falls_back_to_join_above_inline_limit(spark, events):
    keys_df = make_df(spark, "position long", (1,), (2,), (2,), (3,))
    inlined_df = semi_join(events, keys_df, "position")
    joined_df = semi_join(events, keys_df, "position", bound=2)
    assert "Join" not in get_executed_plan(inlined_df) and "Join" in get_executed_plan(
        joined_df
    )
    assert rows(inlined_df) == rows(joined_df)
    assert values(joined_df, "position") == [1, 2, 3]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "things", bound=3)) == 3
    with pytest.raises(LimitExceededError, match="things"):
        collect_bounded(spark.range(4), "things", bound=3)
