"""Tests for merges by key: scan and shuffle costs, and edge-case rows. All orders are synthetic."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    BARCODE,
    DAY_1,
    DAY_2,
    multiset,
    item,
    orders,
    page,
    responses,
    rows,
)
from tests.costs import collect_job_metrics, generate_orders
from tests.test_streaming import run_with_replayed_batch
from tierflow.operators.conform import with_missing_columns
from tierflow.plans.upkeep.current_orders import (
    current_lines_table,
    current_orders_table,
    merge_order_lines,
    seed_current_orders,
    upsert_orders,
)
from tierflow.schemas import BRONZE_ORDER_SCHEMA
from tierflow.session import default_settings
from tierflow.sources.merging import DELETED_COLUMN, MergedTable
from tierflow.streaming.orders import open_orders, start_open_orders
from tierflow.streaming.replay import Replay, run_replays
from tierflow.streaming.runner import read_parquet_stream

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
NO_BROADCAST_CONF = {BROADCAST_THRESHOLD_KEY: -1}


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["few changes", "many changes"])
def either_plan(spark, request):
    with default_settings(spark, request.param):
        yield


def test_initial_merge_writes_lines_in_one_pass(spark, lake):
    metrics = collect_job_metrics(
        spark,
        lambda: merge_order_lines(
            generate_orders(spark, 2_000), current_lines_table(lake)
        ),
    )
    assert metrics.stages_using_a_cache == 0
    assert metrics.scanned_rows == 2_000
    assert metrics.shuffled_rows == 2_000 + 3 * 2_000


def test_large_merge_scans_changes_once(spark, lake, tmp_path):
    lines_table = current_lines_table(lake)
    merge_order_lines(orders(spark, {}), lines_table)
    generate_orders(spark, 2_000).write.parquet(f"{tmp_path}/changes")
    changes_df = spark.read.parquet(f"{tmp_path}/changes")
    with default_settings(spark, NO_BROADCAST_CONF):
        assert (
            collect_job_metrics(
                spark, lambda: merge_order_lines(changes_df, lines_table)
            ).scanned_rows
            < 2_100
        )
    assert lines_table.read().count() == 1 + 3 * 2_000


def test_small_merge_does_not_shuffle_all_target_keys(spark, lake):
    lines_table = current_lines_table(lake)
    merge_order_lines(generate_orders(spark, 2_000), lines_table)
    assert (
        collect_job_metrics(
            spark, lambda: merge_order_lines(orders(spark, {}), lines_table)
        ).shuffled_rows
        < 20
    )


def test_order_without_lines_writes_one_tombstone(spark, lake, either_plan):
    lines_table = current_lines_table(lake)
    invalid_item = item(quantity=BARCODE)
    baskets = [
        None,
        [],
        [invalid_item, invalid_item],
        [None],
        [invalid_item, item(2, None), item(3), item(3)],
    ]
    expected = [
        ("4", 1, None, None),
        ("5", 2, "2", None),
        ("5", 3, "3", 1),
        ("5", 4, "3", 1),
    ]

    for first_row_id, day in ((10, DAY_1), (20, DAY_2)):
        records = [
            {"row_id": first_row_id + n, "products": basket, "ingest_date": day}
            for n, basket in enumerate(baskets)
        ]
        changes_df = orders(
            spark,
            *records,
            {"id": None, "row_id": 99},
            {"id": 1, "row_id": first_row_id - 1},
        )
        merge_order_lines(changes_df.union(changes_df), lines_table)

        assert rows(
            lines_table.read(), "order_id", "line_number", "product_id", "quantity"
        ) == multiset(*expected)
        tombstones_df = (
            lines_table.table.read().filter(DELETED_COLUMN).drop(DELETED_COLUMN)
        )
        populated_columns = ["order_id", "row_id", "ingest_date"]
        assert rows(tombstones_df, *populated_columns) == multiset(
            *((str(n + 1), first_row_id + n, day) for n in range(3))
        )
        assert tombstones_df.drop(*populated_columns).dropna("all").isEmpty()


def test_empty_merge_creates_table_then_is_a_noop(spark, lake, either_plan):
    lines_table = current_lines_table(lake)
    assert merge_order_lines(orders(spark), lines_table).version is not None
    assert merge_order_lines(orders(spark, {"id": None}), lines_table).version is None
    assert lines_table.table.read().isEmpty()


def test_change_that_produces_no_rows_deletes_its_key(spark, lake, either_plan):
    target = MergedTable(lake.table("orders"), key="id", version="row_id")
    for changes_df in (
        orders(spark, {}, {"userId": None}, {}),
        orders(spark, {"row_id": 9, "userId": None}),
    ):
        target.merge(
            changes_df,
            lambda df: df.filter(F.col("userId").isNotNull()).drop("previous"),
        )
    assert rows(target.table.read(), "id", "row_id", DELETED_COLUMN) == multiset(
        (1, 9, True), (2, 2, True), (3, 3, False)
    )


def test_seeding_deduplicates_orders_once(spark, lake):
    metrics = collect_job_metrics(
        spark,
        lambda: seed_current_orders(
            generate_orders(spark, 2_000), current_orders_table(lake)
        ),
    )
    assert metrics.stages_using_a_cache == 0
    # A single aggregation has two operators: partial before the shuffle and final after it.
    assert metrics.operators["SortAggregate"] == 2


def test_small_file_with_many_records_is_treated_as_a_large_upsert(
    spark, lake, tmp_path
):
    current_table = current_orders_table(lake)
    seed_current_orders(orders(spark, {"id": -1}), current_table)
    responses(spark, page(*({"id": n} for n in range(5_000)))).write.parquet(
        f"{tmp_path}/fetched"
    )
    responses_df = spark.read.parquet(f"{tmp_path}/fetched")
    with default_settings(spark, {BROADCAST_THRESHOLD_KEY: "10k"}):
        metrics = collect_job_metrics(
            spark,
            lambda: upsert_orders(
                responses_df, current_table, lake.table("without_id")
            ),
        )
    assert metrics.shuffled_rows < 2 * 5_000 + 100
    assert current_table.read().count() == 1 + 5_000


def test_upsert_handles_duplicates_and_nulls(spark, lake, either_plan):
    current_table = current_orders_table(lake)
    missing_id_table = lake.table("without_id")
    seed_df = orders(
        spark, {}, {"id": 1, "userId": None, "products": None}, {}, {"id": None}
    )
    seed_current_orders(seed_df.union(seed_df), current_table)
    order_page = page(
        {"id": 3, "userId": 1},
        {"id": 3, "products": []},
        {"id": 5},
        {"id": None},
        {},
        None,
        run_date=DAY_2,
    )
    responses_df = responses(spark, order_page, {"body": None}, {"body": ""}, page())
    assert upsert_orders(
        responses_df.union(responses_df), current_table, missing_id_table
    ).refused == {"missing_id": 2}
    seed_current_orders(
        orders(spark, {}, {"id": 3}, {"id": 6}, {"id": 6, "userId": 9}), current_table
    )

    expected = multiset(
        (1, None, "stored"),
        (3, None, "updated"),
        (5, None, "inserted"),
        (6, 9, "stored"),
    )
    assert rows(current_table.read(), "id", "userId", "origin") == expected
    assert rows(missing_id_table.read(), "position") == multiset((3,), (4,))


def test_large_order_batches_are_not_cached_or_self_joined(spark, lake):
    start_query = partial(start_open_orders, lake=lake)
    replay = Replay([generate_orders(spark, 1_000)], BRONZE_ORDER_SCHEMA)
    with default_settings(spark, NO_BROADCAST_CONF):
        assert (
            collect_job_metrics(
                spark, lambda: run_replays(start_query, replay)
            ).stages_using_a_cache
            == 0
        )
        replay.waiting.append(generate_orders(spark, 2_000))
        # The batch's new rows are scanned twice: once to find their date partitions and once to write them.
        assert (
            collect_job_metrics(
                spark, lambda: run_replays(start_query, replay)
            ).operators["InMemoryTableScan"]
            == 2
        )
    assert open_orders(lake).read().count() == 2_000


@pytest.mark.parametrize("has_size", [True, False])
def test_small_batch_does_not_shuffle_all_open_order_keys(
    spark, lake, tmp_path, has_size
):
    open_orders(lake).merge(
        generate_orders(spark, 2_000), lambda df: df.drop("previous")
    )
    if has_size:
        orders(spark, {}).write.parquet(f"{tmp_path}/landed")
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/landed", BRONZE_ORDER_SCHEMA
        )
    else:
        rate_df = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        sparse_df = rate_df.selectExpr(
            "value AS id", "value AS row_id", f"DATE '{DAY_1}' AS ingest_date"
        )
        stream_df = with_missing_columns(sparse_df, BRONZE_ORDER_SCHEMA)
    assert (
        collect_job_metrics(
            spark, lambda: start_open_orders(stream_df, lake).awaitTermination()
        ).shuffled_rows
        < 20
    )
    assert open_orders(lake).table.read().count() == 2_001


def test_open_orders_handles_edge_case_rows_and_replayed_batch(
    spark, lake, either_plan
):
    table = open_orders(lake).table
    replay = Replay([orders(spark, {"id": None})], BRONZE_ORDER_SCHEMA)
    run_replays(partial(start_open_orders, lake=lake), replay)
    assert table.version() is None

    first_batch_df = orders(
        spark,
        {"row_id": 11, "products": []},
        {"row_id": 12, "products": None},
        {"row_id": 13},
    )
    second_batch_df = orders(
        spark,
        {"row_id": 1},
        {"row_id": 22, "products": [None]},
        {"row_id": 23, "products": None},
    )
    replay.waiting += [first_batch_df.union(first_batch_df), second_batch_df]
    run_with_replayed_batch(start_open_orders, lake, replay)
    expected = multiset((1, 11, None, True), (2, 22, 7, False), (3, 23, None, True))
    assert rows(table.read(), "id", "row_id", "userId", DELETED_COLUMN) == expected
    assert [load.batch_tag.rpartition("/")[2] for load in table.all_loads()] == [
        "1",
        "2",
    ]
