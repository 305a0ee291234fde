"""Tests for streaming jobs, especially recovery from a crash between a batch commit and Spark's checkpoint."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables, write_input_tables
from tests.builders import (
    DAY_1,
    DAY_2,
    NOON,
    multiset,
    item,
    orders,
    page,
    requests,
    responses,
    rows,
    values,
)
from tests.compare import assert_same_table, run_sql
from tierflow.plans.layers.gold import ORDER_LINE_WITH_LOAD_ID
from tierflow.plans.layers.silver import load_pending, silver_table
from tierflow.queries import streams
from tierflow.queries.workspace import create_file_warehouse, read_orders
from tierflow.schemas import REQUEST_SCHEMA, RESPONSE_SCHEMA, BRONZE_ORDER_SCHEMA
from tierflow.session import default_settings
from tierflow.sources.load_log import LoadLog
from tierflow.sources.tables import Lake
from tierflow.streaming import feeds, layers
from tierflow.streaming import orders as order_streams
from tierflow.streaming.orders import start_deduplication
from tierflow.streaming.replay import Replay, run_replays
from tierflow.streaming.runner import read_parquet_stream


class CrashAfterCommitLog(LoadLog):
    def commit(self, loads):
        super().commit(loads)
        raise OSError("died right after the commit")


def run_with_replayed_batch(start_stream, lake, *replays):
    """Crash the stream after its first batch commits but before it is checkpointed, then restart to replay it."""
    with pytest.raises(StreamingQueryException, match="died right after the commit"):
        run_replays(
            partial(
                start_stream,
                lake=Lake(
                    lake.spark,
                    lake.root,
                    CrashAfterCommitLog(lake.spark, lake.log.path),
                ),
            ),
            *replays,
        )
    run_replays(partial(start_stream, lake=lake), *replays)


def test_bronze_ingests_exactly_once_and_evolves_schema(spark, lake):
    initial_responses = [page({"id": 1}), {"status": 503}]
    second_batch_df = responses(
        spark, *initial_responses, page({"id": 1, "note": "new"})
    )
    run_with_replayed_batch(
        layers.start_bronze,
        lake,
        Replay(
            [responses(spark, *initial_responses), second_batch_df], RESPONSE_SCHEMA
        ),
    )

    bronze = layers.feed_table(lake)
    assert rows(bronze.read(), "response_id", "note") == multiset((1, None), (3, "new"))
    assert [load.batch_tag.rpartition("/")[2] for load in bronze.all_loads()] == [
        "0",
        "1",
    ]
    assert "None" not in bronze.all_loads()[0].batch_tag
    assert rows(
        layers.quarantine_table(lake).read(), "response_id", "reason"
    ) == multiset((2, "http_error"))


def test_gold_is_written_only_in_prod_and_backfilled_exactly_once(spark, lake):
    warehouse = create_file_warehouse(lake)
    start_stream = partial(layers.start_silver_to_gold, warehouse=warehouse)
    replay = Replay(
        [orders(spark, {"id": 1}), orders(spark, {"id": 2})], BRONZE_ORDER_SCHEMA
    )
    run_with_replayed_batch(start_stream, lake, replay)
    assert values(silver_table(lake).read(), "order_id") == ["1", "2"]
    assert not Path(warehouse.options["path"]).exists()

    replay.waiting.append(orders(spark, {"id": 3}))
    run_replays(partial(start_stream, lake=lake, environment="prod"), replay)
    assert values(warehouse.read(spark, ORDER_LINE_WITH_LOAD_ID), "order_id") == [
        "1",
        "2",
        "3",
    ]


def test_deduplication_state_survives_restart(spark, lake):
    first_batch_df = orders(spark, {"id": 1, "discount": 0.0}, {"id": None})
    second_batch_df = orders(
        spark,
        {"id": 1, "row_id": 3, "discount": -0.0, "ingest_date": DAY_2},
        {"id": 1, "row_id": 4, "discount": 0.0, "products": [item(supplier_id=5)]},
        {"id": None, "row_id": 5},
    )
    run_with_replayed_batch(
        start_deduplication,
        lake,
        Replay([first_batch_df, second_batch_df], BRONZE_ORDER_SCHEMA),
    )
    assert values(order_streams.deliveries_table(lake).read(), "row_id") == [1, 2, 4, 5]


def test_deduplication_keeps_one_state_row_per_distinct_delivery(spark, lake):
    duplicates_df = orders(spark, *[{"id": 1}] * 200, {"id": 2}).repartition(4)
    run_replays(
        partial(start_deduplication, lake=lake),
        Replay([duplicates_df, duplicates_df], BRONZE_ORDER_SCHEMA),
    )
    checkpoint_dir = Path(lake.checkpoints, order_streams.deliveries_table(lake).name)
    assert [
        operator_dir.name for operator_dir in (checkpoint_dir / "state").iterdir()
    ] == ["0"]
    assert spark.read.format("statestore").load(str(checkpoint_dir)).count() == 2


def test_order_streams_handle_out_of_order_input(spark, lake, tmp_path):
    data_dir = write_input_tables(tmp_path, generate_edge_case_tables(seed=1))
    for start_stream in (
        order_streams.start_open_orders,
        order_streams.start_daily_revenue,
        start_deduplication,
    ):
        run_replays(
            partial(start_stream, lake=lake),
            Replay.shuffled(read_orders(spark, data_dir), BRONZE_ORDER_SCHEMA),
        )
    open_orders_df = order_streams.open_orders(lake).read().select("id", "row_id")
    assert_same_table(
        open_orders_df,
        run_sql(streams.OPEN_ORDERS_SQL, data_dir).select(["id", "row_id"]),
    )
    assert_same_table(
        order_streams.read_daily_revenue(lake),
        run_sql(streams.REVENUE_PER_DAY_SQL, data_dir),
    )
    deliveries_df = order_streams.deliveries_table(lake).read().select("id", "date")
    assert_same_table(
        deliveries_df,
        run_sql(streams.DISTINCT_DELIVERIES_SQL, data_dir).select(["id", "date"]),
    )


def test_daily_revenue_fully_retracts_superseded_orders(spark, lake):
    initial_df = orders(
        spark,
        {"id": 1, "shipping_fee": 1e300},
        {"id": 2, "shipping_fee": 0.1},
        {"id": 3, "date": "2025-01-09"},
    )
    updates_df = orders(
        spark,
        {"id": 1, "row_id": 7, "date": "2025-01-02"},
        {"id": 2, "row_id": 0, "products": []},
        {"id": 3, "row_id": 8, "products": []},
    )
    run_with_replayed_batch(
        order_streams.start_daily_revenue,
        lake,
        Replay([initial_df, updates_df], BRONZE_ORDER_SCHEMA),
    )
    assert rows(order_streams.read_daily_revenue(lake)) == multiset(
        (DAY_1, 1, 1, 10.1), (DAY_2, 1, 1, 10.0)
    )


def test_schema_watch_emits_one_notice_per_field_and_type(spark, lake):
    first_page = page({"id": 1})
    batches = [
        responses(spark, first_page),
        responses(spark, first_page, page({"id": 2}, {"id": "x"})),
    ]
    run_with_replayed_batch(
        feeds.start_schema_watch, lake, Replay(batches, RESPONSE_SCHEMA)
    )
    assert rows(feeds.notices_table(lake).read(), "path", "data_type") == multiset(
        ("id", "bigint"), ("id", "string")
    )
    assert rows(
        feeds.registry_table(lake).read(), "data_type", "response_count"
    ) == multiset(("bigint", 2), ("string", 1))


def test_request_matching_handles_response_arriving_before_request(spark, lake):
    deadline = NOON + timedelta(minutes=10)
    request_replay = Replay(
        [requests(spark, {}), requests(spark, {"request_id": 2})], REQUEST_SCHEMA
    )
    initial_responses = [{"status": 500}, {"fetched_at": deadline}]
    late_response = {
        "request_id": 1,
        "fetched_at": deadline + timedelta(microseconds=1),
    }
    response_replay = Replay(
        [
            responses(spark, *initial_responses),
            responses(spark, *initial_responses, late_response),
        ],
        RESPONSE_SCHEMA,
    )
    run_with_replayed_batch(
        feeds.start_request_matching, lake, request_replay, response_replay
    )

    outcomes_df = feeds.outcomes_table(lake).read()
    assert rows(
        outcomes_df, "request_id", "calls", "answered_at", "overdue"
    ) == multiset((1, 1, None, True), (2, 1, deadline, False))


def test_polling_stream_processes_backlog_in_bounded_batches(spark, lake):
    backlog = Replay(
        [
            responses(spark, page({"id": n, "products": [item()]}, response_id=n))
            for n in (1, 2)
        ],
        RESPONSE_SCHEMA,
    )
    while backlog.waiting:
        backlog.deliver()
    silver = silver_table(lake)
    query = layers.start_bronze(
        read_parquet_stream(spark, backlog.folder, RESPONSE_SCHEMA, batch_bytes=1),
        lake,
        after_batch=partial(load_pending, layers.feed_table(lake), silver),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [load.row_count for load in silver.all_loads()] == [1, 1]
    assert values(silver.read(), "order_id") == ["1", "2"]


def test_replay_delivers_each_row_once_when_file_splits_change(spark, tmp_path):
    spark.range(0, 3_000, 1, 1).selectExpr("id % 1500 AS id").write.parquet(
        f"{tmp_path}/twice"
    )
    source_df = spark.read.parquet(f"{tmp_path}/twice")
    replay = Replay.shuffled(source_df, source_df.schema)

    delivered_count = replay.deliver()
    assert spark.read.parquet(replay.folder).distinct().count() > delivered_count / 2
    with default_settings(spark, {"spark.sql.files.openCostInBytes": "1k"}):
        assert replay.deliver() and replay.deliver()
    assert values(spark.read.parquet(replay.folder), "id") == values(source_df, "id")
