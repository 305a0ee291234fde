"""Streaming counterparts of the daily bronze, silver and gold batch jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierflow.functions.orders import UNIT_PRICE
from tierflow.operators.bounded import distinct_values
from tierflow.operators.records import (
    distinct_responses,
    with_parsed_body,
    with_rejection_reason,
)
from tierflow.plans.ingest.bronze import ORDERS, Feed, stage_records
from tierflow.plans.layers.gold import DEVELOPMENT, publish_pending
from tierflow.plans.layers.silver import silver_table, stage_silver
from tierflow.plans.quality.feeds import unusable_responses
from tierflow.plans.refusals import report_rejections
from tierflow.sources.load_log import Load
from tierflow.sources.scratch import cached
from tierflow.sources.tables import Lake, Table
from tierflow.sources.warehouse import Warehouse
from tierflow.streaming.runner import start_logged_stream


def feed_table(lake: Lake, feed: Feed = ORDERS) -> Table:
    return lake.table(f"bronze_{feed.name}", feed.table_schema)


def quarantine_table(lake: Lake, feed: Feed = ORDERS) -> Table:
    return lake.table(f"quarantine_{feed.name}", partition_by="run_date")


def start_bronze(
    responses: DataFrame,
    lake: Lake,
    feed: Feed = ORDERS,
    *,
    after_batch: Callable[[], object] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest a response stream into the feed's bronze table, routing invalid responses to its quarantine table.

    Duplicate responses share a run date, so an anti-join on response ID against those partitions of both tables is
    enough to deduplicate them. The stream is stateless, and the work per batch does not grow with history.

    Use ``after_batch`` to run an incremental job that propagates the new loads to the next layer.
    """
    bronze = feed_table(lake, feed)
    quarantine = quarantine_table(lake, feed)

    def stage_batch(batch_df: DataFrame) -> list[Load]:
        run_dates = distinct_values(batch_df, "run_date", "run dates")
        new_responses_df = distinct_responses(batch_df)
        for table in (bronze, quarantine):
            if table.version() is not None:
                existing_ids_df = (
                    table.read(partitions=run_dates).select("response_id").distinct()
                )
                new_responses_df = new_responses_df.join(
                    existing_ids_df, "response_id", "left_anti"
                )
        with cached(
            with_rejection_reason(with_parsed_body(new_responses_df))
        ) as validated_df:
            bronze_loads, type_mismatches = stage_records(
                validated_df.filter(F.col("problem").isNull()), feed, bronze, run_dates
            )
            report_rejections(bronze.name, "mistyped values", type_mismatches)
            return [
                *bronze_loads,
                *quarantine.stage(quarantine.regroup(unusable_responses(validated_df))),
            ]

    feed_responses_df = responses.filter(F.col("feed") == feed.name)
    return start_logged_stream(
        feed_responses_df,
        lake,
        bronze.name,
        stage_batch,
        after_batch=after_batch,
        every=every,
    )


def start_silver_to_gold(
    orders: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    environment: str | None = DEVELOPMENT,
    *,
    unit_price: float = UNIT_PRICE,
    every: str | None = None,
) -> StreamingQuery:
    """Stream bronze orders into silver order lines and publish each batch to gold, exactly once in both layers.

    Gold reads silver's committed loads rather than the micro-batch, so it catches up automatically if the job
    stops between the two writes.
    """
    silver = silver_table(lake)
    return start_logged_stream(
        orders,
        lake,
        silver.name,
        lambda batch_df: stage_silver(
            silver.regroup(batch_df), silver, unit_price=unit_price
        ).loads,
        after_batch=lambda: publish_pending(silver, warehouse, lake.log, environment),
        every=every,
    )
