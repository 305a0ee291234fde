"""Recover the order pages that a daily run failed to fetch."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.columns import coalesce_zero
from tierflow.functions.orders import UNIT_PRICE
from tierflow.operators.bounded import distinct_values
from tierflow.operators.records import explode_records, with_rejection_reason
from tierflow.operators.skew import join_lookup
from tierflow.plans.ingest.bronze import ORDERS, load_bronze
from tierflow.plans.ingest.fetch import fetch_json
from tierflow.plans.layers.daily import RunReport, run_downstream_layers
from tierflow.plans.layers.gold import DEVELOPMENT
from tierflow.schemas import BRONZE_ORDERS
from tierflow.sources.http import Transport
from tierflow.sources.landing import landed_responses
from tierflow.sources.scratch import cached, materialize, materialize_with_count
from tierflow.sources.tables import Lake
from tierflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MAX_RECOVERY_ATTEMPTS = 3


@dataclass(frozen=True)
class RecoveryReport:
    """The missing ``pages``, each with the number of ``calls`` made in this run and whether it was ``recovered``."""

    pages: DataFrame
    run: RunReport


def recover_missing_pages(
    requests: DataFrame,
    transport: Transport,
    lake: Lake,
    environment: str | None = DEVELOPMENT,
    *,
    max_attempts: int = MAX_RECOVERY_ATTEMPTS,
    pause_seconds: float = 0.0,
    warehouse: Warehouse | None = None,
    unit_price: float = UNIT_PRICE,
) -> RecoveryReport:
    """Retry order requests that have no valid landed response up to ``max_attempts`` times, then update all layers.

    Valid responses that are in the landing zone but not in bronze are loaded incrementally. A recovery interrupted
    after fetching is therefore completed by the next one, and no response is loaded twice.
    """
    order_requests = requests.filter(F.col("feed") == ORDERS.name)
    run_dates = distinct_values(order_requests, "run_date", "run dates")
    landing = landed_responses(lake.spark, lake.landing_zone)
    bronze = lake.table(BRONZE_ORDERS, ORDERS.table_schema)

    def read_landed() -> DataFrame:
        return landing.read(partitions=run_dates).filter(F.col("feed") == ORDERS.name)

    is_valid = F.col("problem").isNull()
    history = with_rejection_reason(read_landed()).groupBy("request_id")
    history = history.agg(
        F.max("attempt").alias("attempt"), F.bool_or(is_valid).alias("served")
    )
    unfulfilled = order_requests.join(history, "request_id", "left").filter(
        ~F.col("served").eqNullSafe(True)
    )
    missing = materialize(
        unfulfilled.drop("served").withColumn("attempt", coalesce_zero("attempt")),
        "missing-pages",
    )
    fetch_options = {
        "retries": max_attempts - 1,
        "pause_seconds": pause_seconds,
        "records_only": True,
    }
    outcomes = fetch_json(
        missing, transport, lake.landing_zone, **fetch_options
    ).outcomes

    loaded_ids = bronze.read(partitions=run_dates).select("response_id")
    with cached(read_landed().select("response_id").subtract(loaded_ids)) as new_ids:
        pending = with_rejection_reason(
            join_lookup(read_landed(), new_ids, ["response_id"], "left_semi")
        ).filter(is_valid)
        if pending_dates := distinct_values(
            explode_records(pending), "run_date", "run dates"
        ):
            load_bronze(pending, ORDERS, bronze, None, run_dates=pending_dates)
    run_report = run_downstream_layers(
        lake, environment, warehouse=warehouse, unit_price=unit_price
    )

    pages = missing.join(outcomes, "request_id").select(
        *order_requests.columns,
        F.greatest(F.col("attempts") - F.col("attempt"), F.lit(0)).alias("calls"),
        (F.col("outcome") == "ok").alias("recovered"),
    )
    pages, page_count = materialize_with_count(pages, "recovered-pages")
    if unrecovered_count := pages.filter(~F.col("recovered")).count():
        logger.warning(
            "%d of %d missing pages are still missing", unrecovered_count, page_count
        )
    return RecoveryReport(pages, run_report)
