"""Deduplication, upserts and change history for redelivered and updated orders.

Unlike bronze, these tables do not retain every delivery.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType

from tierflow.functions.orders import (
    ORDER_CONTENT_COLUMNS,
    UNIT_PRICE,
    quantity_fits_int32,
)
from tierflow.operators.conform import with_missing_columns
from tierflow.operators.lines import to_silver_lines, explode_order_items
from tierflow.operators.nested import with_ingest_date
from tierflow.operators.records import RECORD_KEY, successful_responses, parse_records
from tierflow.operators.sales import current_orders
from tierflow.operators.skew import HOT_KEY_ROWS, hot_key_blocks, scan_in_order
from tierflow.parallel import run_in_parallel
from tierflow.schemas import ORDER_RECORD_SCHEMA, build_schema
from tierflow.sources.load_log import LoadReport
from tierflow.sources.merging import DELETED_COLUMN, MergedTable, stage_upsert
from tierflow.sources.scratch import cached, materialize
from tierflow.sources.tables import Lake, Table

# Sort key for deliveries, oldest first. Bronze rows have no run date, so any fetched record takes precedence.
_DELIVERY_SCHEMA = build_schema(
    run_date=DateType(), response_id=LongType(), position=IntegerType()
)


def deduplicate_orders(
    orders: DataFrame, target: Table, missing_id_table: Table
) -> LoadReport:
    """Overwrite ``target`` with each order's latest delivery, plus its ``copies`` and ``first_ingest_date``.

    Rows with a null id cannot be deduplicated, so they go unchanged to ``missing_id_table`` in the same commit.
    """
    latest_orders = current_orders(
        orders,
        F.count("*").alias("copies"),
        F.min("ingest_date").alias("first_ingest_date"),
    )
    target_loads, missing_id_loads = run_in_parallel(
        [
            partial(target.stage_overwrite, target.regroup(latest_orders)),
            partial(
                missing_id_table.stage_overwrite,
                missing_id_table.regroup(orders.filter(F.col("id").isNull())),
            ),
        ]
    )
    target.log.commit([*target_loads, *missing_id_loads])
    return LoadReport(
        target_loads, {"missing_id": LoadReport(missing_id_loads).row_count}
    )


def current_orders_table(lake: Lake) -> MergedTable:
    """Return the table with one row per order, upserted from the API. ``origin`` records how each row was written."""
    return MergedTable(lake.table("current_orders"), key="id", version="delivery")


def seed_current_orders(orders: DataFrame, target: MergedTable) -> LoadReport:
    """Seed ``target`` with the latest bronze delivery of each order, leaving existing orders unchanged."""
    with_stored_origin = partial(_with_origin, new="stored", known="stored")
    return target.merge(
        _deliveries(current_orders(orders)), with_stored_origin, one_per_key=True
    )


def upsert_orders(
    responses: DataFrame, target: MergedTable, missing_id_table: Table
) -> LoadReport:
    """Upsert orders from fetched ``responses``. The latest record for an id replaces the entire order.

    Records without an integer id go to ``missing_id_table``. The merge is idempotent.
    """
    order_responses = successful_responses(responses, "orders").select(
        "response_id", "run_date", "body"
    )
    with cached(
        with_ingest_date(
            parse_records(order_responses, ORDER_RECORD_SCHEMA), F.col("run_date")
        )
    ) as records:
        # Run this first to populate the cache in a single job. The merge is then planned with accurate size
        # statistics, and its branches do not each re-parse the response bodies.
        missing_id_loads = stage_upsert(
            missing_id_table, records.filter(F.col("id").isNull()), RECORD_KEY
        )
        target_loads = target.stage_merge(
            _deliveries(records), partial(_with_origin, new="inserted", known="updated")
        )
    missing_id_table.log.commit([*target_loads, *missing_id_loads])
    return LoadReport(
        target_loads, {"missing_id": LoadReport(missing_id_loads).row_count}
    )


def _deliveries(orders: DataFrame) -> DataFrame:
    orders_with_id = with_missing_columns(orders, _DELIVERY_SCHEMA).filter(
        F.col("id").isNotNull()
    )
    return orders_with_id.select(
        *ORDER_RECORD_SCHEMA.names,
        "ingest_date",
        F.struct(*_DELIVERY_SCHEMA.names).alias("delivery")
    )


def _with_origin(changes: DataFrame, new: str, known: str) -> DataFrame:
    origin = F.when(F.col("previous").isNull(), new).otherwise(known)
    return changes.withColumns({"origin": origin, DELETED_COLUMN: F.lit(False)}).drop(
        "previous"
    )


def current_lines_table(lake: Lake) -> MergedTable:
    """Return the table of silver lines from each order's latest delivery, numbered by position in the order."""
    return MergedTable(
        lake.table("current_order_lines"), key="order_id", version="row_id"
    )


def merge_order_lines(
    orders: DataFrame, target: MergedTable, unit_price: float = UNIT_PRICE
) -> LoadReport:
    """Replace all lines of each order that has a newer delivery in ``orders``, as a single table version."""

    def to_lines(changes: DataFrame) -> DataFrame:
        has_lines = F.exists(
            "products", lambda item: quantity_fits_int32(item["quantity"])
        ).eqNullSafe(True)
        # An order without lines gets a single null item, which becomes its tombstone row.
        products = F.when(F.col(DELETED_COLUMN), F.array(F.lit(None))).otherwise(
            F.col("products")
        )
        flagged_orders = changes.withColumn(DELETED_COLUMN, ~has_lines).withColumn(
            "products", products
        )
        items = explode_order_items(flagged_orders, keep=["row_id", DELETED_COLUMN])
        return to_silver_lines(
            items, unit_price, keep=["line_number", "row_id", DELETED_COLUMN]
        )

    orders_with_id = orders.filter(F.col("id").isNotNull())
    return target.merge(
        orders_with_id.withColumn("order_id", F.col("id").cast("string")), to_lines
    )


def order_versions(orders: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Build an SCD Type 2 history: one full row per order version, with the range of loads in which it was valid.

    Unchanged redeliveries are counted in ``copies``; reverting to an earlier state creates a new version.
    """
    deliveries = orders.filter(F.col("id").isNotNull()).select(
        "id", "row_id", "load_id", F.struct(*ORDER_CONTENT_COLUMNS).alias("state")
    )
    block = hot_key_blocks(deliveries, ["id"], ["row_id"], hot_rows)
    scan = partial(scan_in_order, keys=["id"], order=["row_id"], block=block)
    numbered_deliveries = scan(
        deliveries,
        running={"delivery": F.lit(1)},
        totals={"deliveries": F.lit(1)},
        previous={"state_before": F.col("state")},
    )
    changes = numbered_deliveries.filter(
        ~F.col("state").eqNullSafe(F.col("state_before"))
    ).drop("state_before")
    # Without hot keys, both scans share one shuffle. With hot keys, a scan reads its input twice, so materialize it.
    versions = scan(
        changes if block is None else materialize(changes, "order-changes"),
        running={"version": F.lit(1)},
        following={"to_load_id": F.col("load_id"), "next_delivery": F.col("delivery")},
    )
    return versions.select(
        "id",
        F.col("version").cast("int"),
        F.col("row_id").alias("from_row_id"),
        F.col("load_id").alias("from_load_id"),
        "to_load_id",
        F.col("next_delivery").isNull().alias("is_current"),
        (
            F.coalesce("next_delivery", F.col("deliveries") + 1) - F.col("delivery")
        ).alias("copies"),
        "state.*",
    )
