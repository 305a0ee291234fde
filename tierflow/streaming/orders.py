"""Tables maintained incrementally from the bronze order stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, DecimalType, DoubleType, LongType

from tierflow.functions.columns import total
from tierflow.functions.orders import ORDER_CONTENT_COLUMNS
from tierflow.operators.sales import delivery_facts, is_dated_sale, net_amount
from tierflow.schemas import BRONZE_ORDER_SCHEMA, build_schema
from tierflow.sources.load_log import Load
from tierflow.sources.merging import DELETED_COLUMN, MergedTable
from tierflow.sources.scratch import cached
from tierflow.sources.tables import Lake, Table
from tierflow.streaming.runner import deduplicate_stream, start_logged_stream

# Sum amounts as decimals so that retracting an order leaves no rounding error. Amounts that overflow the decimal
# type are summed separately in ``excess``, so they cannot reduce the precision of the others.
_DAILY_TOTALS_SCHEMA = build_schema(
    order_day=DateType(),
    order_count=LongType(),
    units=LongType(),
    exact=DecimalType(38, 10),
    excess=DoubleType(),
)
_ORDER_AMOUNT_TYPE = DecimalType(26, 10)


def deliveries_table(lake: Lake) -> Table:
    return lake.table("distinct_deliveries", BRONZE_ORDER_SCHEMA, partition_by=None)


def start_deduplication(
    orders: DataFrame, lake: Lake, *, every: str | None = None
) -> StreamingQuery:
    """Append each distinct version of an order once, dropping unchanged redeliveries and keeping updates.

    The state store holds a 32-byte digest per version. Rows with a null ID are never duplicates of each other.
    """
    table = deliveries_table(lake)
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    normalized_amounts = {
        name: (F.col(name) + 0).alias(name) for name in ("shipping_fee", "discount")
    }
    content_cols = (
        normalized_amounts.get(name, name) for name in ORDER_CONTENT_COLUMNS
    )
    dedup_key = F.struct(
        "id",
        F.when(F.col("id").isNull(), F.col("row_id")).alias("row_id"),
        *content_cols
    )
    hashed_df = orders.withColumn("digest", F.unhex(F.sha2(F.to_json(dedup_key), 256)))
    deduplicated_df = deduplicate_stream(hashed_df, "digest").drop("digest")
    # Don't rebalance by ingest date: a retried task may keep a duplicate from another date, losing or repeating a row.
    return start_logged_stream(
        deduplicated_df, lake, table.name, table.stage, every=every
    )


def open_orders(lake: Lake) -> MergedTable:
    table = lake.table(
        "open_orders",
        build_schema(*BRONZE_ORDER_SCHEMA, **{DELETED_COLUMN: BooleanType()}),
    )
    return MergedTable(table, key="id", version="row_id")


def start_open_orders(
    orders: DataFrame, lake: Lake, *, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each order, deleting the order if that version has no products."""
    target = open_orders(lake)

    def with_deleted_flag(updates_df: DataFrame) -> DataFrame:
        has_products = (F.array_size("products") > 0).eqNullSafe(True)
        return updates_df.select(BRONZE_ORDER_SCHEMA.names).withColumn(
            DELETED_COLUMN, ~has_products
        )

    def stage_batch(batch_df: DataFrame) -> list[Load]:
        loads = target.stage_merge(batch_df, with_deleted_flag)
        # Deletes write tombstones, so no output means an empty batch, which must not become the first version.
        return loads if any(load.row_count for load in loads) else []

    keyed_df = orders.filter(F.col("id").isNotNull())
    return start_logged_stream(
        keyed_df,
        lake,
        target.table.name,
        stage_batch,
        reads_once=target.reads_once,
        every=every,
    )


def start_daily_revenue(
    orders: DataFrame, lake: Lake, *, every: str | None = None
) -> StreamingQuery:
    """Maintain revenue per order date. An updated order first retracts its previous version's contribution."""
    daily_totals = _daily_totals_table(lake)
    counted_orders = MergedTable(
        lake.table("counted_orders"), key="id", version="row_id"
    )

    def stage_batch(batch_df: DataFrame) -> list[Load]:
        with cached(
            counted_orders.newer(batch_df, "order_day", "units", "net_amount")
        ) as updates_df:
            entries_df = (
                daily_totals.read()
                .union(_entries(updates_df, 1))
                .union(_entries(updates_df.select("previous.*"), -1))
            )
            totals_df = entries_df.groupBy("order_day").agg(
                *(total(name).alias(name) for name in _DAILY_TOTALS_SCHEMA.names[1:])
            )
            order_loads = counted_orders.stage_newer(
                updates_df, updates_df.drop("previous")
            )
            return [
                *daily_totals.stage_overwrite(
                    totals_df.filter(F.col("order_count") > 0)
                ),
                *order_loads,
            ]

    facts_df = delivery_facts(orders.filter(F.col("id").isNotNull()))
    amounts_df = facts_df.select(
        "id",
        "row_id",
        "ingest_date",
        "order_day",
        "units",
        net_amount().alias("net_amount"),
    )
    return start_logged_stream(
        amounts_df, lake, daily_totals.name, stage_batch, every=every
    )


def read_daily_revenue(lake: Lake) -> DataFrame:
    """Read the daily totals maintained by :func:`start_daily_revenue`."""
    revenue = (F.col("exact").cast("double") + F.col("excess")).alias("net_amount")
    return (
        _daily_totals_table(lake)
        .read()
        .select("order_day", "order_count", "units", revenue)
    )


def _daily_totals_table(lake: Lake) -> Table:
    return lake.table("live_daily_revenue", _DAILY_TOTALS_SCHEMA, partition_by=None)


def _entries(orders: DataFrame, sign: int) -> DataFrame:
    """Return each order's contribution to the daily totals, or its retraction if ``sign`` is negative."""

    def apply_sign(value: Column) -> Column:
        return value if sign > 0 else -value

    decimal_amount = F.col("net_amount").try_cast(_ORDER_AMOUNT_TYPE)
    overflow_amount = F.when(decimal_amount.isNull(), F.col("net_amount"))
    return orders.filter(is_dated_sale()).select(
        "order_day",
        *map(apply_sign, (F.lit(1), F.col("units"), decimal_amount, overflow_amount))
    )
