"""Build the silver table, with one row per order line, in a single stage without a shuffle."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tierflow.functions.orders import UNIT_PRICE, order_day, quantity_fits_int32
from tierflow.operators.bounded import distinct_values, join_number_lookup
from tierflow.operators.lines import (
    to_silver_lines,
    compare_daily_checksums,
    explode_order_items,
    build_order_lines,
)
from tierflow.operators.versions import APPEND, REPLACE
from tierflow.plans.layers.incremental import stage_pending
from tierflow.plans.refusals import report_rejections
from tierflow.schemas import ORDER_LINE_SCHEMA, SILVER_ORDERS
from tierflow.sources.load_log import Load, LoadReport, allocate_load_ids, new_load_id
from tierflow.sources.tables import ExternalTable, Lake, Source, Table

UNKNOWN_DAY = "unknown"


def silver_table(lake: Lake, location: str | None = None) -> Table:
    return lake.table(SILVER_ORDERS, ORDER_LINE_SCHEMA, location=location)


def build_silver(
    orders: DataFrame,
    silver: Table,
    *,
    unit_price: float = UNIT_PRICE,
    replacing: Iterable[date] = (),
    strict: bool = False,
) -> LoadReport:
    """Write the lines of all ``orders`` to ``silver`` as one version, overwriting the dates in ``replacing``.

    Lines whose quantity overflows int32 are rejected and counted. If ``strict`` is set, any rejection fails the job.
    """
    report = stage_silver(
        orders, silver, unit_price=unit_price, replacing=replacing, strict=strict
    )
    silver.log.commit(report.loads)
    return report


def stage_silver(
    orders: DataFrame,
    silver: Table,
    *,
    unit_price: float = UNIT_PRICE,
    replacing: Iterable[date] = (),
    strict: bool = False,
) -> LoadReport:
    """Stage the same loads as :func:`build_silver`, leaving the commit to the caller."""
    builder = _LineBuilder(unit_price)
    return builder.report(
        silver, silver.stage(builder.build(orders), replacing=replacing), strict
    )


def load_pending(
    bronze: Source,
    silver: Table,
    *,
    unit_price: float = UNIT_PRICE,
    strict: bool = False,
) -> LoadReport:
    """Load order lines from the bronze loads that silver has not yet consumed. This operation is idempotent."""
    builder = _LineBuilder(unit_price, keep=["_load_id"])
    staged_loads = stage_pending(bronze, silver, builder.build)
    report = (
        builder.report(silver, staged_loads, strict) if staged_loads else LoadReport()
    )
    silver.log.commit(report.loads)
    return report


def backfill_silver(
    bronze: Table | ExternalTable,
    silver: Table,
    start_date: date,
    end_date: date,
    unit_price: float,
) -> LoadReport:
    """Recompute the ingest dates from ``start_date`` to ``end_date`` inclusive, leaving other partitions untouched."""
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it begins on {start_date}"
        )
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    return rebuild_days(bronze, silver, days, unit_price)


def rebuild_days(
    bronze: Table | ExternalTable,
    silver: Table,
    days: Sequence[date],
    unit_price: float,
) -> LoadReport:
    """Overwrite the silver partitions for ``days`` in one commit, with one load per live bronze load.

    Each load references its bronze source, which preserves lineage and prevents a pending bronze load from being
    processed again later.
    """
    source_loads = bronze.live_loads(partitions=days)
    load_ids = allocate_load_ids(source_loads)
    truncate_load_id = new_load_id()
    remaining_days = set(map(str, days))
    planned_loads = []
    for source in source_loads:
        mode = REPLACE if source.partition in remaining_days else APPEND
        remaining_days.discard(source.partition)
        planned_loads.append(
            Load(
                load_ids[source.load_id],
                silver.name,
                source.partition,
                None,
                mode,
                source.load_id,
            )
        )
    planned_loads += [
        Load(truncate_load_id, silver.name, day, mode=REPLACE) for day in remaining_days
    ]

    orders = bronze.read_loads(source_loads).filter(F.col("ingest_date").isin(days))
    builder = _LineBuilder(unit_price, keep=["_load_id"])
    staged_loads = silver.stage_loads(
        builder.build(join_number_lookup(orders, "_load_id", "load_id", load_ids)),
        planned_loads,
    )
    report = (
        builder.report(silver, staged_loads, strict=False)
        if source_loads
        else LoadReport(staged_loads)
    )
    silver.log.commit(report.loads)
    return report


def repair_silver(
    bronze: Table | ExternalTable, silver: Table, unit_price: float = UNIT_PRICE
) -> LoadReport:
    """Rebuild the silver partitions that do not match the order lines derived from ``bronze``.

    Deduplicating would be incorrect because identical lines can be legitimate. Instead, daily row counts and checksums
    are compared with bronze. Amounts are excluded so that intentional repricing is not mistaken for corruption.
    """
    comparison = compare_daily_checksums(
        build_order_lines(bronze.read()).drop("total_amount"),
        silver.read().drop("total_amount"),
    )
    mismatched_days = distinct_values(
        comparison.filter("differs"), "ingest_date", "days"
    )
    return (
        rebuild_days(bronze, silver, mismatched_days, unit_price)
        if mismatched_days
        else LoadReport()
    )


def partition_by_order_day(lines: DataFrame, target: Table) -> LoadReport:
    """Overwrite ``target`` with ``lines`` partitioned by ``order_day``, so late arrivals go to their order date."""
    partition_value = F.coalesce(
        order_day(F.col("date")).cast("string"), F.lit(UNKNOWN_DAY)
    )
    return target.overwrite(
        target.regroup(lines.withColumn("order_day", partition_value))
    )


class _LineBuilder:
    """Builds order lines and counts rejections during the write, avoiding a second pass."""

    def __init__(self, unit_price: float, keep: Sequence[str] = ()) -> None:
        self._unit_price = unit_price
        self._keep = keep
        self._observation = Observation()

    def build(self, orders: DataFrame) -> DataFrame:
        overflow_count = F.count_if(~quantity_fits_int32(F.col("quantity"))).alias(
            "quantity_overflow"
        )
        items = explode_order_items(orders, self._keep).observe(
            self._observation, overflow_count
        )
        return to_silver_lines(items, self._unit_price, self._keep)

    def report(
        self, silver: Table, staged_loads: Sequence[Load], strict: bool
    ) -> LoadReport:
        rejection_counts = {
            reason: count for reason, count in self._observation.get.items() if count
        }
        report_rejections(silver.name, "refused lines", rejection_counts, strict)
        return LoadReport(staged_loads, rejection_counts)
