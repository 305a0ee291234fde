"""Data quality checks for missed loads, volume anomalies and line count reconciliation across layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.columns import count_where, coalesce_zero, total
from tierflow.functions.orders import quantity_fits_int32
from tierflow.operators.versions import get_committed_loads, with_superseded_at
from tierflow.schemas import BRONZE_ORDERS, GOLD_ORDERS, SILVER_ORDERS

BASELINE_DAYS = 14
VOLUME_TOLERANCE_FACTOR = 2


def reconcile_layers(log: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each layer's line count per ingest date, according to the load log, and whether all three match.

    Each load's lineage is resolved to its bronze load using the log, so ``orders`` is scanned once for all layers.
    """
    source_load_id = F.col("source_load_id")
    bronze = (
        get_committed_loads(log, BRONZE_ORDERS)
        .select("load_id", F.col("load_id").alias("origin"))
        .distinct()
    )

    def get_downstream_loads(upstream: DataFrame, table_name: str) -> DataFrame:
        loads = (
            get_committed_loads(log, table_name)
            .select("load_id", source_load_id)
            .distinct()
        )
        return loads.join(
            upstream.toDF("source_load_id", "origin"), "source_load_id"
        ).select("load_id", "origin")

    silver = get_downstream_loads(bronze, SILVER_ORDERS)
    lineage = bronze.union(silver).union(get_downstream_loads(silver, GOLD_ORDERS))
    line_count = count_where(
        "products", lambda item: quantity_fits_int32(item["quantity"])
    )
    lines_per_load = orders.groupBy(F.col("load_id").alias("origin")).agg(
        F.sum(line_count).alias("lines")
    )

    layers = {
        BRONZE_ORDERS: "bronze_lines",
        SILVER_ORDERS: "silver_lines",
        GOLD_ORDERS: "gold_lines",
    }
    live_lines = F.when(F.col("superseded_at").isNull(), F.col("lines"))
    is_balanced = (F.col("bronze_lines") == F.col("silver_lines")) & (
        F.col("silver_lines") == F.col("gold_lines")
    )
    return (
        with_superseded_at(
            log.filter(
                F.col("table_name").isin(*layers) & F.col("ingest_date").isNotNull()
            )
        )
        .join(lineage.join(lines_per_load, "origin"), "load_id", "left")
        .groupBy("ingest_date")
        .agg(
            *(
                total(F.when(F.col("table_name") == name, live_lines)).alias(layer)
                for name, layer in layers.items()
            )
        )
        .withColumn("balanced", is_balanced)
    )


def volume_anomalies(
    orders: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compare each calendar day's distinct order count with the median of the preceding ``baseline_days``."""
    day = F.col("ingest_date")
    order_count = F.col("order_count")
    baseline = F.col("baseline")
    date_range = orders.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    calendar = date_range.select(
        F.explode(F.sequence("first", "last")).alias("ingest_date")
    )
    daily_counts = orders.groupBy(day).agg(F.count_distinct("id").alias("order_count"))

    # Explode each daily count into one row for its own day and one for each later day whose baseline includes it.
    exploded_counts = calendar.join(daily_counts, "ingest_date", "left").select(
        day,
        coalesce_zero(order_count).alias("order_count"),
        F.explode(F.sequence(F.lit(0), F.lit(baseline_days))).alias("ago"),
    )
    prior_count = F.when(F.col("ago") > 0, order_count)
    volume_status = (
        F.when(order_count == 0, "missed")
        .when(baseline.isNull(), "no_baseline")
        .when(order_count < baseline / VOLUME_TOLERANCE_FACTOR, "low")
        .when(order_count > baseline * VOLUME_TOLERANCE_FACTOR, "high")
        .otherwise("normal")
    )
    return (
        exploded_counts.groupBy(F.date_add(day, "ago").alias("ingest_date"))
        .agg(
            F.max(F.when(F.col("ago") == 0, order_count)).alias("order_count"),
            F.when(F.count(prior_count) == baseline_days, F.median(prior_count)).alias(
                "baseline"
            ),
        )
        .filter(order_count.isNotNull())
        .withColumn("verdict", volume_status)
    )
