"""Customer purchase analytics. The shared guest account is a hot key, so no job collects all orders per customer."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.orders import compute_amount, week_start
from tierflow.operators.bounded import collect_bounded
from tierflow.operators.lines import ORDER_COLUMN_MAPPING
from tierflow.operators.sales import delivery_facts, is_dated_sale, order_facts
from tierflow.operators.skew import HOT_KEY_ROWS, hot_key_blocks, scan_in_order
from tierflow.sources.scratch import materialize

NUM_RFM_SCORES = 5


def customer_summary(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Summarize each customer's orders through ``as_of_date``, with recency, frequency and monetary (RFM) scores.

    Each score is a quintile: ``1 + floor(5 * p)``, where ``p`` is the share of customers with a strictly lower value.
    """
    is_eligible = (
        is_dated_sale()
        & F.col("customer_id").isNotNull()
        & (F.col("order_day") <= as_of_date)
    )
    customers = (
        order_facts(orders)
        .filter(is_eligible)
        .groupBy("customer_id")
        .agg(
            F.min("order_day").alias("first_day"),
            F.max("order_day").alias("last_day"),
            F.count("*").alias("order_count"),
            F.sum("units").alias("units"),
        )
    )
    customers = materialize(customers, "customers")
    measures = {
        "recency_score": F.unix_date("last_day").cast("bigint"),
        "frequency_score": F.col("order_count"),
        "value_score": F.col("units"),
    }
    with_amount = customers.withColumn("goods_amount", compute_amount(F.col("units")))
    return with_amount.withColumns(_rfm_scores(customers, measures)).drop("units")


def customer_order_sequence(
    orders: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Number each customer's orders chronologically, adding days since the previous order and cumulative spend."""
    sort_keys = ["order_day", "order_id"]
    sales = order_facts(orders).filter(
        is_dated_sale() & F.col("customer_id").isNotNull()
    )
    sales_proxy = (
        delivery_facts(orders)
        .withColumnsRenamed(ORDER_COLUMN_MAPPING)
        .filter(F.col("customer_id").isNotNull())
    )
    numbered = scan_in_order(
        sales,
        ["customer_id"],
        sort_keys,
        hot_key_blocks(sales_proxy, ["customer_id"], sort_keys, hot_rows),
        running={"order_number": F.lit(1), "units_so_far": F.col("units")},
        previous={"day_before": F.col("order_day")},
    )
    return numbered.select(
        "order_id",
        "customer_id",
        "order_day",
        "order_number",
        F.datediff("order_day", "day_before").alias("days_since_previous"),
        compute_amount(F.col("units")).alias("goods_amount"),
        compute_amount(F.col("units_so_far")).alias("running_amount"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts, defined by the week of their first order."""
    # Deduplicate to one row per customer and calendar week, which bounds the row count even for hot keys.
    activity = (
        order_facts(orders)
        .select("customer_id", week_start("order_day").alias("week"))
        .dropna()
        .distinct()
    )
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        activity.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def _rfm_scores(customers: DataFrame, measures: dict[str, Column]) -> dict[str, Column]:
    """Build an exact quintile score expression for each measure, without a global sort of the customers.

    Ranks a histogram of the distinct values instead, and collects only each score's lower bound to the driver.
    """
    values = customers.select(*(value.alias(name) for name, value in measures.items()))
    histogram = (
        values.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = scan_in_order(
        histogram,
        ["measure"],
        ["value"],
        hot_key_blocks(histogram, ["measure"], ["value"]),
        running={"up_to": F.col("count")},
        totals={"everyone": F.col("count")},
    )
    quintile = 1 + F.call_function(
        "div", NUM_RFM_SCORES * (F.col("up_to") - F.col("count")), F.col("everyone")
    )
    thresholds = collect_bounded(
        ranked.groupBy("measure", quintile.alias("grade")).agg(F.min("value")), "grades"
    )

    scores = dict.fromkeys(measures, F.lit(1))
    for name, score, lower_bound in sorted(thresholds):
        scores[name] = F.when(measures[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return scores
