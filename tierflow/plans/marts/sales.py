"""Sales and revenue marts by order, order line, day, category and product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.columns import bucket_index, is_finite, coalesce_zero
from tierflow.functions.orders import (
    UNIT_PRICE,
    compute_amount,
    amount_or_zero,
    week_start,
)
from tierflow.operators.sales import is_dated_sale, net_amount, order_facts, sold_lines
from tierflow.operators.skew import (
    BROADCAST_BYTES,
    join_lookup,
    measure_bytes,
    get_latest_per_key,
)
from tierflow.sources.scratch import materialize, small_tasks

ALL = "ALL"
UNKNOWN = "unknown"
DAYS_PER_WEEK = 7


def order_totals(orders: DataFrame) -> DataFrame:
    """Compute totals per current order. Unlike a sum over silver, this counts each fee and discount once."""
    return order_facts(orders).select(
        "order_id",
        "customer_id",
        "line_count",
        "units",
        compute_amount(F.col("units")).alias("goods_amount"),
        amount_or_zero(F.col("shipping_fee")).alias("shipping_fee"),
        amount_or_zero(F.col("discount")).alias("discount"),
        net_amount().alias("net_amount"),
    )


def priced_order_lines(
    orders: DataFrame, catalog: DataFrame, default_price: float = UNIT_PRICE
) -> DataFrame:
    """Price each sold line at the catalog price as of its order day, falling back to ``default_price``.

    Each product's price history is collected into one row, with at most one price per calendar day, for the as-of
    lookup. Each line therefore matches at most one row, no matter how often a best seller was repriced.
    """
    valid_prices = _key_by_product_id(catalog).filter(
        is_finite(F.col("price")) & F.col("valid_from").isNotNull()
    )
    price_history = (
        get_latest_per_key(valid_prices, ["product_id", "valid_from"], "entry_id")
        .groupBy("product_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("valid_from", "price"))).alias(
                "history"
            )
        )
        .select(
            "product_id",
            F.col("history.valid_from").alias("days"),
            F.col("history.price").alias("prices"),
        )
    )
    lines = sold_lines(orders).withColumn(
        "price_day", F.coalesce("order_day", "ingest_date")
    )
    catalog_price = F.get("prices", bucket_index(F.col("price_day"), F.col("days")) - 1)
    unit_price = F.coalesce("listed", F.lit(float(default_price)))
    return (
        join_lookup(lines, price_history, ["product_id"])
        .withColumn("listed", catalog_price)
        .select(
            "order_id",
            "line_number",
            "product_id",
            F.col("quantity").cast("int"),
            "price_day",
            unit_price.alias("unit_price"),
            F.when(F.col("listed").isNull(), "default")
            .otherwise("catalog")
            .alias("price_source"),
            (F.col("quantity") * unit_price).alias("total_amount"),
        )
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers, units and revenue per order day, with trailing 7-day revenue."""
    daily_totals = (
        order_facts(orders)
        .filter(is_dated_sale())
        .groupBy("order_day")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("units").alias("units"),
            F.sum(net_amount()).alias("net_amount"),
        )
    )
    # Explode each day into the 7-day windows that contain it, which avoids a global sort.
    exploded = daily_totals.withColumn(
        "ago", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)))
    )
    same_day_metrics = (
        F.max(F.when(F.col("ago") == 0, F.col(name))).alias(name)
        for name in daily_totals.drop("order_day").columns
    )
    return (
        exploded.groupBy(F.date_add("order_day", "ago").alias("order_day"))
        .agg(*same_day_metrics, F.sum("net_amount").alias("net_amount_7d"))
        .filter(F.col("order_count").isNotNull())
    )


def category_rollup(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up sales by product category and order month, with ``ALL`` rows for subtotals and the grand total."""
    category = F.nullif(F.lower(F.trim("category")), F.lit("")).alias("category")
    categories = get_latest_per_key(
        _key_by_product_id(catalog), ["product_id"], "entry_id"
    ).select("product_id", category)

    def explode_rollup_levels(value: Column) -> Column:
        return F.explode(F.array(F.coalesce(value, F.lit(UNKNOWN)), F.lit(ALL)))

    # An order can span categories but belongs to one month. Count distinct orders per category while each
    # order's lines are still co-located; those counts are then additive across months.
    lines = sold_lines(orders).withColumn("month", F.trunc("order_day", "month"))
    with small_tasks(orders):
        monthly_sales = (
            _join_product_attributes(
                lines.select("order_id", "month", "product_id", "quantity"), categories
            )
            .withColumn("category", explode_rollup_levels(F.col("category")))
            .groupBy("order_id", "month", "category")
            .agg(F.sum("quantity").alias("units"))
            .groupBy("month", "category")
            .agg(F.count("*").alias("order_count"), F.sum("units").alias("units"))
        )
        monthly_sales = materialize(monthly_sales, "monthly-sales")
    return (
        monthly_sales.withColumn(
            "order_month",
            explode_rollup_levels(F.substring(F.col("month").cast("string"), 1, 7)),
        )
        .groupBy("category", "order_month")
        .agg(F.sum("order_count").alias("order_count"), F.sum("units").alias("units"))
        .withColumn("goods_amount", compute_amount(F.col("units")))
    )


def top_products(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` products by units, with their weekly share and previous week's units."""
    weekly_sales = (
        sold_lines(orders)
        .filter(F.col("order_day").isNotNull())
        .groupBy("order_id", week_start("order_day").alias("week_start"), "product_id")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("week_start", "product_id")
        .agg(F.sum("units").alias("units"), F.count("*").alias("order_count"))
    )
    with small_tasks(orders):
        weekly_sales = materialize(weekly_sales, "weekly-sales")
    # Spark pushes the rank limit below this window's shuffle, so each task sends only its top rows per week.
    rank = F.row_number().over(
        Window.partitionBy("week_start").orderBy(F.desc("units"), "product_id")
    )
    top_sellers = weekly_sales.withColumn("place", rank).filter(F.col("place") <= top_n)
    week_totals = weekly_sales.groupBy("week_start").agg(
        F.sum("units").alias("week_units")
    )
    previous_week = weekly_sales.select(
        F.date_add("week_start", DAYS_PER_WEEK).alias("week_start"),
        "product_id",
        F.col("units").alias("previous_units"),
    )
    return (
        top_sellers.join(week_totals, "week_start")
        .join(previous_week, ["week_start", "product_id"], "left")
        .select(
            "week_start",
            "place",
            "product_id",
            "units",
            "order_count",
            (F.col("units") / F.col("week_units")).alias("share"),
            coalesce_zero("previous_units").alias("previous_units"),
        )
    )


def _join_product_attributes(
    lines: DataFrame, product_attributes: DataFrame
) -> DataFrame:
    """Join product attributes onto sold ``lines``, keeping each order's lines in the same partition."""
    if (size_bytes := measure_bytes(product_attributes)) <= BROADCAST_BYTES:
        return join_lookup(
            lines, product_attributes, ["product_id"], lookup_bytes=size_bytes
        )
    # The shuffle join reads the lines twice, so materialize them to avoid shuffling all orders twice.
    materialized_lines = materialize(lines, "sold-lines")
    return join_lookup(
        materialized_lines, product_attributes, ["product_id"], lookup_bytes=size_bytes
    ).repartition("order_id")


def _key_by_product_id(catalog: DataFrame) -> DataFrame:
    """Cast catalog product ids to bigint, dropping non-canonical ids such as ``007``, which orders never use."""
    numeric_id = F.col("product_id").try_cast("bigint")
    return catalog.filter(numeric_id.cast("string") == F.col("product_id")).withColumn(
        "product_id", numeric_id
    )
