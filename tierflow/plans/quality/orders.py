"""Validation and data profiling for bronze orders."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, FractionalType, StructType

from tierflow.functions.columns import (
    count_where,
    is_finite,
    named,
    coalesce_zero,
    total,
)
from tierflow.functions.orders import is_sale_quantity, order_day
from tierflow.parallel import run_in_parallel
from tierflow.sources.load_log import LoadReport
from tierflow.sources.scratch import repartition_evenly, materialize, small_tasks
from tierflow.sources.tables import Table

# Inclusive upper bound of each lag bucket, in days.
LAG_BUCKETS = {"future": -1, "on_time": 1, "week": 7, "month": 30}


def rule_violations() -> Column:
    """Return an order's rule violations as an array of ``(rule, offences)``, empty for a valid order."""
    order_date = order_day(F.col("date"))
    fee = F.col("shipping_fee")
    discount = F.col("discount")
    violations = {
        "missing_id": F.col("id").isNull(),
        "missing_customer": F.col("userId").isNull(),
        "bad_date": order_date.isNull(),
        "future_date": order_date > F.col("ingest_date"),
        "no_products": coalesce_zero(F.array_size("products")) == 0,
        "bad_money": (fee < 0)
        | ~is_finite(fee)
        | (discount < 0)
        | ~is_finite(discount),
        "missing_product": count_where(
            "products", lambda item: item["productId"].isNull()
        ),
        "bad_quantity": count_where(
            "products", lambda item: ~is_sale_quantity(item["quantity"])
        ),
    }

    def to_violation_array(rule: str, count: Column) -> Column:
        entry = F.struct(F.lit(rule).alias("rule"), count.alias("offences"))
        return F.when(count > 0, F.array(entry)).otherwise(F.array())

    return F.concat(
        *(
            to_violation_array(rule, count.cast("int"))
            for rule, count in violations.items()
        )
    )


def validate_orders(
    orders: DataFrame, clean_table: Table, quarantine_table: Table
) -> LoadReport:
    """Append each order to either the clean or the quarantine table, in a single commit.

    Quarantined orders list their violations in the ``rules`` column.
    """
    checked_orders = orders.withColumn("rules", rule_violations())
    is_valid = F.size("rules") == 0
    clean_loads, quarantine_loads = run_in_parallel(
        [
            partial(
                clean_table.stage,
                clean_table.regroup(checked_orders.filter(is_valid).drop("rules")),
            ),
            partial(
                quarantine_table.stage,
                quarantine_table.regroup(checked_orders.filter(~is_valid)),
            ),
        ]
    )
    clean_table.log.commit([*clean_loads, *quarantine_loads])
    return LoadReport(clean_loads, {"invalid": LoadReport(quarantine_loads).row_count})


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the total, null, distinct and most-frequent-value counts per ingest date and field.

    Arrays of structs are profiled per nested field, e.g. ``products[].quantity``. Counts are exact, and
    map-side aggregation prevents skew from frequent values. High-cardinality columns such as ids barely shrink
    in that step, so the input is repartitioned into small tasks and the result is materialized.
    """
    scalars, unpivoted_dfs = {}, []
    for name in columns:
        data_type = df.schema[name].dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StructType
        ):
            array_df = repartition_evenly(df, "ingest_date", [name])
            # The outer explode keeps dates with no elements in the profile, using a placeholder row that isn't counted.
            items = array_df.select(
                "ingest_date", F.posexplode_outer(named(name)).alias("place", "item")
            )
            fields = {
                f"{name}[].{field.name}": _cast_to_string(
                    F.col("item")[field.name], field.dataType
                )
                for field in data_type.elementType
            }
            unpivoted_dfs.append(
                _unpivot_fields(items, fields, F.col("place").isNotNull())
            )
        else:
            scalars[name] = _cast_to_string(named(name), data_type)
    if scalars:
        unpivoted_dfs.append(
            _unpivot_fields(
                repartition_evenly(df, "ingest_date", list(scalars)),
                scalars,
                F.lit(True),
            )
        )

    frequency = F.col("times")
    is_not_null = F.col("value").isNotNull()
    profile = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("ingest_date", "field", "value")
        .agg(F.count_if("counts").alias("times"))
        .groupBy("ingest_date", "field")
        .agg(
            total(frequency).alias("value_count"),
            total(F.when(~is_not_null, frequency)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            coalesce_zero(F.max(F.when(is_not_null, frequency))).alias("top_count"),
        )
    )
    with small_tasks(df):
        return materialize(profile, "profile")


def late_arrivals(orders: DataFrame) -> DataFrame:
    """Bucket the orders first seen on each ingest date by arrival lag, in days since the order date."""
    lag = F.datediff("ingest_date", order_day(F.col("date"))).alias("lag")
    first_seen = (
        orders.filter(F.col("id").isNotNull())
        .select("id", F.struct("ingest_date", "row_id", lag).alias("arrival"))
        .groupBy("id")
        .agg(F.min("arrival").alias("arrival"))
        .select("arrival.*")
    )
    lag_bucket = F.when(F.col("lag").isNull(), "unknown")
    for name, max_lag in LAG_BUCKETS.items():
        lag_bucket = lag_bucket.when(F.col("lag") <= max_lag, name)
    return (
        first_seen.groupBy(
            "ingest_date", lag_bucket.otherwise("older").alias("lag_band")
        )
        .agg(F.count("*").alias("order_count"), F.max("lag").alias("max_lag_days"))
        .withColumn(
            "share",
            F.col("order_count")
            / F.sum("order_count").over(Window.partitionBy("ingest_date")),
        )
    )


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    # Adding zero normalizes -0.0 to 0.0; they are equal but would cast to different strings.
    return (value + 0 if isinstance(data_type, FractionalType) else value).cast(
        "string"
    )


def _unpivot_fields(
    df: DataFrame, fields: dict[str, Column], is_counted: Column
) -> DataFrame:
    pairs = (
        F.struct(F.lit(name).alias("field"), value.alias("value"))
        for name, value in fields.items()
    )
    return df.select(
        "ingest_date", is_counted.alias("counts"), F.inline(F.array(*pairs))
    )
