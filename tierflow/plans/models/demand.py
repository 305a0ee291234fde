"""One-week-ahead demand forecasting per product."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.columns import total
from tierflow.operators.bounded import collect_bounded, join_number_lookup
from tierflow.operators.sales import sold_lines
from tierflow.sources.scratch import ScratchSpace, materialize

# Hyperparameter grid: the weight decay per week of age, and the quantile of past weekly units to forecast.
_DECAY_FACTORS = (0.6, 0.8, 0.9, 1.0)
_QUANTILES = (0.5, 0.4, 0.6)

# Weeks are numbered backward from the forecast week, which is week 0.
_VALIDATION_WEEKS = (1, 2)


def demand_forecast(orders: DataFrame, forecast_start: date) -> DataFrame:
    """Forecast each product's units for the seven days starting at ``forecast_start``, using all earlier sales.

    The forecast is a weighted quantile, near the median, of the product's weekly units. It is robust to a one-off
    bulk order but fully reflects recurring ones. Weeks are weighted by recency and by total lines sold, which
    downweights sparse weeks dated before data collection began. All products share the decay and quantile with the
    lowest absolute error in a backtest on the last two weeks. ``actual_units`` holds the observed sales, to the
    extent that ``orders`` covers the forecast week.
    """
    weeks_ago = F.col("weeks_ago")
    lines = (
        sold_lines(orders)
        .withColumn(
            "weeks_ago", F.ceil(F.datediff(F.lit(forecast_start), "order_day") / 7)
        )
        .filter(weeks_ago >= 0)
    )
    weekly_sales = lines.groupBy("product_id", "weeks_ago").agg(
        F.sum("quantity").alias("units"), F.count("*").alias("lines")
    )
    with ScratchSpace(orders.sparkSession, "weekly-units") as scratch:
        weekly_sales = scratch.store(weekly_sales)
        volumes = dict(
            collect_bounded(weekly_sales.groupBy("weeks_ago").sum("lines"), "weeks")
        )
        products = (
            join_number_lookup(weekly_sales, "volume", "weeks_ago", volumes)
            .groupBy("product_id")
            .agg(
                F.max(weeks_ago).alias("oldest"),
                F.sort_array(
                    F.collect_list(F.struct("units", "weeks_ago", "volume")), asc=False
                ).alias("weeks"),
                *(
                    total(F.when(weeks_ago == week, F.col("units"))).alias(
                        f"units_{week}"
                    )
                    for week in (0, *_VALIDATION_WEEKS)
                ),
            )
        )
        products = materialize(products.filter(F.col("oldest") > 0), "weekly-demand")

    return products.select(
        "product_id",
        F.col("units_1").alias("last_week_units"),
        F.col("units_0").alias("actual_units"),
        _forecast(volumes, 0, *_tune_hyperparameters(products, volumes)).alias(
            "forecast_units"
        ),
    )


def _tune_hyperparameters(
    products: DataFrame, volumes: Mapping[int, int]
) -> tuple[float, float]:
    """Return the decay and quantile with the lowest validation error, using a single-pass grid search."""
    param_grid = [
        (decay, quantile) for quantile in _QUANTILES for decay in _DECAY_FACTORS
    ]
    error_exprs = (
        total(
            sum(
                F.abs(_forecast(volumes, week, *params) - F.col(f"units_{week}"))
                for week in _VALIDATION_WEEKS
            )
        )
        for params in param_grid
    )
    errors = list(products.agg(*error_exprs).first())
    return param_grid[errors.index(min(errors))]


def _forecast(
    volumes: Mapping[int, int], target_week: int, decay: float, quantile: float
) -> Column:
    """Return the weighted ``quantile`` of a product's weekly units before ``target_week``, including zero-sale weeks."""
    weight_threshold = (1 - quantile) * sum(
        volume * decay ** (week - target_week)
        for week, volume in volumes.items()
        if week > target_week
    )
    # Weeks are sorted by units descending, so the quantile is where the cumulative weight first exceeds the threshold.
    return F.expr(f"""aggregate(
            filter(weeks, past -> past.weeks_ago > {target_week}),
            named_struct('weight', 0D, 'units', 0D),
            (seen, past) -> if(seen.weight > {weight_threshold:e}, seen, named_struct(
                'weight', seen.weight + past.volume * pow({decay:e}, past.weeks_ago - {target_week}),
                'units', double(past.units)
            )),
            seen -> if(seen.weight > {weight_threshold:e}, seen.units, 0D)
        )""")
