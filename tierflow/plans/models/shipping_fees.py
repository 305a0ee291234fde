"""Imputation of missing shipping fees."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.columns import count_where, is_finite, weighted_sum
from tierflow.functions.orders import is_sold, sold_units
from tierflow.operators.sales import current_orders
from tierflow.sources.scratch import materialize

# Linear spline knots per feature. The curve extrapolates linearly beyond the last knot covered by the training data.
_SPLINE_KNOTS = {
    "line_count": (1, 2, 3, 4, 6, 8, 10, 12, 16, 24, 48),
    "units": (1, 2, 4, 8, 12, 16, 24, 32, 48, 64, 128),
}


def impute_shipping_fee(orders: DataFrame, cutoff_date: date) -> DataFrame:
    """Return current orders with ``shipping_fee`` imputed where it is null, negative or non-finite.

    The fee is regressed on basket size using orders ingested before ``cutoff_date``. Adds ``predicted_fee`` for every
    order, ``fee_imputed``, and the order's ``role``: ``train``, ``test`` or ``imputed``.
    """
    fee = F.col("shipping_fee")
    has_valid_fee = F.coalesce(is_finite(fee) & (fee >= 0), F.lit(False))
    order_features = current_orders(orders).withColumns(
        {
            "line_count": count_where("products", is_sold),
            "units": sold_units(F.col("products")),
            "role": F.when(~has_valid_fee, "imputed")
            .when(F.col("ingest_date") < cutoff_date, "train")
            .otherwise("test"),
        }
    )
    order_features = materialize(order_features, "orders")
    predictions = order_features.withColumn(
        "predicted_fee", _fit_fee_curve(order_features.filter(F.col("role") == "train"))
    )
    return predictions.drop(*_SPLINE_KNOTS).withColumns(
        {
            "fee_imputed": ~has_valid_fee,
            "shipping_fee": F.when(has_valid_fee, fee).otherwise(
                F.col("predicted_fee")
            ),
        }
    )


def _fit_fee_curve(training: DataFrame) -> Column:
    """Fit a linear spline to the median fee per basket size and return it as a column expression.

    Errors are weighted relative to the fee, so an outlier cannot distort the fit even if it is a basket size's only fee.
    """
    median = F.percentile_approx("shipping_fee", 0.5)
    fees_by_size = materialize(
        training.groupBy(*_SPLINE_KNOTS).agg(
            median.alias("fee"), F.count("*").alias("orders")
        ),
        "tariff",
    )
    if not (
        overall_median := fees_by_size.filter(F.col("fee") > 0)
        .agg(F.percentile("fee", 0.5, F.col("orders")))
        .first()[0]
    ):
        return F.lit(0.0)
    basis_terms = [
        F.greatest(F.col(name) - knot, F.lit(0.0))
        for name, knots in _SPLINE_KNOTS.items()
        for knot in (0, *knots)
    ]
    label = F.col("fee") / overall_median
    weight = F.col("orders") / F.pow(F.greatest(label, F.lit(1.0)), 2)
    examples = fees_by_size.select(
        array_to_vector(F.array(*basis_terms)).alias("features"),
        label.alias("label"),
        weight.alias("w"),
    )

    model = LinearRegression(weightCol="w", regParam=1e-5, solver="normal").fit(
        examples.filter(F.col("w") > 0)
    )
    predicted_fee = (
        weighted_sum(basis_terms, model.coefficients) + model.intercept
    ) * overall_median
    return F.when(
        is_finite(predicted_fee), F.greatest(predicted_fee, F.lit(0.0))
    ).otherwise(overall_median)
