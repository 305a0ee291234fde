"""Repeat purchase propensity scoring per customer."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.columns import total, weighted_sum
from tierflow.operators.sales import order_facts
from tierflow.sources.scratch import materialize

_FEATURE_COLUMNS = ("past_orders", "recent_orders", "days_idle", "days_known")


def repeat_purchase_scores(
    orders: DataFrame, cutoff_date: date, horizon_days: int = 14
) -> DataFrame:
    """Predict each existing customer's ``probability`` of ordering in the ``horizon_days`` starting at ``cutoff_date``.

    The model is trained with the cutoff shifted back one horizon, so its labels are fully observed.
    ``ordered_again`` is the actual outcome, to the extent that ``orders`` covers it, and is held out from training.
    """
    daily_orders = (
        order_facts(orders)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "ingest_date")
        .count()
    )
    daily_orders = materialize(daily_orders, "visits")

    training = _build_labeled_features(
        daily_orders.filter(F.col("ingest_date") < cutoff_date),
        cutoff_date - timedelta(horizon_days),
        horizon_days,
    )
    # Collapse customers with identical features and label into one weighted example to keep iterations cheap.
    label = F.col("ordered_again").cast("double").alias("label")
    examples = materialize(
        training.groupBy(*_FEATURE_COLUMNS, label).count(), "examples"
    )
    positive_count, total_count = examples.agg(
        total(F.col("label") * F.col("count")), total("count")
    ).first()

    probability = (
        _fit_logistic_regression(examples)
        if 0 < positive_count < total_count
        else F.lit((positive_count + 1) / (total_count + 2))
    )
    return _build_labeled_features(daily_orders, cutoff_date, horizon_days).select(
        "customer_id",
        "past_orders",
        "days_idle",
        "ordered_again",
        probability.alias("probability"),
    )


def _build_labeled_features(
    daily_orders: DataFrame, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Build each customer's features from before ``cutoff_date``, labeled by whether they ordered within the horizon."""
    age_days = F.datediff(F.lit(cutoff_date), "ingest_date")
    past_age_days = F.when(age_days > 0, age_days)
    return (
        daily_orders.groupBy("customer_id")
        .agg(
            total(F.when(age_days > 0, F.col("count"))).alias("past_orders"),
            total(F.when(past_age_days <= horizon_days, F.col("count"))).alias(
                "recent_orders"
            ),
            F.min(past_age_days).alias("days_idle"),
            F.max(past_age_days).alias("days_known"),
            F.bool_or(age_days.between(1 - horizon_days, 0)).alias("ordered_again"),
        )
        .filter(F.col("past_orders") > 0)
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit a logistic regression of ``label`` on the features and return the probability as a column expression."""
    # Orders expected since the last one at the customer's historical rate. A high value suggests churn.
    expected_orders = F.col("past_orders") * F.col("days_idle") / F.col("days_known")
    features = [*map(F.log1p, _FEATURE_COLUMNS), F.log1p(expected_orders)]
    regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
    model = regression.fit(
        examples.withColumn("features", array_to_vector(F.array(*features)))
    )
    return 1 / (
        1 + F.exp(-weighted_sum(features, model.coefficients) - model.intercept)
    )
