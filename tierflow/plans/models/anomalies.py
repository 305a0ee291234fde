"""Anomaly detection for orders, such as scanning errors and discount abuse."""

import math
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.columns import count_where, is_finite, coalesce_zero, map_lookup
from tierflow.functions.orders import compute_amount, order_day, sold_units
from tierflow.operators.bounded import collect_bounded
from tierflow.operators.lines import ORDER_COLUMN_MAPPING
from tierflow.operators.sales import current_orders
from tierflow.operators.skew import with_global_row_number
from tierflow.sources.scratch import materialize

REVIEW_SHARE = 0.01

# Values are binned on a signed log scale. No finite double reaches the last bin, which holds non-finite values.
_BINS_PER_DOUBLING = 2
_MAX_BIN = 1100 * _BINS_PER_DOUBLING


def order_anomaly_scores(
    orders: DataFrame, review_share: float = REVIEW_SHARE
) -> DataFrame:
    """Return each current order's anomaly ``score``, rank (``place``, most anomalous first) and main ``reason``.

    One histogram is fitted per feature. An order's surprisal for a feature, in bits, comes from the empirical
    probability of a value at least as extreme in the nearer tail, as in Li et al., "ECOD" (2022). The score is
    the L2 norm of the surprisals, so one extreme outlier outweighs several mild ones. The top ``review_share``
    of orders are flagged with ``needs_review``.
    """
    features = _features()
    binned = orders.select(
        "id",
        "row_id",
        "userId",
        *(_log_scale_bin(value).alias(name) for name, value in features.items())
    )
    binned = materialize(
        current_orders(binned).drop("row_id").withColumnsRenamed(ORDER_COLUMN_MAPPING),
        "order-features",
    )

    top_feature = F.greatest(
        *(
            F.struct(F.col(name).alias("bits"), F.lit(name).alias("name"))
            for name in features
        )
    )
    score = F.sqrt(sum(F.col(name) * F.col(name) for name in features))
    scored = binned.withColumns(_fit_surprisal_scores(binned, list(features))).select(
        *ORDER_COLUMN_MAPPING.values(),
        score.alias("score"),
        top_feature["name"].alias("reason")
    )
    scored = materialize(scored, "order-scores").withColumn(
        "usualness", -F.col("score")
    )
    needs_review = F.col("place") <= F.ceil(F.col("places") * review_share)
    return with_global_row_number(scored, ["usualness", "order_id"]).select(
        *ORDER_COLUMN_MAPPING.values(),
        "place",
        "score",
        "reason",
        needs_review.alias("needs_review")
    )


def _features() -> dict[str, Column]:
    """Return feature expressions keyed by the name reported in ``reason``. Nulls have zero surprisal."""
    goods_amount = F.greatest(compute_amount(sold_units(F.col("products"))), F.lit(1.0))
    incomplete_lines = count_where(
        "products", lambda item: item["productId"].isNull() | item["quantity"].isNull()
    )
    return {
        "line_count": coalesce_zero(F.array_size("products")),
        "largest_quantity": F.array_max("products.quantity"),
        "smallest_quantity": F.array_min("products.quantity"),
        "incomplete_lines": incomplete_lines,
        "shipping_fee": F.col("shipping_fee"),
        "discount_percent": F.col("discount") / goods_amount * 100,
        "days_late": F.datediff("ingest_date", order_day(F.col("date"))),
    }


def _log_scale_bin(value: Column) -> Column:
    as_double = value.cast("double")
    signed_log = F.signum(as_double) * F.ceil(
        F.log2(1 + F.abs(as_double)) * _BINS_PER_DOUBLING
    )
    return F.when(~is_finite(as_double), _MAX_BIN).otherwise(signed_log).cast("int")


def _fit_surprisal_scores(binned: DataFrame, features: list[str]) -> dict[str, Column]:
    """Build an expression per feature that maps its bin to a surprisal in bits."""
    histograms = defaultdict(dict)
    counts = (
        binned.unpivot([], features, "feature", "bin")
        .dropna()
        .groupBy("feature", "bin")
        .count()
    )
    for name, bin_number, count in collect_bounded(counts, "bins"):
        histograms[name][bin_number] = count
    surprisals = {
        name: coalesce_zero(map_lookup(F.col(name), _surprisal_per_bin(bins)))
        for name, bins in histograms.items()
    }
    return {**dict.fromkeys(features, F.lit(0.0)), **surprisals}


def _surprisal_per_bin(histogram: dict[int, int]) -> dict[int, float]:
    bins = sorted(histogram)
    total_count = sum(histogram.values())
    surprisals = {}
    for bin_number, cumulative_count in zip(
        bins, accumulate(histogram[b] for b in bins), strict=True
    ):
        tail_count = min(
            cumulative_count, total_count - cumulative_count + histogram[bin_number]
        )
        surprisals[bin_number] = max(0.0, math.log2(total_count / (2 * tail_count)))
    return surprisals
