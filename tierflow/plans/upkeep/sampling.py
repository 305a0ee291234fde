"""Deterministic sampling of bronze data for development."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.sources.load_log import LoadReport
from tierflow.sources.tables import Table


def sample_customers(orders: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all orders for approximately ``fraction`` of the customers.

    Sampling uses a hash of the seed and customer id, so it needs no shuffle and selects the same customers in later
    loads. A larger fraction gives a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), "userId"), 11)
        / 2.0**53
    )
    return orders.filter(F.col("userId").isNotNull() & (normalized_hash < fraction))


def write_dev_copy(
    orders: DataFrame, target: Table, fraction: float = 0.1, seed: int = 0
) -> LoadReport:
    """Overwrite ``target`` with the sampled customers' orders."""
    return target.overwrite(target.regroup(sample_customers(orders, fraction, seed)))
