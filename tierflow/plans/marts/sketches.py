"""Approximate aggregations using compact, mergeable sketches that avoid shuffling raw keys."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.orders import compute_amount, week_start
from tierflow.operators.sales import order_facts
from tierflow.operators.skew import get_salt_bucket_count
from tierflow.sources.load_log import LoadReport
from tierflow.sources.merging import stage_upsert
from tierflow.sources.scratch import cached
from tierflow.sources.tables import Table

# 2**14 registers take 16 KB and give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# The id filter is a split-block Bloom filter. At 21 bits per id, the false positive rate is about 1 in 2,000.
_WORDS_PER_BLOCK = 4
_IDS_PER_BLOCK = 12


def write_daily_sketches(orders: DataFrame, sketch_table: Table) -> LoadReport:
    """Upsert HyperLogLog sketches of customers and orders for each ingest date in ``orders``."""
    daily_sketches = orders.groupBy("ingest_date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("userId", DISTINCT_PRECISION).alias("customers"),
        F.hll_sketch_agg("id", DISTINCT_PRECISION).alias("orders"),
    )
    with cached(daily_sketches):
        return sketch_table.log.commit(
            stage_upsert(sketch_table, daily_sketches, ["ingest_date"])
        )


def estimate_distinct_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per day, week and month by merging the daily sketches."""
    day = F.col("ingest_date")
    periods = F.create_map(
        F.lit("day"),
        day,
        F.lit("week"),
        week_start(day),
        F.lit("month"),
        F.trunc(day, "month"),
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("customers", "orders")
            ),
        )
    )


def order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the goods amount of current orders, per ingest week."""
    quantiles = [percentile / 100 for percentile in percentiles]
    values = F.percentile_approx(
        compute_amount(F.col("units")), quantiles, QUANTILE_ACCURACY
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "values")
    ).alias("percent", "order_value")
    return (
        order_facts(orders)
        .filter(F.col("units") > 0)
        .groupBy(week_start("ingest_date").alias("week_start"))
        .agg(F.count("*").alias("order_count"), values.alias("values"))
        .select("week_start", "order_count", by_percentile)
        .select("week_start", "percent", "order_count", "order_value")
    )


def find_heavy_hitters(orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find customers and products with at least ``min_share`` of all order lines, using frequent-items sketches.

    The sketches are sized for an error below 5% of ``min_share``. Keys estimated at 90% of the threshold or more are
    reported, so there are no false negatives and no key below 85% of the threshold is returned.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(60 / min_share)
    keys = F.create_map(F.lit("customer"), "userId", F.lit("product"), "product_id")
    # Merge sketches in two stages; otherwise a single task would receive one from every input split.
    return (
        orders.select("userId", F.explode("products.productId").alias("product_id"))
        .select(F.explode(keys).alias("key_kind", "key_id"))
        .filter(F.col("key_id").isNotNull())
        .withColumn("lane", F.spark_partition_id() % get_salt_bucket_count(orders))
        .groupBy("key_kind", "lane")
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"approx_top_k_accumulate(key_id, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("key_kind")
        .agg(
            F.sum("lines").alias("total_lines"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .withColumn("top", F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .select(
            "key_kind", F.inline("top").alias("key_id", "line_estimate"), "total_lines"
        )
        .filter(F.col("line_estimate") >= 0.9 * min_share * F.col("total_lines"))
    )


def build_id_bloom_filter(orders: DataFrame, filter_table: Table) -> LoadReport:
    """Write a Bloom filter of the order ids as a table with one row per block.

    Storing it as a table lets it scale beyond a single machine and be probed with a regular join.
    """
    ids = orders.select("id").dropna()
    num_blocks = 1 + ids.agg(F.approx_count_distinct("id")).first()[0] // _IDS_PER_BLOCK
    words = (F.bit_or(mask).alias(word) for word, mask in _id_bit_masks().items())
    blocks = ids.groupBy(_id_block(num_blocks)).agg(*words)
    return filter_table.overwrite(
        blocks.withColumn("blocks", F.lit(num_blocks).cast("bigint"))
    )


def probe_id_bloom_filter(df: DataFrame, filter_table: Table) -> DataFrame:
    """Add ``maybe_stored`` to rows with distinct ``id``s. False means the order is definitely new."""
    blocks = filter_table.read()
    first_block = blocks.first()
    mask_matches = (
        F.col(word).bitwiseAND(mask).eqNullSafe(mask)
        for word, mask in _id_bit_masks().items()
    )
    probed = df.select("*", _id_block(first_block.blocks if first_block else 1)).join(
        blocks, "block", "left"
    )
    return probed.select(
        *df.columns, reduce(operator.and_, mask_matches).alias("maybe_stored")
    )


def _id_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_blocks)).alias("block")


def _id_bit_masks() -> dict[str, Column]:
    """Return an id's bit mask for each word of its block, built from two hashed bit positions."""

    def bit_mask(seed: int) -> Column:
        position = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(64)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

    return {
        f"word_{word}": bit_mask(2 * word).bitwiseOR(bit_mask(2 * word + 1))
        for word in range(_WORDS_PER_BLOCK)
    }
