"""Skew-resistant joins and window functions for data with hot keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegralType,
    NumericType,
)

from tierflow.functions.columns import bucket_index, named, coalesce_zero, total
from tierflow.operators.bounded import collect_bounded
from tierflow.session import get_shuffle_partitions

HOT_KEY_ROWS = 50_000
BROADCAST_BYTES = 32 * 2**20
MAX_SALT_BUCKETS = 1024

_SAMPLES_PER_BLOCK = 50
# Each Bloom filter word takes 32 bytes as a hash table row.
_BLOOM_FILTER_WORDS = BROADCAST_BYTES // 32


def get_salt_bucket_count(rows: DataFrame) -> int:
    """Return the number of buckets to split a hot key into: a few per shuffle partition, up to a cap."""
    return min(4 * get_shuffle_partitions(rows.sparkSession), MAX_SALT_BUCKETS)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, plus ``extra_aggs`` over all rows of that key.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    latest_columns = [
        F.max_by(named(name), version).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*latest_columns, *extra_aggs)


@dataclass(frozen=True)
class HotKeys:
    """A predicate (``test``) matching rows with a hot key, and the total ``row_count`` of those keys."""

    test: Column
    row_count: int


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> HotKeys | None:
    """Return the keys with too many rows for one task, or None if there are none.

    Only the ``get_salt_bucket_count(rows)`` most frequent keys can be hot: any other key has fewer rows than an
    evenly sized shuffle partition.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = rows.groupBy(key_hash).count().filter(F.col("count") > hot_rows)
    top_counts = dict(
        key_counts.orderBy(F.desc("count")).take(get_salt_bucket_count(rows))
    )
    return (
        HotKeys(key_hash.isin(list(top_counts)), sum(top_counts.values()))
        if top_counts
        else None
    )


def measure_bytes(rows: DataFrame) -> int:
    """Estimate the size of ``rows`` as an in-memory hash table: 8 bytes per field plus variable-length data."""
    fixed_width_types = (NumericType, DateType, BooleanType)
    var_length_columns = [
        named(field.name)
        for field in rows.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    row_bytes = F.lit(8 * (len(rows.columns) + 2))
    if var_length_columns:
        row_bytes += F.octet_length(F.struct(*var_length_columns).cast("string"))
    return rows.agg(total(row_bytes)).first()[0]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    lookup_bytes: int | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
    hot_rows: int = HOT_KEY_ROWS,
    sieve: bool = False,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``lookup`` table with few rows per join key.

    The lookup is broadcast if it is small; its size is estimated unless ``lookup_bytes`` is given. Otherwise both
    sides are shuffled, with hot keys salted across tasks and their lookup rows replicated for every salt value.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The join keys must have the same types on both
    sides.

    With ``sieve``, inner and semi joins use a Bloom filter to drop most unmatched rows before the shuffle, which is
    worthwhile for wide rows.
    """
    if (
        measure_bytes(lookup) if lookup_bytes is None else lookup_bytes
    ) <= broadcast_bytes:
        return rows.join(F.broadcast(lookup), list(keys), how)
    if sieve and how in ("inner", "left_semi"):
        rows = bloom_prefilter(rows, lookup, keys)
    hot_keys = find_hot_keys(rows, keys, hot_rows)
    if hot_keys is None:
        return rows.join(lookup.hint("merge"), list(keys), how)
    num_buckets = F.when(hot_keys.test, get_salt_bucket_count(rows)).otherwise(1)
    # Integer columns such as ids are a cheap source of salt. Without any, the partition id still spreads the rows.
    salt_columns = [
        named(field.name)
        for field in rows.schema
        if isinstance(field.dataType, IntegralType)
    ]
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *salt_columns), num_buckets)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the ``rows`` whose ``keys`` are in ``lookup``, plus some false positives, without shuffling ``rows``.

    Broadcasts a fixed-size Bloom filter that sets three bits of one word per key. The false positive rate is 6% at
    10 million keys and close to 100% at 100 million or more.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    bit_offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, offset) for offset in bit_offsets),
    )
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(_BLOOM_FILTER_WORDS))
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    all_bits_set = F.col("_bits").bitwiseAND(bitmask) == bitmask
    return rows.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & all_bits_set,
        "left_semi",
    )


def hot_key_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_rows: int = HOT_KEY_ROWS,
) -> Column | None:
    """Build a ``block`` column for :func:`scan_in_order` that range-partitions hot keys, or None if there are none.

    The boundaries are the quantiles of a fixed-size sample. They affect load balancing but not results, so ``rows``
    can be any cheaper DataFrame with a similar distribution.
    """
    hot_keys = find_hot_keys(rows, keys, hot_rows)
    if hot_keys is None:
        return None
    num_blocks = get_salt_bucket_count(rows)
    sort_keys_df = rows.filter(hot_keys.test).select(*order)
    sample_size = _SAMPLES_PER_BLOCK * num_blocks
    sample_df = sort_keys_df.sample(min(1.0, sample_size / hot_keys.row_count), seed=0)
    sample = collect_bounded(
        sample_df.orderBy(*order), "sampled rows", bound=4 * sample_size
    )
    quantiles = [
        sample[len(sample) * index // num_blocks]
        for index in range(1, num_blocks)
        if sample
    ]
    boundaries = F.array(*map(_literal, quantiles))
    bucket = bucket_index(
        F.struct(*order), boundaries.cast(ArrayType(sort_keys_df.schema.toNullable()))
    )
    # A non-nullable bucket lets Spark filter for hot-key rows without evaluating the bucket search.
    return F.when(hot_keys.test, coalesce_zero(bucket))


def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    *,
    running: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and sorted by ``order``, splitting hot keys across tasks.

    The keyword arguments map output column names to input expressions: ``running`` for cumulative sums, ``totals``
    for per-key sums, ``previous`` for lag and ``following`` for lead. ``order`` must be unique within a key.

    ``block`` splits a key's rows into contiguous ranges and must be non-decreasing in ``order``; it is null for keys
    that are not split. Blocks are processed in parallel, then adjusted using one summary row per block.
    """
    running, totals, previous, following = (
        exprs or {} for exprs in (running, totals, previous, following)
    )
    partition_keys = list(keys) if block is None else [*keys, "_block"]
    if block is not None:
        rows = rows.withColumn("_block", block)

    block_window = Window.partitionBy(*partition_keys)
    ordered_window = block_window.orderBy(*order)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed_df = rows.select(
        "*",
        *(
            coalesce_zero(F.sum(value).over(running_window)).alias(name)
            for name, value in running.items()
        ),
        *(
            coalesce_zero(F.sum(value).over(block_window)).alias(name)
            for name, value in totals.items()
        ),
        *(
            F.lag(value).over(ordered_window).alias(name)
            for name, value in previous.items()
        ),
        *(
            F.lead(value).over(ordered_window).alias(name)
            for name, value in following.items()
        ),
        F.lag(F.lit(False), 1, True).over(ordered_window).alias("_opens"),
        F.lead(F.lit(False), 1, True).over(ordered_window).alias("_closes"),
    )
    if block is None:
        return windowed_df.drop("_opens", "_closes")

    sort_key = F.struct(*order)
    block_summaries = (
        rows.filter(F.col("_block").isNotNull())
        .groupBy(*partition_keys)
        .agg(
            *(
                total(value).alias(name)
                for name, value in {**running, **totals}.items()
            ),
            *(
                F.max_by(value, sort_key).alias(name)
                for name, value in previous.items()
            ),
            *(
                F.min_by(value, sort_key).alias(name)
                for name, value in following.items()
            ),
        )
    )
    key_window = Window.partitionBy(*keys)
    summary_window = key_window.orderBy("_block")
    carry_struct = F.struct(
        *(
            F.sum(name)
            .over(summary_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(name)
            for name in running
        ),
        *(F.sum(name).over(key_window).alias(name) for name in totals),
        *(F.lag(name).over(summary_window).alias(name) for name in previous),
        *(F.lead(name).over(summary_window).alias(name) for name in following),
    )
    carry = F.col("_carry")
    corrections = {
        **{name: F.col(name) + coalesce_zero(carry[name]) for name in running},
        **{name: F.coalesce(carry[name], name) for name in totals},
        **{
            name: F.when(F.col("_opens"), carry[name]).otherwise(F.col(name))
            for name in previous
        },
        **{
            name: F.when(F.col("_closes"), carry[name]).otherwise(F.col(name))
            for name in following
        },
    }
    return (
        windowed_df.join(
            block_summaries.select(*partition_keys, carry_struct.alias("_carry")),
            partition_keys,
            "left",
        )
        .withColumns(corrections)
        .drop("_block", "_opens", "_closes", "_carry")
    )


def with_global_row_number(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a one-based row number (``place``) by a unique ``order`` and the row count (``places``), in parallel."""
    single_key_df = rows.withColumn("_all", F.lit(0))
    block = hot_key_blocks(single_key_df, ["_all"], order)
    one = F.lit(1)
    numbered_df = scan_in_order(
        single_key_df,
        ["_all"],
        order,
        block,
        running={"place": one},
        totals={"places": one},
    )
    return numbered_df.drop("_all")


def _literal(value: object) -> Column:
    return F.struct(*map(_literal, value)) if isinstance(value, Row) else F.lit(value)
