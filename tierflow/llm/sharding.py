"""Split a corpus into shards stratified by source.

The rows of each source are shuffled by a seeded hash and ranked. Dividing each rank by the source's row count spreads
every source evenly over [0, 1), so sorting by that fraction interleaves the sources proportionally. Any contiguous
range, such as a shard or a prefix of one, then has the same source distribution as the corpus.

Both sort keys are uniformly distributed, so equal-width buckets of [0, 1) balance both sorts even with skewed sources.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.columns import named
from tierflow.llm.rows import row_key, uniform, expand_row_struct
from tierflow.operators.skew import scan_in_order
from tierflow.session import get_shuffle_partitions
from tierflow.sources.scratch import ScratchSpace, materialize

_SLICES_PER_TASK = 8


def assign_shards(
    documents: DataFrame, num_shards: int, *, source: str = "source", seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` to each row, and a contiguous zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row. The result depends on the rows and the ``seed``, not on the input
    partitioning. A null ``source`` is treated as a separate source. Rows with the same id, text and source get
    consecutive positions; documents that only share their text are assigned independently.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    stratum = F.xxhash64(named(source))
    # Unlike a struct, a string key needs no cast to join its stored copy, so the join and the window share one shuffle.
    key = row_key(stratum).cast("string")
    keyed = documents.select(
        F.struct("*").alias("row"), key.alias("key"), stratum.alias("stratum")
    )

    duplicate_offset = F.row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    positioned = keyed.drop("stratum").join(_interleave(keyed, seed), "key")
    positioned = positioned.withColumn("place", F.col("first_place") + duplicate_offset)
    shard = _integer_divide(F.col("place") * num_shards, F.col("places"))
    shard_start = _integer_divide(
        shard * F.col("places") + num_shards - 1, F.lit(num_shards)
    )
    return expand_row_struct(
        positioned, shard=shard.cast("int"), slot=F.col("place") - shard_start
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to ``path/shard=N/``. Read files in name order to get slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _interleave(keyed: DataFrame, seed: int) -> DataFrame:
    """Return each key's start position in the interleaved order (``first_place``) and the total rows (``places``)."""
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(keyed.sparkSession)
    row_count = F.col("count")

    def add_rank(df: DataFrame, group_col: str, sort_col: str) -> DataFrame:
        block = F.floor(F.col(sort_col) * num_slices)
        return scan_in_order(
            df,
            [group_col],
            [sort_col, "key"],
            block,
            running={"rank": row_count},
            totals={"size": row_count},
        )

    with ScratchSpace(keyed.sparkSession, "interleaving") as scratch:
        key_counts = (
            keyed.groupBy("key", "stratum")
            .count()
            .withColumn("draw", uniform(F.lit(seed), "key"))
        )
        # Add a pseudorandom offset per source; otherwise all single-row sources would collide on the same fraction.
        fraction = (
            F.col("rank") - row_count + uniform(F.lit(seed), "stratum")
        ) / F.col("size")
        ranked = add_rank(scratch.store(key_counts), "stratum", "draw")
        normalized = ranked.select(
            "key", "count", fraction.alias("fraction"), F.lit(0).alias("corpus")
        )
        ordered = add_rank(scratch.store(normalized), "corpus", "fraction")
        positions = ordered.select(
            "key",
            (F.col("rank") - row_count).alias("first_place"),
            F.col("size").alias("places"),
        )
        return materialize(positions, "places")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
