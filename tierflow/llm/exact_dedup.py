"""Sort-based exact deduplication: sort by normalized text, then compare the full text of adjacent rows.

Sampled boundaries partition the normalized texts into ranges of about equal size. Each boundary is a composite key of
text prefix, text hash and document id, which keeps boundaries small and lets them split large duplicate groups. Each
range is sorted by full text using Spark's external sort. Groups that span ranges are merged by sorting the first row
of each partial group. Hashes are only used for partitioning and never determine whether two texts are equal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.columns import bucket_index
from tierflow.llm.rows import text_or_empty, expand_row_struct
from tierflow.session import get_shuffle_partitions

# Ranges are hash-partitioned across tasks, so several ranges per task are needed to avoid skew.
RANGES_PER_TASK = 8
MAX_RANGES = 2**16

_SAMPLES_PER_RANGE = 8
_RANGE_BOUND_BYTES = 32
# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace to one space, without trimming. Null text becomes an empty string."""
    return F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")


def mark_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Group documents by ``normalized_text`` and flag one row per group to keep.

    Adds ``normalized_text``, ``keep_id`` (the group's smallest id), ``group_size`` (its row count) and ``kept``.
    Exactly one row per group is kept, even with duplicate or null ids. Null and empty texts form one group.
    """
    range_bounds = _sample_range_bounds(documents_df)
    keyed_df = documents_df.select(
        F.struct("*").alias("row"), normalized_text().alias("content")
    )
    # Wrap the key in explode() so it is computed once; otherwise each filter reference would renormalize the text.
    keyed_df = keyed_df.withColumn(
        "key", F.explode(F.array(_sort_key(F.col("row.doc_id"))))
    )
    keyed_df = keyed_df.withColumn("range", bucket_index(F.col("key"), range_bounds))

    # Renormalizing after the shuffle is cheaper than shuffling both the raw and normalized text.
    partitioned_df = (
        keyed_df.select("row", "key", "range")
        .repartition("range")
        .select("*", "row.text")
    )
    local_runs_df = _mark_runs_per_range(
        partitioned_df.withColumn("content", normalized_text()).drop("text")
    )

    text_key = F.col("key.text")
    is_on_boundary = (text_key == F.get(range_bounds, F.col("range") - 1)["text"]) | (
        text_key == F.get(range_bounds, "range")["text"]
    )
    partial_groups_df = _mark_runs_per_range(keyed_df.filter(is_on_boundary)).filter(
        "opens"
    )
    partial_groups_df = partial_groups_df.select(
        "part",
        "content",
        "doc_id",
        text_key.alias("group"),
        F.col("group_size").alias("rows"),
    )
    merged_groups_df = _mark_runs(partial_groups_df, "group", F.col("rows")).select(
        "part", F.struct("keep_id", "group_size", "opens").alias("all")
    )

    # Safe to broadcast: about two small rows per range (one per boundary), for at most MAX_RANGES ranges.
    joined_df = local_runs_df.join(F.broadcast(merged_groups_df), "part", "left")
    return expand_row_struct(
        joined_df,
        normalized_text=F.col("content"),
        keep_id=F.coalesce("all.keep_id", "keep_id"),
        group_size=F.coalesce("all.group_size", "group_size"),
        kept=F.col("opens") & F.coalesce("all.opens", F.lit(True)),
    )


def _sort_key(doc_id: Column) -> Column:
    prefix = F.substring(F.col("content").cast("binary"), 1, _RANGE_BOUND_BYTES)
    text_key = F.struct(prefix.alias("head"), F.xxhash64("content").alias("hash"))
    return F.struct(text_key.alias("text"), doc_id.alias("doc_id"))


def _sample_range_bounds(documents_df: DataFrame) -> Column:
    """Sample the range start keys and return them as a sorted constant array, which is stable across task retries."""
    range_count = min(
        RANGES_PER_TASK * get_shuffle_partitions(documents_df.sparkSession), MAX_RANGES
    )
    fraction = min(1.0, _SAMPLES_PER_RANGE * range_count / max(documents_df.count(), 1))
    sample_df = (
        documents_df.select("doc_id", "text")
        .sample(fraction, seed=0)
        .withColumn("content", normalized_text())
    )
    keys_df = sample_df.agg(
        F.sort_array(F.collect_list(_sort_key(F.col("doc_id")))).alias("keys")
    )
    range_bounds = F.filter(
        "keys", lambda _, index: (index + 1) % _SAMPLES_PER_RANGE == 0
    )
    return F.from_json(
        F.lit(keys_df.select(F.to_json(range_bounds)).first()[0]),
        keys_df.schema["keys"].dataType,
    )


def _mark_runs_per_range(keyed_df: DataFrame) -> DataFrame:
    """Mark runs of identical text within each range and add a ``part`` join key for each run."""
    runs_df = _mark_runs(
        keyed_df.withColumn("doc_id", F.col("key.doc_id")), "range", F.lit(1)
    )
    return runs_df.withColumn("part", F.struct("range", "key.text.hash", "keep_id"))


def _mark_runs(df: DataFrame, partition_col: str, weight: Column) -> DataFrame:
    """Sort each window partition by content and mark runs of duplicates. ``opens`` flags the first row of each run."""
    ordered_window = Window.partitionBy(partition_col).orderBy(
        "content", F.asc_nulls_last("doc_id")
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy(partition_col, "run")
    return (
        df.withColumn(
            "opens", ~F.col("content").eqNullSafe(F.lag("content").over(ordered_window))
        )
        .withColumn("run", F.sum(F.col("opens").cast("int")).over(cumulative_window))
        .withColumns(
            {
                "keep_id": F.min("doc_id").over(run_window),
                "group_size": F.sum(weight).over(run_window),
            }
        )
    )
