"""Temporary storage for intermediate results that survives executor loss and is cleaned up when the run ends."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierflow.errors import TierflowError
from tierflow.functions.columns import named
from tierflow.session import (
    MAX_PARALLELISM_CONF,
    default_settings,
    get_shuffle_partitions,
    get_conf_bytes,
)
from tierflow.sources.files import (
    create_temp_dir,
    input_bytes,
    owned_paths,
    generate_unique_name,
)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SMALL_TASK_BYTES = 8 * 2**20

# Spark's size estimate for an RDD-backed DataFrame.
_UNKNOWN_BYTES = 2**63 - 1
_PARTITION_SIZE_KEYS = [
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
]
_CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
# Above this partition count, shuffle writers buffer rows in memory. A rebalance splits large partitions anyway.
_UNBUFFERED_PARTITIONS = 200

_run_dirs: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint directory. Only local mode falls back to the system temp directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise TierflowError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory. Its contents are deleted when the process exits."""
    if (checkpoint_dir := get_checkpoint_dir(spark)) not in _run_dirs:
        _run_dirs[checkpoint_dir] = create_temp_dir(spark, checkpoint_dir)
    path = f"{_run_dirs[checkpoint_dir]}/{label}-{generate_unique_name()}"
    owned_paths.add([path])
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, computing it once and truncating its lineage."""
    return ScratchSpace(df.sparkSession, label).store(df)


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows in the same pass."""
    return ScratchSpace(df.sparkSession, label).store_counting(df)


class ScratchSpace:
    """Stores a job's intermediate tables. When used as a context manager, deletes them on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._label = label
        self._folders: list[str] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a scratch path as Parquet and read it back."""
        self._folders.append(path := new_scratch_path(self._spark, self._label))
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def store_counting(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like :meth:`store`, but also count all rows, or those matching ``condition``, in the same pass."""
        observation = Observation()
        count_expr = F.count("*") if condition is None else F.count_if(condition)
        materialized_df = self.store(df.observe(observation, count_expr.alias("count")))
        return materialized_df, observation.get["count"]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        owned_paths.remove(self._spark, self._folders)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` on the executors for the duration of the block. Lost partitions are recomputed from lineage."""
    with default_settings(
        df.sparkSession, {_CACHED_PLAN_PARTITIONING_KEY: True, **MAX_PARALLELISM_CONF}
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def small_tasks(source_df: DataFrame) -> Iterator[None]:
    """Cap partition sizes within the block, so a larger ``source_df`` produces more tasks instead of larger ones.

    Spark sizes tasks by compressed bytes. When grouping keys are nearly unique, a task's hash table can be tens of
    times larger. Only jobs that run inside the block are affected, so their results must be materialized there.
    The session's own partition size settings are kept only if they are already smaller.
    """
    spark = source_df.sparkSession
    size_bytes = input_bytes(source_df)
    # Shuffle data is a few times larger than stored data. AQE coalesces partitions that turn out too small.
    num_partitions = (
        4 * size_bytes // SMALL_TASK_BYTES if size_bytes < _UNKNOWN_BYTES else 0
    )
    settings = {
        **dict.fromkeys(_PARTITION_SIZE_KEYS, SMALL_TASK_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            num_partitions, get_shuffle_partitions(spark)
        ),
    }
    override_keys = [
        key
        for key in _PARTITION_SIZE_KEYS
        if get_conf_bytes(spark, key) > SMALL_TASK_BYTES
    ]
    with default_settings(spark, settings, overrule=override_keys):
        yield


def repartition_evenly(
    df: DataFrame, group_column: str, hash_columns: Sequence[str]
) -> DataFrame:
    """Rebalance ``df`` into evenly sized partitions. A scan cannot do this, as it never splits a row group.

    ``group_column`` is salted with a hash of ``hash_columns``, using enough buckets that each fits a small task even
    if one group holds every row. Each task thus sees few groups, which keeps partial aggregation effective.
    """
    num_buckets = 1 + input_bytes(df) // SMALL_TASK_BYTES
    # Cast to string so that any type can be hashed, including maps.
    row_hash = F.xxhash64(*(named(name).cast("string") for name in hash_columns))
    salted_df = df.withColumn("_slice", F.pmod(row_hash, num_buckets))
    return salted_df.hint(
        "rebalance", _UNBUFFERED_PARTITIONS, group_column, "_slice"
    ).drop("_slice")
