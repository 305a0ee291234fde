"""Spark session and configuration helpers. The library works with any caller-provided session."""

import sys
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Parsing JSON and opening files cost far more than the shuffle size suggests, so even small stages benefit from
# using all cores. Stages that already saturate the cores are unaffected.
MAX_PARALLELISM_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}

# For large writes of tables that contain mostly IDs, which Spark's default codec compresses poorly.
COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

# Use a throughput-oriented garbage collector for batch jobs. Without its native library, Hadoop spawns a process
# for every local file it creates, and VFORK is the cheapest launch mechanism.
LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m" + (
    " -Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)

# Each load and micro-batch runs the same few hundred plans. By default Spark caches generated code for only 100,
# and recompiles it for every stream because each stream has its own class loader.
_CODEGEN_CACHE_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Number of active ``default_settings`` contexts using each temporary setting, by session and key.
_conf_ref_counts: Counter[tuple[str, str]] = Counter()
# Original session values to restore; None if the key was unset.
_original_conf_values: dict[tuple[str, str], str | None] = {}
_conf_lock = Lock()


def create_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local session tuned for small datasets, for tests and development."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
        SHUFFLE_PARTITIONS_KEY: "8" if cores == "*" else str(cores),
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **_CODEGEN_CACHE_CONF,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tierflow")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession,
    defaults: Mapping[str, object],
    *,
    overrule: Collection[str] = (),
) -> Iterator[None]:
    """Temporarily apply performance defaults. Existing session values take precedence unless listed in ``overrule``.

    Contexts may overlap across threads. One may then see another's values, which stay in effect until both exit.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _conf_lock:
        for key, value in defaults.items():
            if (original_value := spark.conf.get(key, None)) is None or key in overrule:
                spark.conf.set(key, value)
                _original_conf_values.setdefault((session_id, key), original_value)
        managed_keys = [
            key for key in defaults if (session_id, key) in _original_conf_values
        ]
        _conf_ref_counts.update((session_id, key) for key in managed_keys)
    try:
        yield
    finally:
        with _conf_lock:
            for key in managed_keys:
                _conf_ref_counts[session_id, key] -= 1
                if not _conf_ref_counts[session_id, key]:
                    del _conf_ref_counts[session_id, key]
                    if (
                        original_value := _original_conf_values.pop((session_id, key))
                    ) is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, original_value)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return the size configured for ``key`` (e.g. ``64m``) in bytes, or 0 if unset."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key, None) or "0"
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast join threshold, without running a job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


@contextmanager
def adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable adaptive query execution. The session must not be shared with other threads."""
    key = "spark.sql.adaptive.enabled"
    original_value = spark.conf.get(key)
    spark.conf.set(key, True)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create a session on the same cluster with the configuration of ``spark``, overridden by ``settings``."""
    new_session = spark.newSession()
    runtime_overrides = spark.conf.getAll.items() - new_session.conf.getAll.items()
    for key, value in (*runtime_overrides, *settings.items()):
        # Non-Spark settings, such as file system options, are never reported as modifiable.
        if new_session.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    return new_session


def set_active_session(spark: SparkSession) -> None:
    """Set the calling thread's active session, which Spark uses to look up Python data sources."""
    getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession").setActiveSession(
        spark._jsparkSession
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
