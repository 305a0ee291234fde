"""Read landing directories as streams and commit each micro-batch to the load log exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import replace
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierflow.session import (
    MAX_PARALLELISM_CONF,
    adaptive_execution,
    default_settings,
    get_shuffle_partitions,
)
from tierflow.sources.files import input_bytes
from tierflow.sources.load_log import Load
from tierflow.sources.scratch import cached
from tierflow.sources.tables import Lake

MAX_BATCH_BYTES = 64 * 2**30

# Without size statistics from the source, Spark estimates a batch at exabytes until it is cached.
_MAX_PLAUSIBLE_BYTES = 2**50

# Late rows must never be dropped, so there are no watermarks and state is never evicted. These settings keep state
# on disk rather than on the heap and checkpoint only each batch's changes. Explicit session settings take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from ``path``, limiting each micro-batch to approximately ``batch_bytes``."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key``, however late its duplicates arrive. The state store holds one row per key.

    Streaming deduplication has no partial aggregation, so all duplicates of a hot key would go to one task. A
    stateless map-side pass therefore deduplicates each Arrow batch before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def start_logged_stream(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    stage_batch: Callable[[DataFrame], Sequence[Load]],
    *,
    reads_once: Callable[[DataFrame], bool] = lambda batch_df: False,
    after_batch: Callable[[], object] | None = None,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start the stream ``name``, committing the loads from ``stage_batch`` as one version per micro-batch.

    Spark replays a batch if the query stopped before checkpointing it. Every load is tagged with its batch, so an
    already committed batch is detected and skipped. ``after_batch`` runs either way and must be idempotent.
    ``every`` sets the trigger interval; by default, the query processes all available data and stops.

    Each batch is cached for ``stage_batch`` and skipped if empty. However, if its size is known and ``reads_once``
    reports that ``stage_batch`` consumes it fully in a single pass, it is passed uncached, even when empty.
    """
    # A streaming query fixes its shuffle partition count and, if stateful, disables adaptive execution. Neither
    # restriction should apply to the jobs that write a batch.
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    batch_conf = {
        **MAX_PARALLELISM_CONF,
        initial_partitions_key: get_shuffle_partitions(lake.spark),
    }

    batches_since_start = count()

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        may_be_replayed = next(batches_since_start) == 0
        batch_tag = f"{name}/{lake.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        is_new = not (may_be_replayed and lake.log.has_batch(batch_tag))
        skip_cache = (
            is_new
            and reads_once(batch_df)
            and input_bytes(batch_df) < _MAX_PLAUSIBLE_BYTES
        )
        with (
            adaptive_execution(batch_df.sparkSession),
            default_settings(batch_df.sparkSession, batch_conf),
            nullcontext() if skip_cache else cached(batch_df),
        ):
            # count() fully evaluates the batch, which the state stores require even if the batch is then skipped.
            if skip_cache or (batch_df.count() and is_new):
                lake.log.commit(
                    [
                        replace(load, batch_tag=batch_tag)
                        for load in stage_batch(batch_df)
                    ]
                )
        if after_batch is not None:
            after_batch()

    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{lake.checkpoints}/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with default_settings(stream_df.sparkSession, _STATE_STORE_CONF):
        return writer.start()
