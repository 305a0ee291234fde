"""Replay a stored table as a stream to test streaming jobs against known data."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierflow.functions.columns import file_position_hash
from tierflow.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
    clone_session,
)
from tierflow.sources.scratch import new_scratch_path
from tierflow.streaming.runner import read_parquet_stream

NUM_BATCHES = 3
MIN_STATE_STORES = 4
ROWS_PER_STATE_STORE = 10_000


class Replay:
    """Writes the batches queued in ``waiting`` to a landing ``folder``, one at a time."""

    def __init__(self, deliveries: Sequence[DataFrame], schema: StructType) -> None:
        self.spark = deliveries[0].sparkSession
        self.folder = new_scratch_path(self.spark, "landing")
        self.schema = schema
        self.waiting = list(deliveries)

    @classmethod
    def in_order(
        cls, df: DataFrame, schema: StructType, by: str, deliveries: int = NUM_BATCHES
    ) -> Replay:
        """Split ``df`` into roughly equal batches, ordered by the non-null integer column ``by``."""
        quantiles = df.approxQuantile(
            by, [i / deliveries for i in range(1, deliveries)], 0.01
        )
        boundary_filters = [
            F.lit(True),
            *(F.col(by) > quantile for quantile in quantiles),
            F.lit(False),
        ]
        return cls(
            [df.filter(start & ~end) for start, end in pairwise(boundary_filters)],
            schema,
        )

    @classmethod
    def shuffled(
        cls,
        df: DataFrame,
        schema: StructType,
        deliveries: int = NUM_BATCHES,
        seed: int = 0,
    ) -> Replay:
        """Split a Parquet-backed ``df`` into random batches to simulate late data and cross-batch duplicates.

        Rows are assigned by file position, since each batch rescans the files and may get different input splits.
        """
        batch_index = F.pmod(F.xxhash64(file_position_hash(), F.lit(seed)), deliveries)
        return cls([df.filter(batch_index == i) for i in range(deliveries)], schema)

    def deliver(self) -> int:
        """Write the next batch to the landing directory and return its row count, or 0 if none remain."""
        if not self.waiting:
            return 0
        observation = Observation()
        self.waiting.pop(0).observe(observation, F.count("*").alias("rows")).write.mode(
            "append"
        ).parquet(self.folder)
        return observation.get["rows"]


def run_replays(start_query: Callable[..., StreamingQuery], *replays: Replay) -> None:
    """Write each batch in turn and call ``start_query`` again, so that the job resumes from its checkpoint.

    Spark cannot adapt the number of state stores to the data, so small replays use fewer shuffle partitions.
    """
    spark = replays[0].spark
    while True:
        row_count = sum(replay.deliver() for replay in replays)
        num_partitions = min(
            get_shuffle_partitions(spark),
            max(MIN_STATE_STORES, math.ceil(row_count / ROWS_PER_STATE_STORE)),
        )
        session = clone_session(spark, {SHUFFLE_PARTITIONS_KEY: num_partitions})
        start_query(
            *(
                read_parquet_stream(session, replay.folder, replay.schema)
                for replay in replays
            )
        ).awaitTermination()
        if not any(replay.waiting for replay in replays):
            return
