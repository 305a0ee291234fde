"""Compaction of the small files that repeated loads leave in a partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tierflow.functions.columns import file_position_hash
from tierflow.operators.bounded import (
    collect_bounded,
    create_local_df,
    create_lookup_df,
)
from tierflow.schemas import build_schema
from tierflow.sources.load_log import LoadReport
from tierflow.sources.tables import Table

TARGET_FILE_BYTES = 128 * 2**20

_FILE_STATS_SCHEMA = build_schema(
    partition=StringType(), file_count=LongType(), byte_count=LongType()
)
_TASK_ASSIGNMENT_SCHEMA = build_schema(
    _partition=StringType(), _first_task=LongType(), _tasks=LongType()
)


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return the count and total size of live data files per partition, using only the file listing."""
    folders = sorted(
        {
            table.folder(load.partition, load.write_id)
            for load in table.live_folders()
            if load.write_id
        }
    )
    if not folders:
        return create_local_df(table.spark, [], _FILE_STATS_SCHEMA)
    files = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folders)
    )
    partition = (
        F.regexp_extract("path", r"=([^/=]+)/write_id=[^/]+/[^/]+$", 1)
        if table.partition_by
        else None
    )
    return files.groupBy(F.lit(partition).cast("string").alias("partition")).agg(
        F.count("*").alias("file_count"), F.sum("length").alias("byte_count")
    )


def compact_table(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> LoadReport:
    """Compact the partitions whose data would fit in fewer files of size ``target_bytes``.

    Each output file is written by its own task, so large partitions are rewritten in parallel. Rows keep their
    load ids and no version is added, so time travel is unaffected and downstream layers reprocess nothing. Old
    files are retained for in-flight readers until :func:`~tierflow.plans.upkeep.expiry.expire_versions` runs.
    """
    file_stats = get_partition_file_stats(table).withColumn(
        "needed", F.ceil(F.col("byte_count") / target_bytes)
    )
    fragmented_partitions = file_stats.filter(
        F.col("needed") < F.col("file_count")
    ).select("partition", "needed")
    target_counts = dict(collect_bounded(fragmented_partitions, "partitions"))
    if not target_counts:
        return LoadReport()

    task_offsets = accumulate(target_counts.values(), initial=0)
    tasks = create_lookup_df(
        table.spark,
        list(zip(target_counts, task_offsets, target_counts.values())),
        _TASK_ASSIGNMENT_SCHEMA,
    )
    loads = [
        load for load in table.live_loads(partitions=target_counts) if load.write_id
    ]
    task_id = (F.col("_first_task") + F.pmod("_spread", "_tasks")).cast("int")
    repartitioned_df = (
        table.scan(loads)
        .withColumn("_spread", file_position_hash())
        .join(tasks, table.partition_value().eqNullSafe(F.col("_partition")))
        .repartitionById(sum(target_counts.values()), task_id)
        .drop("_spread", *_TASK_ASSIGNMENT_SCHEMA.names)
    )
    return table.log.commit(table.stage_move(repartitioned_df, loads, merge=True))
