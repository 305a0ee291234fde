"""Idempotent loading of batches with preassigned load ids, and restoring a table to an earlier version."""

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from tierflow.functions.columns import sql_in_predicate, named
from tierflow.operators.bounded import create_lookup_df
from tierflow.operators.versions import Version, get_committed_loads
from tierflow.schemas import build_schema
from tierflow.sources.load_log import Load, LoadReport
from tierflow.sources.tables import METADATA_SCHEMA, ExternalTable, Table

_BATCH_DAY_SCHEMA = build_schema(load_id=LongType(), ingest_date=DateType())
_RESTORED_PREFIX = "restored/"


def apply_batches(table: Table, batches: Sequence[Load], df: DataFrame) -> LoadReport:
    """Apply ``batches`` in a single Spark job, selecting each batch's rows from ``df`` by ``load_id``.

    Each batch is written to its ``ingest_date`` partition. Mode ``replace`` overwrites that partition, even if the
    batch is empty. Batches that are already committed are skipped, so resubmitting is idempotent.
    This can also migrate a table from another tool, preserving its ids and commit times.
    """
    is_submitted = sql_in_predicate(
        "string(load_id)", {str(batch.load_id) for batch in batches}
    )
    applied_ids = {
        load.load_id
        for load in table.log.select(
            lambda log: get_committed_loads(log, table.name).filter(is_submitted)
        )
    }
    new_batches = list(
        {
            batch.load_id: batch
            for batch in batches
            if batch.load_id not in applied_ids
        }.values()
    )
    if not new_batches:
        return LoadReport()
    batch_dates = create_lookup_df(
        table.spark,
        [(batch.load_id, batch.ingest_date) for batch in new_batches],
        _BATCH_DAY_SCHEMA,
    )
    batch_df = (
        ExternalTable(table.name, df)
        .read_loads(new_batches)
        .drop("ingest_date")
        .join(batch_dates, "load_id")
    )
    output_df = batch_df.select(
        *map(named, df.columns), F.col("load_id").alias("_load_id")
    )
    planned_loads = [
        replace(batch, partition=str(batch.ingest_date)) for batch in new_batches
    ]
    return table.log.commit(table.stage_loads(table.regroup(output_df), planned_loads))


def restore_table(table: Table, version: Version) -> LoadReport:
    """Restore the table to ``version`` by committing one new version. Rolled-back versions remain readable.

    Only partitions that changed since ``version`` are rewritten, and the report has one load for each. Each load is
    tagged with a fingerprint of the restored content, so restoring the same version again is a no-op.
    """
    target_loads = table.live_loads(version)
    target = _partition_fingerprints(target_loads)
    current = _partition_fingerprints(table.live_loads())
    changed_partitions = {
        partition
        for partition in {*target, *current}
        if target[partition] != current[partition]
    }
    if not changed_partitions:
        return LoadReport()
    df = table.scan(
        [load for load in target_loads if load.partition in changed_partitions]
    ).drop(*METADATA_SCHEMA.names)
    staged_loads = table.stage(df, replacing=changed_partitions)
    return table.log.commit(
        [replace(load, batch_tag=target[load.partition]) for load in staged_loads]
    )


def _partition_fingerprints(live_loads: Sequence[Load]) -> dict[str | None, str]:
    """Return a fingerprint of each partition's loads. A restored partition has the same fingerprint as its source."""

    def compute_fingerprint(loads: Sequence[Load] = ()) -> str:
        if len(loads) == 1 and (loads[0].batch_tag or "").startswith(_RESTORED_PREFIX):
            return loads[0].batch_tag
        return (
            _RESTORED_PREFIX
            + hashlib.sha256(str([load.load_id for load in loads]).encode()).hexdigest()
        )

    by_partition = defaultdict(list)
    for load in live_loads:
        by_partition[load.partition].append(load)
    return defaultdict(
        compute_fingerprint,
        {
            partition: compute_fingerprint(loads)
            for partition, loads in by_partition.items()
        },
    )
