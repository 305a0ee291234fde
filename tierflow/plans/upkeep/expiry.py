"""Version expiry: reclaiming storage from loads that no retained version references."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.bounded import collect_bounded
from tierflow.operators.versions import (
    get_committed_loads,
    utc_timestamp_literal,
    with_superseded_at,
)
from tierflow.sources.files import owned_paths
from tierflow.sources.load_log import collect_loads, min_load_id_at
from tierflow.sources.tables import Table

logger = logging.getLogger(__name__)

_LOADS_PER_COMMIT = 50_000


@dataclass(frozen=True)
class ExpiryReport:
    """The load ids ``expired`` by this run, the ``orphaned`` load ids, and the folders ``left_to_delete``."""

    expired: set[int]
    orphaned: set[int]
    left_to_delete: list[str]


def expire_versions(table: Table, cutoff: datetime) -> ExpiryReport:
    """Expire data that no version at or after ``cutoff`` references. Reading an expired load raises an error.

    This covers loads superseded by the cutoff, files replaced by compaction, and orphaned loads. An uncommitted
    load is orphaned unless it is dated at or after the cutoff, in which case it may still be in progress.

    The log is updated before any file is deleted, so a crash in between loses no data. Only folders written by this
    run are deleted. Older ones are reported on every run until the storage owner removes them.
    """
    expired_ids = set()
    while loads := collect_loads(
        get_superseded_loads(table, cutoff)
        .dropna(subset="write_id")
        .limit(_LOADS_PER_COMMIT)
    ):
        table.log.commit(
            [replace(load, write_id=None, revision=load.revision + 1) for load in loads]
        )
        expired_ids.update(load.load_id for load in loads)

    history = get_committed_loads(table.log.read(), table.name)
    referenced = history.select(
        F.concat_ws("/", "write_id", "partition").alias("folder")
    )
    committed_ids = history.select(
        F.col("load_id").alias("_load_id"), F.lit(True).alias("logged")
    ).distinct()
    stored = (
        table.scan_storage()
        .select("_load_id", table.partition_value().alias("partition"), "write_id")
        .distinct()
    )
    unreferenced = stored.join(
        referenced,
        F.concat_ws("/", "write_id", "partition") == F.col("folder"),
        "left_anti",
    )
    unreferenced = collect_bounded(
        unreferenced.join(committed_ids, "_load_id", "left"), "folders"
    )

    uncommitted = [
        (load_id, partition)
        for load_id, partition, _, is_committed in unreferenced
        if not is_committed
    ]
    running_ids = {
        load_id
        for load_id, partition in uncommitted
        if _may_be_in_progress(table, load_id, partition, cutoff)
    }
    stale_folders = {
        table.folder(*folder_key)
        for load_id, *folder_key, _ in unreferenced
        if load_id not in running_ids
    }
    left_to_delete = owned_paths.remove(table.spark, stale_folders)
    if left_to_delete:
        logger.warning(
            "%s: %d retired folders from earlier runs are left to delete",
            table.name,
            len(left_to_delete),
        )
    return ExpiryReport(
        expired_ids,
        {load_id for load_id, _ in uncommitted} - running_ids,
        left_to_delete,
    )


def get_superseded_loads(table: Table, cutoff: datetime) -> DataFrame:
    """Return the log entries of loads superseded at or before ``cutoff``."""
    history = with_superseded_at(get_committed_loads(table.log.read(), table.name))
    return history.filter(F.col("superseded_at") <= utc_timestamp_literal(cutoff))


def _may_be_in_progress(
    table: Table, load_id: int, partition: str | None, cutoff: datetime
) -> bool:
    if table.partition_by == "ingest_date":
        return partition >= cutoff.date().isoformat()
    return load_id >= min_load_id_at(cutoff)
