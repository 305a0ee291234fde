"""Propagate loads incrementally from a source table to a target table, exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.bounded import join_number_lookup
from tierflow.operators.versions import REPLACE, live_loads, with_consumed_flag
from tierflow.sources.load_log import Load, LoadLog, allocate_load_ids
from tierflow.sources.tables import Source, Table


def stage_pending(
    source: Source,
    target: Table,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> list[Load]:
    """Stage one ``target`` load per ``source`` load that needs processing, with the same partition and write mode.

    Only those loads' files are read, in a single Spark job. ``transform`` must preserve the ``_load_id`` column.
    """
    source_loads = get_loads_to_process(target.log, source.name, target.name)
    if not source_loads:
        return []
    load_ids = allocate_load_ids(source_loads)
    planned_loads = [
        Load(
            load_ids[load.load_id],
            target.name,
            load.partition,
            mode=load.mode,
            source_load_id=load.load_id,
        )
        for load in source_loads
    ]
    df = join_number_lookup(
        source.read_loads(source_loads), "_load_id", "load_id", load_ids
    ).drop("load_id")
    return target.stage_loads(transform(df) if transform else df, planned_loads)


def get_loads_to_process(
    log: LoadLog, source_name: str, target_name: str
) -> list[Load]:
    """Return the pending source loads, plus any consumed loads that must be replayed after them.

    A skipped ``replace`` load that is applied late overwrites its partition in the target, including any later
    appends that the target has already consumed. Those appends must be replayed to avoid data loss.
    """

    def select_loads(entries: DataFrame) -> DataFrame:
        loads = with_consumed_flag(
            live_loads(entries, source_name), entries, target_name
        )
        has_pending_replace = F.expr(
            f"bool_or(mode = '{REPLACE}' AND NOT was_read) OVER (PARTITION BY table_name, partition)"
        )
        return loads.withColumn("emptied", has_pending_replace).filter(
            "emptied OR NOT was_read"
        )

    return log.select(select_loads)
