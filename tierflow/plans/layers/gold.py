"""Publish silver data to a warehouse without transformation. Writes happen only in production."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tierflow.functions.columns import total
from tierflow.operators.bounded import collect_bounded, distinct_values
from tierflow.operators.lines import compare_daily_checksums
from tierflow.operators.versions import (
    live_loads,
    get_committed_loads,
    pending_loads,
    with_consumed_flag,
)
from tierflow.schemas import ORDER_LINE_SCHEMA, SILVER_ORDERS, build_schema
from tierflow.sources.load_log import (
    Load,
    LoadLog,
    LoadReport,
    next_commit_time,
    allocate_load_ids,
    serialize_schema_fields,
)
from tierflow.sources.scratch import ScratchSpace
from tierflow.sources.tables import Source, Table
from tierflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Environment names. Publishing requires an exact match with PRODUCTION; any other value is a dry run.
PRODUCTION = "prod"
DEVELOPMENT = "dev"

ORDER_LINE_WITH_LOAD_ID = build_schema(*ORDER_LINE_SCHEMA, load_id=LongType())


@dataclass(frozen=True)
class PublishReport:
    """The source silver version and whether it was published."""

    silver_version: int | None
    published: bool


@dataclass(frozen=True)
class SyncReport:
    """The source silver version, the ``action`` and ``lines_sent`` per ingest date, and the ``logged`` loads."""

    silver_version: int | None
    action: Mapping[date, str] = field(default_factory=dict)
    lines_sent: Mapping[date, int] = field(default_factory=dict)
    logged: LoadReport = LoadReport()


def should_publish(target_name: str, environment: str | None) -> bool:
    """Return whether ``environment`` is production. If it is not, log a warning that the target is skipped."""
    if environment != PRODUCTION:
        logger.warning(
            "%s: not published, as the environment is %r and not %r",
            target_name,
            environment,
            PRODUCTION,
        )
    return environment == PRODUCTION


def publish(
    df: DataFrame, warehouse: Warehouse, environment: str | None = DEVELOPMENT
) -> bool:
    """Append ``df`` to the warehouse in production only, and return whether it was written."""
    is_production = should_publish(warehouse.name, environment)
    if is_production:
        warehouse.append(df)
    return is_production


def publish_silver(
    silver: Table, warehouse: Warehouse, environment: str | None = DEVELOPMENT
) -> PublishReport:
    """Append the entire silver table to the warehouse on every call.

    Intended for one-off exports. Use :func:`sync_warehouse` to keep a target up to date.
    """
    loads = silver.live_loads()
    published = publish(
        silver.read_loads(loads).drop("load_id"), warehouse, environment
    )
    report = PublishReport(LoadReport(loads).version, published)
    logger.info("%s: %s", warehouse.name, report)
    return report


def sync_warehouse(
    silver: Source,
    warehouse: Warehouse,
    log: LoadLog,
    environment: str | None = DEVELOPMENT,
) -> SyncReport:
    """Reconcile the warehouse with silver so that a direct read returns the same rows, including duplicates.

    Only ingest dates with unpublished loads are checked. They are compared with the target's actual contents, so an
    interrupted run is safe to retry. A date is ``unchanged`` if it matches, and ``appended`` if the target only lacks
    rows. Any other date is ``replaced`` if the target supports overwriting. If not, it is ``refused``: it keeps its
    stale rows and is reported on every run, without blocking other dates.
    """
    version = log.version(silver.name)
    if not should_publish(warehouse.name, environment) or not (
        pending := log.pending(silver.name, warehouse.name)
    ):
        return SyncReport(version)

    days = {load.ingest_date for load in pending} - {None}
    source_df = silver.read_loads(
        log.live(silver.name, partitions=set(map(str, days)))
    ).select(ORDER_LINE_SCHEMA.names)
    if log.newest(warehouse.name) is None:
        warehouse.create(log.spark, ORDER_LINE_SCHEMA)
    target_df = _filter_by_ingest_dates(
        warehouse.read(log.spark, ORDER_LINE_SCHEMA), days
    )

    with ScratchSpace(log.spark, "line-changes") as scratch:
        stats = {
            row.ingest_date: row
            for row in collect_bounded(
                compare_daily_checksums(source_df, target_df), "days"
            )
        }
        mismatched_days = {day for day, row in stats.items() if row.differs}
        new_days = {day for day in mismatched_days if not stats[day].held}
        lines_sent = {day: stats[day].wanted for day in new_days}
        inserts, overwrite_days = _filter_by_ingest_dates(source_df, new_days), set()
        if modified_days := mismatched_days - new_days:
            diff = scratch.store(
                _diff_line_counts(
                    _filter_by_ingest_dates(source_df, modified_days),
                    _filter_by_ingest_dates(target_df, modified_days),
                )
            )
            overwrite_days = set(
                distinct_values(
                    diff.filter(F.col("surplus") < 0), "ingest_date", "days"
                )
            )
            lines_sent |= {
                day: stats[day].wanted - stats[day].held
                for day in modified_days - overwrite_days
            }
            copy_index = F.explode(F.sequence(F.lit(1), F.col("surplus")))
            inserts = inserts.union(
                _filter_by_ingest_dates(diff, modified_days - overwrite_days)
                .withColumn("surplus", copy_index)
                .drop("surplus")
            )

        actions = {
            day: "appended" if day in lines_sent else "unchanged"
            for day in days - overwrite_days
        }
        if lines_sent:
            warehouse.append(inserts)
        if overwrite_days and warehouse.replace_option:
            warehouse.replace_days(
                _filter_by_ingest_dates(source_df, overwrite_days), overwrite_days
            )
            lines_sent |= {day: stats[day].wanted for day in overwrite_days}
        actions |= dict.fromkeys(
            overwrite_days, "replaced" if warehouse.replace_option else "refused"
        )

    if stale_days := sorted(str(day) for day in days if actions[day] == "refused"):
        logger.warning(
            "%s cannot replace days, so these keep their old lines: %s",
            warehouse.name,
            ", ".join(stale_days),
        )
    published_loads = [load for load in pending if load.partition not in stale_days]
    report = log.commit(
        _derive_target_loads(published_loads, warehouse.name, ORDER_LINE_SCHEMA)
    )
    return SyncReport(
        version,
        actions,
        lines_sent,
        LoadReport(report.loads, {"days": len(stale_days)} if stale_days else {}),
    )


def publish_pending(
    silver: Source,
    warehouse: Warehouse,
    log: LoadLog,
    environment: str | None = DEVELOPMENT,
) -> LoadReport:
    """Append unpublished silver loads to the warehouse exactly once, and log a gold load for each.

    Intended for an append-only silver table, such as a streaming sink. Published rows are never deleted.

    The warehouse and the log cannot be committed atomically, so the attempt is logged first and every row is
    tagged with its silver ``load_id``. The warehouse is read only after an incomplete attempt: rows already
    written are identified by ``load_id``, and only the missing rows are appended.
    """
    attempts_table = f"{warehouse.name}_attempts"

    def select_pending_and_attempts(entries: DataFrame) -> DataFrame:
        pending_df = pending_loads(entries, silver.name, warehouse.name)
        source_ids = pending_df.select(F.col("load_id").alias("source_load_id")).hint(
            "merge"
        )
        return pending_df.unionByName(
            get_committed_loads(entries, attempts_table).join(
                source_ids, "source_load_id", "left_semi"
            )
        )

    if not should_publish(warehouse.name, environment) or not (
        loads := log.select(select_pending_and_attempts)
    ):
        return LoadReport()

    pending = [load for load in loads if load.table_name != attempts_table]
    lines = silver.read_loads(pending).select(ORDER_LINE_WITH_LOAD_ID.names)
    if incomplete_load_ids := {
        load.source_load_id for load in loads if load.table_name == attempts_table
    }:
        warehouse.create(log.spark, ORDER_LINE_WITH_LOAD_ID)
        was_attempted = F.col("load_id").isin(incomplete_load_ids)
        written_lines = warehouse.read(log.spark, ORDER_LINE_WITH_LOAD_ID).filter(
            was_attempted
        )
        lines = lines.filter(~was_attempted).union(
            lines.filter(was_attempted).exceptAll(written_lines)
        )

    log.commit(_derive_target_loads(pending, attempts_table))
    warehouse.append(lines)
    return log.commit(_derive_target_loads(pending, warehouse.name))


def read_published(
    warehouse: Warehouse, log: LoadLog, silver_name: str = SILVER_ORDERS
) -> DataFrame:
    """Read the current order lines from a warehouse populated by :func:`publish_pending`.

    Excludes the stale rows that an append-only target retains after their date is overwritten in silver.
    """
    entries = log.read()
    published = with_consumed_flag(
        get_committed_loads(entries, silver_name), entries, warehouse.name
    ).filter("was_read")
    lines = warehouse.read(log.spark, ORDER_LINE_WITH_LOAD_ID)
    return lines.join(
        live_loads(published, silver_name), ["load_id", "ingest_date"], "left_semi"
    ).select(ORDER_LINE_SCHEMA.names)


def _filter_by_ingest_dates(lines: DataFrame, days: Iterable[date]) -> DataFrame:
    return lines.filter(F.col("ingest_date").isin(sorted(days)))


def _diff_line_counts(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the distinct lines whose counts differ, with the source count minus the target count as ``surplus``."""
    signed = source_df.withColumn("surplus", F.lit(1)).unionByName(
        target_df.withColumn("surplus", F.lit(-1))
    )
    return (
        signed.groupBy(ORDER_LINE_SCHEMA.names)
        .agg(total("surplus").alias("surplus"))
        .filter(F.col("surplus") != 0)
    )


def _derive_target_loads(
    source_loads: Sequence[Load],
    table_name: str,
    schema: StructType = ORDER_LINE_WITH_LOAD_ID,
) -> list[Load]:
    """Build one load for ``table_name`` per source load, with the same ingest date and row count."""
    load_ids = allocate_load_ids(source_loads)
    commit_time = next_commit_time()
    schema_fields = serialize_schema_fields(schema)
    return [
        Load(
            load_ids[source.load_id],
            table_name,
            source.partition,
            source.ingest_date,
            source_load_id=source.load_id,
            committed_at=commit_time,
            row_count=source.row_count,
            partition_by=source.partition_by,
            **schema_fields,
        )
        for source in source_loads
    ]
