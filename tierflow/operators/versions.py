"""Resolve table versions from the load log.

Loads are applied in order of commit time, then load id. A ``replace`` load supersedes all earlier loads of the same
table and ``partition`` (usually an ingest date); any other load appends to them. Loads that have not been
superseded are *live*.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.errors import VersionError
from tierflow.operators.bounded import semi_join

APPEND = "append"
REPLACE = "replace"
COMMIT_ORDER = ("committed_at", "load_id")

# A version is identified by a timestamp, the id of its latest load, or None for the current version.
Version = datetime | int | None


def commit_order() -> Column:
    """Return a sort key that orders loads by commit time, then load id."""
    return F.struct(*COMMIT_ORDER)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to naive UTC, as stored in the log. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a literal comparable with commit times, regardless of the session time zone."""
    return F.lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def get_committed_loads(
    log: DataFrame, table_name: str, as_of: Version = None
) -> DataFrame:
    """Return the loads committed to a table up to and including version ``as_of``."""
    loads = log.filter(F.col("table_name") == table_name)
    if as_of is None:
        return loads
    if isinstance(as_of, datetime):
        return loads.filter(F.col("committed_at") <= utc_timestamp_literal(as_of))
    as_of_load = loads.filter(F.col("load_id") == as_of).first()
    if as_of_load is None:
        raise VersionError(f"{table_name} has no version {as_of}")
    cutoff = utc_timestamp_literal(as_of_load.committed_at)
    tiebreaker = (F.col("committed_at") == cutoff) & (F.col("load_id") <= as_of)
    return loads.filter((F.col("committed_at") < cutoff) | tiebreaker)


def with_superseded_at(log: DataFrame) -> DataFrame:
    """Add ``superseded_at``: the commit time of the next ``replace`` of the same table and partition; null if live."""
    replaced_at = f"""
        min(if(mode = '{REPLACE}', committed_at, NULL)) OVER (
            PARTITION BY table_name, partition ORDER BY committed_at DESC, load_id DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return log.withColumn("superseded_at", F.expr(replaced_at))


def live_loads(log: DataFrame, table_name: str, as_of: Version = None) -> DataFrame:
    """Return the loads that make up a table at version ``as_of``."""
    loads = with_superseded_at(get_committed_loads(log, table_name, as_of))
    return loads.filter("superseded_at IS NULL").drop("superseded_at")


def with_consumed_flag(loads: DataFrame, log: DataFrame, target: str) -> DataFrame:
    """Add a ``was_read`` flag that is true if a load of ``target`` references the load as its source.

    A partitioned target may have consumed only some partitions of a load, in which case the rest are not flagged.
    """
    consumed = (
        get_committed_loads(log, target)
        .groupBy(F.expr("source_load_id AS load_id"))
        .agg(
            F.expr("collect_set(partition) AS _parts"),
            F.expr("bool_or(partition_by IS NULL OR partition IS NULL) AS _whole"),
        )
    )
    was_read = F.expr("coalesce(_whole OR array_contains(_parts, partition), false)")
    return (
        loads.join(consumed.hint("merge"), "load_id", "left")
        .withColumn("was_read", was_read)
        .drop("_parts", "_whole")
    )


def pending_loads(log: DataFrame, source: str, target: str) -> DataFrame:
    """Return the live loads of ``source`` that ``target`` has not consumed, regardless of age."""
    return (
        with_consumed_flag(live_loads(log, source), log, target)
        .filter("NOT was_read")
        .drop("was_read")
    )


def rows_as_of(
    rows: DataFrame, log: DataFrame, table_name: str, as_of: Version = None
) -> DataFrame:
    """Filter all of a table's stored ``rows`` by ``load_id`` to get the snapshot at version ``as_of``."""
    return semi_join(rows, live_loads(log, table_name, as_of), "load_id")
