"""The load log: a plain Parquet table that records every committed load of every table.

A job writes its data first and its log entries last, as a single file. Readers only see data listed in the log, so
each commit is atomic, and data from a job that failed before committing never becomes visible.
"""

from __future__ import annotations

import io
import json
import logging
import re
import threading
import time
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tierflow.functions.columns import sql_in_predicate
from tierflow.operators.bounded import collect_bounded, create_local_df
from tierflow.operators.conform import leaf_types
from tierflow.operators.versions import (
    APPEND,
    Version,
    commit_order,
    live_loads,
    get_committed_loads,
    pending_loads,
)
from tierflow.schemas import build_schema
from tierflow.sources.files import (
    exists,
    glob,
    input_bytes,
    owned_paths,
    rename,
    generate_unique_name,
    write_file_atomically,
)

logger = logging.getLogger(__name__)

LOG_SCHEMA = build_schema(
    load_id=LongType(),
    table_name=StringType(),
    partition_by=StringType(),
    partition=StringType(),
    ingest_date=DateType(),
    mode=StringType(),
    source_load_id=LongType(),
    committed_at=TimestampNTZType(),
    row_count=LongType(),
    write_id=StringType(),
    schema_json=StringType(),
    spark_schema=StringType(),
    batch_tag=StringType(),
    revision=IntegerType(),
)

# A long-running writer, such as a stream, compacts each group of this many log files into one, recursively.
FILES_PER_MERGE = 32

_SINGLE_TASK_MAX_BYTES = 8 * 2**20
_LATEST = "newest"
_LOG_FILE_PATTERN = re.compile(
    r"(?P<writer>[0-9a-f]+)-(?P<first>\d+)-(?P<last>\d+)\.parquet"
)


@dataclass(frozen=True)
class Load:
    """A log entry describing one load's write to one table partition.

    ``partition`` is the value of the ``partition_by`` column as a string, and ``ingest_date`` duplicates it for tables
    partitioned by ingest date. ``write_id`` identifies the data directory. ``schema_json`` maps field paths to type
    names for display and reporting; ``spark_schema`` is the same schema serialized for readers. ``batch_tag`` is the
    batch that produced the load. Maintenance that moves a load's rows logs it again with a higher ``revision``.
    """

    load_id: int
    table_name: str
    partition: str | None = None
    ingest_date: date | None = None
    mode: str = APPEND
    source_load_id: int | None = None
    committed_at: datetime | None = None
    row_count: int | None = None
    partition_by: str | None = None
    write_id: str | None = None
    schema_json: str | None = None
    spark_schema: str | None = None
    batch_tag: str | None = None
    revision: int = 0


@dataclass(frozen=True)
class LoadReport:
    """The loads a job committed to its table, with rejection counts by reason in ``refused``."""

    loads: Sequence[Load] = ()
    refused: Mapping[str, int] = field(default_factory=dict)

    @property
    def version(self) -> int | None:
        """The table's new version, or None if the job had nothing to commit."""
        return sort_by_commit_order(self.loads)[-1].load_id if self.loads else None

    @property
    def row_count(self) -> int:
        return sum(load.row_count or 0 for load in self.loads)

    def __str__(self) -> str:
        if not self.loads:
            return "nothing committed"
        return f"version {self.version}, {self.row_count} rows, refused {dict(self.refused) or 'nothing'}"


class LoadLog:
    """The load log stored under ``path``. Each table supports one writer at a time; readers need no coordination.

    The log is queried with Spark, and only the requested entries are collected as :class:`Load` objects. Cached
    query results are reused until a commit invalidates them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._lock = threading.RLock()
        self._writer = generate_unique_name()
        self._commits = 0
        self._own_tables: set[str] = set()
        self._merged_away: list[str] = []
        self._files: set[str] = set()
        self._answers: dict[str, dict[object, list[Load]]] = defaultdict(dict)

    def read(self) -> DataFrame:
        """Return the latest revision of every load."""
        return _get_latest_revisions(self._entries(self._list()))

    def select(self, query: Callable[[DataFrame], DataFrame]) -> list[Load]:
        """Apply ``query`` to the output of :meth:`read` and collect the entries, oldest first."""
        files = self._list()
        return (
            collect_loads(query(_get_latest_revisions(self._entries(files))))
            if files
            else []
        )

    def loads(
        self,
        table_name: str | None = None,
        partitions: Collection[str | None] | None = None,
    ) -> list[Load]:
        """Return the loads of one table or all tables, oldest first, optionally filtered by ``partitions``."""
        return self.select(
            lambda log_df: _filter_by_partitions(
                (
                    log_df
                    if table_name is None
                    else get_committed_loads(log_df, table_name)
                ),
                partitions,
            )
        )

    def live(
        self,
        table_name: str,
        as_of: Version = None,
        partitions: Collection[str | None] | None = None,
    ) -> list[Load]:
        """Return a table's live loads at version ``as_of``, oldest first, optionally filtered by ``partitions``."""
        return self.select(
            lambda log_df: _filter_by_partitions(
                live_loads(log_df, table_name, as_of), partitions
            )
        )

    def live_folders(
        self, table_name: str, partitions: Collection[str | None] | None = None
    ) -> list[Load]:
        """Return the latest live load for each data directory. A compacted directory can hold many loads."""

        def get_latest_per_dir(log_df: DataFrame) -> DataFrame:
            live_df = _filter_by_partitions(live_loads(log_df, table_name), partitions)
            return _get_first_per_key(
                live_df, "write_id", "committed_at DESC, load_id DESC"
            )

        return self._remembered(
            table_name,
            None if partitions is None else frozenset(partitions),
            get_latest_per_dir,
        )

    def newest(self, table_name: str, as_of: Version = None) -> Load | None:
        """Return one entry of the table's latest load at version ``as_of``, or None if there is none."""

        def get_latest_entry(log_df: DataFrame) -> DataFrame:
            return (
                get_committed_loads(log_df, table_name, as_of)
                .orderBy(commit_order().desc())
                .limit(1)
            )

        return next(
            iter(self._remembered(table_name, (_LATEST, as_of), get_latest_entry)), None
        )

    def version(self, table_name: str) -> int | None:
        """Return the ID of the table's latest load, or None if it has no history."""
        latest_load = self.newest(table_name)
        return latest_load and latest_load.load_id

    def pending(self, source: str, target: str) -> list[Load]:
        """Return the live loads of the ``source`` table that ``target`` has not processed, regardless of age."""
        return self.select(lambda log_df: pending_loads(log_df, source, target))

    def has_batch(self, batch_tag: str) -> bool:
        """Return whether a load with this batch tag was ever committed."""
        files = self._list()
        return (
            bool(files)
            and not self._entries(files)
            .where(F.col("batch_tag") == batch_tag)
            .isEmpty()
        )

    def commit(self, loads: Sequence[Load]) -> LoadReport:
        """Atomically commit staged ``loads`` for one or more tables."""
        if loads:
            buffer = io.BytesIO()
            pq.write_table(
                pa.Table.from_pylist(
                    list(map(vars, loads)), to_arrow_schema(LOG_SCHEMA)
                ),
                buffer,
            )
            with self._lock:
                self._merge_own_files()
                self._commits += 1
                file_name = self._file_name(self._commits, self._commits)
                write_file_atomically(
                    self.spark, self.path, file_name, buffer.getvalue()
                )
                owned_paths.add([f"{self.path}/{file_name}"])
                self._files.add(file_name)
                for table_name in {load.table_name for load in loads}:
                    self._own_tables.add(table_name)
                    self._forget(
                        table_name,
                        [load for load in loads if load.table_name == table_name],
                    )
        for load in {
            load.table_name: load
            for load in sort_by_commit_order(loads)
            if not load.revision
        }.values():
            logger.info(
                "%s: version %s committed at %s",
                load.table_name,
                load.load_id,
                load.committed_at,
            )
        return LoadReport(tuple(loads))

    def _list(self) -> list[str]:
        """List the log files to read. A new file from another writer clears the cache, as it may affect any table."""
        with self._lock:
            files = set(glob(self.spark, self.path, "*.parquet"))
            if files - self._files:
                self._answers.clear()
            self._files = files
        return [f"{self.path}/{name}" for name in _exclude_compacted_files(files)]

    def _entries(self, files: Sequence[str]) -> DataFrame:
        if not files:
            return create_local_df(self.spark, [], LOG_SCHEMA)
        log_df = read_log_files(self.spark, *files)
        # Coalesce a small log to one partition so that queries avoid a shuffle.
        return (
            log_df.coalesce(1)
            if input_bytes(log_df) <= _SINGLE_TASK_MAX_BYTES
            else log_df
        )

    def _remembered(
        self,
        table_name: str,
        cache_key: object,
        query: Callable[[DataFrame], DataFrame],
    ) -> list[Load]:
        with self._lock:
            self._list()
            table_cache = self._answers[table_name]
            if table_name not in self._own_tables and all(
                name.startswith(self._writer) for name in self._files
            ):
                table_cache[cache_key] = []
        if cache_key not in table_cache:
            table_cache[cache_key] = self.select(query)
        return table_cache[cache_key]

    def _forget(self, table_name: str, committed_loads: Sequence[Load]) -> None:
        """Invalidate a table's cached results, except its latest load, which can be updated without a query."""
        if (
            cached_latest := self._answers.pop(table_name, {}).get((_LATEST, None))
        ) is not None:
            self._answers[table_name][_LATEST, None] = sort_by_commit_order(
                [*cached_latest, *committed_loads]
            )[-1:]

    def _file_name(self, first: int, last: int) -> str:
        return f"{self._writer}-{first}-{last}.parquet"

    def _merge_own_files(self) -> None:
        """Compact this writer's log files when due.

        The input files are not deleted until the next compaction, as readers may still have them open.
        """
        commit_span = 1
        while self._commits and self._commits % (commit_span * FILES_PER_MERGE) == 0:
            commit_span *= FILES_PER_MERGE
        compacted_name = self._file_name(self._commits - commit_span + 1, self._commits)
        if commit_span == 1 or compacted_name in self._files:
            return
        input_paths = [
            f"{self.path}/{name}"
            for name in _exclude_compacted_files(self._files)
            - _exclude_compacted_files({*self._files, compacted_name})
        ]
        owned_paths.add(
            [
                staging_dir := f"{self.path}/_merging-{generate_unique_name()}",
                f"{self.path}/{compacted_name}",
            ]
        )
        read_log_files(self.spark, *input_paths).coalesce(1).sortWithinPartitions(
            "table_name"
        ).write.parquet(staging_dir)
        (part_file,) = glob(self.spark, staging_dir, "*.parquet")
        rename(
            self.spark, f"{staging_dir}/{part_file}", f"{self.path}/{compacted_name}"
        )
        self._files.add(compacted_name)
        owned_paths.remove(self.spark, [staging_dir, *self._merged_away])
        self._merged_away = input_paths


def _exclude_compacted_files(file_names: Collection[str]) -> set[str]:
    """Return ``file_names`` without the files whose commit range is covered by another file."""
    matches = filter(None, map(_LOG_FILE_PATTERN.fullmatch, file_names))
    superseded_files = set()
    last_commit_by_writer = {}
    for match in sorted(
        matches, key=lambda match: (int(match["first"]), -int(match["last"]))
    ):
        if int(match["last"]) <= last_commit_by_writer.get(match["writer"], 0):
            superseded_files.add(match[0])
        else:
            last_commit_by_writer[match["writer"]] = int(match["last"])
    return set(file_names) - superseded_files


def _get_latest_revisions(log_df: DataFrame) -> DataFrame:
    return _get_first_per_key(log_df, "load_id", "revision DESC")


def _get_first_per_key(log_df: DataFrame, key: str, order: str) -> DataFrame:
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY table_name, partition, {key} ORDER BY {order})"
    )
    return log_df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def _filter_by_partitions(
    loads: DataFrame, partitions: Collection[str | None] | None
) -> DataFrame:
    """Filter ``loads`` by ``partitions``. A None partition denotes an unpartitioned table and matches every load."""
    if partitions is None or None in partitions:
        return loads
    return loads.where(sql_in_predicate("partition", partitions))


def read_log_files(spark: SparkSession, path: str, *extra_paths: str) -> DataFrame:
    """Read the stored log entries. A missing log is treated as empty; an unreadable one raises an error.

    Logs written by other tools are supported if their columns are a subset of ``LOG_SCHEMA``.
    """
    if not exists(spark, path):
        return create_local_df(spark, [], LOG_SCHEMA)
    defaults = {
        "partition": F.expr("coalesce(partition, string(ingest_date))"),
        "revision": F.expr("coalesce(revision, 0)"),
    }
    reader = spark.read.schema(LOG_SCHEMA).option("ignoreCorruptFiles", False)
    return reader.parquet(path, *extra_paths).withColumns(defaults)


def collect_loads(log_df: DataFrame) -> list[Load]:
    """Collect log entries as :class:`Load` objects, oldest first."""
    rows = collect_bounded(
        log_df.selectExpr(*(column.name for column in fields(Load))), "loads"
    )
    return sort_by_commit_order(Load(*row) for row in rows)


def sort_by_commit_order(loads: Iterable[Load]) -> list[Load]:
    return sorted(loads, key=lambda load: (load.committed_at, load.load_id))


def serialize_schema_fields(schema: StructType) -> dict[str, str]:
    """Serialize ``schema`` into the schema fields of a :class:`Load`."""
    return {
        "schema_json": json.dumps(leaf_types(schema)),
        "spark_schema": schema.json(),
    }


def next_commit_time(after: datetime | None = None) -> datetime:
    """Return the current UTC time, advanced past ``after`` if needed to tolerate clock skew between machines."""
    now = datetime.now(UTC).replace(tzinfo=None)
    return now if after is None else max(now, after + timedelta(microseconds=1))


def min_load_id_at(timestamp: datetime) -> int:
    """Return the smallest possible ID of a load started at or after ``timestamp``. Naive times are treated as UTC."""
    return int(timestamp.replace(tzinfo=timestamp.tzinfo or UTC).timestamp() * 10**6)


class _LoadIdGenerator:
    """Generates strictly increasing IDs from epoch microseconds, so a retry never reuses a failed attempt's ID."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._last = 0

    def __call__(self) -> int:
        with self._lock:
            self._last = max(self._last + 1, time.time_ns() // 1000)
            return self._last


new_load_id = _LoadIdGenerator()


def allocate_load_ids(source_loads: Iterable[Load]) -> dict[int, int]:
    """Map each distinct load ID in ``source_loads`` to a new load ID, increasing in input order."""
    return {
        source_id: new_load_id()
        for source_id in dict.fromkeys(load.load_id for load in source_loads)
    }
