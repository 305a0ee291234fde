"""Partitioned Parquet tables whose contents are tracked by the load log.

Every write creates new directories, ``<table>/ingest_date=<day>/write_id=<id>/``, so data files are immutable.
*Staging* writes the rows and returns their log entries; committing those entries makes the rows visible.

Writes never shuffle. Call :meth:`Table.regroup` first on rows that are not already clustered by partition;
otherwise every task writes a small file to every partition.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tierflow.errors import SchemaError, LimitExceededError, VersionError
from tierflow.functions.columns import sql_in_predicate, named, quoted
from tierflow.functions.json_values import was_widened
from tierflow.operators.bounded import collect_bounded
from tierflow.operators.conform import (
    merge_schemas,
    all_fields,
    conform_schema,
    align_field_types,
)
from tierflow.operators.versions import APPEND, REPLACE, Version, get_committed_loads
from tierflow.schemas import build_schema
from tierflow.session import MAX_PARALLELISM_CONF, default_settings
from tierflow.sources.files import glob, input_bytes, owned_paths, generate_unique_name
from tierflow.sources.load_log import (
    Load,
    LoadLog,
    LoadReport,
    next_commit_time,
    new_load_id,
    serialize_schema_fields,
)

# Metadata columns stored alongside the data columns: each row's load ID and write directory.
METADATA_SCHEMA = build_schema(_load_id=LongType(), write_id=StringType())

_SMALLEST_TASK_BYTES = 2 * 2**20
_USUAL_TASK_BYTES = 64 * 2**20
# Without concurrent writers, Spark sorts all of a task's rows by output directory, uncompressed and in memory.
# A task that exceeds this number of directories still falls back to sorting its remaining rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 16}
# Caps file listing parallelism; Spark would otherwise launch one task per directory.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# ``write_id`` suffix for a compacted directory that contains multiple loads.
_MERGED = "merged"
_MAX_DIRS_PER_WRITE = 100_000

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")

# Maps each non-empty ``(load_id, partition)`` to its ``(write_id, row_count)``.
_WriteResults = dict[tuple[int, str | None], tuple[str, int]]


class Source(Protocol):
    """Interface for the sources that incremental jobs read loads from."""

    name: str

    def read_loads(self, loads: Sequence[Load]) -> DataFrame:
        """Read the rows of ``loads``, including a ``load_id`` column."""


class Table:
    """A versioned table stored at ``path``. It is created by its first load, using ``schema`` if provided."""

    def __init__(
        self,
        log: LoadLog,
        name: str,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = "ingest_date",
    ) -> None:
        self.spark = log.spark
        self.log = log
        self.name = name
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._declared = schema

    def live_loads(
        self, as_of: Version = None, partitions: Iterable | None = None
    ) -> list[Load]:
        """Return the live loads at version ``as_of``, oldest first, optionally filtered to ``partitions``."""
        return self._checked(
            self.log.live(self.name, as_of, _stringify_partitions(partitions))
        )

    def live_folders(self, partitions: Iterable | None = None) -> list[Load]:
        """Return one load per directory in the latest version, oldest first."""
        return self._checked(
            self.log.live_folders(self.name, _stringify_partitions(partitions))
        )

    def all_loads(self, partitions: Iterable | None = None) -> list[Load]:
        """Return all committed loads, oldest first, optionally filtered to ``partitions``."""
        return self.log.loads(self.name, _stringify_partitions(partitions))

    def version(self) -> int | None:
        """Return the latest load ID, or None if the table has no history."""
        return self.log.version(self.name)

    def schema(self) -> StructType | None:
        """Return the latest schema, or None if the table does not exist and has no declared schema."""
        return self._schema_after(self._newest())

    def partition_value(self) -> Column:
        """Return each row's partition value as the string used in the load log."""
        return (named(self.partition_by) if self.partition_by else F.lit(None)).cast(
            "string"
        )

    def folder(self, partition: str | None, write_id: str) -> str:
        parent = (
            f"{self.path}/{self.partition_by}={partition}"
            if self.partition_by
            else self.path
        )
        return f"{parent}/write_id={write_id}"

    def read(
        self, as_of: Version = None, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given ``partitions`` at ``as_of``. Later commits do not affect it."""
        loads = (
            self.live_folders(partitions)
            if as_of is None
            else self.live_loads(as_of, partitions)
        )
        schema = (
            self._schema_after(loads if partitions is None else self._newest(as_of))
            or self._required_schema()
        )
        df = (
            self._scan_folders(loads, schema)
            if as_of is None
            else self.scan(loads, schema)
        )
        return df.drop(*METADATA_SCHEMA.names)

    def read_loads(self, loads: Sequence[Load]) -> DataFrame:
        """Read the rows of ``loads``, live or superseded, including a ``load_id`` column."""
        df = self.scan(loads, self._schema_after(loads))
        return df.withColumn("load_id", F.col("_load_id")).drop(*METADATA_SCHEMA.names)

    def scan(
        self, loads: Sequence[Load], schema: StructType | None = None
    ) -> DataFrame:
        """Read the rows of ``loads`` with metadata columns, listing and scanning only their directories."""
        df = self._scan_folders(loads, schema or self._required_schema())
        # A compacted directory contains multiple loads, and an earlier version may include only some of them.
        if not (
            compacted_keys := [
                mark_of(load)
                for load in loads
                if (load.write_id or "").endswith(_MERGED)
            ]
        ):
            return df
        return df.filter(
            f"NOT endswith(write_id, '{_MERGED}') OR {sql_in_predicate(self.mark_sql('_load_id'), compacted_keys)}"
        )

    def scan_storage(self) -> DataFrame:
        """Read all stored rows with metadata columns, including rows from superseded and failed loads."""

        def deduplicate_by_folder(log_df: DataFrame) -> DataFrame:
            return (
                get_committed_loads(log_df, self.name)
                .dropna(subset="write_id")
                .dropDuplicates(["partition", "write_id"])
            )

        pattern = self.folder("*", "*").removeprefix(f"{self.path}/")
        folders = {
            f"{self.path}/{folder}" for folder in glob(self.spark, self.path, pattern)
        }
        schema = self._required_schema()
        if not any(map(was_widened, all_fields(schema))):
            return self._read_folders(folders, schema)

        # Older directories have narrower types. Get them from the log, or from the Parquet files for failed loads.
        committed_loads = self.log.select(deduplicate_by_folder)
        dfs = [self._scan_folders(committed_loads, schema)]
        for folder in folders - {
            self.folder(load.partition, load.write_id) for load in committed_loads
        }:
            stored_schema = align_field_types(
                schema, self.spark.read.parquet(folder).schema
            )
            dfs.append(self._read_folders([folder], stored_schema).to(dfs[0].schema))
        return reduce(DataFrame.union, dfs)

    def by_stored_types(
        self, loads: Iterable[Load], schema: StructType
    ) -> dict[StructType, list[Load]]:
        """Group ``loads`` by ``schema`` aligned to their on-disk types, which differ after type widening."""
        loads_by_schema_json = defaultdict(list)
        groups = defaultdict(list)
        for load in loads:
            loads_by_schema_json[load.spark_schema].append(load)
        for schema_json, schema_loads in loads_by_schema_json.items():
            groups[
                (
                    align_field_types(schema, _parse_schema(schema_json))
                    if schema_json
                    else schema
                )
            ] += schema_loads
        return groups

    def mark_sql(self, column: str) -> str:
        """Build a SQL expression that concatenates a metadata ``column`` and the partition value into one key."""
        return f"concat_ws('/', {column}, {quoted(self.partition_by) if self.partition_by else 'NULL'})"

    def regroup(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by partition before writing. Spark splits large partitions across tasks."""
        return (
            rows.hint("rebalance", self.partition_by)
            if self.partition_by
            else rows.hint("rebalance")
        )

    def append(self, rows: DataFrame, *, evolve: bool = False) -> LoadReport:
        """Append ``rows``, matching columns by name. If ``evolve`` is set, add new fields to the table schema."""
        return self.log.commit(self.stage(rows, evolve=evolve))

    def overwrite(self, rows: DataFrame) -> LoadReport:
        """Overwrite the entire table with ``rows``, creating a new version."""
        return self.log.commit(self.stage_overwrite(rows))

    def stage_overwrite(self, rows: DataFrame) -> list[Load]:
        return self.stage(
            rows, replacing={load.partition for load in self.live_folders()}
        )

    def stage(
        self, rows: DataFrame, *, replacing: Iterable = (), evolve: bool = False
    ) -> list[Load]:
        """Stage ``rows`` as one load that overwrites the partitions in ``replacing`` and appends to any others."""
        schema = (
            merge_schemas(self.schema() or rows.schema, rows.schema) if evolve else None
        )
        load = Load(new_load_id(), self.name)
        planned_loads = [
            replace(load, partition=partition, mode=REPLACE)
            for partition in _stringify_partitions(replacing)
        ]
        return self.stage_loads(
            rows.withColumn("_load_id", F.lit(load.load_id)),
            planned_loads or [load],
            schema,
        )

    def stage_loads(
        self,
        rows: DataFrame,
        planned_loads: Sequence[Load],
        schema: StructType | None = None,
    ) -> list[Load]:
        """Stage multiple loads in one Spark job. ``_load_id`` assigns each row to one of ``planned_loads``.

        A planned load is logged even if it is empty. Rows outside a load's planned partitions are appended.
        """
        stored_schema = self.schema()
        schema = (schema or stored_schema or rows.drop("_load_id").schema).toNullable()
        write_results = self._write(
            conform_schema(rows, build_schema(*schema, _load_id=LongType()))
        )
        commit_time = next_commit_time(
            after=max((load.committed_at for load in self._newest()), default=None)
        )
        schema_fields = serialize_schema_fields(schema)

        def build_log_entry(load: Load) -> Load:
            has_ingest_date = (
                self.partition_by == "ingest_date" and load.partition is not None
            )
            return replace(
                _with_write_result(load, write_results),
                table_name=self.name,
                partition_by=self.partition_by,
                ingest_date=(
                    date.fromisoformat(load.partition) if has_ingest_date else None
                ),
                committed_at=load.committed_at or commit_time,
                **({} if load.spark_schema else schema_fields),
            )

        return [
            build_log_entry(load)
            for load in _expand_loads_by_partition(planned_loads, write_results)
        ]

    def stage_move(
        self, rows: DataFrame, loads: Sequence[Load], *, merge: bool = False
    ) -> list[Load]:
        """Stage a rewrite of committed ``loads`` with the scanned ``rows``, preserving their order in the history.

        If ``merge`` is set, each partition's loads are compacted into one directory.
        """
        write_results = self._write(rows, merge=merge)
        return [
            replace(_with_write_result(load, write_results), revision=load.revision + 1)
            for load in loads
        ]

    def _write(self, rows: DataFrame, *, merge: bool = False) -> _WriteResults:
        """Write ``rows`` to new directories, observing row counts to avoid listing or rereading the output."""
        prefix = f"{generate_unique_name()}-"
        observation = Observation()
        # approx_top_k gives exact counts as long as the number of distinct values fits within the sketch's capacity.
        counts = F.expr(
            f"approx_top_k({self.mark_sql('_load_id')}, {_MAX_DIRS_PER_WRITE}, {_MAX_DIRS_PER_WRITE})"
        )
        observed_df = rows.observe(
            observation, F.to_json(counts).alias("tally"), F.count("*").alias("rows")
        )
        output_df = observed_df.withColumn(
            "write_id", F.concat(F.lit(prefix), F.lit(_MERGED) if merge else "_load_id")
        )
        partition_cols = (
            [self.partition_by, "write_id"] if self.partition_by else ["write_id"]
        )
        with default_settings(
            rows.sparkSession,
            (
                _get_partition_size_conf(rows) | _CONCURRENT_WRITERS_CONF
                if self.partition_by
                else {}
            ),
        ):
            output_df.write.mode("append").partitionBy(*partition_cols).parquet(
                self.path
            )

        metrics, write_results = observation.get, {}
        for entry in json.loads(metrics["tally"]):
            load_id, _, partition = entry["item"].partition("/")
            if self.partition_by and not _SAFE_NAME_PATTERN.fullmatch(partition):
                raise SchemaError(
                    f"{self.partition_by} must be a date or a plain word, not {partition or None!r}"
                )
            write_results[int(load_id), partition or None] = (
                prefix + (_MERGED if merge else load_id),
                entry["count"],
            )
        if sum(row_count for _, row_count in write_results.values()) != metrics["rows"]:
            raise LimitExceededError(
                f"one write can fill at most {_MAX_DIRS_PER_WRITE:,} folders"
            )
        owned_paths.add(
            self.folder(partition, write_id)
            for (_, partition), (write_id, _) in write_results.items()
        )
        return write_results

    def _newest(self, as_of: Version = None) -> list[Load]:
        return self._checked(list(filter(None, [self.log.newest(self.name, as_of)])))

    def _checked(self, loads: list[Load]) -> list[Load]:
        if mismatched_cols := {
            load.partition_by for load in loads if load.spark_schema
        } - {self.partition_by}:
            raise SchemaError(
                f"{self.name} is partitioned by {mismatched_cols.pop()}, not by {self.partition_by}"
            )
        return loads

    def _scan_folders(self, loads: Sequence[Load], schema: StructType) -> DataFrame:
        """Read all rows in the directories of ``loads``, cast to ``schema``."""
        non_empty_loads = [load for load in loads if load.row_count]
        if expired_ids := sorted(
            {load.load_id for load in non_empty_loads if load.write_id is None}
        ):
            raise VersionError(
                f"the data of these loads of {self.name} has expired: {expired_ids}"
            )
        dfs = []
        for stored_schema, schema_loads in (
            self.by_stored_types(non_empty_loads, schema) or {schema: []}
        ).items():
            df = self._read_folders(
                {self.folder(load.partition, load.write_id) for load in schema_loads},
                stored_schema,
            )
            dfs.append(
                df
                if stored_schema == schema
                else df.to(build_schema(*schema, *METADATA_SCHEMA))
            )
        return reduce(DataFrame.union, dfs)

    def _read_folders(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        read_schema = build_schema(*schema, *METADATA_SCHEMA)
        if not (folders := sorted(folders)):
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in read_schema)
            )
        with default_settings(
            self.spark,
            {_LISTING_PARALLELISM_KEY: self.spark.sparkContext.defaultParallelism},
        ):
            df = (
                self.spark.read.schema(read_schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )
        return df.selectExpr(*map(quoted, read_schema.names))

    def _schema_after(self, loads: Sequence[Load]) -> StructType | None:
        schema_json = next(
            (load.spark_schema for load in reversed(loads) if load.spark_schema), None
        )
        return _parse_schema(schema_json) if schema_json else self._declared

    def _required_schema(self) -> StructType:
        if (schema := self.schema()) is None:
            raise VersionError(f"{self.name} has never been loaded")
        return schema


@dataclass(frozen=True)
class ExternalTable:
    """Externally written data with a ``load_id`` column, which incremental jobs can read like a table."""

    name: str
    rows: DataFrame

    def read(self) -> DataFrame:
        return self.rows

    def live_loads(self, *, partitions: Iterable[date]) -> list[Load]:
        """Return one load per distinct load ID and ingest date in ``partitions``. All stored rows are live."""
        load_keys_df = self.rows.filter(
            F.col("ingest_date").isin(list(partitions))
        ).select("load_id", "ingest_date")
        load_keys = sorted(collect_bounded(load_keys_df.distinct(), "loads"))
        return [
            Load(load_id, self.name, str(ingest_date), ingest_date)
            for load_id, ingest_date in load_keys
        ]

    def read_loads(self, loads: Sequence[Load]) -> DataFrame:
        return self.rows.filter(
            F.col("load_id").isin(sorted({load.load_id for load in loads}))
        )


class Lake:
    """A data lake under ``root``: its tables, load log, ``landing_zone`` and streaming ``checkpoints``."""

    def __init__(
        self, spark: SparkSession, root: str, log: LoadLog | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = log or LoadLog(spark, f"{self.root}/load_log")
        self.landing_zone = f"{self.root}/landing"
        self.checkpoints = f"{self.root}/checkpoints"

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        *,
        partition_by: str | None = "ingest_date",
        location: str | None = None,
    ) -> Table:
        """Return the table ``name``, stored under the lake root unless ``location`` is given."""
        return Table(
            self.log,
            name,
            location or f"{self.root}/tables/{_sanitize_table_name(name)}",
            schema,
            partition_by,
        )

    def existing_table(self, name: str, location: str | None = None) -> Table:
        """Return the existing table ``name``, using the partition column recorded in the load log."""
        if (latest_load := self.log.newest(name)) is None:
            raise VersionError(f"{name} has never been loaded")
        return self.table(
            name, partition_by=latest_load.partition_by, location=location
        )

    def source(self, table: Table) -> Source:
        """Return the source that the downstream layer uses to read ``table``."""
        return table


def _sanitize_table_name(table_name: str) -> str:
    """Make a table name safe for use in a path, since names can be derived from input data."""
    if _SAFE_NAME_PATTERN.fullmatch(table_name) and len(table_name) <= 100:
        return table_name
    slug = re.sub(r"[^A-Za-z0-9]+", "_", table_name)[:100].strip("_")
    return f"{slug or 'table'}-{hashlib.sha256(table_name.encode()).hexdigest()[:12]}"


def _get_partition_size_conf(rows: DataFrame) -> dict[str, object]:
    """Return AQE settings that split large partitions even when default-sized tasks would leave cores idle."""
    bytes_per_core = (
        input_bytes(rows) // rows.sparkSession.sparkContext.defaultParallelism
    )
    task_bytes = min(max(bytes_per_core, _SMALLEST_TASK_BYTES), _USUAL_TASK_BYTES)
    return {
        **MAX_PARALLELISM_CONF,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
    }


def _stringify_partitions(partitions: Iterable | None) -> set[str | None] | None:
    """Convert partition values to the log's string form. A None element denotes an entire unpartitioned table."""
    return (
        None
        if partitions is None
        else {None if value is None else str(value) for value in partitions}
    )


def _parse_schema(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))


def mark_of(load: Load) -> str:
    """Return the composite key of load ID and partition, matching the ``concat_ws`` format."""
    return (
        str(load.load_id)
        if load.partition is None
        else f"{load.load_id}/{load.partition}"
    )


def _expand_loads_by_partition(
    planned_loads: Sequence[Load], write_results: _WriteResults
) -> list[Load]:
    """Return ``planned_loads`` plus an append entry for each additional partition they wrote to."""
    loads_by_id = {load.load_id: load for load in planned_loads}
    entries = {
        (load_id, partition): replace(
            loads_by_id[load_id], partition=partition, mode=APPEND
        )
        for load_id, partition in write_results
    }
    non_empty_load_ids = {load_id for load_id, _ in write_results}
    for load in planned_loads:
        # An append without a partition is a placeholder, logged only if its load wrote no rows.
        is_placeholder = load.partition is None and load.mode != REPLACE
        if not (is_placeholder and load.load_id in non_empty_load_ids):
            entries[load.load_id, load.partition] = load
    return list(entries.values())


def _with_write_result(load: Load, write_results: _WriteResults) -> Load:
    write_id, row_count = write_results.get((load.load_id, load.partition), (None, 0))
    return replace(load, write_id=write_id, row_count=row_count)
