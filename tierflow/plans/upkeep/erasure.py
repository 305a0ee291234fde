"""Deletion of all stored rows for customers who requested erasure."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tierflow.functions.columns import sql_in_predicate, named
from tierflow.functions.json_values import keys_of, get_nested_value, cast_variant
from tierflow.operators.bounded import collect_bounded
from tierflow.operators.skew import BROADCAST_BYTES, join_lookup, measure_bytes
from tierflow.schemas import RESCUED_COLUMN
from tierflow.session import COMPRESSION_CONF, default_settings
from tierflow.sources.files import owned_paths
from tierflow.sources.load_log import Load
from tierflow.sources.scratch import cached
from tierflow.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureReport:
    """The number of distinct ``customers`` erased per partition, and the folders ``left_to_delete``."""

    customers: dict[str | None, int]
    left_to_delete: list[str]


def erase_customers(
    table: Table, customer_column: str, requests: DataFrame
) -> ErasureReport:
    """Erase rows whose ``customer_column`` matches a ``customer_id`` in ``requests`` from every table version.

    Only folders with matching rows are rewritten. Their loads keep their position in the history, so every version
    stays readable without the erased rows. The job is idempotent. Even a few customers can affect nearly every
    folder, so the new files are compressed with zstd unless the session configures a codec.

    Old folders, including those of failed loads, are deleted only if this run wrote them. The rest are reported on
    every run until removed, and the erasure is complete only once the storage owner has deleted them.
    """
    schema = table.schema()
    customer_id = _customer(schema, customer_column)
    ids_to_erase = requests.select(
        F.col("customer_id").cast(schema[customer_column].dataType).alias("_customer")
    )
    partition = table.partition_value().alias("partition")
    stored_df = table.scan_storage().select(
        partition, "write_id", customer_id.alias("_customer")
    )
    matched_df = join_lookup(
        stored_df,
        ids_to_erase.dropna().distinct(),
        ["_customer"],
        "left_semi",
        sieve=True,
    )
    with cached(matched_df.distinct()) as matches:
        affected_folders = set(
            map(
                tuple,
                collect_bounded(
                    matches.select("partition", "write_id").distinct(), "folders"
                ),
            )
        )
        candidate_loads = (
            table.all_loads({partition for partition, _ in affected_folders})
            if affected_folders
            else []
        )
        loads = [
            load
            for load in candidate_loads
            if (load.partition, load.write_id) in affected_folders
        ]
        committed_matches = matches.filter(
            sql_in_predicate("write_id", {load.write_id for load in loads})
        )
        customer_counts = collect_bounded(
            committed_matches.groupBy("partition").agg(F.count_distinct("_customer")),
            "partitions",
        )
        # Requests accumulate and most were handled by earlier runs, so only pass on customers that still have rows.
        staged_loads = _stage_without_customers(
            table, loads, customer_id, committed_matches.select("_customer").distinct()
        )
    table.log.commit(staged_loads)

    left_to_delete = owned_paths.remove(
        table.spark, (table.folder(*folder_key) for folder_key in affected_folders)
    )
    if left_to_delete:
        logger.warning(
            "%s: %d folders from earlier runs still hold erased rows",
            table.name,
            len(left_to_delete),
        )
    return ErasureReport(dict(customer_counts), left_to_delete)


def _stage_without_customers(
    table: Table, loads: list[Load], customer_id: Column, ids_to_erase: DataFrame
) -> list[Load]:
    """Stage a rewrite of ``loads`` that excludes rows whose ``customer_id`` is in ``ids_to_erase``."""
    lookup_bytes = measure_bytes(ids_to_erase)
    staged_loads = []
    with default_settings(table.spark, COMPRESSION_CONF):
        for stored_types, load_group in table.by_stored_types(
            loads, table.schema()
        ).items():
            df = table.scan(load_group, stored_types).withColumn(
                "_customer", customer_id
            )
            retained_df = join_lookup(
                df, ids_to_erase, ["_customer"], "left_anti", lookup_bytes=lookup_bytes
            ).drop("_customer")
            # The scan is already grouped by folder. The join only shuffles it if the ids are too large to broadcast.
            staged_loads += table.stage_move(
                (
                    retained_df
                    if lookup_bytes <= BROADCAST_BYTES
                    else table.regroup(retained_df)
                ),
                load_group,
            )
    return staged_loads


def _customer(schema: StructType, name: str) -> Column:
    """Return a row's customer id, falling back to the rescued record for ids that arrived as strings."""
    stored_id = named(name).cast(schema[name].dataType)
    if RESCUED_COLUMN not in schema.names:
        return stored_id
    raw_id = cast_variant(
        get_nested_value(F.try_parse_json(RESCUED_COLUMN), *keys_of(schema[name])),
        StringType(),
    )
    parsed_id = raw_id.try_cast(schema[name].dataType)
    return F.coalesce(stored_id, F.when(parsed_id.cast("string") == raw_id, parsed_id))
