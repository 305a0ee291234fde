"""Reports on the load log: versions, schema changes, lineage and differences between versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tierflow.functions.columns import once, coalesce_zero
from tierflow.functions.json_values import (
    allow_duplicate_keys,
    is_scalar_of_type,
    members,
    parse_document,
)
from tierflow.functions.orders import ORDER_CONTENT_COLUMNS
from tierflow.operators.bounded import (
    collect_bounded,
    distinct_values,
    semi_join,
    create_local_df,
)
from tierflow.operators.graph import find_roots
from tierflow.operators.skew import (
    HOT_KEY_ROWS,
    hot_key_blocks,
    get_latest_per_key,
    scan_in_order,
)
from tierflow.operators.versions import (
    COMMIT_ORDER,
    REPLACE,
    Version,
    commit_order,
    live_loads,
    get_committed_loads,
    with_superseded_at,
)
from tierflow.schemas import BRONZE_ORDERS, build_schema


def latest_loads(log: DataFrame, expected_tables: Sequence[str] = ()) -> DataFrame:
    """Return the latest load of each logged table, with nulls for ``expected_tables`` that have no history."""
    expected_df = create_local_df(
        log.sparkSession,
        ([name] for name in expected_tables),
        build_schema(table_name=StringType()),
    )
    candidates = log.select("table_name", "load_id", "committed_at").unionByName(
        expected_df, allowMissingColumns=True
    )
    return get_latest_per_key(candidates, ["table_name"], commit_order())


def print_latest_loads(latest_df: DataFrame) -> None:
    """Print the result of :func:`latest_loads`, one line per table."""
    for name, load_id, committed_at in sorted(collect_bounded(latest_df, "tables")):
        print(
            f"{name}: no history"
            if load_id is None
            else f"{name}: version {load_id}, committed {committed_at}"
        )


def count_rows_per_load(rows: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each ``load_id`` in the stored ``rows``."""
    return rows.groupBy("load_id").agg(F.count("*").alias("row_count"))


def load_history(
    log: DataFrame,
    table_name: str,
    rows: DataFrame | None = None,
    *,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return a table's loads with their version number, rows added, resulting table size and live status.

    Row counts come from the log; pass the stored ``rows`` if the log has none. A multi-day load has one row per day,
    all with the same version. Histories with more than ``hot_rows`` entries are numbered in parallel blocks.
    """
    loads = with_superseded_at(get_committed_loads(log, table_name))
    if rows is not None:
        loads = loads.drop("row_count").join(
            count_rows_per_load(rows), "load_id", "left"
        )

    partition_window = Window.partitionBy("partition").orderBy(commit_order())
    since_replace_window = Window.partitionBy("partition", "replaces_so_far").orderBy(
        commit_order()
    )
    entry = F.struct(
        "ingest_date",
        "mode",
        "added_rows",
        F.col("superseded_at").isNull().alias("is_live"),
    )
    versions = (
        loads.withColumn("added_rows", coalesce_zero("row_count"))
        .withColumn(
            "replaces_so_far",
            F.count_if(F.col("mode") == REPLACE).over(partition_window),
        )
        .withColumn("day_rows", F.sum("added_rows").over(since_replace_window))
        .withColumn(
            "growth", F.col("day_rows") - F.lag("day_rows", 1, 0).over(partition_window)
        )
        .groupBy("table_name", *COMMIT_ORDER)
        .agg(F.sum("growth").alias("growth"), F.collect_list(entry).alias("days"))
    )
    block = hot_key_blocks(
        get_committed_loads(log, table_name), ["table_name"], COMMIT_ORDER, hot_rows
    )
    running_sums = {"version": F.lit(1), "total_rows": F.col("growth")}
    return (
        scan_in_order(
            versions, ["table_name"], COMMIT_ORDER, block, running=running_sums
        )
        .select("*", F.inline("days"))
        .select(
            "load_id",
            "version",
            "ingest_date",
            "mode",
            "committed_at",
            "added_rows",
            "total_rows",
            "is_live",
        )
    )


def schema_history(log: DataFrame, *, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return one row per field that a load added, dropped or retyped. Unparseable schemas are skipped.

    Tables with more than ``hot_rows`` log entries are compared in parallel blocks.
    """
    allow_duplicate_keys(log.sparkSession)

    def to_type_map(fields: Column) -> Column:
        all_strings = F.forall(
            F.map_values(fields), lambda value: is_scalar_of_type(value, "string")
        )
        return F.when(all_strings, fields.cast("map<string, string>"))

    types = once(members(parse_document(F.col("schema_json"))), to_type_map)
    schemas = log.select("table_name", *COMMIT_ORDER, types.alias("types")).filter(
        F.col("types").isNotNull()
    )
    block = hot_key_blocks(log, ["table_name"], COMMIT_ORDER, hot_rows)
    type_pairs = F.map_zip_with(
        F.coalesce("before", F.create_map().cast("map<string, string>")),
        "types",
        lambda _, old, new: F.struct(old.alias("old_type"), new.alias("new_type")),
    )
    old_type = F.col("both.old_type")
    new_type = F.col("both.new_type")
    change_type = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .otherwise("retyped")
    )
    return (
        scan_in_order(
            schemas,
            ["table_name"],
            COMMIT_ORDER,
            block,
            previous={"before": F.col("types")},
        )
        .select("*", F.explode(type_pairs).alias("path", "both"))
        .filter(~old_type.eqNullSafe(new_type))
        .select(
            "load_id",
            "path",
            "table_name",
            "committed_at",
            change_type.alias("change"),
            old_type,
            new_type,
        )
    )


def load_lineage(log: DataFrame, origin_rows: DataFrame) -> DataFrame:
    """Trace each load back to its origin, and mark it ``stale`` if any upstream load was superseded.

    ``origin_rows`` are the stored rows of the first layer. Loads whose lineage contains a cycle get nulls.
    """
    loads = (
        with_superseded_at(log)
        .groupBy("load_id", "table_name", "source_load_id")
        .agg(F.bool_or(F.col("superseded_at").isNotNull()).alias("superseded"))
    )
    lineage = find_roots(
        loads.select(
            F.col("load_id").alias("node"),
            F.col("source_load_id").alias("parent"),
            F.col("superseded").alias("marked"),
            "table_name",
        )
    )
    origin_counts = count_rows_per_load(origin_rows).withColumnRenamed(
        "load_id", "root"
    )
    return lineage.join(origin_counts, "root", "left").select(
        F.col("node").alias("load_id"),
        "table_name",
        F.col("root").alias("origin_load_id"),
        "hops",
        F.when(F.col("root").isNotNull(), coalesce_zero("row_count")).alias(
            "origin_rows"
        ),
        F.col("passes_marked").alias("stale"),
    )


def version_diff(
    orders: DataFrame,
    log: DataFrame,
    old: Version,
    new: Version = None,
    table_name: str = BRONZE_ORDERS,
) -> DataFrame:
    """Return the orders added, removed or changed between two versions of a bronze table, per ingest date.

    Only dates with rows in a load unique to one version are compared. Both versions are deduplicated in a single
    aggregation, which avoids a join between them.
    """
    in_old, in_new = (
        F.col("load_id").isin(
            distinct_values(live_loads(log, table_name, version), "load_id", "loads")
        )
        for version in (old, new)
    )
    candidates = semi_join(
        orders, orders.filter((in_old & ~in_new) | (in_new & ~in_old)), "ingest_date"
    )

    def get_latest_record(in_version: Column) -> Column:
        record = F.struct("row_id", F.struct(*ORDER_CONTENT_COLUMNS).alias("content"))
        return F.max_by(record, F.when(in_version, F.col("row_id")))

    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        candidates.filter(F.col("id").isNotNull() & (in_old | in_new))
        .groupBy("ingest_date", "id")
        .agg(
            get_latest_record(in_old).alias("old"),
            get_latest_record(in_new).alias("new"),
        )
        .filter(~F.col("old.content").eqNullSafe(F.col("new.content")))
        .select(
            "ingest_date",
            "id",
            change_type.alias("change"),
            F.col("old.row_id").alias("old_row_id"),
            F.col("new.row_id").alias("new_row_id"),
        )
    )
