"""Normalize arbitrarily nested records into a root table and one child table per nested array."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tierflow.functions.json_paths import format_path
from tierflow.functions.json_values import (
    SCALAR_TYPES,
    elements,
    is_scalar_of_type,
    keys_of,
    get_nested_value,
    cast_variant,
)
from tierflow.operators.bounded import distinct_values, create_local_df
from tierflow.operators.conform import ARRAY_ELEMENT, PathSteps
from tierflow.operators.inference import (
    SCALAR_KINDS,
    Shape,
    infer_shapes,
    evolve_schema,
)
from tierflow.operators.nested import require_distinct_names
from tierflow.operators.records import RECORD_KEY, successful_responses, explode_records
from tierflow.parallel import run_in_parallel
from tierflow.schemas import build_schema
from tierflow.sources.scratch import materialize
from tierflow.sources.tables import METADATA_SCHEMA, Lake, Table

# ``row_key`` is the primary key, ``parent_key`` references the parent row, and ``position`` is the index in the
# parent's array. Scalar elements are stored in ``value``.
_RESERVED_COLUMNS = (
    "row_key",
    "parent_key",
    "position",
    "value",
    *METADATA_SCHEMA.names,
)

_TablePart = tuple[str, str | None, DataFrame]


@dataclass(frozen=True)
class LinkedTable:
    """A table created by :func:`normalize_feeds`; ``parent`` is None for a feed's root table."""

    table: Table
    parent: str | None


def normalize_feeds(responses: DataFrame, lake: Lake) -> list[LinkedTable]:
    """Append each feed's records to a root table and their array elements to child tables, in one commit.

    Root tables are named after the feed and child tables after their path, e.g. ``orders.parcels[].scans[]``.
    Response bodies are parsed once, and every table is derived from the materialized records without a shuffle.
    """
    successful = successful_responses(responses).select("feed", "response_id", "body")
    row_key = F.concat_ws("/", *RECORD_KEY).alias("row_key")
    records = materialize(
        explode_records(successful).select("feed", row_key, "record"), "records"
    )
    shapes = infer_shapes(records, "feed")

    parts = [
        part
        for feed in distinct_values(records, "feed", "feeds")
        for part in _split_into_tables(
            records.filter(F.col("feed") == feed).drop("feed"),
            shapes[feed],
            (feed,),
            None,
        )
    ]
    require_distinct_names(name for name, _, _ in parts)
    linked_tables = [
        LinkedTable(lake.table(name, partition_by=None), parent)
        for name, parent, _ in parts
    ]
    staged_by_table = run_in_parallel(
        partial(link.table.stage, df, evolve=True)
        for link, (_, _, df) in zip(linked_tables, parts, strict=True)
    )
    lake.log.commit([load for loads in staged_by_table for load in loads])
    return linked_tables


def summarize_links(spark: SparkSession, linked_tables: list[LinkedTable]) -> DataFrame:
    """Return the row count, distinct parent count and maximum children per parent for each non-empty table."""
    schema = build_schema(
        table_name=StringType(), parent_table=StringType(), parent_key=StringType()
    )

    def read_parent_keys(link: LinkedTable) -> DataFrame:
        parent_key = F.col("parent_key") if link.parent else F.lit(None)
        return link.table.read().select(
            F.lit(link.table.name), F.lit(link.parent), parent_key
        )

    parent_keys = reduce(
        DataFrame.union,
        map(read_parent_keys, linked_tables),
        create_local_df(spark, [], schema),
    )
    child_counts = parent_keys.groupBy(*schema.names).count()
    is_child = F.col("parent_table").isNotNull()
    return child_counts.groupBy("table_name", "parent_table").agg(
        F.sum("count").alias("row_count"),
        F.when(is_child, F.count("*")).alias("parent_count"),
        F.when(is_child, F.max("count")).alias("max_children"),
    )


def _split_into_tables(
    df: DataFrame, shape: Shape, path: PathSteps, parent: str | None
) -> Iterator[_TablePart]:
    """Yield the name, parent name and DataFrame of the table at ``path``, then of each of its descendants."""
    name = format_path(path)
    yield name, parent, df.select(*df.drop("record").columns, *_scalar_columns(shape))

    for keys, field_shape in [((), shape), *shape.fields(nested=True)]:
        if field_shape.at(ARRAY_ELEMENT).kinds:
            exploded = F.posexplode(
                elements(get_nested_value(F.col("record"), *keys))
            ).alias("position", "record")
            children = df.select(F.col("row_key").alias("parent_key"), exploded)
            children = children.select(
                F.concat_ws("/", "parent_key", "position").alias("row_key"), "*"
            )
            yield from _split_into_tables(
                children,
                field_shape.at(ARRAY_ELEMENT),
                (*path, *keys, ARRAY_ELEMENT),
                name,
            )


def _scalar_columns(shape: Shape) -> Iterator[Column]:
    """Yield a column per scalar field of ``record``, or for ``record`` itself if scalar. Mixed types become strings."""
    schema = evolve_schema(StructType(), shape, _RESERVED_COLUMNS, SCALAR_KINDS)
    for name, keys in [
        ("value", ()),
        *((field.name, keys_of(field)) for field in schema),
    ]:
        kinds = shape.at(*keys).kinds.keys() & SCALAR_KINDS
        value = get_nested_value(F.col("record"), *keys)
        if len(kinds) == 1 or kinds == {"bigint", "double"}:
            yield cast_variant(
                value, SCALAR_TYPES[shape.at(*keys).usual_kind(SCALAR_KINDS)]
            ).alias(name)
        elif kinds:
            yield F.when(
                is_scalar_of_type(value, *SCALAR_KINDS), value.cast("string")
            ).alias(name)
