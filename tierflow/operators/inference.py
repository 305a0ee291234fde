"""Infer a feed's schema from all of its records, without sampling.

Spark merges the types of all records and counts values per JSON type where they conflict. Only this summary, which
grows with the schema rather than the data, is collected to the driver and converted to column definitions.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tierflow.functions.columns import coalesce_zero, total, map_lookup
from tierflow.functions.json_paths import format_path, count_json_paths
from tierflow.functions.json_values import (
    JSON_TYPE_BY_VARIANT_TYPE,
    SCALAR_TYPES,
    elements,
    compatible_json_types,
    has_value,
    is_array,
    is_object,
    is_scalar_of_type,
    make_json_field,
    keys_of,
    json_type_of,
    get_nested_value,
    to_json_type,
    values_at_path,
    was_widened,
)
from tierflow.operators.bounded import collect_bounded
from tierflow.operators.conform import ARRAY_ELEMENT, PathSteps, schema_paths

SCALAR_KINDS = tuple(SCALAR_TYPES)
COLUMN_KINDS = (*SCALAR_KINDS, "array")
VALUE_KINDS = (*COLUMN_KINDS, "object")

_SCHEMA_TOKEN_PATTERN = re.compile(
    r">|(?:(?:`(?P<quoted>(?:[^`]|``)*)`|(?P<key>\w+)): )?(?P<type>[A-Z]+)"
)


def profile_response_paths(responses: DataFrame, *keep: str) -> DataFrame:
    """Return one row per response, ``path`` and ``kind``, with its ``value_count`` and ``record_count``."""
    return responses.select(*keep, F.inline(count_json_paths(F.col("body"))))


def describe_feeds(responses: DataFrame) -> DataFrame:
    """Return the common supertype and the non-null and null counts per feed and path, including nested paths."""
    is_non_null = F.col("kind") != "null"
    json_types = F.collect_set(F.when(is_non_null, F.col("kind")))
    common_type = (
        F.when(F.size(json_types) == 0, "null")
        .when(F.size(json_types) == 1, json_types[0])
        .when(F.sort_array(json_types) == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        profile_response_paths(responses, "feed")
        .groupBy("feed", "path")
        .agg(
            common_type.alias("data_type"),
            total(F.when(is_non_null, F.col("value_count"))).alias("value_count"),
            total(F.when(~is_non_null, F.col("value_count"))).alias("null_count"),
        )
    )


def detect_new_fields(responses: DataFrame, schema: StructType) -> DataFrame:
    """Report schema drift per run date: scalar fields that are missing from ``schema`` or have a conflicting type."""
    declared_types = {
        format_path(path): to_json_type(data_type)
        for path, data_type in schema_paths(schema)
    }
    new_type = F.col("new_type")
    old_type = F.col("old_type")
    is_compatible = (new_type == old_type) | (
        (new_type == "bigint") & (old_type == "double")
    )
    return (
        profile_response_paths(responses, "run_date")
        .filter(F.col("kind").isin(*SCALAR_KINDS))
        .groupBy("run_date", "path", F.col("kind").alias("new_type"))
        .agg(F.sum("record_count").alias("non_null_rows"))
        .withColumn("old_type", map_lookup(F.col("path"), declared_types))
        .withColumn(
            "change",
            F.when(old_type.isNull(), "added").when(~is_compatible, "type_conflict"),
        )
        .filter(F.col("change").isNotNull())
        .select("run_date", "path", "new_type", "change", "old_type", "non_null_rows")
    )


@dataclass
class Shape:
    """The JSON types observed at one path in the records, and the shapes of its children.

    Types are counted only where they conflict. Integers may be omitted when other numeric types are present.
    """

    kinds: Counter = field(default_factory=Counter)
    children: dict[str | None, Shape] = field(default_factory=dict)

    def at(self, *path: str | None) -> Shape:
        """Return the shape at ``path``, creating an empty one if the path was not observed."""
        shape = self
        for key in path:
            shape = shape.children.setdefault(key, Shape())
        return shape

    def fields(self, *, nested: bool = False) -> Iterator[tuple[PathSteps, Shape]]:
        """Yield the path and shape of each object field, recursing into child objects if ``nested`` is set."""
        for key in sorted(self.children.keys() - {ARRAY_ELEMENT}):
            child = self.children[key]
            yield (key,), child
            if nested:
                yield from (
                    ((key, *keys), shape) for keys, shape in child.fields(nested=True)
                )

    def usual_kind(self, allowed_types: Collection[str]) -> str | None:
        """Return the most frequent of ``allowed_types``. Integers count as doubles if any double is present."""
        counts = Counter(
            {
                json_type: self.kinds[json_type]
                for json_type in allowed_types
                if self.kinds[json_type]
            }
        )
        if "double" in counts:
            counts["double"] += counts.pop("bigint", 0)
        return max(counts, key=counts.get, default=None)


def infer_shapes(
    records: DataFrame, group_column: str, known: StructType | None = None
) -> dict[object, Shape]:
    """Infer the merged shape of the ``record`` variants per ``group_column`` value. Unseen groups get an empty shape.

    A consistently typed feed needs one aggregation. Each further pass inspects only the paths with mixed types.
    Scalars in the ``known`` schema already have a fixed type, so they are marked ``mixed`` instead of being rescanned.
    """
    known_scalar_paths = {
        path
        for path, dtype in schema_paths(known or StructType())
        if to_json_type(dtype) in SCALAR_KINDS
    }
    shapes: dict[object, Shape] = defaultdict(Shape)
    pending_paths: list[PathSteps] = [()]
    while pending_paths:
        exploded = F.posexplode(
            F.array(*(values_at_path(F.col("record"), path) for path in pending_paths))
        )
        values = records.select(group_column, exploded.alias("place", "values")).select(
            group_column, "place", F.explode_outer("values")
        )
        grouped = values.filter(F.col("col").isNotNull()).groupBy(
            group_column, "place", json_type_of(F.col("col"))
        )
        summaries = collect_bounded(
            grouped.agg(F.count("*"), F.schema_of_variant_agg("col")), "field paths"
        )
        mixed_paths = set()
        for group, path_index, json_type, value_count, schema_string in summaries:
            for path, parsed_type in _parse_variant_schema(
                schema_string, pending_paths[path_index]
            ):
                if parsed_type is None and path not in known_scalar_paths:
                    mixed_paths.add(path)
                else:
                    shapes[group].at(*path).kinds.setdefault(parsed_type or "mixed", 1)
            shapes[group].at(*pending_paths[path_index]).kinds[json_type] = value_count
            mixed_paths.discard(pending_paths[path_index])
        pending_paths = list(mixed_paths)
    return shapes


def infer_shape(records: DataFrame) -> Shape:
    """Infer a single merged shape for all records."""
    return infer_shapes(records.withColumn("everything", F.lit(True)), "everything")[
        True
    ]


def evolve_schema(
    schema: StructType,
    shape: Shape,
    reserved: Iterable[str] = (),
    allowed_types: Collection[str] = COLUMN_KINDS,
) -> StructType:
    """Extend ``schema`` with a column for each field of ``shape`` observed with one of the ``allowed_types``.

    Nested objects are flattened to dotted columns; arrays stay intact and their element schemas evolve. New
    fields get their most frequent type, and existing fields keep theirs. Spark column names are case-insensitive,
    so a name that matches an existing or ``reserved`` name, ignoring case, gets a numeric suffix.
    """
    return _evolve_fields(schema, shape.fields(nested=True), allowed_types, reserved)


def count_type_mismatches(
    record: Column, schema: StructType, shapes: Iterable[Shape]
) -> dict[PathSteps, Column]:
    """Return a per-record mismatch count for each path where ``shapes`` have types incompatible with ``schema``."""
    counts = {}
    for (path, compatible_types), shape in product(
        _compatible_kinds_by_path(schema), shapes
    ):
        if (
            shape.at(*path).kinds.keys() - {"null", *compatible_types}
            and path not in counts
        ):
            counts[path] = _misfits(record, path, compatible_types)
    return counts


def _misfits(
    value: Column, path: PathSteps, compatible_types: tuple[str, ...]
) -> Column:
    if ARRAY_ELEMENT in path:
        array_path = path[: path.index(ARRAY_ELEMENT)]
        item_path = path[path.index(ARRAY_ELEMENT) + 1 :]
        items = elements(get_nested_value(value, *array_path))
        return coalesce_zero(
            F.aggregate(
                items,
                F.lit(0),
                lambda acc, item: acc + _misfits(item, item_path, compatible_types),
            )
        )
    field_value = get_nested_value(value, *path) if path else value
    is_container = {"array": is_array, "object": is_object}.get(compatible_types[0])
    is_compatible = (
        ~has_value(field_value) | is_container(field_value)
        if is_container
        else is_scalar_of_type(field_value, "null", *compatible_types)
    )
    return F.when(~is_compatible, 1).otherwise(0)


def _compatible_kinds_by_path(
    data_type: DataType, path: PathSteps = (), widened: bool = False
) -> Iterator[tuple[PathSteps, tuple]]:
    if path:
        yield path, compatible_json_types(data_type, widened)
    if isinstance(data_type, ArrayType):
        yield from _compatible_kinds_by_path(
            data_type.elementType, (*path, ARRAY_ELEMENT), widened
        )
    elif isinstance(data_type, StructType):
        for child in data_type:
            yield from _compatible_kinds_by_path(
                child.dataType, (*path, *keys_of(child)), was_widened(child)
            )


def _parse_variant_schema(
    schema_string: str, root: PathSteps
) -> Iterator[tuple[PathSteps, str | None]]:
    """Parse ``schema_of_variant`` output into (path, JSON type) pairs, using None for mixed types."""
    stack: list[PathSteps] = []
    for token in _SCHEMA_TOKEN_PATTERN.finditer(schema_string):
        if token[0] == ">":
            stack.pop()
            continue
        key = (
            token["key"]
            if token["quoted"] is None
            else token["quoted"].replace("``", "`")
        )
        path = (*stack[-1], key) if stack else root
        yield path, JSON_TYPE_BY_VARIANT_TYPE.get(token["type"])
        if token["type"] in ("ARRAY", "OBJECT"):
            stack.append(path)


def _evolve_fields(
    known: StructType,
    observed: Iterable[tuple[PathSteps, Shape]],
    allowed_types: Collection[str],
    reserved: Iterable[str] = (),
) -> StructType:
    fields = {keys_of(known_field): known_field for known_field in known}
    used_names = {name.lower() for name in (*known.names, *reserved)}
    for keys, shape in observed:
        if keys in fields:
            existing = fields[keys]
            fields[keys] = StructField(
                existing.name,
                _evolve_type(existing.dataType, shape),
                metadata=existing.metadata,
            )
        elif (data_type := _evolve_type(None, shape, allowed_types)) is not None:
            candidates = chain(
                [format_path(keys) or "_"],
                (f"{format_path(keys)}_{suffix}" for suffix in count(2)),
            )
            name = next(name for name in candidates if name.lower() not in used_names)
            used_names.add(name.lower())
            fields[keys] = make_json_field(name, data_type, keys)
    return StructType(list(fields.values()))


def _evolve_type(
    known: DataType | None, shape: Shape, allowed_types: Collection[str] = VALUE_KINDS
) -> DataType | None:
    json_type = (
        shape.usual_kind(allowed_types) if known is None else to_json_type(known)
    )
    if json_type == "array":
        element_type = _evolve_type(
            None if known is None else known.elementType, shape.at(ARRAY_ELEMENT)
        )
        return None if element_type is None else ArrayType(element_type)
    if json_type == "object":
        evolved = _evolve_fields(
            StructType() if known is None else known, shape.fields(), VALUE_KINDS
        )
        return evolved if evolved.fields else None
    return SCALAR_TYPES.get(json_type) if known is None else known
