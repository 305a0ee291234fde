"""Type widening for bronze fields whose source values no longer fit the stored type."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tierflow.errors import SchemaError, VersionError
from tierflow.functions.columns import named
from tierflow.functions.json_values import (
    elements,
    keys_of,
    get_nested_value,
    cast_variant,
    widen_field,
)
from tierflow.operators.conform import leaf_types
from tierflow.operators.versions import REPLACE
from tierflow.schemas import RESCUED_COLUMN
from tierflow.sources.load_log import Load, LoadReport, new_load_id
from tierflow.sources.tables import Table

INTEGER_WIDENING_TYPES = (DoubleType(), StringType())


def widen_field_types(table: Table, target_types: Mapping[str, DataType]) -> LoadReport:
    """Rewrite ``table`` as one version in which each path of ``types``, such as ``products[].quantity``, has its type.

    Integers can become doubles or text, and any other change is an error. Stored integers are converted. Values that
    read null because they did not fit come back from their rescued records if they fit now. Earlier versions keep
    their types, later loads use the new ones, and a path that has its type already needs nothing.
    """
    if (old_schema := table.schema()) is None:
        raise VersionError(f"{table.name} has never been loaded")
    if unknown_paths := target_types.keys() - leaf_types(old_schema).keys():
        raise SchemaError(f"{table.name} has no field {sorted(unknown_paths)}")
    if (new_schema := _widen_data_type(old_schema, "", target_types)) == old_schema:
        return LoadReport()

    rescued = F.try_parse_json(
        F.col(RESCUED_COLUMN)
        if RESCUED_COLUMN in old_schema.names
        else F.lit(None).cast("string")
    )
    columns = (
        _cast_and_backfill(
            named(old_field.name),
            get_nested_value(F.col("_rescued"), *keys_of(old_field)),
            old_field.dataType,
            new_field.dataType,
        )
        for old_field, new_field in zip(old_schema, new_schema, strict=True)
    )
    load = Load(new_load_id(), table.name)
    widened_df = (
        table.read()
        .withColumn("_rescued", rescued)
        .select(*columns, F.lit(load.load_id))
    )
    partitions = {live_load.partition for live_load in table.live_folders()}
    planned_loads = [
        replace(load, partition=partition, mode=REPLACE) for partition in partitions
    ]
    return table.log.commit(
        table.stage_loads(
            widened_df.toDF(*new_schema.names, "_load_id"),
            planned_loads or [load],
            new_schema,
        )
    )


def _widen_data_type(
    data_type: DataType, path: str, target_types: Mapping[str, DataType]
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _widen_data_type(data_type.elementType, f"{path}[]", target_types)
        )
    if isinstance(data_type, StructType):
        return StructType(
            [
                _widen_field(
                    field, f"{path}.{field.name}" if path else field.name, target_types
                )
                for field in data_type
            ]
        )
    target_type = target_types.get(path, data_type)
    if target_type != data_type and not (
        data_type == LongType() and target_type in INTEGER_WIDENING_TYPES
    ):
        raise SchemaError(
            f"{target_type.simpleString()} is no wider type for {path}, a {data_type.simpleString()}"
        )
    return target_type


def _widen_field(
    field: StructField, path: str, target_types: Mapping[str, DataType]
) -> StructField:
    data_type = innermost_type = _widen_data_type(field.dataType, path, target_types)
    while isinstance(innermost_type, ArrayType):
        innermost_type = innermost_type.elementType
    if data_type != field.dataType and innermost_type in INTEGER_WIDENING_TYPES:
        return widen_field(field, data_type)
    return StructField(field.name, data_type, metadata=field.metadata)


def _cast_and_backfill(
    value: Column, raw_value: Column, old: DataType, new: DataType
) -> Column:
    """Cast ``value`` to the ``new`` type, backfilling nulls from the source JSON in ``raw_value``."""
    if old == new:
        return value
    if isinstance(new, ArrayType):
        raw_items = F.coalesce(elements(raw_value), F.array().cast("array<variant>"))
        return F.zip_with(
            value,
            raw_items,
            lambda item, raw_item: _cast_and_backfill(
                item, raw_item, old.elementType, new.elementType
            ),
        )
    if isinstance(new, StructType):
        fields = (
            _cast_and_backfill(
                value[field.name],
                get_nested_value(raw_value, *keys_of(field)),
                field.dataType,
                new_field.dataType,
            ).alias(field.name)
            for field, new_field in zip(old, new, strict=True)
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return F.coalesce(value.cast(new), cast_variant(raw_value, new))
