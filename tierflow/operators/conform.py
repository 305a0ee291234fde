"""Schema enforcement and schema evolution for DataFrames and JSON records."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tierflow.errors import SchemaError
from tierflow.functions.columns import once
from tierflow.functions.json_paths import format_path
from tierflow.functions.json_values import (
    elements,
    compatible_json_types,
    has_value,
    is_scalar_of_type,
    keys_of,
    members,
)

# A path into a nested value: a sequence of keys, with ARRAY_ELEMENT for each array level.
PathSteps = tuple[str | None, ...]
ARRAY_ELEMENT = None

_FRACTIONAL_TYPES = ("float", "double")
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def schema_paths(
    data_type: DataType,
    get_field_keys: Callable[[StructField], PathSteps] = keys_of,
    path: PathSteps = (),
) -> Iterator[tuple[PathSteps, DataType]]:
    """Yield every path below the schema root with its type, including containers. Paths use JSON keys by default."""
    if path:
        yield path, data_type
    if isinstance(data_type, ArrayType):
        yield from schema_paths(
            data_type.elementType, get_field_keys, (*path, ARRAY_ELEMENT)
        )
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from schema_paths(
                field.dataType, get_field_keys, (*path, *get_field_keys(field))
            )


def all_fields(data_type: DataType) -> Iterator[StructField]:
    """Yield all fields of a schema, including nested fields."""
    if isinstance(data_type, ArrayType):
        yield from all_fields(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield field
            yield from all_fields(field.dataType)


def leaf_types(schema: StructType) -> dict[str, str]:
    """Map the dotted field-name path of each scalar in ``schema`` to its type name."""
    return {
        format_path(path): data_type.simpleString()
        for path, data_type in schema_paths(schema, lambda field: (field.name,))
        if not isinstance(data_type, (ArrayType, StructType))
    }


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast the columns of ``df`` to a table's ``schema``, matching fields by name at every depth.

    Missing fields become null. Extra fields raise an error, as do potentially lossy casts such as string to
    numeric or floating point to integer. Numeric overflow fails at write time.
    """
    target_types = {path.lower(): dtype for path, dtype in leaf_types(schema).items()}
    source_types = {
        path: dtype for path, dtype in leaf_types(df.schema).items() if dtype != "void"
    }
    if extra_paths := [
        path for path in source_types if path.lower() not in target_types
    ]:
        raise SchemaError(f"the table has no place for {extra_paths}")
    if lossy_paths := [
        path
        for path, dtype in source_types.items()
        if dtype in _FRACTIONAL_TYPES and target_types[path.lower()] in _INTEGER_TYPES
    ]:
        raise SchemaError(f"the table would cut the fractions off {lossy_paths}")
    return df.to(schema)


def with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a typed null column for each field of ``schema`` that is missing from ``df``."""
    missing = [field for field in schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )


def merge_schemas(existing: DataType, incoming: DataType) -> DataType:
    """Recursively add new fields from ``incoming`` to ``existing``. Existing types never change."""
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(merge_schemas(existing.elementType, incoming.elementType))
    if not (isinstance(existing, StructType) and isinstance(incoming, StructType)):
        return existing
    incoming_fields = {field.name.lower(): field for field in incoming}
    merged_fields = []
    for field in existing:
        data_type = merge_schemas(
            field.dataType, incoming_fields.pop(field.name.lower(), field).dataType
        )
        merged_fields.append(
            StructField(field.name, data_type, metadata=field.metadata)
        )
    return StructType([*merged_fields, *incoming_fields.values()])


def align_field_types(requested: DataType, existing: DataType) -> DataType:
    """Return the ``requested`` fields, using the type from ``existing`` for each field present in both."""
    if isinstance(requested, ArrayType) and isinstance(existing, ArrayType):
        return ArrayType(align_field_types(requested.elementType, existing.elementType))
    if not (isinstance(requested, StructType) and isinstance(existing, StructType)):
        return existing
    existing_fields = {field.name: field for field in existing}
    types = (
        align_field_types(
            field.dataType, existing_fields.get(field.name, field).dataType
        )
        for field in requested
    )
    return StructType(
        [
            StructField(field.name, dtype, metadata=field.metadata)
            for field, dtype in zip(requested, types)
        ]
    )


def validate_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Validate each JSON ``record`` against ``schema``, adding a ``verdict`` and the ``path`` of the violation.

    A ``type_conflict`` takes precedence over an ``extra_field``; ties go to the first path in code point order.
    Missing and null values are always valid. A record with neither violation is ``accepted``.
    """
    violation = F.col("_fault")
    verdict = (
        F.when(violation.isNull(), "accepted")
        .when(violation["extra"], "extra_field")
        .otherwise("type_conflict")
    )
    validated = records.withColumn(
        "_fault", _first_schema_violation(F.col("record"), schema, ())
    )
    return validated.withColumns({"verdict": verdict, "path": violation["path"]}).drop(
        "_fault"
    )


def _fault(path: Column, *, extra: bool) -> Column:
    return F.struct(F.lit(extra).alias("extra"), path.alias("path"))


def _first_schema_violation(
    value: Column, data_type: DataType, path: PathSteps
) -> Column:
    type_conflict = F.when(
        has_value(value), _fault(F.lit(format_path(path)), extra=False)
    )

    def validate_array(items: Column) -> Column:
        violations = F.transform(
            items,
            lambda item: _first_schema_violation(
                item, data_type.elementType, (*path, ARRAY_ELEMENT)
            ),
        )
        return F.when(items.isNull(), type_conflict).otherwise(F.array_min(violations))

    def validate_object(fields: Column) -> Column:
        extra_key = F.array_min(
            F.array_except(F.map_keys(fields), F.lit(data_type.names))
        )
        prefix = F.lit(format_path((*path, "")))
        extra_field = F.when(
            extra_key.isNotNull(), _fault(F.concat(prefix, extra_key), extra=True)
        )
        violations = [
            _first_schema_violation(
                fields[field.name], field.dataType, (*path, field.name)
            )
            for field in data_type
        ]
        return F.when(fields.isNull(), type_conflict).otherwise(
            F.least(extra_field, *violations)
        )

    if isinstance(data_type, ArrayType):
        return once(elements(value), validate_array)
    if isinstance(data_type, StructType):
        return once(members(value), validate_object)
    return F.when(
        ~is_scalar_of_type(value, *compatible_json_types(data_type)), type_conflict
    )
