"""Strictly typed access to JSON stored in VARIANT columns.

Spark's built-in JSON readers coerce types: ``"3"`` becomes 3 and 20250101 becomes ``"20250101"``. Implicit
coercion during a load would hide schema drift at the source, so these functions return null on a type mismatch.

A value's *JSON type* is one of ``null``, ``boolean``, ``bigint`` (an integer literal that fits in 64
bits), ``double`` (any other number), ``string``, ``array`` and ``object``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tierflow.errors import SchemaError
from tierflow.functions.columns import once, map_lookup

SCALAR_TYPES = {
    "string": StringType(),
    "double": DoubleType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
}

JSON_TYPE_BY_VARIANT_TYPE = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}
_KEYS = "json_keys"
_WIDENED = "widened_from_integer"

# Spark's parser rejects numbers of this length and nesting of this depth or more. Its string limit is much higher.
_PARSER_LIMIT = 1000
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, keeping the last value. JSON permits them, but Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column, document_name: Column | None = None) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one standard JSON value.

    Valid JSON that exceeds the parser's limits must not be misclassified as invalid, so it fails the job with an
    error that includes ``document_name``.
    """
    error_message = F.lit(
        "is valid JSON, but has a string, number or nesting too large for Spark's parser"
    )
    limit_error = F.raise_error(
        F.concat_ws(
            " ",
            F.lit("a document") if document_name is None else document_name,
            error_message,
        )
    )
    return F.coalesce(
        _parse_variant(text),
        F.when(
            (F.octet_length(text) > _PARSER_LIMIT) & _has_valid_structure(text),
            limit_error,
        ),
    )


def _has_valid_structure(text: Column) -> Column:
    """Return whether ``text`` parses after emptying its strings and truncating its numbers.

    Text that reaches the parser's nesting limit only needs balanced brackets.
    """

    def is_valid(simplified_json: Column) -> Column:
        brackets = F.translate(
            F.regexp_replace(simplified_json, r"[^\[\]{}]++", ""), "{}", "[]"
        )
        is_too_deep = F.replace(brackets, F.lit("[]")).contains(
            "[" * (_PARSER_LIMIT - 1)
        )
        is_balanced = 2 * F.length(F.replace(brackets, F.lit("]"))) == F.length(
            brackets
        )
        return _parse_variant(simplified_json).isNotNull() | (is_too_deep & is_balanced)

    return once(
        F.regexp_replace(
            F.regexp_replace(text, _JSON_STRING_PATTERN, '""'), r"(\d\d)\d++", "$1"
        ),
        is_valid,
    )


def _parse_variant(text: Column) -> Column:
    # Spark's parser ignores trailing content after the first value. Parsing ``[text, sentinel]`` reaches the
    # sentinel only if the text is exactly one value. The sentinel is the text's hash, so the text cannot spoof it.
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        sentinel_matches = F.try_variant_get(pair, "$[1]", "bigint") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(pair, "$[0]", "variant"))

    return once(wrapped, unwrap)


def has_value(value: Column) -> Column:
    """Return whether ``value`` is neither missing nor an explicit JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_object(value: Column) -> Column:
    return value.try_cast(StructType()).isNotNull()


def is_array(value: Column) -> Column:
    return array_length(value).isNotNull()


def array_length(value: Column) -> Column:
    """Return the length of a JSON array without copying its elements, or null for non-arrays."""
    return F.array_size(value.try_cast(ArrayType(StructType())))


def elements(value: Column) -> Column:
    """Return the elements of a JSON array as variants, or null for non-arrays."""
    return value.try_cast("array<variant>")


def members(value: Column) -> Column:
    """Return the members of a JSON object as a map of variants, or null for non-objects."""
    return value.try_cast("map<string, variant>")


def get_nested_value(value: Column, *keys: str) -> Column:
    """Return the nested value at the path ``keys``. Keys are matched exactly and may contain any characters."""
    if all(key.isascii() and key.isidentifier() for key in keys):
        return F.try_variant_get(value, ".".join(["$", *keys]), "variant")
    # Variant path syntax cannot express every key, so cast to a struct, which allows arbitrary field names.
    nested_type: DataType = VariantType()
    for key in reversed(keys):
        nested_type = StructType([StructField(key, nested_type)])
    nested_value = value.try_cast(nested_type)
    for key in keys:
        nested_value = nested_value[key]
    return nested_value


def json_type_of(value: Column) -> Column:
    """Return the JSON type of ``value``, or null if it is missing."""
    scalar_type = map_lookup(_variant_type(value), JSON_TYPE_BY_VARIANT_TYPE)
    return (
        F.when(is_array(value), "array")
        .when(is_object(value), "object")
        .otherwise(scalar_type)
    )


def is_scalar_of_type(value: Column, *json_types: str) -> Column:
    """Return whether ``value`` is a scalar of one of the ``json_types``, or null if it is missing."""
    return _variant_type(value).isin(
        [
            name
            for name, json_type in JSON_TYPE_BY_VARIANT_TYPE.items()
            if json_type in json_types
        ]
    )


def to_json_type(data_type: DataType) -> str:
    """Map a Spark type to its JSON type name. Scalar types with no JSON equivalent keep their SQL name."""
    if isinstance(data_type, ArrayType):
        return "array"
    return "object" if isinstance(data_type, StructType) else data_type.simpleString()


def compatible_json_types(
    data_type: DataType, widened: bool = False
) -> tuple[str, ...]:
    """Return the JSON types that ``data_type`` accepts. Doubles and ``widened`` strings also accept integers."""
    json_type = to_json_type(data_type)
    return (
        (json_type, "bigint")
        if json_type == "double" or (widened and json_type == "string")
        else (json_type,)
    )


def widen_field(field: StructField, data_type: DataType) -> StructField:
    """Widen an integer or integer array ``field`` to ``data_type``, flagging it so it still accepts integers."""
    return StructField(
        field.name, data_type, metadata={**field.metadata, _WIDENED: True}
    )


def was_widened(field: StructField) -> bool:
    return _WIDENED in field.metadata


def make_json_field(name: str, data_type: DataType, keys: Sequence[str]) -> StructField:
    """Create a field, storing its source JSON keys in metadata when they differ from its name."""
    return StructField(
        name, data_type, metadata={} if list(keys) == [name] else {_KEYS: list(keys)}
    )


def keys_of(field: StructField) -> tuple[str, ...]:
    """Return the JSON key path that ``field`` is read from."""
    return tuple(field.metadata.get(_KEYS, [field.name]))


def cast_variant(value: Column, data_type: DataType, widened: bool = False) -> Column:
    """Cast ``value`` to ``data_type``. Missing values and type mismatches at any depth become null."""
    if isinstance(data_type, (ArrayType, StructType)):
        source_type = _with_variant_leaves(data_type, lambda field: keys_of(field)[0])
        renamed_type = _with_variant_leaves(data_type, lambda field: field.name)
        value = value.try_cast(source_type).cast(renamed_type)
    return _cast_leaves(value, data_type, widened)


def extract_columns(record: Column, schema: StructType) -> list[Column]:
    """Extract one strictly typed column per ``schema`` field from a JSON object."""
    return [
        cast_variant(
            get_nested_value(record, *keys_of(field)),
            field.dataType,
            was_widened(field),
        ).alias(field.name)
        for field in schema
    ]


def values_at_path(value: Column, path: Sequence[str | None]) -> Column:
    """Return an array of all values at ``path``, where a None segment matches every array element."""
    if None not in path:
        return F.array_compact(F.array(get_nested_value(value, *path)))
    keys = path[: path.index(None)]
    remaining_path = path[path.index(None) + 1 :]
    items = F.coalesce(
        elements(get_nested_value(value, *keys)), F.array().cast("array<variant>")
    )
    return F.flatten(
        F.transform(items, lambda item: values_at_path(item, remaining_path))
    )


def _variant_type(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1)


def _with_variant_leaves(
    data_type: DataType, get_name: Callable[[StructField], str]
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_variant_leaves(data_type.elementType, get_name))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    get_name(field), _with_variant_leaves(field.dataType, get_name)
                )
                for field in data_type
            ]
        )
    return VariantType()


def _cast_leaves(value: Column, data_type: DataType, widened: bool) -> Column:
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _cast_leaves(element, data_type.elementType, widened)
        )
    if isinstance(data_type, StructType):
        fields = (
            _cast_leaves(value[field.name], field.dataType, was_widened(field)).alias(
                field.name
            )
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if data_type not in SCALAR_TYPES.values():
        raise SchemaError(
            f"JSON has no {data_type.simpleString()} values; use one of {sorted(SCALAR_TYPES)}"
        )
    return F.when(
        is_scalar_of_type(value, *compatible_json_types(data_type, widened)),
        value.try_cast(data_type),
    )
