"""Tests for strict JSON parsing and schema inference. Malformed bodies are synthetic and intentional."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from tests.builders import DAY_1, multiset, page, responses, rows
from tierflow.errors import SchemaError
from tierflow.functions.columns import named
from tierflow.functions.json_values import keys_of
from tierflow.operators.conform import validate_records, leaf_types
from tierflow.operators.inference import (
    Shape,
    describe_feeds,
    detect_new_fields,
    count_type_mismatches,
    infer_shape,
    evolve_schema,
)
from tierflow.operators.records import (
    explode_records,
    explode_records_with_text,
    flatten_records,
    list_flat_cells,
    parse_records,
    with_rejection_reason,
)
from tierflow.schemas import ORDER_RECORD_SCHEMA, build_schema

BODIES_BY_ERROR = {
    None: ["[]", " {} \r\n", "[1]", '{"a": 1, "a": 2}', '{"a": "\\ud800"}'],
    "empty_body": [None, "", " \t\r\n"],
    "not_records": ['"[]"', "7", "null", "true"],
    "invalid_json": [
        *(
            '{"a": 1} x',
            '{"a": 1}{"a": 2}',
            "[1]]",
            "[1], [2]",
            "1] [",
            '[{"a": 1}',
            "[1,]",
            "[NaN]",
            "[01]",
        ),
        *(
            "{'a': 1}",
            "{a: 1}",
            "[] // note",
            '["a\tb"]',
            "\N{NO-BREAK SPACE}",
            "<html>",
        ),
    ],
}


def make_shape(counts_by_path: dict[tuple, dict[str, int]]) -> Shape:
    shape = Shape()
    for path, type_counts in counts_by_path.items():
        shape.at(*path).kinds.update(type_counts)
    return shape


def test_body_must_be_single_valid_json_object_or_array(spark):
    expected = [
        (body, reason) for reason, bodies in BODIES_BY_ERROR.items() for body in bodies
    ]
    result_df = with_rejection_reason(
        responses(spark, *({"body": body} for body, _ in expected))
    )
    assert rows(result_df, "body", "problem") == multiset(*expected)


def test_status_is_checked_before_body(spark):
    result_df = with_rejection_reason(
        responses(spark, {"status": None}, {"status": 400}, {"status": 399})
    )
    assert rows(result_df, "status", "problem") == multiset(
        (None, "timeout"), (400, "http_error"), (399, None)
    )


def test_path_discovery_and_parser_read_same_records(spark):
    raw_df = responses(
        spark,
        *({"body": body} for bodies in BODIES_BY_ERROR.values() for body in bodies),
    )
    matching_df = explode_records(raw_df).filter(
        F.try_variant_get("record", "$.a", "variant").isNotNull()
    )
    assert matching_df.count() == 2
    assert rows(describe_feeds(raw_df), "path", "value_count") == multiset(("a", 2))


def test_type_mismatches_become_null_without_coercion(spark):
    literals = ["3", '"3"', "3.0", "3e0", "9223372036854775808", "true", "[3]", "null"]
    raw_df = responses(
        spark,
        *(
            {"body": f'{{"id": {text}, "date": {text}, "discount": {text}}}'}
            for text in literals
        ),
    )
    parsed_df = (
        parse_records(raw_df, ORDER_RECORD_SCHEMA)
        .orderBy("response_id")
        .select("id", "date", "discount")
    )
    assert parsed_df.collect() == [
        (3, None, 3.0),
        (None, "3", None),
        (None, None, 3.0),
        (None, None, 3.0),
        (None, None, 2.0**63),
        *[(None, None, None)] * 3,
    ]


def test_positions_account_for_non_record_elements(spark):
    raw_df = responses(
        spark,
        page(None, {"id": 1}, "x", [{"id": 9}], {"id": 2}),
        {"body": '{"id": 3, "id": 4}'},
    )
    assert rows(
        parse_records(raw_df, ORDER_RECORD_SCHEMA), "position", "id"
    ) == multiset((1, 1), (4, 2), (0, 4))


def test_non_json_type_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="no date values"):
        parse_records(responses(spark, page()), build_schema(day=DateType()))


def test_colliding_keys_get_unique_inferred_column_names(spark):
    record = {
        "a": 1,
        "A": 2,
        "b.c": 3,
        "b": {"c": 4},
        "we`ird '\"?": 5,
        "position": 6,
        "list": [{"x": 7, "X": 8}],
    }
    parsed_df = parse_records(responses(spark, page(record)))
    columns = ["A", "a_2", "b.c", "b.c_2", "we`ird '\"?", "position_2", "list"]
    assert parsed_df.select(*map(named, columns)).collect() == [
        (2, 1, 4, 3, 5, 6, [(8, 7)])
    ]


def test_paths_are_found_at_any_depth(spark):
    nested = 1
    for _ in range(60):
        nested = {"n": [nested]}
    leaf_df = describe_feeds(responses(spark, page(nested))).filter(
        "data_type = 'bigint'"
    )
    assert rows(leaf_df, "path") == multiset((".".join(["n[]"] * 60),))


def test_new_fields_are_counted_once_per_record(spark):
    raw_df = responses(
        spark,
        page({"tags": ["a", "b"], "x.y": 1, "x": {"y": 2}, "discount": 1, "id": "1"}),
    )
    assert rows(detect_new_fields(raw_df, ORDER_RECORD_SCHEMA)) == multiset(
        (DAY_1, "tags[]", "string", "added", None, 1),
        (DAY_1, "x.y", "bigint", "added", None, 1),
        (DAY_1, "id", "string", "type_conflict", "bigint", 1),
    )


def test_schema_evolution_skips_fields_without_values():
    shape = make_shape(
        {
            ("a",): {"null": 3},
            ("b",): {"object": 1},
            ("c",): {"array": 2},
            ("c", None): {"null": 1},
        }
    )
    assert evolve_schema(StructType(), shape) == StructType()


def test_new_fields_use_most_common_type_and_existing_types_are_preserved():
    base_schema = build_schema(
        id=LongType(), items=ArrayType(build_schema(sku=StringType()))
    )
    shape = make_shape(
        {
            ("id",): {"string": 9},
            ("price",): {"bigint": 3, "double": 1, "string": 3},
            ("items",): {"array": 1},
            ("items", None, "gift"): {"boolean": 1},
            ("buyer", "name"): {"string": 1},
        }
    )
    evolved_schema = evolve_schema(base_schema, shape)
    assert leaf_types(evolved_schema) == {
        "id": "bigint",
        "items[].sku": "string",
        "items[].gift": "boolean",
        "buyer.name": "string",
        "price": "double",
    }
    assert keys_of(evolved_schema["buyer.name"]) == ("buyer", "name")
    assert evolve_schema(evolved_schema, shape) == evolved_schema


def test_conflicting_types_are_counted_per_path_and_mismatches_per_record(spark):
    records = [
        {"id": "1", "items": [{"n": 1}, {"n": 2}, {"n": "x"}]},
        {"id": 2.0, "items": "none"},
        {"items": []},
    ]
    records_df = explode_records(responses(spark, page(*records)))
    shape = infer_shape(records_df)
    schema = evolve_schema(build_schema(id=LongType()), shape)
    assert shape.at("items", None, "n").kinds == Counter(bigint=2, string=1)
    assert leaf_types(schema) == {"id": "bigint", "items[].n": "bigint"}

    mismatch_counts = count_type_mismatches(F.col("record"), schema, [shape])
    assert list(mismatch_counts) == [("id",), ("items",), ("items", None, "n")]
    assert rows(records_df.select(*mismatch_counts.values())) == multiset(
        (1, 0, 1), (1, 1, 0), (0, 0, 0)
    )


def test_flattening_uses_custom_separator_and_preserves_case(spark):
    raw_df = responses(
        spark, page({"a": {"b": 1, "B": "x", "c": {}}, "d": [{"e": 1}]}, {"a": True})
    )
    df = flatten_records(raw_df, separator="__")
    assert df.columns == ["response_id", "position", "a", "a__B", "a__b", "d"]
    assert rows(
        df.toDF(*"012345").selectExpr("string(`2`)", "string(`3`)")
    ) == multiset((None, "x"), ("true", None))
    assert rows(
        list_flat_cells(raw_df, separator="__").drop("response_id")
    ) == multiset(
        (0, "a__B", "string", "x", None),
        (0, "a__b", "number", None, 1.0),
        (0, "d", "array", None, 1.0),
        (1, "a", "boolean", "true", None),
    )


@pytest.mark.parametrize("flatten", [flatten_records, list_flat_cells])
def test_flattened_name_collision_raises_schema_error(spark, flatten):
    with pytest.raises(SchemaError, match=r"a\.b"):
        flatten(responses(spark, page({"a": {"b": 1}}, {"a.b": 2})))


def test_type_conflict_takes_precedence_over_extra_field(spark):
    schema = build_schema(z=DoubleType(), items=ArrayType(build_schema(n=LongType())))
    raw_df = responses(
        spark,
        page(
            {"z": 1, "items": [None]},
            {"a": None, "z": "1"},
            {"items": [{"N": 1}], "j": 1},
        ),
    )
    assert rows(
        validate_records(explode_records(raw_df), schema), "position", "verdict", "path"
    ) == multiset(
        (0, "accepted", None),
        (1, "type_conflict", "z"),
        (2, "extra_field", "items[].N"),
    )


def test_record_text_preserves_number_formatting(spark):
    raw_df = responses(
        spark, {"body": '[null, "x", {"id": 2.0}]'}, {"body": '{"id": 3.0}'}
    )
    ids = [
        json.loads(row.json)["id"]
        for row in explode_records_with_text(raw_df).collect()
    ]
    assert sorted(map(repr, ids)) == ["2.0", "3.0"]
