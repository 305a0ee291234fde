"""Extract JSON records from API response bodies and parse them into columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierflow.functions.columns import named
from tierflow.functions.json_values import (
    allow_duplicate_keys,
    array_length,
    elements,
    has_value,
    is_object,
    json_type_of,
    get_nested_value,
    members,
    extract_columns,
)
from tierflow.functions.responses import (
    parse_body,
    has_success_status,
    get_response_error,
    top_level_values,
)
from tierflow.operators.bounded import MAX_FILTER_VALUES
from tierflow.operators.conform import PathSteps
from tierflow.operators.inference import COLUMN_KINDS, Shape, infer_shape, evolve_schema
from tierflow.operators.nested import require_distinct_names
from tierflow.operators.skew import join_lookup
from tierflow.sources.files import input_bytes

RECORD_KEY = ("response_id", "position")

# Up to this size, a full shuffle is cheaper than finding duplicate ids first, and spreads the bodies across cores.
FULL_SHUFFLE_MAX_BYTES = 64 * 2**20


def distinct_responses(responses: DataFrame, feed: str | None = None) -> DataFrame:
    """Deduplicate responses by id, optionally filtering to ``feed``. All rows with a null id are kept."""
    feed_df = responses if feed is None else responses.filter(F.col("feed") == feed)
    if input_bytes(feed_df) > FULL_SHUFFLE_MAX_BYTES:
        return deduplicate_responses(feed_df)
    has_id = F.col("response_id").isNotNull()
    return (
        feed_df.filter(has_id)
        .dropDuplicates(["response_id"])
        .unionByName(feed_df.filter(~has_id))
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by id. Duplicates are detected on the id column, so only their bodies are shuffled."""
    duplicate_ids_df = (
        responses.groupBy("response_id")
        .count()
        .filter(F.col("count") > 1)
        .select("response_id")
        .dropna()
    )
    if not (ids := duplicate_ids_df.take(MAX_FILTER_VALUES + 1)):
        return responses
    if len(ids) > MAX_FILTER_VALUES:
        unique_df, duplicates_df = (
            join_lookup(responses, duplicate_ids_df, ["response_id"], how)
            for how in ("left_anti", "left_semi")
        )
    else:
        is_duplicate = F.expr(
            f"response_id IN ({', '.join(str(response_id) for (response_id,) in ids)})"
        ).eqNullSafe(True)
        unique_df = responses.filter(~is_duplicate)
        duplicates_df = responses.filter(is_duplicate)
    return unique_df.unionByName(duplicates_df.dropDuplicates(["response_id"]))


def successful_responses(responses: DataFrame, feed: str | None = None) -> DataFrame:
    """Return the deduplicated responses with a success status. Bodies are not validated."""
    return distinct_responses(responses.filter(has_success_status()), feed)


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add the parsed body as ``document``. Functions in this module reuse that column instead of parsing again."""
    return responses.withColumn(
        "document", F.when(has_success_status(), get_document_column(responses))
    )


def get_document_column(responses: DataFrame) -> Column:
    allow_duplicate_keys(responses.sparkSession)
    return F.col("document") if "document" in responses.columns else parse_body()


def with_rejection_reason(responses: DataFrame) -> DataFrame:
    """Add a ``problem`` column with the rejection reason, or null if the response can be loaded."""
    return responses.withColumn(
        "problem", get_response_error(get_document_column(responses))
    )


def explode_records(responses: DataFrame) -> DataFrame:
    """Explode to one row per record, replacing the body with a variant ``record`` and its zero-based ``position``.

    An object body yields one record, an array yields its object elements, and any other body yields none.
    """
    exploded = responses.select(
        "*",
        F.posexplode(top_level_values(get_document_column(responses))).alias(
            "position", "record"
        ),
    )
    return exploded.drop("body", "document").filter(is_object(F.col("record")))


def explode_records_with_text(responses: DataFrame) -> DataFrame:
    """Like :func:`explode_records`, but add each record's raw text as ``json``, since a variant renders 2.0 as 2."""
    raw_json = F.coalesce(F.from_json("body", "array<string>"), F.array("body"))
    zipped = F.arrays_zip(
        top_level_values(get_document_column(responses)).alias("record"),
        raw_json.alias("json"),
    )
    exploded = responses.select("*", F.posexplode(zipped).alias("position", "_both"))
    return (
        exploded.select("*", "_both.*")
        .drop("body", "_both")
        .filter(is_object(F.col("record")))
    )


def unwrap_envelopes(
    responses: DataFrame, record_array: str, envelope_schema: StructType
) -> DataFrame:
    """Like :func:`explode_records`, but for envelope objects that hold their records in ``record_array``.

    The envelope fields declared in ``envelope_schema`` are copied to each record.
    """
    envelope = F.col("document")
    return (
        responses.withColumn("document", get_document_column(responses))
        .select("*", *extract_columns(envelope, envelope_schema))
        .select(
            "*",
            F.posexplode(elements(get_nested_value(envelope, record_array))).alias(
                "position", "record"
            ),
        )
        .drop("body", "document")
        .filter(is_object(F.col("record")))
    )


def parse_records(responses: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Parse each record into typed columns, after the response's metadata. Missing and mistyped values become null.

    If ``schema`` is omitted, it is inferred from all records, with nested objects flattened to dotted columns.
    """
    records = explode_records(responses)
    metadata_columns = [name for name in records.columns if name != "record"]
    if schema is None:
        schema = evolve_schema(
            StructType(), infer_shape(records), reserved=metadata_columns
        )
    return records.select(
        *map(named, metadata_columns), *extract_columns(F.col("record"), schema)
    )


def flatten_records(responses: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten each record into a row with its key and one ``parent.child`` column per field at any depth.

    Arrays are not exploded and empty objects produce no column. Values are variants, so each keeps its JSON type
    even when a field's type differs between records.
    """
    paths = _flat_paths(infer_shape(explode_records(responses)), separator)
    values = (get_nested_value(F.col("record"), *path) for path in paths.values())
    leaf_columns = (F.when(_is_leaf_value(value), value) for value in values)
    return (
        explode_records(responses)
        .select(*RECORD_KEY, *leaf_columns)
        .toDF(*RECORD_KEY, *paths)
    )


def list_flat_cells(responses: DataFrame, separator: str = ".") -> DataFrame:
    """Return the non-null cells of :func:`flatten_records` in long format, with a fixed schema for all feeds.

    The wide table is never built, so the cost scales with the number of cells rather than the number of columns.
    """
    shape = infer_shape(explode_records(responses))
    object_paths = sorted(
        {(), *(path[:-1] for path in _flat_paths(shape, separator).values())}
    )

    def get_prefix_and_members(path: PathSteps) -> Column:
        return F.struct(
            F.lit(separator.join([*path, ""])),
            members(get_nested_value(F.col("record"), *path)),
        )

    cell, json_type = F.col("cell"), F.col("kind")
    is_number = json_type.isin("bigint", "double")
    return (
        explode_records(responses)
        .select(
            *RECORD_KEY,
            F.inline(F.array(*map(get_prefix_and_members, object_paths))).alias(
                "prefix", "members"
            ),
        )
        .select(*RECORD_KEY, "prefix", F.explode("members").alias("key", "cell"))
        .filter(_is_leaf_value(cell))
        .withColumn("kind", json_type_of(cell))
        .select(
            *RECORD_KEY,
            F.concat("prefix", "key").alias("column_name"),
            F.when(is_number, "number").otherwise(json_type).alias("kind"),
            F.when(json_type.isin("string", "boolean"), cell.cast("string")).alias(
                "text_value"
            ),
            F.when(is_number, cell.cast("double"))
            .otherwise(array_length(cell))
            .alias("number_value"),
        )
    )


def _flat_paths(shape: Shape, separator: str) -> dict[str, PathSteps]:
    """Map each flattened column name to its JSON path."""
    paths = [
        path
        for path, field_shape in shape.fields(nested=True)
        if field_shape.usual_kind(COLUMN_KINDS)
    ]
    require_distinct_names(map(separator.join, paths))
    return {separator.join(path): path for path in paths}


def _is_leaf_value(value: Column) -> Column:
    return has_value(value) & ~is_object(value)
