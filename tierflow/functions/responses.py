"""Parse and validate API responses using their ``status`` and ``body`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.functions.columns import once
from tierflow.functions.json_values import elements, parse_document

FIRST_ERROR_STATUS = 400

_JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*+"


def has_success_status() -> Column:
    """Return whether the response has a non-error HTTP status, or null if the request timed out."""
    return F.col("status") < FIRST_ERROR_STATUS


def parse_body() -> Column:
    """Parse the response body as a variant, returning null for invalid JSON."""
    return parse_document(
        F.col("body"), F.concat(F.lit("the body of response "), "response_id")
    )


def get_response_error(document: Column) -> Column:
    """Return a response's first validation error, or null if it succeeded and ``document`` is an object or array."""
    body = F.col("body")
    return (
        F.when(F.col("status").isNull(), "timeout")
        .when(~has_success_status(), "http_error")
        .when(
            body.isNull() | body.rlike(rf"\A{_JSON_WHITESPACE_PATTERN}\z"), "empty_body"
        )
        .when(document.isNull(), "invalid_json")
        .when(~body.rlike(rf"\A{_JSON_WHITESPACE_PATTERN}[\[{{]"), "not_records")
    )


def top_level_values(document: Column) -> Column:
    """Return the elements of a top-level array as variants, or wrap any other document in a single-element array."""
    return once(document, lambda value: F.coalesce(elements(value), F.array(value)))
