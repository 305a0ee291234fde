"""Extract and count the field paths in a JSON body.

Field profiling reports need exact counts at every nesting depth, but Spark expressions cannot recurse. This step
therefore runs as a Python UDF on Arrow batches. It reduces each body to a short list of path counts, and Spark handles
all further aggregation. Feed ingestion does not use it.
"""

import json
import sys
from collections import Counter
from collections.abc import Callable
from functools import cache
from itertools import repeat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPE_BY_PYTHON_TYPE = {
    type(None): "null",
    bool: "boolean",
    int: "bigint",
    float: "double",
    str: "string",
    list: "array",
    dict: "object",
}
_PATH_COUNTS_TYPE = "array<struct<path: string, kind: string, value_count: bigint, record_count: bigint>>"
_PATH_COUNTS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "path": pa.string(),
            "kind": pa.string(),
            "value_count": pa.int64(),
            "record_count": pa.int64(),
        }
    )
)


def count_json_paths(body: Column) -> Column:
    """Return the value count and record count for each path and JSON type in ``body``."""

    def make_path_key(
        parent_path: tuple, segment: str | None, json_type: str
    ) -> tuple[bytes, str]:
        # An unpaired surrogate is valid in JSON but not in UTF-8. Replace it with "?", as Spark's parser does.
        return format_path((*parent_path, segment)).encode(errors="replace"), json_type

    @F.arrow_udf(_PATH_COUNTS_TYPE)
    def count_paths_udf(bodies: pa.Array) -> pa.Array:
        cached_key_func = cache(make_path_key)
        return pa.array(
            [_count_body_paths(text, cached_key_func) for text in bodies.to_pylist()],
            _PATH_COUNTS_ARROW_TYPE,
        )

    return count_paths_udf(body)


def format_path(segments: tuple[str | None, ...]) -> str:
    """Steps as a path for people: ``("products", None, "quantity")`` is ``products[].quantity``."""
    return "".join(
        "[]" if segment is None else f".{segment}" for segment in segments
    ).removeprefix(".")


def _count_body_paths(
    body: str | None, key_func: Callable[[tuple, str | None, str], tuple]
) -> list[tuple]:
    value_keys, record_keys = [], []
    for record in _parse_records(body):
        path_keys = []
        stack = [((), record.items())]
        while stack:
            parent_path, children = stack.pop()
            for segment, value in children:
                json_type = _JSON_TYPE_BY_PYTHON_TYPE[type(value)]
                if json_type == "object":
                    stack.append(((*parent_path, segment), value.items()))
                elif json_type == "array":
                    stack.append(((*parent_path, segment), zip(repeat(None), value)))
                elif json_type == "bigint" and not -(2**63) <= value < 2**63:
                    json_type = "double"
                path_keys.append(key_func(parent_path, segment, json_type))
        value_keys += path_keys
        record_keys += set(path_keys)
    record_counts = Counter(record_keys)
    return [
        (*path_key, count, record_counts[path_key])
        for path_key, count in Counter(value_keys).items()
    ]


def _parse_records(body: str | None) -> list[dict]:
    try:
        document = json.loads(body or "", parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return []
    candidates = document if isinstance(document, list) else [document]
    return [record for record in candidates if isinstance(record, dict)]


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not standard JSON")
