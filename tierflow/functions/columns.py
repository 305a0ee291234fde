"""General helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal ``name``, such as the flattened ``buyer.name``."""
    return F.col(quoted(name))


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in_predicate(expression: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate. Unlike ``Column.isin``, this avoids a JVM call per value."""
    in_list = ", ".join(map(sql_text, sorted(values)))
    return f"{expression} IN ({in_list})" if in_list else "false"


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small ``mapping``, returning null if it is not found."""
    return F.try_element_at(
        F.create_map(*(F.lit(x) for entry in mapping.items() for x in entry)), key
    )


def bucket_index(value: Column, boundaries: Column) -> Column:
    """Count the elements of the sorted array ``boundaries`` that are at most ``value``, using binary search."""

    def search_step(index: Column, bit: Column) -> Column:
        candidate = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(boundaries, candidate - 1) <= value, candidate).otherwise(
            index
        )

    highest_bit = F.log2(F.greatest(F.array_size(boundaries), F.lit(1)) + 0.5).cast(
        "int"
    )
    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)


def is_finite(col: Column) -> Column:
    """Return whether ``col`` is neither NaN nor infinite, or null for null input."""
    return F.abs(col) < float("inf")


def coalesce_zero(col: Column | str) -> Column:
    """Replace nulls in ``col`` with 0."""
    return F.coalesce(col, F.lit(0))


def total(col: Column | str) -> Column:
    """Sum ``col``, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(col))


def weighted_sum(terms: Iterable[Column], weights: Iterable[float]) -> Column:
    """Return the row-wise weighted sum of ``terms``."""
    return sum(
        (term * float(weight) for term, weight in zip(terms, weights, strict=True)),
        F.lit(0.0),
    )


def count_where(
    array_col: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Count the array elements that match ``predicate``, returning 0 for a null array."""
    return coalesce_zero(F.array_size(F.filter(array_col, predicate)))


def file_position_hash() -> Column:
    """Hash a row's Parquet file path and row index. This distinguishes duplicate rows and is stable across retries."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def pack_integers(values: Column) -> Column:
    """Encode a non-empty integer array at two digits per byte, instead of Spark's fixed eight bytes per value.

    An odd number of digits is padded with a leading zero, so the first value must not be negative.
    """
    return F.unhex(
        F.translate(F.array_join(values.cast("array<string>"), "A"), "-", "B")
    )


def unpack_integers(packed: Column) -> Column:
    """Decode an integer array encoded by :func:`pack_integers`."""
    return F.split(F.replace(F.hex(packed), F.lit("B"), F.lit("-")), "A").cast(
        "array<bigint>"
    )
