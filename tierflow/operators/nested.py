"""Flatten and reshape DataFrames with typed, nested columns. None of these transformations shuffle."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tierflow.errors import SchemaError
from tierflow.functions.columns import named


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into ``parent.child`` columns. Arrays stay intact and empty structs are dropped."""

    def iter_leaves(
        name: str, value: Column, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if not isinstance(data_type, StructType):
            yield name, value
            return
        for field in data_type:
            yield from iter_leaves(
                name + separator + field.name, value[field.name], field.dataType
            )

    columns = [
        leaf
        for field in df.schema
        for leaf in iter_leaves(field.name, named(field.name), field.dataType)
    ]
    require_distinct_names(name for name, _ in columns)
    return df.select(*(value.alias(name) for name, value in columns))


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise ``SchemaError`` if two paths flatten to the same name, since one would overwrite the other."""
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaError(f"several paths flatten to the same name: {duplicates}")


def with_ingest_date(df: DataFrame, run_date: date | Column | None = None) -> DataFrame:
    """Set ``ingest_date`` to ``run_date`` (today by default), replacing any existing column of that name."""
    return df.withColumn(
        "ingest_date", F.current_date() if run_date is None else F.lit(run_date)
    )


def select_rename(
    df: DataFrame, column_mapping: Mapping[str, str], keep: Iterable[str] = ()
) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, passing through those in ``keep`` unchanged."""
    return df.select(
        *(named(old).alias(new) for old, new in column_mapping.items()),
        *map(named, keep),
    )


def explode_items(
    df: DataFrame, array_column: str, *, outer: bool = False
) -> DataFrame:
    """Explode ``array_column`` into one row per ``item``, with a 1-based ``line_number``.

    Rows with a null or empty array are dropped, or kept once with line number 0 if ``outer`` is set.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = df.select("*", explode(named(array_column)).alias("line_number", "item"))
    return exploded.withColumn(
        "line_number", F.coalesce(F.col("line_number") + 1, F.lit(0))
    )


def extract_fields(
    df: DataFrame, source_column: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Extract fields from a struct or map column into top-level columns, named according to ``column_mapping``."""
    return df.withColumns(
        {new: named(source_column)[old] for old, new in column_mapping.items()}
    )
