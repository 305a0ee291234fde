"""Move metadata, such as lists of partitions, loads or field paths, between Spark and the Python driver.

These lists grow with the date range or the schema, never with the row count. If that assumption breaks, the
row limit fails the job with a clear error; results are never truncated.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from tierflow.errors import LimitExceededError

MAX_LOCAL_ROWS = 500_000
MAX_FILTER_VALUES = 10_000


def collect_bounded(
    df: DataFrame, description: str, bound: int = MAX_LOCAL_ROWS
) -> list[Row]:
    """Collect ``df`` to the driver, raising an error that includes ``description`` if it exceeds ``bound`` rows."""
    rows = df.take(bound + 1)
    if len(rows) > bound:
        raise LimitExceededError(f"there are more than {bound:,} {description}")
    return rows


def distinct_values(df: DataFrame, column: Column | str, description: str) -> list:
    """Return the sorted, distinct, non-null values of a low-cardinality column."""
    rows = collect_bounded(df.select(column).distinct(), description)
    return sorted(value for (value,) in rows if value is not None)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow so that reading it does not start a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_lookup_df(
    spark: SparkSession, rows: Collection[Sequence], schema: StructType
) -> DataFrame:
    """Create a lookup table with :func:`create_local_df`, adding a broadcast hint if it is within ``MAX_LOCAL_ROWS``."""
    lookup_df = create_local_df(spark, rows, schema)
    return F.broadcast(lookup_df) if len(rows) <= MAX_LOCAL_ROWS else lookup_df


def join_number_lookup(
    df: DataFrame, output_column: str, join_key: str, mapping: Mapping[object, int]
) -> DataFrame:
    """Inner join ``df`` to ``mapping`` on ``join_key``, adding the mapped integer as ``output_column``."""
    schema = StructType(
        [
            StructField(join_key, df.schema[join_key].dataType),
            StructField(output_column, LongType()),
        ]
    )
    return df.join(create_lookup_df(df.sparkSession, mapping.items(), schema), join_key)


def semi_join(
    df: DataFrame, keys_df: DataFrame, join_key: str, bound: int = MAX_FILTER_VALUES
) -> DataFrame:
    """Return the rows of ``df`` whose ``join_key`` appears in ``keys_df``.

    Up to ``bound`` distinct keys become a literal filter, which enables partition pruning and row group skipping.
    Larger key sets use a left semi join.
    """
    distinct_keys = keys_df.select(join_key).distinct()
    key_rows = distinct_keys.take(bound + 1)
    if len(key_rows) > bound:
        return df.join(distinct_keys, join_key, "left_semi").select(df["*"])
    return df.where(F.col(join_key).isin([value for (value,) in key_rows]))
