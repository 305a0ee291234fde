"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.operators.skew import join_lookup
from tierflow.sources.files import generate_unique_name
from tierflow.sources.scratch import materialize_with_count


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, r"\s+"), "")


def row_key(*extra_cols: Column | str) -> Column:
    """Build a compact, non-null row key. A hash of the text and ``extra_cols`` distinguishes rows with the same id."""
    content_hash = F.xxhash64(text_or_empty(), *extra_cols)
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), content_hash.alias("content")
    )


def uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def join_results(documents: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto ``documents``. ``results`` must have at most one row per ``key``."""
    key_col = generate_unique_name()
    result_col = generate_unique_name()
    structs = results.select(F.struct("*").alias(result_col))
    joined = documents.withColumn(key_col, key).join(
        structs, F.col(key_col) == F.col(result_col)["key"], "left"
    )
    new_cols = {
        name: F.col(result_col)[name] for name in results.columns if name != "key"
    }
    return joined.withColumns(new_cols).drop(key_col, result_col)


def select_with_row_struct(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the id, the text and ``extra_cols``, plus a ``row`` struct that preserves all original columns."""
    return documents.select("doc_id", "text", *extra_cols, F.struct("*").alias("row"))


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate by id and text, keeping the row that sorts first. Duplicates are detected on compact keys only."""
    keyed = documents.select(row_key().alias("key"), F.struct("*").alias("row"))
    dup_keys, count = materialize_with_count(
        keyed.groupBy("key").count().filter("count > 1").select("key"), "repeats"
    )
    if not count:
        return documents
    unique, duplicates = (
        join_lookup(keyed, dup_keys, ["key"], how) for how in ("left_anti", "left_semi")
    )
    first_row = F.min_by("row", F.col("row").cast("string"))
    return expand_row_struct(
        unique.unionByName(duplicates.groupBy("key").agg(first_row.alias("row")))
    )


def expand_row_struct(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the ``row`` struct back into the original columns and append ``result_cols``."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    columns = {**{name: F.col("row")[name] for name in passthrough_cols}, **result_cols}
    return df.select(*(column.alias(name) for name, column in columns.items()))
