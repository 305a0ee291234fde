"""Spark catalog tables, for consumers that look up data by table name rather than through the load log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierflow.functions.columns import quoted
from tierflow.operators.conform import conform_schema


def ensure_table(
    spark: SparkSession,
    table_name: str,
    schema: StructType,
    *,
    partition_by: Sequence[str] = ("ingest_date",),
    location: str | None = None,
    provider: str = "parquet",
) -> None:
    """Create ``table_name`` if it does not exist. An existing table is left unchanged."""
    clauses = [f"({schema.toNullable().toDDL()}) USING {quoted(provider)}"]
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
    if location:
        clauses.append("LOCATION :location")
    statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {' '.join(clauses)}"
    spark.sql(statement, args={"name": table_name, "location": location})


def append_by_name(df: DataFrame, table_name: str, *, evolve: bool = False) -> None:
    """Append ``df`` to a catalog table, conforming it to the table's column order and types.

    Extra columns raise an error unless ``evolve`` is set, which adds them first; existing rows read them as null.
    """
    spark = df.sparkSession
    existing_columns = {column.lower() for column in spark.table(table_name).columns}
    new_columns = StructType(
        [
            field
            for field in df.schema.toNullable()
            if field.name.lower() not in existing_columns
        ]
    )
    if evolve and new_columns.fields:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({new_columns.toDDL()})",
            args={"name": table_name},
        )
    conform_schema(df, spark.table(table_name).schema).write.insertInto(table_name)
