"""Read and write an external warehouse table through any Spark data source."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierflow.errors import TierflowError
from tierflow.functions.columns import sql_in_predicate
from tierflow.operators.bounded import create_local_df
from tierflow.schemas import GOLD_ORDERS
from tierflow.sources.files import exists

# Spark's built-in sources have no ``replaceWhere``-style option and would overwrite the entire target.
_BUILT_IN_FORMATS = ("avro", "csv", "jdbc", "json", "orc", "parquet", "text", "xml")


@dataclass(frozen=True)
class Warehouse:
    """A target table configured by connector ``format`` and ``options``, identified in the load log by ``name``.

    The target is append-only unless ``replace_option`` names a connector option that restricts an overwrite to rows
    matching a SQL predicate, such as ``replaceWhere``.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)
    name: str = GOLD_ORDERS
    replace_option: str | None = None

    def __post_init__(self) -> None:
        if self.replace_option and self.format.lower() in _BUILT_IN_FORMATS:
            raise TierflowError(f"a {self.format} target cannot replace single days")

    def append(self, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()

    def replace_days(self, df: DataFrame, ingest_dates: Iterable[date]) -> None:
        """Overwrite the target's rows for ``ingest_dates`` with ``df``."""
        options = {
            **self.options,
            self.replace_option: sql_in_predicate(
                "ingest_date", map(str, ingest_dates)
            ),
        }
        df.write.format(self.format).options(**options).mode("overwrite").save()

    def create(self, spark: SparkSession, schema: StructType) -> None:
        """Make sure the target can be read. Connectors create a missing table on the first append."""
        if "path" not in self.options:
            self.append(create_local_df(spark, [], schema))

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the target, returning an empty DataFrame if its path does not exist yet."""
        reader = spark.read.format(self.format).options(**self.options)
        if "path" not in self.options:
            return reader.load().to(schema)
        if not exists(spark, self.options["path"]):
            return create_local_df(spark, [], schema)
        return reader.schema(schema).load()
