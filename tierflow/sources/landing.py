"""The landing zone, which stores raw response bodies exactly as received."""

from pyspark.sql import DataFrame, SparkSession

from tierflow.schemas import RESPONSE_SCHEMA
from tierflow.sources.files import is_read_from
from tierflow.sources.load_log import LoadLog
from tierflow.sources.tables import Table


def landed_responses(spark: SparkSession, landing_zone: str) -> Table:
    """Return the landing table, partitioned by run date. It has its own load log, so it can live outside any lake."""
    return Table(
        LoadLog(spark, f"{landing_zone}/_log"),
        "landed_responses",
        landing_zone,
        RESPONSE_SCHEMA,
        "run_date",
    )


def land_responses(responses: DataFrame, landing_table: Table) -> DataFrame:
    """Append ``responses`` to ``landing_table`` and read them back.

    Downstream steps and task retries then see the same bodies without refetching from the source. The
    files are partitioned by run date, so writing bronze from them needs no shuffle.
    """
    return landing_table.read_loads(
        landing_table.append(responses, evolve=True).loads
    ).select(responses.columns)


def ensure_landed(responses: DataFrame, landing_zone: str) -> DataFrame:
    """Call :func:`land_responses` unless ``responses`` is already read from the landing zone, e.g. after a fetch."""
    if is_read_from(responses, landing_zone):
        return responses
    return land_responses(
        responses, landed_responses(responses.sparkSession, landing_zone)
    )
