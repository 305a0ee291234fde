"""Load feeds into fixed-schema tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierflow.functions.json_values import (
    is_scalar_of_type,
    get_nested_value,
    members,
    extract_columns,
)
from tierflow.functions.responses import top_level_values
from tierflow.operators.bounded import collect_bounded
from tierflow.operators.conform import validate_records
from tierflow.operators.nested import with_ingest_date
from tierflow.operators.records import (
    RECORD_KEY,
    successful_responses,
    distinct_responses,
    explode_records,
    explode_records_with_text,
    with_parsed_body,
    with_rejection_reason,
)
from tierflow.plans.refusals import report_rejections
from tierflow.sources.landing import ensure_landed
from tierflow.sources.load_log import LoadReport
from tierflow.sources.scratch import cached
from tierflow.sources.tables import Table

_KINDS_STORED_AS_TEXT = ("string", "bigint", "null")


def load_text_records(
    responses: DataFrame,
    feed: str,
    table: Table,
    landing_zone: str,
    *,
    strict: bool = False
) -> LoadReport:
    """Append a feed's flat records to a ``table`` whose declared columns are all strings.

    Validation is all-or-nothing per response: every record must be an object with only declared fields, each a
    string, an integer or null. Rejected responses stay in the landing zone with their rejection reason. If
    ``strict`` is set, any rejection fails the job.
    """
    column_names = [name for name in table.read().columns if name != "ingest_date"]

    def is_valid_field(field: Column) -> Column:
        return field["key"].isin(column_names) & is_scalar_of_type(
            field["value"], *_KINDS_STORED_AS_TEXT
        )

    def is_valid_record(record: Column) -> Column:
        return F.coalesce(
            F.forall(F.map_entries(members(record)), is_valid_field), F.lit(False)
        )

    schema_mismatch = F.when(
        ~F.forall(top_level_values(F.col("document")), is_valid_record),
        "schema_mismatch",
    )
    validated = with_rejection_reason(
        with_parsed_body(distinct_responses(responses, feed))
    )
    validated = validated.withColumn(
        "problem", F.coalesce("problem", schema_mismatch)
    ).drop("document")
    landed = ensure_landed(validated, landing_zone)
    rejection_counts = dict(
        collect_bounded(
            landed.dropna(subset="problem").groupBy("problem").count(), "problems"
        )
    )
    report_rejections(table.name, "refused responses", rejection_counts, strict)

    records = with_ingest_date(
        explode_records(landed.filter(F.col("problem").isNull())), F.col("run_date")
    )
    string_columns = (
        get_nested_value(F.col("record"), name).cast("string").alias(name)
        for name in column_names
    )
    return LoadReport(
        table.append(records.select(*string_columns, "ingest_date")).loads,
        rejection_counts,
    )


def load_conforming_records(
    responses: DataFrame,
    feed: str,
    schema: StructType,
    target: Table,
    quarantine: Table,
) -> LoadReport:
    """Append records that conform to ``schema`` to ``target`` and the rest to ``quarantine``, in one commit.

    Quarantined records keep their raw JSON, along with the validation ``verdict`` and the offending ``path``.
    """
    records = with_ingest_date(
        explode_records_with_text(successful_responses(responses, feed)),
        F.col("run_date"),
    )
    is_valid = F.col("verdict") == "accepted"
    validated = validate_records(records, schema).select(
        *RECORD_KEY,
        "ingest_date",
        "verdict",
        "path",
        F.when(is_valid, F.struct(*extract_columns(F.col("record"), schema))).alias(
            "typed"
        ),
        F.when(~is_valid, F.col("json")).alias("json"),
    )
    with cached(validated):
        valid_loads = target.stage(
            target.regroup(
                validated.filter(is_valid).select(*RECORD_KEY, "typed.*", "ingest_date")
            )
        )
        rejected_loads = quarantine.stage(
            quarantine.regroup(validated.filter(~is_valid).drop("typed"))
        )
    target.log.commit([*valid_loads, *rejected_loads])
    return LoadReport(valid_loads, {"records": LoadReport(rejected_loads).row_count})
