"""Load a feed's responses into a bronze table with schema evolution."""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from tierflow.functions.columns import named, total
from tierflow.functions.json_paths import format_path
from tierflow.functions.json_values import make_json_field, extract_columns
from tierflow.operators.bounded import collect_bounded, join_number_lookup
from tierflow.operators.conform import merge_schemas, with_missing_columns
from tierflow.operators.inference import (
    count_type_mismatches,
    infer_shapes,
    evolve_schema,
)
from tierflow.operators.nested import with_ingest_date
from tierflow.operators.records import (
    RECORD_KEY,
    deduplicate_responses,
    explode_records,
    unwrap_envelopes,
    with_parsed_body,
    with_rejection_reason,
)
from tierflow.operators.versions import APPEND
from tierflow.plans.refusals import report_rejections
from tierflow.schemas import ORDER_RECORD_SCHEMA, RESCUED_COLUMN, build_schema
from tierflow.session import default_settings
from tierflow.sources.landing import ensure_landed
from tierflow.sources.load_log import (
    Load,
    LoadReport,
    new_load_id,
    serialize_schema_fields,
)
from tierflow.sources.scratch import cached
from tierflow.sources.tables import METADATA_SCHEMA, Table

# Row provenance columns. Record fields cannot overwrite them.
_SOURCE_METADATA_SCHEMA = build_schema(
    response_id=LongType(), position=IntegerType(), ingest_date=DateType()
)
_RESERVED_COLUMNS = (
    *_SOURCE_METADATA_SCHEMA.names,
    *METADATA_SCHEMA.names,
    RESCUED_COLUMN,
    "row_id",
    "load_id",
    "_metadata",
)

# Parsing a file costs far more than opening it. A low open cost prevents many small files from causing the large
# ones to be packed into a single task.
_SMALL_FILE_READ_CONF = {"spark.sql.files.openCostInBytes": "16k"}


@dataclass(frozen=True)
class Feed:
    """Configuration for reading one API feed.

    ``declared`` pins the types of the fields that downstream jobs rely on; all other fields are inferred. If
    the records are wrapped in an envelope object, ``record_array`` names the array that holds them and
    ``envelope`` declares the envelope fields to copy to every row.
    """

    name: str
    declared: StructType = field(default_factory=StructType)
    record_array: str | None = None
    envelope: StructType = field(default_factory=StructType)

    @property
    def table_schema(self) -> StructType:
        """The initial schema of the feed's bronze table, before any inferred columns are added."""
        return build_schema(
            *_SOURCE_METADATA_SCHEMA,
            *self.envelope,
            *self.declared,
            **{RESCUED_COLUMN: StringType()},
        )

    def records(self, responses: DataFrame) -> DataFrame:
        if self.record_array is None:
            return explode_records(responses)
        return unwrap_envelopes(responses, self.record_array, self.envelope)


ORDERS = Feed(
    "orders",
    build_schema(
        *ORDER_RECORD_SCHEMA,
        make_json_field("buyer.name", StringType(), ["buyer", "name"]),
        make_json_field("buyer.geo.nation", LongType(), ["buyer", "geo", "nation"]),
    ),
)

PRODUCTS = Feed(
    "products",
    build_schema(
        *build_schema(
            productId=LongType(),
            title=StringType(),
            category=StringType(),
            price=DoubleType(),
        ),
        make_json_field("box.grams", LongType(), ["box", "grams"]),
        make_json_field("box.cm.width", DoubleType(), ["box", "cm", "width"]),
    ),
    record_array="rows",
    envelope=build_schema(page=LongType()),
)


def load_bronze(
    responses: DataFrame,
    feed: Feed,
    bronze: Table,
    landing_zone: str | None,
    *,
    run_dates: Collection[date] | None = None,
    mode: str = APPEND,
    strict: bool = False,
) -> LoadReport:
    """Land a feed's responses and write their flattened records as one load per run date.

    By default, all run dates in the responses are loaded. Invalid responses are skipped, and mistyped values are
    stored as null with the record's JSON in ``rescued_record``; the report counts both. With ``strict``, either one
    fails the job before anything is committed. Each body is parsed once, in the JVM.

    Dates with only invalid responses get no load, so that an outage neither overwrites existing data nor marks the
    date as complete. If ``landing_zone`` is None, the responses are assumed to be durably stored already.
    """
    if run_dates is not None:
        responses = responses.filter(F.col("run_date").isin(list(run_dates)))
    deduplicated = deduplicate_responses(responses.filter(F.col("feed") == feed.name))
    landed = (
        deduplicated
        if landing_zone is None
        else ensure_landed(deduplicated, landing_zone)
    )
    parsed = with_rejection_reason(with_parsed_body(landed)).select(
        "response_id", "run_date", "problem", "document"
    )
    with default_settings(bronze.spark, _SMALL_FILE_READ_CONF), cached(parsed):
        response_counts = collect_bounded(
            parsed.groupBy("run_date", "problem").count(), "run dates"
        )
        rejections = sum(
            (
                Counter({reason: count})
                for _, reason, count in response_counts
                if reason
            ),
            Counter(),
        )
        report_rejections(bronze.name, "unusable responses", rejections, strict)

        days = {day for day, reason, _ in response_counts if reason is None}
        days |= set(run_dates or ()) - {day for day, _, _ in response_counts}
        staged, mismatches = stage_records(
            parsed.filter(F.col("problem").isNull()), feed, bronze, sorted(days), mode
        )
    report_rejections(bronze.name, "mistyped values", mismatches, strict)

    bronze.log.commit(staged)
    return LoadReport(
        staged,
        {**rejections, **{f"mistyped {path}": n for path, n in mismatches.items()}},
    )


def stage_records(
    responses: DataFrame,
    feed: Feed,
    bronze: Table,
    days: Sequence[date],
    mode: str = APPEND,
) -> tuple[list[Load], Counter]:
    """Stage the records of valid ``responses`` as one load per day, and count type mismatches by JSON path.

    The schema evolves day by day and each load is logged with the schema as of its day, exactly as if the days
    had been loaded sequentially. The rows for all days are still written by a single Spark job.
    """
    response_schema = build_schema(*_SOURCE_METADATA_SCHEMA, *feed.envelope)
    reserved = {*_RESERVED_COLUMNS, *response_schema.names}
    schema = merge_schemas(bronze.schema() or StructType(), feed.table_schema)
    payload_schema = StructType(
        [column for column in schema if column.name not in reserved]
    )

    records = with_ingest_date(feed.records(responses), F.col("run_date"))
    shapes = infer_shapes(records, "run_date", payload_schema)
    loads_by_day = {}
    for day in days:
        # The run date overrides any ingest_date field in the record.
        shapes[day].at("ingest_date").kinds.clear()
        payload_schema = evolve_schema(payload_schema, shapes[day], reserved)
        schema = merge_schemas(schema, payload_schema)
        loads_by_day[day] = Load(
            new_load_id(),
            bronze.name,
            str(day),
            mode=mode,
            **serialize_schema_fields(schema),
        )

    record = F.col("record")
    observation = Observation()
    mismatches = count_type_mismatches(record, payload_schema, shapes.values())
    columns = [
        *map(named, response_schema.names),
        *extract_columns(record, payload_schema),
    ]
    if mismatches:
        metrics = (
            total(F.col("_misfits")[index]).alias(str(index))
            for index in range(len(mismatches))
        )
        records = records.withColumn("_misfits", F.array(*mismatches.values())).observe(
            observation, *metrics
        )
        columns.append(
            F.when(F.array_max("_misfits") > 0, F.to_json(record)).alias(RESCUED_COLUMN)
        )

    rows = records.select(*columns)
    rows = join_number_lookup(
        rows,
        "_load_id",
        "ingest_date",
        {day: load.load_id for day, load in loads_by_day.items()},
    )
    loads = list(loads_by_day.values()) or [Load(new_load_id(), bronze.name)]
    staged = bronze.stage_loads(rows, loads, schema)
    return staged, +Counter(
        {
            format_path(path): observation.get[str(index)]
            for index, path in enumerate(mismatches)
        }
    )


def read_deliveries(bronze: Table, loads: Sequence[Load] | None = None) -> DataFrame:
    """Read a bronze table, or only the given ``loads``, with the ``load_id`` and ``row_id`` that order jobs expect.

    Those jobs only compare row ids, treating the greater as the later arrival. Here ``row_id`` is a struct that sorts
    by ingest date first, so rerunning an old date does not revert later updates. Missing fields are filled with nulls.
    """
    rows = with_missing_columns(
        bronze.read_loads(bronze.live_loads() if loads is None else loads),
        ORDER_RECORD_SCHEMA,
    )
    sort_columns = [
        name
        for name in ("ingest_date", "load_id", "row_id", *RECORD_KEY)
        if name in rows.columns
    ]
    return rows.withColumn("row_id", F.struct(*sort_columns))
