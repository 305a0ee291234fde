"""Streaming API monitoring: feed health, schema drift and overdue requests."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tierflow.functions.json_paths import count_json_paths
from tierflow.functions.responses import has_success_status
from tierflow.operators.bounded import distinct_values
from tierflow.operators.inference import SCALAR_KINDS
from tierflow.operators.skew import join_lookup
from tierflow.schemas import RESPONSE_SCHEMA, build_schema
from tierflow.sources.load_log import Load, LoadReport
from tierflow.sources.merging import stage_upsert
from tierflow.sources.scratch import cached
from tierflow.sources.tables import Lake, Table
from tierflow.streaming.runner import deduplicate_stream, start_logged_stream

logger = logging.getLogger(__name__)

_HEALTH_SCHEMA = build_schema(
    feed=StringType(),
    window_start=TimestampNTZType(),
    calls=LongType(),
    timeouts=LongType(),
    http_errors=LongType(),
    retries=LongType(),
    mean_latency_ms=DoubleType(),
    max_latency_ms=IntegerType(),
    unhealthy=BooleanType(),
    day=DateType(),
)
_FIELD_SCHEMA = build_schema(
    feed=StringType(), path=StringType(), data_type=StringType()
)
_REGISTRY_SCHEMA = build_schema(
    *_FIELD_SCHEMA,
    response_count=LongType(),
    first_seen=TimestampNTZType(),
    last_seen=TimestampNTZType(),
)
_NOTICE_SCHEMA = build_schema(*_FIELD_SCHEMA, first_seen=TimestampNTZType())
_OUTCOME_SCHEMA = build_schema(
    request_id=LongType(),
    feed=StringType(),
    calls=LongType(),
    answered_at=TimestampNTZType(),
    overdue=BooleanType(),
    requested_at=TimestampNTZType(),
    hour=StringType(),
)
_CALL_SCHEMA = build_schema(
    *(
        RESPONSE_SCHEMA[name]
        for name in ("response_id", "request_id", "fetched_at", "status")
    ),
    hour=StringType(),
)


def health_table(lake: Lake) -> Table:
    return lake.table("feed_health", _HEALTH_SCHEMA, partition_by="day")


def registry_table(lake: Lake) -> Table:
    return lake.table("field_registry", _REGISTRY_SCHEMA, partition_by=None)


def notices_table(lake: Lake) -> Table:
    return lake.table("field_notices", _NOTICE_SCHEMA, partition_by=None)


def outcomes_table(lake: Lake) -> Table:
    return lake.table("request_outcomes", _OUTCOME_SCHEMA, partition_by="hour")


def start_feed_health(
    responses: DataFrame,
    lake: Lake,
    *,
    window: str = "15 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate calls, failures and latency per feed and ``window``. Late responses update their event-time window."""
    table = health_table(lake)
    calls_df = responses.select(
        "response_id", "feed", "fetched_at", "attempt", "status", "latency_ms"
    )
    metrics_df = (
        deduplicate_stream(calls_df, "response_id")
        .groupBy("feed", F.window("fetched_at", window))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("status").isNull()).alias("timeouts"),
            F.count_if(~has_success_status()).alias("http_errors"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.avg("latency_ms").alias("mean_latency_ms"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "day": F.col("window.start").cast("date"),
                "unhealthy": (F.col("timeouts") + F.col("http_errors")) * 2
                > F.col("calls"),
            }
        )
        .drop("window")
    )

    def stage_batch(updates_df: DataFrame) -> list[Load]:
        return stage_upsert(table, updates_df, ["feed", "window_start"])

    return start_logged_stream(
        metrics_df, lake, table.name, stage_batch, output_mode="update", every=every
    )


def start_schema_watch(
    responses: DataFrame, lake: Lake, *, every: str | None = None
) -> StreamingQuery:
    """Maintain a registry of each feed's scalar fields and types, recording one notice per new entry."""
    registry = registry_table(lake)
    notices = notices_table(lake)
    # Extract JSON paths first to avoid shuffling response bodies.
    path_counts_df = responses.filter(has_success_status()).select(
        "response_id",
        "feed",
        "fetched_at",
        count_json_paths(F.col("body")).alias("paths"),
    )
    fields_df = (
        deduplicate_stream(path_counts_df, "response_id")
        .select("feed", "fetched_at", F.inline("paths"))
        .filter(F.col("kind").isin(*SCALAR_KINDS))
        .groupBy("feed", "path", F.col("kind").alias("data_type"))
        .agg(
            F.count("*").alias("response_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )

    def stage_batch(updates_df: DataFrame) -> list[Load]:
        new_fields_df = updates_df.join(
            registry.read(), _FIELD_SCHEMA.names, "left_anti"
        ).select(_NOTICE_SCHEMA.names)
        notice_loads = notices.stage(notices.regroup(new_fields_df))
        if count := LoadReport(notice_loads).row_count:
            logger.info("%d new fields or types; see %s", count, notices.name)
        return [*notice_loads, *stage_upsert(registry, updates_df, _FIELD_SCHEMA.names)]

    return start_logged_stream(
        fields_df, lake, registry.name, stage_batch, output_mode="update", every=every
    )


def start_request_matching(
    requests: DataFrame,
    responses: DataFrame,
    lake: Lake,
    *,
    timeout: timedelta = timedelta(minutes=10),
    every: str | None = None,
) -> StreamingQuery:
    """Track each request's call count and first success within ``timeout``; flag it overdue if no call succeeded.

    Requests and responses may arrive in either order. The stream is stateless: requests and calls are partitioned by
    event hour, and each batch is joined only against the partitions within ``timeout`` of its rows.
    """
    outcomes = outcomes_table(lake)
    calls = lake.table("request_calls", _CALL_SCHEMA, partition_by="hour")
    request_cols = ["request_id", "feed", "requested_at"]
    call_cols = _CALL_SCHEMA.names[:-1]
    requested_at = F.col("requested_at")
    fetched_at = F.col("fetched_at")
    within_timeout = fetched_at.between(requested_at, requested_at + F.lit(timeout))

    def stage_batch(batch_df: DataFrame) -> list[Load]:
        new_calls_df = (
            batch_df.filter(fetched_at.isNotNull()).select(call_cols).distinct()
        )
        outcomes_df = outcomes.read(
            partitions=_collect_hours_in_range(
                new_calls_df, fetched_at - F.lit(timeout), fetched_at
            )
        )
        outcomes_df = outcomes_df.join(
            new_calls_df.select("request_id").distinct(), "request_id", "left_semi"
        )
        with cached(
            batch_df.filter(fetched_at.isNull())
            .select(request_cols)
            .union(outcomes_df.select(request_cols))
            .distinct()
        ) as affected_df:
            stored_calls_df = calls.read(
                partitions=_collect_hours_in_range(
                    affected_df, requested_at, requested_at + F.lit(timeout)
                )
            )
            matched_df = join_lookup(
                stored_calls_df.select(call_cols).union(new_calls_df),
                affected_df,
                ["request_id"],
                "inner",
            ).filter(within_timeout)
            answered_at = F.min(F.when(has_success_status(), fetched_at))
            updates_df = (
                matched_df.unionByName(affected_df, allowMissingColumns=True)
                .groupBy(*request_cols, _format_hour(requested_at).alias("hour"))
                .agg(
                    F.count_distinct("response_id").alias("calls"),
                    answered_at.alias("answered_at"),
                )
                .withColumn("overdue", F.col("answered_at").isNull())
            )
            call_loads = calls.stage(
                calls.regroup(new_calls_df.withColumn("hour", _format_hour(fetched_at)))
            )
            return [*call_loads, *stage_upsert(outcomes, updates_df, ["request_id"])]

    events_df = requests.select(request_cols).unionByName(
        responses.select(call_cols), allowMissingColumns=True
    )
    return start_logged_stream(events_df, lake, outcomes.name, stage_batch, every=every)


def _format_hour(timestamp: Column) -> Column:
    """Format a timestamp without time zone as an hourly partition value, e.g. 2025-04-01T09."""
    return F.translate(F.substring(timestamp.cast("string"), 1, 13), " ", "T")


def _collect_hours_in_range(df: DataFrame, start: Column, end: Column) -> list[str]:
    """Collect the distinct hours that overlap the range ``start`` to ``end`` for any row in ``df``."""
    timestamps = F.array_append(F.sequence(start, end, F.lit(timedelta(hours=1))), end)
    return distinct_values(
        df, F.explode(F.transform(timestamps, _format_hour)), "hours"
    )
