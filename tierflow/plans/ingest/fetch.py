"""Fetch API pages in parallel from a DataFrame of requests."""

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.errors import DataQualityError
from tierflow.functions.responses import has_success_status, get_response_error
from tierflow.operators.records import get_document_column
from tierflow.operators.skew import with_global_row_number
from tierflow.sources.http import Transport
from tierflow.sources.landing import land_responses, landed_responses
from tierflow.sources.load_log import new_load_id

MAX_RETRIES = 2


@dataclass(frozen=True)
class FetchResult:
    """The landed results of a fetch. Evaluating either DataFrame makes no further HTTP calls.

    ``responses`` holds the final attempt for each request, ready for the bronze jobs. ``outcomes`` covers
    every request, including those that were never sent.
    """

    responses: DataFrame
    outcomes: DataFrame


def fetch_json(
    requests: DataFrame,
    transport: Transport,
    landing_zone: str,
    *,
    retries: int = MAX_RETRIES,
    pause_seconds: float = 0.0,
    records_only: bool = False,
    strict: bool = False,
) -> FetchResult:
    """Fetch each request's ``url`` until it returns valid JSON, making at most ``1 + retries`` attempts.

    Each attempt is one Spark job over the pending requests, and its responses are landed before they are inspected.
    Retries use exponential backoff. With ``strict``, a missing URL or a request that exhausts its retries raises an
    error. With ``records_only``, only a JSON object or array counts as a success.

    Every call gets a unique ``response_id``, ordered by time and then by request id. An optional ``attempt`` column
    in ``requests`` gives the number of previous attempts.
    """
    spark = requests.sparkSession
    has_url = F.col("url").isNotNull() & (F.col("url") != "")
    if strict and not requests.filter(~has_url).isEmpty():
        raise DataQualityError("a request has no URL")

    landing_table = landed_responses(spark, landing_zone)
    succeeded = []
    pending = with_global_row_number(
        requests.filter(has_url), ["request_id"]
    ).withColumnRenamed("place", "response_id")
    pending = pending.drop("places").withColumns(
        {} if "attempt" in requests.columns else {"attempt": F.lit(0)}
    )
    base_id = 0
    for attempt in range(1, retries + 2):
        # Each attempt's ids start at the current time in nanoseconds, which advances faster than calls use up ids.
        prev_base_id = base_id
        base_id = 1000 * new_load_id()
        updates = {
            "attempt": F.col("attempt") + 1,
            "response_id": F.col("response_id") + (base_id - prev_base_id),
        }
        responses = land_responses(
            _with_outcome(transport(pending.withColumns(updates)), records_only),
            landing_table,
        )
        pending = responses.filter(F.col("outcome") != "ok").select(pending.columns)
        if attempt > retries or pending.isEmpty():
            break
        succeeded.append(responses.filter(F.col("outcome") == "ok"))
        time.sleep(pause_seconds * 2 ** (attempt - 1))
    if strict and (failed_count := pending.count()):
        raise DataQualityError(
            f"{failed_count} requests still failed after {attempt} attempts; see {landing_zone}"
        )

    final_responses = reduce(DataFrame.union, succeeded, responses)
    sent_outcomes = final_responses.select(
        "request_id",
        F.col("attempt").alias("attempts"),
        "outcome",
        "status",
        F.when(F.col("status").isNotNull(), F.char_length("body"))
        .cast("bigint")
        .alias("body_chars"),
    )
    skipped_outcomes = requests.filter(~has_url).select(
        "request_id", F.lit(0).alias("attempts"), F.lit("missing_url").alias("outcome")
    )
    return FetchResult(
        responses=final_responses.drop("outcome"),
        outcomes=sent_outcomes.unionByName(skipped_outcomes, allowMissingColumns=True),
    )


def _with_outcome(responses: DataFrame, records_only: bool) -> DataFrame:
    document = get_document_column(responses)
    outcome = (
        F.when(F.col("status").isNull(), "timeout")
        .when(~has_success_status(), "http_error")
        .when(
            (
                get_response_error(document).isNotNull()
                if records_only
                else document.isNull()
            ),
            "bad_json",
        )
        .otherwise("ok")
    )
    return responses.withColumn("outcome", outcome)
