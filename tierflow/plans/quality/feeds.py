"""Quarantine invalid feed responses and find pages that need to be refetched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.records import distinct_responses, with_rejection_reason
from tierflow.operators.skew import join_lookup, scan_in_order
from tierflow.sources.load_log import LoadReport
from tierflow.sources.merging import stage_upsert
from tierflow.sources.scratch import cached
from tierflow.sources.tables import Table

QUARANTINE_COLUMNS = (
    "response_id",
    "request_id",
    "feed",
    "run_date",
    "url",
    "status",
    "body",
)

# For 32-bit page numbers, this bounds both the block size and the number of blocks.
_PAGES_PER_BLOCK = 2**16


def unusable_responses(validated: DataFrame) -> DataFrame:
    """Return responses with a non-null ``problem``, projected to the quarantine table's columns."""
    return validated.filter(F.col("problem").isNotNull()).select(
        *QUARANTINE_COLUMNS, F.col("problem").alias("reason")
    )


def quarantine_responses(responses: DataFrame, quarantine: Table) -> LoadReport:
    """Upsert each raw invalid response into ``quarantine`` with its ``reason`` and whether its request ``recovered``.

    Bodies are parsed once, and only those of invalid responses are retained after the scan.
    """
    is_valid = F.col("problem").isNull()
    with cached(
        with_rejection_reason(responses).withColumn(
            "body", F.when(~is_valid, F.col("body"))
        )
    ) as validated:
        recovered_requests = (
            validated.groupBy("request_id")
            .agg((F.bool_or(is_valid) & F.bool_or(~is_valid)).alias("recovered"))
            .filter("recovered")
        )
        invalid_responses = join_lookup(
            distinct_responses(unusable_responses(validated)),
            recovered_requests,
            ["request_id"],
        )
        staged = stage_upsert(
            quarantine, invalid_responses.fillna({"recovered": False}), ["response_id"]
        )
    return quarantine.log.commit(staged)


def find_page_gaps(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Find ranges of consecutive requested pages with no valid response, per feed and run date."""
    run_keys = ["feed", "run_date"]
    valid_responses = with_rejection_reason(responses).filter(F.col("problem").isNull())
    served_requests = valid_responses.select(
        "request_id", F.lit(True).alias("served")
    ).distinct()
    missing_pages = (
        requests.join(served_requests, "request_id", "left")
        .groupBy(*run_keys, F.col("page").cast("bigint").alias("page"))
        .agg(F.count("served").alias("served"))
        .filter(F.col("served") == 0)
    )
    # Each missing page emits +1 at its own number and -1 at the next. These cancel out for consecutive
    # pages, so only the boundaries of each gap need to be sorted.
    page = F.col("page")
    boundaries = (
        missing_pages.select(
            *run_keys,
            F.explode(F.create_map(page, F.lit(1), page + 1, F.lit(-1))).alias(
                "edge", "opens"
            ),
        )
        .groupBy(*run_keys, "edge")
        .agg(F.sum("opens").alias("opens"))
        .filter(F.col("opens") != 0)
    )
    block = F.floor(F.col("edge") / _PAGES_PER_BLOCK)
    gaps = scan_in_order(
        boundaries, run_keys, ["edge"], block, following={"end": F.col("edge")}
    )
    return gaps.filter(F.col("opens") > 0).select(
        *run_keys,
        F.col("edge").cast("int").alias("first_page"),
        (F.col("end") - 1).cast("int").alias("last_page"),
        (F.col("end") - F.col("edge")).alias("page_count"),
    )
