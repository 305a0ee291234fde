"""Erasure of customer records from raw response bodies in the landing zone, so reloads cannot reintroduce them."""

import json
import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.json_values import is_scalar_of_type, get_nested_value
from tierflow.functions.responses import top_level_values
from tierflow.operators.bounded import collect_bounded
from tierflow.operators.records import get_document_column
from tierflow.operators.skew import join_lookup
from tierflow.sources.files import owned_paths
from tierflow.sources.scratch import ScratchSpace, materialize
from tierflow.sources.tables import Table

logger = logging.getLogger(__name__)

CUSTOMER_KEY = "userId"

_CUSTOMER_ID_PATTERN = rf'"{CUSTOMER_KEY}"\s*:\s*"?(-?\d+)'
# Sentinel record position for a body that cannot be parsed.
_UNPARSED_POSITION = -1


@dataclass(frozen=True)
class LandedErasureReport:
    """The ``action`` taken on each ``response_id`` that was ``changed``, and the folders ``left_to_delete``."""

    changed: DataFrame
    left_to_delete: list[str]


def erase_landed_responses(
    landing_table: Table, requests: DataFrame
) -> LandedErasureReport:
    """Erase the records of each ``customer_id`` in ``requests`` from all landed bodies, regardless of feed or status.

    A JSON body is ``rewritten`` without the matching records, whether the id is an integer or a decimal string.
    A body that is not valid JSON cannot be edited, so it is ``blanked`` if it references a requested customer. Only
    affected folders are rewritten. As with table erasure, old folders are deleted if this run wrote them, and are
    otherwise reported until removed.
    """
    ids_to_erase = (
        requests.select(F.col("customer_id").cast("string").alias("customer"))
        .dropna()
        .distinct()
    )
    with ScratchSpace(landing_table.spark, "erased-records") as scratch:
        matches = scratch.store(
            join_lookup(
                _find_customer_references(landing_table),
                ids_to_erase,
                ["customer"],
                "left_semi",
            ).drop("customer")
        )
        affected_folders = set(
            map(
                tuple,
                collect_bounded(
                    matches.select("partition", "write_id").distinct(), "folders"
                ),
            )
        )
        candidate_loads = landing_table.all_loads(
            {partition for partition, _ in affected_folders}
        )
        loads = [
            load
            for load in candidate_loads
            if (load.partition, load.write_id) in affected_folders
        ]

        committed_matches = matches.filter(
            F.col("write_id").isin({load.write_id for load in loads})
        )
        edits = materialize(
            committed_matches.groupBy("response_id").agg(
                F.collect_set("position").alias("erased")
            ),
            "edits",
        )
        is_blanked = F.array_contains("erased", _UNPARSED_POSITION)
        if loads:
            responses = join_lookup(landing_table.scan(loads), edits, ["response_id"])
            redacted_body = _remove_json_records(
                F.when(~is_blanked, F.col("body")), F.col("erased")
            )
            body = F.when(F.col("erased").isNull(), F.col("body")).otherwise(
                redacted_body
            )
            landing_table.log.commit(
                landing_table.stage_move(
                    responses.withColumn("body", body).drop("erased"), loads
                )
            )

    left_to_delete = owned_paths.remove(
        landing_table.spark,
        (landing_table.folder(*folder_key) for folder_key in affected_folders),
    )
    if left_to_delete:
        logger.warning(
            "%s: %d folders from earlier runs still hold erased records",
            landing_table.name,
            len(left_to_delete),
        )
    action = F.when(is_blanked, "blanked").otherwise("rewritten")
    return LandedErasureReport(
        edits.select("response_id", action.alias("action")), left_to_delete
    )


def _find_customer_references(landing_table: Table) -> DataFrame:
    """Return each ``customer`` id referenced in a stored body, as a string, with its record's ``position``."""

    def build_parsed_reference(record: Column, position: Column) -> Column:
        value = get_nested_value(record, CUSTOMER_KEY)
        customer_id = F.when(
            is_scalar_of_type(value, "bigint", "string"), value.cast("string")
        )
        return F.struct(position.alias("position"), customer_id.alias("customer"))

    def build_unparsed_reference(customer_id: Column) -> Column:
        return F.struct(
            F.lit(_UNPARSED_POSITION).alias("position"), customer_id.alias("customer")
        )

    responses = landing_table.scan_storage()
    document = F.col("document")
    regex_matches = F.transform(
        F.regexp_extract_all("body", F.lit(_CUSTOMER_ID_PATTERN)),
        build_unparsed_reference,
    )
    references = F.when(document.isNull(), regex_matches).otherwise(
        F.transform(top_level_values(document), build_parsed_reference)
    )
    key_columns = [
        landing_table.partition_value().alias("partition"),
        "write_id",
        "response_id",
    ]
    return responses.withColumn("document", get_document_column(responses)).select(
        *key_columns, F.inline(references)
    )


def _remove_json_records(body: Column, positions: Column) -> Column:
    """Return a valid JSON ``body`` as a JSON array without the elements at ``positions``. A null body stays null.

    The remaining elements are copied verbatim, because Spark would re-serialize them and round long numbers.
    """

    @F.udf("string", useArrow=True)
    def remove_elements(text: str | None, excluded: list[int] | None) -> str | None:
        if text is None or not text.lstrip().startswith("["):
            return text and "[]"
        decoder = json.JSONDecoder(parse_int=str, parse_float=str)
        separator = re.compile(r"[\s,]*")
        elements, end, excluded = [], text.index("[") + 1, set(excluded)
        while text[start := separator.match(text, end).end()] != "]":
            end = decoder.raw_decode(text, start)[1]
            elements.append(text[start:end])
        return f"[{','.join(element for position, element in enumerate(elements) if position not in excluded)}]"

    return remove_elements(body, positions)
