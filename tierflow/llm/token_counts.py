"""Incrementally maintained token totals by source, language and tokenizer version.

Documents are counted once. Inserts, deletes and updates are represented as signed deltas. All measures are additive,
so the cost of applying a batch scales with the size of the batch, not the size of the corpus.
"""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tierflow.errors import DataQualityError
from tierflow.functions.columns import total
from tierflow.llm.batches import SLICE_BYTES, iter_slices
from tierflow.llm.rows import text_or_empty
from tierflow.llm.tokenizing import TokenizerFile, get_cached_encoder
from tierflow.operators.versions import Version
from tierflow.schemas import build_schema
from tierflow.sources.load_log import LoadReport
from tierflow.sources.scratch import ScratchSpace
from tierflow.sources.tables import Lake

GROUP = ("source", "lang", "tokenizer_version")
MEASURES = ("documents", "tokens", "text_bytes")

_TOTALS_SCHEMA = build_schema(
    **dict.fromkeys(GROUP, StringType()), **dict.fromkeys(MEASURES, LongType())
)


def count_tokens(
    documents: DataFrame, tokenizers: Sequence[TokenizerFile]
) -> DataFrame:
    """Return one row per document and tokenizer, with ``doc_id`` and the GROUP and MEASURES columns.

    Committing these rows to a rollup applies them as inserts. Store them so later deletes and updates do not need the
    original text. A null text counts as a document with zero tokens, duplicate rows are each counted, and other
    columns are dropped.
    """
    by_version = {tokenizer.version: tokenizer for tokenizer in tokenizers}
    counts = _token_counts(documents.sparkSession, by_version.values())
    with_counts = documents.select(
        "doc_id",
        "source",
        "lang",
        F.octet_length(text_or_empty()).cast("bigint").alias("text_bytes"),
        F.map_from_arrays(F.lit(list(by_version)), counts).alias("counts"),
    )
    by_tokenizer = with_counts.select(
        "*", F.explode_outer("counts").alias("tokenizer_version", "tokens")
    )
    return by_tokenizer.withColumn("documents", F.lit(1).cast("bigint")).select(
        "doc_id", *GROUP, *MEASURES
    )


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Negate ``counts`` to produce the deltas that remove those documents from the totals."""
    return counts.withColumns({name: -F.col(name) for name in MEASURES})


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas that replace old counts with new ones after a text, source, language or tokenizer change."""
    return (
        delete_deltas(before)
        .select(*GROUP, *MEASURES)
        .unionByName(after.select(*GROUP, *MEASURES))
    )


class TokenRollup:
    """A lake table ``name`` of token totals, with a ``<name>_deltas`` table that records each batch's changes."""

    def __init__(self, lake: Lake, name: str = "token_totals") -> None:
        self._log = lake.log
        self._totals = lake.table(name, _TOTALS_SCHEMA, partition_by=None)
        self._deltas = lake.table(
            f"{name}_deltas",
            build_schema(*_TOTALS_SCHEMA, batch_id=StringType()),
            partition_by=None,
        )

    def totals(self, as_of: Version = None) -> DataFrame:
        """Return one row per source, language and tokenizer version with documents. Nulls form their own group."""
        return self._totals.read(as_of)

    def deltas(self) -> DataFrame:
        return self._deltas.read()

    def commit(self, batch_id: str, *changes: DataFrame) -> LoadReport:
        """Apply signed ``changes`` to the totals. This is a no-op if ``batch_id`` has already been committed.

        Totals, deltas and the batch id are committed atomically, so a batch is safe to retry after any failure.
        Null measures are ignored. If a batch subtracts more than a group contains, the entire batch is rejected.
        """
        batch_tag = f"{self._totals.name}/{batch_id}"
        if self._log.has_batch(batch_tag):
            return LoadReport()
        with ScratchSpace(self._totals.spark, "token-deltas") as scratch:
            delta = scratch.store(_sum_by_group(self.totals().limit(0), *changes))
            totals = scratch.store(_sum_by_group(self.totals(), delta))
            if invalid_row := totals.filter(
                (F.least(*MEASURES) < 0) | (F.col("documents") == 0)
            ).first():
                raise DataQualityError(
                    f"batch {batch_id} removes counts that were never added, leaving {invalid_row}"
                )
            loads = self._deltas.stage(delta.withColumn("batch_id", F.lit(batch_id)))
            loads += self._totals.stage_overwrite(totals)
        return self._log.commit([replace(load, batch_tag=batch_tag) for load in loads])


def _sum_by_group(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` and sum the measures by group, dropping groups whose sums are all zero."""
    combined = reduce(
        DataFrame.unionByName, (df.select(*GROUP, *MEASURES) for df in dfs)
    )
    sums = combined.groupBy(*GROUP).agg(*(total(name).alias(name) for name in MEASURES))
    return sums.filter((F.least(*MEASURES) != 0) | (F.greatest(*MEASURES) != 0))


def _token_counts(spark: SparkSession, tokenizers: Iterable[TokenizerFile]) -> Column:
    """Return an array column with the text's token count for each of the ``tokenizers``."""
    broadcasts = [tokenizer.share(spark) for tokenizer in tokenizers]

    @F.arrow_udf("array<bigint>")
    def token_counts(texts: pa.Array) -> pa.Array:
        counts = np.empty((len(texts), len(broadcasts)), np.int64)
        for row_slice, (index, broadcast) in product(
            iter_slices(texts, 2 * SLICE_BYTES), enumerate(broadcasts)
        ):
            counts[row_slice, index] = (
                get_cached_encoder(broadcast).encode(texts[row_slice]).value_lengths()
            )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(broadcasts), counts.ravel()
        )

    return token_counts(text_or_empty())
