"""Small synthetic test corpora, including intentional edge cases."""

import random
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": "th an re on st ed ly ble ing er".split(),
    "de": "sch ei ü ung keit ch ver ß tz pf".split(),
}

# Column names that operators use internally or that require escaping in Spark.
CONFLICTING_COLUMNS = [
    *(
        "key",
        "row",
        "content",
        "range",
        "run",
        "count",
        "rank",
        "size",
        "place",
        "node",
        "bucket",
        "leaf",
        "number",
    ),
    *("pool", "draw", "norm", "block", "counts", "_salt", "a.b", "we`ird"),
]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate text in a synthetic language with Zipf-distributed word frequencies."""
    vocabulary = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(SYLLABLES[lang], repeat=length)
    ]
    cum_weights = list(accumulate(1 / rank for rank in range(1, len(vocabulary) + 1)))
    return " ".join(rng.choices(vocabulary, cum_weights=cum_weights, k=num_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of English documents from a single source, with IDs starting at 0."""
    return make_df(
        spark,
        SCHEMA,
        *((doc_id, text, "en", "web") for doc_id, text in enumerate(texts))
    )


LONG_TEXT = "\n".join(generate_text(random.Random(seed), 1000) for seed in range(500))
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n", "en", None),
    (4, "the same row twice", "en", "web"),
    (4, "the same row twice", "en", "web"),
    (None, "the same row twice", None, "web"),
    (None, "a row without an id", "de", "books"),
    (-5, "Ünï\N{NO-BREAK SPACE}cödé \N{GRINNING FACE} \0 <|endoftext|>", "de", "books"),
    (2**62, LONG_TEXT, "en", "books"),
]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls in every column, empty and very long texts, duplicates and conflicting columns."""
    return with_conflicting_columns(make_df(spark, SCHEMA, *EDGE_CASE_ROWS))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def collect_and_assert_preserved(result_df: DataFrame) -> list[Row]:
    """Collect an operator's output for :func:`edge_case_documents` and assert that it preserved all rows and columns."""
    result_rows = result_df.collect()
    assert sorted(
        str((row.doc_id, row.lang, row.source)) for row in result_rows
    ) == sorted(
        str((doc_id, lang, source)) for doc_id, _, lang, source in EDGE_CASE_ROWS
    )
    assert all(row[name] == name for row in result_rows for name in CONFLICTING_COLUMNS)
    return result_rows
