"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the SparkSession, the output of the previous stage, and the input data directory. Its output is
materialized to shared storage and read back, so losing an executor recomputes at most one stage.

Every stage processes texts without truncation and returns an empty DataFrame for empty input. All stages except the
last pass other columns through unchanged, including nulls and extra columns whose names collide with result columns.
"""

import argparse
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import recipe
from tierflow.llm.line_dedup import drop_recurring_lines
from tierflow.llm.mixing import sample_mixture
from tierflow.llm.near_dedup import mark_near_duplicates
from tierflow.llm.packing import explode_pieces
from tierflow.llm.rows import (
    select_with_row_struct,
    expand_row_struct,
    deduplicate_documents,
)
from tierflow.sources.files import read_dataset
from tierflow.sources.scratch import ScratchSpace, materialize


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality classifier.

    Null and blank texts are dropped. Rows with a null ID are scored normally, and a null language is treated as a
    separate language. The perplexity threshold is inclusive. Duplicate rows are kept or dropped together.
    """
    marked_df = recipe.mark_quality_from_labels(
        select_with_row_struct(docs, "lang"), read_dataset(spark, sf_dir, "labels")
    )
    return expand_row_struct(marked_df.filter("kept"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, update ``n_chars``, and drop documents that become blank as a result.

    Null and blank input texts pass through unchanged. Identical texts are counted once and receive the same edits.
    The document with the smallest ID (nulls last) keeps its copy of a recurring line.
    """
    is_edited = F.col("lines_removed") > 0
    wrapped_df = select_with_row_struct(docs).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    cleaned_df = drop_recurring_lines(wrapped_df).filter(
        ~is_edited | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(is_edited, F.length("text")).otherwise(F.col("row.n_chars"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return expand_row_struct(cleaned_df.withColumn("row", updated_row))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Rows are first deduplicated by ID and text. Remaining rows with no words or a null ID are not clustered.
    """
    return expand_row_struct(
        mark_near_duplicates(
            select_with_row_struct(deduplicate_documents(docs))
        ).filter("kept")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mixture, without replacement to avoid reintroducing duplicates.

    Null and blank texts are dropped. Documents are assigned by their words, so null IDs and languages are supported,
    and duplicate rows are kept or dropped together. If no labelled document is in one of the mixture's languages,
    all non-blank texts are kept.
    """
    capped_mixture = replace(recipe.MIXTURE, max_rate=1.0)
    rates_df = recipe.rate(
        select_with_row_struct(docs, "lang"),
        read_dataset(spark, sf_dir, "labels"),
        capped_mixture,
    )
    return expand_row_struct(sample_mixture(rates_df))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per document piece with its tokens.

    A null or blank text yields only the end-of-text token. Every row is packed, even if its ID is null or duplicated.
    """
    return explode_pieces(recipe.pack_corpus(docs))


STAGES = [
    ("quality_classifier", drop_junk),
    ("line_dedup", drop_boilerplate),
    ("minhash_near_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input tables produce an empty result."""
    docs = read_dataset(spark, sf_dir, "documents")
    with ScratchSpace(spark, "stage") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        stage_name, last_stage = STAGES[-1]
        return materialize(last_stage(spark, docs, sf_dir), stage_name)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline via ``spark-submit`` and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args(argv)
    run(SparkSession.builder.getOrCreate(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
