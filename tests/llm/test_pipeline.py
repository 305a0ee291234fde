"""Tests for each pipeline stage on edge-case rows and for the pipeline CLI. All texts are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.builders import multiset, make_df, rows, values
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    SCHEMA,
    edge_case_documents,
    generate_text,
)
from tierflow.llm.mixing import MAX_DOMAINS

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
NON_BLANK_ROWS = [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]


def write_labels(spark, data_dir, high_quality_ids=()):
    make_df(
        spark, LABELS_SCHEMA, *((doc_id, 1, 0) for doc_id in high_quality_ids)
    ).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.drop_junk, NON_BLANK_ROWS),
        (corpus_pipeline.drop_boilerplate, EDGE_CASE_ROWS),
        (corpus_pipeline.drop_near_duplicates, set(EDGE_CASE_ROWS)),
        (corpus_pipeline.mix, NON_BLANK_ROWS),
    ],
)
def test_stage_handles_edge_case_rows(spark, tmp_path, stage, kept):
    docs = edge_case_documents(spark).selectExpr("*", "bigint(NULL) AS n_chars")
    result = stage(spark, docs, write_labels(spark, tmp_path))
    assert result.dtypes == docs.dtypes
    assert rows(result) == multiset(
        *((*row, *CONFLICTING_COLUMNS, None) for row in kept)
    )


def test_pack_includes_all_edge_case_rows(spark, tmp_path):
    first_pieces = corpus_pipeline.pack(
        spark, edge_case_documents(spark), str(tmp_path)
    ).filter("start = 0")
    expected = ((row[0], row in NON_BLANK_ROWS) for row in EDGE_CASE_ROWS)
    assert rows(first_pieces.selectExpr("doc_id", "doc_tokens > 1")) == multiset(
        *expected
    )


def test_mix_handles_any_number_of_unlisted_languages(spark, tmp_path):
    rng, num_docs = random.Random(5), 2 * MAX_DOMAINS
    listed_rows = [(i, generate_text(rng, 200), "en", "web") for i in range(num_docs)]
    unlisted_rows = [
        (num_docs + i, generate_text(rng, 200, "de"), f"x{i}", "web")
        for i in range(num_docs)
    ]
    data_dir = write_labels(spark, tmp_path, range(2 * num_docs))
    languages = values(
        corpus_pipeline.mix(
            spark, make_df(spark, SCHEMA, *listed_rows, *unlisted_rows), data_dir
        ),
        "lang",
    )
    assert set(languages) == {"en"} and len(languages) > 0.85 * num_docs


def test_cli_packs_one_document_per_duplicate_group_with_repeated_id(spark, tmp_path):
    text = generate_text(random.Random(6), 300)
    docs = make_df(
        spark,
        SCHEMA,
        (1, text, "en", "web"),
        (1, text, "en", "books"),
        (2, f"{text} more", "en", "web"),
    )
    docs.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main([write_labels(spark, tmp_path), str(tmp_path / "packed")])
    assert values(
        spark.read.parquet(str(tmp_path / "packed")).filter("start = 0"), "doc_id"
    ) == [1]
