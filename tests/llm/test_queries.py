"""Tests for the built-in queries and the pipeline on the generated tables."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import edge_case_documents
from tierflow.llm import queries, recipe
from tierflow.llm.tokenizing import TokenizerFile
from tierflow.sources.files import read_dataset
from tierflow.sources.scratch import materialize

CASES = [
    (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
    (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in run_sql("FROM documents", data_dir).to_pylist()
    }


def assert_packed(pieces, texts):
    reference_tokenizer = Tokenizer.from_str(
        TokenizerFile.read(recipe.TOKENIZER_FILE).definition
    )
    token_ids_by_doc = {
        doc_id: np.array([*reference_tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in texts.items()
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id, piece.tier] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert (
        sum(tier - length for (_, tier), length in sequence_lengths.items())
        < 0.01 * doc_offsets.total()
    )


@pytest.mark.parametrize(
    ("query", "statement"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_same_table(query(spark, data_dir), run_sql(statement, data_dir))


def test_packed_pieces_cover_every_token_with_little_padding(spark, data_dir, texts):
    assert_packed(queries.packed_pieces(spark, data_dir).collect(), texts)


def test_shard_slots_cover_every_document(spark, data_dir, texts):
    assignments = queries.shard_slots(spark, data_dir).collect()
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in assignments} == expected
    assert len({(row.shard, row.slot) for row in assignments}) == len(texts)


def test_detects_all_license_notices_without_false_positives(spark, data_dir, texts):
    detected_ids = {
        row.doc_id
        for row in queries.license_notices(spark, data_dir)
        .filter("family IS NOT NULL")
        .collect()
    }
    assert detected_ids == {
        doc_id
        for doc_id, text in texts.items()
        if "License" in text or "rights reserved" in text
    }


def test_mixing_rates_achieve_recipe_weights(spark, data_dir):
    sampled_tokens = F.col("rate") * F.col("tokens")
    weights = recipe.MIXTURE.weights
    share_exprs = (
        F.sum(sampled_tokens * F.col(f"share_{domain}")) / F.sum(sampled_tokens)
        for domain in weights
    )
    actual_shares = queries.mixing_rates(spark, data_dir).agg(*share_exprs).first()
    assert list(actual_shares) == pytest.approx(list(weights.values()), abs=1e-3)


def test_every_pipeline_stage_takes_effect_and_preserves_columns(spark, data_dir):
    edge_case_df = (
        edge_case_documents(spark)
        .filter("doc_id IS NULL OR doc_id < 5")
        .withColumn("doc_id", F.col("doc_id") - 100)
    )
    docs = read_dataset(spark, data_dir, "documents").unionByName(
        edge_case_df, allowMissingColumns=True
    )
    docs = docs.withColumns(
        dict.fromkeys(["kept", "rate", "lines_removed"], F.lit("mine"))
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        result = materialize(stage(spark, docs, data_dir), name)
        chars_before, chars_after = (
            df.agg(F.sum(F.length("text"))).first()[0] for df in (docs, result)
        )
        assert (
            result.dtypes == docs.dtypes
            and 0.5 * chars_before < chars_after < chars_before
        )
        assert result.filter(
            "n_chars <> length(text) OR concat(kept, rate, lines_removed) <> 'mineminemine'"
        ).isEmpty()
        docs = result
    regular_docs = docs.filter("doc_id >= 0")
    assert_packed(
        pack(spark, regular_docs, data_dir).collect(),
        dict(regular_docs.select("doc_id", "text").collect()),
    )


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        read_dataset(spark, data_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
