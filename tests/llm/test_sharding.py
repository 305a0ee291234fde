"""Tests that shards preserve the source distribution of the corpus."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import get_executed_plan, rows
from tests.llm.corpus import (
    collect_and_assert_preserved,
    documents,
    edge_case_documents,
)
from tierflow.llm.sharding import assign_shards, write_shards

SOURCE_SIZES = {"hot": 2001, "middle": 800, "small": 90, None: 112}


@pytest.fixture(scope="module")
def corpus(spark):
    source_col = F.expr(
        "CASE WHEN id < 2001 THEN 'hot' WHEN id < 2801 THEN 'middle' WHEN id < 2891 THEN 'small' END"
    )
    return (
        spark.range(sum(SOURCE_SIZES.values()))
        .select("id", F.lit("same"), source_col)
        .toDF("doc_id", "text", "source")
    )


def assert_balanced_and_contiguous(assignments, num_shards):
    slots = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1 and sum(
        map(len, slots)
    ) == len(assignments)


def test_every_shard_and_its_prefix_match_source_distribution(corpus):
    sharded_df = assign_shards(corpus, 7)
    assignments = sharded_df.collect()
    assert_balanced_and_contiguous(assignments, 7)
    for shard in range(7):
        for prefix_length in (50, 429):
            counts = Counter(
                row.source
                for row in assignments
                if row.shard == shard and row.slot < prefix_length
            )
            assert all(
                abs(counts[source] - size * prefix_length / len(assignments)) < 2.5
                for source, size in SOURCE_SIZES.items()
            )
    assert "Python" not in get_executed_plan(sharded_df)


def test_order_depends_on_seed_but_not_on_partitioning(corpus):
    assignments = rows(assign_shards(corpus, 3))
    assert (
        assignments
        == rows(assign_shards(corpus.repartition(5), 3))
        != rows(assign_shards(corpus, 3, seed=1))
    )


def test_writes_rows_in_slot_order(corpus, tmp_path):
    write_shards(assign_shards(corpus, 3), str(tmp_path / "shards"))
    files = sorted(Path(tmp_path, "shards", "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(1001))


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    for num_shards in (2, 20):
        assert_balanced_and_contiguous(
            collect_and_assert_preserved(
                assign_shards(edge_case_documents(spark), num_shards)
            ),
            num_shards,
        )


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
