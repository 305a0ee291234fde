"""Tests for the Bloom prefilter that avoids shuffling unmatched rows in large joins."""

import pytest

from tests.builders import make_df, get_executed_plan, rows
from tierflow.operators.skew import join_lookup, bloom_prefilter


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_prefilter(
        spark.range(4_000_000), spark.range(0, 4_000_000, 2), ["id"]
    )
    counts_by_parity = dict(filtered_df.groupBy(filtered_df.id % 2).count().collect())
    assert counts_by_parity[0] == 2_000_000 and counts_by_parity[1] < 10_000
    assert "BroadcastHashJoin" in get_executed_plan(filtered_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_prefilter_preserves_join_results(spark, how):
    left_df = make_df(
        spark,
        "key long, text string",
        (1, "a"),
        (1, "a"),
        (-2, "b"),
        (3, None),
        (None, "c"),
    )
    lookup_df = make_df(
        spark, "key long, label string", (1, "x"), (1, "y"), (-2, None), (None, "z")
    )
    assert rows(
        join_lookup(left_df, lookup_df, ["key"], how, broadcast_bytes=0, sieve=True)
    ) == rows(left_df.join(lookup_df, "key", how))
