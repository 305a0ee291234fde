"""Tests for deduplicating landed responses."""

import pytest

from tests.builders import multiset, make_df, rows
from tierflow.operators import records


@pytest.mark.parametrize(
    "size",
    [records.FULL_SHUFFLE_MAX_BYTES, records.FULL_SHUFFLE_MAX_BYTES + 1],
    ids=["small", "large"],
)
def test_deduplication_keeps_all_null_id_responses_at_any_input_size(
    spark, monkeypatch, size
):
    monkeypatch.setattr(records, "input_bytes", lambda _: size)
    expected = [(1, "[1]"), (2, "[2]"), (None, "[3]"), (None, "[4]"), (None, "[4]")]
    responses_df = make_df(
        spark, "response_id long, body string", *expected, expected[0]
    )
    assert rows(records.distinct_responses(responses_df)) == multiset(*expected)
