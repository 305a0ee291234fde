"""Tests for sales reports on large order volumes and product catalogs. All data is synthetic."""

import pytest

from tests.awkward import generate_edge_case_tables, write_input_tables
from tests.compare import assert_same_table, run_sql
from tests.task_sizes import measure_task_growth
from tierflow.queries import marts


@pytest.mark.parametrize("query", [marts.category_rollup, marts.top_products])
def test_task_size_stays_bounded_as_order_count_grows(spark, tmp_path, query):
    assert measure_task_growth(spark, tmp_path, query) < 2


def test_totals_are_unchanged_when_catalog_is_too_large_to_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tierflow.plans.marts.sales.measure_bytes", lambda lookup_df: 2**40
    )
    data_dir = write_input_tables(tmp_path, generate_edge_case_tables(seed=2))
    assert_same_table(
        marts.category_rollup(spark, data_dir),
        run_sql(marts.CATEGORY_TOTALS_SQL, data_dir),
    )
