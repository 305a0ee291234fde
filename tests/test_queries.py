"""Compare every query with its DuckDB reference SQL on each dataset selected by ``--tables``."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables, write_input_tables
from tests.compare import assert_same_table, run_sql
from tierflow.queries import (
    history,
    ingest,
    layers,
    marts,
    quality,
    steps,
    streams,
    upkeep,
)

CASES = [
    (ingest.fetch_json, ingest.FETCH_OUTCOMES_SQL),
    (ingest.bronze_load, ingest.LOADED_ORDERS_SQL),
    (ingest.bronze_flat_load, ingest.LOADED_POSTS_SQL),
    (ingest.unwrap_envelopes, ingest.LOADED_PRODUCTS_SQL),
    (ingest.infer_feed_schema, ingest.FEED_SCHEMAS_SQL),
    (ingest.flatten_objects, ingest.FLAT_CELLS_SQL),
    (ingest.normalize_arrays, ingest.LINKED_TABLES_SQL),
    (ingest.conform_schema, ingest.RECORD_VALIDATION_SQL),
    (ingest.detect_new_fields, ingest.NEW_FIELDS_SQL),
    (ingest.evolve_append, ingest.FIELD_COUNTS_SQL),
    (layers.silver_order_lines, layers.ORDER_LINES_SQL),
    (layers.gold_publish, layers.ORDER_LINES_SQL),
    (layers.daily_run, layers.FETCHED_LINES_SQL),
    (layers.daily_run_restart, layers.LAYER_COUNTS_SQL),
    (layers.import_relational_orders, layers.IMPORTED_LINES_SQL),
    (layers.incremental_loads, layers.PENDING_LINES_SQL),
    (layers.incremental_publish, layers.PUBLISHED_LOADS_SQL),
    (layers.backfill_silver, layers.REPRICED_DAYS_SQL),
    (layers.repartition_by_order_day, layers.ORDER_DAY_PARTITIONS_SQL),
    (layers.connector_publish, layers.SYNCED_DAYS_SQL),
    (layers.named_layer_tables, layers.NAMED_LAYER_COUNTS_SQL),
    (layers.recover_missing_pages, layers.RECOVERED_DAYS_SQL),
    (steps.parse_records, steps.PARSED_ORDERS_SQL),
    (steps.stamp_ingest_date, steps.POSTS_WITH_INGEST_DATE_SQL),
    (steps.ensure_table, steps.POSTS_SQL),
    (steps.append_partitioned, steps.APPENDED_POSTS_SQL),
    (steps.read_table, steps.LIVE_ORDERS_SQL),
    (steps.select_rename, steps.RENAMED_ORDERS_SQL),
    (steps.explode_items, steps.ORDER_ITEMS_SQL),
    (steps.explode_items_outer, steps.ORDER_POSITIONS_SQL),
    (steps.extract_fields, steps.ITEM_FIELDS_SQL),
    (steps.line_amount, steps.ITEM_AMOUNTS_SQL),
    (steps.refused_order_lines, steps.REJECTED_ITEMS_SQL),
    (steps.publish, steps.POSTS_SQL),
    (history.latest_load, history.LATEST_LOADS_SQL),
    (history.load_history, history.LOAD_HISTORY_SQL),
    (history.read_as_of, history.EARLIER_ORDERS_SQL),
    (history.version_diff, history.VERSION_DIFF_SQL),
    (history.schema_history, history.SCHEMA_HISTORY_SQL),
    (history.load_lineage, history.LOAD_LINEAGE_SQL),
    (upkeep.idempotent_reload, upkeep.RELOADED_ORDERS_SQL),
    (upkeep.rollback_table, upkeep.RESTORED_DAYS_SQL),
    (upkeep.deduplicate_orders, upkeep.CURRENT_ORDERS_SQL),
    (upkeep.upsert_orders, upkeep.MERGED_ORDERS_SQL),
    (upkeep.merge_order_lines, upkeep.CURRENT_LINES_SQL),
    (upkeep.order_version_history, upkeep.ORDER_VERSIONS_SQL),
    (upkeep.expire_versions, upkeep.EXPIRED_LOADS_SQL),
    (upkeep.erase_customers, upkeep.ERASED_ROWS_SQL),
    (upkeep.widen_field_types, upkeep.WIDENED_VALUES_SQL),
    (quality.quarantine_responses, quality.UNUSABLE_RESPONSES_SQL),
    (quality.feed_page_gaps, quality.PAGE_GAPS_SQL),
    (quality.validate_orders, quality.RULE_VIOLATIONS_SQL),
    (quality.profile_columns, quality.FIELD_PROFILES_SQL),
    (quality.late_arrivals, quality.ARRIVAL_LAGS_SQL),
    (quality.reconcile_layers, quality.LAYER_RECONCILIATION_SQL),
    (quality.volume_anomalies, quality.DAILY_VOLUMES_SQL),
    (marts.order_totals, marts.ORDER_TOTALS_SQL),
    (marts.priced_order_lines, marts.PRICED_LINES_SQL),
    (marts.daily_revenue, marts.DAILY_REVENUE_SQL),
    (marts.category_rollup, marts.CATEGORY_TOTALS_SQL),
    (marts.top_products, marts.BEST_SELLERS_SQL),
    (marts.customer_summary, marts.CUSTOMER_RFM_SQL),
    (marts.customer_order_sequence, marts.ORDER_SEQUENCES_SQL),
    (marts.cohort_retention, marts.COHORT_RETENTION_SQL),
    (marts.product_pairs, marts.PRODUCT_PAIRS_SQL),
    (marts.frequent_baskets, marts.FREQUENT_ITEMSETS_SQL),
    (marts.product_families, marts.PRODUCT_FAMILIES_SQL),
    (streams.stream_bronze_load, streams.STREAMED_ORDERS_SQL),
    (streams.stream_silver_to_gold, layers.ORDER_LINES_SQL),
    (streams.stream_dedup_orders, streams.DISTINCT_DELIVERIES_SQL),
    (streams.stream_upsert_orders, streams.OPEN_ORDERS_SQL),
    (streams.stream_daily_revenue, streams.REVENUE_PER_DAY_SQL),
    (streams.stream_feed_health, streams.FEED_HEALTH_SQL),
    (streams.stream_schema_watch, streams.FIELD_REGISTRY_SQL),
    (streams.stream_request_matching, streams.REQUEST_OUTCOMES_SQL),
]


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    metafunc.parametrize("tables", metafunc.config.getoption("--tables").split(","))


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        **{data_dir.name: str(data_dir) for data_dir in data_root.iterdir()},
        "awkward": write_input_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_input_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request) -> Iterator[dict[tuple, Future]]:
    """Run the selected queries in a thread pool, since query planning dominates run time on small tables."""

    def run_query(query, tables):
        return query(spark, folders[tables]).toArrow()

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, *case)
        for case in ((params["query"], params["tables"]) for params in selected_params)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "statement"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(query, statement, tables, folders, results):
    assert_same_table(
        results[query, tables].result(), run_sql(statement, folders[tables])
    )
