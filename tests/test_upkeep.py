"""Tests for how reruns, restores, merges, compaction, expiry and erasure affect stored files and table reads."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    NOON,
    multiset,
    data_files,
    make_df,
    item,
    orders,
    page,
    responses,
    rows,
    values,
)
from tierflow.errors import VersionError
from tierflow.operators.versions import APPEND, REPLACE
from tierflow.plans.quality.feeds import quarantine_responses
from tierflow.plans.quality.orders import validate_orders
from tierflow.plans.upkeep.compaction import compact_table, get_partition_file_stats
from tierflow.plans.upkeep.current_orders import (
    current_lines_table,
    current_orders_table,
    deduplicate_orders,
    merge_order_lines,
    seed_current_orders,
    upsert_orders,
)
from tierflow.plans.upkeep.erasure import ErasureReport, erase_customers
from tierflow.plans.upkeep.expiry import expire_versions
from tierflow.plans.upkeep.reload import apply_batches, restore_table
from tierflow.plans.upkeep.sampling import sample_customers
from tierflow.queries.drills import DrillStop, FaultInjectingLog
from tierflow.sources.load_log import Load
from tierflow.sources.tables import Lake


@pytest.fixture
def table(lake):
    return lake.table("orders")


@pytest.fixture
def history(spark, table):
    """Commit loads 1 to 4 an hour apart, each holding one order whose ID matches the load ID.

    Load 3 replaces the day 1 partition and load 4 appends to the day 2 partition.
    """
    load_specs = [(DAY_1, APPEND), (DAY_2, APPEND), (DAY_1, REPLACE), (DAY_2, APPEND)]
    batches = [
        Load(
            load_id,
            table.name,
            ingest_date=day,
            mode=mode,
            committed_at=NOON + timedelta(hours=load_id),
        )
        for load_id, (day, mode) in enumerate(load_specs, 1)
    ]
    orders_df = orders(
        spark,
        *({"load_id": batch.load_id, "userId": batch.load_id} for batch in batches),
    )
    apply_batches(table, batches, orders_df)
    return batches, orders_df


def read_stored_ids(spark, table):
    return values(spark.read.parquet(*map(str, data_files(table))), "id")


def test_apply_batches_is_idempotent(table, history):
    files_before = data_files(table)
    assert apply_batches(table, *history).version is None
    assert [load.load_id for load in table.all_loads()] == [1, 2, 3, 4]
    assert values(table.read(), "id") == [2, 3, 4]
    assert data_files(table) == files_before


def test_restore_creates_one_version_and_preserves_history(table, history):
    report = restore_table(table, 1)
    assert {(load.load_id, load.ingest_date) for load in report.loads} == {
        (table.version(), DAY_1),
        (table.version(), DAY_2),
    }
    assert values(table.read(), "id") == [1]
    assert values(table.read(as_of=4), "id") == [2, 3, 4]
    assert restore_table(table, 1).version is None
    assert values(table.read(as_of=restore_table(table, 4).version), "id") == [2, 3, 4]


def test_compaction_preserves_versions_and_skips_compact_partitions(
    spark, lake, table, history
):
    files_before = data_files(table, DAY_1)
    with pytest.raises(DrillStop):
        compact_table(
            Lake(spark, lake.root, FaultInjectingLog(lake.log, table.name)).table(
                table.name
            )
        )
    assert values(table.read(), "id") == [2, 3, 4]
    compact_table(table)

    reopened_table = Lake(spark, lake.root).table(table.name)
    assert values(get_partition_file_stats(reopened_table), "file_count") == [1, 1]
    assert (reopened_table.version(), values(reopened_table.read(), "id")) == (
        4,
        [2, 3, 4],
    )
    assert values(reopened_table.read(as_of=3), "id") == [2, 3]
    assert data_files(table, DAY_1) == files_before
    assert not compact_table(table).loads


@pytest.mark.parametrize("partition_by", ["ingest_date", None])
def test_compaction_splits_large_partition_into_balanced_files(
    spark, lake, partition_by
):
    table = lake.table("numbers", partition_by=partition_by)
    table.append(
        spark.range(0, 60_000, numPartitions=12).select(
            F.xxhash64("id").alias("n"), F.lit(DAY_1).alias("ingest_date")
        )
    )
    compact_table(
        table, target_bytes=get_partition_file_stats(table).first().byte_count // 3 + 1
    )
    rows_per_file = values(table.read().groupBy(F.input_file_name()).count(), "count")
    assert (
        len(rows_per_file) == 3
        and sum(rows_per_file) == 60_000
        and min(rows_per_file) > 19_000
    )


def test_expiry_deletes_only_replaced_orphaned_and_pre_compaction_files(
    spark, table, history
):
    (failed_load,) = table.stage(orders(spark, {"id": 5}))
    table.stage(orders(spark, {"id": 6}, {"id": 7, "ingest_date": DAY_3}))
    compact_table(table)
    report = expire_versions(table, datetime(2025, 1, 3))

    assert (report.expired, report.orphaned, report.left_to_delete) == (
        {1},
        {failed_load.load_id},
        [],
    )
    assert read_stored_ids(spark, table) == [2, 3, 4, 6, 7]
    assert values(table.read(as_of=3), "id") == [2, 3]
    with pytest.raises(VersionError, match="expired"):
        table.read(as_of=2)


def test_expiry_reports_directories_from_earlier_runs_without_deleting(
    spark, lake, table, history, start_new_run
):
    start_new_run()
    reopened_table = Lake(spark, lake.root).table(table.name)
    files_before = data_files(table)
    replaced_load = table.all_loads()[0]
    for _ in range(2):
        pending_deletions = expire_versions(
            reopened_table, datetime(2025, 1, 3)
        ).left_to_delete
        assert pending_deletions == [
            table.folder(replaced_load.partition, replaced_load.write_id)
        ]
    assert data_files(table) == files_before


def test_erasure_applies_to_all_versions_and_failed_loads(spark, table, history):
    table.append(orders(spark, {"id": 5, "userId": 1}, {"id": 6, "userId": None}))
    table.stage(orders(spark, {"id": 7, "userId": 1}))
    erasure_requests_df = make_df(spark, "customer_id long", (1,), (1,), (None,))
    files_before = data_files(table, DAY_2)

    assert erase_customers(table, "userId", erasure_requests_df) == ErasureReport(
        {str(DAY_1): 1}, []
    )
    assert read_stored_ids(spark, table) == [2, 3, 4, 6]
    assert values(table.read(), "id") == [2, 3, 4, 6]
    assert values(table.read(as_of=2), "id") == [2]
    assert data_files(table, DAY_2) == files_before

    files_before = data_files(table)
    assert erase_customers(table, "userId", erasure_requests_df) == ErasureReport(
        {}, []
    )
    assert data_files(table) == files_before


def test_erasure_and_expiry_delete_files_via_any_table_instance_in_same_run(
    spark, lake, table, history
):
    erasure_requests_df = make_df(spark, "customer_id long", (2,))
    assert erase_customers(
        lake.table(table.name), "userId", erasure_requests_df
    ) == ErasureReport({str(DAY_2): 1}, [])
    assert erase_customers(
        lake.table(table.name), "userId", erasure_requests_df
    ) == ErasureReport({}, [])
    assert not expire_versions(
        Lake(spark, lake.root).table(table.name), datetime(2025, 1, 3)
    ).left_to_delete
    assert read_stored_ids(spark, table) == [3, 4]


def test_erasure_in_later_run_counts_once_but_keeps_reporting_pending_deletion(
    spark, table, history, start_new_run
):
    start_new_run()
    erasure_requests_df = make_df(spark, "customer_id long", (2,))
    first_report, second_report = (
        erase_customers(table, "userId", erasure_requests_df) for _ in range(2)
    )
    assert (first_report.customers, second_report.customers) == ({str(DAY_2): 1}, {})
    assert (
        len(first_report.left_to_delete) == 1
        and second_report.left_to_delete == first_report.left_to_delete
    )


def test_deduplication_accounts_for_every_row(spark, lake, table):
    missing_id_table = lake.table("without_id")
    deliveries_df = orders(
        spark,
        {"id": 1, "ingest_date": DAY_2},
        {"id": 1, "products": [item(5)]},
        *[{"id": None}] * 2,
    )
    assert deduplicate_orders(deliveries_df, table, missing_id_table).refused == {
        "missing_id": 2
    }
    assert table.read().select("row_id", "products", "copies").collect() == [
        (2, [(5, 1, None)], 2)
    ]
    assert values(missing_id_table.read(), "row_id") == [3, 4]


def test_upsert_creates_one_version_and_is_idempotent(spark, lake):
    current_orders = current_orders_table(lake)
    missing_id_table = lake.table("without_id")
    initial_version = seed_current_orders(
        orders(spark, {"id": 1}, {"id": 2, "ingest_date": DAY_2}), current_orders
    ).version
    responses_df = responses(
        spark,
        page({"id": 1, "userId": 8}, {"id": 1}, {"id": 3}, {"id": "4"}, run_date=DAY_3),
    )
    report = upsert_orders(responses_df, current_orders, missing_id_table)

    assert len({load.load_id for load in report.loads}) == 1
    assert upsert_orders(responses_df, current_orders, missing_id_table).version is None
    expected = multiset((1, None, "updated"), (2, 7, "stored"), (3, None, "inserted"))
    assert rows(current_orders.read(), "id", "userId", "origin") == expected
    assert values(current_orders.read(as_of=initial_version), "origin") == [
        "stored",
        "stored",
    ]
    assert values(missing_id_table.read(), "position") == [3]


def test_late_stale_delivery_does_not_restore_deleted_order_lines(spark, lake):
    current_lines = current_lines_table(lake)
    merge_order_lines(
        orders(spark, *[{"products": [item(), item(2)]}] * 2), current_lines
    )
    updates_df = orders(
        spark,
        {"id": 1, "row_id": 8, "products": []},
        {"id": 2, "row_id": 9, "products": [item(3)]},
    )
    merge_order_lines(updates_df, current_lines)
    assert (
        merge_order_lines(
            updates_df.union(orders(spark, {"id": 1, "row_id": 5})), current_lines
        ).version
        is None
    )
    assert rows(
        current_lines.read(), "order_id", "line_number", "product_id"
    ) == multiset(("2", 1, "3"))


def test_merge_rewrites_only_partitions_with_matching_keys(spark, lake):
    current_lines = current_lines_table(lake)
    merge_order_lines(orders(spark, {}, {}, {"ingest_date": DAY_2}), current_lines)
    files_before = data_files(current_lines.table, DAY_2)
    report = merge_order_lines(
        orders(spark, {"id": 1, "row_id": 11, "ingest_date": DAY_3}), current_lines
    )

    assert {(load.ingest_date, load.mode) for load in report.loads} == {
        (DAY_1, REPLACE),
        (DAY_3, APPEND),
    }
    assert values(current_lines.table.read(), "row_id") == [2, 3, 11]
    assert data_files(current_lines.table, DAY_2) == files_before
    assert {load.table_name for load in lake.log.loads()} == {current_lines.table.name}


def test_merged_table_supports_restore_compaction_and_erasure(spark, lake):
    current_lines = current_lines_table(lake)
    updates_df = orders(spark, {"id": 1, "row_id": 11}, {"id": 4, "row_id": 14})
    initial_version = merge_order_lines(
        orders(spark, {}, {}, {"userId": 8}), current_lines
    ).version
    merge_order_lines(updates_df, current_lines)
    restore_table(current_lines.table, initial_version)
    assert values(current_lines.read(), "row_id") == [1, 2, 3]

    merge_order_lines(updates_df, current_lines)
    merge_order_lines(orders(spark, {"id": 5, "row_id": 15}), current_lines)
    assert compact_table(current_lines.table).loads
    erase_customers(
        current_lines.table, "customer_id", make_df(spark, "customer_id long", (8,))
    )
    assert values(current_lines.read(), "row_id") == [2, 11, 14, 15]


def test_validation_routes_each_row_to_exactly_one_table(spark, lake, table):
    quarantine = lake.table("quarantine")
    validate_orders(
        orders(spark, {}, {"products": [None, None], "discount": float("nan")}, {}),
        table,
        quarantine,
    )
    assert values(table.read(), "row_id") == [1, 3]
    expected = [("bad_money", 1), ("missing_product", 2), ("bad_quantity", 2)]
    assert quarantine.read().select("row_id", "rules").collect() == [(2, expected)]


def test_quarantine_preserves_body_and_marks_recovery_after_retry(spark, lake):
    quarantine = lake.table("quarantine", partition_by="run_date")
    # Synthetic error page.
    failed_response = {"status": 502, "body": " <html>\n"}
    quarantine_responses(responses(spark, failed_response), quarantine)
    quarantine_responses(
        responses(spark, failed_response, {"request_id": 1, "attempt": 2}), quarantine
    )
    assert rows(quarantine.read(), "status", "body", "reason", "recovered") == multiset(
        (502, " <html>\n", "http_error", True)
    )


def test_sample_retains_customers_as_row_count_and_fraction_grow(spark):
    def sample_customer_ids(row_count, fraction, seed=0):
        orders_df = spark.range(row_count).select((F.col("id") % 2000).alias("userId"))
        return set(values(sample_customers(orders_df, fraction, seed), "userId"))

    baseline_ids = sample_customer_ids(2000, 0.1)
    assert abs(len(baseline_ids) - 200) < 60
    assert (
        baseline_ids == sample_customer_ids(6000, 0.1) < sample_customer_ids(2000, 0.2)
    )
    assert baseline_ids != sample_customer_ids(2000, 0.1, seed=1)
