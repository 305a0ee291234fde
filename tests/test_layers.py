"""Tests for silver, gold and the daily pipeline: reruns, restarts and load reports."""

from pathlib import Path

import pytest

from tests.builders import (
    BARCODE,
    DAY_1,
    DAY_2,
    DAY_3,
    multiset,
    data_files,
    item,
    orders,
    page,
    responses,
    rows,
    values,
)
from tierflow.errors import DataQualityError, TierflowError
from tierflow.plans.history import load_lineage
from tierflow.plans.layers.daily import gold_table, run_daily_pipeline
from tierflow.plans.layers.gold import (
    ORDER_LINE_WITH_LOAD_ID,
    PublishReport,
    publish_pending,
    publish_silver,
    read_published,
    sync_warehouse,
)
from tierflow.plans.layers.incremental import stage_pending
from tierflow.plans.layers.silver import (
    backfill_silver,
    build_silver,
    load_pending,
    repair_silver,
    silver_table,
)
from tierflow.plans.quality.loads import reconcile_layers
from tierflow.queries.stand_in_warehouse import stand_in_warehouse
from tierflow.queries.workspace import create_file_warehouse
from tierflow.schemas import (
    BRONZE_ORDERS,
    GOLD_ORDERS,
    ORDER_LINE_SCHEMA,
    SILVER_ORDERS,
)
from tierflow.sources.load_log import LoadLog
from tierflow.sources.tables import ExternalTable, Lake
from tierflow.sources.warehouse import Warehouse


class FlakyLog(LoadLog):
    """A load log that raises a storage error on the first ``failures`` silver commits."""

    def __init__(self, log, failures):
        super().__init__(log.spark, log.path)
        self.failures, self.attempts = failures, 0

    def commit(self, loads):
        if loads and loads[0].table_name == SILVER_ORDERS:
            self.attempts += 1
            if self.attempts <= self.failures:
                raise OSError("storage is away")
        return super().commit(loads)


class FailingWarehouse(Warehouse):
    """A warehouse that loses its connection after writing one of two identical order lines."""

    def append(self, df):
        super().append(df.filter("product_id = '1'").limit(1))
        raise OSError("connection lost")


@pytest.fixture
def bronze(lake):
    return lake.table(BRONZE_ORDERS)


@pytest.fixture
def silver(lake):
    return silver_table(lake)


def make_order_responses(spark, *order_ids, run_date=DAY_1):
    return responses(
        spark,
        page(
            *({"id": order_id, "products": [item()]} for order_id in order_ids),
            run_date=run_date,
        ),
    )


def test_rejected_lines_are_reported_and_fail_strict_mode(spark, lake, tmp_path):
    silver = silver_table(lake, str(tmp_path / "elsewhere"))
    orders_df = orders(spark, {"products": [item(), item(2, BARCODE)]})
    with pytest.raises(DataQualityError):
        build_silver(orders_df, silver, strict=True)
    assert silver.version() is None

    report = build_silver(orders_df, silver, unit_price=3)
    assert (report.row_count, report.refused) == (1, {"quantity_overflow": 1})
    assert values(silver.read(), "total_amount") == [3.0]
    assert (tmp_path / "elsewhere" / f"ingest_date={DAY_1}").is_dir()


def test_each_bronze_load_is_applied_to_silver_once_with_its_write_mode(
    spark, lake, bronze, silver
):
    initial_version = bronze.append(
        orders(spark, {"id": 1}, {"id": 2, "ingest_date": DAY_2})
    ).version
    load_pending(bronze, silver)
    replace_version = lake.log.commit(
        bronze.stage(orders(spark), replacing=[DAY_1])
    ).version
    append_version = bronze.append(orders(spark, {"id": 3})).version
    load_pending(bronze, silver)

    assert values(silver.read(), "order_id") == ["2", "3"]
    log_entries = [
        (load.source_load_id, load.mode, load.row_count) for load in silver.all_loads()
    ]
    assert log_entries == [
        (initial_version, "append", 1),
        (initial_version, "append", 1),
        (replace_version, "replace", 0),
        (append_version, "append", 1),
    ]
    files = data_files(silver)
    assert load_pending(bronze, silver).version is None
    assert data_files(silver) == files


def test_out_of_order_replace_preserves_later_appends(spark, lake, bronze):
    target = lake.table("copy")
    lake.log.commit(bronze.stage(orders(spark, {"id": 1}), replacing=[DAY_1]))
    append_version = bronze.append(orders(spark, {"id": 2})).version
    lake.log.commit(
        [
            load
            for load in stage_pending(bronze, target)
            if load.source_load_id == append_version
        ]
    )
    assert values(target.read(), "id") == [2]
    lake.log.commit(stage_pending(bronze, target))
    assert values(target.read(), "id") == [1, 2]


def test_backfill_replaces_only_partitions_in_date_range(spark, silver):
    orders_df = orders(spark, *({"ingest_date": day} for day in (DAY_1, DAY_2, DAY_3)))
    initial_version = build_silver(orders_df, silver).version
    files = data_files(silver, DAY_1)
    backfill_silver(
        ExternalTable(BRONZE_ORDERS, orders_df.filter("id < 3")),
        silver,
        DAY_2,
        DAY_3,
        unit_price=12.5,
    )

    assert rows(silver.read(), "ingest_date", "total_amount") == multiset(
        (DAY_1, 10.0), (DAY_2, 12.5)
    )
    assert data_files(silver, DAY_1) == files
    assert values(silver.read(as_of=initial_version), "total_amount") == [10.0] * 3


def test_backfill_preserves_lineage_and_processes_only_pending_loads_in_date_range(
    spark, lake, bronze, silver
):
    bronze.append(orders(spark, {"id": 1}, {"id": 2}))
    load_pending(bronze, silver)
    backfill_silver(bronze, silver, DAY_1, DAY_1, unit_price=3)
    assert values(
        reconcile_layers(lake.log.read(), bronze.read_loads(bronze.all_loads())),
        "silver_lines",
    ) == [2]

    bronze.append(orders(spark, {"id": 3}, {"id": 4, "ingest_date": DAY_2}))
    backfill_silver(bronze, silver, DAY_1, DAY_1, unit_price=4)
    load_pending(bronze, silver)
    assert rows(silver.read(), "order_id", "total_amount") == multiset(
        ("1", 4.0), ("2", 4.0), ("3", 4.0), ("4", 10.0)
    )


def test_repair_preserves_legitimate_duplicates_and_is_idempotent(spark, silver):
    orders_df = orders(
        spark,
        {"products": [item(), item()]},
        {"ingest_date": DAY_2},
        {"ingest_date": DAY_3},
    )
    build_silver(orders_df.filter("id = 1"), silver)
    build_silver(
        orders_df.filter("id < 3").union(
            orders(spark, {"id": 99, "ingest_date": DAY_3})
        ),
        silver,
    )

    source = ExternalTable(BRONZE_ORDERS, orders_df)
    assert {load.ingest_date for load in repair_silver(source, silver).loads} == {
        DAY_1,
        DAY_3,
    }
    assert values(silver.read(), "order_id") == ["1", "1", "2", "3"]
    assert repair_silver(source, silver).version is None


def test_publish_writes_only_in_prod_but_always_reports_silver_version(
    spark, lake, silver, caplog
):
    version = build_silver(orders(spark, {"date": ""}, {"date": None}), silver).version
    warehouse = create_file_warehouse(lake, "json")
    assert publish_silver(silver, warehouse) == PublishReport(version, published=False)
    assert not any(
        publish_silver(silver, warehouse, env).published
        for env in (None, "PROD", "prod ")
    )
    assert publish_pending(silver, warehouse, lake.log).version is None
    assert (
        "not published" in caplog.text and not Path(warehouse.options["path"]).exists()
    )

    assert publish_silver(silver, warehouse, "prod") == PublishReport(
        version, published=True
    )
    assert rows(warehouse.read(spark, ORDER_LINE_SCHEMA)) == rows(silver.read())


def test_partial_publish_resumes_without_duplicates(spark, lake, silver):
    loads = build_silver(
        orders(spark, {"products": [item(), item(), None, item(2)]}), silver
    ).loads
    warehouse = create_file_warehouse(lake)
    with pytest.raises(OSError):
        publish_pending(
            silver,
            FailingWarehouse(warehouse.format, warehouse.options),
            lake.log,
            "prod",
        )
    assert warehouse.read(spark, ORDER_LINE_WITH_LOAD_ID).count() == 1

    (gold_load,) = publish_pending(silver, warehouse, lake.log, "prod").loads
    assert rows(warehouse.read(spark, ORDER_LINE_WITH_LOAD_ID)) == rows(
        silver.read_loads(loads)
    )
    assert (gold_load.table_name, gold_load.source_load_id, gold_load.row_count) == (
        GOLD_ORDERS,
        silver.version(),
        4,
    )
    assert publish_pending(silver, warehouse, lake.log, "prod").version is None


def test_daily_run_records_lineage_and_rerun_replaces_its_partition(
    spark, lake, bronze
):
    report = run_daily_pipeline(
        make_order_responses(spark, 1, 2), lake, environment="prod"
    )
    loads = lake.log.loads()
    assert [(load.table_name, load.load_id) for load in loads] == list(
        report.versions.items()
    )
    assert [(load.ingest_date, load.row_count) for load in loads] == [(DAY_1, 2)] * 3
    assert [load.source_load_id for load in loads] == [
        None,
        loads[0].load_id,
        loads[1].load_id,
    ]

    assert (
        run_daily_pipeline(
            make_order_responses(spark, 3), lake, environment="prod"
        ).versions
        == report.versions
    )
    run_daily_pipeline(
        make_order_responses(spark, 3), lake, environment="prod", rerun=True
    )
    assert values(gold_table(lake).read(), "order_id") == ["3"]
    lineage_df = load_lineage(lake.log.read(), bronze.read_loads(bronze.all_loads()))
    assert rows(lineage_df.filter("hops = 2"), "origin_rows", "stale") == multiset(
        (2, True), (1, False)
    )


def test_gold_catches_up_once_the_environment_is_production(spark, lake):
    warehouse = create_file_warehouse(lake)
    assert (
        run_daily_pipeline(
            make_order_responses(spark, 1), lake, warehouse=warehouse
        ).versions[GOLD_ORDERS]
        is None
    )
    run_daily_pipeline(
        make_order_responses(spark, 1), lake, environment="prod", warehouse=warehouse
    )
    assert values(warehouse.read(spark, ORDER_LINE_SCHEMA), "order_id") == ["1"]


@pytest.mark.parametrize("target", ["folder", "append_only", "replaceable"])
def test_reruns_do_not_duplicate_warehouse_lines(spark, lake, silver, target):
    replaceable = target == "replaceable"
    connector = stand_in_warehouse(
        spark, f"{lake.root}/account", replaceable=replaceable
    )
    warehouse = create_file_warehouse(lake) if target == "folder" else connector

    def rerun_with_orders(*order_ids):
        report = run_daily_pipeline(
            make_order_responses(spark, *order_ids),
            lake,
            environment="prod",
            warehouse=warehouse,
            rerun=True,
        )
        published_df = (
            spark.read.format(warehouse.format).options(**warehouse.options).load()
        )
        return values(published_df, "order_id"), report.loaded[GOLD_ORDERS].refused

    assert rerun_with_orders(1) == rerun_with_orders(1) == (["1"], {})
    assert rerun_with_orders(1, 1, 2) == (["1", "1", "2"], {})
    assert rerun_with_orders(3) == (
        (["3"], {}) if replaceable else (["1", "1", "2"], {"days": 1})
    )
    sync_report = sync_warehouse(silver, warehouse, lake.log, "prod")
    assert (sync_report.action, sync_report.lines_sent) == (
        {} if replaceable else {DAY_1: "refused"},
        {},
    )
    assert sync_report.silver_version == silver.version()


def test_interrupted_sync_resumes_and_rejected_partition_does_not_block_others(
    spark, lake, silver
):
    build_silver(orders(spark, {"products": [item(), item(), None]}), silver)
    warehouse = create_file_warehouse(lake)
    with pytest.raises(OSError):
        sync_warehouse(
            silver,
            FailingWarehouse(warehouse.format, warehouse.options),
            lake.log,
            "prod",
        )
    assert sync_warehouse(silver, warehouse, lake.log, "prod").lines_sent == {DAY_1: 2}
    assert rows(warehouse.read(spark, ORDER_LINE_SCHEMA)) == rows(silver.read())

    build_silver(
        orders(spark, {"id": 8}, {"id": 9, "ingest_date": DAY_2}),
        silver,
        replacing=[DAY_1],
    )
    assert sync_warehouse(silver, warehouse, lake.log, "prod").action == {
        DAY_1: "refused",
        DAY_2: "appended",
    }
    assert sync_warehouse(silver, warehouse, lake.log, "prod").action == {
        DAY_1: "refused"
    }


def test_file_warehouse_rejects_replace_option():
    with pytest.raises(TierflowError, match="cannot replace"):
        Warehouse("parquet", {"path": "gold"}, replace_option="replaceWhere")


def test_read_published_excludes_lines_from_superseded_loads(spark, lake, silver):
    warehouse = create_file_warehouse(lake)
    for order_id in (1, 2):
        build_silver(orders(spark, {"id": order_id}), silver, replacing=[DAY_1])
        publish_pending(silver, warehouse, lake.log, "prod")
    assert values(read_published(warehouse, lake.log), "order_id") == ["2"]


def test_layer_is_attempted_three_times_and_restart_skips_committed_layers(
    spark, lake, bronze, silver
):
    log = FlakyLog(lake.log, failures=4)
    flaky_lake = Lake(spark, lake.root, log)
    with pytest.raises(OSError):
        run_daily_pipeline(
            make_order_responses(spark, 1), flaky_lake, environment="prod"
        )
    assert log.attempts == 3
    assert [load.table_name for load in lake.log.loads()] == [BRONZE_ORDERS]
    assert data_files(silver) and silver.read().isEmpty()

    files = data_files(bronze)
    run_daily_pipeline(make_order_responses(spark, 1), flaky_lake, environment="prod")
    assert log.attempts == 5
    assert data_files(bronze) == files
    assert values(gold_table(lake).read(), "order_id") == ["1"]
