"""End-to-end CLI tests, from argument parsing to the stored tables."""

import json

import pytest

from tests.builders import DAY_1, make_df, item, page, responses, values
from tierflow import cli
from tierflow.plans.layers.daily import gold_table
from tierflow.plans.layers.silver import silver_table
from tierflow.schemas import BRONZE_ORDERS
from tierflow.sources.files import generate_unique_name

ORDER = {"id": 1, "userId": 7, "products": [item(5, 2)]}


@pytest.fixture
def run(lake, capsys):
    def run_command(command, *args, status=0):
        assert cli.main([command, "--root", lake.root, *map(str, args)]) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def fetched(spark, tmp_path):
    responses(spark, page(ORDER), {"status": 500}).write.parquet(
        str(tmp_path / "responses")
    )
    return tmp_path / "responses"


def test_runs_each_layer_individually(spark, lake, run, fetched, tmp_path):
    assert "1 rows, refused {'http_error': 1}" in run("bronze", "--responses", fetched)
    run("silver", "--unit-price", 3)
    output_args = ["--format", "orc", "--option", f"path={tmp_path / 'gold'}"]
    assert "nothing committed" in run("gold", *output_args)
    assert f"at version {silver_table(lake).version()}" in run(
        "gold", *output_args, "--env", "prod"
    )
    assert values(spark.read.orc(str(tmp_path / "gold")), "total_amount") == [6.0]

    previous_version = silver_table(lake).version()
    run("backfill", "--first", DAY_1, "--last", DAY_1, "--unit-price", 4)
    assert values(silver_table(lake).read(), "total_amount") == [8.0]
    run("restore", "silver_orders", "--to", previous_version)
    assert values(silver_table(lake).read(), "total_amount") == [6.0]
    assert f"silver_orders: version {silver_table(lake).version()}" in run("latest")
    assert str(previous_version) in run("history", "silver_orders")


def test_daily_command_ingests_from_single_url(lake, run, monkeypatch):
    def fake_fetch(transport, requests_df):
        return requests_df.selectExpr(
            "*", "200 AS status", f"'{json.dumps(ORDER)}' AS body"
        )

    monkeypatch.setattr(cli.HttpTransport, "__call__", fake_fetch)
    run(
        "daily",
        "--url",
        "https://shop.example/orders",
        "--run-date",
        DAY_1,
        "--env",
        "prod",
    )
    assert values(gold_table(lake).read(), "ingest_date") == [DAY_1]


def test_posts_and_marts_commands_write_tables(spark, lake, run, fetched, tmp_path):
    responses(spark, page({"id": 4, "title": "t"}, feed="posts")).write.parquet(
        str(tmp_path / "posts")
    )
    run("posts", "--responses", tmp_path / "posts", "--strict")
    assert values(lake.existing_table("bronze_posts").read(), "id") == ["4"]

    run("bronze", "--responses", fetched)
    run("marts")
    assert values(lake.existing_table("gold_order_totals").read(), "net_amount") == [
        20.0
    ]


def test_erase_and_expire_fail_while_directories_are_pending_deletion(
    spark, lake, run, fetched, tmp_path, start_new_run
):
    run("bronze", "--responses", fetched)
    bronze = lake.table(BRONZE_ORDERS)
    (load,) = bronze.all_loads()
    make_df(spark, "customer_id long", (7,)).write.parquet(str(tmp_path / "leavers"))
    start_new_run()

    assert "0 partitions compacted" in run("compact", BRONZE_ORDERS)
    erase_output = run(
        "erase",
        BRONZE_ORDERS,
        "--column",
        "userId",
        "--customers",
        tmp_path / "leavers",
        status=1,
    )
    assert erase_output.split() == [bronze.folder(load.partition, load.write_id)]
    assert bronze.read().isEmpty()
    assert (
        run("expire", BRONZE_ORDERS, "--before", "2025-01-02", status=1) == erase_output
    )
    assert run(
        "erase-landed", "--customers", tmp_path / "leavers", status=1
    ).startswith(lake.landing_zone)


def test_widened_field_is_visible_in_catalog_table(spark, run, fetched):
    namespace_args = ["--namespace", f"shop_{generate_unique_name()}"]
    run("daily", "--responses", fetched, *namespace_args)
    run("widen", BRONZE_ORDERS, "--field", "userId=string", *namespace_args)
    assert values(spark.table(f"{namespace_args[1]}.bronze_orders"), "userId") == ["7"]


def test_rejected_data_prints_error_and_exits_nonzero(lake, fetched, capsys):
    assert (
        cli.main(
            ["bronze", "--root", lake.root, "--responses", str(fetched), "--strict"]
        )
        == 1
    )
    assert "unusable responses" in capsys.readouterr().err


def test_runs_query_by_name(spark, data_root, capsys):
    assert (
        cli.main(
            [
                "query",
                "quality.volume_anomalies",
                "--data-dir",
                str(data_root / "sf0.001"),
            ]
        )
        == 0
    )
    assert "verdict" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "quality.nothing", "--data-dir", "."])
