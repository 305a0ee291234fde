"""Erasure rewrites most of a table, so it should not shuffle or sort the rows. All test data is synthetic."""

import pytest

from tests.builders import make_df
from tests.costs import collect_job_metrics, generate_orders
from tierflow.operators.skew import join_lookup
from tierflow.plans.upkeep.erasure import erase_customers
from tierflow.queries import upkeep
from tierflow.session import clone_session

NUM_ORDERS = 8_000


def test_retained_rows_are_rewritten_without_shuffle_or_sort(spark, lake):
    table = lake.table("orders")
    orders_df = generate_orders(spark, NUM_ORDERS)
    table.append(table.regroup(orders_df))
    requests_df = make_df(
        spark, "customer_id long", *orders_df.select("userId").take(20)
    )

    metrics = collect_job_metrics(
        spark, lambda: erase_customers(table, "userId", requests_df)
    )
    assert metrics.shuffled_rows < NUM_ORDERS / 10
    # A write task holds the 1 MB lookup table of customers to erase, but allocates no memory page for sorting.
    assert metrics.most_memory_of_a_writer < 2 * 2**20
    assert (
        table.read().count()
        == orders_df.join(
            requests_df, orders_df.userId == requests_df.customer_id, "left_anti"
        ).count()
    )


def test_writing_and_erasing_all_layers_shuffles_orders_once(spark, tmp_path):
    orders_df = generate_orders(spark, NUM_ORDERS)
    orders_df.write.parquet(f"{tmp_path}/bronze_orders.parquet")
    sample_df = orders_df.filter("row_id < 20")
    sample_df.selectExpr("string(userId) AS userId", "ingest_date").write.parquet(
        f"{tmp_path}/bronze_posts.parquet"
    )
    sample_df.selectExpr("userId AS customer_id").write.parquet(
        f"{tmp_path}/erasure_requests.parquet"
    )
    assert (
        collect_job_metrics(
            spark, lambda: upkeep.erase_customers(spark, str(tmp_path)).collect()
        ).shuffled_rows
        < 1.5 * NUM_ORDERS
    )


def test_all_layers_use_higher_compression_unless_session_sets_codec(spark, tmp_path):
    orders_df = generate_orders(spark, NUM_ORDERS).selectExpr(
        "* EXCEPT (id)", "row_id AS id"
    )
    orders_df.write.parquet(f"{tmp_path}/bronze_orders.parquet")
    sample_df = orders_df.filter("row_id < 20")
    sample_df.selectExpr("string(userId) AS userId", "ingest_date").write.parquet(
        f"{tmp_path}/bronze_posts.parquet"
    )
    sample_df.selectExpr("userId AS customer_id").write.parquet(
        f"{tmp_path}/erasure_requests.parquet"
    )
    codec_key = "spark.sql.parquet.compression.codec"
    reports = []

    def measure_written_bytes(session) -> int:
        metrics = collect_job_metrics(
            session,
            lambda: reports.append(
                upkeep.erase_customers(session, str(tmp_path)).collect()
            ),
        )
        return metrics.written_bytes

    assert measure_written_bytes(spark) < 0.8 * measure_written_bytes(
        clone_session(spark, {codec_key: "snappy"})
    )
    assert sorted(reports[0]) == sorted(reports[1])
    assert spark.conf.get(codec_key, None) is None


@pytest.fixture
def small_broadcasts(monkeypatch):
    """Lower the broadcast threshold so that at most 42 customers can be broadcast."""
    monkeypatch.setitem(join_lookup.__kwdefaults__, "broadcast_bytes", 2**10)
    monkeypatch.setattr("tierflow.plans.upkeep.erasure.BROADCAST_BYTES", 2**10)


def test_unmatched_erasure_requests_do_not_trigger_table_shuffle(
    spark, lake, small_broadcasts
):
    table = lake.table("orders")
    orders_df = generate_orders(spark, NUM_ORDERS)
    table.append(table.regroup(orders_df))
    existing_ids = [row.userId for row in orders_df.take(20)]
    requests_df = make_df(
        spark,
        "customer_id long",
        *((customer_id,) for customer_id in [*existing_ids, *range(-50, 0)]),
    )

    assert (
        collect_job_metrics(
            spark, lambda: erase_customers(table, "userId", requests_df)
        ).shuffled_rows
        < NUM_ORDERS / 4
    )
    assert (
        table.read().count()
        == orders_df.filter(~orders_df.userId.isin(existing_ids)).count()
    )


def test_erases_all_requested_customers_above_broadcast_threshold(
    spark, lake, small_broadcasts
):
    orders_df = spark.range(1_000).selectExpr(
        "id", "nullif(id % 200, 0) AS userId", "DATE '2025-01-01' AS ingest_date"
    )
    table = lake.table("orders")
    table.append(orders_df)

    report = erase_customers(table, "userId", spark.range(100).toDF("customer_id"))
    assert (report.customers, report.left_to_delete) == ({"2025-01-01": 99}, [])
    retained_ids = [
        order_id for order_id in range(1_000) if not 0 < order_id % 200 < 100
    ]
    assert sorted(row.id for row in table.scan_storage().collect()) == retained_ids
