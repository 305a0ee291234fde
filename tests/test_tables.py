"""Tests for logged tables, the load log, catalog tables and scratch space."""

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    NOON,
    multiset,
    data_files,
    make_df,
    rows,
    values,
)
from tierflow.errors import SchemaError, TierflowError, VersionError
from tierflow.operators.versions import (
    APPEND,
    REPLACE,
    rows_as_of,
    utc_timestamp_literal,
)
from tierflow.plans.history import latest_loads, print_latest_loads, schema_history
from tierflow.plans.upkeep.expiry import expire_versions
from tierflow.sources import catalog, load_log, tables
from tierflow.sources.files import OwnedPathRegistry, exists, generate_unique_name
from tierflow.sources.load_log import Load, LoadLog
from tierflow.sources.scratch import ScratchSpace, get_checkpoint_dir
from tierflow.sources.tables import Lake
from tierflow.streaming.replay import Replay, run_replays
from tierflow.streaming.runner import start_logged_stream


def numbers(spark, *records):
    return make_df(spark, "n long, ingest_date date", *records)


def test_each_append_creates_version_and_preserves_duplicates(spark, lake):
    table = lake.table("numbers")
    assert table.version() is None
    first_report = table.append(numbers(spark, (1, DAY_1), (1, DAY_1), (2, DAY_2)))
    second_report = table.append(numbers(spark, (1, DAY_1)))

    assert {(load.ingest_date, load.row_count) for load in first_report.loads} == {
        (DAY_1, 2),
        (DAY_2, 1),
    }
    assert {path.name for path in Path(table.path).glob("*=*")} == {
        f"ingest_date={day}" for day in (DAY_1, DAY_2)
    }
    reopened_table = Lake(spark, lake.root).table("numbers")
    assert reopened_table.version() == second_report.version > first_report.version
    assert values(reopened_table.read(), "n") == [1, 1, 1, 2]
    assert values(reopened_table.read(as_of=first_report.version), "n") == [1, 1, 2]


def test_time_travel_accepts_timestamp_in_any_timezone(spark, lake):
    table = lake.table("numbers")
    committed_at = table.append(numbers(spark, (1, DAY_1))).loads[0].committed_at
    table.append(numbers(spark, (2, DAY_1)))
    committed_at_utc_plus_2 = (committed_at + timedelta(hours=2)).replace(
        tzinfo=timezone(timedelta(hours=2))
    )
    assert values(table.read(as_of=committed_at_utc_plus_2), "n") == [1]
    assert values(table.read(as_of=committed_at - timedelta(microseconds=1)), "n") == []
    with pytest.raises(VersionError):
        table.read(as_of=12345)


def test_staged_rows_are_invisible_until_committed(spark, lake):
    table = lake.table("numbers")
    other_reader = Lake(spark, lake.root).table("numbers")
    with pytest.raises(VersionError):
        table.read()
    table.append(numbers(spark, (1, DAY_1)))
    table.stage(numbers(spark, (2, DAY_1)))
    staged_loads = table.stage(numbers(spark, (3, DAY_1)))
    pre_commit_df = other_reader.read()
    lake.log.commit(staged_loads)
    assert values(pre_commit_df, "n") == [1]
    assert values(other_reader.read(), "n") == [1, 3]


def test_empty_replacement_clears_only_target_partition(spark, lake):
    table = lake.table("numbers")
    table.append(numbers(spark, (1, DAY_1), (2, DAY_2)))
    files_before = data_files(table)
    lake.log.commit(table.stage(numbers(spark), replacing=[DAY_1]))
    assert values(table.read(), "n") == [2]
    assert data_files(table) == files_before


@pytest.mark.parametrize("partition_by", ["ingest_date", None])
def test_overwrite_replaces_all_rows(spark, lake, partition_by):
    table = lake.table("numbers", partition_by=partition_by)
    table.append(numbers(spark, (1, DAY_1), (2, DAY_2)))
    table.overwrite(numbers(spark, (3, DAY_2), (4, DAY_3)))
    assert values(table.read(), "n") == [3, 4]


def test_schema_evolution_is_opt_in_and_does_not_rewrite_files(spark, lake):
    table = lake.table("things")
    table.append(
        make_df(
            spark, "items array<struct<a: long>>, ingest_date date", ([{"a": 1}], DAY_1)
        )
    )
    files_before = data_files(table)
    evolved_df = make_df(
        spark,
        "note string, items array<struct<b: string, a: int>>, ingest_date date",
        ("n", [{"b": "x", "a": 2}], DAY_2),
    )
    with pytest.raises(SchemaError):
        table.append(evolved_df)
    version = table.append(evolved_df, evolve=True).version

    assert table.read().orderBy("ingest_date").collect() == [
        ([(1, None)], DAY_1, None),
        ([(2, "x")], DAY_2, "n"),
    ]
    assert data_files(table, DAY_1) == files_before
    changes_df = schema_history(lake.log.read()).filter(f"load_id = {version}")
    assert rows(changes_df, "path", "change") == multiset(
        ("note", "added"), ("items[].b", "added")
    )


def test_table_must_be_opened_with_its_original_partitioning(spark, lake):
    lake.table("numbers", partition_by="n").append(numbers(spark, (1, DAY_1)))
    with pytest.raises(SchemaError, match="partitioned by n"):
        lake.table("numbers").append(numbers(spark, (2, DAY_1)))
    assert rows(lake.existing_table("numbers").read()) == multiset((1, DAY_1))


def test_only_large_partitions_are_written_by_multiple_tasks(spark, lake):
    ingest_date_col = F.when(F.col("id") % 100 == 0, DAY_2).otherwise(DAY_1)
    table = lake.table("numbers")
    table.append(
        table.regroup(
            spark.range(600_000).select(
                F.xxhash64("id").alias("n"), ingest_date_col.alias("ingest_date")
            )
        )
    )
    assert len(data_files(table, DAY_1)) > 1
    assert len(data_files(table, DAY_2)) == 1


def test_append_rejects_null_partition_value(spark, lake):
    with pytest.raises(SchemaError):
        lake.table("numbers").append(numbers(spark, (1, None)))
    assert lake.log.loads() == []


def test_commit_order_is_preserved_under_clock_skew(spark, lake):
    table = lake.table("numbers")
    lake.log.commit(
        [
            replace(load, committed_at=datetime(2999, 1, 1))
            for load in table.stage(numbers(spark, (1, DAY_1)))
        ]
    )
    table.overwrite(numbers(spark, (2, DAY_1)))
    assert values(table.read(), "n") == [2]


def test_untrusted_table_name_cannot_escape_lake_root(spark, tmp_path):
    root = str(tmp_path / "odd root, 100%")
    Lake(spark, root).table("../odd[] name").append(numbers(spark, (1, DAY_1)))
    assert values(Lake(spark, root).table("../odd[] name").read(), "n") == [1]
    assert [path.name for path in tmp_path.iterdir()] == [Path(root).name]


def test_lake_root_with_glob_characters_is_rejected(spark, tmp_path):
    with pytest.raises(TierflowError, match="pattern"):
        Lake(spark, str(tmp_path / "lake[1]")).table("numbers").append(
            numbers(spark, (1, DAY_1))
        )


def test_concurrent_commits_to_different_tables_succeed(spark, lake):
    def commit_load(load_id):
        LoadLog(spark, lake.log.path).commit(
            [Load(load_id, f"table_{load_id}", committed_at=NOON)]
        )

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(commit_load, range(16)))
    assert [load.load_id for load in lake.log.loads()] == list(range(16))


@pytest.mark.parametrize("as_of", [None, 40, NOON + timedelta(1)])
def test_live_loads_match_rows_as_of(spark, lake, as_of):
    rng = random.Random(7)
    days = rng.choices([DAY_1 + timedelta(offset) for offset in range(15)], k=80)
    lake.log.commit(
        [
            Load(
                load_id,
                "t",
                str(day),
                day,
                rng.choice([APPEND, REPLACE]),
                None,
                NOON + timedelta(rng.randrange(3)),
            )
            for load_id, day in enumerate(days)
        ]
    )
    visible_df = rows_as_of(
        spark.range(99).toDF("load_id"), lake.log.read(), "t", as_of
    )
    assert (
        sorted(load.load_id for load in lake.log.live("t", as_of))
        == values(visible_df, "load_id")
        != []
    )


def test_table_operations_handle_large_log_of_superseded_and_unrelated_loads(
    spark, lake
):
    table = lake.table("numbers")
    (first_load,) = table.append(numbers(spark, (1, DAY_1))).loads
    spark.range(600_000).select(
        F.col("id").alias("load_id"),
        F.when(F.col("id") % 10 == 0, "other").otherwise("numbers").alias("table_name"),
        F.lit(str(DAY_2)).alias("partition"),
        F.lit(REPLACE).alias("mode"),
        utc_timestamp_literal(NOON).alias("committed_at"),
    ).write.mode("append").parquet(lake.log.path)

    table.append(numbers(spark, (2, DAY_2)))
    batch_df = numbers(spark, (3, DAY_3))
    run_replays(
        lambda stream_df: start_logged_stream(stream_df, lake, "numbers", table.stage),
        Replay([batch_df], batch_df.schema),
    )
    assert values(table.read(), "n") == [1, 2, 3]
    assert values(table.read(as_of=first_load.load_id), "n") == [1]
    assert not expire_versions(table, NOON + timedelta(1)).left_to_delete


def test_log_compaction_preserves_all_commits(spark, lake, monkeypatch):
    monkeypatch.setattr(load_log, "FILES_PER_MERGE", 3)
    for load_id in range(14):
        lake.log.commit(
            [Load(load_id, "t", committed_at=NOON, batch_tag=f"batch {load_id}")]
        )
    reader = LoadLog(spark, lake.log.path)
    assert [load.load_id for load in reader.loads()] == list(range(14))
    assert reader.has_batch("batch 0") and not reader.has_batch("batch 14")
    assert len(reader.read().inputFiles()) == 4
    assert len(list(Path(lake.log.path).glob("*.parquet"))) == 7


def test_append_does_not_list_table_files(spark, lake, monkeypatch):
    table = lake.table("numbers")
    table.append(numbers(spark, (1, DAY_1)))
    monkeypatch.delattr(tables, "glob")
    assert (
        table.append(numbers(spark, (2, DAY_2), (3, DAY_3), (4, DAY_3))).row_count == 3
    )


def test_missing_log_reports_no_history(lake, capsys):
    print_latest_loads(latest_loads(lake.log.read(), ["silver_orders"]))
    assert capsys.readouterr().out == "silver_orders: no history\n"


def test_corrupt_log_raises_error(lake):
    Path(lake.log.path).mkdir(parents=True)
    # Synthetic content that is deliberately not valid Parquet.
    Path(lake.log.path, "broken.parquet").write_text("this is not a Parquet file")
    with pytest.raises(Py4JJavaError, match="broken.parquet"):
        latest_loads(lake.log.read()).collect()
    with pytest.raises(Py4JJavaError, match="broken.parquet"):
        lake.table("numbers").version()


def test_only_directories_created_by_current_run_are_deleted(spark, tmp_path):
    owned_dir = tmp_path / "own"
    unowned_dir = tmp_path / "foreign"
    owned_dir.mkdir()
    unowned_dir.mkdir()
    registry = OwnedPathRegistry()
    registry.add([str(owned_dir)])
    assert registry.remove(spark, [str(owned_dir), str(unowned_dir)]) == [
        str(unowned_dir)
    ]
    assert list(tmp_path.iterdir()) == [unowned_dir]


def test_scratch_space_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(TierflowError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))


def test_scratch_space_deletes_intermediate_tables_on_exit(spark):
    with ScratchSpace(spark, "numbers") as scratch:
        materialized_df, row_count = scratch.store_counting(spark.range(3))
        files = materialized_df.inputFiles()
        assert row_count == 3 and all(exists(spark, file) for file in files)
    assert not any(exists(spark, file) for file in files)


def test_catalog_table_is_created_once_and_appends_match_columns_by_name(
    spark, tmp_path
):
    table_name = f"numbers_{generate_unique_name()}"
    initial_df = numbers(spark, (1, DAY_1))
    catalog.ensure_table(
        spark, table_name, initial_df.schema, location=str(tmp_path / "it's here")
    )
    catalog.append_by_name(initial_df, table_name)
    catalog.ensure_table(
        spark, table_name, initial_df.schema, location=str(tmp_path / "elsewhere")
    )
    evolved_df = make_df(
        spark, "ingest_date date, note string, n int", (DAY_2, "new", 2)
    )
    with pytest.raises(SchemaError):
        catalog.append_by_name(evolved_df, table_name)
    catalog.append_by_name(evolved_df, table_name, evolve=True)

    assert rows(spark.table(table_name), "n", "note", "ingest_date") == multiset(
        (1, None, DAY_1), (2, "new", DAY_2)
    )
    assert (tmp_path / "it's here" / f"ingest_date={DAY_2}").is_dir()
