"""Tests for temporary session settings, which jobs must restore when they finish."""

from tierflow.parallel import run_in_parallel
from tierflow.session import (
    SHUFFLE_PARTITIONS_KEY,
    MAX_PARALLELISM_CONF,
    default_settings,
    get_shuffle_partitions,
    clone_session,
)


def test_defaults_do_not_override_explicit_session_settings(spark):
    with default_settings(spark, {SHUFFLE_PARTITIONS_KEY: 99, **MAX_PARALLELISM_CONF}):
        assert get_shuffle_partitions(spark) != 99
        assert MAX_PARALLELISM_CONF.items() <= spark.conf.getAll.items()


def test_concurrent_contexts_do_not_leak_settings(spark):
    def apply_defaults_repeatedly():
        for _ in range(50):
            with default_settings(spark, MAX_PARALLELISM_CONF):
                pass

    original_conf = spark.conf.getAll
    run_in_parallel([apply_defaults_repeatedly] * 6)
    assert spark.conf.getAll == original_conf


def test_cloned_session_inherits_runtime_settings(spark):
    with default_settings(
        spark, {**MAX_PARALLELISM_CONF, "fs.example.region": "north"}
    ):
        cloned_session = clone_session(spark, {SHUFFLE_PARTITIONS_KEY: 1})
    assert {
        **MAX_PARALLELISM_CONF,
        "fs.example.region": "north",
    }.items() <= cloned_session.conf.getAll.items()
    assert get_shuffle_partitions(cloned_session) == 1 != get_shuffle_partitions(spark)
