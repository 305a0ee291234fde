"""Submit independent Spark jobs concurrently, so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tierflow.session import set_active_session

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6


def run_in_parallel(actions: Iterable[Callable[[], Result]]) -> list[Result]:
    """Run ``actions`` concurrently and return their results in input order.

    The actions inherit the caller's job group, so cancelling the group stops them.
    """
    spark = SparkSession.active()

    def run(action: Callable[[], Result]) -> Result:
        set_active_session(spark)
        return action()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), action)
            for action in actions
        ]
        return [future.result() for future in futures]
