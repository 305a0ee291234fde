"""Fault injection: failing a job at a critical point to verify that a restart neither loses nor duplicates data."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tierflow.errors import TierflowError
from tierflow.sources.load_log import Load, LoadLog, LoadReport
from tierflow.sources.warehouse import Warehouse


class DrillStop(TierflowError):
    """Raised to simulate a job failure."""


class FaultInjectingLog(LoadLog):
    """A view of ``log`` that fails the job after the data for ``table_name`` is written but before it is committed."""

    def __init__(self, log: LoadLog, table_name: str) -> None:
        super().__init__(log.spark, log.path)
        self._table_name = table_name

    def commit(self, loads: Sequence[Load]) -> LoadReport:
        if any(load.table_name == self._table_name for load in loads):
            raise DrillStop(f"stopped before committing {self._table_name}")
        return super().commit(loads)


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails the job before any rows are appended."""

    def append(self, df: DataFrame) -> None:
        raise DrillStop(f"stopped before writing {self.name}")


@contextmanager
def until_stopped() -> Iterator[None]:
    """Suppress an injected failure raised in the block. All other exceptions propagate."""
    try:
        yield
    except DrillStop:
        pass
    except StreamingQueryException as exc:
        if DrillStop.__name__ not in str(exc):
            raise
