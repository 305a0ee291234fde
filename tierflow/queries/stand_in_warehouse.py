"""A fake warehouse connector for testing publishing without a server.

Tables are identified by the ``account`` and ``table`` options, never by path. Each table is stored as Parquet files
plus a manifest of active files, in a directory that PyArrow can access from every executor.
"""

import json
import re
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tierflow.schemas import GOLD_ORDERS
from tierflow.session import set_active_session
from tierflow.sources.warehouse import Warehouse

# Pickle the connector by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REPLACE_OPTION = "replaceWhere"
_FILES_PER_TASK = 32


def stand_in_warehouse(
    spark: SparkSession, account: str, name: str = GOLD_ORDERS, *, replaceable: bool
) -> Warehouse:
    """Return a fake warehouse for ``gold_orders`` in the ``account`` directory, tracked as ``name`` in the load log."""
    set_active_session(spark)
    spark.dataSource.register(FakeWarehouseDataSource)
    options = {"account": account, "table": GOLD_ORDERS}
    return Warehouse(
        FakeWarehouseDataSource.name(),
        options,
        name,
        _REPLACE_OPTION if replaceable else None,
    )


class FakeWarehouseDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "stand_in_warehouse"

    def schema(self) -> StructType:
        return StructType.fromJson(_Storage(self.options).contents()["schema"])

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(_Storage(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        replaced_days = (
            re.findall(r"\d{4}-\d\d-\d\d", self.options[_REPLACE_OPTION])
            if overwrite
            else []
        )
        return _Writer(_Storage(self.options), schema, replaced_days)


class _Storage:
    def __init__(self, options: Mapping[str, str]) -> None:
        self.files, self.folder = FileSystem.from_uri(
            f"{options['account']}/{options['table']}"
        )
        self._list = f"{self.folder}/contents.json"

    def contents(self) -> dict:
        """Read the manifest, which holds the table's ``schema`` and a ``files`` mapping of path to ingest date."""
        if self.files.get_file_info(self._list).type == FileType.NotFound:
            return {"files": {}}
        with self.files.open_input_stream(self._list) as stream:
            return json.loads(stream.read())

    def set_contents(self, manifest: dict) -> None:
        with self.files.open_output_stream(self._list) as stream:
            stream.write(json.dumps(manifest).encode())


@dataclass
class _Reader(DataSourceReader):
    storage: _Storage

    def partitions(self) -> list[InputPartition]:
        files = list(self.storage.contents()["files"])
        offsets = range(0, max(len(files), 1), _FILES_PER_TASK)
        return [
            InputPartition(files[offset : offset + _FILES_PER_TASK])
            for offset in offsets
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for path in partition.value:
            yield from pq.ParquetFile(
                path, filesystem=self.storage.files
            ).iter_batches()


@dataclass
class _CommitMessage(WriterCommitMessage):
    files: dict[str, str]


@dataclass
class _Writer(DataSourceArrowWriter):
    storage: _Storage
    schema: StructType
    replaced_days: list[str]

    def __post_init__(self) -> None:
        self.storage.files.create_dir(self.storage.folder)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _CommitMessage:
        files = {}
        for batch in iterator:
            for day in pc.unique(batch["ingest_date"]):
                path = f"{self.storage.folder}/{uuid4().hex}"
                rows = batch.filter(pc.equal(batch["ingest_date"], day))
                pq.write_table(pa.table(rows), path, filesystem=self.storage.files)
                files[path] = str(day)
        return _CommitMessage(files)

    def commit(self, messages: list[_CommitMessage]) -> None:
        files = {
            path: day
            for path, day in self.storage.contents()["files"].items()
            if day not in self.replaced_days
        }
        for message in messages:
            files |= message.files
        self.storage.set_contents({"schema": self.schema.jsonValue(), "files": files})
