"""A lake whose tables are registered in the catalog, so any SQL user can query them by name.

Each table is a permanent view in a namespace of the session's catalog. The view selects the live directories of an
external Parquet table and is redefined on every commit. Readers therefore need neither this library nor a refresh,
and never see replaced or uncommitted rows.
"""

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierflow.errors import TierflowError
from tierflow.functions.columns import sql_in_predicate, quoted, sql_text
from tierflow.schemas import build_schema
from tierflow.sources.catalog import ensure_table
from tierflow.sources.files import exists, qualify_path
from tierflow.sources.load_log import Load, LoadLog, LoadReport
from tierflow.sources.tables import METADATA_SCHEMA, Lake, Source, Table, mark_of


class NamedLake(Lake):
    """A lake at ``root`` that publishes each table as ``<namespace>.<table>``, starting with its next commit.

    ``<namespace>.<table>_by_load`` adds each row's ``load_id`` and is the view that downstream layers read. Commits
    made without the namespace do not update the views until :meth:`expose` is called.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str) -> None:
        super().__init__(spark, root)
        self.namespace = namespace
        self.shown: dict[str, set[tuple[str | None, str]]] = defaultdict(set)
        self.log = _CatalogSyncLog(self)
        location = qualify_path(spark, f"{self.root}/catalog")
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION {sql_text(location)}"
        )

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        *,
        partition_by: str | None = "ingest_date",
        location: str | None = None,
    ) -> Table:
        if location is not None:
            raise TierflowError(
                f"{name} can be given a name only if it lies under the root"
            )
        return super().table(name, schema, partition_by=partition_by)

    def full_name(self, name: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(name)}"

    def source(self, table: Table) -> Source:
        return _CatalogSource(self, table.name)

    def expose(self, table: Table) -> None:
        """Point a table's views at its latest version. This also repairs views left stale by a crash after a commit."""
        table_name, schema = table.name, table.schema()
        live_loads = [load for load in table.live_folders() if load.write_id]
        partition_columns = [*filter(None, [table.partition_by]), "write_id"]

        # Sessions cache table schemas, so each schema gets its own external table over the same files.
        external_table = self.full_name(
            f"{table_name}_files_{hashlib.sha256(schema.json().encode()).hexdigest()[:12]}"
        )
        storage_schema = build_schema(*schema, *METADATA_SCHEMA)
        ensure_table(
            self.spark,
            external_table,
            storage_schema,
            partition_by=partition_columns,
            location=qualify_path(self.spark, table.path),
        )
        partition_values = [
            [*filter(None, [load.partition]), load.write_id] for load in live_loads
        ]
        partition_specs = (
            ", ".join(
                f"{quoted(column)} = {sql_text(value)}"
                for column, value in zip(partition_columns, values)
            )
            for values in partition_values
        )
        if partition_values:
            self.spark.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(f'PARTITION ({spec})' for spec in partition_specs)}"
            )

        is_live = sql_in_predicate(
            table.mark_sql("write_id"),
            ("/".join(reversed(values)) for values in partition_values),
        )
        columns = list(map(quoted, schema.names))
        columns_with_load_id = [
            *(column for column in columns if column != "`load_id`"),
            "_load_id AS load_id",
        ]
        for view_name, view_columns in (
            (table_name, columns),
            (f"{table_name}_by_load", columns_with_load_id),
        ):
            ddl_command = (
                "ALTER"
                if self.spark.catalog.tableExists(self.full_name(view_name))
                else "CREATE"
            )
            query = f"SELECT {', '.join(view_columns)} FROM {external_table} WHERE {is_live}"
            self.spark.sql(f"{ddl_command} VIEW {self.full_name(view_name)} AS {query}")
        self.shown[table_name] = {
            (load.partition, load.write_id) for load in live_loads
        }


class _CatalogSyncLog(LoadLog):
    def __init__(self, lake: NamedLake) -> None:
        super().__init__(lake.spark, lake.log.path)
        self._lake = lake

    def commit(self, loads: Sequence[Load]) -> LoadReport:
        report = super().commit(loads)
        for table in map(
            self._lake.existing_table, {load.table_name for load in loads}
        ):
            # Warehouse targets also have log entries, but no data directory.
            if exists(self.spark, table.path):
                self._lake.expose(table)
        return report


@dataclass(frozen=True)
class _CatalogSource:
    lake: NamedLake
    name: str

    def read_loads(self, loads: Sequence[Load]) -> DataFrame:
        table = self.lake.existing_table(self.name)
        # Refresh a view that lags behind the log, or the missing loads would appear to be empty.
        if (
            not {(load.partition, load.write_id) for load in loads if load.write_id}
            <= self.lake.shown[self.name]
        ):
            self.lake.expose(table)
        df = self.lake.spark.table(self.lake.full_name(f"{self.name}_by_load"))
        if table.partition_by:
            df = df.filter(
                table.partition_value().isin({load.partition for load in loads})
            )
        return df.filter(
            sql_in_predicate(table.mark_sql("load_id"), map(mark_of, loads))
        )
