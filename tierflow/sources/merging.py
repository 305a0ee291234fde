"""Copy-on-write upserts and deletes by key: affected partitions are rewritten to drop old rows and add new ones."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.columns import named
from tierflow.operators.bounded import collect_bounded, distinct_values
from tierflow.operators.skew import get_latest_per_key
from tierflow.operators.versions import Version
from tierflow.session import is_broadcastable
from tierflow.sources.load_log import Load, LoadReport
from tierflow.sources.scratch import cached
from tierflow.sources.tables import Table

DELETED_COLUMN = "is_deleted"

RowTransform = Callable[[DataFrame], DataFrame]


def stage_upsert(table: Table, df: DataFrame, key_columns: Sequence[str]) -> list[Load]:
    """Stage an upsert of ``df`` on ``key_columns``, which must determine the partition."""
    partitions = (
        distinct_values(df, table.partition_by, "partitions")
        if table.partition_by
        else [None]
    )
    return _stage_rewrite(table, partitions, without=df.select(*key_columns), adding=df)


@dataclass(frozen=True)
class MergedTable:
    """A regular ``table``, partitioned by ingest date, holding the rows of the latest ``version`` of each ``key``.

    Merges are idempotent and order-independent. To guarantee this, a deleted key keeps a tombstone: one row with its
    version but no payload, flagged ``is_deleted``, which a late-arriving older change cannot overwrite.
    """

    table: Table
    key: str
    version: str

    def read(self, as_of: Version = None) -> DataFrame:
        """Read the table, excluding tombstones."""
        return (
            self.table.read(as_of).filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        )

    def merge(
        self,
        changes_df: DataFrame,
        transform: RowTransform,
        *,
        one_per_key: bool = False,
    ) -> LoadReport:
        """Apply ``changes_df`` and commit its inserts, updates and deletes as one version."""
        return self.table.log.commit(
            self.stage_merge(changes_df, transform, one_per_key=one_per_key)
        )

    def stage_merge(
        self,
        changes_df: DataFrame,
        transform: RowTransform,
        *,
        one_per_key: bool = False,
    ) -> list[Load]:
        """Stage changes newer than the stored rows. Set ``one_per_key`` if already deduplicated to the latest per key.

        ``transform`` maps each change to zero or more rows with the same key and version. Zero rows deletes the key,
        which takes a second pass and a join to detect. Output with an ``is_deleted`` column avoids both: every change
        must then produce a row, and a delete exactly one, with the flag set to true.
        """
        newer_df = self.newer(changes_df, one_per_key=one_per_key)
        updates_df = transform(newer_df)
        should_cache = (
            self.table.version() is not None or DELETED_COLUMN not in updates_df.columns
        )
        with cached(newer_df) if should_cache else nullcontext():
            return self.stage_newer(newer_df, updates_df)

    def reads_once(self, changes_df: DataFrame) -> bool:
        """Return whether a merge scans ``changes_df`` only once.

        A second scan for the keys only pays off if they can be broadcast to filter the table before the shuffle.
        """
        return self.table.version() is None or not is_broadcastable(
            changes_df.select(self.key).distinct()
        )

    def newer(
        self, changes_df: DataFrame, *previous_columns: str, one_per_key: bool = False
    ) -> DataFrame:
        """Return the latest change for each key, if the key is new or the change is newer than the stored version.

        Adds a ``previous`` struct with the stored version, ingest date and ``previous_columns``.
        """
        latest_df = (
            changes_df
            if one_per_key
            else get_latest_per_key(changes_df, [self.key], self.version)
        )
        previous = F.struct(self.version, "ingest_date", *previous_columns).alias(
            "previous"
        )
        if self.table.version() is None:
            return latest_df.withColumn("previous", F.when(F.lit(False), previous))
        existing_df = self.table.read()
        if not self.reads_once(changes_df):
            existing_df = existing_df.join(
                changes_df.select(self.key).distinct(), self.key, "left_semi"
            )
        # Deduplicate to one arbitrary row per key. A window reuses the join's sort and builds no hash table.
        is_first = (
            F.lag(self.key)
            .over(Window.partitionBy(self.key).orderBy(self.key))
            .isNull()
        )
        existing_df = existing_df.withColumn("_is_first", is_first).filter("_is_first")
        is_newer = F.col("previous").isNull() | (
            F.col(self.version) > F.col("previous")[self.version]
        )
        return latest_df.join(
            existing_df.select(self.key, previous), self.key, "left"
        ).filter(is_newer)

    def stage_newer(self, newer_df: DataFrame, updates_df: DataFrame) -> list[Load]:
        """Stage ``updates_df`` to replace the stored rows for the keys returned by :meth:`newer`."""
        ingest_dates = []
        if self.table.version() is not None:
            if not (
                date_rows := collect_bounded(
                    newer_df.select("previous.ingest_date").distinct(), "days"
                )
            ):
                return []
            ingest_dates = [ingest_date for (ingest_date,) in date_rows if ingest_date]
        replaced_keys_df = newer_df.filter(F.col("previous").isNotNull()).select(
            self.key
        )
        return _stage_rewrite(
            self.table,
            ingest_dates,
            replaced_keys_df,
            self._with_deletions(newer_df, updates_df),
        )

    def _with_deletions(self, newer_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return ``updates_df`` with one tombstone per deleted key, holding only its key, version and ingest date."""
        tombstone_columns = [self.key, self.version, "ingest_date"]
        if DELETED_COLUMN in updates_df.columns:
            payload_columns = updates_df.drop(
                *tombstone_columns, DELETED_COLUMN
            ).columns
            return updates_df.withColumns(
                {
                    name: F.when(~F.col(DELETED_COLUMN), named(name))
                    for name in payload_columns
                }
            )
        tombstones_df = newer_df.select(*tombstone_columns).join(
            updates_df.select(self.key), self.key, "left_anti"
        )
        upserts_df = updates_df.withColumn(DELETED_COLUMN, F.lit(False))
        return upserts_df.unionByName(
            tombstones_df.withColumn(DELETED_COLUMN, F.lit(True)),
            allowMissingColumns=True,
        )


def _stage_rewrite(
    table: Table, partitions: Sequence, without: DataFrame, adding: DataFrame
) -> list[Load]:
    """Stage one load that drops the keys in ``without`` from ``partitions`` and writes ``adding`` to any partition."""
    if partitions and table.version() is not None:
        unchanged_df = table.read(partitions=partitions).join(
            without, without.columns, "left_anti"
        )
        adding = unchanged_df.unionByName(adding)
    return table.stage(table.regroup(adding), replacing=partitions)
