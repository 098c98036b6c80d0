"""Tables kept current batch by batch, whether a stream or a job brings the records.

Everything that a batch reads is fixed by its number: its own records, and the
tables as the batches before it left them. So a batch that runs again after a
failure writes the same rows over its own. The tables are stores (see
:mod:`tributary.sources.store`) in one folder. A batch writes only the rows that
it adds or changes. Next to them, ``offsets`` holds the ranges of log offsets
that have been applied. By those, records that are delivered again later are left
out, at the cost of a few ranges instead of a row for each record.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tributary.operators import ranges
from tributary.session import materialize, temporary_tables
from tributary.sources import store

OFFSETS, RANGES = "offsets", "ranges"


@dataclass(frozen=True)
class Table:
    """A kept table: its columns, its key (None if rows are only ever added), and the rows of a batch.

    ``deleted`` names a column whose null marks a key as deleted.
    """
    schema: str
    key: str | None
    rows: Callable[[Batch], DataFrame]
    deleted: str | None = None


class Batch:
    """What the tables of one batch are computed from."""

    def __init__(self, spark: SparkSession, folder: str, number: int, tables: dict[str, Table], fresh: DataFrame):
        self.spark, self.folder, self.number, self.tables = spark, folder, number, tables
        #: The records that no earlier batch has applied. Copies within the batch are still there.
        self.fresh = fresh

    def before(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """A table as the batches before left it, deleted keys included; with ``keys``, only their rows."""
        table = self.tables[name]
        return store.current(self.spark, f"{self.folder}/{name}", [table.key], StructType.fromDDL(table.schema),
                             upto=self.number - 1, only=keys)

    def written(self, name: str) -> DataFrame:
        """This batch's rows of a table that comes earlier in the order."""
        return store.read_batch(self.spark, f"{self.folder}/{name}", self.number)


def read_kept(spark: SparkSession, folder: str, name: str, table: Table) -> DataFrame:
    """The rows of a kept table: the newest for each key, or all that were added."""
    schema = StructType.fromDDL(table.schema)
    if table.key is None:
        return store.committed_changes(spark, f"{folder}/{name}", schema).drop("batch_id")
    return store.current(spark, f"{folder}/{name}", [table.key], schema, deleted=table.deleted)


def apply_batch(records: DataFrame, folder: str, tables: dict[str, Table], number: int | None = None,
                compact_every: int | None = None) -> None:
    """Write every table's rows for a batch of records, in the order given.

    Without a ``number``, the batch follows the last one, and one without new
    records changes nothing. Every ``compact_every`` batches, keyed tables are
    compacted, so that looking up keys reads one snapshot and the batches since.
    """
    spark, offsets = records.sparkSession, f"{folder}/{OFFSETS}"
    with temporary_tables(spark):
        last = store.latest_version(spark, offsets, at_most=number)
        applied = store.read_version(spark, offsets, last, RANGES)
        if applied is None:
            applied = spark.createDataFrame([], ranges.RANGES)
        fresh = materialize(ranges.outside(records, applied))
        if number is None:
            if fresh.isEmpty():
                return
            number = last
        batch = Batch(spark, folder, number, tables, fresh)
        for name, table in tables.items():
            store.write_batch(table.rows(batch), f"{folder}/{name}", number)
        # Versions count from 1: the one after batch n is n + 1.
        store.write_version_part(ranges.with_offsets_of(applied, fresh), offsets, number + 1, RANGES)
        store.commit_version(spark, offsets, number + 1)
        if compact_every and number % compact_every == compact_every - 1:
            for name, table in tables.items():
                if table.key:
                    store.compact(spark, f"{folder}/{name}", [table.key], StructType.fromDDL(table.schema))
