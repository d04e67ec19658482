"""Incrementally written streaming tables whose write cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from binderlake.sources.store import StoredTable, TableStore

# Optional metadata columns for changes to a keyed table. The change with the highest sequence wins
# for each key; the sequence defaults to the batch number. If that change is a tombstone, the key is deleted.
SEQUENCE = "_sequence"
TOMBSTONE = "_removed"

# Compact parts into one whenever this many accumulate in the same compaction tier.
PARTS_PER_MERGE = 8


@dataclass(frozen=True)
class LiveTable:
    """An append-only table or, if ``key`` is set, a merge-on-read table that supports upserts and deletes.

    Each batch writes only its own changes, at most one per key, and readers select the latest. Parts
    are sorted by the ``layout`` columns, so scans that filter on them can skip files and pages.

    ``gather_by`` is a subset of the key columns whose groups always fit in one task. If set, changes are
    repartitioned by those columns alone, which colocates similar rows and improves compression.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    layout: tuple[str, ...] = ()
    gather_by: tuple[str, ...] = ()

    def changes(self, store: TableStore) -> DataFrame:
        """Return all stored changes, including superseded ones. Unlike :meth:`read`, this never needs a shuffle."""
        return store.load(self._stored(store))

    def read(
        self,
        store: TableStore,
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally restricted by ``row_filter``.

        The filter is applied before superseded changes are dropped, so if it keeps any change for a key, it
        must also keep the latest.
        """
        changes = (
            self.changes(store)
            if row_filter is None
            else row_filter(self.changes(store))
        )
        if not self.key:
            return changes
        latest = (
            self._latest(changes) if len(self._stored(store).parts) > 1 else changes
        )
        return latest.filter(~col(TOMBSTONE)).drop(SEQUENCE, TOMBSTONE)

    def write(self, store: TableStore, changes: DataFrame) -> StoredTable:
        """Write a batch of changes, compact if due, and return the updated table without publishing it."""
        batch_number = store.version + 1
        defaults = {SEQUENCE: lit(batch_number), TOMBSTONE: lit(False)}
        filled = changes.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in changes.columns
            }
        )
        table = self._stored(store)
        table += store.write(
            self.name, self._laid_out(filled.to(StructType.fromDDL(table.schema)))
        )
        if (num_parts := _count_parts_to_compact(batch_number)) == 1:
            return table
        recent = store.load(StoredTable(table.schema, table.parts[-num_parts:]))
        if self.layout:
            recent = recent.repartitionByRange(*self.layout)
        compacted = store.write(
            self.name, self._laid_out(self._latest(recent) if self.key else recent)
        )
        return StoredTable(table.schema, table.parts[:-num_parts]) + compacted

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.layout) if self.layout else df

    def _stored(self, store: TableStore) -> StoredTable:
        schema = (
            f"{self.schema}, {SEQUENCE} bigint, {TOMBSTONE} boolean"
            if self.key
            else self.schema
        )
        return store.tables.get(self.name, StoredTable(schema, []))

    def _latest(self, changes: DataFrame) -> DataFrame:
        values = struct(
            *(column for column in changes.columns if column not in self.key)
        )
        partitioned = (
            changes.repartition(*self.gather_by) if self.gather_by else changes
        )
        latest = partitioned.groupBy(*self.key).agg(
            max_by(values, SEQUENCE).alias("latest")
        )
        return latest.select(*self.key, "latest.*").select(changes.columns)


def _count_parts_to_compact(batch_number: int) -> int:
    """Return how many recent parts to compact. Tiered compaction rewrites each row only O(log(batches)) times."""
    num_parts = 1
    while batch_number % PARTS_PER_MERGE == 0:
        num_parts += PARTS_PER_MERGE - 1
        batch_number //= PARTS_PER_MERGE
    return num_parts
