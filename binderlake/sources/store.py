"""A versioned store of Parquet tables with atomic multi-table commits.

Data is only ever written to new subfolders. A small numbered JSON manifest lists the subfolders that
make up each table, and writing the next manifest publishes all changes atomically. A job that fails
before then leaves no changes visible to readers.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from binderlake.session import require_settings, run_concurrently
from binderlake.sources.folders import Folder
from binderlake.sources.literals import literal_table
from binderlake.sources.scratch import scratch_path

VERSIONS_FOLDER = "_versions"
_DATA_FOLDER = "data"
_MONTH_COLUMN = "month"


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and the subfolders of the store that hold its rows."""

    schema: str
    parts: list[str]

    def __add__(self, other: StoredTable) -> StoredTable:
        return StoredTable(self.schema, self.parts + other.parts)

    def split_months(
        self, predicate: Callable[[date], bool]
    ) -> tuple[StoredTable, StoredTable]:
        """Split the table into the parts that may contain a matching month and the remaining parts.

        ``predicate`` receives the first day of each month.
        """

        def may_match(part: str) -> bool:
            _, partition_prefix, month = part.rpartition(f"/{_MONTH_COLUMN}=")
            return not partition_prefix or predicate(date.fromisoformat(month))

        matching_parts = [part for part in self.parts if may_match(part)]
        remaining_parts = [part for part in self.parts if not may_match(part)]
        return StoredTable(self.schema, matching_parts), StoredTable(
            self.schema, remaining_parts
        )


class TableStore:
    """A snapshot of a store's latest published version, taken when it is opened.

    All tables read through one instance belong to the same version. ``notes`` is small JSON metadata
    published with the tables; jobs use it to track progress. A store supports one writer at a time:
    publishing on top of a stale version raises ``FileExistsError``.
    """

    def __init__(self, spark: SparkSession, root: str):
        require_settings(target=root)
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.version = 0
        self.tables: dict[str, StoredTable] = {}
        self.notes: dict = {}
        self._versions = Folder(spark, f"{self.root}/{VERSIONS_FOLDER}")
        if latest := self._versions.last_name("*.json"):
            manifest = json.loads(self._versions.read_text(latest))
            self.version = manifest["version"]
            self.notes = manifest["notes"]
            self.tables = {
                name: StoredTable(**table) for name, table in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"No table {name!r} is published in {self.root}")
        return self.load(self.tables[name])

    def load(self, table: StoredTable) -> DataFrame:
        """Read a stored table, whether or not it has been published."""
        if not table.parts:
            return literal_table(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *(f"{self.root}/{part}" for part in table.parts)
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        month_of: str | None = None,
        **options: object,
    ) -> StoredTable:
        """Write ``df`` to a new subfolder without publishing it.

        With ``month_of``, the output is partitioned by the month of that date column, one part per month,
        so that a later job can replace some months and leave the others untouched.
        """
        part = f"{_DATA_FOLDER}/{name}-{uuid4().hex}"
        path = f"{self.root}/{part}"
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        if month_of is None:
            df.write.options(**options).parquet(path)
            return StoredTable(schema, [part])
        writer = df.withColumn(
            _MONTH_COLUMN, trunc(month_of, "month")
        ).write.partitionBy(_MONTH_COLUMN)
        writer.options(**options).parquet(path)
        return StoredTable(
            schema,
            [
                f"{part}/{month}"
                for month in Folder(self.spark, path).names(f"{_MONTH_COLUMN}=*")
            ],
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, StoredTable]:
        """Write several tables concurrently without publishing them."""
        return run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def extended(self, name: str, increment: StoredTable) -> StoredTable:
        """Return the published table with ``increment`` appended, or just ``increment`` if there is none."""
        return self.tables[name] + increment if name in self else increment

    def publish(self, tables: Mapping[str, StoredTable], **notes: object) -> None:
        """Atomically replace the given tables and notes, leaving all others unchanged."""
        version = self.version + 1
        tables = {**self.tables, **tables}
        notes = self.notes | notes
        manifest = {"version": version, "tables": tables, "notes": notes}
        manifest_json = json.dumps(manifest, default=asdict, indent=1)
        self._versions.add_text(f"{version:012d}.json", manifest_json)
        self.version, self.tables, self.notes = (
            version,
            tables,
            json.loads(manifest_json)["notes"],
        )

    def unused_folders(self) -> list[str]:
        """List the subfolders this version does not reference, left by earlier versions and interrupted jobs.

        The library never deletes them. A retention job may do so while no writer or older-version reader is active.
        """
        referenced = {
            part.split("/")[1] for table in self.tables.values() for part in table.parts
        }
        data = Folder(self.spark, f"{self.root}/{_DATA_FOLDER}")
        notes_json = json.dumps(self.notes)
        return [
            f"{data.path}/{name}"
            for name in data.names()
            if name not in referenced and name not in notes_json
        ]


def open_target(spark: SparkSession, target: str | None, purpose: str) -> TableStore:
    """Open the store at ``target``, or a new one in scratch space for a dry run if ``target`` is None."""
    return TableStore(spark, scratch_path(spark, purpose) if target is None else target)


def publish_table(df: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Replace one table in a store and read it back."""
    store = open_target(df.sparkSession, target, name)
    store.publish({name: store.write(name, df)})
    return store[name]
