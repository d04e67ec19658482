"""Look up tables by name across storage backends."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from os import PathLike
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from binderlake.schemas import DUMP_TABLES, WAREHOUSE_TABLES, schema_of
from binderlake.sources.database import BATCH_ROWS, Database
from binderlake.sources.dumps import json_folders, read_documents, read_dumps
from binderlake.sources.folders import Folder
from binderlake.sources.store import VERSIONS_FOLDER, TableStore


class Tables(Protocol):
    """A mapping of names to tables: a data folder, table store, database, namespace or dict of DataFrames."""

    def __contains__(self, name: str) -> bool: ...

    def __getitem__(self, name: str) -> DataFrame: ...


Source = str | PathLike | Tables


class DataFolder:
    """A folder with one ``<table>.parquet`` per table. A dump may be a subfolder of JSON files or records."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self._spark = spark
        self._folder = folder

    def __contains__(self, name: str) -> bool:
        return self._folder.has(f"{name}.parquet") or self._is_json_folder(name)

    def __getitem__(self, name: str) -> DataFrame:
        path = f"{self._folder.path}/{name}"
        if name in DUMP_TABLES:
            return read_documents(
                self._spark, path if self._is_json_folder(name) else f"{path}.parquet"
            )
        return self._spark.read.schema(schema_of(name)).parquet(f"{path}.parquet")

    def _is_json_folder(self, name: str) -> bool:
        return name in DUMP_TABLES and self._folder.has(name)


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a source to its tables. A path may point to a data folder or a table store."""
    if not isinstance(source, str | PathLike):
        return source
    folder = Folder(spark, str(source))
    return (
        TableStore(spark, folder.path)
        if folder.has(VERSIONS_FOLDER)
        else DataFolder(spark, folder)
    )


def override_tables(tables: Tables, **overrides: DataFrame) -> Tables:
    """Return a view of ``tables`` with the given tables replaced or added."""
    return ChainMap(overrides, tables)


def read_table(
    spark: SparkSession,
    source: Source,
    table: str | None = None,
    query: str | None = None,
    split_by: str | Sequence[str] | None = None,
) -> DataFrame:
    """Read a table by name, or run a SQL query over the warehouse tables.

    For a database source, the query is pushed down to the database. To read a large result in parallel, pass one
    or more of its columns as ``split_by``. Other sources do not need ``split_by``.
    """
    if (table is None) == (query is None):
        raise ValueError("Give either a table or a query.")
    tables = open_tables(spark, source)
    if table is not None:
        return tables[table]
    if isinstance(tables, Database):
        return tables.query(query, split_by)
    # CTEs scope the table names to this query; temp views would leak into the session.
    dfs_by_name = {name: tables[name] for name in WAREHOUSE_TABLES if name in tables}
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in dfs_by_name)
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)", **dfs_by_name)


@contextmanager
def open_json_dumps(
    spark: SparkSession, source: Source, *dumps: str
) -> Iterator[list[DataFrame]]:
    """Yield a DataFrame of documents for each named dump, valid only inside the ``with`` block.

    Dumps in a data folder are read from JSON files, the format in which they are delivered.
    """
    if isinstance(source, str | PathLike):
        with json_folders(spark, str(source), *dumps) as folders:
            yield read_dumps(spark, *folders)
    else:
        yield [source[dump] for dump in dumps]


def append_table(
    df: DataFrame,
    target: TableStore | Database,
    table: str,
    batch_rows: int = BATCH_ROWS,
) -> int:
    """Atomically append rows to a table in chunks of at most ``batch_rows``, and return the row count."""
    if isinstance(target, Database):
        return target.append(df, table, batch_rows)
    appended = target.write(table, df, maxRecordsPerFile=batch_rows)
    target.publish({table: target.extended(table, appended)})
    return target.load(appended).count()
