"""Read and write the warehouse tables in a JDBC database such as PostgreSQL.

Executors never write to a live table. They load a staging table in parallel and tag each row with its partition ID
and task attempt ID. Each attempt commits atomically, so if Spark retries a task that has already committed, the tags
identify the duplicate rows to exclude. The staged rows are then published in a single transaction.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass
from tempfile import TemporaryDirectory
from uuid import uuid4

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf, col, spark_partition_id
from pyspark.sql.types import StructType

from binderlake.schemas import WAREHOUSE_TABLES, columns_of, schema_of
from binderlake.session import require_settings, run_concurrently
from binderlake.sources.ddl import TableDefinitions, quoted
from binderlake.sources.shares import PartitionBound, deal_evenly, range_conditions

CONNECTION_SETTINGS = ("url", "user", "password")

# Maximum number of rows per write batch.
BATCH_ROWS = 200_000

# Sampling this many rows per range keeps range sizes within about 10% of each other.
_SAMPLES_PER_RANGE = 100

# Numeric type codes from java.sql.Types. Literals of these types are not quoted.
_NUMERIC_TYPES = {-6, -5, 2, 3, 4, 5, 6, 7, 8}

_PART, _ATTEMPT = "sent_part", "sent_attempt"


@dataclass(frozen=True)
class _StagedWrite:
    """A loaded staging table, the accepted task attempt for each partition, and the accepted row count."""

    table: str
    attempts: list[int]
    rows: int

    @property
    def is_accepted(self) -> str:
        return (
            f'"{_ATTEMPT}" IN ({", ".join(map(str, self.attempts))})'
            if self.attempts
            else "1 = 0"
        )


class Database:
    """A database that executors read and write in parallel. Column names are quoted and lower-case.

    ``options`` are passed to Spark's JDBC source. ``numPartitions`` sets the number of connections, and therefore
    the number of tasks that read or write a table. The database must support transactional DDL.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str | None,
        user: str | None,
        password: str | None,
        **options: str,
    ):
        connection_options = dict(zip(CONNECTION_SETTINGS, (url, user, password)))
        require_settings(**connection_options)
        self.spark = spark
        self._spark_sql = spark._jvm.org.apache.spark.sql
        self._dialect = self._spark_sql.jdbc.JdbcDialects.get(url)
        self._definitions = TableDefinitions(url)
        self._options = {
            "numPartitions": "16",
            "fetchsize": "10000",
            **options,
            **connection_options,
        }
        self._connections = int(self._options["numPartitions"])
        self._table_ranges: dict[str, list[str]] = {}

    @classmethod
    def from_settings(cls, spark: SparkSession, **options: str) -> Database:
        """Connect using ``spark.binderlake.jdbc.{url,user,password}``, falling back to ``BINDERLAKE_JDBC_*`` env vars."""
        return cls(spark, *_connection_settings(spark), **options)

    def __contains__(self, table: str) -> bool:
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table. Warehouse tables are cast to their declared schema and range-partitioned by card and date."""
        if table not in WAREHOUSE_TABLES:
            return self._read(table)
        if table not in self._table_ranges:
            partition_columns = [
                column
                for column in ("card_id", "date", "price")
                if column in columns_of(table)
            ]
            self._table_ranges[table] = self._ranges(table, partition_columns)
        df = self._read(table, self._table_ranges[table])
        schema = StructType.fromDDL(schema_of(table))
        return df.select(
            *(
                col(field.name).cast(field.dataType).alias(field.name)
                for field in schema
            )
        )

    def query(self, sql: str, split_by: str | Sequence[str] | None = None) -> DataFrame:
        """Push a query down to the database and return its result.

        A single task reads the result unless ``split_by`` names sortable result columns to range-partition by. Each
        connection then runs the query for one range, so the query must be deterministic. Ranges are roughly equal
        in size, with later columns breaking ties (including nulls) in earlier ones.
        """
        subquery = f"({sql}) query_result"
        partition_columns = [split_by] if isinstance(split_by, str) else split_by
        return self._read(
            subquery, self._ranges(subquery, partition_columns) if split_by else None
        )

    def count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return self._numbers(f"SELECT COUNT(*) FROM {table}")[0][0]

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def create(self, table: str) -> None:
        """Create a warehouse table with its keys and constraints if it does not exist."""
        if table not in self:
            ddl = self._definitions
            key_statements = [*ddl.primary_key(table, table), *ddl.foreign_key(table)]
            self.execute(
                f"CREATE TABLE {table} ({ddl.warehouse_columns(table)})",
                *key_statements,
            )

    def append(
        self,
        df: DataFrame,
        table: str,
        batch_size: int = BATCH_ROWS,
        also: Sequence[str] = (),
    ) -> int:
        """Append rows atomically, in the same transaction as the statements in ``also``. Return the appended count."""
        self.create(table)
        with self._new_table(self._definitions.plain_columns(df)) as staging:
            staged = self._deliver(df, staging, batch_size)
            columns = quoted(df.columns)
            self.execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging} WHERE {staged.is_accepted}",
                *also,
            )
        self._table_ranges.pop(table, None)
        return staged.rows

    def replace_warehouse(
        self,
        tables: Mapping[str, DataFrame],
        batch_size: int = BATCH_ROWS,
        also: Sequence[str] = (),
        *,
        enforce: bool = True,
    ) -> dict[str, int]:
        """Atomically replace the four warehouse tables and return the row counts.

        Staging tables are loaded concurrently. A single transaction then drops the old tables, renames the staging
        tables and adds their foreign keys, so no rows are copied and readers never see a partial load. A constraint
        violation leaves the old tables intact. With ``enforce=False``, no keys or constraints are created.

        Tables named in ``also``, such as the quarantine tables, are replaced in the same transaction. They have
        no keys or constraints, and their array columns are stored as strings.
        """
        ddl = self._definitions
        constrained_tables = WAREHOUSE_TABLES if enforce else ()
        dfs = {name: tables[name].select(columns_of(name)) for name in WAREHOUSE_TABLES}
        dfs |= {name: _arrays_to_strings(tables[name]) for name in also}
        column_defs = {name: ddl.plain_columns(dfs[name]) for name in dfs}
        column_defs |= {
            name: ddl.warehouse_columns(name) for name in constrained_tables
        }
        with ExitStack() as stack:
            staging = {
                name: stack.enter_context(self._new_table(column_defs[name]))
                for name in dfs
            }
            writes = run_concurrently(
                self.spark,
                lambda name: self._deliver(dfs[name], staging[name], batch_size),
                dfs,
            )
            for name in dfs:
                self._seal(writes[name])
            self.execute(
                *(
                    sql
                    for name in constrained_tables
                    for sql in ddl.primary_key(name, staging[name])
                )
            )
            self.execute(
                *(f"DROP TABLE {name}" for name in reversed(dfs) if name in self),
                *(ddl.rename(staging[name], name) for name in dfs),
                *(sql for name in constrained_tables for sql in ddl.foreign_key(name)),
            )
        self._table_ranges.clear()
        return {name: writes[name].rows for name in dfs}

    def _read(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self._options["url"], table, predicates=predicates, properties=self._options
        )

    def _ranges(self, table: str, partition_columns: Sequence[str]) -> list[str]:
        """Build one range predicate per connection, from a sample whose size depends only on the connection count."""
        columns = [
            self._dialect.quoteIdentifier(column) for column in partition_columns
        ]
        sample = []
        if self._connections > 1 and (row_count := self.count(table)):
            fraction = _SAMPLES_PER_RANGE * self._connections / row_count
            select_list = ", ".join(columns)
            order_by = ", ".join(f"{column} NULLS LAST" for column in columns)
            sample = self._literals(
                f"SELECT {select_list} FROM {table} WHERE RANDOM() < {fraction:E} ORDER BY {order_by}"
            )
        return range_conditions(columns, sample, self._connections)

    @contextmanager
    def _new_table(self, column_defs: str) -> Iterator[str]:
        """Create a staging table with the given columns plus the tag columns. Drop it on exit unless it was renamed."""
        table = f"staging_{uuid4().hex}"
        self.execute(
            f'CREATE TABLE {table} ({column_defs}, "{_PART}" INT, "{_ATTEMPT}" BIGINT)'
        )
        try:
            yield table
        finally:
            if table in self:
                self.execute(f"DROP TABLE {table}")

    def _deliver(self, df: DataFrame, table: str, batch_size: int) -> _StagedWrite:
        """Write rows to a staging table and accept the latest committed task attempt for each partition."""
        self._send(df, table, batch_size)
        tags = quoted([_PART, _ATTEMPT])
        attempt_counts = self._numbers(
            f"SELECT {tags}, COUNT(*) FROM {table} GROUP BY {tags} ORDER BY {tags}"
        )
        accepted = dict(
            {
                partition_id: (attempt_id, count)
                for partition_id, attempt_id, count in attempt_counts
            }.values()
        )
        return _StagedWrite(table, list(accepted), sum(accepted.values()))

    def _send(self, df: DataFrame, table: str, batch_size: int) -> None:
        def get_attempt_ids(partition_ids: pa.Array) -> pa.Array:
            return pa.repeat(TaskContext.get().taskAttemptId(), len(partition_ids))

        tagged = deal_evenly(df, self._connections).withColumn(
            _PART, spark_partition_id()
        )
        tagged = tagged.withColumn(
            _ATTEMPT, arrow_udf(get_attempt_ids, "bigint").asNondeterministic()(_PART)
        )
        options = self._options | {
            "dbtable": table,
            "batchsize": batch_size,
            "isolationLevel": "READ_COMMITTED",
        }
        tagged.write.format("jdbc").options(**options).mode("append").save()

    def _seal(self, staged: _StagedWrite) -> None:
        """Delete rows from superseded attempts and drop the tag columns, so zombie tasks can no longer insert."""
        self.execute(
            f"LOCK TABLE {staged.table} IN EXCLUSIVE MODE",
            f"DELETE FROM {staged.table} WHERE NOT ({staged.is_accepted})",
            *(
                f'ALTER TABLE {staged.table} DROP COLUMN "{column}"'
                for column in (_ATTEMPT, _PART)
            ),
        )

    def _numbers(self, sql: str) -> list[list[int]]:
        """Fetch a small query result as rows of integers."""
        return [list(map(int, row)) for row in self._literals(sql)]

    def _literals(self, sql: str) -> list[PartitionBound]:
        """Fetch a small query result as database-formatted SQL literals, independent of the session time zone."""

        def to_sql_literal(text: str | None, sql_type: int) -> str | None:
            return (
                text
                if text is None or sql_type in _NUMERIC_TYPES
                else self._dialect.compileValue(text)
            )

        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(sql)
            rows = []
            metadata = result_set.getMetaData()
            sql_types = {
                i: metadata.getColumnType(i)
                for i in range(1, metadata.getColumnCount() + 1)
            }
            while result_set.next():
                rows.append(
                    tuple(
                        to_sql_literal(result_set.getString(i), sql_type)
                        for i, sql_type in sql_types.items()
                    )
                )
            return rows

    @contextmanager
    def _transaction(self) -> Iterator:
        # Spark's connection factory also finds JDBC drivers that were added with --jars or --packages.
        settings = self.spark._jvm.PythonUtils.toScalaMap(
            self._options | {"dbtable": "card"}
        )
        options = self._spark_sql.execution.datasources.jdbc.JDBCOptions(settings)
        connection = self._dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def has_connection_settings(spark: SparkSession) -> bool:
    """Return whether any setting used by :meth:`Database.from_settings` is configured."""
    return any(_connection_settings(spark))


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an empty Derby database in the driver JVM for the duration of a ``with`` block.

    It needs no server, but other processes cannot access it, so it is only suitable for trial runs in local mode.
    """
    if not spark._jsc.sc().isLocal():
        raise ValueError(
            f"Executors cannot reach an embedded database. Set {', '.join(CONNECTION_SETTINGS)}."
        )
    # Prevent Derby from creating a log file in the working directory.
    system = spark._jvm.java.lang.System
    system.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    with TemporaryDirectory(prefix="binderlake-") as temp_dir:
        url = f"jdbc:derby:{temp_dir}/warehouse"
        try:
            yield Database(
                spark, f"{url};create=true", "app", uuid4().hex, numPartitions="4"
            )
        finally:
            # Derby reports a successful shutdown as an error.
            with suppress(Py4JJavaError):
                spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")


def _connection_settings(spark: SparkSession) -> list[str | None]:
    return [
        spark.conf.get(f"spark.binderlake.jdbc.{setting}", None)
        or os.environ.get(f"BINDERLAKE_JDBC_{setting.upper()}")
        for setting in CONNECTION_SETTINGS
    ]


def _arrays_to_strings(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: array_join(name, ", ")
            for name, dtype in df.dtypes
            if dtype.startswith("array")
        }
    )
