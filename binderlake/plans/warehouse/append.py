"""Resumable appends of a large table to a store or database in bounded batches."""

from __future__ import annotations

import logging
import math
from itertools import islice
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, md5, struct, xxhash64

from binderlake.sources.database import BATCH_ROWS, Database
from binderlake.sources.scratch import shared_folder
from binderlake.sources.store import StoredTable, TableStore, open_target
from binderlake.sources.tables import Source, read_table

logger = logging.getLogger(__name__)

# Maximum number of commits, each covering a group (wave) of batches. Larger jobs put more batches in each commit.
_MAX_WAVES = 100

DAILY_TOTALS_QUERY = """
    SELECT date,
           count(*) AS row_count,
           count(DISTINCT card_id) AS cards,
           sum(price) AS price_total,
           count_if(printings IS NULL) AS null_printings,
           count_if(printings = '') AS empty_printings
    FROM card_price
    GROUP BY date
"""


class AppendProgress(NamedTuple):
    """Number of batches and rows that a job has committed to the target."""

    batches: int = 0
    rows: int = 0


class _StoreAppender:
    """Appends to a table store, publishing a job's progress atomically with its rows."""

    def __init__(self, store: TableStore, table: str, schema: str, job: str):
        self._store = store
        self._table = table
        self._note = f"append_{job}"
        if table not in store:
            store.publish({table: StoredTable(schema, [])})

    def progress(self) -> AppendProgress:
        return AppendProgress(*self._store.notes.get(self._note, ()))

    def append(self, df: DataFrame, batch_rows: int, progress: AppendProgress) -> None:
        written = self._store.write(self._table, df, maxRecordsPerFile=batch_rows)
        self._store.publish(
            {self._table: self._store.extended(self._table, written)},
            **{self._note: progress},
        )


class _DatabaseAppender:
    """Appends to a database, recording a job's progress in the same transaction as its rows."""

    _LOG = "append_progress"

    def __init__(self, database: Database, table: str, job: str):
        self._database = database
        self._table = table
        self._job = job
        database.create(table)
        if self._LOG not in database:
            columns = '"job" CHAR(32), "batches" BIGINT, "rows" BIGINT, PRIMARY KEY ("job", "batches")'
            database.execute(f"CREATE TABLE {self._LOG} ({columns})")

    def progress(self) -> AppendProgress:
        job_log = self._database[self._LOG].filter(col("job") == self._job)
        return AppendProgress(
            *job_log.agg(F.max(struct(*AppendProgress._fields))).first()[0] or ()
        )

    def append(self, df: DataFrame, batch_rows: int, progress: AppendProgress) -> None:
        progress_sql = f"INSERT INTO {self._LOG} VALUES ('{self._job}', {progress.batches}, {progress.rows})"
        self._database.append(df, self._table, batch_rows, also=[progress_sql])


def append_in_batches(
    df: DataFrame,
    target: TableStore | Database,
    table: str,
    work_dir: str,
    *,
    batch_rows: int = BATCH_ROWS,
    max_batches: int | None = None,
    job: str | None = None,
) -> AppendProgress:
    """Append rows in batches of at most ``batch_rows``, stopping after ``max_batches`` if given.

    Rows are first staged as files in ``work_dir``, which keeps batch assignment stable even for duplicate
    rows. Batches are then committed in groups no smaller than the cluster's default parallelism. Calling again
    with the same ``work_dir`` resumes the job after the last batch committed to the target.

    ``job`` identifies the job in the target. It can have up to 32 characters and defaults to a random id.
    """
    spark = df.sparkSession
    staging = TableStore(spark, work_dir)
    job = staging.notes.get("job") or job or uuid4().hex
    if isinstance(target, Database):
        appender = _DatabaseAppender(target, table, job)
    else:
        appender = _StoreAppender(target, table, df.schema.toNullable().toDDL(), job)

    progress = appender.progress()
    if not staging.version:
        if progress.batches and progress.rows == df.count():
            return progress
        if progress.batches:
            raise FileNotFoundError(
                f"The target holds a part of job {job}, but its batches are not in {work_dir}."
            )
        _stage_batches(df, staging, batch_rows, job)
    batches = staging.tables["batches"]
    group_size = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(staging.notes["total_batches"] / _MAX_WAVES),
    )
    pending = islice(
        islice(
            staging["sizes"].orderBy("file").toLocalIterator(), progress.batches, None
        ),
        max_batches,
    )
    while group := list(islice(pending, group_size)):
        files = [f"{batches.parts[0]}/{batch.file}" for batch in group]
        progress = AppendProgress(
            progress.batches + len(group),
            progress.rows + sum(batch.rows for batch in group),
        )
        appender.append(
            staging.load(StoredTable(batches.schema, files)), batch_rows, progress
        )
        logger.info(
            "Appended %d of %d rows to %s",
            progress.rows,
            staging.notes["total_rows"],
            table,
        )
    return progress


def append_price_batches(
    spark: SparkSession, source: Source, target: str | Database | None = None
) -> DataFrame:
    """Copy ``card_price`` to a folder or database, stopping after the first batch and then resuming.

    The job id is a hash of the table's content. Batches are staged under that id in ``_appends``, inside the
    target or, for a database, the shared folder. The copy is therefore idempotent: rerunning with the same target
    resumes a failed job and adds nothing to a finished one. Returns the target's daily totals for reconciliation
    with the source.
    """
    prices = read_table(spark, source, "card_price")
    destination = (
        target
        if isinstance(target, Database)
        else open_target(spark, target, "appended")
    )
    fingerprint = concat_ws(
        " ", count("*"), F.sum(xxhash64(*prices.columns).cast("decimal(28,0)"))
    )
    row_count, job = prices.agg(count("*"), md5(fingerprint)).first()
    work_dir = f"{shared_folder(spark) if destination is target else destination.root}/_appends/{job}"
    options = {"batch_rows": min(BATCH_ROWS, max(row_count // 2, 1)), "job": job}
    append_in_batches(
        prices, destination, "card_price", work_dir, max_batches=1, **options
    )
    if isinstance(destination, TableStore):
        destination = TableStore(spark, destination.root)
    append_in_batches(prices, destination, "card_price", work_dir, **options)
    return read_table(
        spark, {"card_price": destination["card_price"]}, query=DAILY_TOTALS_QUERY
    )


def _stage_batches(
    df: DataFrame, staging: TableStore, batch_rows: int, job: str
) -> None:
    batches = staging.write("batches", df, maxRecordsPerFile=batch_rows)
    per_file = staging.load(batches).groupBy(col("_metadata.file_name").alias("file"))
    sizes = staging.write("sizes", per_file.agg(count("*").alias("rows")))
    file_count, total_rows = staging.load(sizes).agg(count("*"), F.sum("rows")).first()
    staging.publish(
        {"batches": batches, "sizes": sizes},
        job=job,
        total_batches=file_count,
        total_rows=total_rows or 0,
    )
