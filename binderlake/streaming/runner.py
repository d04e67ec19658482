"""Write a live stream or a replayed table to a table store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    spark_partition_id,
    unix_date,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from binderlake.schemas import schema_of
from binderlake.session import require_settings, run_concurrently, tuned
from binderlake.sources.folders import Folder
from binderlake.sources.scratch import materialize, scratch_folder, scratch_path
from binderlake.sources.store import TableStore
from binderlake.sources.tables import Source, read_table
from binderlake.streaming.tables import LiveTable

# The minimum number of deliveries (micro-batches) for a replay to exercise a restart and an incremental update.
REPLAY_DELIVERIES = 2

# Approximate number of input splits per cluster core in each delivery of a large table.
_SPLITS_PER_CORE = 4

# Concurrent delivery writers per task, each buffering one row group. By default a task would sort all its rows.
_OPEN_DELIVERIES = 32
_DELIVERY_FORMAT = {"compression": "zstd", "parquet.block.size": 4 << 20}

# Maximum file and shuffle input per task in a replayed batch. Both are many times larger once loaded
# into memory.
_TASK_FILE_BYTES = 8 << 20
_TASK_SHUFFLE_BYTES = 24 << 20

# Applied to the session that Spark clones for each stream. Data cached by a batch is read a few times
# and dropped, so compression is not worthwhile and its partitions can be coalesced to fit its size.
_BATCH_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": False,
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
}


class Batch:
    """A micro-batch: its input ``rows``, the ``store`` as of the previous batch, and commit metadata (``notes``)."""

    def __init__(self, rows: DataFrame, store: TableStore):
        self.rows, self.store = rows, store
        self.notes: dict[str, object] = {}
        self._cleanup = ExitStack()
        for key, value in _BATCH_SETTINGS.items():
            rows.sparkSession.conf.set(key, value)

    def share(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame that feeds multiple tables until the batch completes."""
        self._cleanup.callback(df.persist().unpersist)
        return df

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize a DataFrame to a scratch table that is deleted when the batch completes."""
        return materialize(
            df, label, self._cleanup.enter_context(scratch_folder(df.sparkSession))
        )

    def release(self) -> None:
        """Unpersist cached DataFrames and delete scratch tables."""
        self._cleanup.close()


Changes = dict[LiveTable, DataFrame]


def start_stream(
    stream: DataFrame,
    target: str,
    process_batch: Callable[[Batch], Changes],
    every: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch and atomically commit all table changes to the store at ``target``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes the
    available data and stops. The batch id is committed with the changes, which makes writes
    idempotent when Spark retries a batch after a restart.
    """
    require_settings(target=target)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        store = TableStore(df.sparkSession, target)
        last_batch_id = store.notes.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{target} already holds batch {last_batch_id}, but its checkpoint is at batch {batch_id}."
            )
        if batch_id == last_batch_id:
            # Spark only commits a batch's state if all of its rows are consumed.
            df.write.format("noop").mode("append").save()
            return
        batch = Batch(df, store)
        try:
            changes = process_batch(batch)
            written = run_concurrently(
                store.spark, lambda table: table.write(store, changes[table]), changes
            )
        finally:
            batch.release()
        store.publish(
            {table.name: stored for table, stored in written.items()},
            batch_id=batch_id,
            **batch.notes,
        )

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{target}/_checkpoint"
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(write_batch).start()


def stream_table(
    spark: SparkSession, folder: str, table: str, **options: object
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(schema_of(table))
        .options(recursiveFileLookup=True, **options)
        .parquet(str(folder))
    )


def replay(
    spark: SparkSession,
    source: Source,
    table: str,
    job: Callable[[DataFrame, str], StreamingQuery],
    deliveries: int = REPLAY_DELIVERIES,
) -> TableStore:
    """Replay a stored table through a job in arrival order, and return the job's output store.

    The table is split into ``deliveries`` equal time ranges, or more if it is large. Each range is one
    micro-batch. The job is restarted for each, so it resumes from only its checkpoint and tables.
    """
    df = read_table(spark, source, table)
    numbered = df.withColumn("delivery", _delivery_number(df, deliveries))
    target = scratch_path(spark, "replay")
    with scratch_folder(spark) as work_dir:
        pending_dir = Folder(spark, f"{work_dir}/pending")
        input_dir = Folder(spark, f"{work_dir}/inbox")
        with tuned(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": _OPEN_DELIVERIES}
        ):
            numbered.write.options(**_DELIVERY_FORMAT).partitionBy("delivery").parquet(
                pending_dir.path
            )
        input_dir.create()
        for delivery in sorted(
            pending_dir.names("delivery=*"),
            key=lambda name: int(name.removeprefix("delivery=")),
        ):
            settings = _task_settings(
                spark, Folder(spark, f"{pending_dir.path}/{delivery}").size()
            )
            pending_dir.move(delivery, input_dir)
            stream = (
                spark.readStream.schema(df.schema)
                .option("recursiveFileLookup", True)
                .parquet(input_dir.path)
            )
            with tuned(spark, settings):
                job(stream, target).awaitTermination()
    return TableStore(spark, target)


def _task_settings(spark: SparkSession, delivery_bytes: int) -> dict[str, int]:
    """Return Spark settings that scale task count, not task size, with the delivery. Small deliveries need none."""
    if delivery_bytes <= _TASK_FILE_BYTES:
        return {}
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * delivery_bytes // _TASK_FILE_BYTES,
    )
    return {
        "spark.sql.files.maxPartitionBytes": _TASK_FILE_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_SHUFFLE_BYTES,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
    }


def _delivery_number(df: DataFrame, min_deliveries: int) -> Column:
    arrival = (
        unix_seconds("received_at")
        if "received_at" in df.columns
        else unix_date("date").cast("long")
    )
    bounds = df.withColumn("task", spark_partition_id()).agg(
        F.min(arrival), F.max(arrival), F.max("task")
    )
    start, end, max_partition_id = (bound or 0 for bound in bounds.first())
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_deliveries = max(
        min_deliveries, max_partition_id // (num_cores * _SPLITS_PER_CORE)
    )
    # Spark reports no arrival time for empty files, so assign them to the first delivery.
    return floor(
        (coalesce(arrival, lit(start)) - start) * num_deliveries / (end - start + 1)
    )
