"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from binderlake.llm.arrays import BLOCK_BYTES, block_slices
from binderlake.sources.scratch import scratch_folder

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_valid_utf8(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex[:12]}"


def apply_in_blocks(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str,
    block_size: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to a column in blocks of whole values, so its memory use is independent of the batch size."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[block]) for block in block_slices(batch, block_size)]
        )

    return apply_in_batches(process_batch, result_type, values)


def apply_in_batches(
    func: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF.

    The JVM and Python hold several copies of each batch, so this lowers the session's batch size limit
    from Spark's default of 64 MB to 8 MB, unless it is already set explicitly.
    """
    conf = SparkSession.active().conf
    conf.set(_ARROW_BATCH_BYTES_CONF, conf.get(_ARROW_BATCH_BYTES_CONF, "8m"))
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(func, result_type).asNondeterministic()(*columns)


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any existing columns with the same names."""
    temp_col = temp_column_name()
    extended_df = rows.withColumn(temp_col, struct_col)
    return (
        extended_df.drop(*extended_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def records(**fields: object) -> pa.Array:
    """Build an Arrow struct array from equal-length columns."""
    return pa.record_batch(fields).to_struct_array()


def row_key() -> Column:
    """Return a composite key of ID and text hash, which distinguishes documents even with null or duplicate IDs."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def with_findings(
    documents: DataFrame, findings: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``findings`` (at most one per ``doc_id, text_hash``) and add the fields of ``build_struct(finding)``.

    The finding is null for unmatched documents. Only exact duplicate rows share a join key, and nothing
    downstream needs them co-located, so Spark is free to split a skewed partition.
    """
    key_col = temp_column_name()
    finding_col = temp_column_name()
    keyed_df = findings.select(
        struct("doc_id", "text_hash").alias(key_col), struct("*").alias(finding_col)
    )
    joined_df = documents.withColumn(key_col, row_key()).join(keyed_df, key_col, "left")
    return with_struct_fields(joined_df, build_struct(col(finding_col))).drop(
        key_col, finding_col
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, using binary search."""
    exponents = sequence(
        log2(greatest(size(sorted_array), lit(1)) + 0.5).cast("int"), lit(0), lit(-1)
    )

    def advance(acc: Column, exponent: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(acc)

    return aggregate(exponents, lit(0), advance)


def bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return a hash bucket count that targets ``bucket_size`` per bucket, with at least four buckets per core."""
    return max(total_size // bucket_size + 1, 4 * spark.sparkContext.defaultParallelism)


def measured(store: Store, rows: DataFrame, total: Column) -> tuple[DataFrame, int]:
    """Return ``store(rows)`` and the aggregate ``total`` (0 if null), observed during the write with no extra job."""
    observation = Observation()
    stored_df = store(rows.observe(observation, total.alias("total")))
    return stored_df, observation.get["total"] or 0


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that checkpoints a DataFrame to shared scratch storage for the lifetime of the context.

    These tables survive executor loss, so their upstream shuffle files are cleaned up immediately.
    """
    table_ids = count()
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    with scratch_folder(spark) as folder:

        def store(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            rows.write.option("parquet.block.size", 16 << 20).parquet(
                path, compression="zstd"
            )
            return spark.read.schema(rows.schema).parquet(path)

        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield store
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
