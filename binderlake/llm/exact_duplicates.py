"""Exact deduplication using Grace hashing (Kitsuregawa, Tanaka and Moto-oka, 1983).

Texts are bucketed by hash prefix, and each bucket is loaded into an open-addressing hash table that compares full
texts. A bucket that overflows its table is spilled to shared scratch storage and repartitioned on a longer prefix
until every bucket fits. Each task merges its duplicates before the shuffle, so large groups do not skew the buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    length,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from binderlake.llm.arrays import block_slices, mix64
from binderlake.llm.frames import Store, bucket_count, measured, working_tables
from binderlake.operators.joins import hot_keys_from_counts, lookup_join
from binderlake.operators.selection import union_all
from binderlake.sources.scratch import materialize

HASH_TABLE_BYTES = 32 << 20

# Text size assumed when sizing the initial buckets. Longer texts require extra partitioning rounds.
_EXPECTED_TEXT_BYTES = 16 << 10
# Target total bucket size per task, so the task count scales with the remaining data.
_TASK_BYTES = 512 << 20
_RECORD_OVERHEAD_BYTES = 28
_HASH_BITS = 64
_BITS_PER_ROUND = 4

_RECORD_SCHEMA = "text_hash bigint, text binary, keep_id bigint, group_size bigint"


def group_exact_duplicates(
    documents: DataFrame,
    table_bytes: int = HASH_TABLE_BYTES,
    *,
    content: Column | str = "text",
) -> DataFrame:
    """Add ``keep_id`` (the largest ``doc_id`` with the same text), ``group_size`` and ``kept`` (the row has that ID).

    Texts are compared byte for byte regardless of length, and null is treated as empty. Each task holds about
    ``table_bytes`` of text at a time, which does not affect the result. Null IDs sort lowest. Identical rows each
    count toward ``group_size`` and are kept or dropped together. Empty input produces empty output.

    ``content`` is the text to compare: another column such as ``html``, or a normalized form like ``F.lower("text")``.
    The output always retains the original text.
    """
    text = coalesce(content, lit("")).cast("binary")
    hashed_df = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        _text_hash(text).alias("text_hash"),
        struct("*").dropFields("keep_id", "group_size", "kept").alias("document"),
    )
    total = hashed_df.count()
    unit_size = lit(1).cast("long")
    with working_tables(documents.sparkSession) as spill:
        records = hashed_df.select(
            "text_hash",
            "text",
            col("doc_id").alias("keep_id"),
            unit_size.alias("group_size"),
        )
        groups_by_hash = (
            _find_duplicate_texts(records, total, table_bytes, spill)
            .groupBy("text_hash")
            .agg(
                collect_list(struct("text", "keep_id", "group_size")).alias("groups"),
                F.sum("group_size").alias("rows"),
            )
        )
        duplicates_df, collision_count = measured(
            lambda df: materialize(df, "exact-groups"),
            groups_by_hash,
            count(col("groups")[0]["text"]),
        )

    hot_keys = hot_keys_from_counts(duplicates_df, ["text_hash"], "rows", total)
    joined_df = lookup_join(
        hashed_df,
        duplicates_df,
        ["text_hash"],
        "left",
        spread_by=["doc_id"],
        hot=hot_keys,
    )
    # A hash with no collision identifies its text. If none collide, the join does not need the comparison text.
    groups = col("groups")
    if collision_count:
        groups = F.filter(
            groups,
            lambda group: group["text"].isNull() | (group["text"] == col("text")),
        )
    keep_id = coalesce("own.keep_id", "doc_id")
    return joined_df.withColumn("own", get(groups, 0)).select(
        "document.*",
        keep_id.alias("keep_id"),
        coalesce("own.group_size", unit_size).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(
    documents: DataFrame, *, content: Column | str = "text"
) -> DataFrame:
    """Return the rows kept by :func:`group_exact_duplicates` with exactly the input columns, whatever their names."""
    packed_df = documents.select(
        "doc_id", coalesce(content, lit("")).alias("text"), struct("*").alias("own")
    )
    return group_exact_duplicates(packed_df).filter("kept").select("own.*")


def _text_hash(text: Column) -> Column:
    return xxhash64(text)


def _find_duplicate_texts(
    records: DataFrame, total: int, table_bytes: int, spill: Store
) -> DataFrame:
    """Return one record per duplicated text. ``text`` is null unless its hash collides with that of another text."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in _build_hash_tables(batches, table_bytes):
            yield table

    def deduplicate_bucket(
        bucket: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, is_complete in _build_hash_tables(
            (batch.drop_columns("bucket") for batch in bucket), table_bytes
        ):
            output = _select_duplicates(table) if is_complete else table
            yield output.append_column("settled", pa.repeat(is_complete, len(output)))

    spark = records.sparkSession
    pending_bytes = total * _EXPECTED_TEXT_BYTES
    prefix_bits = (bucket_count(spark, pending_bytes, table_bytes) - 1).bit_length()
    overflow_bytes = F.sum(
        when(~col("settled"), length("text").cast("long") + _RECORD_OVERHEAD_BYTES)
    )
    pending = records.mapInArrow(pre_aggregate, _RECORD_SCHEMA)
    completed = []
    while True:
        bucketed = pending.withColumn(
            "bucket", shiftrightunsigned("text_hash", max(_HASH_BITS - prefix_bits, 0))
        )
        buckets = bucketed.repartition(
            bucket_count(spark, pending_bytes, _TASK_BYTES), "bucket"
        ).groupBy("bucket")
        spilled, pending_bytes = measured(
            spill,
            buckets.applyInArrow(
                deduplicate_bucket, f"{_RECORD_SCHEMA}, settled boolean"
            ),
            overflow_bytes,
        )
        completed.append(spilled.filter("settled"))
        if not pending_bytes:
            return union_all(completed)
        pending = spilled.filter(~col("settled")).drop("settled")
        prefix_bits = prefix_bits + _BITS_PER_ROUND


def _build_hash_tables(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Yield size-bounded tables of records merged by text, each with a flag for whether it covers the entire input.

    A table with a single distinct hash is never flushed early, since a longer hash prefix could not split it.
    """
    buffer, buffered_bytes, is_complete = [], 0, True
    for block in (
        batch[rows]
        for batch in batches
        for rows in block_slices(batch["text"], table_bytes // 8 + 1)
    ):
        if buffered_bytes > table_bytes:
            table = _merge_duplicates(buffer)
            buffer, buffered_bytes = [table], table.nbytes
            if (
                buffered_bytes > table_bytes // 2
                and pc.count_distinct(table["text_hash"]).as_py() > 1
            ):
                buffer, buffered_bytes, is_complete = [], 0, False
                yield table, is_complete
        buffer.append(block)
        buffered_bytes += block.nbytes
    if buffer:
        yield _merge_duplicates(buffer), is_complete


def _merge_duplicates(blocks: list[pa.RecordBatch]) -> pa.RecordBatch:
    records = pa.concat_batches(blocks)
    representatives = _insert_with_linear_probing(
        records["text_hash"].to_numpy(), records["text"]
    )
    members = pa.table(
        {
            "owner": representatives,
            "id": records["keep_id"],
            "size": records["group_size"],
        }
    )
    groups = members.group_by("owner", use_threads=False).aggregate(
        [("id", "max"), ("size", "sum")]
    )
    representatives, keep_ids, sizes = (
        groups[name].combine_chunks() for name in ("owner", "id_max", "size_sum")
    )
    distinct = records.select(["text_hash", "text"]).take(representatives)
    return pa.record_batch([*distinct.columns, keep_ids, sizes], schema=records.schema)


def _insert_with_linear_probing(hashes: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Insert texts using vectorized linear probing. For each, return the row index of the equal text in the table."""
    slots = np.full(2 << len(hashes).bit_length(), -1)
    representatives = np.empty(len(hashes), np.int64)
    pending = np.arange(len(hashes))
    probes = mix64(hashes.view(np.uint64)).view(np.int64) % len(slots)
    while len(pending):
        is_free = slots[probes] < 0
        slots[probes[is_free]] = pending[is_free]
        occupants = slots[probes]
        is_match = occupants == pending
        same_hash = ~is_match & (hashes[occupants] == hashes[pending])
        is_match[same_hash] = pc.equal(
            texts.take(occupants[same_hash]), texts.take(pending[same_hash])
        ).to_numpy(zero_copy_only=False)
        representatives[pending[is_match]] = occupants[is_match]
        pending = pending[~is_match]
        probes = (probes[~is_match] + 1) % len(slots)
    return representatives


def _select_duplicates(table: pa.RecordBatch) -> pa.RecordBatch:
    _, hash_indices, texts_per_hash = np.unique(
        table["text_hash"].to_numpy(), return_inverse=True, return_counts=True
    )
    colliding_texts = table["text"].take(
        pa.array(np.arange(len(table)), mask=texts_per_hash[hash_indices] == 1)
    )
    return table.set_column(1, "text", colliding_texts).filter(
        pc.greater(table["group_size"], 1)
    )
