"""Find all frequent keys (heavy hitters) using one mergeable Misra-Gries summary per hash partition.

A summary with k counters and total count n undercounts by at most n / (k + 1) in any merge order (Agarwal et al.,
"Mergeable summaries", 2012). Each partition's capacity exceeds n / threshold, so no frequent key is missed.

A key is a hash truncated to its partition bits plus 32 more. Colliding items share a count, which can only add false
positives. Tasks shuffle pre-aggregated counts rather than occurrences, so very frequent items do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from binderlake.llm.arrays import coalesce_arrays, is_run_start
from binderlake.llm.frames import bucket_count

PARTITION_MASS = 1 << 25

# Doubling the minimum capacity halves the error, which keeps false positives rare.
_SPARE_CAPACITY = 2
# Number of keys a task counts or merges per batch.
_KEYS_AT_A_TIME = 1 << 21
# Maximum partition bits per shuffle. Larger partition counts use extra shuffles so that payloads do not shrink.
_FAN_OUT_BITS = 10
_BITS_IN_PARTITION = 32
# Partitions merged sequentially per task, so the task count scales with data volume rather than session config.
_PARTITIONS_PER_TASK = 4

_PAYLOAD_SCHEMA = "part bigint, mass bigint, counters binary"


class FrequencySummary(NamedTuple):
    """Ascending keys and their counts. Every key, including absent ones, is undercounted by at most ``error``."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0


@dataclass(frozen=True)
class KeySpace:
    """A key space in which the leading ``partition_bits`` bits of a key identify its hash partition."""

    partition_bits: int

    @classmethod
    def for_mass(cls, spark: SparkSession, mass: int) -> KeySpace:
        """Size a key space for about ``mass`` occurrences. A poor estimate costs memory or time but loses no keys."""
        return cls((bucket_count(spark, mass, PARTITION_MASS) - 1).bit_length())

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate 64-bit hashes to keys."""
        return (
            hashes >> np.uint64(64 - _BITS_IN_PARTITION - self.partition_bits)
        ).view(np.int64)


def merged(
    summaries: Iterable[FrequencySummary], capacity: int | None = None
) -> FrequencySummary:
    """Merge summaries. If more than ``capacity`` counters result, decrement all by the largest evicted count."""
    keys, counts, errors = zip(*summaries)
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    run_starts = np.flatnonzero(is_run_start(keys))
    keys = keys[run_starts]
    counts = np.add.reduceat(np.concatenate(counts)[order], run_starts)
    if capacity is None or len(keys) <= capacity:
        return FrequencySummary(keys, counts, sum(errors))
    decrement = int(np.partition(counts, -capacity - 1)[-capacity - 1])
    keep_mask = counts > decrement
    return FrequencySummary(
        keys[keep_mask], counts[keep_mask] - decrement, sum(errors) + decrement
    )


def find_candidate_keys(
    df: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    key_space: KeySpace,
    threshold: int,
) -> DataFrame:
    """Return every hash ``key`` occurring at least ``threshold`` times, plus some occurring at least half as often."""
    initial_bits = min(key_space.partition_bits, _FAN_OUT_BITS)
    remaining_bits = key_space.partition_bits - initial_bits

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in coalesce_arrays(
            (block for batch in batches for block in hash_fn(batch)), _KEYS_AT_A_TIME
        ):
            yield _pack_summary(
                FrequencySummary(
                    *np.unique(key_space.keys(hashes), return_counts=True)
                ),
                remaining_bits,
            )

    def select_candidates(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = FrequencySummary(np.empty(0, np.int64), np.empty(0, np.int64))
        for last_batch, summaries in _unpack_summaries(partition):
            capacity = (
                _SPARE_CAPACITY * last_batch["total_mass"][0].as_py() // threshold + 1
            )
            summary = merged([summary, *summaries], capacity)
        yield pa.record_batch(
            {"key": summary.keys[summary.counts + summary.error >= threshold]}
        )

    payloads_df = df.mapInArrow(summarize, _PAYLOAD_SCHEMA).withColumn(
        "sender", spark_partition_id()
    )
    for bits in range(remaining_bits, 0, -_FAN_OUT_BITS):
        payloads_df = _repartition_payloads(payloads_df, bits)
    num_tasks = bucket_count(
        df.sparkSession, 2**key_space.partition_bits, _PARTITIONS_PER_TASK
    )
    partitioned_df = payloads_df.withColumn(
        "part", col("part").cast("int")
    ).repartitionById(num_tasks, "part")
    with_totals_df = partitioned_df.withColumn(
        "total_mass", F.sum("mass").over(Window.partitionBy("part"))
    )
    return with_totals_df.groupBy("part").applyInArrow(select_candidates, "key bigint")


def _repartition_payloads(payloads_df: DataFrame, remaining_bits: int) -> DataFrame:
    """Split payloads on a longer key prefix, using ``2 ** remaining_bits`` sender groups per partition range."""

    def merge_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for last_batch, summaries in _unpack_summaries(batches):
            repacked = _pack_summary(
                merged(summaries), max(remaining_bits - _FAN_OUT_BITS, 0)
            )
            yield repacked.append_column(
                "sender", pa.repeat(last_batch["sender"][0], len(repacked))
            )

    bucketed_df = payloads_df.withColumn("sender", col("sender") % 2**remaining_bits)
    return bucketed_df.groupBy("part", "sender").applyInArrow(
        merge_and_split, f"{_PAYLOAD_SCHEMA}, sender int"
    )


def _pack_summary(summary: FrequencySummary, remaining_bits: int) -> pa.RecordBatch:
    """Serialize an exact summary into one payload per range of ``2 ** remaining_bits`` partitions."""
    partition_ids = summary.keys >> (_BITS_IN_PARTITION + remaining_bits)
    run_starts = np.flatnonzero(is_run_start(partition_ids))
    compressor = zstandard.ZstdCompressor(1)

    def serialize(keys: np.ndarray, counts: np.ndarray) -> bytes:
        # Key deltas and counts are small, so byte shuffling lets them compress to about three bytes per key.
        values = np.concatenate([np.diff(keys, prepend=0), counts])
        return compressor.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes())

    counters = list(
        map(
            serialize,
            np.split(summary.keys, run_starts[1:]),
            np.split(summary.counts, run_starts[1:]),
        )
    )
    totals = np.add.reduceat(summary.counts, run_starts)
    return pa.record_batch(
        {
            "part": partition_ids[run_starts],
            "mass": totals,
            "counters": pa.array(counters, pa.binary()),
        }
    )


def _unpack_summaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[FrequencySummary]]]:
    """Deserialize payloads, yielding ``(last batch read, summaries)`` in chunks of about ``_KEYS_AT_A_TIME`` keys."""
    summaries, num_keys = [], 0
    for batch in batches:
        for payload in batch["counters"]:
            byte_planes = np.frombuffer(
                zstandard.decompress(payload.as_buffer()), np.uint8
            ).reshape(8, -1)
            key_deltas, counts = (
                np.ascontiguousarray(byte_planes.T).view(np.int64).reshape(2, -1)
            )
            summaries.append(FrequencySummary(key_deltas.cumsum(), counts))
            num_keys += len(counts)
            if num_keys >= _KEYS_AT_A_TIME:
                yield batch, summaries
                summaries, num_keys = [], 0
    if summaries:
        yield batch, summaries
