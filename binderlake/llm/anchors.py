"""Minimizer sampling of the corpus suffixes that must be sorted to find all repeated windows.

Each window of a text has an anchor (minimizer): its fixed-length substring with the lowest hash. Equal
windows have the same anchor at the same offset, so it is enough to sort the suffixes that start at
anchors (Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015). A suffix
whose anchor is unique cannot be a duplicate. Shuffling the anchor hashes first, as in
Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (2020), avoids shuffling
those suffixes. A hash collision only causes an extra suffix to be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from binderlake.llm import arrays
from binderlake.llm.frames import Store, bucket_count
from binderlake.llm.relays import ShuffleRoute

_ANCHOR_BITS = 48
_OCCURRENCE_DTYPE = np.dtype([("anchor", "<i8"), ("shard", "<i4"), ("times", "<f4")])
# Approximate number of occurrences a task holds in memory, on either side of the shuffle.
_OCCURRENCES_PER_TASK = 500_000
_PAYLOAD_SCHEMA = "bucket long, unsettled binary, shared binary"

# Texts are scanned in chunks of this many windows. Any position within a chunk fits in the mask.
_PIECE_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)


class Phrases(NamedTuple):
    """Runs of consecutive windows that share an anchor. Positions are offsets from the start of the first text."""

    text: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray
    anchor_place: np.ndarray
    anchor: np.ndarray


def anchor_length(window: int) -> int:
    """Return about half the window size. Shorter anchors would be fewer, but would match by chance more often."""
    return 8 * (window // 16)


def iter_phrases(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[Phrases]:
    """Yield the phrases of concatenated texts in bounded batches. Each window belongs to exactly one phrase."""
    for chunk_start in range(0, len(data) - window + 1, _PIECE_WINDOWS):
        chunk = data[chunk_start : chunk_start + _PIECE_WINDOWS + window - 1]
        words, num_substrings = (
            _mix_words(arrays.sliding_uint64(chunk)),
            len(chunk) - anchor_length(window) + 1,
        )
        hashes = _combine_hashes(
            words[shift : shift + num_substrings]
            for shift in range(0, anchor_length(window), 8)
        )
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        anchor_pos = (
            _sliding_minimum(sort_keys, window - anchor_length(window) + 1)
            & _POSITION_MASK
        ).view(np.int64)

        boundaries = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [chunk_start + 1, chunk_start + len(chunk)]
                    )
                )
            ]
            - chunk_start
        )
        crossing_windows = (boundaries[:, None] - np.arange(1, window)).ravel()
        anchor_pos[
            crossing_windows[
                (crossing_windows >= 0) & (crossing_windows < len(anchor_pos))
            ]
        ] = -1

        starts = np.flatnonzero(arrays.is_run_start(anchor_pos))
        is_within_text = anchor_pos[starts] >= 0
        starts, run_lengths = (
            starts[is_within_text],
            np.diff(starts, append=len(anchor_pos))[is_within_text],
        )
        text_indices = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        yield Phrases(
            text_indices,
            chunk_start + starts,
            run_lengths,
            chunk_start + anchor_pos[starts],
            _hashes_to_anchor_ids(hashes[anchor_pos[starts]]),
        )


def compute_anchor_ids(substrings: np.ndarray) -> np.ndarray:
    """Compute the anchor ID for each row of bytes, matching the IDs assigned by :func:`iter_phrases`."""
    return _hashes_to_anchor_ids(
        _combine_hashes(_mix_words(np.ascontiguousarray(substrings).view("<u8")).T)
    )


def find_shared_anchors(
    texts_df: DataFrame,
    shards: ShuffleRoute,
    total_bytes: int,
    window: int,
    hot_key_threshold: int,
    store: Store,
) -> DataFrame:
    """Find each ``shard``'s anchors that occur more than once across the binary ``text`` column.

    Each row packs some of a shard's ``anchors`` as 64-bit integers. Additional rows with a null shard list each
    hot anchor (``crowded``) and its approximate count (``times``). Anchors are pre-aggregated on the map
    side, so common passages do not skew the shuffle.
    """
    estimated_occurrences = 2 * total_bytes // (window - anchor_length(window) + 2)
    buckets = ShuffleRoute.to(
        bucket_count(
            texts_df.sparkSession, estimated_occurrences, _OCCURRENCES_PER_TASK
        )
    )
    payloads_df = texts_df.select("shard", "text").mapInArrow(
        partial(_emit_occurrences, window, buckets), _PAYLOAD_SCHEMA
    )
    schema = "shard int, anchors binary, crowded long, times float"
    bucket_groups = buckets.relay(payloads_df, _relay_to_buckets).groupBy("bucket")
    reduced_df = bucket_groups.applyInArrow(
        lambda packets: _reduce_bucket(packets, hot_key_threshold, shards), schema
    )
    if len(shards.widths) == 1:
        return reduced_df
    reduced_df = store(reduced_df)
    shard_anchors_df = shards.relay(
        reduced_df.select("shard", "anchors").dropna(), _relay_to_shards
    )
    return reduced_df.filter(col("shard").isNull()).unionByName(
        shard_anchors_df, allowMissingColumns=True
    )


def _mix_words(words: np.ndarray) -> np.ndarray:
    words = words * arrays.GOLDEN_RATIO
    return words ^ words >> np.uint64(32)


def _combine_hashes(words: Iterable[np.ndarray]) -> np.ndarray:
    return reduce(
        lambda acc, word: (acc + word) * arrays.GOLDEN_RATIO, words, np.uint64(0)
    )


def _hashes_to_anchor_ids(hashes: np.ndarray) -> np.ndarray:
    # Anchor hashes are biased toward low values, so rehash them before they are used for bucketing.
    return (arrays.mix64(hashes) >> np.uint64(64 - _ANCHOR_BITS)).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _emit_occurrences(
    window: int, buckets: ShuffleRoute, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_occurrences() -> Iterator[np.ndarray]:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for phrases in iter_phrases(*arrays.unpack(batch["text"]), window):
                yield arrays.record_array(
                    _OCCURRENCE_DTYPE, phrases.anchor, shards[phrases.text], 1
                )

    for occurrences in arrays.coalesce_arrays(
        iter_occurrences(), _OCCURRENCES_PER_TASK
    ):
        yield from _route_to_buckets(*_aggregate_by_anchor(occurrences), buckets)


def _route_to_buckets(
    unsettled: np.ndarray, shared: np.ndarray, buckets: ShuffleRoute
) -> Iterator[pa.RecordBatch]:
    bucket_ids = unsettled["anchor"] // ((1 << _ANCHOR_BITS) // buckets.targets + 1)
    targets, packets = arrays.pack_by_target(unsettled, buckets.address(bucket_ids))
    yield pa.record_batch(
        {
            "bucket": targets,
            "unsettled": packets,
            "shared": pa.repeat(b"", len(targets)),
        }
    )
    targets, packets = arrays.pack_evenly(shared, buckets.addresses)
    yield pa.record_batch(
        {
            "bucket": targets,
            "unsettled": pa.repeat(b"", len(targets)),
            "shared": packets,
        }
    )


def _relay_to_buckets(packets: pa.Table, buckets: ShuffleRoute) -> pa.Table:
    unsettled, shared = (
        _unpack_occurrences(packets[name].sort()) for name in ("unsettled", "shared")
    )
    return pa.Table.from_batches(_route_to_buckets(unsettled, shared, buckets))


def _reduce_bucket(
    packets: pa.Table, hot_key_threshold: int, shards: ShuffleRoute
) -> pa.Table:
    totals, duplicates = _aggregate_by_anchor(_unpack_occurrences(packets["unsettled"]))
    shared = arrays.concat_arrays(
        [
            _unpack_occurrences(packets["shared"]),
            duplicates,
            totals.compress(totals["times"] > 1),
        ]
    )
    hot_anchors = totals.compress(totals["times"] > hot_key_threshold)
    counts = pa.table({"crowded": hot_anchors["anchor"], "times": hot_anchors["times"]})
    return pa.concat_tables(
        [_route_to_shards(shared, shards), counts], promote_options="default"
    )


def _route_to_shards(shared: np.ndarray, shards: ShuffleRoute) -> pa.Table:
    payload = shared["anchor"] if len(shards.widths) == 1 else shared
    return pa.table(
        arrays.pack_by_target(payload, shards.address(shared["shard"])),
        ["shard", "anchors"],
    )


def _relay_to_shards(packets: pa.Table, shards: ShuffleRoute) -> pa.Table:
    return _route_to_shards(_unpack_occurrences(packets["anchors"]), shards)


def _unpack_occurrences(packets: pa.ChunkedArray) -> np.ndarray:
    return arrays.unpack(packets.combine_chunks(), _OCCURRENCE_DTYPE)[0]


def _aggregate_by_anchor(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one occurrence per anchor with its total count, and the duplicates, which are known to be shared."""
    sorted_occurrences = occurrences.take(np.argsort(occurrences["anchor"]))
    is_first = arrays.is_run_start(sorted_occurrences["anchor"])
    totals = sorted_occurrences.compress(is_first)
    totals["times"] = np.add.reduceat(
        sorted_occurrences["times"], np.flatnonzero(is_first)
    )
    return totals, sorted_occurrences.compress(~is_first)
