"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

1. Select the suffixes that start at shared anchors (see ``anchors``). Each is truncated to the bytes
   of the windows it represents, and also stores the few window bytes that precede the anchor.
2. Each task sorts and deduplicates its suffixes, then emits one front-coded run per bucket.
3. Each bucket merges its runs with a loser tree (see ``sorted_runs``). This yields its partition of the
   suffix array with longest common prefix (LCP) lengths, which identify duplicate windows.
4. Merge each document's window matches into spans.

The fraction of shared anchors grows with the corpus, and their suffixes can be several times larger than the
texts. Texts are therefore stored once with markers at their shared anchors, and steps 2 and 3 run in passes (waves),
each covering a range of anchors. A pass's shuffle files are released before the next pass starts. Identical windows
have the same anchor, so they are always processed in the same pass.

When the number of buckets or shards exceeds a task's fan-out limit, every shuffle goes through ``relays``. Each relay
stage merges its runs with the same loser tree, making this a multi-level merge sort.

Hashes are used only for selection and partitioning; window equality is always checked byte for byte. Map-side
deduplication depends on input order, so texts are sorted first. This ensures that a task retried after
executor loss sends exactly the same output to every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    asc_nulls_first,
    btrim,
    coalesce,
    col,
    desc,
    expr,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    substring,
    transform,
    try_validate_utf8,
    zip_with,
)

from binderlake.functions.core import evaluate_once
from binderlake.llm import arrays
from binderlake.llm.anchors import (
    Phrases,
    anchor_length,
    compute_anchor_ids,
    iter_phrases,
    find_shared_anchors,
)
from binderlake.llm.frames import (
    Store,
    bucket_count,
    apply_in_blocks,
    measured,
    records,
    row_key,
    with_findings,
    working_tables,
)
from binderlake.llm.relays import ShuffleRoute
from binderlake.llm.sorted_runs import (
    as_byte_strings,
    common_prefix_lengths,
    decode_run,
    front_code,
    merge_runs,
    read_run,
)
from binderlake.operators.selection import union_all
from binderlake.sources.scratch import materialize

# Approximate number of suffixes that a task sorts at a time, and that a bucket merges.
_SUFFIXES_PER_TASK = 200_000
# Texts are hash-partitioned into shards of about this size. Anchors and matches are routed to their text's shard.
_SHARD_BYTES = 8 << 20

# Disk budget for one pass's runs, as a fraction of total text size. Below the minimum, a pass is not worth the overhead.
_WAVE_SHARE = 0.6
_MIN_WAVE_BYTES = 64 << 20
# Anchors are assigned to hash slots by their low bits. Each pass processes a contiguous range of slots.
_NUM_HASH_SLOTS = 256

# A marker records a phrase with a shared anchor. Its gap is the offset from the previous marker or the start of the text.
_MARKER_DTYPE = np.dtype(
    [("gap", "<i4"), ("windows", "u1"), ("behind", "u1"), ("lot", "u1")]
)
_MARKERS_PER_BATCH = 1 << 13

# Cap on the hot anchors sent to every task (2 MB). The list only mitigates skew and never affects results.
_MAX_HOT_ANCHORS = 250_000

# A match covers consecutive windows. With shift 0, they duplicate an earlier document. Otherwise they equal
# the windows ``shift`` bytes earlier in the same text, and are removed if those are.
_MATCH_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("text_hash", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("shift", "<i4"),
    ]
)
_MATCHES_PER_BATCH = 1 << 15
_MATCHES_PER_ROW = 128
_PACKET_SCHEMA = "bucket long, prefix_lengths binary, tails binary, verdicts binary"
_SPANS_TYPE = "array<struct<start int, end int>>"
_SIGN_BIT = np.uint64(1 << 63)


def remove_duplicate_substrings(
    documents_df: DataFrame, window: int = 50, hot_anchor_threshold: int = 1_000
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a smaller ``doc_id``.

    Full texts are compared as UTF-8 without normalization, and matches never cross document boundaries.
    Adds ``spans`` (the maximal removed ranges as ``start, end`` byte offsets), ``kept_bytes`` (the
    remaining bytes) and ``kept_text`` (the same, without partial characters left at span boundaries).

    Null text is treated as empty. Rows with a null ID have no ordering, so they are left intact and cause
    no removals elsewhere. Rows with the same ID are not deduplicated against each other, and duplicate rows
    get identical results. Long texts are scanned in chunks. Empty input produces empty output.

    To avoid skew, suffixes of an anchor occurring more than ``hot_anchor_threshold`` times are exploded
    into one suffix per window, which distributes them across all buckets.
    """
    if not 16 <= window <= 144:
        raise ValueError("The window must have 16 to 144 bytes.")
    spark = documents_df.sparkSession
    texts_df = documents_df.select(
        row_key().alias("key"), col("text").cast("binary")
    ).select("key.*", "text")
    texts_df = texts_df.filter(col("doc_id").isNotNull() & (length("text") >= window))
    total_bytes = documents_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    shards = ShuffleRoute.to(bucket_count(spark, total_bytes, _SHARD_BYTES))
    texts_df = texts_df.withColumn(
        "shard", expr(f"int(pmod(doc_id ^ text_hash, {shards.targets}))")
    )
    with working_tables(spark) as store:
        sorted_df = texts_df.sortWithinPartitions("doc_id", "text_hash")
        anchors_df = find_shared_anchors(
            sorted_df, shards, total_bytes, window, hot_anchor_threshold, store
        )
        anchors_df, anchor_bytes = measured(store, anchors_df, F.sum(length("anchors")))
        marked_df = store(
            texts_df.withColumn(
                "text", apply_in_blocks(_compress_texts, col("text"), "binary")
            )
            .unionByName(
                anchors_df.select("shard", "anchors").dropna(), allowMissingColumns=True
            )
            .repartition("shard")
            .sortWithinPartitions(
                "shard", asc_nulls_first("doc_id"), "text_hash", "anchors"
            )
            .mapInArrow(
                partial(_mark_texts, window),
                "doc_id long, text_hash long, text binary, marks binary",
            )
        )
        disk_budget = max(int(total_bytes * _WAVE_SHARE), _MIN_WAVE_BYTES)
        match_dfs = _find_matches_in_passes(
            marked_df, anchors_df, anchor_bytes // 8, disk_budget, window, shards, store
        )
        spans_df = (
            union_all(match_dfs)
            .groupBy("shard")
            .applyInArrow(
                lambda packets: _spans(packets, window),
                f"doc_id long, text_hash long, spans {_SPANS_TYPE}",
            )
        )
        results_df = materialize(spans_df, "spans")
    return with_findings(
        documents_df,
        results_df,
        lambda result: _cut(coalesce(result["spans"], array().cast(_SPANS_TYPE))),
    )


def _find_matches_in_passes(
    marked_df: DataFrame,
    anchors_df: DataFrame,
    num_markers: int,
    room: int,
    window: int,
    shards: ShuffleRoute,
    store: Store,
) -> list[DataFrame]:
    """Return each pass's matches, limiting its runs to about ``room`` bytes. All but the last are materialized."""
    hot_anchors, num_hot_markers = _find_hot_anchors(anchors_df)
    # Until the first pass reports metrics, assume no savings from map-side deduplication or compression.
    num_suffixes = num_markers + num_hot_markers * (window - anchor_length(window)) // 2
    run_bytes = num_suffixes * _suffix_dtype(window).itemsize
    match_dfs, pass_metrics, slots = [], [], range(0)
    while True:
        slots, buckets = _next_wave(
            marked_df.sparkSession, slots.stop, num_suffixes, run_bytes, room
        )
        runs_df = marked_df.mapInArrow(
            partial(_emit_sorted_runs, window, slots, hot_anchors, buckets),
            _PACKET_SCHEMA,
        )
        if slots.stop == _NUM_HASH_SLOTS:
            return [*match_dfs, _find_matches_in_runs(runs_df, window, buckets, shards)]
        observation, suffix_count = Observation(), F.sum(length("prefix_lengths"))
        packet_bytes = suffix_count + F.sum(length("tails")) + F.sum(length("verdicts"))
        runs_df = runs_df.observe(
            observation, suffix_count.alias("suffixes"), packet_bytes.alias("bytes")
        )
        matches_df = _find_matches_in_runs(runs_df, window, buckets, shards)
        match_dfs.append(
            store(
                matches_df.groupBy("shard").applyInArrow(
                    _sort_matches_by_position, matches_df.schema
                )
            )
        )
        pass_metrics.append(
            [observation.get.get(name) or 0 for name in ("suffixes", "bytes")]
        )
        num_suffixes, run_bytes = (
            sum(values) * _NUM_HASH_SLOTS // slots.stop for values in zip(*pass_metrics)
        )


def _find_hot_anchors(anchors_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return the most frequent hot anchors, sorted by ID, and their approximate total occurrence count."""
    hot_anchors_df = (
        anchors_df.select("crowded", "times").dropna().orderBy(desc("times"), "crowded")
    )
    top_anchors = hot_anchors_df.limit(_MAX_HOT_ANCHORS).toArrow()
    return np.sort(top_anchors["crowded"].to_numpy()), int(
        top_anchors["times"].to_numpy().sum(dtype=float)
    )


def _next_wave(
    spark: SparkSession, first: int, suffixes: int, run_bytes: int, room: int
) -> tuple[range, ShuffleRoute]:
    """Return the next pass's hash slots and buckets, using the fewest equal passes that each fit in ``room`` bytes.

    ``suffixes`` and ``run_bytes`` are totals over all slots. Each relay level writes another copy of the runs to disk.
    """
    remaining_slots = _NUM_HASH_SLOTS - first
    for num_passes in range(1, remaining_slots + 1):
        num_slots = -(-remaining_slots // num_passes)
        buckets = ShuffleRoute.to(
            bucket_count(
                spark, suffixes * num_slots // _NUM_HASH_SLOTS, _SUFFIXES_PER_TASK
            )
        )
        if run_bytes * num_slots * len(buckets.widths) <= room * _NUM_HASH_SLOTS:
            break
    return range(first, first + num_slots), buckets


def _find_matches_in_runs(
    runs_df: DataFrame, window: int, buckets: ShuffleRoute, shards: ShuffleRoute
) -> DataFrame:
    """Merge the runs in each bucket and return packed matches (``verdicts``) keyed by their text's ``shard``."""
    matches_df = (
        buckets.relay(runs_df, partial(_repartition_runs, window))
        .groupBy("bucket")
        .applyInArrow(
            lambda packets: _merge_bucket(packets, window, shards),
            "shard long, verdicts binary",
        )
    )
    return shards.relay(
        matches_df,
        lambda packets, next_route: _route_to_shards(
            _unpack_matches(packets), next_route
        ),
    )


def _sort_matches_by_position(packets: pa.Table) -> pa.Table:
    """Sort a shard's matches by text and offset so that they compress to a few bytes each."""
    matches, _ = arrays.unpack(packets["verdicts"].combine_chunks(), _MATCH_DTYPE)
    sorted_matches = matches.take(
        np.lexsort((matches["start"], matches["doc_id"] ^ matches["text_hash"]))
    )
    packed = arrays.pack(
        sorted_matches,
        np.append(
            np.arange(0, len(sorted_matches), _MATCHES_PER_ROW), len(sorted_matches)
        ),
    )
    return pa.table(
        {"shard": pa.repeat(packets["shard"][0], len(packed)), "verdicts": packed}
    )


def _compress_texts(contents: pa.Array) -> pa.Array:
    """Compress each value as a Zstandard frame. Spark's default shuffle codec saves only about 20% on prose."""
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, contents.to_numpy(False)),
        pa.binary(),
    )


def _decompress_texts(
    rows: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield blocks of rows with their text bytes and offsets. Blocks are bounded by uncompressed size."""
    frames = rows["text"].to_pylist()
    decompress = zstandard.ZstdDecompressor().decompress
    for block in arrays.block_slices_from_lengths(
        np.fromiter(map(zstandard.frame_content_size, frames), np.int64)
    ):
        yield rows[block], *arrays.unpack(
            pa.array(map(decompress, frames[block]), pa.large_binary())
        )


def _cut(spans: Column) -> Column:
    def build_result(content: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(content))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return struct(
            spans.alias("spans"),
            array_join(segments, "").cast("binary").alias("kept_bytes"),
            array_join(transform(segments, _trim_partial_utf8), "").alias("kept_text"),
        )

    return evaluate_once(coalesce("text", lit("")).cast("binary"), build_result)


def _trim_partial_utf8(piece: Column) -> Column:
    return coalesce(
        try_validate_utf8(piece),
        btrim(make_valid_utf8(piece), lit("\N{REPLACEMENT CHARACTER}")),
    )


def _suffix_dtype(window: int) -> np.dtype:
    """Return the dtype of a sortable suffix: its bytes, reversed preceding bytes, location and partition key length."""
    content_fields = [("ahead", "u1", window), ("ahead_length", "u1")]
    content_fields += [
        ("behind", "u1", window - anchor_length(window)),
        ("behind_length", "u1"),
    ]
    return np.dtype(
        [
            *content_fields,
            ("doc_rank", ">u8"),
            ("text_hash", ">i8"),
            ("start", ">i4"),
            ("routing_bytes", "u1"),
        ]
    )


def _as_byte_matrix(suffixes: np.ndarray) -> np.ndarray:
    return suffixes.view(np.uint8).reshape(-1, suffixes.itemsize)


def _count_windows(suffixes: np.ndarray) -> np.ndarray:
    return (
        suffixes["ahead_length"].astype(int)
        + suffixes["behind_length"]
        - suffixes["ahead"].shape[1]
        + 1
    )


def _extract_suffixes(
    batch: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    phrases: Phrases,
    window: int,
) -> np.ndarray:
    """Build suffix records for the given phrases of a batch. The phrases must be sorted by position."""
    suffixes = np.zeros(len(phrases.text), _suffix_dtype(window))
    suffixes["ahead_length"] = (
        phrases.first_window + phrases.windows + window - 1 - phrases.anchor_place
    )
    suffixes["behind_length"] = phrases.anchor_place - phrases.first_window
    suffixes["doc_rank"] = (
        batch["doc_id"].to_numpy()[phrases.text].view(np.uint64) ^ _SIGN_BIT
    )
    suffixes["text_hash"] = batch["text_hash"].to_numpy()[phrases.text]
    suffixes["start"] = phrases.first_window - offsets[phrases.text]
    suffixes["routing_bytes"] = anchor_length(window)

    base_offset = phrases.first_window[0]
    max_lookbehind = suffixes["behind"].shape[1]
    padded = np.pad(
        data[base_offset : phrases.anchor_place[-1] + window], (max_lookbehind, window)
    )
    context = sliding_window_view(padded, max_lookbehind + window)[
        phrases.anchor_place - base_offset
    ]
    for field, content in (
        ("ahead", context[:, max_lookbehind:]),
        ("behind", context[:, max_lookbehind - 1 :: -1]),
    ):
        suffixes[field] = content * (
            np.arange(content.shape[1], dtype=np.uint8)
            < suffixes[f"{field}_length"][:, None]
        )
    return suffixes


def _explode_windows(suffixes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one suffix per window, in batches no larger than the input."""
    window = suffixes["ahead"].shape[1]
    max_lookbehind = suffixes["behind"].shape[1]
    for lookbehind in range(max_lookbehind + 1):
        exploded = suffixes[
            (suffixes["behind_length"] >= lookbehind)
            & (suffixes["ahead_length"] >= window - lookbehind)
        ]
        exploded["ahead"] = np.hstack(
            [
                exploded["behind"][:, :lookbehind][:, ::-1],
                exploded["ahead"][:, : window - lookbehind],
            ]
        )
        exploded["start"] += exploded["behind_length"] - lookbehind
        exploded["ahead_length"], exploded["behind"], exploded["behind_length"] = (
            window,
            0,
            0,
        )
        exploded["routing_bytes"] = window
        yield exploded


def _emit_sorted_runs(
    window: int,
    lots: range,
    crowded: np.ndarray,
    buckets: ShuffleRoute,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for suffixes in arrays.coalesce_arrays(
        _iter_selected_suffixes(window, lots, batches), _SUFFIXES_PER_TASK
    ):
        unresolved, matches = _sort_and_deduplicate(suffixes)
        is_hot = arrays.isin_sorted(
            compute_anchor_ids(unresolved["ahead"][:, : anchor_length(window)]), crowded
        )
        yield from _build_packets(unresolved.compress(~is_hot), matches, buckets)
        for exploded in arrays.coalesce_arrays(
            _explode_windows(unresolved.compress(is_hot)), _SUFFIXES_PER_TASK
        ):
            yield from _build_packets(*_sort_and_deduplicate(exploded), buckets)


def _iter_selected_suffixes(
    window: int, lots: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Decompress texts and yield the suffixes at markers whose hash slot is in ``lots``."""
    for block, data, offsets in chain.from_iterable(map(_decompress_texts, batches)):
        markers, marker_offsets = arrays.unpack(block["marks"], _MARKER_DTYPE)
        cumulative_gaps = arrays.lengths_to_offsets(markers["gap"])
        selected_indices = np.flatnonzero(
            (markers["lot"] >= lots[0]) & (markers["lot"] <= lots[-1])
        )
        for batch_start in range(0, len(selected_indices), _MARKERS_PER_BATCH):
            indices = selected_indices[batch_start : batch_start + _MARKERS_PER_BATCH]
            selected = markers.take(indices)
            text_indices = np.searchsorted(marker_offsets, indices, "right") - 1
            starts = (
                offsets[text_indices]
                + cumulative_gaps[indices + 1]
                - cumulative_gaps[marker_offsets[text_indices]]
            )
            phrases = Phrases(
                text_indices,
                starts,
                selected["windows"],
                starts + selected["behind"],
                selected["lot"],
            )
            yield _extract_suffixes(block, data, offsets, phrases, window)


def _mark_texts(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield texts with shared anchors, adding ``marks``. Each shard's anchor rows must precede its compressed texts."""
    shard = None
    shared_anchors = np.empty(0, np.int64)
    for batch in batches:
        group_keys = 2 * batch["shard"].to_numpy().astype(np.int64) + batch[
            "anchors"
        ].is_null().to_numpy(False)
        for start, end in pairwise(
            [*np.flatnonzero(arrays.is_run_start(group_keys)), len(batch)]
        ):
            rows, (group_shard, has_texts) = batch[start:end], divmod(
                group_keys[start], 2
            )
            shard, shared_anchors = group_shard, (
                shared_anchors if group_shard == shard else shared_anchors[:0]
            )
            if not has_texts:
                shared_anchors = np.sort(
                    np.append(
                        shared_anchors, arrays.unpack(rows["anchors"], np.int64)[0]
                    )
                )
                shared_anchors = shared_anchors[arrays.is_run_start(shared_anchors)]
                continue
            for block, data, offsets in _decompress_texts(rows):
                yield _with_markers(block, data, offsets, shared_anchors, window)


def _with_markers(
    block: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    wanted: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    chunks = []
    counts = np.zeros(len(block), np.int64)
    for phrases in iter_phrases(data, offsets, window):
        is_shared = arrays.isin_sorted(phrases.anchor, wanted)
        text_indices, starts, windows, positions, anchors = (
            column[is_shared] for column in phrases
        )
        chunks.append(
            arrays.record_array(
                _MARKER_DTYPE,
                starts - offsets[text_indices],
                windows,
                positions - starts,
                anchors % _NUM_HASH_SLOTS,
            )
        )
        counts += np.bincount(text_indices, minlength=len(block))
    markers = arrays.concat_arrays(chunks)
    marker_offsets = arrays.lengths_to_offsets(counts[counts > 0])
    gaps = np.diff(markers["gap"], prepend=0)
    gaps[marker_offsets[:-1]] = markers["gap"][marker_offsets[:-1]]
    markers["gap"] = gaps
    marked_rows = block.select(["doc_id", "text_hash", "text"]).filter(counts > 0)
    return marked_rows.append_column("marks", arrays.pack(markers, marker_offsets))


def _build_packets(
    unsettled: np.ndarray, verdicts: np.ndarray, buckets: ShuffleRoute
) -> Iterator[pa.RecordBatch]:
    """Yield the matches found so far, then the sorted suffixes hash-partitioned by prefix into one run per bucket."""
    targets, packed_matches = arrays.pack_evenly(verdicts, buckets.addresses)
    yield _build_packet_batch(targets, verdicts=packed_matches)
    starts = np.arange(len(unsettled)) * unsettled.itemsize
    hashes = arrays.hash_segments(
        unsettled.view(np.uint8), starts, starts + unsettled["routing_bytes"]
    )
    targets = buckets.address((hashes % np.uint64(buckets.targets)).view(np.int64))
    bucket_order = np.argsort(targets, kind="stable")
    run_starts = np.flatnonzero(arrays.is_run_start(targets[bucket_order]))
    prefix_lengths, tails = front_code(
        _as_byte_matrix(unsettled.take(bucket_order)),
        np.append(run_starts, len(targets)),
    )
    yield _build_packet_batch(
        targets[bucket_order[run_starts]],
        prefix_lengths=prefix_lengths,
        tails=_compress_texts(tails),
    )


def _build_packet_batch(targets: np.ndarray, **content: pa.Array) -> pa.RecordBatch:
    empty_columns = dict.fromkeys(
        ("prefix_lengths", "tails", "verdicts"), pa.repeat(b"", len(targets))
    )
    return pa.record_batch({"bucket": targets} | empty_columns | content)


def _sort_and_deduplicate(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_suffixes = suffixes.take(
        np.argsort(as_byte_strings(_as_byte_matrix(suffixes)), kind="stable")
    )
    is_unresolved, matches = _deduplicate_suffixes(
        sorted_suffixes, common_prefix_lengths(_as_byte_matrix(sorted_suffixes))
    )
    return sorted_suffixes.compress(is_unresolved), matches


def _deduplicate_suffixes(
    suffixes: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the sorted suffixes that remain unresolved, and matches for the duplicates.

    Among identical suffixes, only the first in each text of the earliest document remains unresolved.
    Copies of a suffix from duplicate rows share a single match.
    """

    def find_group_starts(end_field: str) -> np.ndarray:
        return np.maximum.accumulate(
            np.arange(len(suffixes)) * (shared < suffixes.dtype.fields[end_field][1])
        )

    is_later_doc = (
        suffixes["doc_rank"] != suffixes["doc_rank"][find_group_starts("doc_rank")]
    )
    first_in_text = find_group_starts("start")
    shifts = np.where(
        is_later_doc, 0, suffixes["start"] - suffixes["start"][first_in_text]
    )
    is_match = (is_later_doc | (shifts > 0)) & (shared < suffixes.itemsize)
    matches = _build_matches(
        suffixes.compress(is_match),
        0,
        _count_windows(suffixes)[is_match],
        shifts[is_match],
    )
    return ~is_later_doc & (first_in_text == np.arange(len(suffixes))), matches


def _match_partial_overlaps(suffixes: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Find duplicate windows among sorted suffixes that share an anchor but differ in the surrounding bytes.

    Windows starting ``n`` bytes before the anchor are equal if those ``n`` bytes match and the
    suffixes' common prefix covers the rest of the window.
    """
    window = suffixes["ahead"].shape[1]
    max_lookbehind = suffixes["behind"].shape[1]
    shares_previous_anchor = shared >= anchor_length(window)
    is_candidate = shares_previous_anchor | np.roll(shares_previous_anchor, -1)
    suffixes = suffixes.compress(is_candidate)
    shared = shared[is_candidate]

    behind_order = np.argsort(as_byte_strings(suffixes["behind"]))
    behind_lcps = common_prefix_lengths(suffixes["behind"][behind_order])
    behind_rank = np.argsort(behind_order)
    doc_rank = suffixes["doc_rank"].astype(np.uint64)
    is_duplicate = np.zeros((len(suffixes), max_lookbehind + 2), bool)
    for lookbehind in range(max_lookbehind + 1):
        group_keys = (
            np.cumsum(shared < window - lookbehind) << 32
            | np.cumsum(behind_lcps < lookbehind)[behind_rank]
        )
        indices = np.flatnonzero(
            (suffixes["behind_length"] >= lookbehind)
            & (suffixes["ahead_length"] >= window - lookbehind)
        )
        indices = indices[np.argsort(group_keys[indices], kind="stable")]
        is_group_start = arrays.is_run_start(group_keys[indices])
        min_doc_rank = np.minimum.reduceat(
            doc_rank[indices], np.flatnonzero(is_group_start)
        )
        duplicate_indices = indices[
            doc_rank[indices] > min_doc_rank[np.cumsum(is_group_start) - 1]
        ]
        is_duplicate[
            duplicate_indices, suffixes["behind_length"][duplicate_indices] - lookbehind
        ] = True
    starts, ends = arrays.find_true_runs(is_duplicate.ravel())
    return _build_matches(
        suffixes.take(starts // (max_lookbehind + 2)),
        starts % (max_lookbehind + 2),
        ends - starts,
        0,
    )


def _build_matches(
    suffixes: np.ndarray,
    offsets: np.ndarray | int,
    window_counts: np.ndarray,
    shifts: np.ndarray | int,
):
    doc_ids = (suffixes["doc_rank"] ^ _SIGN_BIT).view(np.int64)
    return arrays.record_array(
        _MATCH_DTYPE,
        doc_ids,
        suffixes["text_hash"],
        suffixes["start"] + offsets,
        window_counts,
        shifts,
    )


def _merge_packet_runs(packets: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the packets' runs and return the sorted suffixes with their common prefix lengths."""
    dtype = _suffix_dtype(window)
    decompress = zstandard.ZstdDecompressor().decompress
    encoded_runs = zip(
        packets["prefix_lengths"].to_pylist(), packets["tails"].to_pylist()
    )
    runs = [
        read_run(lengths, decompress(tails), dtype.itemsize)
        for lengths, tails in encoded_runs
        if lengths
    ]
    rows, prefix_lengths = decode_run(merge_runs(runs, dtype.itemsize), dtype.itemsize)
    return rows.view(dtype).ravel(), prefix_lengths


def _unpack_matches(packets: pa.Table) -> np.ndarray:
    """Unpack matches in a deterministic order, regardless of the order in which packets arrived."""
    return arrays.unpack(packets["verdicts"].sort().combine_chunks(), _MATCH_DTYPE)[0]


def _repartition_runs(
    window: int, packets: pa.Table, buckets: ShuffleRoute
) -> pa.Table:
    return pa.Table.from_batches(
        _build_packets(
            _merge_packet_runs(packets, window)[0], _unpack_matches(packets), buckets
        )
    )


def _merge_bucket(packets: pa.Table, window: int, shards: ShuffleRoute) -> pa.Table:
    sorted_suffixes, prefix_lengths = _merge_packet_runs(packets, window)
    is_unresolved, full_matches = _deduplicate_suffixes(sorted_suffixes, prefix_lengths)
    partial_matches = _match_partial_overlaps(
        sorted_suffixes.compress(is_unresolved), prefix_lengths[is_unresolved]
    )
    return _route_to_shards(
        arrays.concat_arrays([_unpack_matches(packets), full_matches, partial_matches]),
        shards,
    )


def _route_to_shards(verdicts: np.ndarray, shards: ShuffleRoute) -> pa.Table:
    shard_ids = (verdicts["doc_id"] ^ verdicts["text_hash"]) % shards.targets
    return pa.table(
        arrays.pack_by_target(verdicts, shards.address(shard_ids)),
        ["shard", "verdicts"],
    )


def _spans(packets: pa.Table, window: int) -> pa.Table:
    """Compute spans for a shard's texts. Window positions pack the text index (high 32 bits) and offset (low 32 bits)."""
    matches, _ = arrays.unpack(packets["verdicts"].combine_chunks(), _MATCH_DTYPE)
    matches = matches.take(np.lexsort((matches["doc_id"], matches["text_hash"])))
    is_text_start = arrays.is_run_start(matches["doc_id"]) | arrays.is_run_start(
        matches["text_hash"]
    )
    starts = (np.cumsum(is_text_start) - 1 << 32) + matches["start"]
    counts = matches["windows"]
    shifts = matches["shift"]
    is_backref = shifts > 0
    bounds = _merge_intervals(starts[~is_backref], (starts + counts)[~is_backref])
    while len(
        new_bounds := _propagate_boundaries(
            bounds, starts[is_backref], counts[is_backref], shifts[is_backref]
        )
    ):
        bounds = _merge_intervals(
            np.append(bounds[::2], new_bounds[::2]),
            np.append(bounds[1::2], new_bounds[1::2]),
        )

    text_indices, offsets = np.divmod(
        _merge_intervals(bounds[::2], bounds[1::2] + window - 1), 1 << 32
    )
    group_starts = np.flatnonzero(arrays.is_run_start(text_indices[::2]))
    spans = records(
        start=offsets[::2].astype(np.int32), end=offsets[1::2].astype(np.int32)
    )
    text_keys = matches.compress(is_text_start).take(text_indices[::2][group_starts])
    columns = {name: text_keys[name] for name in ("doc_id", "text_hash")}
    return pa.table(
        columns
        | {"spans": arrays.to_list_array(spans, np.append(group_starts, len(spans)))}
    )


def _propagate_boundaries(
    bounds: np.ndarray, starts: np.ndarray, counts: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Return the boundaries of windows outside the given intervals that duplicate a window inside them."""
    new_bounds = [bounds[:0]]
    for batch_start in range(0, len(starts), _MATCHES_PER_BATCH):
        batch = slice(batch_start, batch_start + _MATCHES_PER_BATCH)
        windows = arrays.concat_ranges(starts[batch], counts[batch])
        covered, source_covered = (
            np.searchsorted(
                bounds,
                [windows, windows - np.repeat(shifts[batch], counts[batch])],
                "right",
            )
            % 2
        )
        new_bounds.append(
            _merge_intervals(
                windows[source_covered > covered], windows[source_covered > covered] + 1
            )
        )
    return np.concatenate(new_bounds)


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals and return their interleaved starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
    return np.column_stack(
        [np.delete(starts, merge_indices + 1), np.delete(ends, merge_indices)]
    ).ravel()
