"""NumPy and Arrow helpers that let a task work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in blocks of about this size, so that the arrays made of them stay in the CPU's cache.
BLOCK_BYTES = 1 << 19

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Scripts without spaces count each character as a word. Other non-ASCII signs separate words.
_WIDE_SEPARATORS = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pN\pM]"
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the finalizer of SplitMix64)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of its piece, for each element of consecutive pieces."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All ``range(start, start + length)``, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return changes


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each consecutive piece, 0 for an empty one."""
    filled = np.diff(offsets) > 0
    sums = np.zeros(len(filled), values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def isin_sorted(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered.take(np.searchsorted(ordered, values), mode="clip") == values


def coalesce_arrays(pieces: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Join consecutive arrays until they have ``size`` elements. No result is empty."""
    waiting, elements = [], 0
    for piece in pieces:
        waiting.append(piece)
        elements += len(piece)
        if elements >= size:
            whole = concat_arrays(waiting)
            waiting = []
            elements = 0
            yield whole
    if elements:
        yield concat_arrays(waiting)


def concat_arrays(pieces: list[np.ndarray]) -> np.ndarray:
    """Concatenate arrays of one type byte for byte. NumPy would convert records field by field."""
    return np.concatenate([piece.view(np.uint8) for piece in pieces]).view(
        pieces[0].dtype
    )


def record_array(layout: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Records from a column, or a constant, for each field."""
    result = np.empty(len(columns[0]), layout)
    for name, column in zip(layout.names, columns, strict=True):
        result[name] = column
    return result


def unpack(
    values: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The contents of strings or binaries without nulls as one array of ``dtype``, and their offsets in it."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Consecutive pieces of an array as binaries, the inverse of :func:`unpack`."""
    content = np.ascontiguousarray(values).view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_by_target(
    values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """The distinct targets, and for each one binary with its values. A shuffle moves these far faster than rows."""
    order = np.argsort(targets, kind="stable")
    firsts = np.flatnonzero(is_run_start(targets[order]))
    return targets[order[firsts]], pack(
        values.take(order), np.append(firsts, len(values))
    )


def pack_evenly(values: np.ndarray, buckets: int) -> tuple[np.ndarray, pa.Array]:
    """Records that only pass through a shuffle, in small packets that are spread evenly over all buckets."""
    offsets = np.append(np.arange(0, len(values), 256), len(values))
    hashes = hash_segments(
        values.view(np.uint8),
        offsets[:-1] * values.itemsize,
        offsets[1:] * values.itemsize,
    )
    return (hashes % np.uint64(buckets)).view(np.int64), pack(values, offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Consecutive pieces of an array as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(values: pa.Array) -> np.ndarray:
    """The offsets of Arrow lists in their flattened values. A null list is empty."""
    return lengths_to_offsets(pc.list_value_length(values).fill_null(0).to_numpy())


def block_slices(values: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut strings, binaries or lists into blocks of about ``size`` bytes or items. No value is cut."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return block_slices_from_lengths(lengths.fill_null(0).to_numpy(), size)


def block_slices_from_lengths(
    lengths: np.ndarray, size: int = BLOCK_BYTES
) -> Iterator[slice]:
    """:func:`block_slices` for values of these lengths."""
    # Each value also counts for what is kept about it, which limits the rows of a block of tiny texts.
    starts = lengths_to_offsets(lengths + 64)[:-1]
    edges = [*np.flatnonzero(is_run_start(starts // size)).tolist(), len(lengths)]
    return map(slice, edges, edges[1:])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one little-endian integer, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty piece ``data[start:end]``."""
    loads = sliding_uint64(data)

    def chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return loads[positions] << (64 - 8 * np.minimum(remaining, 8)).astype(np.uint64)

    lengths = ends - starts
    hashes = mix64(chunks(starts, lengths) + lengths.astype(np.uint64) * GOLDEN_RATIO)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    steps = 8 * concat_ranges(1, further)
    piece = np.repeat(long, further)
    rest = mix64(
        mix64(chunks(starts[piece] + steps, lengths[piece] - steps))
        + steps.astype(np.uint64)
    )
    hashes[long] += sum_segments(rest, lengths_to_offsets(further))
    return hashes


def split_normalized_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased runs of letters and digits: bytes, word starts, word ends, and each text's word offsets."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WIDE_SEPARATORS, r" \1 "
    )
    return split_words(lowered, _IS_WORD_BYTE)


def split_words(
    texts: pa.Array, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`plain_words`, for the runs of the bytes that a table marks. A space must not be one."""
    spaced = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    data, offsets = unpack(spaced)
    starts, ends = find_true_runs(is_word_byte.take(data))
    return data, starts, ends, np.searchsorted(starts, offsets)
