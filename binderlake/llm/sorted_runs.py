"""Front coding and k-way loser tree merge for sorted runs of fixed-width strings.

Front coding stores each string as the length of its longest common prefix (LCP) with the previous string,
plus the remaining tail. The loser tree stores its entries in the same form, relative to the string they last
lost to (Bingmann, Eberle and Sanders, "Engineering parallel string sorting", 2017). Of two
entries, the one with the longer LCP with that string sorts first. Bytes are compared only to break ties,
and only in the tails, since the prefixes are not stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from binderlake.llm.arrays import lengths_to_offsets, pack

# The common prefix length, and the remaining bytes as a big-endian integer.
FrontCodedString = tuple[int, int]

_EXHAUSTED = (-1, 0)


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Convert the rows of a byte matrix to fixed-width strings that NumPy sorts bytewise."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the common prefix length between each row of a byte matrix and the previous row."""
    is_mismatch = np.ones((len(rows), rows.shape[1] + 1), bool)
    is_mismatch[1:, :-1] = rows[1:] != rows[:-1]
    return is_mismatch.argmax(axis=1).astype(np.uint8)


def front_code(rows: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each sorted run of a byte matrix as prefix lengths and tails. Runs must be contiguous and non-empty."""
    prefix_lengths = common_prefix_lengths(rows)
    prefix_lengths[offsets[:-1]] = 0
    tails = rows[np.arange(rows.shape[1], dtype=np.uint8) >= prefix_lengths[:, None]]
    return pack(prefix_lengths, offsets), pack(
        tails, lengths_to_offsets(rows.shape[1] - prefix_lengths)[offsets]
    )


def read_run(
    prefix_lengths: bytes, tails: bytes, width: int
) -> Iterator[FrontCodedString]:
    """Yield the prefix length and tail of each string in a front-coded run."""
    end = 0
    for prefix_length in prefix_lengths:
        start, end = end, end + width - prefix_length
        yield prefix_length, int.from_bytes(tails[start:end])


def merge_runs(
    runs: Sequence[Iterator[FrontCodedString]], width: int
) -> Iterator[FrontCodedString]:
    """Merge front-coded runs into one, using ``log2(len(runs))`` comparisons per string."""
    num_runs = len(runs)
    prefix_lengths = [0] * num_runs
    tails = [0] * num_runs
    tail_masks = [(1 << 8 * length) - 1 for length in range(width + 1)]
    losers: list[int | None] = [None] * num_runs

    def advance_run(winner: int) -> int | None:
        """Sift a run's next string up the tree. During initialization, stop at the first empty node."""
        prefix_lengths[winner], tails[winner] = next(runs[winner], _EXHAUSTED)
        node = num_runs + winner
        while node := node >> 1:
            other = losers[node]
            if other is None:
                losers[node] = winner
                return None
            if prefix_lengths[other] > prefix_lengths[winner]:
                losers[node], winner = winner, other
            elif prefix_lengths[other] == prefix_lengths[winner] >= 0:
                if tails[other] < tails[winner]:
                    losers[node], winner, other = winner, other, winner
                tail_length = ((tails[other] ^ tails[winner]).bit_length() + 7) >> 3
                prefix_lengths[other] = width - tail_length
                tails[other] &= tail_masks[tail_length]
        return winner

    min_run_index = None
    for run_index in range(num_runs):
        min_run_index = advance_run(run_index)
    while min_run_index is not None and prefix_lengths[min_run_index] >= 0:
        yield prefix_lengths[min_run_index], tails[min_run_index]
        min_run_index = advance_run(min_run_index)


def decode_run(
    run: Iterable[FrontCodedString], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a front-coded run into a byte matrix and the :func:`common_prefix_lengths` stored in the run."""
    buffer = bytearray()
    prefix_lengths = bytearray()
    row = b""
    for prefix_length, tail in run:
        row = row[:prefix_length] + tail.to_bytes(width - prefix_length)
        buffer += row
        prefix_lengths.append(prefix_length)
    return np.frombuffer(buffer, np.uint8).reshape(-1, width), np.frombuffer(
        prefix_lengths, np.uint8
    )
