"""Word shingling and fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017).

Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text's shingle set contains its distinct
sequences of ``width`` words. A shorter text yields one shingle, and a text with no words yields an empty set.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from binderlake.llm import arrays

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

# A bin stores the round number in its high bits and the hash in its low bits, so earlier rounds take precedence.
_ROUND_BITS = 16
_EMPTY_BIN = np.iinfo(np.uint64).max


class Banding(NamedTuple):
    """LSH banding of a sketch into ``bands`` bands of ``rows`` values. Texts that match on a full band are candidates."""

    bands: int
    rows: int

    @classmethod
    def catching(cls, similarity: float, false_negative_rate: float) -> Banding:
        """Size bands to match about a third of the time at this Jaccard similarity, using enough to meet the target rate."""
        rows_per_band = max(
            rows for rows in range(1, 17) if rows == 1 or similarity**rows >= 0.3
        )
        return cls.of_length(rows_per_band, similarity, false_negative_rate)

    @classmethod
    def of_length(
        cls, rows: int, similarity: float, false_negative_rate: float
    ) -> Banding:
        """Choose enough bands of ``rows`` values to meet ``false_negative_rate`` for pairs of this similarity."""
        return cls(
            (
                1
                if similarity == 1
                else math.ceil(math.log(false_negative_rate, 1 - similarity**rows))
            ),
            rows,
        )


def exact_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return a text's distinct shingles as unhashed word tuples."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array with per-text offsets."""
    data, starts, ends, word_offsets = arrays.split_words(
        pc.ascii_lower(texts), _IS_WORD_BYTE
    )
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that a short text still forms one full shingle.
    text_starts = word_offsets[:-1] + width * np.arange(len(texts))
    word_hashes = np.zeros(len(starts) + width * len(texts), np.uint64)
    word_hashes[arrays.concat_ranges(text_starts, word_counts)] = arrays.hash_segments(
        data, starts, ends
    )
    shingle_hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingle_hashes = arrays.mix64(
            shingle_hashes + word_hashes[offset : offset + len(shingle_hashes)]
        )

    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = shingle_hashes[arrays.concat_ranges(text_starts, counts)]
    offsets = arrays.lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first_occurrence = arrays.is_run_start(hashes)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        hashes[is_first_occurrence],
        arrays.lengths_to_offsets(is_first_occurrence)[offsets],
    )


def compute_sketches(
    hashes: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute a sketch of ``num_bins`` values per set for estimating Jaccard similarity.

    Each round hashes every element to a bin and a pseudorandom value. A bin keeps the minimum value from
    the first round that fills it. A set is finished once all its bins are filled, after about
    ``num_bins * log(num_bins)`` hashes. From round ``num_bins`` onward, all elements are assigned to each bin
    in turn, which guarantees that every bin of a non-empty set is filled. The fraction of matching bins is an
    unbiased estimate of the Jaccard similarity and satisfies Chernoff bounds regardless of set size.
    """
    counts = np.diff(offsets)
    bins = np.full((len(counts), num_bins), _EMPTY_BIN)
    pending_sets = np.flatnonzero(counts)
    num_rounds = 0
    while len(pending_sets):
        elements = hashes[
            arrays.concat_ranges(offsets[pending_sets], counts[pending_sets])
        ]
        rounds = np.arange(
            num_rounds,
            num_rounds := min(num_rounds + num_rounds // 4 + 1, 2 * num_bins),
            dtype=np.uint64,
        )[:, None]
        round_hashes = arrays.mix64(elements + rounds * arrays.GOLDEN_RATIO)
        bin_indices = (round_hashes & np.uint64(0xFFFFFFFF)) * np.uint64(
            num_bins
        ) >> np.uint64(32)
        if num_rounds > num_bins:
            bin_indices = np.where(
                rounds < num_bins, bin_indices, rounds - np.uint64(num_bins)
            )
        flat_indices = np.repeat(
            pending_sets * num_bins, counts[pending_sets]
        ) + bin_indices.view(np.int64)
        values = rounds << np.uint64(64 - _ROUND_BITS) | round_hashes >> np.uint64(
            _ROUND_BITS
        )
        np.minimum.at(bins.ravel(), flat_indices.ravel(), values.ravel())
        pending_sets = pending_sets[(bins[pending_sets] == _EMPTY_BIN).any(axis=1)]
    return bins


def compute_band_keys(sketches: np.ndarray, banding: Banding) -> np.ndarray:
    """Hash each band of each sketch, seeded with the band index."""
    keys = np.arange(banding.bands, dtype=np.uint64)
    for row in range(banding.rows):
        keys = arrays.mix64(keys + sketches[:, row :: banding.rows])
    return keys
