"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019), using only Spark built-ins.

A text is treated as a sequence of k-mers, with repeats made distinct by their occurrence number. Each
fingerprint coordinate ranks the k-mers randomly, takes the smallest few, restores their text order and
hashes the tuple. Two texts match in a coordinate only if they share those k-mers in the same order, so
similarity decreases with edit distance, even when passages are only reordered.

The rankings are rotations of a single hash ring. Each is still uniformly random, and one sort plus a
binary search per coordinate replaces a full pass over the text per coordinate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from binderlake.llm.frames import count_below, temp_column_name

# Token patterns for k-mers. Words are split every 16 characters, and each ideograph is a separate token.
WORD_PATTERN = r"[\x21-\x{2E7F}]{1,16}|\S"
CHARACTER_PATTERN = r"(?s)."

# Each k-mer is packed into a long (signed 32-bit hash high, position low) so that arrays sort as primitives.
_POSITION_MASK = (1 << 32) - 1


def with_fingerprint(
    documents: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    *,
    k: int = 2,
    tuple_size: int = 2,
    coordinates: int = 64,
    units: str = WORD_PATTERN,
) -> DataFrame:
    """Add ``output_col``, a deterministic fingerprint of the text as an array of ``coordinates`` integers.

    The full text is processed in ``O(n log n)`` time. A text with fewer than ``k`` tokens is a single k-mer, so
    null, empty and blank texts share a fingerprint. Hash ties go to the earlier k-mer. Rows are processed
    independently without a shuffle, so duplicates are preserved and empty input produces empty output.
    """
    tokens_col, kmers_col, run_starts_col, ring_col = (
        temp_column_name() for _ in range(4)
    )
    # Put each array in its own column, because an expression inside a lambda is re-evaluated for every element.
    steps = [
        (tokens_col, regexp_extract_all(coalesce(text_col, lit("")), lit(units), 0)),
        (kmers_col, sort_array(_hash_kmers_with_positions(col(tokens_col), k))),
        (run_starts_col, _find_first_occurrences(col(kmers_col))),
        (
            ring_col,
            sort_array(_rehash_with_occurrence(col(kmers_col), col(run_starts_col))),
        ),
        (output_col, _order_min_hash(col(ring_col), tuple_size, coordinates)),
    ]
    for column, value in steps:
        documents = documents.withColumn(column, value)
    return documents.drop(tokens_col, kmers_col, run_starts_col, ring_col)


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of coordinates in which two fingerprints match, from 0 to 1."""
    matches = F.filter(
        zip_with(first, second, lambda left, right: left == right),
        lambda is_match: is_match,
    )
    return size(matches) / size(first)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a lowercase hex string with eight digits per coordinate."""
    digits = transform(
        fingerprint, lambda value: lpad(F.hex(value.bitwiseAND(_POSITION_MASK)), 8, "0")
    )
    return lower(array_join(digits, ""))


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    # Spark only sorts an array as primitives if its elements are non-nullable.
    return coalesce(hash_value.bitwiseAND(~_POSITION_MASK).bitwiseOR(position), lit(0))


def _unpack_hash(kmer: Column) -> Column:
    return shiftright(kmer, 32)


def _hash_kmers_with_positions(tokens: Column, k: int) -> Column:
    starts = sequence(lit(0), greatest(size(tokens) - k, lit(0)))
    return transform(
        starts,
        lambda i: _pack_hash_and_position(
            xxhash64(*(get(tokens, i + offset) for offset in range(k))), i
        ),
    )


def _find_first_occurrences(kmers: Column) -> Column:
    """Return the start index of each run of equal k-mers in a sorted array, followed by the array size."""
    indices = sequence(lit(0), size(kmers))
    return F.filter(
        indices,
        lambda i: ~_unpack_hash(get(kmers, i)).eqNullSafe(
            _unpack_hash(get(kmers, i - 1))
        ),
    )


def _rehash_with_occurrence(kmers: Column, run_starts: Column) -> Column:
    """Rehash each k-mer together with its occurrence number."""
    run_ends = F.slice(run_starts, 2, size(run_starts))
    occurrences = flatten(
        transform(run_ends, lambda end, i: sequence(lit(1), end - get(run_starts, i)))
    )
    return zip_with(
        kmers,
        occurrences,
        lambda kmer, occurrence: _pack_hash_and_position(
            xxhash64(_unpack_hash(kmer), occurrence), kmer.bitwiseAND(_POSITION_MASK)
        ),
    )


def _order_min_hash(ring: Column, tuple_size: int, coordinates: int) -> Column:
    def hash_tuple(start: Column) -> Column:
        smallest = array(
            *(get(ring, (start + offset) % size(ring)) for offset in range(tuple_size))
        )
        by_position = transform(
            smallest, lambda kmer: shiftleft(kmer, 32) + shiftrightunsigned(kmer, 32)
        )
        return F.hash(
            transform(
                sort_array(by_position), lambda kmer: kmer.bitwiseAND(_POSITION_MASK)
            )
        )

    origins = lit([(i << 32) // coordinates - (1 << 31) for i in range(coordinates)])
    ring_origins = transform(origins, lambda origin: shiftleft(origin.cast("long"), 32))
    return transform(
        transform(ring_origins, lambda origin: count_below(ring, origin)), hash_tuple
    )
