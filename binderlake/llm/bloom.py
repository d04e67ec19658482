"""Bloom filter cascades: exact membership tests within a known universe, as a native column expression.

The first level stores the member keys. The second stores the first level's false positives among the
rest of the universe, the third stores the members that pass the second, and so on until a level has no
false positives (Larisch et al., "CRLite", 2017). A key is a member if it passes an odd number of levels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    call_function,
    col,
    explode,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    when,
    xxhash64,
)

from binderlake.llm.frames import Store

# The cascade is embedded in the query plan. This limit (64 MB) fits about 20 million member keys.
MAX_BITS = 1 << 29

# Each probe halves a level's false positive rate. More probes use more bits but need fewer levels and Spark jobs.
_MIN_PROBES = 4

# Size of the bitmaps produced by Spark's bitmap aggregation.
_PAGE_BYTES = 4_096
# Spark can only convert a byte to an integer cheaply if it is ASCII, so the high bit is left unused.
_BITS_PER_BYTE = 7


class CascadeTooLargeError(ValueError):
    """Raised when there are too many keys to build a cascade within the size limit."""


@dataclass(frozen=True)
class BloomFilter:
    """One level of a cascade."""

    seed: int
    probes: int
    bitmap: bytes

    def passes(self, key: Column) -> Column:
        """Return true for every inserted key, with a false positive rate of about one in ``2 ** probes``."""

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, self.seed, probe, len(self.bitmap))
            byte = substring(lit(self.bitmap), shiftright(bit, 3).cast("int") + 1, 1)
            return getbit(F.ascii(byte.cast("string")), (bit % 8).cast("int")) == 1

        return forall(sequence(lit(1), lit(self.probes)), is_bit_set)


@dataclass(frozen=True)
class Cascade:
    """A sequence of Bloom filters that alternately store member keys and non-member false positives."""

    levels: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Test whether a key is a member. The result is exact for members and for keys in the universe."""
        is_member = when(key.isNull(), False)
        for levels_passed, level in enumerate(self.levels):
            is_member = is_member.when(~level.passes(key), levels_passed % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(
    members: DataFrame, universe: DataFrame, store: Store, max_bits: int = MAX_BITS
) -> Cascade:
    """Build a cascade that separates ``members`` from the rest of ``universe``. Both need a ``key`` column.

    The universe is scanned twice and never shuffled: the first level is sized to produce about as many
    false positives as there are members. The cascade therefore grows linearly with the member count and
    only logarithmically with the universe. Raises :class:`CascadeTooLargeError` before collecting a level
    that would take the cascade over ``max_bits``.
    """
    included = store(members.select("key").dropna().distinct())
    excluded = universe.select("key").dropna()
    num_excluded = excluded.agg(approx_count_distinct("key")).first()[0]
    levels: list[BloomFilter] = []
    while num_included := included.count():
        probes = max(_MIN_PROBES, round(math.log2(max(num_excluded, 1) / num_included)))
        num_bytes = max(
            math.ceil(num_included * probes / math.log(2) / _BITS_PER_BYTE), 8
        )
        if 8 * (num_bytes + sum(len(level.bitmap) for level in levels)) > max_bits:
            raise CascadeTooLargeError(f"The cascade needs more than {max_bits} bits.")
        levels.append(_fill(included, len(levels), probes, num_bytes))
        false_positives = excluded.filter(levels[-1].passes(col("key")))
        if len(levels) == 1:
            false_positives = false_positives.distinct().join(
                included, "key", "left_anti"
            )
        included, excluded, num_excluded = (
            store(false_positives),
            included,
            num_included,
        )
    return Cascade(levels)


def _bit_index(key: Column, seed: int, probe: Column, num_bytes: int) -> Column:
    usable_bit_index = pmod(
        xxhash64(lit(seed), probe, key), lit(_BITS_PER_BYTE * num_bytes)
    )
    return call_function("div", usable_bit_index * 8, lit(_BITS_PER_BYTE))


def _fill(keys: DataFrame, seed: int, probes: int, num_bytes: int) -> BloomFilter:
    """Build a filter of ``num_bytes`` bytes. Tasks aggregate the bitmap by page, and it stays binary in the plan."""
    key_probes = keys.withColumn("probe", explode(sequence(lit(1), lit(probes))))
    bits = key_probes.select(
        (_bit_index(col("key"), seed, col("probe"), num_bytes) + 1).alias("bit")
    )
    pages = bits.groupBy(bitmap_bucket_number("bit") - 1).agg(
        bitmap_construct_agg(bitmap_bit_position("bit"))
    )
    page_bitmaps = dict(pages.collect())
    bitmap = b"".join(
        page_bitmaps.get(page, bytes(_PAGE_BYTES))
        for page in range(math.ceil(num_bytes / _PAGE_BYTES))
    )
    return BloomFilter(seed, probes, bitmap[:num_bytes])
