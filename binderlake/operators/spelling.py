"""Fuzzy name matching within an edit distance of two, using an equi-join instead of a cross join.

Each known name is split into segments. Two edits affect at most two of them, so the text before, between and after some
pair of segments appears unchanged in the misspelling: as its prefix, shifted by at most one position, and as its suffix.
Those three parts form a signature, the join key. Names are compared only if they share a signature, and therefore three
quarters of their characters.
"""

from __future__ import annotations

from itertools import combinations, product
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    left,
    length,
    levenshtein,
    lit,
    nullif,
    right,
    substr,
    translate,
    trim,
    xxhash64,
)

from binderlake.functions.core import ColumnOrName, nested_literal
from binderlake.operators.joins import lookup_join
from binderlake.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2

_NUM_SEGMENTS = 8
_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), 2))

# A layout is (first edited segment, second edited segment, shift of the text between them, change in total length).
_UNEDITED_LAYOUTS = [(first, second, 0, 0) for first, second in _SEGMENT_PAIRS]
_EDITED_LAYOUTS = sorted(
    {
        (
            first,
            second,
            first_delta if second > first + 1 else 0,
            first_delta + second_delta,
        )
        for (first, second), first_delta, second_delta in product(
            _SEGMENT_PAIRS, (-1, 0, 1), (-1, 0, 1)
        )
    }
)


def normalize_name(name: ColumnOrName) -> Column:
    """Trim a name and lowercase its ASCII letters, returning null if the result is empty."""
    return nullif(translate(trim(name), ascii_uppercase, ascii_lowercase), lit(""))


def fuzzy_match_names(query_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Match each query to all of its nearest known names within two edits, returning ``wanted, known, distance``.

    ``query_df`` and ``known_df`` hold distinct, non-null values in the columns ``wanted`` and ``known`` respectively,
    and each is read more than once. ``distance`` is the Levenshtein distance over code points. Only queries without
    an exact match are fuzzy matched.
    """
    exact_lookup = materialize(
        query_df.join(known_df, col("wanted") == col("known"), "left"), "spellings"
    )
    unmatched = _with_signatures(
        exact_lookup.filter(col("known").isNull()), "wanted", _EDITED_LAYOUTS
    )
    candidates = lookup_join(
        _with_signatures(known_df, "known", _UNEDITED_LAYOUTS),
        unmatched,
        ["signature"],
        spread_by=["known"],
    )
    distance = col("distance")
    scored = candidates.select(
        "wanted",
        "known",
        levenshtein("wanted", "known", MAX_EDIT_DISTANCE).alias("distance"),
    )
    # The number of strings within two edits of a query is bounded, so this window is not skewed.
    min_distance = F.min(distance).over(Window.partitionBy("wanted"))
    nearest = (
        scored.filter(distance >= 0)
        .distinct()
        .withColumn("least", min_distance)
        .filter(distance == col("least"))
    )
    return (
        exact_lookup.dropna()
        .withColumn("distance", lit(0))
        .unionByName(nearest.drop("least"))
    )


def _with_signatures(
    names: DataFrame, column: str, layouts: list[tuple[int, int, int, int]]
) -> DataFrame:
    first, second, shift, length_delta = (col("layout")[index] for index in range(4))
    known_length = length(column) - length_delta

    def segment_start(segment: Column) -> Column:
        return floor(segment * known_length / _NUM_SEGMENTS).cast("int")

    parts = (
        left(column, segment_start(first)),
        substr(
            column,
            segment_start(first + 1) + shift + 1,
            segment_start(second) - segment_start(first + 1),
        ),
        right(column, known_length - segment_start(second + 1)),
    )
    exploded = names.select(
        column, explode(nested_literal(layouts, "array<array<int>>")).alias("layout")
    )
    return exploded.select(
        column, xxhash64(known_length, first, second, *parts).alias("signature")
    )
