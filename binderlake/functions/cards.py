"""Column expressions that derive card features from stored columns."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    regexp_extract,
    right,
    rint,
    size,
    trim,
    when,
)

from binderlake.functions.core import (
    ColumnOrName,
    as_column,
    evaluate_once,
    nested_literal,
)
from binderlake.functions.text import (
    WHITESPACE_PATTERN,
    UNSIGNED_NUMBER_PATTERN,
    occurrences,
)

# The letters used for the five colors in mana costs.
COLOR_LETTERS = ("W", "U", "B", "R", "G")

# Inclusive upper bound of each mana cost bucket except the last, which is open-ended.
CMC_BUCKET_UPPER_BOUNDS = (2, 4, 6)

# Exclusive end year of each past print era, followed by the label of the current era.
PRINT_ERA_ENDS = {"pre-2000": 2000, "2000s": 2010, "2010s": 2020}
CURRENT_PRINT_ERA = "2020+"

# Cards whose ID ends in one of these characters form the holdout set; the rest are used for training.
HOLDOUT_SUFFIXES = ("0", "1", "2")

# Substrings of this length are short enough to be shared by terms and long enough to be rare in texts.
_SUBSTRING_LENGTH = 4


def parse_integer_stat(stat: ColumnOrName) -> Column:
    """Parse power or toughness as an integer, or return null.

    Surrounding whitespace and one leading ``+`` are ignored; ``+ 2``, ``2.0`` and ``1e1`` are all valid.
    Variable (``1+*``), negative and fractional stats return null.
    """
    digits = regexp_extract(
        stat,
        rf"\A{WHITESPACE_PATTERN}*+\+?{WHITESPACE_PATTERN}*+({UNSIGNED_NUMBER_PATTERN}){WHITESPACE_PATTERN}*\z",
        1,
    )
    return evaluate_once(
        digits.try_cast("double"),
        lambda number: when(
            number == rint(number), number.try_cast("int").cast("long")
        ),
    )


def find_matching_terms(text: ColumnOrName, terms: Sequence[str]) -> Column:
    """Return the terms found in a text by case-insensitive substring match. A null text matches none.

    Matches may overlap. Terms are grouped by a shared substring, which prefilters the groups to search.
    """
    term_groups = nested_literal(
        _group_by_shared_substring(terms),
        "array<struct<fragment:string,members:array<struct<term:string,needle:string>>>>",
    )

    def find_matches(lower_text: Column) -> Column:
        candidates = F.filter(
            term_groups, lambda group: lower_text.contains(group["fragment"])
        )["members"]
        return F.filter(
            flatten(candidates),
            lambda candidate: lower_text.contains(candidate["needle"]),
        )

    return evaluate_once(F.lower(text), find_matches)["term"]


def keyword_points(text: ColumnOrName, terms: Sequence[str]) -> Column:
    """Score one point for each term found in the rules text, or 0 if the text is null."""
    return size(find_matching_terms(text, terms))


def power_points(
    power: ColumnOrName, toughness: ColumnOrName, keyword_score: ColumnOrName
) -> Column:
    """Score a creature as the sum of its integer power, integer toughness and keyword points."""
    return (
        as_column(power).cast("long") + as_column(toughness) + as_column(keyword_score)
    )


def complexity_features(print_date: ColumnOrName, text: ColumnOrName) -> list[Column]:
    """Return the ``year`` and ``txt_len`` columns. The length of a null text is null, not 0."""
    return [F.year(print_date).alias("year"), length(text).alias("txt_len")]


def cmc_bucket_labels(
    upper_bounds: Sequence[int] = CMC_BUCKET_UPPER_BOUNDS,
) -> list[str]:
    """Return the cost bucket labels in ascending order: ``0-2``, ``3-4``, ``5-6`` and ``7+`` by default."""
    lower_bounds = [0, *(upper + 1 for upper in upper_bounds)]
    return [
        *(f"{lower}-{upper}" for lower, upper in zip(lower_bounds, upper_bounds)),
        f"{lower_bounds[-1]}+",
    ]


def cmc_bucket(
    cmc: ColumnOrName, upper_bounds: Sequence[int] = CMC_BUCKET_UPPER_BOUNDS
) -> Column:
    """Return the bucket label for a converted mana cost."""
    *bounded_labels, last_label = cmc_bucket_labels(upper_bounds)
    bucket_cases = (
        when(as_column(cmc) <= upper, label)
        for upper, label in zip(upper_bounds, bounded_labels)
    )
    return coalesce(*bucket_cases, lit(last_label))


def has_type(types: ColumnOrName, word: str) -> Column:
    """Check whether a type line contains ``word`` as a whole word, ignoring case."""
    return as_column(types).rlike(rf"(?iU)\b\Q{word}\E\b")


def card_class(types: ColumnOrName) -> Column:
    """``Creature`` or ``Non-Creature``. Unlike :func:`has_type`, part of a word is enough."""
    return when(as_column(types).rlike("(?i)creature"), "Creature").otherwise(
        "Non-Creature"
    )


def colors_or_colorless(colors: ColumnOrName) -> Column:
    """Return the printed colors, or ``Colorless`` if they are null or empty."""
    colors = as_column(colors)
    return when(colors != "", colors).otherwise("Colorless")


def color_count(color_id: ColumnOrName) -> Column:
    """Count the colors in a comma-separated color identity, returning 0 if it is null or blank."""
    return when(trim(color_id) != "", occurrences(color_id, ",") + 1).otherwise(0)


def color_label(count: ColumnOrName) -> Column:
    """A number of colors as a chart label: ``Colorless``, ``Mono-colored``, ``2 colors`` and so on."""
    count = as_column(count)
    multicolor_label = concat(count.cast("string"), lit(" colors"))
    return (
        when(count == 0, "Colorless")
        .when(count == 1, "Mono-colored")
        .otherwise(multicolor_label)
    )


def count_color_pips(mana_cost: ColumnOrName) -> Column:
    """Count each of :data:`COLOR_LETTERS` in a mana cost. ``{W/U}`` counts toward both colors."""
    return array(*(occurrences(mana_cost, letter) for letter in COLOR_LETTERS))


def print_era(print_date: ColumnOrName) -> Column:
    """Return the era in which a card was printed, or null if it has no print date."""
    year = F.year(print_date)
    past_era_cases = (
        when(year < end_year, era) for era, end_year in PRINT_ERA_ENDS.items()
    )
    return coalesce(*past_era_cases, when(year.isNotNull(), CURRENT_PRINT_ERA))


def is_held_out(card_id: ColumnOrName) -> Column:
    """Return the ``held_out`` flag. It depends only on the ID, so the train/test split is stable across runs."""
    return right(card_id, lit(1)).isin(*HOLDOUT_SUFFIXES).alias("held_out")


def _group_by_shared_substring(terms: Sequence[str]) -> list[dict]:
    """Group terms by the substring that each shares with the most other terms."""

    def get_substrings(text: str) -> set[str]:
        return {
            text[start : start + _SUBSTRING_LENGTH]
            for start in range(max(len(text) - _SUBSTRING_LENGTH, 0) + 1)
        }

    substring_counts = Counter(
        substring for term in terms for substring in get_substrings(term.lower())
    )
    groups = defaultdict(list)
    for term in terms:
        group_key = max(sorted(get_substrings(term.lower())), key=substring_counts.get)
        groups[group_key].append({"term": term, "needle": term.lower()})
    return [
        {"fragment": substring, "members": members}
        for substring, members in groups.items()
    ]
