"""Cleaning and formatting of strings, arrays and numeric strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType

from binderlake.functions.core import ColumnOrName, as_column

# Unicode whitespace and the four ASCII separators. Spark's trim only removes plain spaces.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
UNSIGNED_NUMBER_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Placeholder for null in stored lists and exported records.
NULL_TEXT = "None"

# At least one decimal place and enough digits for any double, to avoid scientific notation.
_PLAIN_NUMBER_FORMAT = "0.0" + "#" * 339


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}+|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def occurrences(text: ColumnOrName, character: str) -> Column:
    """Count the occurrences of a character, returning 0 for null input."""
    return coalesce(length(text) - length(replace(text, lit(character))), lit(0))


def fill_default(
    value: ColumnOrName, default: object, max_len: int | None = None
) -> Column:
    """Replace null with ``default``, then truncate to ``max_len`` characters if given."""
    return _cut(coalesce(value, lit(default)), max_len)


def join_list(
    items: ColumnOrName, separator: str, max_len: int | None = None
) -> Column:
    """Join an array into a string truncated to ``max_len`` characters. An empty array gives ``''``; null stays null."""
    return _cut(array_join(items, separator, NULL_TEXT), max_len)


def try_parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, or return null. Unlike a cast, this rejects ``1d``, ``inf`` and ``NaN``."""
    digits = regexp_extract(
        text,
        rf"\A{WHITESPACE_PATTERN}*+([+-]?{UNSIGNED_NUMBER_PATTERN}){WHITESPACE_PATTERN}*\z",
        1,
    )
    return nullif(digits, lit("")).cast("double")


def coerce_int(value: ColumnOrName) -> Column:
    """Round to the nearest integer, ties to even. Return 0 for null or invalid input."""
    return coalesce(rint(as_column(value).try_cast("double")).try_cast("int"), lit(0))


def format_for_display(value: ColumnOrName, data_type: DataType) -> Column:
    """Format a value as human-readable text for export: ``True``, ``7.0``, ``['B', 'G']``, ``None``."""
    value = as_column(value)
    if isinstance(data_type, ArrayType):
        quoted = transform(value, lambda item: concat(lit("'"), item, lit("'")))
        text = concat(lit("["), join_list(quoted, ", "), lit("]"))
    elif isinstance(data_type, BooleanType):
        text = when(value, "True").when(~value, "False")
    elif isinstance(data_type, DoubleType):
        text = call_function("format_number", value, lit(_PLAIN_NUMBER_FORMAT))
    else:
        text = value.cast("string")
    return fill_default(text, NULL_TEXT)


def _cut(text: Column, max_len: int | None) -> Column:
    return text if max_len is None else substring(text, 1, max_len)
