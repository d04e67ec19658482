"""Date parsing and bucketing. Nothing here depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    get,
    lit,
    octet_length,
    pmod,
    schema_of_variant,
    substring,
    transform,
    trunc,
    try_to_date,
    try_variant_get,
    unix_micros,
    when,
)

from binderlake.functions.core import ColumnOrName, as_column, evaluate_once
from binderlake.functions.documents import json_type_of
from binderlake.functions.text import strip

# Keys that may hold the date in a release date object, in priority order.
RELEASE_DATE_KEYS = ("date", "value", "text", "original")

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def lenient_date(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse a date in exact ``yyyy-MM-dd`` format, or in ``pattern`` if given. Return null for other input."""
    text = as_column(text)
    if pattern is not None:
        return try_to_date(text, pattern)
    # The cast also accepts padding, short fields, a trailing time and year 0. Checking a few character
    # positions rejects those several times faster than a pattern would.
    has_iso_format = (
        (octet_length(text) == 10)
        & (substring(text, 5, 1) == "-")
        & (substring(text, 8, 1) == "-")
        & substring(text, 10, 1).between("0", "9")
        & (text >= "0001")
    )
    return when(has_iso_format, text.try_cast("date"))


def extract_release_date_text(raw_date: ColumnOrName) -> Column:
    """Extract the date string from a raw release date, a variant of any JSON type.

    Return the first non-blank string, stripped, from an object's :data:`RELEASE_DATE_KEYS`, an
    array's elements, or the value itself. Numbers and booleans are cast to strings.
    """
    raw_date = as_column(raw_date)
    candidates = coalesce(
        try_variant_get(raw_date, "$", "array<variant>"),
        array(
            raw_date,
            *(
                try_variant_get(raw_date, f"$.{key}", "variant")
                for key in RELEASE_DATE_KEYS
            ),
        ),
    )
    strings = F.filter(candidates, lambda value: schema_of_variant(value) == "STRING")
    non_blank_strings = array_remove(
        transform(strings, lambda value: strip(value.cast("string"))), ""
    )
    return coalesce(
        get(non_blank_strings, 0),
        when(json_type_of(raw_date) == "other", raw_date.cast("string")),
    )


def parse_release_date(raw_date: ColumnOrName) -> Column:
    """Parse a raw release date. If the extracted string is invalid, no other candidate is tried."""
    return evaluate_once(extract_release_date_text(raw_date), lenient_date)


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def format_iso_timestamp(date: ColumnOrName) -> Column:
    """A day as UTC midnight, written like ``2020-01-02T00:00:00Z``."""
    return concat(as_column(date).cast("string"), lit("T00:00:00Z"))


def time_bucket(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return a timestamp's bucket index, counting intervals of ``seconds`` from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    bucket_micros = lit(seconds * MICROS_PER_SECOND)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, bucket_micros), bucket_micros
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))
