"""Averaging and rounding prices."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    nanvl,
    rint,
    signum,
    try_add,
    try_divide,
    when,
)

from binderlake.functions.core import ColumnOrName, sum_columns, as_column
from binderlake.schemas import STAGED_PRICE, STORED_PRICE

# Multiplying by 2^27 + 1 splits a double into two halves of at most 26 bits each.
_VELTKAMP_SPLITTER = float(2**27 + 1)


def count_present(quotes: Sequence[ColumnOrName]) -> Column:
    """Count the columns in each row that are neither null nor NaN."""
    return sum_columns(_nan_to_null(quote).isNotNull().cast("int") for quote in quotes)


def mean_across(quotes: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean of non-missing quotes, summed in the given order, or null if there are none."""
    total = sum_columns(coalesce(_nan_to_null(quote), lit(0.0)) for quote in quotes)
    return try_divide(total, count_present(quotes))


def round_cents(amount: ColumnOrName) -> Column:
    """Round a double's exact binary value to the nearest cent, ties to even: 2.675 gives 2.67.

    Spark's ``round`` and ``bround`` use the shortest decimal representation, which misrounds many
    means that appear to fall on half a cent. Here such ties are resolved using the exact error of the
    multiplication by 100 (Dekker, "A floating-point technique for extending the available
    precision", 1971), in plain arithmetic and without formatting a string per row.
    """
    amount = as_column(amount)
    scaled = amount * 100.0
    high_part = amount * _VELTKAMP_SPLITTER - (amount * _VELTKAMP_SPLITTER - amount)
    error = (high_part * 100.0 - scaled) + (amount - high_part) * 100.0
    remainder = scaled - rint(scaled)
    is_past_midpoint = (F.abs(remainder) == 0.5) & (remainder * error > 0)
    correction = when(is_past_midpoint, signum(remainder)).otherwise(rint(error))
    return from_cents(
        try_add(rint(scaled).try_cast("long"), correction.try_cast("long")),
        STAGED_PRICE,
    )


def to_money(amount: ColumnOrName, data_type: str = STORED_PRICE) -> Column:
    """Cast a number or string to a two-place decimal, ties away from zero. Return null if invalid or on overflow."""
    return as_column(amount).try_cast(data_type)


def round_for_report(amount: ColumnOrName) -> Column:
    """Round a statistic to two decimal places for display, ties to even."""
    return bround(amount, 2).cast("decimal(10,2)")


def cents(price: ColumnOrName) -> Column:
    """Convert a stored price to integer cents for fast, exact sums and comparisons."""
    return rint(as_column(price).cast("double") * 100.0).cast("long")


def from_cents(amount: ColumnOrName, data_type: str = STORED_PRICE) -> Column:
    """Convert whole or half cents to a decimal amount, or null if it overflows ``data_type``."""
    return to_money(
        as_column(amount).cast("decimal(30,1)") * lit(Decimal("0.01")), data_type
    )


def _nan_to_null(quote: ColumnOrName) -> Column:
    return nanvl(quote, lit(None).cast("double"))
