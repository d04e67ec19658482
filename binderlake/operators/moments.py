"""Exact moments for computing the mean and standard deviation of prices.

A group of prices is summarized by three columns: ``sample_size``, ``cents_sum`` and
``cents_squares``. As integers, they can be merged or subtracted without rounding error, and they give
the same statistics regardless of partitioning or arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    nullif,
    pmod,
    sqrt,
    try_divide,
)

from binderlake.functions.money import cents

MOMENT_COLUMNS = ("sample_size", "cents_sum", "cents_squares")

# Summing this type gives 38 digits of precision, so the sum of squares cannot overflow at any realistic row count.
_WIDE_DECIMAL = "decimal(28,0)"


def price_moments(price_col: str = "price") -> list[Column]:
    """Return aggregate expressions for the moments of a group's prices."""
    price_cents = cents(price_col)
    return [
        count("*").alias("sample_size"),
        F.sum(price_cents).alias("cents_sum"),
        F.sum((price_cents * price_cents).cast(_WIDE_DECIMAL)).alias("cents_squares"),
    ]


def merge_moments() -> list[Column]:
    """Return aggregate expressions that merge a group's partial moments."""
    return [F.sum(moment).alias(moment) for moment in MOMENT_COLUMNS]


def mean_price() -> Column:
    """Return the mean price as a double."""
    return try_divide("cents_sum", col("sample_size") * 100)


def divide_by_sample_size(amount_in_cents: Column) -> Column:
    """Divide an amount by ``sample_size``, returning currency units as a decimal precise enough to round to the cent."""
    return amount_in_cents.cast("decimal(22,0)") / (col("sample_size") * 100)


def scaled_deviation(price: Column) -> Column:
    """Return a price's absolute deviation from the mean in cents, scaled by ``sample_size`` to keep it an integer."""
    return F.abs(
        cents(price).cast("decimal(9,0)") * col("sample_size") - col("cents_sum")
    )


def stddev_price() -> Column:
    """Return the sample standard deviation of the prices, or null for fewer than two.

    The sum of squares is first re-centered on a whole number of cents near the mean, using integer
    arithmetic. The remaining terms are non-negative, which avoids catastrophic cancellation in floating point.
    """
    sample_size = nullif("sample_size", lit(0))
    cents_sum = col("cents_sum")
    remainder = pmod(cents_sum, sample_size)
    floor_mean = call_function("div", cents_sum - remainder, sample_size)
    centered_squares = col("cents_squares") - floor_mean.cast("decimal(9,0)") * (
        cents_sum + remainder
    )
    n = sample_size.cast("double")
    scaled_variance = n * (centered_squares - remainder).cast("double") + remainder * (
        n - remainder
    )
    return sqrt(try_divide(scaled_variance, n * (n - 1))) / 100
