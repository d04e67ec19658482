"""Time series operators for stored prices and live quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    datediff,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    unix_date,
    when,
)

from binderlake.functions.money import cents

# Larger than the range of stored prices in cents, so the sort key orders by date first and price second.
_DAY_KEY_MULTIPLIER = 10**9


def last_price() -> Column:
    """Aggregate to the ``price`` on a group's latest ``date``, breaking ties by highest price."""
    return max_by("price", _day_price_sort_key(unix_date("date")))


def first_price() -> Column:
    """Aggregate to the ``price`` on a group's earliest ``date``, breaking ties by highest price."""
    return max_by("price", _day_price_sort_key(-unix_date("date")))


def latest_price(card_price: DataFrame, by: Sequence[str] = ("card_id",)) -> DataFrame:
    """Return each card's latest ``price`` and its ``price_date``. Also supports streaming DataFrames."""
    return card_price.groupBy(*by).agg(
        last_price().alias("price"), F.max("date").alias("price_date")
    )


def price_per_day(card_price: DataFrame) -> DataFrame:
    """Return each card's highest price per day as ``card_id, date, price``.

    The result has at most one row per card and calendar day, which bounds the partition size of
    :func:`card_date_window`.
    """
    return card_price.groupBy("card_id", "date").agg(F.max("price").alias("price"))


def card_date_window() -> WindowSpec:
    """Return a per-card window over :func:`price_per_day` rows in date order. Range frames count calendar days."""
    return Window.partitionBy("card_id").orderBy(unix_date("date"))


def previous_day_price() -> Column:
    """Return the card's price on the calendar day before a :func:`price_per_day` row, or null if there is none."""
    return when(
        datediff("date", lag("date").over(card_date_window())) == 1,
        lag("price").over(card_date_window()),
    )


def join_price_as_of(card_dates: DataFrame, card_price: DataFrame) -> DataFrame:
    """As-of join each distinct ``card_id, date`` in ``card_dates`` to its ``stored_date, stored_price``.

    These are the card's latest stored date on or before that date and its highest price that day, or null. Both
    sides are unioned into one timeline per card and forward-filled, which avoids a range join on all earlier dates.
    """
    requested_dates = card_dates.select("card_id", "date", lit(True).alias("asked"))
    timeline = (
        card_price.select("card_id", "date", "price")
        .unionByName(requested_dates, allowMissingColumns=True)
        .groupBy("card_id", "date")
        .agg(F.max("price").alias("price"), bool_or("asked").alias("asked"))
    )
    running_window = card_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = {
        "stored_date": F.max(when(col("price").isNotNull(), col("date"))).over(
            running_window
        ),
        "stored_price": last("price", ignorenulls=True).over(running_window),
    }
    return (
        timeline.withColumns(forward_filled)
        .filter("asked")
        .select("card_id", "date", *forward_filled)
    )


def with_lag(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    chunk: Column,
    *,
    mark_last: bool = False,
) -> DataFrame:
    """Add ``previous``, the preceding row's ``value``, to a series that may be too large for one task.

    ``chunk`` splits each series into chunks and must be non-decreasing along ``order_by``. Most rows get
    their lag within their chunk. Only the first and last rows of each chunk are then shuffled together, to
    carry values across chunk boundaries. ``mark_last`` also adds ``is_last``, which flags each series' last row.
    """
    chunk_window = Window.partitionBy(*by, "_piece").orderBy(*order_by)
    boundary_window = Window.partitionBy(*by, "_inner_piece").orderBy(*order_by)
    is_boundary = col("_opens") | lead(lit(False), 1, True).over(chunk_window)
    previous = when(col("_opens"), lag(value).over(boundary_window)).otherwise(
        col("previous")
    )
    is_last = col("_inner_piece").isNull() & lead(lit(False), 1, True).over(
        boundary_window
    )
    return (
        df.withColumn("_piece", chunk)
        .withColumns(
            {
                "previous": lag(value).over(chunk_window),
                "_opens": row_number().over(chunk_window) == 1,
            }
        )
        .withColumn("_inner_piece", when(~is_boundary, col("_piece")))
        .withColumns(
            {"previous": previous} | ({"is_last": is_last} if mark_last else {})
        )
        .drop("_piece", "_opens", "_inner_piece")
    )


def _day_price_sort_key(day: Column) -> Column:
    # Use a single integer: a struct key would force a sort aggregate over all rows instead of a hash aggregate.
    return day.cast("long") * _DAY_KEY_MULTIPLIER + cents("price")
