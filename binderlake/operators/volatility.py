"""Weekly price volatility by color count, and the outlier prices that drive it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, desc, desc_nulls_last, lit

from binderlake.functions.cards import color_count, color_label
from binderlake.functions.dates import week_start
from binderlake.operators.joins import lookup_join
from binderlake.operators.moments import (
    divide_by_sample_size,
    mean_price,
    merge_moments,
    price_moments,
    scaled_deviation,
    stddev_price,
)
from binderlake.operators.selection import top_k_per_group

COLOR_WEEK_KEYS = ("week_start", "color_amount")

# Minimum number of prices a group needs for its standard deviation to be reported.
MIN_SAMPLE_SIZE = 3


def get_color_groups(card_mana: DataFrame) -> DataFrame:
    """Return ``card_id, color_amount``, labeling each card by the number of colors in its color identity."""
    return card_mana.select(
        "card_id", color_label(color_count("color_id")).alias("color_amount")
    )


def with_week(card_price: DataFrame) -> DataFrame:
    """Add ``week_start``, the Monday of the week containing each row's ``date``."""
    return card_price.withColumn("week_start", week_start("date"))


def priced_cards(card_price: DataFrame, card_mana: DataFrame) -> DataFrame:
    """Return ``card_id, date, price, week_start, color_amount`` for each price row with a match in ``card_mana``."""
    prices = with_week(card_price.select("card_id", "date", "price"))
    return lookup_join(
        prices, get_color_groups(card_mana), ["card_id"], spread_by=["date", "price"]
    )


def card_weeks(card_price: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute price moments and ``extra_aggs`` per card and week.

    Pre-aggregating before joining to the card tables shuffles a seventh of the rows and avoids skew across cards.
    """
    return (
        with_week(card_price)
        .groupBy("card_id", "week_start")
        .agg(*price_moments(), *extra_aggs)
    )


def weekly_price_stats(
    weekly_moments: DataFrame,
    keys: Sequence[str] = (),
    *extra_aggs: Column,
    min_rows: int = MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Aggregate :func:`card_weeks` by week and ``keys``, adding ``avg_price``, ``stddev_price`` and ``extra_aggs``."""
    merged = weekly_moments.groupBy("week_start", *keys).agg(
        *merge_moments(), *extra_aggs
    )
    return with_price_stats(merged, min_rows)


def with_price_stats(moments: DataFrame, min_rows: int = MIN_SAMPLE_SIZE) -> DataFrame:
    """Keep groups with at least ``min_rows`` prices and add ``avg_price`` and ``stddev_price``."""
    eligible_groups = moments.filter(col("sample_size") >= min_rows)
    return eligible_groups.withColumns(
        {"avg_price": mean_price(), "stddev_price": stddev_price()}
    )


def peak_week(weekly_stats: DataFrame) -> DataFrame:
    """Return the :func:`weekly_price_stats` row with the highest standard deviation; ties go to the earliest week."""
    return weekly_stats.orderBy(desc_nulls_last("stddev_price"), "week_start").limit(1)


def filter_to_peak_week(card_price: DataFrame, peak_stats: DataFrame) -> DataFrame:
    """Filter prices to the single week in ``peak_stats`` and add that week's statistics to each row.

    The week is collected first so its bounds can be pushed down to the scan as literals, skipping other weeks' files.
    """
    values = peak_stats.first() or [None] * len(peak_stats.columns)
    statistics = {
        field.name: lit(value).cast(field.dataType)
        for field, value in zip(peak_stats.schema, values)
    }
    in_week = col("date").between(
        statistics["week_start"], date_add(statistics["week_start"], 6)
    )
    return (
        card_price.filter(in_week)
        .select("card_id", "date", "price")
        .withColumns(statistics)
    )


def top_deviations(prices: DataFrame, cards: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` rows of :func:`filter_to_peak_week` for the given cards that deviate most from the mean.

    Adds ``position``, ``abs_deviation`` and the columns of ``cards``. A card contributes at most ``k`` rows,
    so taking each card's top ``k`` before the join avoids hot keys without changing the result.
    """
    order = [desc("scaled_deviation"), desc("price"), "card_id", "date"]
    deviations = prices.withColumn("scaled_deviation", scaled_deviation(col("price")))
    top_rows = (
        top_k_per_group(deviations, ["card_id"], order, k)
        .join(cards, "card_id")
        .orderBy(*order)
        .limit(k)
    )
    ranked = top_k_per_group(with_week(top_rows), ["week_start"], order, k)
    return ranked.withColumn(
        "abs_deviation", divide_by_sample_size(col("scaled_deviation"))
    )
