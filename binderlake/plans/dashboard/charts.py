"""The ten dashboard datasets."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode, lit, when

from binderlake.functions.cards import color_count
from binderlake.functions.money import round_for_report
from binderlake.operators import cards, volatility
from binderlake.operators.joins import key_filter
from binderlake.operators.moments import divide_by_sample_size
from binderlake.operators.quantiles import box_stats
from binderlake.operators.selection import filter_by_key, order_series
from binderlake.operators.series import latest_price
from binderlake.operators.trends import (
    fit_linear_trend,
    fit_quadratic_trend,
    evaluate_quadratic,
    with_linear_fit,
)
from binderlake.sources.scratch import materialize
from binderlake.sources.tables import Source, Tables, open_tables

# Power creep compares the creatures printed before this year with those printed in or after it.
CREEP_YEAR = 2020

# Defaults for the anomaly table: the cohort's color count and the number of prices to list.
ANOMALY_COLORS = 4
ANOMALY_ROWS = 25


def card_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join the three card tables into one wide table."""
    return cards.card_wide(open_tables(spark, source))


def power_creep(
    spark: SparkSession, source: Source, *, year: int = CREEP_YEAR
) -> DataFrame:
    """Return each creature's score and the fitted score for its mana cost and era (before or since ``year``)."""
    return with_fitted_scores(
        materialize(score_creatures_by_era(open_tables(spark, source), year), "scores")
    )


def power_creep_curves(
    spark: SparkSession, source: Source, *, year: int = CREEP_YEAR
) -> DataFrame:
    """Fit a quadratic regression of creature score on mana cost for each era."""
    return fit_score_curves(score_creatures_by_era(open_tables(spark, source), year))


def complexity_creep(spark: SparkSession, source: Source) -> DataFrame:
    """Return each card's text length and print year, with the linear fit across all cards."""
    lengths = cards.text_lengths(open_tables(spark, source)).drop("card_class")
    return with_linear_fit(lengths, "year", "txt_len")


def complexity_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate rules text growth in characters per year for creatures, non-creatures and all cards."""
    lengths = cards.text_lengths(open_tables(spark, source))
    with_overall_group = lengths.withColumn(
        "card_class", explode(array("card_class", lit("All")))
    )
    return fit_linear_trend(with_overall_group, "year", "txt_len", ["card_class"])


def price_by_characteristic(spark: SparkSession, source: Source) -> DataFrame:
    """Return each card's latest price with its colors, cost bucket and class, to compare prices across them."""
    return cards.get_prices_by_era(open_tables(spark, source))


def price_by_characteristic_boxes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics of latest prices by cost bucket and card class."""
    return compute_price_box_stats(price_by_characteristic(spark, source), "card_class")


def price_by_era_and_cmc(spark: SparkSession, source: Source) -> DataFrame:
    """Return each dated card's latest price with its print era and cost bucket, to see if newer cards cost more."""
    tables = open_tables(spark, source)
    return cards.era_prices(
        cards.get_prices_by_characteristic(
            latest_price(tables["card_price"]), tables, with_types=False
        )
    )


def price_by_era_boxes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics of latest prices by cost bucket and print era."""
    return compute_price_box_stats(price_by_era_and_cmc(spark, source), "print_era")


def price_volatility_by_color(
    spark: SparkSession, source: Source, *, min_rows: int = volatility.MIN_SAMPLE_SIZE
) -> DataFrame:
    """Compute the standard deviation of prices by week and color count, sorted for plotting."""
    tables = open_tables(spark, source)
    return build_volatility_series(
        volatility.card_weeks(tables["card_price"]), tables, min_rows
    )


def color_anomaly(
    spark: SparkSession,
    source: Source,
    *,
    colors: int = ANOMALY_COLORS,
    k: int = ANOMALY_ROWS,
) -> DataFrame:
    """Return the ``k`` prices that deviate most from the weekly mean in a color group's most volatile week."""
    return build_anomaly_table(open_tables(spark, source), colors=colors, k=k)


def score_creatures_by_era(tables: Tables, year: int = CREEP_YEAR) -> DataFrame:
    """Score creatures and label each with an ``era`` of ``pre-<year>`` or ``post-<year>``."""
    era = when(col("print_date") < date(year, 1, 1), f"pre-{year}").otherwise(
        f"post-{year}"
    )
    scored = cards.score_creatures(tables)
    return scored.select(
        "card_id", "name", era.alias("era"), "cmc", "keyword_points", "power_points"
    )


def fit_score_curves(scores: DataFrame) -> DataFrame:
    """Fit one quadratic curve per era to the output of :func:`score_creatures_by_era`."""
    return fit_quadratic_trend(scores, "cmc", "power_points", ["era"])


def with_fitted_scores(scores: DataFrame) -> DataFrame:
    """Add the ``fitted`` score to :func:`score_creatures_by_era` rows. At most two era curves are broadcast."""
    joined = scores.join(broadcast(fit_score_curves(scores)), "era")
    return joined.select(*scores.columns, evaluate_quadratic("cmc").alias("fitted"))


def compute_price_box_stats(prices: DataFrame, group_col: str) -> DataFrame:
    """Compute box plot statistics of ``price`` by cost bucket and ``group_col``, a label such as class or era."""
    return box_stats(prices, "price", ["cmc_bucket", group_col], few_groups=True)


def build_volatility_series(
    weekly_moments: DataFrame,
    tables: Tables,
    min_rows: int = volatility.MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Build the volatility chart series from per-card weekly price moments."""
    with_colors = weekly_moments.join(
        volatility.get_color_groups(tables["card_mana"]), "card_id"
    )
    series = volatility.weekly_price_stats(
        with_colors, ["color_amount"], min_rows=min_rows
    ).select(
        *volatility.COLOR_WEEK_KEYS,
        col("stddev_price").alias("price_volatility"),
        "sample_size",
    )
    return order_series(series, volatility.COLOR_WEEK_KEYS)


def build_anomaly_table(
    tables: Tables,
    weekly_moments: DataFrame | None = None,
    colors: int = ANOMALY_COLORS,
    k: int = ANOMALY_ROWS,
) -> DataFrame:
    """Build the anomaly table, reusing per-card ``weekly_moments`` if provided. Values are rounded after ranking."""
    cohort = get_color_cohort(tables, colors)
    filter_to_cohort = build_cohort_filter(tables, colors)
    prices = filter_to_cohort(tables["card_price"])
    weekly_moments = (
        volatility.card_weeks(prices)
        if weekly_moments is None
        else filter_to_cohort(weekly_moments)
    )
    peak_week_prices = volatility.filter_to_peak_week(
        prices, find_cohort_peak_week(weekly_moments, cohort)
    )
    return volatility.top_deviations(peak_week_prices, cohort, k).select(
        "position",
        "week_start",
        col("date").alias("price_date"),
        "card_id",
        "name",
        "price",
        round_for_report(divide_by_sample_size(col("cents_sum"))).alias(
            "week_avg_price"
        ),
        round_for_report("stddev_price").alias("week_stddev_price"),
        "sample_size",
        round_for_report("abs_deviation").alias("abs_deviation"),
    )


def get_color_cohort(tables: Tables, colors: int = ANOMALY_COLORS) -> DataFrame:
    """Return ``card_id, name`` for cards whose color identity has the given number of colors."""
    return (
        _card_ids_with_color_count(tables, colors)
        .join(tables["card"], "card_id")
        .select("card_id", "name")
    )


def build_cohort_filter(
    tables: Tables, colors: int = ANOMALY_COLORS
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that drops rows for cards outside the cohort before they are shuffled."""
    return key_filter(_card_ids_with_color_count(tables, colors), "card_id")


def find_cohort_peak_week(weekly_moments: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the statistics of the cohort's most volatile week, or no rows if no week qualifies."""
    return volatility.peak_week(
        volatility.weekly_price_stats(
            weekly_moments.join(cohort, "card_id", "left_semi")
        )
    )


def _card_ids_with_color_count(tables: Tables, colors: int) -> DataFrame:
    with_color_count = tables["card_mana"].withColumn(
        "color_count", color_count("color_id")
    )
    return filter_by_key(with_color_count, "color_count", [colors]).select("card_id")
