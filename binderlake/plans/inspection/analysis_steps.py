"""Inspection reports for the intermediate results behind the dashboard charts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from binderlake.functions.cards import color_count, complexity_features, print_era
from binderlake.operators import cards, quantiles, selection, series, trends, volatility
from binderlake.plans.dashboard import charts
from binderlake.sources import tables as sources
from binderlake.sources.tables import Source, Tables, open_tables

UNPRICED_CARDS_QUERY = """
    SELECT card_id, name
    FROM card ANTI JOIN (SELECT DISTINCT card_id FROM card_price) USING (card_id)
"""

_WEEK_STATISTICS = ("sample_size", "avg_price", "stddev_price")


def read_table(
    spark: SparkSession,
    source: Source,
    query: str = UNPRICED_CARDS_QUERY,
    split_by: str | None = None,
) -> DataFrame:
    """Run a SQL query on the warehouse. By default, return the unpriced cards missing from the price charts."""
    return sources.read_table(spark, source, query=query, split_by=split_by)


def filter_by_type(
    spark: SparkSession, source: Source, word: str = "creature"
) -> DataFrame:
    """Filter ``card_types`` by whole-word match. Defaults to the power creep analysis's creature filter."""
    return selection.filter_by_type(
        sources.read_table(spark, source, "card_types"), word
    )


def filter_by_key(
    spark: SparkSession, source: Source, colors: int = charts.ANOMALY_COLORS
) -> DataFrame:
    """Filter ``card_mana`` by color count. Defaults to the anomaly table's cohort."""
    mana_df = sources.read_table(spark, source, "card_mana").withColumn(
        "color_count", color_count("color_id")
    )
    return selection.filter_by_key(mana_df, "color_count", [colors])


def union_tagged(
    spark: SparkSession, source: Source, year: int = charts.CREEP_YEAR
) -> DataFrame:
    """Label each dated card with an ``era``: printed before ``year``, or from ``year`` onward."""
    print_dates_df = sources.read_table(spark, source, "card").select(
        "card_id", "print_date"
    )
    before_df, since_df = selection.split_by_date(
        print_dates_df, "print_date", date(year, 1, 1)
    )
    return selection.union_tagged(
        {f"pre-{year}": before_df, f"post-{year}": since_df}, "era"
    )


def split_by_date(
    spark: SparkSession, source: Source, year: int = charts.CREEP_YEAR
) -> DataFrame:
    """Return the card count and print date range on each side of the ``year`` cutoff."""
    return (
        union_tagged(spark, source, year)
        .groupBy("era")
        .agg(
            count("*").alias("cards"),
            F.min("print_date").alias("earliest"),
            F.max("print_date").alias("latest"),
        )
    )


def latest_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest price per card ID, including IDs missing from the card table."""
    return series.latest_price(sources.read_table(spark, source, "card_price"))


def enrich_latest_price(spark: SparkSession, source: Source) -> DataFrame:
    """Join each priced card's latest price to all of its stored attributes."""
    tables = open_tables(spark, source)
    return cards.get_prices_by_characteristic(
        series.latest_price(tables["card_price"]), tables
    )


def priced_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Return the volatility chart's input price rows with their week and color group."""
    tables = open_tables(spark, source)
    return volatility.priced_cards(tables["card_price"], tables["card_mana"])


def weekly_price_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the weekly sample size, mean and standard deviation of prices across all card IDs."""
    card_weeks_df = volatility.card_weeks(
        sources.read_table(spark, source, "card_price")
    )
    return volatility.weekly_price_stats(card_weeks_df).select(
        "week_start", *_WEEK_STATISTICS
    )


def order_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily prices ordered by card and date for plotting."""
    daily_prices_df = series.price_per_day(
        sources.read_table(spark, source, "card_price")
    )
    return selection.order_series(daily_prices_df, ["card_id", "date"])


def peak_week(spark: SparkSession, source: Source) -> DataFrame:
    """Return the anomaly table's peak week with its unrounded statistics."""
    return _find_peak_week(open_tables(spark, source)).select(
        "week_start", *_WEEK_STATISTICS
    )


def rows_in_peak(spark: SparkSession, source: Source) -> DataFrame:
    """Return the prices of all cards in the anomaly table's peak week, with the cohort's statistics."""
    tables = open_tables(spark, source)
    peak_prices_df = volatility.filter_to_peak_week(
        tables["card_price"], _find_peak_week(tables)
    )
    return peak_prices_df.select(
        "week_start", "card_id", "date", "price", *_WEEK_STATISTICS
    )


def top_deviations(
    spark: SparkSession, source: Source, k: int = charts.ANOMALY_ROWS
) -> DataFrame:
    """Build the anomaly table across all colors: the top ``k`` price deviations in the most volatile week."""
    tables = open_tables(spark, source)
    cards_df = tables["card"].select("card_id", "name")
    peak_week_df = charts.find_cohort_peak_week(
        volatility.card_weeks(tables["card_price"]), cards_df
    )
    peak_prices_df = volatility.filter_to_peak_week(tables["card_price"], peak_week_df)
    return volatility.top_deviations(peak_prices_df, cards_df, k).select(
        "position",
        "card_id",
        "name",
        "date",
        "price",
        col("abs_deviation").cast("double"),
    )


def linear_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear trend of text length on print year per layout, to show which layouts drive the trend."""
    features_df = sources.read_table(spark, source, "card").select(
        "layout", *complexity_features("print_date", "text")
    )
    return trends.fit_linear_trend(features_df, "year", "txt_len", ["layout"])


def quadratic_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a quadratic trend of base power on mana cost per print era, to show power creep excluding keywords."""
    creatures_df = cards.dated_creatures(open_tables(spark, source)).withColumn(
        "print_era", print_era("print_date")
    )
    return trends.fit_quadratic_trend(creatures_df, "cmc", "power", ["print_era"])


def box_stats(spark: SparkSession, source: Source, method: str = "hazen") -> DataFrame:
    """Compute weekly box plot statistics over all stored prices."""
    prices_df = volatility.with_week(sources.read_table(spark, source, "card_price"))
    return quantiles.box_stats(prices_df, "price", ["week_start"], method)


def _find_peak_week(tables: Tables) -> DataFrame:
    cohort_prices_df = charts.build_cohort_filter(tables)(tables["card_price"])
    return charts.find_cohort_peak_week(
        volatility.card_weeks(cohort_prices_df), charts.get_color_cohort(tables)
    )
