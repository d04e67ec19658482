"""Profiling reports for each cleaning rule and card feature.

Each report lists a rule's distinct inputs, the ``result`` for each, and the number of
``occurrences``. Use them to spot unexpected values and check how they are transformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode

from binderlake.functions import cards, dates, money
from binderlake.functions.documents import json_type_of
from binderlake.operators import prices, volatility
from binderlake.operators.cards import score_creatures
from binderlake.operators.catalog import flatten_catalog
from binderlake.operators.keywords import match_card_terms
from binderlake.operators.moments import divide_by_sample_size
from binderlake.operators.shaping import stored_value
from binderlake.sources.tables import Source, open_tables, read_table


def release_date_text(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the date strings extracted from raw release dates, by JSON type."""
    raw_dates_df = _read_printings(spark, source, "print_date").withColumn(
        "shape", json_type_of("print_date")
    )
    return _count_results(
        raw_dates_df, ["shape"], dates.extract_release_date_text("print_date")
    )


def lenient_date(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the live feed's date strings and their parsed dates, if valid."""
    return _count_results(
        read_table(spark, source, "quote_feed"),
        ["quote_date"],
        dates.lenient_date("quote_date"),
    )


def fill_default(spark: SparkSession, source: Source) -> DataFrame:
    """Profile catalog mana costs and their stored values after null filling and truncation."""
    return _count_results(
        _read_printings(spark, source, "mana_cost"),
        ["mana_cost"],
        stored_value("mana_cost"),
    )


def join_list(spark: SparkSession, source: Source) -> DataFrame:
    """Profile catalog subtype lists and the string stored for each."""
    return _count_results(
        _read_printings(spark, source, "sub_types"),
        ["sub_types"],
        stored_value("sub_types"),
    )


def coerce_int(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the catalog's converted mana costs and the integer stored for each."""
    return _count_results(
        _read_printings(spark, source, "converted_mana_cost"),
        ["converted_mana_cost"],
        stored_value("cmc"),
    )


def mean_across(spark: SparkSession, source: Source) -> DataFrame:
    """Profile combinations of same-day store quotes and their unrounded means."""
    return _count_results(
        _read_store_quotes(spark, source),
        list(prices.STORES),
        money.mean_across(prices.STORES),
    )


def round_cents(spark: SparkSession, source: Source) -> DataFrame:
    """Profile daily mean prices before and after rounding to cents."""
    means_df = _read_store_quotes(spark, source).withColumn(
        "mean", money.mean_across(prices.STORES)
    )
    return _count_results(means_df, ["mean"], money.round_cents("mean"))


def to_money(spark: SparkSession, source: Source) -> DataFrame:
    """Profile live feed prices before and after conversion to the warehouse price type."""
    return _count_results(
        read_table(spark, source, "quote_feed"), ["price"], money.to_money("price")
    )


def round_for_report(spark: SparkSession, source: Source) -> DataFrame:
    """Profile per-card weekly mean prices (total cents over sample size) and their rounded report values."""
    card_weeks_df = volatility.card_weeks(read_table(spark, source, "card_price"))
    return _count_results(
        card_weeks_df,
        ["cents_sum", "sample_size"],
        money.round_for_report(divide_by_sample_size(col("cents_sum"))),
    )


def whole_stat(spark: SparkSession, source: Source) -> DataFrame:
    """Profile stored power and toughness values and their parsed integers, if any."""
    stats_df = read_table(spark, source, "card").select(
        explode(array("power", "toughness")).alias("stat")
    )
    return _count_results(stats_df, ["stat"], cards.parse_integer_stat("stat"))


def keyword_points(spark: SparkSession, source: Source) -> DataFrame:
    """Count rules texts by keyword points."""
    return _count_results(
        match_card_terms(open_tables(spark, source)), [], col("keyword_points")
    )


def power_points(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the scores of dated creatures by power, toughness and keyword points."""
    scored_df = score_creatures(open_tables(spark, source))
    return _count_results(
        scored_df, ["power", "toughness", "keyword_points"], col("power_points")
    )


def complexity_features(spark: SparkSession, source: Source) -> DataFrame:
    """Profile text lengths by print year, including cards missing either value."""
    features_df = read_table(spark, source, "card").select(
        cards.complexity_features("print_date", "text")
    )
    return _count_results(features_df, ["year"], col("txt_len"))


def cmc_bucket(spark: SparkSession, source: Source) -> DataFrame:
    """Profile stored mana costs and their cost buckets."""
    return _count_results(
        read_table(spark, source, "card_mana"), ["cmc"], cards.cmc_bucket("cmc")
    )


def card_class(spark: SparkSession, source: Source) -> DataFrame:
    """Profile stored type lines and whether the price charts classify each as a creature."""
    return _count_results(
        read_table(spark, source, "card_types"), ["types"], cards.card_class("types")
    )


def colors_or_colorless(spark: SparkSession, source: Source) -> DataFrame:
    """Profile stored printed colors and their chart labels."""
    return _count_results(
        read_table(spark, source, "card_mana"),
        ["colors"],
        cards.colors_or_colorless("colors"),
    )


def color_count(spark: SparkSession, source: Source) -> DataFrame:
    """Profile stored color identities and their color counts."""
    return _count_results(
        read_table(spark, source, "card_mana"),
        ["color_id"],
        cards.color_count("color_id"),
    )


def color_label(spark: SparkSession, source: Source) -> DataFrame:
    """Profile color counts and their chart labels."""
    mana_df = read_table(spark, source, "card_mana").withColumn(
        "color_count", cards.color_count("color_id")
    )
    return _count_results(mana_df, ["color_count"], cards.color_label("color_count"))


def week_start(spark: SparkSession, source: Source) -> DataFrame:
    """Profile stored price dates and their week start dates, to reveal partial weeks."""
    return _count_results(
        read_table(spark, source, "card_price"), ["date"], dates.week_start("date")
    )


def print_era(spark: SparkSession, source: Source) -> DataFrame:
    """Profile stored print dates and their eras."""
    return _count_results(
        read_table(spark, source, "card"), ["print_date"], cards.print_era("print_date")
    )


def iso_timestamp_text(spark: SparkSession, source: Source) -> DataFrame:
    """Profile stored print dates in the ISO timestamp format used by the price history."""
    return _count_results(
        read_table(spark, source, "card"),
        ["print_date"],
        dates.format_iso_timestamp("print_date"),
    )


def _count_results(
    df: DataFrame, input_columns: list[str], result: Column
) -> DataFrame:
    return df.groupBy(*input_columns, result.alias("result")).agg(
        count("*").alias("occurrences")
    )


def _read_printings(spark: SparkSession, source: Source, column: str) -> DataFrame:
    return flatten_catalog(read_table(spark, source, "catalog_files"), [column])


def _read_store_quotes(spark: SparkSession, source: Source) -> DataFrame:
    return prices.align_store_quotes(
        prices.get_current_series(read_table(spark, source, "price_files"))
    )
