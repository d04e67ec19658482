"""Views that join the stored card tables with each other and with their latest prices.

Rules text is by far the widest column, and Spark does not push computations below a join. Columns
derived from the text are therefore computed before joining, so that only they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from binderlake.functions.cards import (
    card_class,
    cmc_bucket,
    colors_or_colorless,
    complexity_features,
    power_points,
    print_era,
    parse_integer_stat,
)
from binderlake.operators.keywords import match_card_terms
from binderlake.operators.selection import drop_incomplete, filter_by_type
from binderlake.operators.series import latest_price
from binderlake.sources.tables import Tables, override_tables


def card_wide(tables: Tables) -> DataFrame:
    """Inner join the three card tables into one wide row per card."""
    return (
        tables["card"]
        .join(tables["card_types"], "card_id")
        .join(tables["card_mana"], "card_id")
    )


def filter_integer_stat_creatures(tables: Tables) -> DataFrame:
    """Return creatures with integer ``power`` and ``toughness``, with both parsed as numbers."""
    stats = {stat: parse_integer_stat(stat) for stat in ("power", "toughness")}
    cards_with_stats = drop_incomplete(tables["card"].withColumns(stats), list(stats))
    return filter_by_type(
        card_wide(override_tables(tables, card=cards_with_stats)), "creature"
    )


def dated_creatures(tables: Tables) -> DataFrame:
    """Return the rows of :func:`filter_integer_stat_creatures` that have a print date, for trend analysis."""
    return drop_incomplete(filter_integer_stat_creatures(tables), ["print_date"])


def score_creatures(tables: Tables) -> DataFrame:
    """Return :func:`dated_creatures` with ``keyword_points`` and ``power_points`` added."""
    creatures = dated_creatures(override_tables(tables, card=match_card_terms(tables)))
    return creatures.withColumn(
        "power_points", power_points("power", "toughness", "keyword_points")
    )


def text_lengths(tables: Tables) -> DataFrame:
    """Return ``card_id, year, txt_len, card_class`` for cards that have a print date and text."""
    complete_cards = drop_incomplete(tables["card"], ["print_date", "text"])
    lengths = complete_cards.select(
        "card_id", *complexity_features("print_date", "text")
    )
    return card_wide(override_tables(tables, card=lengths)).select(
        *lengths.columns, card_class("types").alias("card_class")
    )


def get_prices_by_characteristic(
    latest_prices: DataFrame, tables: Tables, *, with_types: bool = True
) -> DataFrame:
    """Join the latest prices to ``card`` and ``card_mana``, and optionally left join ``card_types``."""
    enriched = latest_prices.join(tables["card"], "card_id").join(
        tables["card_mana"], "card_id"
    )
    if with_types:
        enriched = enriched.join(tables["card_types"], "card_id", "left")
    return drop_incomplete(enriched, ["price", "cmc"])


def get_prices_by_era(tables: Tables) -> DataFrame:
    """Return each priced card's latest price with its ``colors``, ``cmc_bucket`` and ``card_class``."""
    return get_prices_by_characteristic(
        latest_price(tables["card_price"]), tables
    ).select(
        "card_id",
        "name",
        "print_date",
        "price",
        "price_date",
        colors_or_colorless("colors").alias("colors"),
        "cmc",
        cmc_bucket("cmc").alias("cmc_bucket"),
        card_class("types").alias("card_class"),
    )


def era_prices(priced_cards: DataFrame) -> DataFrame:
    """Return the latest prices of cards that have a print date, with their ``cmc_bucket`` and ``print_era``."""
    return priced_cards.filter(col("print_date").isNotNull()).select(
        "card_id",
        "name",
        "print_date",
        "price",
        "cmc",
        cmc_bucket("cmc").alias("cmc_bucket"),
        print_era("print_date").alias("print_era"),
    )
