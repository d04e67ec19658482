"""Join the filtered cards to their prices and map both to the warehouse schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, when

from binderlake.functions.dates import (
    format_iso_timestamp,
    lenient_date,
    parse_release_date,
)
from binderlake.functions.text import coerce_int, fill_default, join_list
from binderlake.operators.catalog import CARD_COLUMNS, catalog_position
from binderlake.operators.joins import lookup_join
from binderlake.operators.prices import STORES, daily_prices
from binderlake.operators.selection import drop_incomplete
from binderlake.schemas import CARD_TABLES, MAX_LENGTHS, columns_of

# The distinct columns of the three card tables, in order.
WIDE_COLUMNS = tuple(
    dict.fromkeys(column for table in CARD_TABLES for column in columns_of(table))
)


def printing_column(column: str) -> str:
    """Return the name of the printing column that a warehouse column is derived from."""
    return "converted_mana_cost" if column == "cmc" else column


def stored_value(column: str) -> Column:
    """Build the expression that derives a card table column from a printing.

    Colors and cost symbols are truncated to their maximum length. Names, stats and types are not:
    oversized values there are left for validation to catch.
    """
    source_col = printing_column(column)
    match column:
        case "is_funny":
            value = fill_default(source_col, False)
        case "print_date":
            value = parse_release_date(source_col)
        case "sub_types" | "types" | "super_types":
            value = join_list(source_col, ", ")
        case "color_id" | "colors" | "printings":
            value = join_list(source_col, ",", MAX_LENGTHS[column])
        case "mana_cost":
            value = fill_default(source_col, "", MAX_LENGTHS[column])
        case "cmc" | "mana_value":
            value = coerce_int(source_col)
        case _:
            value = col(source_col)
    return value.alias(column)


def shared_ids(cards: DataFrame, day_counts: DataFrame) -> DataFrame:
    """Return the distinct ids in ``cards`` that have daily prices."""
    return (
        cards.select("card_id")
        .distinct()
        .join(_priced_card_ids(day_counts), "card_id", "left_semi")
    )


def filter_priced_cards(cards: DataFrame, day_counts: DataFrame) -> DataFrame:
    """Return the cards that have daily prices. ``cards`` is read twice, so it should be a materialized table."""
    return lookup_join(
        cards,
        _priced_card_ids(day_counts),
        ["card_id"],
        "left_semi",
        spread_by=["name"],
    )


def overlap_counts(cards: DataFrame, day_counts: DataFrame) -> DataFrame:
    """Reconcile cards with daily prices in one summary row, using per-id counts instead of a join."""
    combined_df = cards.select(
        "card_id", lit(1).alias("cards"), lit(0).alias("days")
    ).unionByName(day_counts.select("card_id", lit(0).alias("cards"), "days"))
    counts_by_id = combined_df.groupBy("card_id").agg(
        F.sum("cards").alias("cards"), F.sum("days").alias("days")
    )
    has_card = col("cards") > 0
    has_prices = col("days") > 0

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    return counts_by_id.agg(
        count_if(has_card & has_prices).alias("shared_ids"),
        sum_if("cards", has_prices).alias("card_rows"),
        sum_if("days", has_card).alias("price_rows"),
        sum_if("cards", ~has_prices).alias("unpriced_cards"),
        count_if(has_prices & ~has_card).alias("unmatched_price_ids"),
    )


def attach_printings(
    series: DataFrame, cards: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Inner join price series to cards on ``card_id``, adding each card's ``printings`` and any ``extra_aggs``.

    If several cards share an id, the last one in catalog order supplies the value. Joining before the
    series are exploded shuffles each card once rather than once per day.
    """
    printings = cards.groupBy("card_id").agg(
        max_by("printings", catalog_position()).alias("printings"), *extra_aggs
    )
    return series.withColumnRenamed("uuid", "card_id").join(printings, "card_id")


def dated_prices(series: DataFrame) -> DataFrame:
    """Explode series into daily rows with nullable ``price`` and ``date``, dropping the per-store quotes."""
    return (
        daily_prices(series)
        .withColumn("date", lenient_date("date"))
        .drop("is_foil_price", *STORES)
    )


def filter_complete_prices(prices: DataFrame) -> DataFrame:
    """Return the :func:`dated_prices` rows with the non-null id, price and date that the warehouse requires."""
    return drop_incomplete(prices, ["card_id", "price", "date"])


def clean_history_cards(cards: DataFrame) -> DataFrame:
    """Prepare printings for exploration, cleaning only ``is_funny`` and ``print_date`` and leaving arrays intact."""
    cleaned = {
        "is_funny": stored_value("is_funny"),
        "print_date": format_iso_timestamp(stored_value("print_date")),
    }
    return cards.withColumns(cleaned).select(*CARD_COLUMNS)


def _priced_card_ids(day_counts: DataFrame) -> DataFrame:
    return day_counts.filter(col("days") > 0).select("card_id")
