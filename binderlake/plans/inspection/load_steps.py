"""Inspection reports for the output of individual load steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from binderlake.operators import prices, selection, shaping
from binderlake.operators.catalog import (
    first_per_name,
    flatten_catalog,
    build_name_index,
)
from binderlake.operators.profiling import control_totals
from binderlake.sources import tables as sources
from binderlake.sources.scratch import materialize
from binderlake.sources.store import open_target
from binderlake.sources.tables import Source, open_tables, read_table


def flag_foil_mode(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each delivered printing falls back to foil prices because it has no normal prices."""
    flagged_df = prices.flag_foil_mode(
        prices.parse_paper_payloads(read_table(spark, source, "price_files"))
    )
    return prices.current(flagged_df.drop("paper")).select("uuid", "is_foil_price")


def quote_dates(spark: SparkSession, source: Source) -> DataFrame:
    """List every date string in each printing's selected price series."""
    return _read_current_series(spark, source).select(
        "uuid", explode(prices.quote_dates()).alias("date")
    )


def align_store_quotes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the selected quotes per printing and date string, one column per store, before averaging."""
    aligned_df = prices.align_store_quotes(_read_current_series(spark, source))
    return aligned_df.select("uuid", "date", "is_foil_price", *prices.STORES)


def drop_incomplete(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily prices for all printings, dropping rows with an invalid date or a missing price."""
    return selection.drop_incomplete(
        shaping.dated_prices(_read_current_series(spark, source)), ["date", "price"]
    )


def shared_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the IDs in the name index that also have daily prices."""
    tables = open_tables(spark, source)
    return shaping.shared_ids(
        build_name_index(tables["catalog_files"]),
        prices.count_price_days(tables["price_files"]),
    )


def keep_shared(spark: SparkSession, source: Source) -> DataFrame:
    """Return the names and IDs of cards that have a match in the price dump."""
    tables = open_tables(spark, source)
    cards_df = materialize(
        build_name_index(tables["catalog_files"]).select("card_id", "name"),
        "named_cards",
    )
    return shaping.filter_priced_cards(
        cards_df, prices.count_price_days(tables["price_files"])
    )


def attach_printings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily prices that have a catalog match, with each card's full list of sets."""
    tables = open_tables(spark, source)
    cards_df = first_per_name(
        flatten_catalog(tables["catalog_files"], ["name", "card_id", "printings"])
    )
    daily_prices_df = prices.daily_prices(
        shaping.attach_printings(_read_current_series(spark, tables), cards_df)
    )
    return daily_prices_df.select("card_id", "date", "price", "printings")


def append_table(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the stored prices to a target in one step; return the written row count and target control totals."""
    target_store = open_target(spark, target, "appended")
    rows_written = sources.append_table(
        read_table(spark, source, "card_price"), target_store, "card_price"
    )
    return target_store["card_price"].agg(
        lit(rows_written).cast("long").alias("rows_written"), *control_totals()
    )


def _read_current_series(spark: SparkSession, source: Source) -> DataFrame:
    return prices.get_current_series(read_table(spark, source, "price_files"))
