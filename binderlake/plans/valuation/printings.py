"""Current prices of all printings in the dumps, including the reprints excluded from the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from binderlake.operators.catalog import flatten_catalog, ids_per_name
from binderlake.operators.joins import lookup_join
from binderlake.operators.prices import current_prices
from binderlake.sources.scratch import materialize
from binderlake.sources.tables import Source, Tables, open_tables


def set_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return each set's total current price, counting each printing once, and its most expensive printing."""
    tables = open_tables(spark, source)
    set_cards = (
        flatten_catalog(tables["catalog_files"], ["card_id"])
        .select("set_code", "card_id")
        .dropna()
        .distinct()
    )
    price = col("price")
    return (
        _with_current_price(set_cards, "set_code", tables)
        .groupBy("set_code")
        .agg(
            count("*").alias("cards"),
            count(price).alias("priced_cards"),
            F.sum(price).alias("total_price"),
            F.max(price).alias("top_price"),
            min_by("card_id", when(price.isNotNull(), struct(-price, "card_id"))).alias(
                "top_card_id"
            ),
        )
    )


def cheapest_printing(spark: SparkSession, source: Source) -> DataFrame:
    """Return each name's cheapest printing, price range and first-printing price (the one the warehouse uses)."""
    tables = open_tables(spark, source)
    ids = ids_per_name(tables["catalog_files"]).filter(col("name").isNotNull())
    price = col("price")
    return (
        _with_current_price(ids, "name", tables)
        .groupBy("name")
        .agg(
            count(price).alias("priced_printings"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            min_by("card_id", when(price.isNotNull(), struct(price, "card_id"))).alias(
                "cheapest_id"
            ),
            min_by(price, "place").alias("first_price"),
        )
        .filter(col("priced_printings") > 0)
    )


def _with_current_price(ids: DataFrame, group_col: str, tables: Tables) -> DataFrame:
    """Left join the current ``price`` onto distinct ``group_col`` and ``card_id`` pairs; unpriced ids get null."""
    prices = current_prices(tables["price_files"]).select(
        col("uuid").alias("card_id"), "price"
    )
    return lookup_join(
        materialize(ids, "printing-ids"),
        prices,
        ["card_id"],
        "left",
        spread_by=[group_col],
    )
