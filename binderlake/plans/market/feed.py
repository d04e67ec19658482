"""Batch reports over the log of live quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from binderlake.functions.dates import week_start
from binderlake.operators.joins import lookup_join
from binderlake.operators.quotes import usable_quotes
from binderlake.operators.selection import top_k_per_group
from binderlake.operators.series import join_price_as_of
from binderlake.sources.tables import Source, open_tables, read_table

TOP_QUOTED_LIMIT = 25
COVERAGE_DAYS = 7

# Sketches with 2 ** 14 registers count distinct cards with a standard error under 1%.
_SKETCH_BITS = 14


def quotes_against_stored_price(spark: SparkSession, source: Source) -> DataFrame:
    """Join each valid quote to the stored price as of its date, with no staleness limit."""
    tables = open_tables(spark, source)
    feed_df = tables["quote_feed"]
    quotes_df = (
        usable_quotes(feed_df)
        .select("quote_id", col("uuid").alias("card_id"), "date", "price")
        .distinct()
    )
    # Extra lookup keys are harmless, and taking them from the unfiltered feed reads only two columns.
    lookup_keys_df = feed_df.select(
        col("uuid").alias("card_id"), col("quote_date").try_cast("date").alias("date")
    )
    as_of_prices_df = join_price_as_of(lookup_keys_df, tables["card_price"])
    ratio = when(col("stored_price") > 0, col("price") / col("stored_price"))
    return lookup_join(
        quotes_df,
        as_of_prices_df,
        ["card_id", "date"],
        spread_by=["quote_id"],
        keys_like=lookup_keys_df,
    ).select(
        "quote_id",
        col("card_id").alias("uuid"),
        col("date").alias("quote_date"),
        "price",
        "stored_date",
        "stored_price",
        ratio.alias("ratio"),
    )


def approx_quoted_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each store's distinct quoted card count per day and over a trailing seven-day window.

    Each day is aggregated into a HyperLogLog sketch; the seven-day count uses the union of the daily sketches.
    """
    valid_quotes_df = usable_quotes(read_table(spark, source, "quote_feed"))
    is_quote_date = col("days_later") == 0
    return (
        valid_quotes_df.select(
            "quote_id", "store", "date", xxhash64("uuid").alias("card")
        )
        .distinct()
        .groupBy("store", "date")
        .agg(
            count("*").alias("quotes"),
            hll_sketch_agg("card", _SKETCH_BITS).alias("cards"),
        )
        .withColumn("days_later", explode(lit(list(range(COVERAGE_DAYS)))))
        .groupBy("store", date_add("date", "days_later").alias("date"))
        .agg(
            F.max(when(is_quote_date, col("quotes"))).alias("quotes"),
            F.max(when(is_quote_date, hll_sketch_estimate("cards"))).alias("cards_day"),
            hll_sketch_estimate(hll_union_agg("cards")).alias("cards_week"),
        )
        .filter(col("quotes").isNotNull())
    )


def approx_most_quoted_cards(
    spark: SparkSession, source: Source, *, k: int = TOP_QUOTED_LIMIT
) -> DataFrame:
    """Return the ``k`` most quoted cards per week, with the week's total quote count.

    The counts are exact. Deduplication already shuffles all quotes, after which an exact
    count per card costs little more than a sketch.
    """
    valid_quotes_df = usable_quotes(read_table(spark, source, "quote_feed"))
    deduplicated_df = valid_quotes_df.select(
        "quote_id", "uuid", week_start("date").alias("week_start")
    ).distinct()
    card_counts_df = deduplicated_df.groupBy("week_start", "uuid").agg(
        count("*").alias("estimated_quotes")
    )
    weekly_totals_df = card_counts_df.groupBy("week_start").agg(
        F.sum("estimated_quotes").alias("week_quotes")
    )
    top_cards_df = top_k_per_group(
        card_counts_df, ["week_start"], [desc("estimated_quotes"), "uuid"], k
    )
    return top_cards_df.join(weekly_totals_df, "week_start").select(
        "week_start", "position", "week_quotes", "uuid", "estimated_quotes"
    )
