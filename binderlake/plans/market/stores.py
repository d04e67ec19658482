"""Price differences not captured by the daily mean: between stores, and between foil and normal quotes."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    exp,
    explode,
    inline,
    lag,
    lit,
    log,
    log1p,
    map_zip_with,
    posexplode,
    rint,
    struct,
    when,
)

from binderlake.functions.core import any_of
from binderlake.functions.dates import lenient_date, week_start
from binderlake.functions.money import mean_across
from binderlake.functions.text import fill_default
from binderlake.operators import prices
from binderlake.operators.quantiles import quantile, rank_in_blocks, value_counts
from binderlake.operators.selection import drop_incomplete
from binderlake.sources.scratch import materialize
from binderlake.sources.tables import Source, read_table

# Ratios are ranked in blocks that are each about 0.1% wide.
_RATIO_BLOCKS_PER_LOG_UNIT = 1_000


def store_price_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the frequency and size of same-day quote differences for each week and store pair."""
    daily_quotes_df = prices.align_store_quotes(
        prices.get_current_series(read_table(spark, source, "price_files"))
    )
    pair_aggregates = array(
        *(_price_gap_aggregates(a, b) for a, b in combinations(prices.STORES, 2))
    )
    return (
        daily_quotes_df.groupBy(week_start(lenient_date("date")).alias("week_start"))
        .agg(pair_aggregates.alias("pairs"))
        .select("week_start", inline("pairs"))
        .filter(col("week_start").isNotNull() & (col("compared") > 0))
    )


def store_mix_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each printing's daily price changes into repricing and the mix effect of stores entering or leaving.

    Changes are measured between consecutive priced days. Repricing is the mean change across stores quoting on
    both days; the residual is mix. Store price levels differ, so mix can shift a price even when no store reprices.
    """
    daily_prices_df = prices.daily_prices(
        prices.get_current_series(read_table(spark, source, "price_files"))
    )
    valid_prices_df = drop_incomplete(
        daily_prices_df.withColumn("date", lenient_date("date")), ["date", "price"]
    )
    # A printing's daily rows come from one payload, so they are already in the same partition.
    previous_row = lag(struct("date", *prices.STORES)).over(
        Window.partitionBy("uuid").orderBy("date")
    )
    consecutive_days_df = valid_prices_df.withColumn("before", previous_row).filter(
        datediff("date", "before.date") == 1
    )

    previous_quotes, current_quotes = (
        [col(prefix + store) for store in prices.STORES] for prefix in ("before.", "")
    )
    change = mean_across(current_quotes) - mean_across(previous_quotes)
    has_mix_change = any_of(
        old.isNull() != new.isNull()
        for old, new in zip(previous_quotes, current_quotes)
    )
    same_store_change = fill_default(
        mean_across([new - old for old, new in zip(previous_quotes, current_quotes)]),
        0.0,
    )
    repricing = when(has_mix_change, same_store_change).otherwise(change)
    components = {
        "total_change": change,
        "total_repricing": repricing,
        "total_mix": change - repricing,
    }
    return consecutive_days_df.groupBy("uuid").agg(
        count("*").alias("moves"),
        count_if(has_mix_change).alias("mixed_moves"),
        *(
            F.sum(F.abs(component)).cast("decimal(28,4)").alias(name)
            for name, component in components.items()
        ),
    )


def foil_premium(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median ratio of same-day foil to normal quotes for each store and week.

    The ratio indicates how much the stored price is inflated for cards that have only foil prices.
    """
    payloads_df = prices.parse_paper_payloads(read_table(spark, source, "price_files"))
    paired_quotes_df = payloads_df.withColumn(
        "stores", array(*map(_quote_days_struct, prices.STORES))
    ).drop("paper")
    normal = col("quotes.normal")
    foil = col("quotes.foil")
    group_keys = ["store", "week_start"]
    # Collect each card's weekly ratios (at most seven) so that position 0 can be used to count the card once.
    ratios_df = (
        prices.current(paired_quotes_df)
        .select("uuid", inline("stores"))
        .select("uuid", "store", explode("days").alias("date", "quotes"))
        .filter((normal > 0) & (foil > 0))
        .groupBy("uuid", "store", week_start(lenient_date("date")).alias("week_start"))
        .agg(collect_list(foil / normal).alias("ratios"))
        .filter(col("week_start").isNotNull())
        .select(*group_keys, posexplode("ratios").alias("place", "ratio"))
    )
    ratio_counts_df = value_counts(
        ratios_df, group_keys, "ratio", count_if(col("place") == 0).alias("cards")
    )
    block_id = rint(log1p("ratio") * _RATIO_BLOCKS_PER_LOG_UNIT)
    return (
        rank_in_blocks(
            materialize(ratio_counts_df, "foil-ratios"), group_keys, "ratio", block_id
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("weight").alias("pairs"),
            F.sum("cards").alias("cards"),
            quantile("ratio", 0.5).alias("median_ratio"),
            F.sum(when(col("ratio") < 1, col("weight")).otherwise(0)).alias(
                "foil_cheaper"
            ),
        )
    )


def _price_gap_aggregates(store_a: str, store_b: str) -> Column:
    """Build the aggregates for one store pair. Aggregating all pairs as columns avoids a row per pair."""
    price_a, price_b = col(store_a), col(store_b)
    is_comparable = (price_a > 0) & (price_b > 0)
    return struct(
        lit(store_a).alias("store_a"),
        lit(store_b).alias("store_b"),
        count_if(is_comparable).alias("compared"),
        count_if(is_comparable & (price_a < price_b)).alias("a_cheaper"),
        count_if(is_comparable & (price_b < price_a)).alias("b_cheaper"),
        exp(avg(when(is_comparable, log(price_a / price_b)))).alias("price_ratio"),
        F.max(when(is_comparable, F.abs(price_a - price_b))).alias("max_gap"),
    )


def _quote_days_struct(store: str) -> Column:
    quotes_by_date = map_zip_with(
        prices.get_store_series(store, "retail.normal"),
        prices.get_store_series(store, "retail.foil"),
        lambda _, normal, foil: struct(normal.alias("normal"), foil.alias("foil")),
    )
    return struct(lit(store).alias("store"), quotes_by_date.alias("days"))
