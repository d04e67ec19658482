"""Reports on the stored price history of individual cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    get,
    lag,
    lead,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    when,
)

from binderlake.functions.core import sum_columns
from binderlake.functions.money import cents, from_cents
from binderlake.operators.selection import top_k_per_group, with_pushdown_barrier
from binderlake.operators.series import (
    card_date_window,
    first_price,
    last_price,
    price_per_day,
)
from binderlake.operators.volatility import card_weeks, with_price_stats, with_week
from binderlake.sources.tables import Source, open_tables, read_table

TOP_MOVERS = 25

# Spikes are measured against a lookback window in which at least half of the days must have a price.
SPIKE_HISTORY_DAYS = 14
MIN_SPIKE_HISTORY_DAYS = 7
SPIKE_FACTOR = 2


def weekly_card_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compute OHLC prices, mean and standard deviation for each card and week with enough samples."""
    ohlc_aggregates = {
        "low_price": F.min("price"),
        "high_price": F.max("price"),
        "open_price": first_price(),
        "close_price": last_price(),
    }
    card_weeks_df = card_weeks(
        read_table(spark, source, "card_price"),
        *(expr.alias(name) for name, expr in ohlc_aggregates.items()),
    )
    return with_price_stats(card_weeks_df).select(
        "card_id",
        "week_start",
        "sample_size",
        "avg_price",
        "stddev_price",
        *ohlc_aggregates,
    )


def weekly_top_movers(
    spark: SparkSession, source: Source, *, k: int = TOP_MOVERS
) -> DataFrame:
    """Return each week's top ``k`` gainers and losers by relative week-over-week change in closing price."""
    tables = open_tables(spark, source)
    week_window = Window.partitionBy("card_id").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(week_window)) == 7
    )
    close = col("close_price")
    previous_close = col("previous_close")
    changes_df = (
        with_week(tables["card_price"])
        .groupBy("card_id", "week_start")
        .agg(last_price().alias("close_price"))
        .withColumn(
            "previous_close", when(is_consecutive_week, lag(close).over(week_window))
        )
        .filter((close > 0) & (previous_close > 0) & (close != previous_close))
        .withColumn("direction", when(close > previous_close, "up").otherwise("down"))
        .join(tables["card"].select("card_id", "name"), "card_id")
    )
    # Distinct ratios of stored prices differ within 17 decimal places; doubles could produce false ties.
    abs_relative_change = (
        F.abs(close - previous_close).cast("decimal(27,20)") / previous_close
    )
    growth = (cents(close) - cents(previous_close)) / cents(previous_close)
    return top_k_per_group(
        changes_df,
        ["week_start", "direction"],
        [abs_relative_change.desc(), "card_id"],
        k,
    ).select(
        "week_start",
        "direction",
        "position",
        "card_id",
        "name",
        previous_close,
        close,
        growth.alias("growth"),
    )


def price_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Find days when a card's price is more than twice, or less than half, its median over the prior two weeks.

    Most cards never vary that much and are filtered out before the rolling median is computed.
    """
    card_window = card_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lookback_window = card_date_window().rangeBetween(-SPIKE_HISTORY_DAYS, -1)
    price_cents = col("cents")
    median = col("median")
    history_days = size("history")
    middle_values = (
        get("history", shiftright(n, 1)) for n in (history_days - 1, history_days)
    )
    direction = when(price_cents > median * SPIKE_FACTOR, "up").when(
        price_cents * SPIKE_FACTOR < median, "down"
    )
    history_df = (
        price_per_day(read_table(spark, source, "card_price"))
        .withColumn("cents", cents("price"))
        .withColumn(
            "can_spike",
            F.max(price_cents).over(card_window)
            > F.min(price_cents).over(card_window) * SPIKE_FACTOR,
        )
        .filter("can_spike")
        .withColumn(
            "history", sort_array(collect_list(price_cents).over(lookback_window))
        )
        .withColumn("history_days", history_days)
    )
    return (
        with_pushdown_barrier(
            history_df,
            "median",
            when(
                history_days >= MIN_SPIKE_HISTORY_DAYS, sum_columns(middle_values) / 2
            ),
        )
        .filter((median > 0) & direction.isNotNull())
        .select(
            "card_id",
            "date",
            "price",
            from_cents(median, "decimal(9,3)").alias("baseline"),
            "history_days",
            direction.alias("direction"),
        )
    )


def fill_price_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill each card's daily prices from its first priced date, adding each price's age in days."""
    prices_df = read_table(spark, source, "card_price")
    max_date = prices_df.agg(F.max("date")).scalar()
    days_to_fill = coalesce(
        datediff("next_date", "date") - 1, datediff(max_date, "date")
    )
    return (
        price_per_day(prices_df)
        .withColumn("next_date", lead("date").over(card_date_window()))
        .withColumn("days_carried", days_to_fill)
        .withColumn("age_days", explode(sequence(lit(0), "days_carried")))
        .select(
            "card_id", date_add("date", "age_days").alias("date"), "price", "age_days"
        )
    )
