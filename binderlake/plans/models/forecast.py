"""One-week-ahead price forecast.

Prices mostly follow a random walk, so the last price is a strong baseline. Sudden jumps, however, often
revert. The model uses the price history to estimate the fraction of a jump that reverts within a week.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    exp,
    lag,
    lead,
    lit,
    log,
    max_by,
    sort_array,
    when,
)

from binderlake.functions.core import sum_columns
from binderlake.functions.text import fill_default
from binderlake.operators.series import card_date_window, price_per_day
from binderlake.sources.scratch import materialize
from binderlake.sources.tables import Source, read_table

logger = logging.getLogger(__name__)

HORIZON_DAYS = 7
# A jump is a log price's deviation from the card's rolling median over this many prices, including itself.
RECENT_PRICE_COUNT = 5
# Band thresholds. Small, medium and large jumps behave differently, so each has its own reversion factor.
JUMP_BANDS = (0.25, 0.7)
REVERSION_FACTORS = (0.0, 0.25, 0.5, 0.75, 1.0)
MIN_JUMPS_PER_BAND = 30
# Corrections are scaled so that, even if all are wrong, the baseline error grows by at most this fraction.
RISK_BUDGET = 0.03


def forecast_next_week_price(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast prices for the latest stored date from history up to a week earlier, alongside actual prices."""
    prices_df = read_table(spark, source, "card_price")
    target_date = lit(prices_df.agg(F.max("date")).first()[0]).cast("date")
    training_df = prices_df.filter(
        (col("date") <= date_sub(target_date, HORIZON_DAYS)) & (col("price") > 0)
    )
    backtest_df = materialize(
        _backtest(_compute_jumps(price_per_day(training_df))), "backtest"
    )
    actual_df = price_per_day(prices_df.filter(col("date") == target_date))
    predicted_price = col("last_price") * exp(
        -_best_reversion_factor(backtest_df) * col("jump")
    )
    forecast_df = (
        backtest_df.filter(col("last_price").isNotNull())
        .join(actual_df, "card_id", "left")
        .select(
            "card_id",
            "last_price",
            col("price").alias("actual_price"),
            predicted_price.alias("predicted_price"),
        )
    )
    logger.info(
        "Mean absolute log error: %s", forecast_errors(forecast_df).first().asDict()
    )
    return forecast_df


def forecast_errors(forecast_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the ``model`` and the ``last_price`` baseline."""

    def mean_abs_log_error(price_column: str) -> Column:
        return avg(F.abs(log(price_column) - log("actual_price")))

    return forecast_df.agg(
        mean_abs_log_error("predicted_price").alias("model"),
        mean_abs_log_error("last_price").alias("last_price"),
    )


def _compute_jumps(daily_prices_df: DataFrame) -> DataFrame:
    """Compute each day's ``jump`` and next-week ``change``. Only a card's latest row has a ``last_price``."""
    log_price = col("level")
    recent_log_prices = array(
        *(
            coalesce(lag(log_price, offset).over(card_date_window()), log_price)
            for offset in range(RECENT_PRICE_COUNT)
        )
    )
    return daily_prices_df.withColumn("level", log("price")).select(
        "card_id",
        (log_price - sort_array(recent_log_prices)[RECENT_PRICE_COUNT // 2]).alias(
            "jump"
        ),
        (
            F.max(log_price).over(
                card_date_window().rangeBetween(HORIZON_DAYS, HORIZON_DAYS)
            )
            - log_price
        ).alias("change"),
        when(lead("date").over(card_date_window()).isNull(), col("price")).alias(
            "last_price"
        ),
    )


def _backtest(jumps_df: DataFrame) -> DataFrame:
    """Compute each reversion factor's ``errors`` per card and ``band``, along with the last price and jump."""
    jump, change = col("jump"), col("change")
    band = sum_columns(
        (F.abs(jump) > threshold).cast("int") for threshold in JUMP_BANDS
    )
    return jumps_df.groupBy("card_id", band.alias("band")).agg(
        count(change).alias("examples"),
        array(
            *(F.sum(F.abs(change + factor * jump)) for factor in REVERSION_FACTORS)
        ).alias("errors"),
        F.max("last_price").alias("last_price"),
        max_by(jump, "last_price").alias("jump"),
    )


def _best_reversion_factor(backtest_df: DataFrame) -> Column:
    """Return the reversion factor with the lowest error for a row's ``band``, scaled to fit the risk budget."""
    band_stats = (
        backtest_df.groupBy("band")
        .agg(
            F.sum("examples").alias("examples"),
            array(
                *(F.sum(col("errors")[i]) for i in range(len(REVERSION_FACTORS)))
            ).alias("errors"),
            count("last_price").alias("cards"),
            fill_default(F.sum(F.abs("jump")), 0.0).alias("open_jumps"),
        )
        .collect()
    )
    factors = [0.0] * (len(JUMP_BANDS) + 1)
    for row in band_stats:
        if row.examples >= MIN_JUMPS_PER_BAND:
            _, factors[row.band] = min(zip(row.errors, REVERSION_FACTORS))
    total_correction = sum(factors[row.band] * row.open_jumps for row in band_stats)
    if not total_correction:
        return lit(0.0)
    baseline_error = sum(row.errors[0] or 0.0 for row in band_stats) / sum(
        row.examples for row in band_stats
    )
    error_budget = RISK_BUDGET * baseline_error * sum(row.cards for row in band_stats)
    return lit(factors)[col("band")] * min(1.0, error_budget / total_correction)
