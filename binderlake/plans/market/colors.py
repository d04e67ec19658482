"""Alternative volatility metrics by color count that are robust to a few expensive cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    log,
    percentile_approx,
    product,
    stddev_samp,
    struct,
    when,
)

from binderlake.functions.money import cents, from_cents
from binderlake.operators import volatility
from binderlake.operators.clipping import clip_outliers
from binderlake.operators.moments import MOMENT_COLUMNS, scaled_deviation, stddev_price
from binderlake.operators.series import previous_day_price, price_per_day
from binderlake.operators.volatility import COLOR_WEEK_KEYS, MIN_SAMPLE_SIZE
from binderlake.sources.tables import Source, Tables, open_tables

PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 400

INDEX_BASE = 100


def volatility_without_top_outlier(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly volatility with and without each group's top outlier card, to measure its influence.

    The outlier has either the group's highest or its lowest price. Both candidates are computed in the
    same aggregation as the group's moments, from which the outlier's moments are then subtracted.
    """
    tables = open_tables(spark, source)
    card_weeks_df = volatility.card_weeks(
        tables["card_price"], F.min("price").alias("low"), F.max("price").alias("high")
    )
    group_stats_df = volatility.weekly_price_stats(
        card_weeks_df.join(volatility.get_color_groups(tables["card_mana"]), "card_id"),
        ["color_amount"],
        F.min(struct(-col("high"), "card_id", "high", *MOMENT_COLUMNS)).alias(
            "dearest"
        ),
        F.min(struct("low", "card_id", *MOMENT_COLUMNS)).alias("cheapest"),
    )
    is_high_outlier = scaled_deviation(col("dearest.high")) >= scaled_deviation(
        col("cheapest.low")
    )
    high_candidate, low_candidate = (
        struct(*(f"{candidate}.{field}" for field in ("card_id", *MOMENT_COLUMNS)))
        for candidate in ("dearest", "cheapest")
    )
    return (
        group_stats_df.withColumn(
            "outlier", when(is_high_outlier, high_candidate).otherwise(low_candidate)
        )
        .withColumns(
            {moment: col(moment) - col("outlier")[moment] for moment in MOMENT_COLUMNS}
        )
        .select(
            *COLOR_WEEK_KEYS,
            col("stddev_price").alias("price_volatility"),
            col("outlier.card_id").alias("outlier_card_id"),
            col("sample_size").alias("remaining_rows"),
            when(col("sample_size") >= MIN_SAMPLE_SIZE, stddev_price()).alias(
                "remaining_volatility"
            ),
        )
    )


def clipped_volatility(
    spark: SparkSession, source: Source, *, sigmas: int = 3
) -> DataFrame:
    """Compute weekly volatility after iteratively removing all prices beyond ``sigmas`` standard deviations."""
    tables = open_tables(spark, source)
    clipped_df = clip_outliers(
        volatility.priced_cards(tables["card_price"], tables["card_mana"]),
        COLOR_WEEK_KEYS,
        sigmas,
    )
    return clipped_df.filter(col("sample_size") >= MIN_SAMPLE_SIZE)


def approx_weekly_price_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate weekly price quartiles and the 99th percentile per color group from per-task sketches."""
    tables = open_tables(spark, source)
    estimates = percentile_approx(
        cents("price"), list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = (
        from_cents(col("estimates")[i]).alias(name)
        for i, name in enumerate(PRICE_QUANTILES)
    )
    return (
        volatility.priced_cards(tables["card_price"], tables["card_mana"])
        .groupBy(*COLOR_WEEK_KEYS)
        .agg(count("*").alias("sample_size"), estimates.alias("estimates"))
        .select(*COLOR_WEEK_KEYS, "sample_size", *quantile_columns)
    )


def return_volatility_by_color(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the weekly mean and standard deviation of daily log returns, which are independent of price level."""
    current_price = col("today")
    previous_price = col("day_before")
    log_return = log(current_price / previous_price)
    return (
        volatility.with_week(_get_consecutive_day_prices(open_tables(spark, source)))
        .filter((current_price > 0) & (previous_price > 0))
        .groupBy(*COLOR_WEEK_KEYS)
        .agg(
            count("*").alias("sample_size"),
            avg(log_return).alias("mean_return"),
            stddev_samp(log_return).alias("return_volatility"),
        )
        .filter(col("sample_size") >= MIN_SAMPLE_SIZE)
    )


def color_price_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a chained daily price index for each color group, starting at 100.

    Each daily link compares only cards priced on both days, so cards entering or leaving
    the table do not affect the index.
    """
    is_matched = col("day_before").isNotNull()
    current_total = F.sum(when(is_matched, col("today")))
    previous_total = F.sum("day_before")
    link_ratio = when(
        (current_total > 0) & (previous_total > 0), current_total / previous_total
    ).otherwise(1.0)
    cumulative_window = Window.partitionBy("color_amount").orderBy("date")
    return (
        _get_consecutive_day_prices(open_tables(spark, source))
        .groupBy("color_amount", "date")
        .agg(count_if(is_matched).alias("matched_cards"), link_ratio.alias("link"))
        .withColumn("index_value", INDEX_BASE * product("link").over(cumulative_window))
    )


def _get_consecutive_day_prices(tables: Tables) -> DataFrame:
    """Return each known card's ``today`` and ``day_before`` prices in cents, with its ``color_amount``."""
    return (
        price_per_day(tables["card_price"])
        .select(
            "card_id",
            "date",
            cents("price").alias("today"),
            cents(previous_day_price()).alias("day_before"),
        )
        .join(volatility.get_color_groups(tables["card_mana"]), "card_id")
    )
