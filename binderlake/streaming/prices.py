"""Process stored price rows incrementally. Input streams use the ``card_price`` schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col
from pyspark.sql.streaming import StreamingQuery

from binderlake.operators.moments import merge_moments
from binderlake.operators.selection import union_tagged
from binderlake.operators.series import latest_price
from binderlake.operators.volatility import (
    COLOR_WEEK_KEYS,
    card_weeks,
    get_color_groups,
    with_price_stats,
)
from binderlake.schemas import STORED_PRICE
from binderlake.sources.tables import Source, read_table
from binderlake.streaming.runner import (
    REPLAY_DELIVERIES,
    Batch,
    Changes,
    replay,
    start_stream,
)
from binderlake.streaming.tables import LiveTable

LATEST_PRICES = LiveTable(
    "latest_prices",
    f"card_id string, price {STORED_PRICE}, price_date date",
    key=("card_id",),
)
WEEKLY_MOMENTS = LiveTable(
    "weekly_moments",
    "week_start date, color_amount string, sample_size bigint, cents_sum bigint, cents_squares decimal(38,0)",
    key=COLOR_WEEK_KEYS,
)
WEEKLY_VOLATILITY = LiveTable(
    "weekly_volatility",
    "week_start date, color_amount string, sample_size bigint, avg_price double, price_volatility double",
    key=COLOR_WEEK_KEYS,
)


def keep_latest_prices(
    prices: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest price per card. An older row never overwrites a newer one."""
    return start_stream(
        latest_price(prices), target, lambda batch: {LATEST_PRICES: batch.rows}, every
    )


def keep_weekly_volatility(
    prices: DataFrame, target: str, every: str | None = None, *, card_mana: DataFrame
) -> StreamingQuery:
    """Maintain weekly price volatility by merging each batch's exact moments into the stored moments.

    Each batch is pre-aggregated by card and week before the join with ``card_mana``. Joining the raw
    stream would cause skew by sending all rows of a frequently priced card to one task.
    """

    def process_batch(batch: Batch) -> Changes:
        incoming = (
            card_weeks(batch.rows)
            .join(get_color_groups(card_mana), "card_id")
            .drop("card_id")
        )
        existing = WEEKLY_MOMENTS.read(batch.store)
        moments = batch.share(
            union_tagged({"added": incoming, "stored": existing}, "origin")
            .groupBy(*COLOR_WEEK_KEYS)
            .agg(*merge_moments(), bool_or(col("origin") == "added").alias("changed"))
            .filter("changed")
        )
        volatility = with_price_stats(moments).withColumnRenamed(
            "stddev_price", "price_volatility"
        )
        return {WEEKLY_MOMENTS: moments, WEEKLY_VOLATILITY: volatility}

    return start_stream(
        prices.select("card_id", "price", "date"), target, process_batch, every
    )


def stream_latest_price(
    spark: SparkSession, source: Source, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Replay the stored prices through :func:`keep_latest_prices`."""
    return LATEST_PRICES.read(
        replay(spark, source, "card_price", keep_latest_prices, deliveries)
    )


def stream_weekly_volatility(
    spark: SparkSession, source: Source, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Replay the stored prices through :func:`keep_weekly_volatility`."""
    job = partial(
        keep_weekly_volatility, card_mana=read_table(spark, source, "card_mana")
    )
    return WEEKLY_VOLATILITY.read(replay(spark, source, "card_price", job, deliveries))
