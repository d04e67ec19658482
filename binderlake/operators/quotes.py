"""Validation and daily aggregation of quotes from the live feed."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from binderlake.functions.core import any_of
from binderlake.functions.dates import lenient_date
from binderlake.functions.money import count_present
from binderlake.operators.joins import compute_per_key
from binderlake.operators.prices import (
    FOIL_PATHS,
    NORMAL_PATH,
    PATHS,
    STORES,
    with_mean_price,
)
from binderlake.operators.selection import drop_incomplete
from binderlake.schemas import columns_of

ACCEPTED = "accepted"


def has_valid_price() -> Column:
    """Check that ``price`` is finite and positive. Spark orders NaN above infinity, so NaN fails as well."""
    price = col("price")
    return price.isNotNull() & (price > 0) & (price < math.inf)


def quote_validation_status() -> Column:
    """Return a quote's first rejection reason, or ``accepted``."""
    return (
        when(
            any_of(col(column).isNull() for column in columns_of("quote_feed")),
            "missing_field",
        )
        .when(lenient_date("quote_date").isNull(), "bad_date")
        .when(~has_valid_price(), "bad_price")
        .when(~col("store").isin(*STORES), "other_store")
        .when(~col("path").isin(*PATHS), "other_path")
        .otherwise(ACCEPTED)
    )


def usable_quotes(quote_feed: DataFrame) -> DataFrame:
    """Return complete quotes with a valid date and price, from any store and path, adding the parsed ``date``.

    Quotes are not deduplicated. Duplicates are exact, so callers can remove them with a ``distinct`` over
    ``quote_id`` and whichever other columns they need, which shuffles only those columns.
    """
    complete_quotes = drop_incomplete(quote_feed, columns_of("quote_feed")).filter(
        has_valid_price()
    )
    return drop_incomplete(
        complete_quotes.withColumn("date", lenient_date("quote_date")), ["date"]
    )


def compute_daily_feed_prices(quote_feed: DataFrame) -> DataFrame:
    """Average each day's latest quotes in the selected series, returning ``uuid, date, is_foil_price, stores, price``.

    Series are selected as for a dump, based on the card's full quote history. Quotes are first reduced to the latest
    per series and day, so the per-card windows see at most twelve rows a day regardless of quote volume.
    """
    accepted_quotes = usable_quotes(quote_feed).filter(
        col("store").isin(*STORES) & col("path").isin(*PATHS)
    )
    return compute_per_key(
        accepted_quotes, ["uuid"], _compute_daily_means, keys_like=quote_feed
    )


def _compute_daily_means(listed: DataFrame) -> DataFrame:
    path, (preferred, fallback) = col("path"), FOIL_PATHS
    latest_quote = F.max(struct("quoted_at", "quote_id", "price"))["price"].alias(
        "quote"
    )
    flags = {
        "is_foil_price": ~bool_or(path == NORMAL_PATH).over(Window.partitionBy("uuid")),
        "has_preferred": bool_or(path == preferred).over(
            Window.partitionBy("uuid", "store")
        ),
    }
    selected_path = (
        when(~col("is_foil_price"), NORMAL_PATH)
        .when(col("has_preferred"), preferred)
        .otherwise(fallback)
    )
    quotes = (
        listed.groupBy("uuid", "date", "store", "path")
        .agg(latest_quote)
        .withColumns(flags)
        .filter(path == selected_path)
    )
    store_aggs = (
        F.max(when(col("store") == store, col("quote"))).alias(store)
        for store in STORES
    )
    daily_df = (
        quotes.groupBy("uuid", "date", "is_foil_price")
        .agg(*store_aggs)
        .withColumn("stores", count_present(STORES))
    )
    return with_mean_price(daily_df).drop(*STORES)
