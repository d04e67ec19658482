"""Maintain the daily mean price across stores from live quotes and late-arriving corrections.

A *series* is a (store, path) pair. Each of the twelve series has its own bit in a bitmask. The series used to
price a card depend on all the series ever seen for that card.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    col,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from binderlake.functions.core import sum_columns, nested_literal
from binderlake.functions.money import count_present
from binderlake.functions.text import fill_default
from binderlake.operators.joins import MAX_BROADCAST_KEYS, key_filter
from binderlake.operators.prices import (
    FOIL_PATHS,
    NORMAL_PATH,
    PATHS,
    STORES,
    with_mean_price,
)
from binderlake.operators.quotes import usable_quotes
from binderlake.operators.selection import drop_incomplete, union_all
from binderlake.schemas import STAGED_PRICE
from binderlake.sources.store import TableStore
from binderlake.sources.tables import Source
from binderlake.streaming.runner import (
    REPLAY_DELIVERIES,
    Batch,
    Changes,
    replay,
    start_stream,
)
from binderlake.streaming.tables import TOMBSTONE, LiveTable

_SERIES_BITS = {
    series: 1 << index for index, series in enumerate(product(STORES, PATHS))
}
_NORMAL_SERIES_MASK = sum(_SERIES_BITS[store, NORMAL_PATH] for store in STORES)

DAILY_PRICES = LiveTable(
    "daily_prices",
    f"uuid string, date date, is_foil_price boolean, stores int, price {STAGED_PRICE}",
    key=("uuid", "date"),
)
# Each batch's latest quote per card, day and series.
DAY_QUOTES = LiveTable(
    "day_quotes",
    "uuid string, date date, series int, quote struct<quoted_at:timestamp,quote_id:bigint,price:double>",
    layout=("uuid", "date"),
)
KNOWN_SERIES = LiveTable(
    "known_series", "uuid string, known int", key=("uuid",), layout=("uuid",)
)


def keep_daily_prices(
    quotes: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the mean price per card and day, using the same series selection as the batch load.

    A card's first normal quote, or a store's first preferred foil quote, changes the selection. The
    card's earlier days are then repriced, or deleted if no selected quote remains. Only the latest
    quote per series and day is used, so no separate deduplication is needed.
    """
    bits = {
        store: {path: _SERIES_BITS[store, path] for path in PATHS} for store in STORES
    }
    series_bit = nested_literal(bits, "map<string,map<string,int>>")[col("store")][
        col("path")
    ]
    encoded_quotes = usable_quotes(quotes).select(
        "uuid",
        "date",
        series_bit.alias("series"),
        struct("quoted_at", "quote_id", "price").alias("quote"),
    )
    return start_stream(
        drop_incomplete(encoded_quotes, ["series"]), target, _reprice, every
    )


def stream_daily_prices(
    spark: SparkSession, source: Source, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Replay the quote feed through :func:`keep_daily_prices`."""
    return DAILY_PRICES.read(
        replay(spark, source, "quote_feed", keep_daily_prices, deliveries)
    )


def _reprice(batch: Batch) -> Changes:
    """Recompute prices for days with a new quote, and for all days of cards that switched series."""
    incoming = batch.share(
        batch.rows.groupBy("uuid", "date", "series").agg(F.max("quote").alias("quote"))
    )
    quoted_cards = incoming.groupBy("uuid").agg(
        bit_or("series").alias("quoted"), F.min("date").alias("first_day")
    )
    is_first_batch = KNOWN_SERIES.name not in batch.store
    card_filter = (
        None
        if is_first_batch
        else key_filter(batch.share(quoted_cards).select("uuid"), "uuid")
    )
    cards = batch.share(
        _resolve_card_series(quoted_cards, KNOWN_SERIES.read(batch.store, card_filter))
    )
    existing = _read_stored_quotes(batch.store, cards).withColumn(
        "is_fresh", lit(False)
    )
    quotes = union_all([incoming.withColumn("is_fresh", lit(True)), existing]).join(
        cards, "uuid"
    )
    prices = _mean_prices(quotes.filter(_may_be_repriced())).withColumn(
        TOMBSTONE, col("stores") == 0
    )
    return {
        DAY_QUOTES: incoming,
        KNOWN_SERIES: cards.filter(col("known") != col("before")),
        DAILY_PRICES: prices.filter(
            col("switched") | (col("is_fresh") & ~col(TOMBSTONE))
        ),
    }


def _resolve_card_series(quoted_cards: DataFrame, known_series: DataFrame) -> DataFrame:
    """Add each card's series bitmasks: seen ``before`` the batch, ``known`` after it, and ``chosen`` for pricing.

    ``switched`` is true if a series previously used to price the card is no longer selected.
    """
    before, known = col("before"), col("known")
    return (
        quoted_cards.join(known_series, "uuid", "left")
        .withColumn("before", fill_default("known", 0))
        .withColumn("known", before.bitwiseOR(col("quoted")))
        .withColumn("chosen", _chosen_series_mask(known))
        .withColumn(
            "switched",
            _masks_overlap(
                col("chosen").bitwiseXOR(_chosen_series_mask(before)), before
            ),
        )
    )


def _read_stored_quotes(store: TableStore, cards: DataFrame) -> DataFrame:
    """Read a superset of the stored quotes for the days that may be repriced, without a shuffle.

    This takes a single scan, unless there are too many switched cards to broadcast.
    """
    first_day, switched_count = cards.agg(
        F.min("first_day"), count_if("switched")
    ).first()
    reprice_filter = key_filter(
        cards.select("uuid", "first_day", "switched"), "uuid", also=_may_be_repriced()
    )
    quotes = DAY_QUOTES.read(store, reprice_filter)
    is_recent = col("date") >= lit(first_day)
    if not switched_count:
        return quotes.filter(is_recent)
    switched = cards.filter("switched").select("uuid", "switched")
    if switched_count > MAX_BROADCAST_KEYS:
        return quotes.filter(is_recent).unionByName(
            DAY_QUOTES.read(store, key_filter(switched, "uuid"))
        )
    return (
        quotes.join(broadcast(switched), "uuid", "left")
        .filter(is_recent | col("switched"))
        .drop("switched")
    )


def _may_be_repriced() -> Column:
    return col("switched") | (col("date") >= col("first_day"))


def _mean_prices(quotes: DataFrame) -> DataFrame:
    def latest_store_price(store: str) -> Column:
        is_selected = _masks_overlap(
            col("counted"), sum(_SERIES_BITS[store, path] for path in PATHS)
        )
        return F.max(when(is_selected, col("quote")))["price"].alias(store)

    is_foil = ~_masks_overlap(col("known"), _NORMAL_SERIES_MASK)
    # Combine the two masks into one column to keep rows narrow, since the aggregation has to sort them.
    masked_quotes = quotes.withColumn(
        "counted", col("series").bitwiseAND(col("chosen"))
    )
    store_prices = masked_quotes.groupBy(
        "uuid", "date", "switched", is_foil.alias("is_foil_price")
    ).agg(bool_or("is_fresh").alias("is_fresh"), *map(latest_store_price, STORES))
    return with_mean_price(store_prices.withColumn("stores", count_present(STORES)))


def _chosen_series_mask(known: Column) -> Column:
    """Return the bitmask of series selected for pricing, one per store, given a card's known series."""
    foil_bits = ([_SERIES_BITS[store, path] for path in FOIL_PATHS] for store in STORES)
    foil_mask = sum_columns(
        when(_masks_overlap(known, preferred), preferred).otherwise(fallback)
        for preferred, fallback in foil_bits
    )
    return when(
        _masks_overlap(known, _NORMAL_SERIES_MASK), _NORMAL_SERIES_MASK
    ).otherwise(foil_mask)


def _masks_overlap(mask: Column, other_mask: Column | int) -> Column:
    return mask.bitwiseAND(other_mask) != 0
