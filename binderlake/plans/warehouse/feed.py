"""Fill gaps in the dumps' price history with daily prices from the live feed.

Adds two columns to ``card_price``. ``source`` records a row's provenance: a ``dump`` merged by this job, the
``feed``, or ``stored`` for pre-existing rows. ``feed_price`` is the feed's price for that day, whether used or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    size,
    struct,
    trunc,
    unix_date,
    when,
)

from binderlake.functions.money import cents, to_money
from binderlake.functions.text import fill_default
from binderlake.operators.constraints import PRICE_LIMIT
from binderlake.operators.joins import compute_per_key
from binderlake.operators.merging import deduplicate_daily_prices
from binderlake.operators.quotes import compute_daily_feed_prices
from binderlake.operators.selection import union_all
from binderlake.plans.warehouse.refresh import adopt_tables
from binderlake.plans.warehouse.staging import StagedLoad, stage_load
from binderlake.schemas import DUMP_TABLES, STORED_PRICE, schema_of
from binderlake.sources.scratch import materialize
from binderlake.sources.store import StoredTable, TableStore
from binderlake.sources.tables import Source, open_tables, override_tables

DUMP, STORED, FEED = "dump", "stored", "feed"

REJECTED_FEED = "rejected_feed_prices"

HISTORY_SCHEMA = f"{schema_of('card_price')}, source string, feed_price {STORED_PRICE}"

# Exclusive upper bound on the absolute value of a stored price, in cents.
_CENTS_BOUND = 10**8


def price_history_from_feed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge dump prices and daily feed prices into the stored history. The feed only fills gaps."""
    tables = open_tables(spark, source)
    deduplicated = (
        {"card_price": deduplicate_daily_prices(tables["card_price"])}
        if "card_price" in tables
        else {}
    )
    store = adopt_tables(
        spark, override_tables(tables, **deduplicated), ["card", "card_price"], target
    )
    merge_feed(
        store, stage_load(*(tables[dump] for dump in DUMP_TABLES)), tables["quote_feed"]
    )
    return store["card_price"].select(
        "card_id", "date", "price", "printings", "source", "feed_price"
    )


def merge_feed(
    store: TableStore,
    load: StagedLoad,
    quote_feed: DataFrame,
    also: dict[str, DataFrame] | None = None,
) -> None:
    """Upsert dump and feed prices by card and date, and publish them atomically with the tables in ``also``.

    Dump prices overwrite any existing price; feed prices only overwrite earlier feed prices. Feed rows inherit
    ``printings`` from the card's latest non-feed row. Feed prices that are out of range or belong to unknown cards go
    to ``rejected_feed_prices``. Once the table has a ``source`` column, only affected month partitions are rewritten.
    """
    validated = materialize(
        _with_rejection_reasons(
            compute_daily_feed_prices(quote_feed), store["card"], load.accepted_cards()
        ),
        "feed-prices",
    )
    is_accepted = size("reasons") == 0
    null_price = lit(None).cast(STORED_PRICE)
    accepted = validated.filter(is_accepted).select(
        "card_id", "date", to_money("price").alias("price")
    )
    dump_rows = _tag_incoming_rows(load.accepted()["card_price"], DUMP, null_price)

    def load_stored_rows(table: StoredTable) -> DataFrame:
        return store.load(table).withColumns(
            {"source": fill_default("source", STORED), "is_new": lit(False)}
        )

    history = StoredTable(HISTORY_SCHEMA, store.tables["card_price"].parts)
    dates = dump_rows.select("date").union(accepted.select("date"))
    months, incoming_count = dates.agg(
        collect_set(trunc("date", "month")), count("*")
    ).first()
    has_source_column = "source" in store["card_price"].columns
    affected, unaffected = history.split_months(
        lambda month: month in months or not has_source_column
    )
    printings = _latest_printings(load_stored_rows(unaffected))
    feed_rows = _tag_incoming_rows(
        accepted.join(printings, "card_id", "left"), FEED, col("price")
    )
    stored_rows = load_stored_rows(affected)
    rows = union_all([stored_rows, dump_rows]).unionByName(
        feed_rows, allowMissingColumns=True
    )
    # The dump and the feed each have one price per card and day, so only stored rows can cause key skew.
    deduplicated = compute_per_key(
        rows,
        ["card_id"],
        _deduplicate_prices,
        keys_like=stored_rows,
        total=stored_rows.count() + incoming_count,
    )
    merged = store.write("card_price", deduplicated, month_of="date")
    extra_tables = (
        load.rejected() | {REJECTED_FEED: validated.filter(~is_accepted)} | (also or {})
    )
    store.publish(store.write_all(extra_tables) | {"card_price": unaffected + merged})


def _with_rejection_reasons(
    daily_prices: DataFrame, *card_tables: DataFrame
) -> DataFrame:
    """Validate daily prices, returning them keyed by ``card_id`` with an array of rejection ``reasons``."""
    known_ids = union_all(
        table.select("card_id", lit(True).alias("is_known")) for table in card_tables
    ).distinct()
    violations = {
        "price_range": ~fill_default(col("price") < PRICE_LIMIT, False),
        "unknown_card": isnull("is_known"),
    }
    reasons = array_compact(
        array(*(when(condition, reason) for reason, condition in violations.items()))
    )
    joined = daily_prices.withColumnRenamed("uuid", "card_id").join(
        known_ids, "card_id", "left"
    )
    return joined.withColumn("reasons", reasons).drop("is_known")


def _tag_incoming_rows(rows: DataFrame, source: str, feed_price: Column) -> DataFrame:
    return rows.withColumns(
        {"source": lit(source), "feed_price": feed_price, "is_new": lit(True)}
    )


def _recency_key() -> Column:
    """Build a sort key that orders rows by ``date``, ``is_new`` and ``price``.

    The key is packed into one integer because ``max`` over a struct would require sorting the whole history.
    """
    recency = unix_date("date").cast("long") * 2 + col("is_new").cast("long")
    return recency * 2 * _CENTS_BOUND + fill_default(cents("price"), -_CENTS_BOUND)


def _latest_printings(rows: DataFrame) -> DataFrame:
    """Return the ``printings`` and ``recency`` of each card's latest non-feed row."""
    non_feed_rows = rows.filter(col("source") != FEED)
    candidates = non_feed_rows.groupBy("card_id", "printings").agg(
        F.max(_recency_key()).alias("recency")
    )
    latest = candidates.groupBy("card_id").agg(
        F.max(struct("recency", "printings")).alias("latest")
    )
    return latest.select("card_id", "latest.*")


def _deduplicate_prices(rows: DataFrame) -> DataFrame:
    """Deduplicate by card and date. New feed rows inherit ``printings`` from the card's latest non-feed row.

    If that row is in a month partition outside ``rows``, the feed row already carries its ``recency`` and ``printings``.
    """
    is_from_dump = col("source") != FEED
    is_new = col("is_new")
    recency = when(is_from_dump, _recency_key()).otherwise(col("recency"))
    daily_prices = rows.groupBy("card_id", "date").agg(
        F.max(
            struct(
                is_from_dump.alias("is_from_dump"),
                "is_new",
                "price",
                "printings",
                "source",
            )
        ).alias("best"),
        coalesce(F.max(when(is_new, col("feed_price"))), F.max("feed_price")).alias(
            "feed_price"
        ),
        F.max(when(is_from_dump | is_new, struct(recency, "printings"))).alias(
            "latest"
        ),
    )
    inherited_printings = F.max("latest").over(Window.partitionBy("card_id"))[
        "printings"
    ]
    return (
        daily_prices.select("card_id", "date", "best.*", "feed_price", "latest")
        .withColumn(
            "printings",
            when(is_new & ~is_from_dump, inherited_printings).otherwise(
                col("printings")
            ),
        )
        .select("card_id", "price", "date", "printings", "source", "feed_price")
    )
