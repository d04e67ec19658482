"""Ingest the live quote feed exactly once and track activity metrics per store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from binderlake.functions.dates import MICROS_PER_SECOND, time_bucket, to_utc_date
from binderlake.operators.quotes import (
    ACCEPTED,
    has_valid_price,
    quote_validation_status,
)
from binderlake.operators.selection import drop_incomplete, with_pushdown_barrier
from binderlake.schemas import schema_of
from binderlake.sources.store import TableStore
from binderlake.sources.tables import Source
from binderlake.streaming.runner import (
    REPLAY_DELIVERIES,
    Batch,
    Changes,
    replay,
    start_stream,
)
from binderlake.streaming.tables import LiveTable

# Activity is aggregated over one-hour windows that slide every 15 minutes.
ACTIVITY_WINDOW_SECONDS = 3_600
ACTIVITY_SLIDE_SECONDS = 900
# A quote is late if its latency from the store to the collector exceeds this threshold.
LATE_SECONDS = 600

ACCEPTED_QUOTES = LiveTable("accepted_quotes", schema_of("quote_feed"))
QUARANTINED_QUOTES = LiveTable(
    "quarantined_quotes", f"{schema_of('quote_feed')}, outcome string"
)
SEEN_QUOTES = LiveTable("seen_quotes", "quote_id bigint")
STORE_ACTIVITY = LiveTable(
    "store_activity",
    "store string, window_start timestamp, quotes bigint, bad_prices bigint, late_quotes bigint, max_delay double",
    key=("store", "window_start"),
)


def deduplicate_quotes(
    quotes: DataFrame, seen: DataFrame, min_quote_id: int | None = None
) -> DataFrame:
    """Deduplicate a batch by ``quote_id`` and drop quotes already in ``seen``.

    Duplicates can arrive arbitrarily late, so ids can never expire. They are stored in a table rather than in
    Spark's state store, which would grow without bound on the executors. Ids increase over time, so the batch's
    minimum id lets the scan skip nearly all of that table. Pass ``min_quote_id`` if known to save a batch scan.
    """
    lower_bound = (
        quotes.agg(F.min("quote_id")).scalar() if min_quote_id is None else min_quote_id
    )
    candidates = seen.filter(col("quote_id") >= lower_bound)
    return quotes.dropDuplicates(["quote_id"]).join(candidates, "quote_id", "left_anti")


def keep_quotes(
    quotes: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append valid quotes to the accepted table and quarantine the rest with a rejection reason."""
    is_valid = col("outcome") == ACCEPTED

    def process_batch(batch: Batch) -> Changes:
        # Duplicates have the same outcome, so quotes only need deduplicating against their own target table.
        quotes_by_table = {
            ACCEPTED_QUOTES: batch.rows.filter(is_valid),
            QUARANTINED_QUOTES: batch.rows.filter(~is_valid),
        }
        return {
            table: deduplicate_quotes(df, table.read(batch.store))
            for table, df in quotes_by_table.items()
        }

    return start_stream(
        with_pushdown_barrier(quotes, "outcome", quote_validation_status()),
        target,
        process_batch,
        every,
    )


def stored_quotes(store: TableStore) -> DataFrame:
    """Return all quotes written by :func:`keep_quotes`, with their ``outcome``."""
    accepted = ACCEPTED_QUOTES.read(store).withColumn("outcome", lit(ACCEPTED))
    return accepted.unionByName(QUARANTINED_QUOTES.read(store))


def keep_store_activity(
    quotes: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each store's volume, invalid price and latency metrics over sliding windows on ``quoted_at``."""
    delay = (unix_micros("received_at") - unix_micros("quoted_at")) / MICROS_PER_SECOND
    bucketed_quotes = drop_incomplete(quotes, ["store", "quoted_at"]).select(
        "quote_id",
        "store",
        time_bucket("quoted_at", ACTIVITY_SLIDE_SECONDS).alias("slot"),
        has_valid_price().alias("is_valid"),
        delay.alias("delay"),
    )
    return start_stream(bucketed_quotes, target, _update_store_activity, every)


def stream_quote_ingest(
    spark: SparkSession, source: Source, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Replay the quote feed through :func:`keep_quotes` and count quotes and cards by arrival date and outcome."""
    ingested = stored_quotes(
        replay(spark, source, "quote_feed", keep_quotes, deliveries)
    )
    return ingested.groupBy(
        to_utc_date("received_at").alias("received_day"), "outcome"
    ).agg(count("*").alias("quotes"), count_distinct("uuid").alias("cards"))


def stream_store_activity(
    spark: SparkSession, source: Source, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Replay the quote feed through :func:`keep_store_activity`."""
    return STORE_ACTIVITY.read(
        replay(spark, source, "quote_feed", keep_store_activity, deliveries)
    )


def _update_store_activity(batch: Batch) -> Changes:
    """Update window metrics, pre-aggregating by time bucket so that only aggregates are exploded into windows."""
    new_quotes = batch.share(
        deduplicate_quotes(batch.rows, SEEN_QUOTES.read(batch.store))
    )
    lookback_slots = ACTIVITY_WINDOW_SECONDS // ACTIVITY_SLIDE_SECONDS - 1
    incoming = (
        new_quotes.groupBy("store", "slot")
        .agg(
            count("*").alias("quotes"),
            count_if(~col("is_valid")).alias("bad_prices"),
            count_if(col("delay") > LATE_SECONDS).alias("late_quotes"),
            F.max("delay").alias("max_delay"),
        )
        .withColumn("slot", explode(sequence(col("slot") - lookback_slots, "slot")))
        .withColumn(
            "window_start", timestamp_seconds(col("slot") * ACTIVITY_SLIDE_SECONDS)
        )
        .drop("slot")
    )
    existing = STORE_ACTIVITY.read(
        batch.store, lambda df: df.join(incoming, list(STORE_ACTIVITY.key), "left_semi")
    )
    totals = (
        F.sum(metric).alias(metric)
        for metric in ("quotes", "bad_prices", "late_quotes")
    )
    merged = (
        incoming.unionByName(existing)
        .groupBy(*STORE_ACTIVITY.key)
        .agg(*totals, F.max("max_delay").alias("max_delay"))
    )
    return {SEEN_QUOTES: new_quotes, STORE_ACTIVITY: merged}
