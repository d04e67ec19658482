"""Track how stores reprice cards: price jump detection and quote sessionization."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    flatten,
    lit,
    size,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from binderlake.functions.dates import time_bucket
from binderlake.operators.joins import key_filter, compute_per_key
from binderlake.operators.quotes import usable_quotes
from binderlake.operators.series import with_lag
from binderlake.sources.tables import Source
from binderlake.streaming.ingest import SEEN_QUOTES, deduplicate_quotes
from binderlake.streaming.runner import (
    REPLAY_DELIVERIES,
    Batch,
    Changes,
    replay,
    start_stream,
)
from binderlake.streaming.tables import TOMBSTONE, LiveTable

logger = logging.getLogger(__name__)

# Alert when a price rises or falls by at least this factor relative to the previous quote.
JUMP_FACTOR = 2
# A session ends when the gap between consecutive quotes for a card exceeds this duration.
SESSION_GAP_SECONDS = 1_800

_SERIES_KEY = ("uuid", "store", "path")
_ARRIVAL_ORDER = ("received_at", "quote_id")
# A hot series is split into time buckets of this length, each compared in its own task.
_TIME_BUCKET_SECONDS = 600

QUOTE_JUMPS = LiveTable(
    "quote_jumps",
    "quote_id bigint, uuid string, store string, path string, price double, previous_price double, direction string",
)
LAST_QUOTES = LiveTable(
    "last_quotes",
    "uuid string, store string, path string, received_at timestamp, quote_id bigint, price double",
    key=_SERIES_KEY,
    layout=_SERIES_KEY,
)
SESSIONS = LiveTable(
    "repricing_sessions",
    "uuid string, first_at timestamp, last_at timestamp, quotes bigint, stores array<string>, "
    "min_price double, max_price double",
    key=("uuid", "first_at"),
    layout=("uuid", "first_at"),
    gather_by=("uuid",),
)


def keep_quote_jumps(
    quotes: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append an alert whenever a store's quote for a card doubles or halves.

    Quotes must arrive ordered by ``received_at`` and ``quote_id``; duplicates can arrive arbitrarily late. Only
    the latest quote per series is stored. Quotes at or below the global high-water mark are skipped as duplicates.
    Their count is logged and added to the ``passed_over`` commit metadata, so that late files can be detected.
    """
    return start_stream(
        usable_quotes(quotes).select(*_SERIES_KEY, *_ARRIVAL_ORDER, "price"),
        target,
        _find_jumps,
        every,
    )


def keep_repricing_sessions(
    quotes: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize quotes per card. A late quote is always included and may merge two sessions."""
    valid_quotes = usable_quotes(quotes).select(
        "quote_id", "uuid", "store", "price", "quoted_at"
    )
    return start_stream(valid_quotes, target, _extend_sessions, every)


def stream_quote_jumps(
    spark: SparkSession, source: Source, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Replay the quote feed through :func:`keep_quote_jumps`."""
    return QUOTE_JUMPS.read(
        replay(spark, source, "quote_feed", keep_quote_jumps, deliveries)
    )


def stream_repricing_sessions(
    spark: SparkSession, source: Source, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Replay the quote feed through :func:`keep_repricing_sessions`, returning ``stores`` as a count."""
    sessions = SESSIONS.read(
        replay(spark, source, "quote_feed", keep_repricing_sessions, deliveries)
    )
    return sessions.withColumn("stores", size("stores"))


def _consume_new_quotes(batch: Batch) -> DataFrame:
    """Return the quotes that arrived after the high-water mark, and advance the mark."""
    arrival = array(unix_micros("received_at"), "quote_id")
    metadata = batch.store.notes
    high_water_mark = metadata.get("last_arrival")
    is_new = (
        lit(True)
        if high_water_mark is None
        else arrival > lit(high_water_mark).cast("array<bigint>")
    )
    max_arrival, stale_count = batch.rows.agg(
        F.max(when(is_new, arrival)), count_if(~is_new)
    ).first()
    batch.notes |= {
        "last_arrival": max_arrival or high_water_mark,
        "passed_over": metadata.get("passed_over", 0) + stale_count,
    }
    if stale_count:
        logger.warning(
            "Took %d quotes for copies, because later ones were handled already.",
            stale_count,
        )
    return batch.rows.filter(is_new)


def _find_jumps(batch: Batch) -> Changes:
    """Compute the jump alerts and the latest quote for each series in a single pass.

    A duplicate sorts directly after its original and has the same price, so it never triggers an alert. Only hot
    series are deduplicated, because their duplicates could skew a single time bucket.
    """
    new_quotes = _consume_new_quotes(batch)
    quotes = new_quotes.withColumn("is_fresh", lit(True))
    if LAST_QUOTES.name in batch.store:
        card_filter = key_filter(
            batch.share(new_quotes.select("uuid").distinct()), "uuid"
        )
        quotes = quotes.unionByName(
            LAST_QUOTES.read(batch.store, card_filter).withColumn(
                "is_fresh", lit(False)
            )
        )
    flagged = compute_per_key(
        quotes,
        _SERIES_KEY,
        _with_jump_columns,
        keys_like=new_quotes,
        when_hot=lambda df: _with_jump_columns(df.distinct()),
    )
    is_jump = col("direction").isNotNull()
    is_latest = col("is_last") & col("is_fresh")
    updates = batch.share(flagged.filter(is_jump | is_latest))
    return {
        QUOTE_JUMPS: updates.filter(is_jump),
        LAST_QUOTES: updates.filter(is_latest),
    }


def _with_jump_columns(quotes: DataFrame) -> DataFrame:
    """Add ``previous_price``, the jump ``direction``, and an ``is_last`` flag for the last quote in each series."""
    price = col("price")
    previous = col("previous_price")
    direction = when(price >= previous * JUMP_FACTOR, "up").when(
        price * JUMP_FACTOR <= previous, "down"
    )
    return (
        with_lag(
            quotes,
            _SERIES_KEY,
            _ARRIVAL_ORDER,
            "price",
            time_bucket("received_at", _TIME_BUCKET_SECONDS),
            mark_last=True,
        )
        .withColumnRenamed("previous", "previous_price")
        .withColumn("direction", direction)
    )


def _extend_sessions(batch: Batch) -> Changes:
    """Merge new quotes with the stored sessions they could extend, in a single shuffle by card.

    Both inputs are scanned once. Each cache is materialized in a single pass first, since concurrent stages would
    each recompute an unpopulated cache. The first batch skips the session lookup.
    """
    gap = timedelta(seconds=SESSION_GAP_SECONDS)
    seen = SEEN_QUOTES.read(batch.store)
    if SESSIONS.name in batch.store:
        quotes = batch.share(batch.rows)
        (min_quote_id,) = quotes.agg(F.min("quote_id")).first()
        new_quotes = batch.share(deduplicate_quotes(quotes, seen, min_quote_id))
        existing = batch.share(_read_candidate_sessions(batch, new_quotes, gap))
        # The lookup cached the deduplicated quotes, so the raw batch is no longer needed.
        quotes.unpersist()
    else:
        new_quotes = batch.share(deduplicate_quotes(batch.rows, seen))
        existing = SESSIONS.read(batch.store)
    session_structs = existing.select(
        "uuid", struct(*existing.drop("uuid").columns).alias("stored")
    )
    combined = new_quotes.drop("quote_id").unionByName(
        session_structs, allowMissingColumns=True
    )
    return {
        SEEN_QUOTES: new_quotes,
        SESSIONS: compute_per_key(
            combined, ["uuid"], lambda df: _merge_session_spans(_spans(df), gap)
        ),
    }


def _read_candidate_sessions(
    batch: Batch, new_quotes: DataFrame, gap: timedelta
) -> DataFrame:
    """Read a superset of the stored sessions that end at most ``gap`` before their card's earliest new quote."""
    cutoffs = batch.share(
        new_quotes.groupBy("uuid").agg((F.min("quoted_at") - gap).alias("since"))
    )
    cutoff_filter = key_filter(cutoffs, "uuid", also=col("last_at") >= col("since"))
    is_recent = col("last_at") >= cutoffs.agg(F.min("since")).scalar()
    return SESSIONS.read(
        batch.store, lambda changes: cutoff_filter(changes.filter(is_recent))
    )


def _spans(df: DataFrame) -> DataFrame:
    """Build one time span per ``stored`` session and one per time bucket (``slot``) containing quotes.

    Buckets are as long as the session gap, so quotes in a bucket share a session and can be pre-aggregated.
    This bounds the number of spans per card by elapsed time, regardless of quote volume.
    """
    agg_exprs = {
        "first_at": F.min("quoted_at"),
        "last_at": F.max("quoted_at"),
        "quotes": count("*"),
        "stores": collect_set("store"),
        "min_price": F.min("price"),
        "max_price": F.max("price"),
    }
    slot = time_bucket("quoted_at", SESSION_GAP_SECONDS)
    old_start = col("stored.first_at")
    grouped = df.groupBy("uuid", slot.alias("slot"), old_start.alias("old_start"))
    return grouped.agg(
        *(
            coalesce(first("stored")[name], expr).alias(name)
            for name, expr in agg_exprs.items()
        )
    )


def _merge_session_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge spans into sessions. Return those with new quotes, plus tombstones for the stored sessions they replace."""
    card_window = Window.partitionBy("uuid").orderBy("first_at")
    max_prior_end = F.max("last_at").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_at = col("first_at")
    is_stored = col("slot").isNull()
    return (
        spans.withColumn(
            "opening",
            when(max_prior_end.isNull() | (first_at > max_prior_end + gap), first_at),
        )
        .withColumn("start", F.max("opening").over(card_window))
        .groupBy("uuid", "start")
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("quotes").alias("quotes"),
            array_distinct(flatten(collect_list("stores"))).alias("stores"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            collect_list(when(is_stored, first_at)).alias("old_starts"),
            bool_and(is_stored).alias("untouched"),
        )
        .filter(~col("untouched"))
        .withColumn("first_at", explode(array_union(array("start"), "old_starts")))
        .withColumn(TOMBSTONE, first_at != col("start"))
    )
