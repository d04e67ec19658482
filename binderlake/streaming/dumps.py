"""Process dump files incrementally, from ``stream_documents`` or any stream with ``file_id`` and ``body``.

Files can be any size. Large files are split into chunks within their batch and read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct
from pyspark.sql.streaming import StreamingQuery

from binderlake.operators.catalog import CATALOG_ORDER, build_name_index
from binderlake.operators.joins import key_filter
from binderlake.operators.prices import current_prices
from binderlake.operators.selection import union_tagged
from binderlake.schemas import STAGED_PRICE
from binderlake.sources.dumps import split_large_files
from binderlake.sources.tables import Source
from binderlake.streaming.runner import (
    REPLAY_DELIVERIES,
    Batch,
    Changes,
    replay,
    start_stream,
)
from binderlake.streaming.tables import TOMBSTONE, SEQUENCE, LiveTable

FIRST_PRINTINGS = LiveTable(
    "first_printings",
    "name string, card_id string, set_code string, file_id bigint, set_pos int, card_pos int, printing_rows bigint",
    key=("name",),
    layout=("name",),
)
CURRENT_PRICES = LiveTable(
    "current_prices",
    f"uuid string, price_date date, price {STAGED_PRICE}, is_foil_price boolean, priced_days bigint",
    key=("uuid",),
)


def keep_first_printings(
    documents: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the first printing per card name. A late-arriving file with a lower id replaces the stored printing.

    Each batch is aggregated by name first, so only the stored rows for those names are looked up.
    """

    def process_batch(batch: Batch) -> Changes:
        incoming = batch.share(build_name_index(_get_batch_documents(batch)))
        name_filter = key_filter(incoming.select("name"), "name")
        existing = FIRST_PRINTINGS.read(
            batch.store, lambda df: name_filter(df).union(df.filter("name IS NULL"))
        )
        by_name = union_tagged(
            {"stored": existing, "fresh": incoming}, "origin"
        ).groupBy("name")
        merged = by_name.agg(
            F.min(struct(*CATALOG_ORDER, "card_id", "set_code")).alias("first"),
            F.sum("printing_rows").alias("printing_rows"),
            bool_or(col("origin") == "fresh").alias("has_changed"),
        )
        return {
            FIRST_PRINTINGS: merged.filter("has_changed").select(
                "name", "first.*", "printing_rows"
            )
        }

    return start_stream(documents, target, process_batch, every)


def keep_current_prices(
    documents: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each printing's current price. The payload with the highest file id wins, regardless of arrival order.

    Changes are sequenced by file id rather than by batch, so the job is stateless and never reads its target table.
    """

    def process_batch(batch: Batch) -> Changes:
        prices = current_prices(_get_batch_documents(batch)).withColumnRenamed(
            "file_id", SEQUENCE
        )
        return {CURRENT_PRICES: prices.withColumn(TOMBSTONE, col("priced_days") == 0)}

    return start_stream(documents, target, process_batch, every)


def stream_catalog_files(
    spark: SparkSession, source: Source, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Replay the catalog files through :func:`keep_first_printings`."""
    return FIRST_PRINTINGS.read(
        replay(spark, source, "catalog_files", keep_first_printings, deliveries)
    )


def stream_price_files(
    spark: SparkSession, source: Source, deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Replay the price files through :func:`keep_current_prices`."""
    return CURRENT_PRICES.read(
        replay(spark, source, "price_files", keep_current_prices, deliveries)
    )


def _get_batch_documents(batch: Batch) -> DataFrame:
    return (
        split_large_files(batch.share(batch.rows), batch.keep)
        if "length" in batch.rows.columns
        else batch.rows
    )
