"""Change detection for printing payloads replaced by a later price file. A load sees only the final state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    inline,
    lit,
    map_filter,
    map_zip_with,
    max_by,
    struct,
    when,
)

from binderlake.functions.documents import ANY_OBJECT_SCHEMA, parse_typed_entries
from binderlake.operators.joins import key_filter
from binderlake.operators.prices import PATHS, STORES, deliveries, parse_paper_payloads
from binderlake.operators.series import with_lag
from binderlake.sources.scratch import materialize
from binderlake.sources.store import publish_table
from binderlake.sources.tables import Source, read_table

# Compare deliveries in chunks of this many file IDs to limit skew from printings that appear in every file.
_FILES_PER_CHUNK = 4_096


def price_restatements(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish quotes added, changed or withdrawn between consecutive deliveries to ``price_changes``."""
    return publish_table(
        detect_quote_changes(read_table(spark, source, "price_files")),
        "price_changes",
        target,
    )


def detect_quote_changes(documents_df: DataFrame) -> DataFrame:
    """Diff each printing's consecutive deliveries in file ID order.

    Most printings are delivered once. A keys-only pass finds the redelivered ones so that only their payloads are
    shuffled. Each pair of payloads is compared within one row, so only differing quotes are exploded.
    """
    keys_df = deliveries(documents_df, parse_typed_entries("body", ANY_OBJECT_SCHEMA))
    restated_ids_df = materialize(
        keys_df.groupBy("uuid").count().filter(col("count") > 1).select("uuid"),
        "restated-ids",
    )
    payloads_df = key_filter(restated_ids_df, "uuid")(
        parse_paper_payloads(documents_df)
    )
    last_in_file = max_by(struct("file_id", "paper"), "entry_pos").alias("later")
    deduplicated_df = payloads_df.groupBy("uuid", "file_id").agg(last_in_file)
    chunk_position = col("file_id") / _FILES_PER_CHUNK
    pairs_df = with_lag(
        deduplicated_df, ["uuid"], ["file_id"], "later", floor(chunk_position)
    ).dropna(subset="previous")

    series_diffs = inline(
        array(*(_diff_series(store, path) for store in STORES for path in PATHS))
    )
    key_columns = ["uuid", "file_id", "previous_file_id", "store", "path"]
    old_quote = col("quotes.old_quote")
    new_quote = col("quotes.new_quote")
    change_type = (
        when(old_quote.isNull(), "added")
        .when(new_quote.isNull(), "withdrawn")
        .otherwise("changed")
    )
    return (
        pairs_df.select(
            "uuid",
            "file_id",
            col("previous.file_id").alias("previous_file_id"),
            series_diffs,
        )
        .select(*key_columns, explode("differing").alias("date", "quotes"))
        .select(*key_columns, "date", change_type.alias("change"), old_quote, new_quote)
    )


def _diff_series(store: str, path: str) -> Column:
    old_series, new_series = (
        coalesce(f"{side}.paper.{store}.{path}", create_map())
        for side in ("previous", "later")
    )
    quote_pairs = map_zip_with(
        old_series,
        new_series,
        lambda _, old, new: struct(old.alias("old_quote"), new.alias("new_quote")),
    )
    changed_quotes = map_filter(
        quote_pairs,
        lambda _, quotes: ~quotes["old_quote"].eqNullSafe(quotes["new_quote"]),
    )
    return struct(
        lit(store).alias("store"),
        lit(path).alias("path"),
        changed_quotes.alias("differing"),
    )
