"""Extract payloads, series, quotes and daily prices from the price dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    inline,
    is_variant_null,
    lit,
    map_filter,
    map_keys,
    size,
    sort_array,
    struct,
    to_json,
    try_variant_get,
    when,
)

from binderlake.functions.core import sum_columns
from binderlake.functions.documents import ANY_OBJECT_SCHEMA, parse_typed_entries
from binderlake.functions.text import fill_default
from binderlake.operators import prices
from binderlake.operators.joins import lookup_join, aggregate_for_keys
from binderlake.sources.scratch import materialize
from binderlake.sources.store import publish_table
from binderlake.sources.tables import Source, open_json_dumps, read_table


def read_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each printing's delivery count, and the source file, status and stores of its current payload."""
    paper = col("payload.paper")
    status = (
        when(col("payload").isNull(), "not_object")
        .when(paper.isNull(), "no_paper")
        .otherwise("ok")
    )
    stores = sort_array(
        array_distinct(map_keys(map_filter(paper, lambda _, store: store.isNotNull())))
    )
    with open_json_dumps(spark, source, "price_files") as (documents,):
        payloads = prices.deliveries(
            documents,
            parse_typed_entries(
                "body", f"struct<paper:map<string,{ANY_OBJECT_SCHEMA}>>"
            ),
        )
        summaries = payloads.withColumns(
            {"status": status, "stores": fill_default(stores, [])}
        ).drop("payload")
        current = prices.current(
            summaries, count_distinct("file_id").alias("deliveries")
        )
        return materialize(
            current.select("uuid", "file_id", "deliveries", "status", "stores"),
            "payload-states",
        )


def flatten_quotes(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per current quote for the supported stores and paths, with the date as a raw string."""
    return prices.flatten_quotes(
        prices.current(
            prices.parse_paper_payloads(read_table(spark, source, "price_files"))
        )
    )


def select_price_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return the series (normal or foil) selected for each printing and store, with its entry and quote counts."""
    payloads = prices.flag_foil_mode(
        prices.parse_paper_payloads(read_table(spark, source, "price_files"))
    )
    selected_series = (
        struct(
            lit(store).alias("store"),
            prices.preferred_path(store).alias("path"),
            size(prices.preferred_series(store)).cast("long").alias("entries"),
            prices.quote_count(prices.preferred_series(store)).alias("quotes"),
        )
        for store in prices.STORES
    )
    return (
        prices.current(
            payloads.withColumn("choices", array(*selected_series)).drop("paper")
        )
        .select("uuid", "is_foil_price", inline("choices"))
        .filter(col("entries") > 0)
        .select("uuid", "store", "is_foil_price", "path", "entries", "quotes")
    )


def daily_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the four stores' quotes as columns per printing and raw date string, with their mean as ``price``."""
    daily_df = prices.daily_prices(
        prices.get_current_series(read_table(spark, source, "price_files"))
    )
    return daily_df.select("uuid", "date", "is_foil_price", *prices.STORES, "price")


def lookup_price_payloads(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Look up the printing's full current payload, as JSON, for each row of ``card_requests``.

    Each matched payload is also written once to the ``payloads`` table in ``target``.
    """
    requests = read_table(spark, source, "card_requests").select("request_id", "uuid")
    payloads = prices.parse_raw_payloads(read_table(spark, source, "price_files"))
    total_quotes = sum_columns(
        prices.quote_count(
            try_variant_get("payload", f"$.paper.{store}.{path}", prices.SERIES_TYPE)
        )
        for store in prices.STORES
        for path in prices.PATHS
    )
    payload_json = when(~is_variant_null("payload"), to_json("payload"))
    matched = aggregate_for_keys(
        payloads, prices.current, requests.select("uuid")
    ).select(
        "uuid", "file_id", payload_json.alias("payload"), total_quotes.alias("quotes")
    )
    published = publish_table(matched, "payloads", target)
    return lookup_join(
        requests, published, ["uuid"], "left", spread_by=["request_id"]
    ).select(
        "request_id",
        "uuid",
        col("file_id").isNotNull().alias("found"),
        "file_id",
        "payload",
        fill_default("quotes", 0).alias("quotes"),
    )
