"""Transform price documents into one daily price per printing.

A printing's quotes arrive in a single payload and are kept as map columns in one row until the
last step. Selecting series and aligning stores therefore needs no shuffle. The only shuffle is in
:func:`current`, and callers reduce each payload to the data they need beforehand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    lit,
    map_keys,
    map_values,
    max_by,
    size,
    struct,
    try_element_at,
)

from binderlake.functions.core import sum_columns
from binderlake.functions.dates import lenient_date
from binderlake.functions.documents import parse_raw_entries, parse_typed_entries
from binderlake.functions.money import mean_across, round_cents
from binderlake.operators.selection import with_pushdown_barrier
from binderlake.sources.dumps import with_entries

# The stores whose quotes are averaged, in summation order.
STORES = ("cardmarket", "tcgplayer", "manapool", "cardkingdom")

# Field paths to a store's normal prices, and to its foil prices in order of preference.
NORMAL_PATH = "retail.normal"
FOIL_PATHS = ("foil.normal", "retail.foil")
PATHS = (NORMAL_PATH, *FOIL_PATHS)

SERIES_TYPE = "map<string,double>"
_STORE_TYPE = f"struct<retail:struct<normal:{SERIES_TYPE},foil:{SERIES_TYPE}>,foil:struct<normal:{SERIES_TYPE}>>"

_DELIVERY_KEYS = ("uuid", "file_id", "entry_pos")


def deliveries(documents: DataFrame, entries: Column) -> DataFrame:
    """Explode each document's parsed ``entries`` into ``file_id, entry_pos, uuid, payload`` rows."""
    return with_entries(documents, entries, "entry_pos", "uuid", "payload")


def parse_raw_payloads(documents: DataFrame) -> DataFrame:
    """Parse each full payload as a variant, returning ``uuid, file_id, entry_pos, payload``."""
    return deliveries(documents, parse_raw_entries("body"))


def parse_paper_payloads(
    documents: DataFrame, stores: Sequence[str] = STORES
) -> DataFrame:
    """Parse each payload into ``uuid, file_id, entry_pos, paper``, reading only the given stores."""
    return deliveries(
        documents, parse_typed_entries("body", payload_type(stores))
    ).select(*_DELIVERY_KEYS, "payload.paper")


def payload_type(stores: Sequence[str] = STORES) -> str:
    """Return the payload schema for the given stores as a DDL string."""
    return f"struct<paper:struct<{','.join(f'{store}:{_STORE_TYPE}' for store in stores)}>>"


def quote_count(series: Column) -> Column:
    """Count the non-null quotes in a series, returning 0 for a null series."""
    return coalesce(array_size(array_compact(map_values(series))), lit(0)).cast("long")


def get_store_series(store: str, path: str) -> Column:
    """Return a store's series from ``paper`` as a map of date string to quote, or null if it is missing."""
    return col(f"paper.{store}.{path}")


def current(delivered: DataFrame, *totals: Column) -> DataFrame:
    """Return each uuid's latest record, which fully replaces earlier ones, plus any ``totals`` over all its records."""
    values = struct(
        *(column for column in delivered.columns if column not in ("uuid", "entry_pos"))
    )
    latest = max_by(values, struct("file_id", "entry_pos")).alias("last")
    return (
        delivered.groupBy("uuid")
        .agg(latest, *totals)
        .select("*", "last.*")
        .drop("last")
    )


def flatten_quotes(payloads: DataFrame, stores: Sequence[str] = STORES) -> DataFrame:
    """Return one ``uuid, store, path, date, quote`` row per quote. An empty series yields a null date and quote."""
    series_structs = ", ".join(
        f"('{store}', '{path}', paper.{store}.{path} AS series)"
        for store in stores
        for path in PATHS
    )
    return (
        payloads.selectExpr(
            "uuid", f"inline(array({series_structs})) AS (store, path, series)"
        )
        .filter(col("series").isNotNull())
        .select("uuid", "store", "path", explode_outer("series").alias("date", "quote"))
    )


def flag_foil_mode(payloads: DataFrame, stores: Sequence[str] = STORES) -> DataFrame:
    """Add ``is_foil_price``: true if no store lists a normal price, not even a null one."""
    no_normal_prices = " AND ".join(
        f"coalesce(size(paper.{store}.{NORMAL_PATH}), 0) < 1" for store in stores
    )
    return payloads.withColumn("is_foil_price", expr(no_normal_prices))


def preferred_path(store: str) -> Column:
    """Return the field path of a store's :func:`preferred_series`."""
    preferred, fallback = FOIL_PATHS
    foil_path = f"nvl2(paper.{store}.{preferred}, '{preferred}', '{fallback}')"
    return expr(f"IF(is_foil_price, {foil_path}, '{NORMAL_PATH}')")


def preferred_series(store: str) -> Column:
    """Return the series to use for a store, never null. The preferred foil series takes precedence even if empty."""
    foil_fields = ", ".join(f"paper.{store}.{path}" for path in FOIL_PATHS)
    return expr(
        f"coalesce(IF(is_foil_price, coalesce({foil_fields}), paper.{store}.{NORMAL_PATH}), map())"
    )


def select_price_series(
    payloads: DataFrame, stores: Sequence[str] = STORES
) -> DataFrame:
    """Replace ``paper`` with ``is_foil_price`` and one column per store containing its preferred series."""
    flagged = flag_foil_mode(payloads, stores)
    return flagged.withColumns(
        {store: preferred_series(store) for store in stores}
    ).drop("paper")


def get_current_series(
    documents: DataFrame, stores: Sequence[str] = STORES
) -> DataFrame:
    """Return ``uuid, is_foil_price`` and each store's preferred series from the latest payload per uuid."""
    return current(
        select_price_series(parse_paper_payloads(documents, stores), stores)
    ).drop("file_id")


def quote_dates(stores: Sequence[str] = STORES) -> Column:
    """Return the distinct date strings across a row's preferred series."""
    return array_distinct(concat(*map(map_keys, stores)))


def align_store_quotes(series: DataFrame, stores: Sequence[str] = STORES) -> DataFrame:
    """Return one row per ``date`` string in any store's series, with each store's quote or null in its column."""
    zipped_sql, fields = _zip_series(stores, "quotes")
    passthrough_cols = [column for column in series.columns if column not in stores]
    quotes = (col(field).alias(store) for store, field in zip(stores, fields))
    return series.select(
        *passthrough_cols, explode(expr(zipped_sql)).alias("date", "quotes")
    ).select(*passthrough_cols, "date", *quotes)


def daily_prices(series: DataFrame, stores: Sequence[str] = STORES) -> DataFrame:
    """Apply :func:`align_store_quotes` and add each day's mean ``price``."""
    return with_mean_price(align_store_quotes(series, stores), stores)


def with_daily_means(series: DataFrame, stores: Sequence[str] = STORES) -> DataFrame:
    """Replace the store series with ``means``, a map of date string to unrounded mean. Drop rows with no dates."""
    zipped_sql, fields = _zip_series(stores, "quotes")
    quotes = [f"nanvl({field}, NULL)" for field in fields]
    sum_sql = " + ".join(f"coalesce({quote}, 0D)" for quote in quotes)
    count_sql = " + ".join(f"int(isnotnull({quote}))" for quote in quotes)
    means = expr(
        f"transform_values({zipped_sql}, (day, quotes) -> try_divide({sum_sql}, {count_sql}))"
    )
    return (
        series.filter(sum_columns(map(size, stores)) > 0)
        .withColumn("means", means)
        .drop("is_foil_price", *stores)
    )


def with_mean_price(quotes: DataFrame, stores: Sequence[str] = STORES) -> DataFrame:
    """Add ``price``: the mean of the store quotes rounded to the cent, or null if there are none."""
    return with_pushdown_barrier(
        quotes.withColumn("price", mean_across(stores)), "price", round_cents("price")
    )


def count_price_days(documents: DataFrame, stores: Sequence[str] = STORES) -> DataFrame:
    """Return each uuid as ``card_id``, with the number of ``days`` that :func:`daily_prices` produces for it."""
    series = select_price_series(parse_paper_payloads(documents, stores), stores)
    day_counts = series.select(*_DELIVERY_KEYS, size(quote_dates(stores)).alias("days"))
    return current(day_counts).select(col("uuid").alias("card_id"), "days")


def current_prices(documents: DataFrame, stores: Sequence[str] = STORES) -> DataFrame:
    """Return each uuid's price on its latest valid date with a quote.

    The columns are ``uuid, file_id, is_foil_price, price_date, price, priced_days``. A payload with no such
    date has 0 ``priced_days``. Payloads are summarized map-side, so individual quotes are never shuffled.
    """
    # The comparison drops null quotes as well as NaN.
    quoted_dates = (
        expr(f"map_keys(map_filter({store}, (day, quote) -> quote <> double('NaN')))")
        for store in stores
    )
    valid_dates = F.filter(
        array_distinct(concat(*quoted_dates)), lambda day: lenient_date(day).isNotNull()
    )
    latest_quotes = (
        select_price_series(parse_paper_payloads(documents, stores), stores)
        .withColumn("days", valid_dates)
        .withColumn("last_day", array_max("days"))
        .withColumns({store: try_element_at(store, "last_day") for store in stores})
    )
    summaries = with_mean_price(latest_quotes, stores).select(
        *_DELIVERY_KEYS,
        "is_foil_price",
        col("last_day").cast("date").alias("price_date"),
        "price",
        size("days").cast("long").alias("priced_days"),
    )
    return current(summaries)


def _zip_series(stores: Sequence[str], field: str) -> tuple[str, list[str]]:
    """Return SQL that recursively zips the series by date, and the path to each store's quote within ``field``."""
    if len(stores) == 1:
        return stores[0], [field]
    mid = len(stores) // 2
    left_sql, left_fields = _zip_series(stores[:mid], f"{field}.front")
    right_sql, right_fields = _zip_series(stores[mid:], f"{field}.back")
    zipped_sql = f"map_zip_with({left_sql}, {right_sql}, (day, front, back) -> named_struct('front', front, 'back', back))"
    return zipped_sql, left_fields + right_fields
