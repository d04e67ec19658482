"""In-place warehouse maintenance: merging a new load, archiving old prices and compacting history.

Each job publishes once, so an interrupted run leaves the target unchanged and reruns are safe. A merge
overwrites ``rejected_cards`` and ``rejected_prices`` with the rows rejected by the current load.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lead,
    lit,
    trunc,
    try_variant_get,
)

from binderlake.functions.dates import lenient_date
from binderlake.functions.documents import ANY_OBJECT_SCHEMA, parse_document
from binderlake.functions.text import fill_default
from binderlake.operators import merging
from binderlake.operators.profiling import control_totals
from binderlake.operators.selection import split_by_date, union_tagged
from binderlake.operators.series import (
    card_date_window,
    previous_day_price,
    price_per_day,
)
from binderlake.plans.warehouse.refresh import adopt_tables
from binderlake.plans.warehouse.staging import StagedLoad, stage_load
from binderlake.schemas import CARD_TABLES, DUMP_TABLES, schema_of
from binderlake.sources.store import StoredTable, TableStore, publish_table
from binderlake.sources.tables import Source, open_tables

# Number of days covered by a price dump, including the dump date.
WINDOW_DAYS = 90

ARCHIVE_TABLE = "card_price_archive"


def merge_load(store: TableStore, load: StagedLoad) -> None:
    """Apply :func:`merge_cards` and :func:`merge_prices` atomically, so readers never see a partial merge."""
    merged, unaffected = _write_merged_prices(store, load)
    store.publish(
        store.write_all(build_merged_card_tables(store, load) | load.rejected())
        | {"card_price": unaffected + merged}
    )


def merge_cards(store: TableStore, load: StagedLoad) -> None:
    """Upsert a load's accepted cards into the three card tables, and record them in ``card_changes``."""
    store.publish(
        store.write_all(
            build_merged_card_tables(store, load)
            | {"rejected_cards": load.rejected()["rejected_cards"]}
        )
    )


def merge_prices(store: TableStore, load: StagedLoad) -> DataFrame:
    """Upsert a load's accepted prices by card and date, and return all rows with ``old_price`` and ``action``.

    Only the affected month partitions are read and rewritten, regardless of the length of the history.
    """
    merged, unaffected = _write_merged_prices(store, load)
    rejected = store.write("rejected_prices", load.rejected()["rejected_prices"])
    store.publish({"card_price": unaffected + merged, "rejected_prices": rejected})
    unchanged_rows = store.load(unaffected).withColumns(
        {"old_price": col("price"), "action": lit("kept")}
    )
    return store.load(merged).unionByName(unchanged_rows)


def archive_prices(store: TableStore, cutoff_date: date) -> None:
    """Move prices dated before ``cutoff_date`` from ``card_price`` to the archive table.

    Moving a fully expired month partition is a metadata-only operation. Only the partition containing
    the cutoff is read and split.
    """
    cutoff_month, other_months = store.tables["card_price"].split_months(
        lambda month: month == cutoff_date.replace(day=1)
    )
    expired, live = other_months.split_months(lambda month: month < cutoff_date)
    expired_rows, live_rows = split_by_date(
        store.load(cutoff_month), "date", cutoff_date
    )
    if expired_rows.isEmpty():
        live += cutoff_month
    else:
        expired += store.write(ARCHIVE_TABLE, expired_rows, month_of="date")
        live += store.write("card_price", live_rows, month_of="date")
    store.publish(
        {"card_price": live, ARCHIVE_TABLE: store.extended(ARCHIVE_TABLE, expired)}
    )


def get_latest_dump_date(documents: DataFrame) -> date | None:
    """Return the latest valid ``meta.date`` among the readable documents."""
    parsed = parse_document("body", f"struct<meta:variant,data:{ANY_OBJECT_SCHEMA}>")
    # A chunk only has a body if its file is readable, even though the data may be in a different chunk.
    is_chunk = col("split").isNotNull() if "split" in documents.columns else lit(False)
    readable = documents.select("*", inline(array(parsed))).filter(
        col("data").isNotNull() | is_chunk
    )
    return readable.agg(
        F.max(lenient_date(try_variant_get("meta", "$.date", "string")))
    ).first()[0]


def upsert_cards(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert cards from the dumps into the stored tables, and return every card with its merge action."""
    tables = open_tables(spark, source)
    store = adopt_tables(spark, tables, CARD_TABLES, target)
    merge_cards(store, stage_load(*(tables[dump] for dump in DUMP_TABLES)))
    defaults = {
        "action": fill_default("action", "kept"),
        "changed_columns": fill_default("changed_columns", []),
    }
    return (
        merging.join_card_tables(store)
        .join(store["card_changes"], "card_id", "left")
        .withColumns(defaults)
    )


def upsert_card_prices(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert prices from the dumps into the stored history, extending it beyond a dump's 90-day window."""
    tables = open_tables(spark, source)
    deduplicated = (
        {"card_price": merging.deduplicate_daily_prices(tables["card_price"])}
        if "card_price" in tables
        else {}
    )
    store = adopt_tables(spark, deduplicated, ["card_price"], target)
    return merge_prices(store, stage_load(*(tables[dump] for dump in DUMP_TABLES)))


def roll_price_window(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Archive prices older than the last ``days`` up to the dump date, and return daily live and archive totals."""
    tables = open_tables(spark, source)
    store = adopt_tables(spark, tables, ["card_price"], target)
    dump_date = get_latest_dump_date(tables["price_files"])
    if dump_date is not None and dump_date.toordinal() >= days:
        archive_prices(store, dump_date - timedelta(days - 1))
    archive = store.load(
        store.extended(ARCHIVE_TABLE, StoredTable(schema_of("card_price"), []))
    )
    all_prices = union_tagged(
        {"live": store["card_price"], "archive": archive}, "location"
    )
    return all_prices.groupBy("location", "date").agg(*control_totals())


def compact_price_periods(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compact daily prices into ``price_periods`` (SCD type 2): each card's runs of consecutive days at one price."""
    is_period_start = ~col("price").eqNullSafe(previous_day_price())
    cumulative_window = card_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    periods = (
        price_per_day(open_tables(spark, source)["card_price"])
        .withColumns(
            {
                "opens_period": is_period_start,
                "is_last_day": lead("date").over(card_date_window()).isNull(),
            }
        )
        .withColumn("period", count_if("opens_period").over(cumulative_window))
        .groupBy("card_id", "period")
        .agg(
            F.min("date").alias("valid_from"),
            F.max("date").alias("valid_to"),
            count("*").cast("int").alias("days"),
            F.max("price").alias("price"),
            bool_or("is_last_day").alias("is_current"),
        )
    )
    return publish_table(periods.drop("period"), "price_periods", target)


def build_merged_card_tables(
    store: TableStore, load: StagedLoad
) -> dict[str, DataFrame]:
    """Return the three card tables with a load's accepted cards upserted, plus the ``card_changes`` table."""
    incoming = load.accepted()
    merged = {
        name: merging.upsert(store[name], incoming[name], "card_id")
        for name in CARD_TABLES
    }
    return merged | {
        "card_changes": merging.card_changes(
            merging.join_card_tables(store), load.accepted_cards()
        )
    }


def _write_merged_prices(
    store: TableStore, load: StagedLoad
) -> tuple[StoredTable, StoredTable]:
    """Rewrite the affected month partitions and return ``(merged, unaffected)``.

    The merged partitions have two merge audit columns in addition to the table's original four.
    """
    if "source" in store["card_price"].columns:
        raise ValueError(
            f"{store.root} holds prices from the feed. Merge with the feed, so that they stay marked."
        )
    incoming = load.accepted()["card_price"]
    (months,) = incoming.agg(collect_set(trunc("date", "month"))).first()
    affected, unaffected = store.tables["card_price"].split_months(
        lambda month: month in months
    )
    return (
        store.write(
            "card_price",
            merging.merged_prices(store.load(affected), incoming),
            month_of="date",
        ),
        unaffected,
    )
