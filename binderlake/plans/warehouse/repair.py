"""Restore warehouse key integrity after unvalidated appends, without losing data.

Removed rows are quarantined in ``removed_<table>`` with all their columns, a ``reason`` and a ``copies`` count.
The repaired and quarantine tables are published atomically, so their combined count of each row never changes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from binderlake.operators.joins import lookup_join
from binderlake.operators.selection import union_tagged
from binderlake.plans.warehouse.refresh import adopt_tables
from binderlake.schemas import WAREHOUSE_TABLES
from binderlake.session import run_concurrently
from binderlake.sources.scratch import materialize
from binderlake.sources.store import StoredTable, TableStore
from binderlake.sources.tables import Source

logger = logging.getLogger(__name__)

# Removal reasons: an unknown card ID, a duplicate of the retained price row, or a conflicting row for the same day.
ORPHAN = "orphan"
REPEAT = "repeat"
CONFLICT = "conflict"

_DETAIL_TABLES = ("card_types", "card_mana")
_PRICE_KEY = ["card_id", "date"]


@dataclass(frozen=True)
class RepairReport:
    """Per-table counts of the rows kept and removed by one repair run."""

    rows_kept: dict[str, int]
    rows_removed: dict[str, int]


def repair_warehouse(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Quarantine duplicate rows, conflicting daily prices and orphan rows, and return the quarantine's contents."""
    store = adopt_tables(spark, source, WAREHOUSE_TABLES, target)
    repair_tables(store)
    detail_dfs = {
        name: store[f"removed_{name}"].select("card_id", "reason", "copies")
        for name in _DETAIL_TABLES
    }
    removed_prices = store["removed_card_price"].withColumn(
        "table_name", lit("card_price")
    )
    return (
        removed_prices.unionByName(
            union_tagged(detail_dfs, "table_name"), allowMissingColumns=True
        )
        .groupBy("table_name", *_PRICE_KEY, "price", "printings")
        .agg(
            max_by("reason", coalesce("version", lit(0))).alias("reason"),
            F.sum("copies").alias("copies"),
            max_by("kept_price", "version").alias("kept_price"),
        )
    )


def repair_tables(store: TableStore) -> RepairReport:
    """Remove rows whose card is missing from ``card``, and deduplicate prices by card and date.

    The highest price is kept, with ties broken by the greatest ``printings``. Valid tables and months are not rewritten.
    """
    card_ids = store["card"].select("card_id").distinct()

    def repair_table(name: str) -> tuple[StoredTable, StoredTable]:
        return (
            _repair_prices(store, card_ids)
            if name == "card_price"
            else _repair_details(store, name, card_ids)
        )

    rows_removed, updates = {"card": 0}, {}
    for name, (kept, removed) in run_concurrently(
        store.spark, repair_table, [*_DETAIL_TABLES, "card_price"]
    ).items():
        rows_removed[name] = store.load(removed).agg(F.sum("copies")).first()[0] or 0
        if rows_removed[name] or f"removed_{name}" not in store:
            updates |= {
                name: kept,
                f"removed_{name}": store.extended(f"removed_{name}", removed),
            }
    if updates:
        store.publish(updates)
    report = RepairReport(
        run_concurrently(
            store.spark, lambda name: store[name].count(), WAREHOUSE_TABLES
        ),
        rows_removed,
    )
    logger.info("Repaired %s: %s", store.root, report)
    return report


def _repair_details(
    store: TableStore, name: str, card_ids: DataFrame
) -> tuple[StoredTable, StoredTable]:
    df = store[name]
    orphans = (
        df.join(card_ids, "card_id", "left_anti")
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
    )
    removed = store.write(f"removed_{name}", orphans.withColumn("reason", lit(ORPHAN)))
    if store.load(removed).isEmpty():
        return store.tables[name], removed
    return store.write(name, df.join(card_ids, "card_id", "left_semi")), removed


def _repair_prices(
    store: TableStore, card_ids: DataFrame
) -> tuple[StoredTable, StoredTable]:
    """Return the repaired table and the removed rows, tagged with the day's ``kept_price`` and new store ``version``."""
    prices = store["card_price"]
    is_known = col("is_known").isNotNull()
    value_struct = struct(
        *dict.fromkeys(["price", "printings", *prices.drop(*_PRICE_KEY).columns])
    )
    key_stats = prices.groupBy(*_PRICE_KEY).agg(
        F.max(value_struct).alias("best"), count("*").alias("rows")
    )
    flagged_keys = key_stats.join(
        card_ids.withColumn("is_known", lit(True)), "card_id", "left"
    )
    invalid_keys = materialize(
        flagged_keys.filter(~is_known | (col("rows") > 1)), "unsound-days"
    )
    (affected_months,) = invalid_keys.agg(collect_set(trunc("date", "month"))).first()
    affected, unaffected = store.tables["card_price"].split_months(
        lambda month: month in affected_months
    )
    flagged_rows = lookup_join(
        store.load(affected),
        invalid_keys,
        _PRICE_KEY,
        "left",
        spread_by=["price", "printings"],
    )

    is_kept = is_known & value_struct.eqNullSafe(col("best"))
    row_counts = (
        flagged_rows.filter(col("rows").isNotNull())
        .groupBy(*prices.columns, "best", "is_known")
        .count()
    )
    removal_candidates = row_counts.select(
        *prices.columns,
        (col("count") - is_kept.cast("int")).alias("copies"),
        when(~is_known, ORPHAN)
        .when(is_kept, REPEAT)
        .otherwise(CONFLICT)
        .alias("reason"),
        when(is_known, col("best.price")).alias("kept_price"),
        lit(store.version + 1).alias("version"),
    )
    removed = store.write(
        "removed_card_price", removal_candidates.filter(col("copies") > 0)
    )
    if not affected_months:
        return store.tables["card_price"], removed
    deduplicated = invalid_keys.filter(is_known).select(*_PRICE_KEY, "best.*")
    kept = (
        flagged_rows.filter(col("rows").isNull())
        .select(prices.columns)
        .unionByName(deduplicated)
    )
    return unaffected + store.write("card_price", kept, month_of="date"), removed
