"""Upsert an incoming load into the stored cards and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, coalesce, col, size, struct, when

from binderlake.operators.joins import compute_per_key
from binderlake.operators.selection import union_tagged
from binderlake.sources.tables import Tables


def upsert(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return all incoming rows plus the stored rows with no matching key. Keys must be unique on each side."""
    return stored.join(incoming, key, "left_anti").unionByName(incoming)


def join_card_tables(tables: Tables) -> DataFrame:
    """Left join ``card`` to its type and mana tables, leaving nulls where there is no match."""
    return (
        tables["card"]
        .join(tables["card_types"], "card_id", "left")
        .join(tables["card_mana"], "card_id", "left")
    )


def card_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each incoming card as inserted, updated or unchanged, returning ``card_id, action, changed_columns``."""
    compare_cols = sorted(set(stored.columns) - {"card_id"})
    before = stored.select("card_id", struct(*compare_cols).alias("before"))
    is_new = col("before").isNull()
    is_unchanged = {
        column: is_new | col("before")[column].eqNullSafe(col(column))
        for column in compare_cols
    }
    changed_cols = array_remove(
        array(
            *(
                when(is_unchanged[column], "").otherwise(column)
                for column in compare_cols
            )
        ),
        "",
    )
    action = (
        when(is_new, "inserted")
        .when(size("changed_columns") > 0, "updated")
        .otherwise("unchanged")
    )
    return (
        incoming.join(before, "card_id", "left")
        .withColumn("changed_columns", changed_cols)
        .select("card_id", action.alias("action"), "changed_columns")
    )


def deduplicate_daily_prices(card_price: DataFrame) -> DataFrame:
    """Deduplicate by card and date, keeping the highest price and breaking ties by the greatest ``printings``."""
    max_price = F.max(struct("price", "printings")).alias("best")
    deduplicated = compute_per_key(
        card_price, ["card_id"], lambda df: df.groupBy("card_id", "date").agg(max_price)
    )
    return deduplicated.select("card_id", "best.price", "date", "best.printings")


def merged_prices(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge both inputs into one row per card and date, with its ``old_price`` and the ``action`` taken.

    Incoming rows take precedence. Stored rows are deduplicated as in :func:`deduplicate_daily_prices`
    within the same aggregation, so only one shuffle is needed.
    """
    values = struct("price", "printings")
    old, new = col("stored"), col("incoming")
    sides = {"stored": stored, "incoming": incoming}
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    return (
        union_tagged(sides, "side")
        .groupBy("card_id", "date")
        .agg(*(F.max(when(col("side") == side, values)).alias(side) for side in sides))
        .withColumn("merged", coalesce(new, old))
        .select(
            "card_id",
            "date",
            "merged.*",
            old["price"].alias("old_price"),
            action.alias("action"),
        )
    )
