"""Helpers for filtering, splitting, tagging and sorting rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, asc_nulls_last, col, explode, lit, row_number

from binderlake.functions.cards import has_type
from binderlake.functions.core import ColumnOrName


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any listed column. Unlike ``dropna``, the filters are pushed down to the file scan."""
    return reduce(DataFrame.filter, (col(column).isNotNull() for column in columns), df)


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression at every reference.
    It cannot push one below a generator, so passing the value through ``explode`` evaluates it only once.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def filter_by_type(cards: DataFrame, card_type: str = "creature") -> DataFrame:
    """Return cards whose ``types`` contain ``card_type`` as a whole word, ignoring case."""
    return cards.filter(has_type("types", card_type))


def filter_by_key(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return rows whose ``column`` is in a small list of values."""
    return df.filter(col(column).isin(*values))


def split_by_date(
    df: DataFrame, column: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``cutoff`` and rows on or after it. Rows with a null date are dropped."""
    return df.filter(col(column) < cutoff), df.filter(col(column) >= cutoff)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``tag_col`` column with each one's label."""
    return union_all(
        df.select(lit(label).alias(tag_col), "*") for label, df in dfs.items()
    )


def order_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a final result for a line chart: ascending by ``keys``, nulls last."""
    return df.orderBy(*(asc_nulls_last(key) for key in keys))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``position``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)
