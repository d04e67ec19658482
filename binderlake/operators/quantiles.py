"""Exact ranks, quantiles and box plots without shuffling all of a group's rows to one partition.

Rows are first aggregated to a count per distinct value, which benefits from map-side aggregation.
Ranks are cumulative sums over those counts. Each group's values are split into blocks that are ranked
in parallel, and only the block totals are processed by a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    sqrt,
    struct,
    try_divide,
    when,
)

from binderlake.functions.core import ColumnOrName, as_column
from binderlake.functions.money import cents

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whiskers extend to the furthest value within this many interquartile ranges of the box.
WHISKER_IQR_MULTIPLIER = 1.5

# Price range per block. A block holds at most 10,000 distinct stored prices, and there are at most 20,000 blocks.
_PRICE_BLOCK_SIZE = 100

_GROUP_RANK_EXPRS = (
    "sum(weight) OVER (PARTITION BY _group ORDER BY low) - weight AS below",
    "sum(weight) OVER (PARTITION BY _group) AS group_size",
)


def value_counts(
    df: DataFrame, by: Sequence[str], value: str, *extra_aggs: Column
) -> DataFrame:
    """Return each group's distinct values with their row count as ``weight``, plus any ``extra_aggs``."""
    return df.groupBy(*by, value).agg(count("*").alias("weight"), *extra_aggs)


def ranked(counts: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Add ``below`` (the total weight of the group's lower values) and ``group_size`` to value counts."""
    ordered_window = Window.partitionBy(*by).orderBy(value)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "below": F.sum("weight").over(running_window) - col("weight"),
            "group_size": F.sum("weight").over(group_window),
        }
    )


def rank_in_blocks(
    counts: DataFrame,
    by: Sequence[str],
    value: str,
    block: Column,
    *,
    few_blocks: bool = False,
) -> DataFrame:
    """Rank like :func:`ranked`, for groups with too many distinct values for one task.

    ``block`` must be non-decreasing in the value. ``counts`` is read twice, for the block totals and to
    rank within each block. If it has no extra columns, Spark reuses one shuffle for both. Set
    ``few_blocks`` to broadcast the totals when the number of blocks across all groups is bounded.
    """
    # A struct key is never null, so null groups still join and no inferred null filter prevents shuffle reuse.
    keyed_counts = (
        counts.withColumn("_key", struct(*by, block.alias("_block")))
        .drop(*by)
        .repartition("_key")
    )
    totals = keyed_counts.groupBy("_key").agg(
        F.sum(when(col(value).isNotNull(), col("weight"))).alias("weight")
    )
    offsets = ranked(totals.select("*", "_key.*"), by, "_block")
    offsets = offsets.select("_key", col("below").alias("_offset"), "group_size")
    return (
        ranked(keyed_counts, ["_key"], value)
        .drop("group_size")
        .join(broadcast(offsets) if few_blocks else offsets, "_key")
        .withColumn("below", col("below") + col("_offset"))
        .select("*", "_key.*")
        .drop("_key", "_block", "_offset")
    )


def ranked_prices(
    counts: DataFrame,
    by: Sequence[str],
    value: str = "price",
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Apply :func:`rank_in_blocks` to amounts within the range of a stored price."""
    block = floor(col(value).cast("double") / _PRICE_BLOCK_SIZE)
    return rank_in_blocks(counts, by, value, block, few_blocks=few_groups)


def quantile(value: ColumnOrName, p: float, method: str = "hazen") -> Column:
    """Aggregate :func:`ranked` counts to the ``p`` quantile, interpolated between two ranks.

    ``hazen`` places it at rank ``n * p + 0.5`` and ``linear`` at ``(n - 1) * p + 1``: types 5 and 7
    of Hyndman and Fan, "Sample Quantiles in Statistical Packages" (1996). Both give the same median.
    """
    interpolation_weight = expr(_quantile_weight_sql(p, method))
    return F.sum(
        when(interpolation_weight > 0, interpolation_weight * as_column(value))
    )


def median_cents() -> Column:
    """Aggregate :func:`ranked` counts of ``price`` to the exact median, in whole or half cents."""
    return quantile(cents("price"), 0.5)


def box_stats(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    method: str = "hazen",
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Compute box plot statistics per group for a decimal column with scale 2.

    Quartiles are computed in cents, where they are exact, so a value on a Tukey fence is never misclassified.
    Set ``few_groups`` to enable broadcast joins when ``by`` has a fixed, low cardinality.
    """
    quartiles = (
        f"{_group_quantile_sql('low', p, method)} AS {name}"
        for name, p in QUARTILES.items()
    )
    bins = compute_box_plot_bins(df, value, by, method, few_groups=few_groups)
    quartile_df = bins.selectExpr("*", *_GROUP_RANK_EXPRS).selectExpr("*", *quartiles)
    within_fences = (
        f"low BETWEEN {_tukey_fence_sql('q1', 'q3')} AND {_tukey_fence_sql('q3', 'q1')}"
    )
    from_cents = (
        f"CAST({{}} * 0.01 AS {df.schema[value].dataType.simpleString()})".format
    )
    aggs = (
        "sum(weight) AS n",
        f"{from_cents('min(low)')} AS min_{value}",
        *(f"max({name}) / 100 AS {name}" for name in QUARTILES),
        f"{from_cents('max(high)')} AS max_{value}",
        f"{from_cents(f'min(low) FILTER (WHERE {within_fences})')} AS lower_whisker",
        f"{from_cents(f'max(high) FILTER (WHERE {within_fences})')} AS upper_whisker",
        f"sum(IF({within_fences}, 0, weight)) AS n_outliers",
    )
    return (
        quartile_df.groupBy("_group")
        .agg(expr(f"struct({', '.join(aggs)}) AS box"))
        .select("_group.*", "box.*")
    )


def compute_box_plot_bins(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    method: str,
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Summarize each group's values, in cents, as the ``_group, low, high, weight`` bins a box plot needs.

    Block totals identify the blocks (at most sixteen) that contain a quartile or may contain a fence. Only those keep
    one row per distinct value. Any other block lies on one side of every quartile and fence and collapses to one row.
    """
    counts = value_counts(df.filter(f"{value} IS NOT NULL"), by, value)
    block_key = f"struct(struct({', '.join(by)}) AS _group, floor({value} / {_PRICE_BLOCK_SIZE}D)) AS _key"
    values = counts.selectExpr(
        block_key, f"bigint({value} * 100) AS amount", "weight AS rows"
    )
    block_aggs = map(
        expr, ("min(amount) AS low", "max(amount) AS high", "sum(rows) AS weight")
    )
    blocks = (
        values.groupBy("_key")
        .agg(*block_aggs)
        .selectExpr("*", "_key._group")
        .selectExpr("*", *_GROUP_RANK_EXPRS)
    )
    # Bound each quartile by computing it with every value at its block's minimum, then at its block's maximum.
    q1, q3 = (
        {
            bound: _group_quantile_sql(bound, QUARTILES[name], method)
            for bound in ("low", "high")
        }
        for name in ("q1", "q3")
    )
    expand_conditions = [
        f"{_quantile_weight_sql(p, method)} > 0" for p in QUARTILES.values()
    ] + [
        f"high >= {_tukey_fence_sql(near['low'], far['high'])} AND low <= {_tukey_fence_sql(near['high'], far['low'])}"
        for near, far in ((q1, q3), (q3, q1))
    ]
    flagged_blocks = blocks.selectExpr(
        "*", f"{' OR '.join(expand_conditions)} AS is_open"
    )
    return (
        values.join(broadcast(flagged_blocks) if few_groups else flagged_blocks, "_key")
        .filter("is_open OR amount = low")
        .selectExpr(
            "_group",
            "amount AS low",
            "IF(is_open, amount, high) high",
            "IF(is_open, rows, weight) weight",
        )
    )


def rank_correlation(
    joint_counts: DataFrame, by: Sequence[str], date_col: str, price_col: str
) -> DataFrame:
    """Compute Spearman's correlation of date and price per group as ``n, rank_correlation``; null if one is constant.

    ``joint_counts`` holds the distinct combinations of ``by``, ``date_col`` and ``price_col`` with their
    ``weight``. It is read three times. Ties get their average rank.
    """
    weight = col("weight")

    def compute_centered_ranks(
        rank_fn: Callable[..., DataFrame], value: str, output_col: str
    ) -> DataFrame:
        counts = rank_fn(
            joint_counts.groupBy(*by, value).agg(F.sum(weight).alias("weight")),
            by,
            value,
        )
        return counts.select(
            *by,
            value,
            (col("below") + (weight - col("group_size")) / 2).alias(output_col),
        )

    dx, dy = col("dx"), col("dy")
    denominator = sqrt(F.sum(weight * dx * dx) * F.sum(weight * dy * dy))
    return (
        joint_counts.join(
            compute_centered_ranks(ranked, date_col, "dx"), [*by, date_col]
        )
        .join(compute_centered_ranks(ranked_prices, price_col, "dy"), [*by, price_col])
        .groupBy(*by)
        .agg(
            F.sum(weight).alias("n"),
            try_divide(F.sum(weight * dx * dy), denominator).alias("rank_correlation"),
        )
    )


def _quantile_weight_sql(p: float, method: str) -> str:
    """Build SQL for a :func:`ranked` row's interpolation weight in a quantile; 0 or less if it does not contribute."""
    rank_exprs = {
        "hazen": f"least(greatest(group_size * {p}D + 0.5D, 1D), group_size)",
        "linear": f"(group_size - 1) * {p}D + 1",
    }
    if method not in rank_exprs:
        raise ValueError(
            f"Unknown quantile method {method!r}; choose from {', '.join(rank_exprs)}."
        )
    return f"least({rank_exprs[method]} - below, below + weight + 1 - ({rank_exprs[method]}), 1D)"


def _group_quantile_sql(value_col: str, p: float, method: str) -> str:
    return f"sum(greatest({_quantile_weight_sql(p, method)}, 0D) * {value_col}) OVER (PARTITION BY _group)"


def _tukey_fence_sql(near_quartile: str, far_quartile: str) -> str:
    return f"{1 + WHISKER_IQR_MULTIPLIER}D * {near_quartile} - {WHISKER_IQR_MULTIPLIER}D * {far_quartile}"
