"""Iterative sigma clipping: remove price outliers until convergence."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, udf

from binderlake.functions.money import cents
from binderlake.operators.moments import MOMENT_COLUMNS, mean_price, stddev_price
from binderlake.operators.quantiles import value_counts
from binderlake.operators.selection import union_all
from binderlake.sources.scratch import materialize

# Maximum number of distinct prices per group passed to a single task.
MAX_PRICES_PER_TASK = 1_000_000

_RESULT_SCHEMA = (
    "rounds int, kept_rows bigint, clipped_mean double, clipped_volatility double"
)


def clip_outliers(
    df: DataFrame,
    group_keys: Sequence[str],
    sigmas: int = 3,
    task_prices: int = MAX_PRICES_PER_TASK,
) -> DataFrame:
    """Sigma-clip each group and return ``sample_size, rounds, kept_rows, clipped_mean, clipped_volatility``.

    Each pass removes prices more than ``sigmas`` standard deviations from the mean of the remaining
    prices. The input is read once and aggregated to a count per distinct price. Passes are distributed
    while any group has more than ``task_prices`` distinct prices; later passes run locally within tasks.
    """
    counts = materialize(
        value_counts(df.withColumn("cents", cents("price")), group_keys, "cents"),
        "price-counts",
    )
    sample_sizes = counts.groupBy(*group_keys).agg(F.sum("weight").alias("sample_size"))
    results = []
    for passes in count():
        if (
            counts.groupBy(*group_keys)
            .count()
            .filter(col("count") > task_prices)
            .isEmpty()
        ):
            results.append(_clip_in_tasks(counts, group_keys, sigmas, passes))
            return sample_sizes.join(union_all(results), list(group_keys))
        converged, counts = _clip_once(counts, group_keys, sigmas)
        results.append(
            converged.select(
                *group_keys,
                lit(passes).alias("rounds"),
                *converged.drop(*group_keys).columns,
            )
        )


def _compute_clip_bounds(
    size: int, total: int, sum_squares: int, sigmas: int
) -> tuple[int, int]:
    """Return the inclusive lower and upper bounds for a pass, in cents. Integer arithmetic keeps them exact."""
    scaled_margin = math.isqrt(
        sigmas**2 * size * (size * sum_squares - total**2) // max(size - 1, 1)
    )
    return -((scaled_margin - total) // size), (total + scaled_margin) // size


def _clip_once(
    counts: DataFrame, group_keys: Sequence[str], sigmas: int
) -> tuple[DataFrame, DataFrame]:
    """Run one distributed pass, returning results for converged groups and clipped counts for the rest."""
    amount, weight = col("cents"), col("weight")
    bounds_udf = udf(
        lambda *moments: _compute_clip_bounds(*map(int, moments), sigmas),
        "low bigint, high bigint",
    )
    moments = counts.groupBy(*group_keys).agg(
        F.sum(weight).alias("sample_size"),
        F.sum(weight * amount).alias("cents_sum"),
        F.sum(weight * (amount * amount).cast("decimal(17,0)")).alias("cents_squares"),
        F.min(amount).alias("least"),
        F.max(amount).alias("greatest"),
    )
    group_stats = materialize(
        moments.withColumn("kept", bounds_udf(*MOMENT_COLUMNS)), "clip-limits"
    )
    is_converged = (col("kept.low") <= col("least")) & (
        col("greatest") <= col("kept.high")
    )
    converged = group_stats.filter(is_converged).select(
        *group_keys,
        col("sample_size").alias("kept_rows"),
        mean_price().alias("clipped_mean"),
        stddev_price().alias("clipped_volatility"),
    )
    counts_with_bounds = counts.join(
        group_stats.filter(~is_converged), list(group_keys)
    )
    remaining = counts_with_bounds.filter(
        amount.between(col("kept.low"), col("kept.high"))
    ).select(counts.columns)
    return converged, materialize(remaining, "price-counts")


def _clip_in_tasks(
    counts: DataFrame, group_keys: Sequence[str], sigmas: int, completed_passes: int
) -> DataFrame:
    def clip_group(group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by("cents")
        passes, size, total, sum_squares = _clip(
            sorted_group["cents"].to_pylist(),
            sorted_group["weight"].to_pylist(),
            sigmas,
        )
        volatility = (
            math.sqrt((size * sum_squares - total**2) / (size * (size - 1))) / 100
            if size > 1
            else None
        )
        result = {
            "rounds": pa.array([completed_passes + passes], pa.int32()),
            "kept_rows": [size],
            "clipped_mean": [total / (size * 100)],
            "clipped_volatility": pa.array([volatility], pa.float64()),
        }
        return pa.table({key: group[key][:1] for key in group_keys} | result)

    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in counts.select(*group_keys).dtypes
    )
    return counts.groupBy(*group_keys).applyInArrow(
        clip_group, f"{key_schema}, {_RESULT_SCHEMA}"
    )


def _clip(
    amounts: list[int], weights: list[int], sigmas: int
) -> tuple[int, int, int, int]:
    """Clip until convergence and return the number of passes that removed values, plus the final moments.

    The remaining values are always a contiguous slice of the sorted amounts, so a pass only needs prefix sums.
    """
    prefix_sums = [
        list(
            accumulate(
                (weight * amount**power for amount, weight in zip(amounts, weights)),
                initial=0,
            )
        )
        for power in range(3)
    ]
    start, end = 0, len(amounts)
    for passes in count():
        moments = [totals[end] - totals[start] for totals in prefix_sums]
        low, high = _compute_clip_bounds(*moments, sigmas)
        inlier_range = bisect_left(amounts, low, start, end), bisect_right(
            amounts, high, start, end
        )
        if inlier_range == (start, end):
            return passes, *moments
        start, end = inlier_range
