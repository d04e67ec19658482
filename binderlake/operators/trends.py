"""Per-group linear and quadratic least-squares fits, computed as aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_count,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    regr_syy,
    struct,
    when,
)

from binderlake.functions.core import varies
from binderlake.operators.selection import drop_incomplete

# A quadratic fit to fewer points is underdetermined.
MIN_QUADRATIC_POINTS = 3


def linear_fit_aggregates(x: str, y: str) -> list[Column]:
    """Return aggregate expressions for the least-squares line's ``n, slope, intercept, r2`` over non-null pairs.

    The fit is null unless ``x`` varies. A constant ``y`` is a perfect fit, with ``r2`` equal to 1.
    """
    is_complete = col(x).isNotNull() & col(y).isNotNull()
    x_varies, y_varies = (varies(when(is_complete, col(name))) for name in (x, y))
    r_squared = F.pow(regr_sxy(y, x), 2) / (regr_sxx(y, x) * regr_syy(y, x))
    aggs = {
        "slope": regr_slope(y, x),
        "intercept": regr_intercept(y, x),
        "r2": when(y_varies, r_squared).otherwise(1.0),
    }
    return [
        regr_count(y, x).alias("n"),
        *(when(x_varies, value).alias(name) for name, value in aggs.items()),
    ]


def fit_linear_trend(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group, returning ``n, slope, intercept, r2``."""
    return df.groupBy(*by).agg(*linear_fit_aggregates(x, y))


def with_linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Add ``fitted``, the prediction at each row's ``x`` from a linear fit over all rows."""
    coefficients = (
        fit_linear_trend(df, x, y).select(struct("slope", "intercept")).scalar()
    )
    return df.withColumn(
        "fitted", coefficients["intercept"] + coefficients["slope"] * col(x)
    )


def fit_quadratic_trend(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Fit ``c0 + c1 * x + c2 * x ** 2`` per group by least squares, with ``n`` counting the non-null pairs.

    Two distinct values of ``x`` give a line and one gives the mean. Rows are first aggregated by ``x``,
    which should have low cardinality, such as a mana cost. The fit projects onto orthogonal
    polynomials, which keeps it numerically stable when one ``x`` is far larger than the others.
    """
    group_window = Window.partitionBy(*by)
    weight = col("weight")
    num_levels = count("*").over(group_window)
    u, v = col("u"), col("v")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(group_window) / F.sum(weight).over(
            group_window
        )

    points = (
        drop_incomplete(df, [x, y])
        .groupBy(*by, col(x).cast("double").alias("x"))
        .agg(count("*").alias("weight"), avg(y).alias("y"))
        .withColumns(
            {"x_mean": weighted_mean(col("x")), "y_mean": weighted_mean(col("y"))}
        )
    )
    x_mean, y_mean = col("x_mean"), col("y_mean")
    linear_fit = points.withColumns(
        {"u": col("x") - x_mean, "y": col("y") - y_mean}
    ).withColumns(
        {
            "variance": weighted_mean(u * u),
            "lean": when(
                num_levels > 1, weighted_mean(u * u * u) / weighted_mean(u * u)
            ).otherwise(0.0),
            "slope": when(
                num_levels > 1, weighted_mean(u * col("y")) / weighted_mean(u * u)
            ).otherwise(0.0),
        }
    )
    variance, moment_ratio, slope, c2 = map(col, ("variance", "lean", "slope", "c2"))
    quadratic_fit = linear_fit.withColumn(
        "v", u * (u - moment_ratio) - variance
    ).withColumn(
        "c2",
        when(
            num_levels > 2,
            weighted_mean(v * (col("y") - slope * u)) / weighted_mean(v * v),
        ).otherwise(0.0),
    )
    coefficients = {
        "c0": y_mean
        - slope * x_mean
        + c2 * (x_mean * (x_mean + moment_ratio) - variance),
        "c1": slope - c2 * (2 * x_mean + moment_ratio),
        "c2": c2,
    }
    has_min_points = F.sum(weight) >= MIN_QUADRATIC_POINTS
    return quadratic_fit.groupBy(*by).agg(
        F.sum(weight).alias("n"),
        *(
            when(has_min_points, F.max(value)).alias(name)
            for name, value in coefficients.items()
        ),
    )


def evaluate_quadratic(x: str) -> Column:
    """Evaluate the quadratic with coefficient columns ``c0, c1, c2`` at ``x``."""
    return col("c0") + col(x) * (col("c1") + col(x) * col("c2"))
