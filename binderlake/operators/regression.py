"""Regression models fitted from Spark aggregates whose size depends only on the number of features."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    lit,
    posexplode,
    signum,
    when,
    xxhash64,
)

from binderlake.functions.core import sum_columns, nested_literal, varies
from binderlake.sources.scratch import materialize

# The unpenalized feature present in every row of a ridge regression.
INTERCEPT = "intercept"
# Maximum Gram matrix entries to collect to the driver, about 100 MB. Larger matrices are multiplied on the executors.
MAX_COLLECTED_ENTRIES = 4_000_000

# Damping for the robust fit's candidate steps, from Newton's method (near 0) to reweighted least squares (1).
_DAMPING_FACTORS = (1.0, 0.3, 0.1, 0.03, 0.01, 1e-3, 1e-4, 1e-5, 1e-7, 1e-10)
# The robust fit has converged when the best candidate step reduces the loss by less than this fraction.
_LOSS_TOLERANCE = 1e-11


def fit_least_squares(
    train_df: DataFrame, features: Sequence[Column], targets: Sequence[str]
) -> list[Column]:
    """Fit each target on the features, with an intercept, and return the predictions as columns.

    All targets are fitted in one pass. Constant and collinear features are supported. Without training rows
    the predictions are null.
    """
    variables = [*features, *map(col, targets)]
    row_count, has_variance, means, covariances = train_df.agg(
        count("*"),
        array(*map(varies, features)),
        array(*map(avg, variables)),
        array(
            *(
                array(*(covar_pop(feature, other) for other in variables))
                for feature in features
            )
        ),
    ).first()
    if not row_count:
        return [lit(None).cast("double") for _ in targets]
    masked_cov = np.array(covariances) * np.outer(
        has_variance, has_variance + [True] * len(targets)
    )
    feature_cov, cross_cov = np.hsplit(masked_cov, [len(features)])
    feature_means, target_means = np.split(np.array(means), [len(features)])
    slopes = np.linalg.lstsq(feature_cov, cross_cov, rcond=1e-13)[0]
    intercepts = target_means - feature_means @ slopes
    return [
        sum_columns(feature * slope for feature, slope in zip(features, target_slopes))
        + intercept
        for target_slopes, intercept in zip(slopes.T.tolist(), intercepts.tolist())
    ]


def fit_indicator_ridge(
    df: DataFrame, penalty: float = 1.0, max_entries: int = MAX_COLLECTED_ENTRIES
) -> DataFrame:
    """Fit a ridge regression of ``target`` on binary features.

    Returns ``feature, cards, coefficient`` for each observed feature. The ``features`` column lists the
    names of each row's active features. One pass counts feature co-occurrences. The conjugate gradient
    method then solves the normal equations from these sparse counts, so the only dense data held in
    memory are vectors with one element per feature.
    """
    pairs = df.withColumn("feature", explode("features")).withColumn(
        "other", explode("features")
    )
    sums = pairs.groupBy("feature", "other").agg(
        count("*").alias("cards"), F.sum("target").alias("moment")
    )
    gram = materialize(
        sums.withColumns({"row": xxhash64("feature"), "column": xxhash64("other")}),
        "gram",
    )
    diagonal = gram.filter(col("feature") == col("other"))
    feature_stats = (
        diagonal.select("row", "cards", "moment", col("feature") != INTERCEPT)
        .toArrow()
        .sort_by("row")
    )
    ids, counts, moments, is_penalized = (
        column.to_numpy() for column in feature_stats.columns
    )

    gram_matvec = _build_sparse_matvec(
        gram.select("row", "column", "cards"), ids, max_entries
    )
    penalties = penalty * is_penalized
    weights = _solve_conjugate_gradient(
        lambda vector: gram_matvec(vector) + penalties * vector,
        moments,
        counts + penalties,
    )
    coefficients_df = df.sparkSession.createDataFrame(
        pa.table({"row": ids, "coefficient": weights})
    )
    return diagonal.join(coefficients_df, "row").select(
        "feature", "cards", "coefficient"
    )


def _build_sparse_matvec(
    entries: DataFrame, ids: np.ndarray, max_entries: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a sparse matrix-vector product function. Rows and columns are labeled by the sorted ``ids``."""

    def to_coo(
        batch: pa.Table | pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, column, value = (values.to_numpy() for values in batch.columns)
        return np.searchsorted(ids, row), np.searchsorted(ids, column), value

    def local_matvec(
        row: np.ndarray, column: np.ndarray, value: np.ndarray, vector: np.ndarray
    ) -> np.ndarray:
        return np.bincount(row, value * vector[column], len(ids))

    def distributed_matvec(vector: np.ndarray) -> np.ndarray:
        def multiply_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row, column, value in map(to_coo, batches):
                yield pa.record_batch({"row": row, "product": value * vector[column]})

        sums = (
            entries.mapInArrow(multiply_batches, "row bigint, product double")
            .groupBy("row")
            .sum("product")
            .toArrow()
        )
        return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), len(ids))

    fits_on_driver = len(ids) ** 2 <= max_entries or entries.count() <= max_entries
    return (
        partial(local_matvec, *to_coo(entries.toArrow()))
        if fits_on_driver
        else distributed_matvec
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` to full precision for a positive definite matrix, preconditioned by its ``diagonal``."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    while error > 1e-28 * initial_error:
        matvec_product = matvec(direction)
        step = error / (direction @ matvec_product)
        solution = solution + step * direction
        residual = residual - step * matvec_product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution


@dataclass(frozen=True)
class RobustLine:
    """The fitted line ``level + slope * x`` and its mean Huber loss."""

    level: float
    slope: float
    mean_loss: float


def fit_huber_line(points: DataFrame, threshold: float) -> RobustLine:
    """Fit a line to ``x, y, weight`` by minimizing the Huber loss; ``x`` needs at least two distinct values.

    Residuals beyond ``threshold`` are penalized linearly. Each pass over the points evaluates several
    steps at once, from reweighted least squares, which always descends, to Newton's step, which converges
    as soon as the outliers are identified. Only a few passes are therefore needed.
    """
    best = _select_best_line(points, [[0.0, 0.0]], threshold)
    while True:
        inlier_gram, outlier_gram = (
            np.array([sums[:2], sums[1:]]) for sums in (best.inliers, best.outliers)
        )
        steps = (
            np.linalg.lstsq(inlier_gram + damping * outlier_gram, best.pull)[0]
            for damping in _DAMPING_FACTORS
        )
        candidate = _select_best_line(
            points, [(best.line + step).tolist() for step in steps], threshold
        )
        if candidate.loss >= best.loss * (1 - _LOSS_TOLERANCE):
            return RobustLine(*best.line, best.loss)
        best = candidate


def _select_best_line(
    points: DataFrame, lines: list[list[float]], threshold: float
) -> Row:
    """Return the candidate line with the lowest loss, along with the sums needed to compute the next steps."""
    x = col("x").cast("double")
    weight = col("weight")
    residual = col("residual")
    is_inlier = F.abs(residual) <= threshold
    clipped_residual = when(is_inlier, residual).otherwise(signum(residual) * threshold)

    def power_sums(factor: Column, num_powers: int) -> Column:
        return array(
            *(F.sum(weight * factor * x**power) for power in range(num_powers))
        )

    candidates = (
        points.select(
            "*",
            posexplode(nested_literal(lines, "array<array<double>>")).alias(
                "trial", "line"
            ),
        )
        .withColumn("residual", col("y") - col("line")[0] - col("line")[1] * x)
        .groupBy("trial")
        .agg(
            (
                F.sum(weight * clipped_residual * (residual - clipped_residual / 2))
                / F.sum(weight)
            ).alias("loss"),
            power_sums(clipped_residual, 2).alias("pull"),
            power_sums(is_inlier.cast("double"), 3).alias("inliers"),
            power_sums(
                when(is_inlier, 0.0).otherwise(threshold / F.abs(residual)), 3
            ).alias("outliers"),
        )
    )
    best = min(
        candidates.collect(), key=lambda candidate: (candidate.loss, candidate.trial)
    )
    return Row(**best.asDict(), line=lines[best.trial])
