"""F-tests between nested least-squares models, computed as aggregations.

Rows are aggregated to one cell per group and predictor value. The predictor should have low cardinality, like a mana
cost or a year. Within-cell variance is error under every model, so the models are fitted only to the cell means.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    dense_rank,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    var_pop,
    when,
)

from binderlake.operators.selection import union_tagged
from binderlake.sources.literals import literal_table

# A residual sum of squares below this fraction of the sum of squared values is rounding error from a perfect fit.
_ZERO_TOLERANCE = 1e-20


@dataclass(frozen=True)
class PolynomialModel:
    """A per-group polynomial of the given ``degree``. Groups with too few distinct values get a lower degree."""

    by: tuple[str, ...] = ()
    degree: int = 0


@dataclass(frozen=True)
class ModelComparison:
    """Two models of ``y`` on ``x``, fitted to ``rows`` without missing values. ``base`` must be nested in ``full``."""

    rows: DataFrame
    y: str
    base: PolynomialModel
    full: PolynomialModel
    x: str | None = None

    def __post_init__(self) -> None:
        if self.base.degree > self.full.degree or not set(self.base.by) <= set(
            self.full.by
        ):
            raise ValueError(f"{self.base} is not nested in {self.full}.")


def compare_models(comparisons: Mapping[str, ModelComparison]) -> DataFrame:
    """Return ``analysis, n, df_effect, df_error, explained, f_statistic`` per comparison, even if its input is empty.

    ``explained`` is the fraction of the base model's residual sum of squares that the full model removes. It and
    the F-statistic are null where they would divide by zero.
    """
    cells = union_tagged(
        {
            name: _aggregate_cells(comparison)
            for name, comparison in comparisons.items()
        },
        "analysis",
    )
    fitted = cells.repartition("analysis")
    max_degree = max(comparison.full.degree for comparison in comparisons.values())
    for model in ("base", "full"):
        fitted = _with_residuals(fitted, model, max_degree)

    def sum_of_squares(residual: Column) -> Column:
        total = F.sum(col("weight") * residual**2)
        return when(
            total > _ZERO_TOLERANCE * F.sum(col("weight") * col("mean") ** 2), total
        ).otherwise(0.0)

    sums = fitted.groupBy("analysis").agg(
        F.sum("weight").alias("n"),
        F.sum(col("full_parameters") - col("base_parameters")).alias("df_effect"),
        F.sum(col("weight") - col("full_parameters")).alias("df_error"),
        # For nested models this equals the difference in residual sums of squares, without catastrophic cancellation.
        sum_of_squares(col("base_residual") - col("full_residual")).alias("effect"),
        (sum_of_squares(col("full_residual")) + F.sum("within")).alias("error"),
    )
    ss_effect = col("effect")
    ss_error = col("error")
    analyses = literal_table(
        cells.sparkSession,
        [{"analysis": name} for name in comparisons],
        "analysis string",
    )
    return (
        analyses.join(sums, "analysis", "left")
        .fillna(0)
        .select(
            "analysis",
            "n",
            "df_effect",
            "df_error",
            try_divide(ss_effect, ss_effect + ss_error).alias("explained"),
            try_divide(
                try_divide(ss_effect, "df_effect"), try_divide(ss_error, "df_error")
            ).alias("f_statistic"),
        )
    )


def _aggregate_cells(comparison: ModelComparison) -> DataFrame:
    def to_struct(model: PolynomialModel) -> Column:
        labels = array(*(col(column).cast("string") for column in model.by)).cast(
            "array<string>"
        )
        return struct(labels.alias("group"), lit(model.degree).alias("degree"))

    x = col(comparison.x) if comparison.x else lit(0)
    y = col(comparison.y).cast("double")
    cells = comparison.rows.groupBy(
        *comparison.full.by, x.cast("double").alias("x")
    ).agg(
        count("*").alias("weight"),
        avg(y).alias("mean"),
        (var_pop(y) * count("*")).alias("within"),
    )
    models = {"base": to_struct(comparison.base), "full": to_struct(comparison.full)}
    return cells.withColumns(models).drop(*comparison.full.by)


def _with_residuals(cells: DataFrame, model: str, max_degree: int) -> DataFrame:
    """Add ``<model>_residual`` to each cell, and the parameter count ``<model>_parameters`` to one cell per group.

    Orthogonal polynomials are projected out of the cell means one at a time. Each is ``x`` times the previous one,
    orthogonalized against all earlier ones (Gram-Schmidt), which is stable when one ``x`` is far larger than the rest.
    """
    group_window = Window.partitionBy("analysis", col(model))
    residual_col = f"{model}_residual"

    def project_out(value_col: str, basis_col: str) -> Column:
        weighted = col("weight") * col(basis_col)
        coef = try_divide(
            *(
                F.sum(weighted * col(column)).over(group_window)
                for column in (value_col, basis_col)
            )
        )
        return col(value_col) - coalesce(coef, lit(0.0)) * col(basis_col)

    x_window = group_window.orderBy("x")
    df = cells.withColumns(
        {
            "level": dense_rank().over(x_window),
            "is_first": row_number().over(x_window) == 1,
        }
    )
    num_terms = least(F.max("level").over(group_window), col(model)["degree"] + 1)
    df = df.withColumns({"terms": num_terms, "p0": lit(1.0)})
    df = df.withColumns(
        {"centered": project_out("x", "p0"), residual_col: project_out("mean", "p0")}
    )
    for degree in range(1, max_degree + 1):
        next_basis = when(
            col("terms") > degree, col("centered") * col(f"p{degree - 1}")
        ).otherwise(0.0)
        df = df.withColumn(f"p{degree}", next_basis)
        for lower_degree in reversed(range(degree)):
            df = df.withColumn(
                f"p{degree}", project_out(f"p{degree}", f"p{lower_degree}")
            )
        df = df.withColumn(residual_col, project_out(residual_col, f"p{degree}"))
    num_parameters = (
        when(col("is_first"), col("terms")).otherwise(0).alias(f"{model}_parameters")
    )
    return df.select(*cells.columns, residual_col, num_parameters)
