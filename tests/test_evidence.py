"""Check the dashboard's regressions, box plots and significance tests against NumPy and hand-computed results."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from binderlake.operators.quantiles import compute_box_plot_bins, box_stats
from binderlake.plans.dashboard import charts
from binderlake.plans.dashboard.evidence import (
    EXCLUSION_REASONS,
    chart_coverage,
    verify_findings,
)
from binderlake.plans.inspection.analysis_steps import split_by_date
from tests.support import (
    assert_same_rows,
    make_dataframes,
    price_row,
    rows_of,
    run_spec_sql,
)

OLD, NEW = date(2019, 12, 31), date(2020, 1, 1)


def warehouse(spark, *cards: dict) -> dict:
    """Build warehouse tables from per-card overrides of a default row. ``without`` lists tables that omit the card."""
    defaults = {
        "name": "n",
        "print_date": OLD,
        "text": "",
        "power": "0",
        "toughness": "0",
        "types": "Creature",
        "cmc": 1,
    }
    rows = [
        defaults | price_row(str(index), 0, card.pop("price", 1)) | card
        for index, card in enumerate(cards)
    ]
    table_names = ("card", "card_types", "card_mana", "card_price")
    return make_dataframes(
        spark,
        **{
            name: [row for row in rows if name not in row.get("without", ())]
            for name in table_names
        },
    )


def creatures(print_date: date, *points: tuple[int, int]) -> list[dict]:
    return [
        {"print_date": print_date, "cmc": cmc, "power": str(power)}
        for cmc, power in points
    ]


def residuals_by_numpy(
    rows: list[dict],
    y_col: str,
    group_cols: tuple = (),
    x_col: str = "",
    degree: int = 0,
) -> tuple[float, int]:
    """Fit a polynomial to each group and return the total residual sum of squares and parameter count."""
    groups = defaultdict(list)
    rss = 0.0
    num_params = 0
    for row in rows:
        groups[tuple(row[column] for column in group_cols)].append(
            (row.get(x_col, 0), row[y_col])
        )
    for xs, ys in (np.array(points, float).T for points in groups.values()):
        num_terms = min(degree + 1, len(set(xs)))
        fitted = (
            np.polynomial.Polynomial.fit(xs, ys, num_terms - 1)(xs)
            if num_terms > 1
            else ys.mean()
        )
        rss = rss + ((ys - fitted) ** 2).sum()
        num_params = num_params + num_terms
    return rss, num_params


def test_findings_match_numpy_least_squares(spark, folder):
    models = {
        "power_creep": ("power_points", ((), "cmc", 2), (("era",), "cmc", 2)),
        "complexity_creep": ("txt_len", (), ((), "year", 1)),
        "price_by_characteristic": ("log_price", (), (("cmc_bucket", "card_class"),)),
        "price_by_era_and_cmc": (
            "log_price",
            (("cmc_bucket",),),
            (("cmc_bucket", "print_era"),),
        ),
    }
    actual = {
        analysis: stats for analysis, *stats in rows_of(verify_findings(spark, folder))
    }
    assert set(actual) == set(models)
    for analysis, (y_col, *model_pair) in models.items():
        rows = run_spec_sql(folder, analysis).to_pylist()
        if y_col == "log_price":
            rows = [
                row | {y_col: np.log(float(row["price"]))}
                for row in rows
                if row["price"] > 0
            ]
        (base_rss, base_params), (full_rss, full_params) = (
            residuals_by_numpy(rows, y_col, *model) for model in model_pair
        )
        effect_dof = full_params - base_params
        error_dof = len(rows) - full_params
        f_statistic = (
            (base_rss - full_rss) / effect_dof / (full_rss / error_dof)
            if effect_dof and error_dof and full_rss
            else None
        )
        expected = [
            len(rows),
            effect_dof,
            error_dof,
            (base_rss - full_rss) / base_rss if base_rss else None,
            f_statistic,
        ]
        assert actual[analysis] == pytest.approx(expected)


def test_undefined_statistics_are_null_for_perfect_fit_and_constant_response(spark):
    exact_fit_cards = creatures(OLD, *((x, x * x) for x in (1, 2, 3, 7))) + creatures(
        NEW, (1, 4), (2, 3), (5, 0), (3, 2)
    )
    cards = (
        card | {"text": "x" * card["print_date"].year, "price": 0.1}
        for card in exact_fit_cards
    )
    assert sorted(rows_of(verify_findings(spark, warehouse(spark, *cards)))) == [
        ("complexity_creep", 8, 1, 6, 1.0, None),
        ("power_creep", 8, 3, 2, 1.0, None),
        ("price_by_characteristic", 8, 3, 4, None, None),
        ("price_by_era_and_cmc", 8, 2, 2, None, None),
    ]


def test_chart_coverage_uses_first_exclusion_reason_per_card(spark):
    tables = warehouse(
        spark,
        {"price": 0},
        {"price": 0.03},
        {"without": ("card_types", "card_mana"), "price": 5},
        {"types": None, "print_date": None, "price": 7},
        {"toughness": "*", "text": None, "without": ("card_price",)},
    )
    included_stats = (2, 2, Decimal("0.015"))
    assert rows_of(chart_coverage(spark, tables)) == [
        ("complexity_creep", "included", *included_stats),
        ("complexity_creep", "no_text", 1, 0, None),
        ("complexity_creep", "no_types", 1, 1, 5),
        ("complexity_creep", "undated", 1, 1, 7),
        ("power_creep", "included", *included_stats),
        ("power_creep", "no_types", 1, 1, 5),
        ("power_creep", "not_creature", 1, 1, 7),
        ("power_creep", "odd_stats", 1, 0, None),
        ("price_by_characteristic", "included", 3, 3, Decimal("0.03")),
        ("price_by_characteristic", "no_mana", 1, 1, 5),
        ("price_by_characteristic", "unpriced", 1, 0, None),
        ("price_by_era_and_cmc", "included", *included_stats),
        ("price_by_era_and_cmc", "no_mana", 1, 1, 5),
        ("price_by_era_and_cmc", "undated", 1, 1, 7),
        ("price_by_era_and_cmc", "unpriced", 1, 0, None),
    ]


def test_included_card_counts_match_chart_row_counts(spark, small_dir):
    included_counts = rows_of(
        chart_coverage(spark, small_dir).filter("outcome = 'included'"),
        "analysis",
        "cards",
    )
    assert dict(included_counts) == {
        analysis: len(run_spec_sql(small_dir, analysis))
        for analysis in EXCLUSION_REASONS
    }


@pytest.mark.parametrize(
    "costs", [(4, 4, 4, 4), (1, 1, 3, 3), (0, 2, 2, 9), (0, 1, 5, 1_000)]
)
def test_fitted_scores_match_numpy_for_any_number_of_distinct_costs(spark, costs):
    powers = (2, 7, 3, 11)
    cards = creatures(OLD, *zip(costs, powers)) + creatures(NEW, (1, 1), (2, 2))
    design_matrix = np.vander(np.array(costs, float), 3)
    expected = (
        design_matrix @ np.linalg.lstsq(design_matrix, np.array(powers, float))[0]
    )
    actual = sorted(
        rows_of(
            charts.power_creep(spark, warehouse(spark, *cards)), "card_id", "fitted"
        )
    )
    assert [fitted for _, fitted in actual] == pytest.approx([*expected, None, None])


def test_price_by_era_and_cmc_at_era_and_bucket_boundaries(spark):
    boundary_cases = [
        (date(1999, 12, 31), 2, "0-2", "pre-2000"),
        (date(2000, 1, 1), 3, "3-4", "2000s"),
        (date(2009, 12, 31), 4, "3-4", "2000s"),
        (date(2010, 1, 1), 5, "5-6", "2010s"),
        (OLD, 6, "5-6", "2010s"),
        (NEW, 7, "7+", "2020+"),
    ]
    included_cards = [
        {"print_date": print_date, "cmc": cmc, "without": ("card_types",)}
        for print_date, cmc, *_ in boundary_cases
    ]
    tables = warehouse(
        spark,
        *included_cards,
        {"print_date": None},
        {"without": ("card_mana",)},
        {"without": ("card_price",)},
    )
    expected = [
        (str(index), "n", print_date, 1, *labels)
        for index, (print_date, *labels) in enumerate(boundary_cases)
    ]
    assert rows_of(charts.price_by_era_and_cmc(spark, tables)) == expected


def test_split_by_date_assigns_cutoff_to_later_era_and_drops_null_dates(spark):
    tables = warehouse(
        spark, *({"print_date": day} for day in (date(1993, 8, 5), OLD, NEW, None))
    )
    assert rows_of(split_by_date(spark, tables)) == [
        ("post-2020", 1, NEW, NEW),
        ("pre-2020", 2, date(1993, 8, 5), OLD),
    ]


@pytest.mark.parametrize("method", ["hazen", "linear"])
def test_box_stats_match_numpy_while_refining_few_blocks(spark, method):
    rng, expected = np.random.default_rng(0), []
    samples = {
        size: rng.lognormal(11, 1.2, size).astype(int) - 50_000
        for size in (*range(1, 12), 300, 40_000)
    }
    samples[None] = np.array(
        [
            0,
            150_000,
            150_000,
            200_000,
            250_000,
            250_000,
            400_000,
            400_001,
            -1,
            200_000,
            200_000,
        ]
    )
    for group, cents in samples.items():
        q1, median, q3 = np.percentile(cents, [25, 50, 75], method=method)
        inliers = cents[
            (cents >= q1 - 1.5 * (q3 - q1)) & (cents <= q3 + 1.5 * (q3 - q1))
        ]
        min_price, *other_bounds = (
            Decimal(int(amount)) / 100
            for amount in (cents.min(), cents.max(), inliers.min(), inliers.max())
        )
        expected.append(
            (
                group,
                len(cents),
                min_price,
                q1 / 100,
                median / 100,
                q3 / 100,
                *other_bounds,
                len(cents) - len(inliers),
            )
        )
    groups = [group for group, cents in samples.items() for _ in cents]
    df = spark.createDataFrame(
        pa.table({"size": groups, "cents": np.concatenate(list(samples.values()))})
    )
    prices = df.selectExpr("size", "CAST(cents / 100 AS DECIMAL(8, 2)) AS price")
    assert_same_rows(box_stats(prices, "price", ["size"], method), expected)

    blocks = compute_box_plot_bins(prices, "price", ["size"], method).selectExpr(
        "_group", "floor(low / 10000) AS block"
    )
    refined_counts = (
        blocks.groupBy("_group", "block")
        .count()
        .filter("count > 1")
        .groupBy("_group")
        .count()
    )
    assert blocks.distinct().count() > 200 and max(
        rows_of(refined_counts, "count")
    ) <= (16,)
