"""Tests for plans without a SQL spec, compared with brute-force results within their error tolerances."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from binderlake.operators.regression import fit_huber_line
from binderlake.plans.creep.complexity import robust_complexity_trend
from binderlake.plans.inspection import analysis_steps
from binderlake.plans.market.colors import approx_weekly_price_quantiles
from binderlake.plans.market.feed import approx_most_quoted_cards, approx_quoted_cards
from binderlake.plans.valuation.characteristics import sample_chart_points
from binderlake.schemas import WAREHOUSE_TABLES
from binderlake.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_dataframes,
    query_folder,
    quote_row,
    rows_of,
    run_spec_sql,
)


def group_by_keys(rows: list[tuple], num_keys: int) -> dict[tuple, list]:
    """Group rows by their first ``num_keys`` values, collecting the rest as a tuple, or a scalar if only one remains."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[:num_keys]].append(
            row[num_keys:] if len(row) > num_keys + 1 else row[num_keys]
        )
    return dict(groups)


def test_approx_quoted_cards_is_within_five_percent(spark, folder):
    uuids_by_store_day = group_by_keys(
        rows_of(run_spec_sql(folder, "usable_quotes"), "store", "date", "uuid"), 2
    )
    actual = group_by_keys(rows_of(approx_quoted_cards(spark, folder)), 2)
    assert actual.keys() == uuids_by_store_day.keys()
    for (store, day), [(quote_count, cards_day, cards_week)] in actual.items():
        week_uuids = {
            uuid
            for lag in range(7)
            for uuid in uuids_by_store_day.get((store, day - timedelta(lag)), ())
        }
        assert quote_count == len(uuids_by_store_day[store, day])
        assert [cards_day, cards_week] == pytest.approx(
            [len(set(uuids_by_store_day[store, day])), len(week_uuids)], rel=0.05, abs=2
        )


def test_approx_quoted_cards_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    quotes = [
        quote_row(n, 0, uuid=f"u{n % 90_000}", quote_date=f"2026-01-0{5 + n // 60_000}")
        for n in range(120_000)
    ]
    actual = rows_of(
        approx_quoted_cards(spark, make_dataframes(spark, quote_feed=quotes)),
        "date",
        "cards_day",
        "cards_week",
    )
    assert [counts for _, *counts in actual] == [
        pytest.approx([60_000, cards_week], rel=0.05) for cards_week in (60_000, 90_000)
    ]


def test_approx_most_quoted_cards_matches_exact_top_k(spark, folder):
    quotes = rows_of(run_spec_sql(folder, "usable_quotes"), "date", "uuid")
    uuids_by_week = group_by_keys(
        [(day - timedelta(day.weekday()), uuid) for day, uuid in quotes], 1
    )
    expected = [
        (week, rank, len(uuids), uuid, count)
        for (week,), uuids in uuids_by_week.items()
        for rank, (uuid, count) in enumerate(
            Counter(sorted(uuids)).most_common(25), start=1
        )
    ]
    assert_same_rows(approx_most_quoted_cards(spark, folder), expected)


def test_chart_samples_preserve_min_max_and_distribution(spark, folder):
    columns = ("cmc_bucket", "card_class", "price", "card_id")
    strata = group_by_keys(
        rows_of(run_spec_sql(folder, "price_by_characteristic"), *columns), 2
    )
    samples = group_by_keys(rows_of(sample_chart_points(spark, folder)), 2)
    assert samples.keys() == strata.keys()
    for stratum, cards in strata.items():
        positions, sizes, ids, prices = zip(*samples[stratum])
        sample = list(zip(prices, ids))
        assert positions == tuple(range(1, min(50, len(cards)) + 1)) and set(sizes) == {
            len(cards)
        }
        assert sample == sorted(set(sample) & set(cards)) and (
            sample[0],
            sample[-1],
        ) == (cards[0], cards[-1])
        for threshold, _ in cards:
            sample_cdf, stratum_cdf = (
                np.mean([price <= threshold for price, _ in group])
                for group in (sample, cards)
            )
            assert abs(sample_cdf - stratum_cdf) <= 0.35


def test_chart_samples_do_not_depend_on_row_order(spark, sample_dir):
    shuffled = {
        name: read_table(spark, sample_dir, name).repartition(3)
        for name in WAREHOUSE_TABLES
    }
    assert_same_rows(
        sample_chart_points(spark, shuffled), sample_chart_points(spark, sample_dir)
    )


def huber_loss(x: np.ndarray, y: np.ndarray, intercept: float, slope: float) -> float:
    abs_residuals = np.abs(y - intercept - slope * x)
    return np.where(
        abs_residuals <= 100, abs_residuals**2 / 2, 100 * (abs_residuals - 50)
    ).mean()


def minimize_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum Huber loss using iteratively reweighted least squares, run well past convergence."""
    weights = np.ones(len(x))
    for _ in range(3_000):
        slope, intercept = np.polyfit(x, y, 1, w=np.sqrt(weights))
        weights = 100 / np.maximum(np.abs(y - intercept - slope * x), 100)
    return huber_loss(x, y, intercept, slope)


def test_robust_trend_minimizes_huber_loss(spark, folder):
    points = rows_of(run_spec_sql(folder, "complexity_creep"), "year", "txt_len")
    [(card_count, slope, intercept, mean_loss)] = rows_of(
        robust_complexity_trend(spark, folder)
    )
    assert card_count == len(points)
    if points:
        x, y = (np.array(points) - [2020, 0]).T
        assert [mean_loss, huber_loss(x, y, intercept, slope)] == pytest.approx(
            [minimize_huber_loss(x, y)] * 2, rel=1e-8
        )
    else:
        assert (slope, intercept, mean_loss) == (None, None, None)


@pytest.mark.parametrize("seed", range(4))
def test_robust_trend_converges_when_nearly_all_points_are_outliers(spark, seed):
    rng = Random(seed)
    points = [
        (x, rng.randrange(12_000), 1)
        for x in rng.sample(range(-27, 6), [2, 3, 6, 25][seed])
    ]
    line = fit_huber_line(
        spark.createDataFrame(points, "x int, y int, weight bigint").coalesce(1), 100.0
    )
    x, y, _ = np.array(points).T
    assert (
        huber_loss(x, y, line.level, line.slope)
        <= minimize_huber_loss(x, y) * (1 + 1e-8) + 1e-12
    )


def test_weekly_box_plot_quartiles_match_numpy(spark, folder):
    prices = query_folder(
        folder, "SELECT date_trunc('week', date)::DATE, price::DOUBLE FROM card_price"
    )
    prices_by_week = group_by_keys(rows_of(prices), 1)
    expected = [
        (*week, len(values), *np.percentile(values, [25, 50, 75], method="hazen"))
        for week, values in prices_by_week.items()
    ]
    assert_same_rows(
        analysis_steps.box_stats(spark, folder).select(
            "week_start", "n", "q1", "median", "q3"
        ),
        expected,
    )


def test_quadratic_power_trend_matches_numpy(spark, folder):
    era_by_date = dict(
        rows_of(run_spec_sql(folder, "print_era"), "print_date", "result")
    )
    creatures = rows_of(
        run_spec_sql(folder, "dated_creatures"), "print_date", "cmc", "power"
    )
    points_by_era = group_by_keys(
        [(era_by_date[day], cmc, power) for day, cmc, power in creatures], 1
    )
    expected = [
        (*era, len(points), *np.polyfit(*zip(*points), 2)[::-1])
        for era, points in points_by_era.items()
    ]
    assert_same_rows(analysis_steps.quadratic_trend(spark, folder), expected)
