"""Tests for exact ties and boundary values that generated data rarely covers, with hand-computed results."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import log1p

from binderlake.operators.regression import fit_least_squares
from binderlake.operators.trends import fit_linear_trend
from binderlake.plans.dashboard.charts import color_anomaly, price_volatility_by_color
from binderlake.plans.market.colors import volatility_without_top_outlier
from binderlake.plans.market.history import weekly_top_movers
from binderlake.plans.warehouse.staging import check_constraints
from tests.support import (
    MONDAY,
    assert_same_rows,
    document,
    make_dataframes,
    normal_prices,
    price_row,
    rows_of,
)


@pytest.fixture
def warehouse(spark):
    """Return a factory that builds warehouse tables from prices, with one four-color card per card ID."""

    def build_tables(*prices: tuple) -> dict:
        card_ids = {card_id for card_id, _, _ in prices}
        return make_dataframes(
            spark,
            card_price=[price_row(*price) for price in prices],
            card=[{"card_id": card_id, "name": card_id} for card_id in card_ids],
            card_mana=[
                {"card_id": card_id, "color_id": "B,G,R,U"} for card_id in card_ids
            ],
        )

    return build_tables


def test_peak_volatility_tie_selects_earlier_week(spark, warehouse):
    sparse_week = [("a", 0, 1), ("a", 1, 900)]
    earlier_week = [("a", 7, 0.1), ("b", 7, 0.2), ("c", 7, 0.3)]
    later_week = [
        ("a", 14, 7.1),
        ("a", 15, 7.1),
        ("b", 14, 7.2),
        ("c", 14, 7.3),
        ("c", 15, 7.3),
    ]
    anomaly_df = color_anomaly(
        spark, warehouse(*sparse_week, *earlier_week, *later_week)
    )
    week = MONDAY + timedelta(7)
    assert rows_of(anomaly_df, "position", "week_start", "card_id") == [
        (1, week, "c"),
        (2, week, "a"),
        (3, week, "b"),
    ]


def test_color_anomaly_rounds_half_to_even(spark, warehouse):
    anomaly_df = color_anomaly(
        spark,
        warehouse(("a", 0, 1.01), ("a", 1, 1.01), ("b", 0, 1.01), ("c", 0, 1.07)),
        k=2,
    )
    mean, stddev = Decimal("1.02"), Decimal("0.03")
    metric_cols = ("week_avg_price", "week_stddev_price", "abs_deviation")
    assert rows_of(anomaly_df, "position", "card_id", "price_date", *metric_cols) == [
        (1, "c", MONDAY, mean, stddev, Decimal("0.04")),
        (2, "a", MONDAY, mean, stddev, Decimal("0.02")),
    ]


def test_outlier_tie_selects_higher_price_then_lowest_card_id(spark, warehouse):
    tables = warehouse(
        ("a", 0, 0.1), ("a", 1, 0.1), ("d", 0, 0.3), ("c", 0, 0.3), ("c", 1, 0.2)
    )
    result_df = volatility_without_top_outlier(spark, tables)
    assert rows_of(result_df, "outlier_card_id", "remaining_rows") == [("c", 3)]


def test_growth_ranking_exceeds_double_precision(spark, warehouse):
    lower_growth = [("a", 0, "999999.98"), ("a", 7, "999999.99")]
    higher_growth = [("b", 0, "999999.97"), ("b", 7, "999999.98")]
    tied_growth = [("d", 0, 0.1), ("d", 7, 0.3), ("c", 0, 0.7), ("c", 7, 2.1)]
    ranking = rows_of(
        weekly_top_movers(
            spark, warehouse(*lower_growth, *higher_growth, *tied_growth)
        ),
        "position",
        "card_id",
    )
    assert ranking == list(enumerate("cdba", start=1))


def test_volatility_series_is_sorted_by_week_and_color_count(spark, sample_dir):
    keys = [
        (row.week_start, row.color_amount)
        for row in price_volatility_by_color(spark, sample_dir).collect()
    ]
    assert keys == sorted(keys)


def test_price_of_exactly_one_million_is_out_of_range(spark):
    quotes = {
        "2026-01-05": 999_999.99,
        "2026-01-06": 999_999.996,
        "2026-01-07": -1_000_000,
    }
    dumps = make_dataframes(
        spark,
        catalog_files=[document(1, {"A": {"cards": [{"name": "Dear", "uuid": "u"}]}})],
        price_files=[document(1, {"u": normal_prices(quotes)})],
    )
    assert rows_of(check_constraints(spark, dumps).filter("violations > 0")) == [
        ("card_price", "price", "range", 2)
    ]


@pytest.mark.parametrize("rows", [57, 147, 303])
def test_constant_feature_has_zero_variance_across_partitions(spark, rows):
    points_df = spark.range(rows, numPartitions=3).selectExpr(
        "id AS y", "2019 + id div 1000 AS x"
    )
    assert_same_rows(fit_linear_trend(points_df, "x", "y"), [(rows, None, None, None)])
    (prediction,) = fit_least_squares(points_df, [log1p("x")], ["y"])
    assert_same_rows(spark.range(1).toDF("x").select(prediction), [((rows - 1) / 2,)])
