"""Test models against NumPy reference implementations and check for data leakage from held-out rows."""

from __future__ import annotations

import math
import shutil
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import expr

from binderlake.operators.regression import fit_indicator_ridge
from binderlake.plans.models import cards, prices
from binderlake.plans.models.forecast import forecast_errors, forecast_next_week_price
from binderlake.schemas import WAREHOUSE_TABLES
from binderlake.sources.tables import read_table
from binderlake.specs import spec_sql
from tests.support import (
    assert_same_rows,
    make_dataframes,
    price_row,
    query_folder,
    rows_of,
    write_tables,
)

HELD_OUT = "right(card_id, 1) IN ('0', '1', '2')"
CREATURES = f"""
    FROM ({spec_sql("card_wide")}) SEMI JOIN ({spec_sql("filter_by_type")}) USING (card_id)
    JOIN ({spec_sql("whole_stats")}) p ON power = p.stat JOIN ({spec_sql("whole_stats")}) t ON toughness = t.stat
"""
POSITIVE_DAYS = f"(FROM ({spec_sql('price_per_day')}) WHERE price > 0)"


def assert_least_squares(rows: list[dict], get_features, target: str) -> None:
    if rows:
        design = np.array([[1, *get_features(row)] for row in rows])
        actual = np.array([row[target] for row in rows])
        train_mask = np.array([not row["held_out"] for row in rows])
        expected = design @ np.linalg.lstsq(design[train_mask], actual[train_mask])[0]
        assert [row[f"predicted_{target}"] for row in rows] == pytest.approx(
            expected, abs=1e-8
        )


def read_keyword_terms(folder: str) -> list[str]:
    return [
        term
        for (term,) in rows_of(query_folder(folder, "SELECT term FROM keyword_terms"))
    ]


def keyword_flags(text: str | None, terms: list[str]) -> list[bool]:
    return [term.lower() in (text or "").lower() for term in terms]


def test_stats_from_pips(spark, folder):
    result = cards.predict_stats_from_pips(spark, folder).toArrow()
    pips = "[len(string_split(mana_cost, letter)) - 1 FOR letter IN ['W', 'U', 'B', 'R', 'G']]"
    expected = query_folder(
        folder,
        f"SELECT card_id, {pips}, {HELD_OUT}, p.whole AS p, t.whole AS t {CREATURES}",
    )
    assert_same_rows(result.select(range(5)), expected)
    for stat in ("power", "toughness"):
        assert_least_squares(result.to_pylist(), lambda row: row["pips"], stat)


def test_stats_from_text(spark, folder):
    result = cards.predict_stats_from_text(spark, folder).toArrow()
    points = (
        "SELECT count(*) FROM keyword_terms WHERE contains(lower(text), lower(term))"
    )
    features = f"coalesce(length(text), 0), ({points})"
    expected = query_folder(
        folder,
        f"SELECT card_id, {features}, {HELD_OUT}, p.whole AS p, t.whole AS t {CREATURES}",
    )
    assert_same_rows(result.select(range(6)), expected)
    for stat in ("power", "toughness"):
        assert_least_squares(
            result.to_pylist(),
            lambda row: [row["txt_len"], row["keyword_points"]],
            stat,
        )


def test_price_from_reprints(spark, folder):
    result = prices.predict_price_from_reprints(spark, folder).toArrow()
    expected_sql = f"""
        SELECT card_id, coalesce(len(string_split(printings, ',')) - 1, 0), {HELD_OUT}, ln(price)
        FROM (SELECT DISTINCT ON (card_id) * FROM card_price ORDER BY date DESC, price DESC, printings DESC NULLS LAST)
        WHERE price > 0
    """
    assert_same_rows(result.select(range(4)), query_folder(folder, expected_sql))
    assert_least_squares(
        result.to_pylist(), lambda row: [math.log1p(row["reprints"])], "log_price"
    )


@pytest.fixture(scope="module")
def many_terms_dir(tmp_path_factory, small_dir) -> str:
    """Copy the smallest warehouse and add 5,000 three-letter keyword terms."""
    folder = tmp_path_factory.mktemp("many-terms")
    for table in WAREHOUSE_TABLES:
        shutil.copy(f"{small_dir}/{table}.parquet", folder)
    terms = islice(product(ascii_lowercase, repeat=3), 0, 15_000, 3)
    return write_tables(
        folder, keyword_terms=[{"term": "".join(letters)} for letters in terms]
    )


parametrize_term_folders = pytest.mark.parametrize(
    "folder",
    ["sample_dir", "awkward_dir", "empty_dir", "many_terms_dir"],
    indirect=True,
)


@pytest.mark.parametrize("max_entries", [100, 0])
def test_ridge_matches_known_values_with_local_or_distributed_matrix(
    spark, max_entries
):
    rows = [(["intercept"], 1.0), (["intercept", "a"], 4.0)]
    fitted = fit_indicator_ridge(
        spark.createDataFrame(rows, "features array<string>, target double"),
        1.0,
        max_entries,
    )
    assert_same_rows(fitted, [("intercept", 2, 2.0), ("a", 1, 1.0)])


@parametrize_term_folders
def test_price_drivers_match_closed_form_ridge(spark, folder):
    terms = read_keyword_terms(folder)
    buckets = ["3-4", "5-6", "7+"]
    priced_sql = f"FROM ({spec_sql('price_by_characteristic')}) JOIN card USING (card_id) WHERE price > 0"
    rows = rows_of(
        query_folder(
            folder,
            f"SELECT card_class, cmc_bucket, colors, text, ln(price) {priced_sql}",
        )
    )
    names = [
        "intercept",
        "creature",
        *map("cmc:{}".format, buckets),
        *map("color:{}".format, "WUBRG"),
    ]
    names += map("term:{}".format, terms)
    design = [
        [
            1,
            card_class == "Creature",
            *(cmc == b for b in buckets),
            *(c in colors for c in "WUBRG"),
            *keyword_flags(text, terms),
        ]
        for card_class, cmc, colors, text, _ in rows
    ]
    design = np.array(design, dtype=float).reshape(len(rows), len(names))
    # For empty input, also penalize the intercept so that it is 0 rather than undetermined.
    penalties = np.diag([not rows] + [1] * (len(names) - 1))
    weights = np.linalg.solve(
        design.T @ design + penalties, design.T @ [row[-1] for row in rows]
    )
    assert_same_rows(
        prices.price_drivers(spark, folder),
        list(zip(names, map(int, design.sum(axis=0)), weights)),
    )


@parametrize_term_folders
def test_imputed_print_eras_maximize_naive_bayes_posterior(spark, folder):
    result = cards.impute_print_era(spark, folder).toArrow()
    era_join = f"card LEFT JOIN ({spec_sql('print_era')}) USING (print_date)"
    expected = query_folder(
        folder,
        f"SELECT card_id, result, result IS NOT NULL AND {HELD_OUT}, text FROM {era_join}",
    )
    assert_same_rows(result.select(range(3)), expected.select(range(3)))

    rows = rows_of(expected)
    terms = read_keyword_terms(folder)
    features = np.array([keyword_flags(text, terms) for *_, text in rows])
    scores = {}
    for label in {era for _, era, held_out, _ in rows if era and not held_out}:
        class_features = features[
            [era == label and not held_out for _, era, held_out, _ in rows]
        ]
        term_probs = (class_features.sum(axis=0) + 1) / (len(class_features) + 2)
        scores[label] = np.log(len(class_features)) + np.log(
            np.where(features, term_probs, 1 - term_probs)
        ).sum(axis=1)
    for index, (_, predicted) in enumerate(rows_of(result, "card_id", "predicted_era")):
        assert scores[predicted][index] == pytest.approx(
            max(score[index] for score in scores.values())
        )


@pytest.mark.parametrize(
    ("plan", "table", "column", "altered", "prediction"),
    [
        (
            cards.predict_stats_from_pips,
            "card",
            "power",
            "IF(power = '1', '99', power)",
            "predicted_power",
        ),
        (
            cards.predict_stats_from_text,
            "card",
            "power",
            "IF(power = '1', '99', power)",
            "predicted_power",
        ),
        (
            cards.impute_print_era,
            "card",
            "print_date",
            "print_date - 9000",
            "predicted_era",
        ),
        (
            prices.predict_price_from_reprints,
            "card_price",
            "price",
            "price * 7",
            "predicted_log_price",
        ),
    ],
)
def test_held_out_cards_do_not_leak_into_training(
    spark, sample_dir, plan, table, column, altered, prediction
):
    tables = {
        name: read_table(spark, sample_dir, name)
        for name in (*WAREHOUSE_TABLES, "keyword_terms")
    }
    perturbed = tables | {
        table: tables[table].withColumn(
            column, expr(f"IF({HELD_OUT}, {altered}, {column})")
        )
    }
    assert_same_rows(
        *(
            plan(spark, source).select("card_id", prediction)
            for source in (perturbed, tables)
        )
    )
    only_held_out = tables | {table: tables[table].filter(HELD_OUT)}
    assert set(rows_of(plan(spark, only_held_out), prediction)) == {(None,)}


def test_forecast_is_within_tolerance_of_last_price_baseline_or_better(spark, folder):
    forecast = forecast_next_week_price(spark, folder)
    expected_sql = f"""
        SELECT card_id, arg_max(price, date),
               (SELECT max(price) FROM card_price WHERE card_id = known.card_id AND date = target)
        FROM {POSITIVE_DAYS} known, (SELECT max(date) AS target FROM card_price)
        WHERE date <= target - 7
        GROUP BY card_id, target
    """
    assert_same_rows(
        forecast.drop("predicted_price"), query_folder(folder, expected_sql)
    )
    assert all(
        0 < price < math.inf for (price,) in rows_of(forecast, "predicted_price")
    )
    eval_rows = [row[1:] for row in rows_of(forecast) if row[2]]
    if len(eval_rows) >= 100:
        baseline, actual, predicted = np.log(np.array(eval_rows, dtype=float)).T
        assert (
            np.abs(predicted - actual).mean() <= 1.05 * np.abs(baseline - actual).mean()
        )


def test_forecast_learns_mean_reversion_without_lookahead(spark):
    def make_history(price_after_cutoff: int) -> dict:
        rows = [
            price_row(
                f"c{card}",
                day,
                price_after_cutoff if day > 32 else 50 if day % 20 == card % 20 else 5,
            )
            for card in range(60)
            for day in range(40)
        ]
        return make_dataframes(spark, card_price=rows)

    forecast = forecast_next_week_price(spark, make_history(5))
    errors = forecast_errors(forecast).first()
    assert errors.model < errors.last_price
    assert_same_rows(
        forecast.drop("actual_price"),
        forecast_next_week_price(spark, make_history(900)).drop("actual_price"),
    )


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centers = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centers) ** 2).sum(axis=2)


def cost_from_random_start(points: np.ndarray, seed: int) -> float:
    centers = np.random.default_rng(seed).choice(points, 6, replace=False)
    labels = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
    for _ in range(100):
        labels = squared_distances(points, labels).argmin(axis=1)
    return squared_distances(points, labels).min(axis=1).sum()


def test_clustering_cost_is_comparable_to_reference_k_means(spark, folder):
    result = prices.cluster_price_behavior(spark, folder).toArrow()
    features = "avg(ln(price)), stddev_samp(ln(price)), ln(arg_max(price, date)) - ln(arg_min(price, date))"
    expected = query_folder(
        folder,
        f"SELECT card_id, {features} FROM {POSITIVE_DAYS} GROUP BY 1 HAVING count(*) >= 3",
    )
    assert_same_rows(result.select(range(4)), expected)
    if result.num_rows:
        rows = np.array(rows_of(result, "level", "spread", "drift", "cluster"))
        points = (rows[:, :3] - rows[:, :3].mean(axis=0)) / rows[:, :3].std(axis=0)
        labels = rows[:, 3].astype(int)
        distances = squared_distances(points, labels)
        assert set(labels) == set(range(6))
        assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
        median_cost = np.median(
            [cost_from_random_start(points, seed) for seed in range(15)]
        )
        assert distances[np.arange(len(labels)), labels].sum() <= 1.3 * median_cost


def test_cards_with_identical_price_histories_share_cluster(spark):
    rows = [
        price_row(f"c{card}", day, 1 + card % 2)
        for card in range(6)
        for day in range(3)
    ]
    clusters = rows_of(
        prices.cluster_price_behavior(spark, make_dataframes(spark, card_price=rows)),
        "level",
        "cluster",
    )
    assert len(set(clusters)) == len({cluster for _, cluster in clusters}) == 2
