"""Test generic operators against brute-force results, lowering size limits to exercise the large-data code paths."""

from __future__ import annotations

import statistics
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import (
    collect_list,
    expr,
    floor,
    lit,
    sort_array,
    spark_partition_id,
)

from binderlake.operators import quantiles
from binderlake.operators.clipping import MAX_PRICES_PER_TASK, clip_outliers
from binderlake.operators.dominance import outclassed_by, find_dominance_chains
from binderlake.operators.graph import MAX_EDGES_PER_TASK, connected_components
from binderlake.operators.joins import (
    hot_keys,
    key_filter,
    lookup_join,
    aggregate_for_keys,
)
from binderlake.operators.moments import price_moments, stddev_price
from binderlake.operators.series import with_lag
from binderlake.operators.trends import fit_linear_trend, fit_quadratic_trend
from tests.support import MONDAY, assert_same_rows, rows_of


def grouped_prices(spark, groups: dict[str, list]):
    rows = [
        (name, Decimal(str(price)))
        for name, prices in groups.items()
        for price in prices
    ]
    return spark.createDataFrame(rows, "name string, price decimal(8,2)")


@pytest.fixture(scope="module")
def skewed_facts(spark):
    return spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_facts, how):
    dimension = spark.range(4_000).selectExpr("int(id div 2) AS key", "id AS value")
    salted = lookup_join(skewed_facts, dimension, ["key"], how, spread_by=["id"])
    assert len(hot_keys(skewed_facts, ["key"])) == 2
    assert_same_rows(salted, skewed_facts.join(dimension, "key", how))


@pytest.mark.parametrize(
    "spread_by", ["id", "key"], ids=["distinct rows", "exact copies"]
)
def test_salted_join_distributes_hot_key_across_partitions(spark, spread_by):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    facts = session.range(30_000, numPartitions=32).selectExpr(
        "id", "IF(id % 3 = 0, 7, id) AS key"
    )
    joined = lookup_join(
        facts, session.range(100).toDF("key"), ["key"], "left", spread_by=[spread_by]
    )
    rows_per_partition = Counter(
        pid
        for key, pid in rows_of(joined.select("key", spark_partition_id()))
        if key == 7
    )
    assert len(rows_per_partition) > 2 and max(rows_per_partition.values()) < 5_000


@pytest.mark.parametrize("max_keys", [0, 100])
def test_aggregate_for_keys_is_consistent_across_key_limits(
    spark, skewed_facts, max_keys
):
    keys = spark.createDataFrame([(7,), (7,), (8,), (None,), (-1,)], "key bigint")
    counts = aggregate_for_keys(
        skewed_facts, lambda df: df.groupBy("key").count(), keys, max_keys
    )
    assert rows_of(counts) == [(7, 3_000), (8, 1)]


@pytest.mark.parametrize("max_keys", [1_000, 10])
def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, max_keys):
    apply_filter = key_filter(spark.range(0, 5_000, 25), "id", max_keys=max_keys)
    matched_keys = {key for (key,) in apply_filter(spark.range(5_000)).collect()}
    assert matched_keys >= set(range(0, 5_000, 25)) and len(matched_keys) <= (
        200 if max_keys > 200 else 300
    )


def test_lag_crosses_block_boundaries(spark):
    rng = Random(0)
    rows = [
        (rng.choice("aaab"), ts, rng.choice([None, 1, 2, 3]))
        for ts in rng.sample(range(2_000), 400)
    ]
    series = spark.createDataFrame(rows, "name string, at int, value int")
    expected = [
        (*row, prev[2] if prev[0] == row[0] else None)
        for prev, row in pairwise([("",), *sorted(rows)])
    ]
    assert_same_rows(
        with_lag(series, ["name"], ["at"], "value", expr("at div 20")), expected
    )


def test_stddev_is_numerically_stable_for_large_nearly_equal_prices(spark):
    high = 999999.99
    groups = {
        "equal": [high] * 50,
        "close": [high] * 500 + [999999.98],
        "signs": [-5, 0.01, -0.02],
        "one": [1],
    }
    stddevs = (
        grouped_prices(spark, groups)
        .groupBy("name")
        .agg(*price_moments())
        .select("name", stddev_price())
    )
    for name, stddev in stddevs.collect():
        prices = [Fraction(str(price)) for price in groups[name]]
        assert stddev == (
            pytest.approx(statistics.stdev(prices), rel=1e-14, abs=0)
            if len(prices) > 1
            else None
        )


def test_box_stats_match_known_values(spark):
    groups = {
        "outlier": [1, 2, 3, 4, 5, 100],
        "on the fence": [0.1, 0.2, 0.3, 0.4, 0.5, 0.95],
        "single": [7],
    }
    assert_same_rows(
        quantiles.box_stats(grouped_prices(spark, groups), "price", ["name"]),
        [
            ("outlier", 6, 1, 2.0, 3.5, 5.0, 100, 1, 5, 1),
            (
                "on the fence",
                6,
                Decimal("0.1"),
                0.2,
                0.35,
                0.5,
                Decimal("0.95"),
                Decimal("0.1"),
                Decimal("0.95"),
                0,
            ),
            ("single", 1, 7, 7.0, 7.0, 7.0, 7, 7, 7, 0),
        ],
    )


@pytest.mark.parametrize("method", ["hazen", "linear"])
def test_blockwise_quantiles_match_numpy(spark, method):
    rng = Random(0)
    probs = [0.0, 0.25, 0.5, 0.99, 1.0]
    groups = {
        str(size): [rng.randrange(-20, 60) / 4 for _ in range(size)]
        for size in (1, 2, 3, 4, 9, 300)
    }
    counts = quantiles.value_counts(grouped_prices(spark, groups), ["name"], "price")
    ranked = quantiles.rank_in_blocks(counts, ["name"], "price", floor("price"))
    actual = ranked.groupBy("name").agg(
        *(quantiles.quantile("price", p, method).alias(f"at {p}") for p in probs)
    )
    assert_same_rows(
        actual,
        [
            (name, *np.quantile(values, probs, method=method))
            for name, values in groups.items()
        ],
    )


def test_trends_match_known_values(spark):
    groups = {
        "parabola": [(0, 1), (1, 2), (2, 5), (3, None)],
        "two costs": [(1, 1), (1, 3), (3, 6)],
        "one cost": [(4, 1), (4, 2), (4, 6)],
        "two cards": [(0, 3), (1, 3)],
    }
    points = [(name, x, y) for name, pairs in groups.items() for x, y in pairs]
    df = spark.createDataFrame(points, "name string, x int, y int")
    assert_same_rows(
        fit_quadratic_trend(df, "x", "y", ["name"]),
        [
            ("parabola", 3, 1.0, 0.0, 1.0),
            ("two costs", 3, 0.0, 2.0, 0.0),
            ("one cost", 3, 3.0, 0.0, 0.0),
            ("two cards", 2, None, None, None),
        ],
    )
    assert_same_rows(
        fit_linear_trend(df, "x", "y", ["name"]),
        [
            ("parabola", 3, 2.0, 2 / 3, 12 / 13),
            ("two costs", 3, 2.0, 0.0, 16 / 19),
            ("one cost", 3, None, None, None),
            ("two cards", 2, 0.0, 3.0, 1.0),
        ],
    )


def test_quadratic_fit_is_numerically_stable_with_extreme_cost(spark):
    rng = Random(0)
    points = [
        (cost, cost + rng.randrange(5)) for cost in rng.choices(range(12), k=300)
    ] + [(1_000_000, 4)]
    df = spark.createDataFrame(points, "x int, y int").withColumn("name", lit("all"))
    (coefficients,) = (
        fit_quadratic_trend(df, "x", "y", ["name"]).select("c2", "c1", "c0").collect()
    )
    assert list(coefficients) == pytest.approx(np.polyfit(*zip(*points), 2), rel=1e-7)


def clipped_by_brute_force(prices: list[float]) -> tuple:
    inliers, passes = [Fraction(str(price)) for price in prices], 0
    while True:
        mean, variance = statistics.mean(inliers), statistics.variance(inliers)
        remaining = [price for price in inliers if (price - mean) ** 2 <= 9 * variance]
        if remaining == inliers:
            return (
                len(prices),
                passes,
                len(inliers),
                float(mean),
                float(variance) ** 0.5,
            )
        inliers, passes = remaining, passes + 1


@pytest.mark.parametrize("task_prices", [MAX_PRICES_PER_TASK, 42, 1])
def test_single_task_and_distributed_clipping_match_brute_force(spark, task_prices):
    groups = {
        "heavy tail": [*range(40), 150, 900, 20_000],
        "both tails": [10] * 30 + [11, -500, 500],
        "exactly three deviations": [0] * 17 + [3, -3],
        "equal": [2, 2, 2],
    }
    clipped = clip_outliers(
        grouped_prices(spark, groups), ["name"], task_prices=task_prices
    )
    assert_same_rows(
        clipped,
        [(name, *clipped_by_brute_force(prices)) for name, prices in groups.items()],
    )


@pytest.mark.parametrize("task_edges", [MAX_EDGES_PER_TASK, 20, 0])
def test_connected_components_of_chain_star_and_ring(spark, task_edges):
    sizes = {"chain": 60, "star": 700, "ring": 3}
    chain, star, ring = (
        [f"{name}{i}" for i in range(size)] for name, size in sizes.items()
    )
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star), *pairwise(ring * 2)]
    components = connected_components(
        spark.createDataFrame(edges, "a string, b string"), task_edges
    )
    members = components.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in members.collect()) == sorted(
        map(sorted, (chain, star, ring))
    )


def test_dominance_matches_pairwise_comparison(spark):
    rng = Random(0)
    stats = [*range(12), 64, 999, 2**31 - 1]
    rows = [
        (
            f"c{rng.random()}",
            3,
            rng.choice("GGGW"),
            *rng.choices(stats, k=2),
            MONDAY + timedelta(day),
        )
        for day in sorted(rng.choices(range(40), k=400))
    ]
    schema = "card_id string, cmc int, colors string, power bigint, toughness bigint, print_date date"
    creatures = spark.createDataFrame(rows, schema)

    def dominates(left: tuple, right: tuple) -> bool:
        is_stronger = (
            left[3] >= right[3] and left[4] >= right[4] and left[3:5] != right[3:5]
        )
        return is_stronger and left[1:3] == right[1:3] and left[5] > right[5]

    outclassed, chains = [], {}
    for card in rows:
        dominators = sorted(
            ((other[5] - card[5]).days, other[0])
            for other in rows
            if dominates(other, card)
        )
        outclassed.append(
            (
                card[0],
                card[5],
                len(dominators),
                *reversed(dominators[0] if dominators else (None, None)),
            )
        )
        predecessors = [chains[other[0]] for other in rows if dominates(card, other)]
        prev, generation, _, origin = min(
            predecessors, key=lambda x: (-x[1], x[0]), default=(None, 0, None, card[0])
        )
        chains[card[0]] = (card[0], generation + 1, prev, origin)
    assert_same_rows(outclassed_by(creatures), outclassed)
    assert_same_rows(find_dominance_chains(creatures), list(chains.values()))
    assert_same_rows(
        find_dominance_chains(creatures, task_cells=200), list(chains.values())
    )
