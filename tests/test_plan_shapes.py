"""Test physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from binderlake.cli import main
from binderlake.registry import all_plans
from binderlake.sources.metastore import CatalogTables
from tests.support import assert_same_rows, run_spec_sql


@pytest.fixture
def explain(spark, small_dir, capsys):
    """Return a function that formats a physical plan, with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def format_plan(plan: str, namespace: str | None = None) -> str:
        all_plans()[plan](
            session, CatalogTables(session, namespace) if namespace else small_dir
        ).explain("formatted")
        return capsys.readouterr().out

    return format_plan


def shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input column names of each shuffle exchange."""
    return [
        set(re.findall(r"(\w+)#\d+", line))
        for line in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        ("flatten_catalog", 0),
        ("first_per_name", 1),
        ("flatten_quotes", 1),
        ("daily_prices", 1),
        ("latest_price", 1),
        ("weekly_card_prices", 1),
        ("price_spikes", 2),
        ("price_by_characteristic", 4),
    ],
)
def test_number_of_shuffles(explain, plan, shuffles):
    assert len(shuffled_columns(explain(plan))) == shuffles


@pytest.mark.parametrize(
    "plan",
    ["power_creep_curves", "complexity_trend", "overlap_counts", "select_price_series"],
)
def test_text_and_payload_columns_are_not_shuffled(explain, plan):
    shuffled = set().union(*shuffled_columns(explain(plan)))
    assert shuffled and not shuffled & {"text", "body", "paper", "cardmarket"}


@pytest.mark.parametrize(
    "plan",
    ["drop_incomplete", "flatten_quotes", "reprint_conflicts", "store_price_gaps"],
)
def test_dump_is_parsed_in_single_plan_node(explain, plan):
    assert sum("from_json" in node for node in explain(plan).split("\n\n")) == 1


def test_scans_use_column_pruning_and_predicate_pushdown(explain):
    assert "ReadSchema: struct<card_id:string,color_id:string>" in explain(
        "price_volatility_by_color"
    )
    assert "GreaterThanOrEqual(date," in explain("color_anomaly")


@pytest.mark.parametrize("plan", ["color_anomaly", "peak_week"])
def test_cohort_filter_is_applied_before_price_shuffle(explain, plan):
    tree, *nodes = explain(plan).split("\n\n")
    (scan_id,) = (
        re.search(r"\(\d+\)", node)[0] for node in nodes if "price:decimal" in node
    )
    above_scan = tree[: tree.index(scan_id)].rpartition("Exchange")[2]
    assert "BroadcastHashJoin LeftSemi" in above_scan


@pytest.mark.parametrize(
    "plan", ["chart_coverage", "price_cube", "print_date_price_correlation"]
)
def test_prices_are_ranked_in_blocks(explain, plan):
    windows = re.findall(
        r"windowspecdefinition\(([^()]*), price#\d+ ASC", explain(plan)
    )
    assert windows and all(partition.startswith("_key") for partition in windows)


def test_box_stats_scans_prices_once(spark, small_dir, capsys):
    box_stats = all_plans()["box_stats"](spark, small_dir)
    box_stats.collect()
    box_stats.explain()
    assert (
        len(
            set(
                re.findall(
                    r"FileScan parquet \[\S*",
                    capsys.readouterr().out.partition("Initial Plan")[0],
                )
            )
        )
        == 1
    )


def test_latest_price_avoids_sort(explain):
    assert "Sort" not in explain("latest_price")


@pytest.mark.parametrize(
    "plan", ["weekly_top_movers", "approx_most_quoted_cards", "sample_chart_points"]
)
def test_top_n_limit_is_applied_before_shuffle(explain, plan):
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", explain(plan))


@pytest.mark.parametrize(
    "plan",
    ["outclassed_creatures", "quotes_against_stored_price", "keyword_use_by_year"],
)
def test_plans_use_only_equi_joins(explain, plan):
    assert not re.search(
        r"NestedLoop|Cartesian|Join condition: (?!None)", explain(plan)
    )


def test_tables_bucketed_by_card_avoid_shuffle(spark, small_dir, explain):
    main(["bucket", "--source", small_dir, "--namespace", "by_card", "--buckets", "3"])
    for plan in (
        "card_wide",
        "price_by_characteristic",
        "weekly_card_prices",
        "price_spikes",
    ):
        assert shuffled_columns(explain(plan, "by_card")) == []
        assert_same_rows(
            all_plans()[plan](spark, CatalogTables(spark, "by_card")),
            run_spec_sql(small_dir, plan),
        )
