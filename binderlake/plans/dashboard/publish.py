"""Publish the dashboard datasets and run the daily pipeline that produces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from binderlake.operators.cards import era_prices
from binderlake.operators.selection import union_tagged
from binderlake.operators.volatility import card_weeks
from binderlake.plans.dashboard import charts
from binderlake.plans.warehouse.refresh import Refresh
from binderlake.schemas import CARD_TABLES, DUMP_TABLES
from binderlake.session import require_settings, run_concurrently
from binderlake.sources.database import Database
from binderlake.sources.dumps import json_folders
from binderlake.sources.scratch import materialize, scratch_path
from binderlake.sources.store import TableStore
from binderlake.sources.tables import Source, Tables, open_tables, override_tables

# Above this card count, the card tables use shuffle joins and are never broadcast.
MAX_BROADCAST_CARDS = 100_000


def write_dashboard(
    spark: SparkSession,
    warehouse: Source,
    output: str,
    keyword_terms: DataFrame | None = None,
) -> TableStore:
    """Compute all datasets from a single warehouse snapshot and atomically replace those in ``output``."""
    store = TableStore(spark, output)
    tables = _with_no_broadcast_hints(open_tables(spark, warehouse))
    if keyword_terms is not None:
        tables = override_tables(tables, keyword_terms=keyword_terms)
    # Datasets within a section share an expensive first step. Sections run concurrently.
    section_builders = (
        _build_power_section,
        _build_complexity_section,
        _build_price_section,
        _build_volatility_section,
    )
    written = run_concurrently(
        spark, lambda builder: store.write_all(builder(spark, tables)), section_builders
    )
    datasets = {
        name: table for section in written.values() for name, table in section.items()
    }
    store.publish(datasets, datasets=list(datasets))
    return store


def run_daily_pipeline(
    spark: SparkSession,
    catalog: str,
    prices: str,
    warehouse: str | Database,
    output: str,
    *,
    keyword_terms: DataFrame | None = None,
    **refresh_settings: object,
) -> TableStore:
    """Refresh the warehouse and, if that succeeds, the dashboard. This is the entry point for a daily scheduler.

    ``refresh_settings``, such as ``run_id`` and ``min_share``, are passed to :class:`Refresh`.
    """
    require_settings(catalog=catalog, prices=prices, warehouse=warehouse, output=output)
    Refresh(spark, catalog, prices, warehouse, **refresh_settings).run()
    return write_dashboard(spark, warehouse, output, keyword_terms)


def publish_dashboard(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the dashboard datasets and return the row count and distinct card count of each stored dataset."""
    store = write_dashboard(
        spark, source, scratch_path(spark, "dashboard") if target is None else target
    )

    def count_rows_and_cards(df: DataFrame) -> DataFrame:
        card_count = (
            count_distinct("card_id")
            if "card_id" in df.columns
            else lit(None).cast("long")
        )
        return df.agg(count("*").alias("row_count"), card_count.alias("cards"))

    return union_tagged(
        {name: count_rows_and_cards(store[name]) for name in store.notes["datasets"]},
        "dataset",
    )


def daily_run(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the daily pipeline on the dumps in ``data_dir`` and return the published volatility series."""
    root = scratch_path(spark, "day") if target is None else target
    inputs = open_tables(spark, data_dir)
    terms = inputs["keyword_terms"] if "keyword_terms" in inputs else None
    with json_folders(spark, data_dir, *DUMP_TABLES) as dumps:
        published = run_daily_pipeline(
            spark, *dumps, f"{root}/warehouse", f"{root}/dashboard", keyword_terms=terms
        )
    return published["price_volatility_by_color"]


def _with_no_broadcast_hints(tables: Tables) -> Tables:
    """Add sort-merge join hints to the card tables if they are too large to broadcast.

    Spark estimates table size from compressed files, which are many times smaller than the in-memory rows. Without
    the hints, it would collect and broadcast even large card tables, once for each dataset.
    """
    if tables["card"].count() <= MAX_BROADCAST_CARDS:
        return tables
    return override_tables(
        tables, **{name: tables[name].hint("merge") for name in CARD_TABLES}
    )


def _build_power_section(_: SparkSession, tables: Tables) -> dict[str, DataFrame]:
    scores = materialize(charts.score_creatures_by_era(tables), "scores")
    return {
        "power_creep": charts.with_fitted_scores(scores),
        "power_creep_curves": charts.fit_score_curves(scores),
    }


def _build_complexity_section(
    spark: SparkSession, tables: Tables
) -> dict[str, DataFrame]:
    return {
        "complexity_creep": charts.complexity_creep(spark, tables),
        "complexity_trend": charts.complexity_trend(spark, tables),
    }


def _build_price_section(spark: SparkSession, tables: Tables) -> dict[str, DataFrame]:
    prices = materialize(charts.price_by_characteristic(spark, tables), "latest-prices")
    return {
        "price_by_characteristic": prices,
        "price_by_characteristic_boxes": charts.compute_price_box_stats(
            prices, "card_class"
        ),
        "price_by_era_and_cmc": era_prices(prices),
        "price_by_era_boxes": charts.compute_price_box_stats(
            era_prices(prices), "print_era"
        ),
    }


def _build_volatility_section(_: SparkSession, tables: Tables) -> dict[str, DataFrame]:
    weekly_moments = materialize(card_weeks(tables["card_price"]), "card-weeks")
    return {
        "price_volatility_by_color": charts.build_volatility_series(
            weekly_moments, tables
        ),
        "color_anomaly": charts.build_anomaly_table(tables, weekly_moments),
    }
