"""End-to-end CLI tests covering the daily warehouse workflow."""

from __future__ import annotations

from pathlib import Path

import pytest

from binderlake.cli import main
from binderlake.registry import all_plans
from binderlake.sources.store import TableStore
from binderlake.streaming.prices import WEEKLY_VOLATILITY
from tests.support import assert_same_rows, run_spec_sql


@pytest.fixture
def run(spark):
    return lambda command: main(command.split())


def test_load_publish_merge_and_archive(spark, run, small_dir, tmp_path, capsys):
    price_args = (
        f"--prices {small_dir}/price_files.parquet --warehouse {tmp_path}/warehouse"
    )
    dump_args = f"--catalog {small_dir}/catalog_files.parquet {price_args}"
    run(
        f"daily {dump_args} --target {tmp_path}/charts --run-id today --keyword-terms {small_dir}/keyword_terms.parquet"
    )
    published_df = TableStore(spark, tmp_path / "charts")["price_volatility_by_color"]
    assert_same_rows(published_df, run_spec_sql(small_dir, "daily_run"))

    run(f"merge {dump_args}")
    run(
        f"query price_volatility_by_color --source {tmp_path}/warehouse --output {tmp_path}/again"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/again"), published_df)

    run(f"roll {price_args} --days 30")
    warehouse = TableStore(spark, tmp_path / "warehouse")
    assert warehouse["card_price"].select("date").distinct().count() == 30
    all_prices_df = warehouse["card_price"].unionByName(warehouse["card_price_archive"])
    assert_same_rows(all_prices_df, run_spec_sql(small_dir, "accepted_prices"))

    run(f"unused --target {tmp_path}/warehouse")
    unused_dirs = capsys.readouterr().out.split()
    assert unused_dirs and not any(
        directory in file
        for directory in unused_dirs
        for file in all_prices_df.inputFiles()
    )


def test_set_option_passes_arguments_to_plan(spark, run, small_dir, tmp_path):
    run(f"query top_deviations --source {small_dir} --set k=2 --output {tmp_path}/top")
    run(
        f"query compact_price_periods --source {small_dir} --set target={tmp_path}/periods"
    )
    assert spark.read.parquet(f"{tmp_path}/top").count() == 2
    assert "price_periods" in TableStore(spark, tmp_path / "periods")


def test_every_plan_is_listed_and_documented(run, capsys):
    run("plans")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_plans()
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in all_plans() if f"`{name}`" not in readme] == []


def test_rejects_unknown_plan(run, small_dir):
    with pytest.raises(SystemExit, match="no plan"):
        run(f"query nonsense --source {small_dir}")
