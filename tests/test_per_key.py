"""Test that per-key operations use a single shuffle and produce partitions of bounded size."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from binderlake.operators import joins
from binderlake.operators.merging import deduplicate_daily_prices
from binderlake.operators.quotes import compute_daily_feed_prices
from tests.support import (
    assert_same_rows,
    make_dataframes,
    price_row,
    quote_row,
    rows_of,
)


def test_prices_and_quotes_shuffle_once_without_presorting(spark, capsys):
    tables = make_dataframes(
        spark,
        card_price=[price_row(f"card {i % 5}", i % 7, i) for i in range(70)],
        quote_feed=[quote_row(i, i, uuid=f"card {i % 5}") for i in range(70)],
    )
    for df in (
        deduplicate_daily_prices(tables["card_price"]),
        compute_daily_feed_prices(tables["quote_feed"]),
    ):
        df.explain()
        _, before_shuffle = capsys.readouterr().out.split("Exchange")
        assert "Sort" not in before_shuffle


def test_compute_per_key_bounds_partition_size_with_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "_MAX_TASK_ROWS", 1_000)
    df = spark.range(0, 20_000, 1, 10).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id % 500, 1)) AS name", "id % 3 AS day"
    )
    partitioned = joins.compute_per_key(df, ["name"], lambda part: part)
    assert max(rows_of(partitioned.groupBy(spark_partition_id()).count(), "count")) < (
        2_000,
    )
    counts = joins.compute_per_key(
        df, ["name"], lambda part: part.groupBy("name", "day").count()
    )
    assert_same_rows(counts, df.groupBy("name", "day").count())
