"""Test that skewed tables are partitioned evenly across database connections without dropping or duplicating rows."""

from __future__ import annotations

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from binderlake.sources import shares
from binderlake.sources.database import embedded_database
from binderlake.sources.shares import deal_evenly, range_conditions
from binderlake.sources.tables import append_table, read_table
from tests.support import assert_same_rows, rows_of

VALUES = [None, 0, 1, 2]


@pytest.fixture(scope="module")
def prices(spark):
    """Build prices where one card has half the rows. Other IDs share a prefix and have quotes and trailing spaces."""
    return spark.range(6_000).selectExpr(
        """IF(id % 2 = 0, 'hot', concat("o'é\\\\", id % 700, repeat(' ', int(id % 3)))) AS card_id""",
        "CAST(IF(id = 0, 999999, id % 50) AS decimal(8,2)) AS price",
        "date_add(DATE'2020-01-01', int(id % 365)) AS date",
        "'SET' AS printings",
    )


@pytest.fixture(scope="module")
def database(spark, prices):
    with embedded_database(spark) as database:
        append_table(prices, database, "card_price")
        yield database


def task_sizes(df) -> list[int]:
    partition_ids = df.select(spark_partition_id().alias("task"))
    return [size for _, size in rows_of(partition_ids.groupBy("task").count())]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.tuples(st.sampled_from(VALUES), st.sampled_from(VALUES))),
    st.integers(1, 9),
)
def test_each_row_matches_exactly_one_range_predicate(sample, num_partitions):
    sorted_sample = sorted(
        sample, key=lambda row: [(value is None, value) for value in row]
    )
    literals = [
        tuple(None if value is None else str(value) for value in row)
        for row in sorted_sample
    ]
    predicates = range_conditions(["a", "b"], literals, num_partitions)
    match_count = " + ".join(f"({predicate})::int" for predicate in predicates)
    values = "unnest([NULL, -1, 0, 1, 2, 3])"
    assert len(predicates) <= num_partitions
    assert duckdb.sql(
        f"SELECT DISTINCT {match_count} FROM {values} x(a), {values} y(b)"
    ).fetchall() == [(1,)]


def test_table_partitions_are_balanced_with_hot_key(database, prices):
    assert_same_rows(database["card_price"], prices)
    sizes = task_sizes(database["card_price"])
    assert len(sizes) == 4 and max(sizes) < 2_300


@pytest.mark.parametrize(
    "split_by",
    ["price", ["card_id", "date"], ["unless_hot", "noon"], ["is_hot", "ratio"]],
)
def test_query_partitions_are_balanced_with_outliers_hot_keys_and_nulls(
    spark, database, split_by
):
    sql = """SELECT "card_id", "date", "price", NULLIF("card_id", 'hot') AS "unless_hot", "card_id" = 'hot' AS "is_hot",
             TIMESTAMP("date", '12:00:00') AS "noon", CAST("price" AS DOUBLE) / -7 AS "ratio" FROM card_price"""
    partitioned = read_table(spark, database, query=sql, split_by=split_by)
    assert_same_rows(partitioned, database.query(sql))
    assert max(task_sizes(partitioned)) < 2_400


def test_sample_size_is_bounded(database, monkeypatch):
    sizes = []
    monkeypatch.setattr(
        "binderlake.sources.database.range_conditions",
        lambda _, sample, __: sizes.append(len(sample)),
    )
    database.query("SELECT * FROM card_price", "card_id")
    assert 280 < sizes[0] < 520


def test_duplicates_are_partitioned_evenly_and_deterministically(spark, monkeypatch):
    monkeypatch.setattr(shares, "_COPIES_AT_A_TIME", 100)
    df = spark.range(4_003).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS row", "'x' AS copies", "0 AS turn"
    )
    partitioned = deal_evenly(df, 8)
    assert_same_rows(partitioned, df)
    assert len(task_sizes(partitioned)) == 8 and max(task_sizes(partitioned)) < 560
    reordered = deal_evenly(df.orderBy(desc("row")).repartition(3), 8)
    assert_same_rows(
        *(
            result.withColumn("task", spark_partition_id())
            for result in (partitioned, reordered)
        )
    )
    assert deal_evenly(df.limit(0), 8).isEmpty()
