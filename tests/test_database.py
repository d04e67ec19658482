"""Tests for the JDBC target using the embedded Derby database bundled with Spark. No server is required."""

from __future__ import annotations

from threading import Lock
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from binderlake.cli import main
from binderlake.plans.dashboard.charts import price_by_characteristic
from binderlake.plans.warehouse.append import append_in_batches, append_price_batches
from binderlake.schemas import WAREHOUSE_TABLES
from binderlake.sources.database import Database
from binderlake.sources.shares import deal_evenly
from binderlake.sources.store import TableStore
from binderlake.sources.tables import append_table, open_tables, read_table
from tests.support import (
    assert_same_rows,
    make_dataframes,
    price_row,
    rows_of,
    run_spec_sql,
)

# Dummy test credentials. The in-memory database accepts any user and password.
USER, PASSWORD = "app", "made-up"


@pytest.fixture
def url() -> str:
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture
def database(spark, url) -> Database:
    return Database(spark, url, USER, PASSWORD)


def test_missing_settings_fail_before_connecting(spark, monkeypatch, url):
    monkeypatch.setenv("BINDERLAKE_JDBC_URL", url)
    with pytest.raises(ValueError, match="Missing settings: user, password"):
        Database.from_settings(spark)


def test_warehouse_round_trips_and_failed_replace_rolls_back(
    spark, database, small_dir
):
    tables = open_tables(spark, small_dir)
    tables = {name: tables[name] for name in WAREHOUSE_TABLES}
    database.replace_warehouse(tables)
    assert database.replace_warehouse(tables) == {
        name: df.count() for name, df in tables.items()
    }
    with pytest.raises(Py4JJavaError, match="foreign key"):
        database.replace_warehouse(tables | {"card": tables["card"].limit(1)})

    for name, df in tables.items():
        assert database[name].dtypes == df.dtypes
        assert_same_rows(database[name], df)
    assert_same_rows(
        price_by_characteristic(spark, database),
        run_spec_sql(small_dir, "price_by_characteristic"),
    )
    count_df = read_table(spark, database, query="SELECT COUNT(*) AS cards FROM card")
    assert rows_of(count_df) == [(tables["card"].count(),)]
    assert database.query(
        "SELECT tablename FROM sys.systables WHERE tablename LIKE 'STAGING%'"
    ).isEmpty()


def test_daily_run_loads_database(
    spark, database, url, small_dir, tmp_path, monkeypatch
):
    for setting, value in {"URL": url, "USER": USER, "PASSWORD": PASSWORD}.items():
        monkeypatch.setenv(f"BINDERLAKE_JDBC_{setting}", value)
    dump_args = f"--catalog {small_dir}/catalog_files.parquet --prices {small_dir}/price_files.parquet"
    main(f"daily {dump_args} --warehouse database --target {tmp_path}".split())
    assert_same_rows(database["card_price"], run_spec_sql(small_dir, "accepted_prices"))
    assert_same_rows(
        TableStore(spark, tmp_path)["price_volatility_by_color"],
        run_spec_sql(small_dir, "daily_run"),
    )
    assert "broken_rules" in database["rejected_cards"].columns


def test_arbitrary_card_ids_round_trip(spark, database):
    tables = make_dataframes(
        spark,
        card_price=[
            price_row(card_id, 0, 1) for card_id in ("", "0", "1", "9z", "Z", "f", "é")
        ],
    )
    assert append_table(tables["card_price"], database, "card_price") == 7
    assert_same_rows(database["card_price"], tables["card_price"])


@pytest.mark.parametrize("split_by", ["date", "amount"])
def test_range_partitioned_read_returns_all_rows(spark, url, split_by):
    database = Database(spark, url, USER, PASSWORD, numPartitions="4")
    prices_df = make_dataframes(
        spark, card_price=[price_row("a", day, day) for day in range(20)] * 2
    )["card_price"]
    append_table(prices_df, database, "card_price")
    sql = 'SELECT "date", NULLIF(CAST("price" AS INT), 7) AS "amount" FROM card_price'

    partitioned_df = read_table(spark, database, query=sql, split_by=split_by)
    assert partitioned_df.selectExpr("spark_partition_id()").distinct().count() == 4
    assert partitioned_df.count() == 40
    assert_same_rows(partitioned_df, database.query(sql))
    assert database.query(f"{sql} WHERE 1 = 0", split_by).isEmpty()


def test_batches_are_appended_exactly_once_across_restart(spark, database, small_dir):
    assert_same_rows(
        append_price_batches(spark, small_dir, database),
        run_spec_sql(small_dir, "append_price_batches"),
    )


@pytest.fixture
def repeated_tasks(monkeypatch):
    """Simulate write tasks being retried after they commit: all are retried once, and some twice."""
    original_send, send_lock = Database._send, Lock()

    def select_partition_subset(df, num_partitions):
        return deal_evenly(df, num_partitions).filter(spark_partition_id() < 5)

    def send_with_task_retries(database, df, table, batch_size):
        with send_lock, monkeypatch.context() as patch:
            original_send(database, df, table, batch_size)
            original_send(database, df.repartition(3), table, batch_size)
            patch.setattr(
                "binderlake.sources.database.deal_evenly", select_partition_subset
            )
            original_send(database, df, table, batch_size)

    monkeypatch.setattr(Database, "_send", send_with_task_retries)


def test_append_is_idempotent_under_task_retries(
    spark, database, tmp_path, repeated_tasks
):
    prices_df = make_dataframes(
        spark, card_price=[price_row("a", day, 1) for day in range(30)] * 3
    )["card_price"]
    assert append_table(prices_df, database, "card_price") == 90
    for _ in range(2):
        append_in_batches(prices_df, database, "card_price", tmp_path)
    assert_same_rows(database["card_price"], prices_df.union(prices_df))


def test_replace_is_idempotent_under_task_retries(
    spark, database, small_dir, repeated_tasks
):
    tables = open_tables(spark, small_dir)
    assert database.replace_warehouse(tables) == {
        name: tables[name].count() for name in WAREHOUSE_TABLES
    }
    for name in WAREHOUSE_TABLES:
        assert_same_rows(database[name], tables[name])
