"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import size

from binderlake.sources.dumps import stream_documents
from binderlake.sources.store import TableStore
from binderlake.sources.tables import read_table
from binderlake.streaming import daily, dumps, ingest, prices, repricing, tables
from binderlake.streaming.runner import stream_table
from tests.support import MIDNIGHT, arrow_table, normal_prices, quote_row, rows_of


class StreamHarness:
    """Feeds batches of rows to a streaming job, restarting the job for each batch."""

    def __init__(self, spark, base_dir: Path, table: str, job):
        self._spark = spark
        self._table = table
        self._job = job
        self._inbox = base_dir / "inbox"
        self._target = str(base_dir / "target")
        self._inbox.mkdir()

    def deliver(self, rows: list[dict]) -> TableStore:
        pq.write_table(
            arrow_table(self._table, rows),
            self._inbox / f"{len(list(self._inbox.iterdir()))}.parquet",
        )
        self._job(
            stream_table(self._spark, self._inbox, self._table), self._target
        ).awaitTermination()
        return TableStore(self._spark, self._target)


def sessions_with_counts(store):
    return repricing.SESSIONS.read(store).withColumn("stores", size("stores"))


# (job, input table, result reader, name of the SQL spec defining the expected result)
JOBS = [
    (
        dumps.keep_first_printings,
        "catalog_files",
        dumps.FIRST_PRINTINGS.read,
        "stream_catalog_files",
    ),
    (
        dumps.keep_current_prices,
        "price_files",
        dumps.CURRENT_PRICES.read,
        "stream_price_files",
    ),
    (
        prices.keep_latest_prices,
        "card_price",
        prices.LATEST_PRICES.read,
        "stream_latest_price",
    ),
    (
        prices.keep_weekly_volatility,
        "card_price",
        prices.WEEKLY_VOLATILITY.read,
        "stream_weekly_volatility",
    ),
    (ingest.keep_quotes, "quote_feed", ingest.stored_quotes, "judged_quotes"),
    (
        ingest.keep_store_activity,
        "quote_feed",
        ingest.STORE_ACTIVITY.read,
        "stream_store_activity",
    ),
    (
        daily.keep_daily_prices,
        "quote_feed",
        daily.DAILY_PRICES.read,
        "stream_daily_prices",
    ),
    (
        repricing.keep_quote_jumps,
        "quote_feed",
        repricing.QUOTE_JUMPS.read,
        "stream_quote_jumps",
    ),
    (
        repricing.keep_repricing_sessions,
        "quote_feed",
        sessions_with_counts,
        "stream_repricing_sessions",
    ),
]


def test_series_switch_updates_and_retracts_earlier_daily_prices(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "quote_feed", daily.keep_daily_prices)

    def ingest_and_read_prices(*quotes: dict) -> list[tuple]:
        rows = rows_of(
            daily.DAILY_PRICES.read(harness.deliver(list(quotes))),
            "date",
            "is_foil_price",
            "price",
        )
        return [(price_date.day, is_foil, price) for price_date, is_foil, price in rows]

    foil_quotes = [
        quote_row(1, 0, 4.0, path="retail.foil"),
        quote_row(2, 0, 8.0, path="retail.foil", store="manapool"),
    ]
    assert ingest_and_read_prices(*foil_quotes) == [(5, True, 6)]
    assert ingest_and_read_prices(
        quote_row(3, 1, 9.0, path="foil.normal", quote_date="2026-01-06")
    ) == [(5, True, 8), (6, True, 9)]
    assert ingest_and_read_prices(quote_row(4, 2, 1.0, quote_date="2026-01-07")) == [
        (7, False, 1)
    ]


def test_late_quote_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "quote_feed", repricing.keep_repricing_sessions
    )
    assert (
        repricing.SESSIONS.read(
            harness.deliver([quote_row(1, 0), quote_row(2, 60, 3.0)])
        ).count()
        == 2
    )
    merged_df = sessions_with_counts(
        harness.deliver([quote_row(3, 30, store="manapool"), quote_row(1, 0)])
    )
    assert rows_of(merged_df) == [
        ("u", MIDNIGHT, MIDNIGHT + timedelta(hours=1), 3, 2, 1.0, 3.0)
    ]


@pytest.mark.parametrize(
    "job",
    [
        daily.keep_daily_prices,
        repricing.keep_quote_jumps,
        repricing.keep_repricing_sessions,
    ],
)
def test_batch_reads_state_only_for_affected_cards(spark, tmp_path, monkeypatch, job):
    harness = StreamHarness(spark, tmp_path, "quote_feed", job)
    original_read = tables.LiveTable.read
    keys_read = set()
    harness.deliver(
        [
            quote_row(i, 10, uuid=uuid, path="retail.foil")
            for i, uuid in enumerate("tuv")
        ]
    )

    def read_and_record_keys(table, store, only=None):
        if "uuid" in table.schema:
            keys_read.update(rows_of(only(table.changes(store)), "uuid"))
        return original_read(table, store, only)

    monkeypatch.setattr(tables.LiveTable, "read", read_and_record_keys)
    harness.deliver([quote_row(9, 20, quoted_at=MIDNIGHT - timedelta(6))])
    assert keys_read == {("u",)}


def test_out_of_order_json_file_does_not_restore_deleted_price(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 2)
    input_dir = tmp_path / "inbox"
    target_dir = str(tmp_path / "target")
    input_dir.mkdir()

    def ingest_and_read_prices(file_id: int, payload: object) -> list[tuple]:
        (input_dir / f"prices_{file_id}.json").write_text(
            json.dumps({"data": {"u": payload}})
        )
        dumps.keep_current_prices(
            stream_documents(spark, input_dir), target_dir
        ).awaitTermination()
        return rows_of(
            dumps.CURRENT_PRICES.read(TableStore(spark, target_dir)), "price"
        )

    assert ingest_and_read_prices(1, normal_prices({"2026-01-05": 1.5})) == [
        (Decimal("1.50"),)
    ]
    assert ingest_and_read_prices(10, None) == []
    assert ingest_and_read_prices(9, normal_prices({"2026-01-05": 2})) == []


def test_parts_are_compacted_as_batches_accumulate(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 3)
    table = tables.LiveTable("counters", "name bigint, batch int", key=("name",))
    store = TableStore(spark, tmp_path)
    part_counts = []
    for batch_id in range(10):
        changes_df = spark.range(10 - batch_id).selectExpr(
            "id AS name", f"{batch_id} AS batch"
        )
        store.publish({table.name: table.write(store, changes_df)})
        part_counts.append(len(store.tables[table.name].parts))
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert rows_of(table.read(store)) == [(name, 9 - name) for name in range(10)]
