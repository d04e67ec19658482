"""Tests for the output of write jobs, including failure recovery and idempotent reruns."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest
from binderlake.plans.dashboard.publish import run_daily_pipeline
from binderlake.plans.warehouse.append import (
    AppendProgress,
    append_in_batches,
    append_price_batches,
)
from binderlake.plans.warehouse.staging import stage_load
from binderlake.schemas import WAREHOUSE_TABLES
from binderlake.sources.dumps import read_documents
from binderlake.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    make_dataframes,
    normal_prices,
    price_row,
    rows_of,
)

DAY = "2026-01-05"
PRINTINGS = [
    {
        "name": "Sound",
        "uuid": "sound",
        "printings": ["A", "B"],
        "convertedManaCost": 2.5,
    },
    {"name": "Unpriced first", "uuid": "unpriced"},
    {"name": "Unpriced first", "uuid": "reprint"},
    {"name": "No real day", "uuid": "undated"},
    {"name": "Too strong", "uuid": "strong", "power": "2d6+1"},
    {"name": "Twin one", "uuid": "twin"},
    {"name": "Twin two", "uuid": "twin"},
]
PAYLOADS = {
    "sound": normal_prices({DAY: 1.5, "2026-01-06": 2_500_000}),
    "reprint": normal_prices({DAY: 1}),
    "undated": normal_prices({"n/a": 1, DAY: None}),
    "strong": normal_prices({DAY: 3}),
    "twin": normal_prices({DAY: 4}),
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture(scope="module")
def dumps(tmp_path_factory) -> list[str]:
    dump_dir = tmp_path_factory.mktemp("dumps")
    (dump_dir / "catalog.json").write_text(
        json.dumps({"data": {"A": {"cards": PRINTINGS}}})
    )
    (dump_dir / "prices.json").write_text(json.dumps({"data": PAYLOADS}))
    return [str(dump_dir / "catalog.json"), str(dump_dir / "prices.json")]


@pytest.fixture(scope="module")
def load(spark, dumps):
    return stage_load(*(read_documents(spark, dump_path) for dump_path in dumps))


def collect_tables(
    spark, target_dir, table_names=WAREHOUSE_TABLES
) -> dict[str, list[tuple]]:
    store = TableStore(spark, target_dir)
    return {name: rows_of(store[name]) for name in table_names}


def stop(*_, **__):
    raise SimulatedCrash


def test_daily_pipeline_is_idempotent(spark, awkward_dir, tmp_path):
    archive_paths = [
        f"{awkward_dir}/{dump}.parquet" for dump in ("catalog_files", "price_files")
    ]

    def run_and_collect() -> dict:
        store = run_daily_pipeline(
            spark,
            *archive_paths,
            str(tmp_path / "warehouse"),
            str(tmp_path / "dashboard"),
        )
        return {name: store[name].toArrow() for name in store.tables}

    first_run = run_and_collect()
    second_run = run_and_collect()
    assert len(first_run) == len(second_run) == 10
    for name, expected in first_run.items():
        assert_same_rows(second_run[name], expected)


def test_stage_load_deduplicates_series_by_card_id(load):
    assert rows_of(load.series, "card_id") == [
        ("sound",),
        ("strong",),
        ("twin",),
        ("undated",),
    ]


@pytest.mark.parametrize(
    ("batch_rows", "stop_after"), [(1, 3), (7, 1), (7, 0), (100, 1)]
)
def test_append_resumes_without_losing_or_duplicating_rows(
    spark, tmp_path, batch_rows, stop_after
):
    rows_with_duplicates = [price_row("same", 0, 1)] * 15 + [price_row("other", 1, 2)]
    source_df = make_dataframes(spark, card_price=rows_with_duplicates)[
        "card_price"
    ].coalesce(2)

    def run_append(**limits) -> AppendProgress:
        target = TableStore(spark, tmp_path / "target")
        return append_in_batches(
            source_df,
            target,
            "card_price",
            tmp_path / "work",
            batch_rows=batch_rows,
            **limits,
        )

    progress = run_append(max_batches=stop_after)
    assert (
        TableStore(spark, tmp_path / "target")["card_price"].count()
        == progress.rows
        <= batch_rows * stop_after
    )
    assert run_append().rows == run_append().rows == 16
    stored_df = TableStore(spark, tmp_path / "target")["card_price"]
    assert_same_rows(stored_df, source_df)
    assert (
        max(
            count
            for _, count in stored_df.groupBy("_metadata.file_path").count().collect()
        )
        <= batch_rows
    )


def test_append_job_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    source = make_dataframes(
        spark, card_price=[price_row("same", 0, 1)] * 5 + [price_row("other", 1, 2)]
    )
    original_publish = TableStore.publish

    def publish_once_then_crash(store, tables, **metadata):
        return (
            stop()
            if store.root == str(tmp_path) and store.notes
            else original_publish(store, tables, **metadata)
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(TableStore, "publish", publish_once_then_crash)
        append_price_batches(spark, source, str(tmp_path))
    assert 0 < TableStore(spark, tmp_path)["card_price"].count() < 6
    for _ in range(2):
        append_price_batches(spark, source, str(tmp_path))
        assert_same_rows(
            TableStore(spark, tmp_path)["card_price"], source["card_price"]
        )
