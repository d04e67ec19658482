"""Tests for the scan, shuffle and memory costs of streaming jobs."""

from __future__ import annotations

import json
from contextlib import contextmanager
from functools import partial

import pytest

from binderlake.operators.joins import key_filter
from binderlake.streaming import daily, ingest, repricing, runner
from binderlake.streaming.tables import TOMBSTONE, SEQUENCE
from tests.support import (
    assert_same_rows,
    quote_row,
    rows_of,
    run_spec_sql,
    write_tables,
)
from tests.test_streaming import StreamHarness, sessions_with_counts

QUOTE_COUNT = 6_000


def write_feed_folder(folder, cards: int = 40) -> str:
    """Write a feed with one quote per minute, assigned to cards round-robin."""
    rows = [
        quote_row(i, i, 1.0 + i // 1_000, uuid=f"card {i % cards}")
        for i in range(QUOTE_COUNT)
    ]
    return write_tables(folder, quote_feed=rows)


@contextmanager
def tasks_run(spark, folder):
    """Capture task metrics using an event log in ``folder``. The yielded list is populated after the block exits."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    task_metrics = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield task_metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    task_metrics += (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )


def shuffled_rows(task_metrics: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


def rows_read(task_metrics: list[dict]) -> int:
    return sum(task["Input Metrics"]["Records Read"] for task in task_metrics)


def test_quote_jumps_shuffle_quotes_once(spark, tmp_path):
    folder = write_feed_folder(tmp_path)
    with tasks_run(spark, tmp_path) as task_metrics:
        jumps_df = repricing.stream_quote_jumps(spark, folder)
    assert QUOTE_COUNT <= shuffled_rows(task_metrics) < 1.2 * QUOTE_COUNT
    assert_same_rows(jumps_df, run_spec_sql(folder, "stream_quote_jumps"))


def test_detects_all_quote_jumps_for_hot_key(spark, tmp_path):
    folder = write_feed_folder(tmp_path, cards=1)
    assert_same_rows(
        repricing.stream_quote_jumps(spark, folder),
        run_spec_sql(folder, "stream_quote_jumps"),
    )


def test_sessions_shuffle_once_to_deduplicate_and_once_by_card(spark, tmp_path):
    folder = write_feed_folder(tmp_path)
    with tasks_run(spark, tmp_path) as task_metrics:
        sessions_df = repricing.stream_repricing_sessions(spark, folder)
    assert QUOTE_COUNT <= shuffled_rows(task_metrics) < 2.2 * QUOTE_COUNT
    assert_same_rows(sessions_df, run_spec_sql(folder, "stream_repricing_sessions"))


def test_batch_scans_quotes_and_stored_sessions_once(spark, tmp_path):
    # Synthetic quotes: one per card, then a batch with a hot key, duplicates and null fields.
    first_batch = [quote_row(i, 0, uuid=f"card {i}") for i in range(QUOTE_COUNT)]
    second_batch = [
        quote_row(QUOTE_COUNT + i, 20, uuid=f"card {i % 2 * i}")
        for i in range(QUOTE_COUNT)
    ]
    second_batch += [
        first_batch[0],
        second_batch[0],
        quote_row(-1, 20, uuid=None),
        quote_row(-2, 20, store=None),
    ]
    harness = StreamHarness(
        spark, tmp_path, "quote_feed", repricing.keep_repricing_sessions
    )
    harness.deliver(first_batch)
    with tasks_run(spark, tmp_path) as task_metrics:
        harness.deliver(second_batch)
    assert (
        2 * QUOTE_COUNT <= rows_read(task_metrics) < 3.2 * QUOTE_COUNT
    ), "The batch, the seen ids and the sessions, once each."
    expected = run_spec_sql(
        write_tables(tmp_path, quote_feed=first_batch + second_batch),
        "stream_repricing_sessions",
    )
    assert_same_rows(sessions_with_counts(harness.deliver([])), expected)


@pytest.mark.parametrize(
    ("max_keys", "scans"),
    [(100, 1), (1, 1), (0, 2)],
    ids=["few", "many cards", "many switches"],
)
def test_series_switch_reuses_stored_quote_scan(
    spark, tmp_path, monkeypatch, max_keys, scans
):
    def make_quote(
        quote_id: int, uuid: str | None, day: int, path: str = "retail.foil"
    ) -> dict:
        return quote_row(
            quote_id,
            quote_id,
            1.0 + quote_id,
            uuid=uuid,
            path=path,
            quote_date=f"2026-01-{day:02}",
        )

    monkeypatch.setattr(daily, "MAX_BROADCAST_KEYS", max_keys, raising=False)
    monkeypatch.setattr(daily, "key_filter", partial(key_filter, max_keys=max_keys))
    # Ten days of foil quotes, then a series switch, a duplicated correction, a late duplicate and invalid quotes.
    first_batch = [
        make_quote(i, f"card {i // 10}", i % 10 + 1) for i in range(QUOTE_COUNT)
    ]
    second_batch = [
        make_quote(QUOTE_COUNT, "card 0", 9, "retail.normal"),
        *[make_quote(QUOTE_COUNT + 1, "card 99", 5)] * 2,
        first_batch[57],
    ]
    second_batch += [
        make_quote(QUOTE_COUNT + 2, None, 1),
        make_quote(QUOTE_COUNT + 3, "card 7", 32),
    ]
    harness = StreamHarness(spark, tmp_path, "quote_feed", daily.keep_daily_prices)
    harness.deliver(first_batch)
    with tasks_run(spark, tmp_path) as task_metrics:
        store = harness.deliver(second_batch)
    assert QUOTE_COUNT <= rows_read(task_metrics) < (scans + 0.2) * QUOTE_COUNT
    change_counts_df = (
        daily.DAILY_PRICES.changes(store)
        .filter(f"{SEQUENCE} = 2")
        .groupBy("uuid", TOMBSTONE)
        .count()
    )
    assert rows_of(change_counts_df) == [
        ("card 0", False, 1),
        ("card 0", True, 9),
        ("card 5", False, 1),
        ("card 99", False, 1),
    ]
    expected = run_spec_sql(
        write_tables(tmp_path, quote_feed=first_batch + second_batch),
        "stream_daily_prices",
    )
    assert_same_rows(daily.DAILY_PRICES.read(harness.deliver([])), expected)


def test_replay_writes_input_files_without_sort_buffer(spark, tmp_path):
    def start_passthrough_stream(quotes_df, target):
        return runner.start_stream(
            quotes_df, target, lambda batch: {ingest.SEEN_QUOTES: batch.rows}
        )

    with tasks_run(spark, tmp_path) as task_metrics:
        store = runner.replay(
            spark, write_feed_folder(tmp_path), "quote_feed", start_passthrough_stream
        )
    (copy_task,) = (
        task
        for task in task_metrics
        if task["Output Metrics"]["Records Written"] == QUOTE_COUNT
    )
    assert copy_task["Peak Execution Memory"] == 0
    assert ingest.SEEN_QUOTES.read(store).count() == QUOTE_COUNT


def test_large_batch_increases_parallelism_and_preserves_session_conf(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "_TASK_FILE_BYTES", 8_000)
    monkeypatch.setitem(runner._DELIVERY_FORMAT, "parquet.block.size", 4_000)
    session = spark.newSession()
    folder = write_feed_folder(tmp_path)
    original_conf = session.conf.getAll
    with tasks_run(spark, tmp_path) as task_metrics:
        activity_df = ingest.stream_store_activity(session, folder)
    assert (
        0
        < max(
            shuffled_rows([task])
            for task in task_metrics
            if task["Peak Execution Memory"]
        )
        < QUOTE_COUNT / 4
    )
    assert session.conf.getAll == original_conf
    assert_same_rows(activity_df, run_spec_sql(folder, "stream_store_activity"))
