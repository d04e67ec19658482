"""Tests for substring deduplication against a brute-force window index, and for the underlying k-way merge."""

from __future__ import annotations

import re
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from binderlake.llm import anchors, relays, repeats, sorted_runs
from tests.llm.corpora import (
    documents,
    edited,
    make_edge_case_rows,
    prose,
    collect_checked_rows,
)


def spans_by_brute_force(rows: list[tuple], window: int) -> dict[tuple, list[dict]]:
    def extract_windows(text: str | None) -> list[bytes]:
        content = (text or "").encode()
        return [
            content[start : start + window]
            for start in range(len(content) - window + 1)
        ]

    min_doc_ids: dict[bytes, int] = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(extract_windows(text), doc_id)
    spans = {}
    for doc_id, text in rows:
        duplicate_mask = bytearray(len((text or "").encode()))
        for start, content in enumerate(extract_windows(text)):
            if doc_id is not None and min_doc_ids[content] < doc_id:
                duplicate_mask[start : start + window] = b"x" * window
        spans[doc_id, text] = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
    return spans


def make_overlapping_corpus() -> list[tuple]:
    """Build a corpus of periodic texts and texts sharing substrings of lengths around the window size."""
    rng, source = Random(0), prose(0, 400)
    texts = [edited(source, seed, 25) for seed in range(6)]
    for seed in range(60):
        starts = (rng.randrange(300) for _ in range(4))
        texts.append(
            prose(seed, 3).join(
                source[start : start + rng.randrange(10, 90)] for start in starts
            )
        )
    texts += [
        "".join(rng.choices(("ab", "ab", "a\x00", "é", "ê"), (40, 40, 1, 1, 1), k=150))
        for _ in range(12)
    ]
    texts += ["é" * 24 + "è", "é" * 25, "é" * 40, "\x00" * 49, "\x00" * 50, "\x00" * 51]
    doc_ids = rng.sample(
        [-(2**63), 2**63 - 1, *range(-40, len(texts) - 42)], len(texts)
    )
    return [
        *zip(doc_ids, texts),
        *make_edge_case_rows(100),
        (200, prose("long", 30_000)[1:]),
        (201, "ba" * 20_000),
    ]


@pytest.mark.parametrize("targets", [1, 1_024, 1_025, 10**7])
def test_shuffle_route_respects_fan_out_limit(targets):
    route = relays.ShuffleRoute.to(targets)
    fan_outs = [
        route.addresses,
        *(width // next_width for width, next_width in pairwise(route.widths)),
    ]
    assert (
        route.widths[-1] == 1 and max(fan_outs) <= relays.FAN_OUT and len(fan_outs) <= 3
    )


@pytest.mark.parametrize(
    ("window", "crowded_above", "fan_out"),
    [(50, 1_000, 1_024), (50, 3, 1_024), (16, 5, 1_024), (50, 3, 4)],
)
def test_spans_match_brute_force(spark, monkeypatch, window, crowded_above, fan_out):
    monkeypatch.setattr(relays, "FAN_OUT", fan_out)
    monkeypatch.setattr(repeats, "_SUFFIXES_PER_TASK", 9_000)
    monkeypatch.setattr(anchors, "_PIECE_WINDOWS", 2_000)
    rows = make_overlapping_corpus()
    expected = spans_by_brute_force(rows, window)
    conflicting_df = documents(spark, rows, partitions=3).withColumn(
        "spans", lit("old")
    )
    actual = collect_checked_rows(
        repeats.remove_duplicate_substrings(conflicting_df, window, crowded_above)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row["spans"] == expected[row["doc_id"], row["text"]]
        offsets = [
            0,
            *(offset for span in row["spans"] for offset in span.values()),
            None,
        ]
        kept_segments = [
            (row["text"] or "").encode()[start:end]
            for start, end in zip(offsets[::2], offsets[1::2])
        ]
        assert row["kept_bytes"] == b"".join(kept_segments)
        assert row["kept_text"] == "".join(
            segment.decode(errors="ignore") for segment in kept_segments
        )


def test_sorting_oversized_suffix_data_in_batches_preserves_spans(spark, monkeypatch):
    batches, plan_next_batch = [], repeats._next_wave

    def spy_plan_next_batch(session, first_slot, num_suffixes, run_bytes, budget_bytes):
        batches.append(
            plan_next_batch(session, first_slot, num_suffixes, run_bytes, budget_bytes)
        )
        return batches[-1]

    monkeypatch.setattr(repeats, "_next_wave", spy_plan_next_batch)
    monkeypatch.setattr(repeats, "_MIN_WAVE_BYTES", 1)
    monkeypatch.setattr(repeats, "_WAVE_SHARE", 2)
    rows = [
        (doc_id, edited(prose(doc_id % 20, 300), doc_id, 25)) for doc_id in range(40)
    ]
    actual = collect_checked_rows(
        repeats.remove_duplicate_substrings(documents(spark, rows, partitions=3))
    )
    assert {
        (row["doc_id"], row["text"]): row["spans"] for row in actual
    } == spans_by_brute_force(rows, 50)
    assert len(batches) > 1 and [
        slot for slots, _ in batches for slot in slots
    ] == list(range(repeats._NUM_HASH_SLOTS))


def test_empty_suffix_batches_do_not_affect_spans(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_MIN_WAVE_BYTES", 1)
    rows = [(1, "a" * 3_000), (2, "a" * 60)]
    actual = collect_checked_rows(
        repeats.remove_duplicate_substrings(documents(spark, rows))
    )
    assert {
        (row["doc_id"], row["text"]): row["spans"] for row in actual
    } == spans_by_brute_force(rows, 50)


@pytest.mark.parametrize("text_bytes", [10**9, 10**10, 10**12])
def test_batch_fits_byte_budget_across_all_shuffle_levels(spark, text_bytes):
    slots, route = repeats._next_wave(
        spark, 0, text_bytes // 14, 5 * text_bytes, text_bytes
    )
    assert 0.5 < 5 * len(slots) / repeats._NUM_HASH_SLOTS * len(route.widths) <= 1


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_checked_rows(repeats.remove_duplicate_substrings(documents(spark, [])))
        == []
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.sampled_from([0, 1, 255])] * 4), min_size=1).map(
            sorted
        ),
        max_size=9,
    )
)
def test_loser_tree_merge_returns_sorted_rows_and_common_prefix_lengths(runs):
    rows = np.array([row for run in runs for row in run], np.uint8).reshape(-1, 4)
    encoded = sorted_runs.front_code(rows, np.cumsum([0, *map(len, runs)]))
    readers = [
        sorted_runs.read_run(*run, 4)
        for run in zip(*(column.to_pylist() for column in encoded))
    ]
    merged, prefix_lengths = sorted_runs.decode_run(
        sorted_runs.merge_runs(readers, 4), 4
    )
    assert merged.tolist() == sorted(rows.tolist())
    assert prefix_lengths.tolist() == sorted_runs.common_prefix_lengths(merged).tolist()
