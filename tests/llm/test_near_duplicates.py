"""Tests for near-duplicate grouping against an all-pairs comparison, and for sketch similarity estimates."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from binderlake.llm import near_duplicates
from binderlake.llm.arrays import mix64
from binderlake.llm.near_duplicates import group_near_duplicates
from binderlake.llm.sketches import Banding, compute_sketches
from binderlake.operators import joins
from tests.llm.corpora import (
    documents,
    edited,
    make_edge_case_rows,
    prose,
    collect_checked_rows,
)


def groups_by_brute_force(rows: list[tuple], width: int) -> dict[tuple, tuple]:
    def extract_shingles(text: str | None) -> set:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingles = {row: extract_shingles(row[1]) for row in rows}
    groups = {row: {row} for row in rows}
    for left, right in combinations(
        [row for row in shingles if shingles[row] and row[0] is not None], 2
    ):
        intersection_size = len(shingles[left] & shingles[right])
        if 100 * intersection_size >= 80 * (
            len(shingles[left]) + len(shingles[right]) - intersection_size
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return {
        row: (len(shingles[row]), min(doc_id for doc_id, _ in groups[row]))
        for row in rows
    }


def test_groups_match_brute_force(spark):
    original = prose(1, 120)
    passage = prose(2, 40)
    source_words = prose(3, 400).split()
    distinct_words = [f"w{i}" for i in range(14)]
    texts = [
        *(edited(original, seed, seed % 7) for seed in range(90)),
        *(" ".join(source_words[start : start + 100]) for start in range(0, 200, 8)),
        *(f"{passage} {prose(seed, seed % 9 + 1)}" for seed in range(40)),
        *(" ".join(distinct_words[:length]) for length in (7, 8, 10, 14)),
        *(
            "One two",
            "ONE\ttwo\n",
            "one two three",
            "É",
            "é",
            "a\N{NO-BREAK SPACE}b",
            "a b",
            "a a a a a",
            "a a a a",
        ),
    ]
    rows = [
        *zip(range(500, 0, -3), texts),
        *make_edge_case_rows(1_000),
        (2_000, None),
        (2_001, ""),
    ]
    expected = groups_by_brute_force(rows, 4)
    conflicting_df = documents(spark, rows).withColumn("kept", lit("old"))
    actual = collect_checked_rows(
        group_near_duplicates(conflicting_df, shingle_words=4, first_wave=4)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["n_shingles"], row["component_id"]) == expected[
            row["doc_id"], row["text"]
        ]
        assert row["kept"] == (row["doc_id"] == row["component_id"])


def test_empty_input_returns_no_rows(spark):
    assert collect_checked_rows(group_near_duplicates(documents(spark, []))) == []


def test_skewed_group_is_salted_above_broadcast_limit(spark, monkeypatch):
    salted_columns = set()
    original_hot_keys = joins.hot_keys

    def spy_hot_keys(df, on):
        if hot_keys := original_hot_keys(df, on):
            salted_columns.update(on)
        return hot_keys

    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 100)
    monkeypatch.setattr(joins, "hot_keys", spy_hot_keys)
    original = prose(1, 60)
    texts = [original] * 150 + [f"{original} end{i}" for i in range(250)]
    texts += [edited(original, seed, 2 + seed % 2) for seed in range(30)]
    rows = [*zip(range(900, 0, -2), texts), *make_edge_case_rows(1_000)]
    expected = groups_by_brute_force(rows, 4)
    actual = collect_checked_rows(
        group_near_duplicates(documents(spark, rows), shingle_words=4)
    )
    assert salted_columns == {"digest", "band", "node", "shingle", "component"}
    assert len(actual) == len(rows)
    assert {
        (row["doc_id"], row["text"]): (row["n_shingles"], row["component_id"])
        for row in actual
    } == expected


def test_longer_bands_reduce_candidate_pairs_for_templated_texts(spark, monkeypatch):
    rng = Random(0)
    template = prose(1, 150).split()
    pair_counts = []
    generate_pairs = near_duplicates._pairs_across_groups

    def spy_generate_pairs(candidates_df, *args):
        pair_counts.append(candidates_df.agg(F.sum("outsiders")).first()[0] or 0)
        return generate_pairs(candidates_df, *args)

    def fill_template() -> str:
        return " ".join(
            word if i % 6 else f"slot{i}-{rng.randrange(3)}"
            for i, word in enumerate(template, 1)
        )

    monkeypatch.setattr(near_duplicates, "_PAIRS_PER_BAND", 2)
    monkeypatch.setattr(near_duplicates, "_pairs_across_groups", spy_generate_pairs)
    texts = [fill_template() for _ in range(500)]
    rows = list(
        enumerate(
            texts
            + [re.sub(r"(slot\d+)-\d", r"\1-0", text, count=4) for text in texts[:30]]
        )
    )
    expected = groups_by_brute_force(rows, 4)
    actual = collect_checked_rows(
        group_near_duplicates(documents(spark, rows), shingle_words=4, first_wave=4)
    )
    assert {
        (row["doc_id"], row["text"]): (row["n_shingles"], row["component_id"])
        for row in actual
    } == expected
    assert sum(not row["kept"] for row in actual) >= 30
    assert pair_counts[-1] < len(rows) ** 2 / 4 and pair_counts[0] > 2 * len(rows) ** 2


@pytest.mark.parametrize("size", [1, 10, 1_000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    num_pairs, num_bins = 200, 128
    elements = np.arange(num_pairs * 6 * size, dtype=np.uint64).reshape(num_pairs, -1)
    sets = np.stack([elements[:, : 5 * size], elements[:, size:]], axis=1)
    sketches = compute_sketches(
        mix64(sets.ravel()), 5 * size * np.arange(2 * num_pairs + 1), num_bins
    )
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (sketches >> np.uint64(48) < 2 * num_bins).all()
    assert estimates.mean() == pytest.approx(4 / 6, abs=0.01)
    assert estimates.std() < 1.15 * (4 / 6 * 2 / 6 / num_bins) ** 0.5


@pytest.mark.parametrize("similarity", [0.2, 0.8, 0.95, 1])
def test_banding_meets_target_false_negative_rate(similarity):
    num_bands, rows_per_band = Banding.catching(similarity, 1e-7)
    assert (1 - similarity**rows_per_band) ** num_bands <= 1e-7
