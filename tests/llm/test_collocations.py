"""Test collocation mining and frequency summaries against exact counts."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from binderlake.llm import collocations, frequent_keys
from binderlake.llm.arrays import mix64
from binderlake.llm.collocations import mine_collocations, top_collocations
from binderlake.llm.frequent_keys import (
    KeySpace,
    FrequencySummary,
    merged,
    find_candidate_keys,
)
from tests.llm.corpora import make_edge_case_rows, table
from tests.support import rows_of

SCHEMA = "lang string, text string"


def reference_ranking(
    rows: list[tuple], min_count: int, top_k: int, covered_percent: int = 100
) -> list[tuple]:
    """Compute the expected ``lang, rank, phrase, a, l, r, n, score`` rows from ``lang, text`` rows."""
    counts_by_lang, ranking = {}, []
    for lang, text in rows:
        lang_counts = counts_by_lang.setdefault(
            "und" if lang is None else lang, Counter()
        )
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", segment)
            lang_counts[()] += len(words)
            lang_counts.update(
                tuple(words[i : i + size])
                for size in range(1, 6)
                for i in range(len(words) - size + 1)
            )
    for lang, freq in sorted(counts_by_lang.items()):
        candidates = [
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        ]
        covered = {
            ngram[start:end]
            for ngram in candidates
            for start in range(len(ngram))
            for end in range(start + 2, len(ngram) + (start > 0))
            if 100 * freq[ngram] >= covered_percent * freq[ngram[start:end]]
        }
        scored = []
        for phrase in set(candidates) - covered:
            splits = (
                (k, freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            )
            numerator = 1000 * freq[phrase] * freq[()]
            score, _, *split_counts = min(
                (numerator // (left * right), k, left, right)
                for k, left, right in splits
            )
            scored.append((-score, -freq[phrase], b" ".join(phrase), *split_counts))
        for rank, (score, neg_count, phrase, *split_counts) in enumerate(
            sorted(scored)[:top_k], 1
        ):
            ranking.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    *split_counts,
                    freq[()],
                    -score,
                )
            )
    return ranking


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = Random(0)
    words = [
        *"a b c d e f g h".split(),
        "É",
        "é",
        "A",
        "漢",
        "￿",
        "😀",
        "x y",
        "New York",
        "new york city",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
    ]
    texts = (
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(length))
        for length in range(180)
    )
    rows = [(rng.choice(["en", "en", "de", "und", "", None]), text) for text in texts]
    rows += [
        ("en", "la " * 3_000),
        *[("fr", "Un deux trois quatre cinq six")] * 5,
        ("es", "una sola vez"),
    ]
    return rows + [("odd", text) for _, text in make_edge_case_rows(0)]


@pytest.mark.parametrize("covered_percent", [100, 40])
def test_ranking_matches_reference(spark, corpus, covered_percent):
    collocations_df = mine_collocations(
        table(spark, SCHEMA, corpus), min_count=5, covered_percent=covered_percent
    )
    assert rows_of(top_collocations(collocations_df, 150)) == reference_ranking(
        corpus, 5, 150, covered_percent
    )


def test_large_corpus_code_paths_match_reference(spark, corpus, monkeypatch):
    for name, limit in {
        "MAX_BROADCAST_KEYS": 0,
        "_COUNTED_BYTES": 20_000,
        "_RANKED_PHRASES": 30,
    }.items():
        monkeypatch.setattr(collocations, name, limit)
    monkeypatch.setattr(frequent_keys, "_FAN_OUT_BITS", 2)
    monkeypatch.setattr(frequent_keys, "_KEYS_AT_A_TIME", 500)
    collocations_df = mine_collocations(
        table(spark, SCHEMA, corpus, partitions=4), min_count=12
    )
    assert rows_of(top_collocations(collocations_df, 10)) == reference_ranking(
        corpus, 12, 10
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    counts = {"": 10**15 + 37, "p": 10**13 + 1, "q": 3 * 10**12 + 7, "p q": 10**12 + 3}
    counts_df = table(
        spark,
        "lang string, phrase string, f long",
        [("en", *entry) for entry in counts.items()],
    )
    monkeypatch.setattr(
        collocations,
        "frequent_phrases",
        lambda *_: counts_df.selectExpr("lang", "phrase", "f AS count"),
    )
    total_words, left, right, phrase_count = counts.values()
    assert rows_of(mine_collocations(counts_df)) == [
        (
            "en",
            "p q",
            phrase_count,
            left,
            right,
            total_words,
            1000 * phrase_count * total_words // (left * right),
        )
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", ".,")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert top_collocations(
        mine_collocations(table(spark, SCHEMA, rows), min_count=1), 10
    ).isEmpty()


@given(
    st.lists(st.lists(st.integers(0, 30), min_size=1), min_size=1), st.integers(1, 12)
)
def test_merged_summary_undercount_is_within_error_bound(streams, capacity):
    summaries = [
        FrequencySummary(*np.unique(stream, return_counts=True)) for stream in streams
    ]
    partial_merges = [
        merged(half, capacity) for half in (summaries[::2], summaries[1::2]) if half
    ]
    summary = merged(partial_merges, capacity)
    true_counts = Counter(sum(streams, []))
    estimated_counts = Counter(dict(zip(summary.keys, summary.counts)))
    assert len(
        estimated_counts
    ) <= capacity and summary.error <= true_counts.total() / (capacity + 1)
    assert all(
        count - summary.error <= estimated_counts[key] <= count
        for key, count in true_counts.items()
    )


def test_candidates_include_all_frequent_keys_and_exclude_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(frequent_keys, "_KEYS_AT_A_TIME", 300)
    items = np.random.default_rng(0).zipf(1.2, 60_000)
    key_space = KeySpace(partition_bits=2)
    items_df = table(
        spark, "item long", [(item,) for item in items.tolist()], partitions=3
    ).select("item")
    candidates_df = find_candidate_keys(
        items_df,
        lambda batch: [mix64(batch["item"].to_numpy().view(np.uint64))],
        key_space,
        40,
    )
    counts = Counter(key_space.keys(mix64(items.view(np.uint64))).tolist())
    candidate_keys = {key for (key,) in rows_of(candidates_df)}
    assert {key for key, count in counts.items() if count >= 40} <= candidate_keys
    assert min(counts[key] for key in candidate_keys) >= 20


def test_task_count_scales_with_key_partitions_in_single_shuffle(spark, capsys):
    candidates_df = find_candidate_keys(
        spark.range(10), lambda _: [], KeySpace(partition_bits=10), 40
    )
    candidates_df.explain()
    assert re.findall(r"Exchange .*, (\d+)\), ", capsys.readouterr().out) == ["257"]
