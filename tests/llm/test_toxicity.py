"""Tests for toxicity scoring on held-out texts."""

from __future__ import annotations

import math
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from binderlake.llm import toxicity
from binderlake.llm.compression import make_compressed_size_fn
from binderlake.llm.queries import score_document_toxicity
from binderlake.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    collect_checked_rows,
    table,
)

# Harmless made-up words used as placeholders for insults.
INSULTS = ("wyzzock", "phlurb", "quixhump", "jorvath")
LABEL_SCHEMA = "doc_id long, toxic int"


def make_text(doc_id: int) -> str:
    return " ".join(
        [
            prose(doc_id, 80),
            *Random(doc_id).choices(INSULTS, k=2 * (doc_id % 5 == 0)),
            prose(-doc_id, 9),
        ]
    )


def test_flags_toxic_texts_but_not_edge_cases(spark):
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(300)] + make_edge_case_rows(
        1_001
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    labels += [
        (None, 1),
        (7, None),
        (0, 0),
        (9_999, 1),
        *((doc_id, 0) for doc_id, _ in make_edge_case_rows(1_001)),
    ]
    df = documents(spark, rows).withColumns({"score": lit("old"), "toxic": lit("old")})
    actual = collect_checked_rows(
        score_toxicity(
            df, train_toxicity(df, table(spark, LABEL_SCHEMA, labels), max_labelled=190)
        )
    )
    assert len(actual) == len(rows)
    assert sorted(row["doc_id"] for row in actual if row["score"] >= 0.7) == list(
        range(0, 300, 5)
    )
    assert all(0 <= row["score"] <= 1 for row in actual)


def make_order_sensitive_text(doc_id: int) -> str:
    """Generate a text with four words common to all texts, which signal toxicity only as an ordered phrase."""
    rng = Random(doc_id)
    words = prose(doc_id, 70).split()
    phrase = ["leave", "this", "village", "forever"]
    for part in [" ".join(phrase)] if doc_id % 5 == 0 else phrase:
        words.insert(rng.randrange(len(words)), part)
    return " ".join(words)


def reference_score(model: toxicity.ToxicityModel, text: str) -> float:
    words, dictionaries = text.split(), list(vars(model.dictionaries).values())
    toxic_size, benign_size = (
        make_compressed_size_fn(dictionary, thorough=True)
        for dictionary in dictionaries[:2]
    )
    ratios = [
        benign_size(f" {word} ".encode()) / max(toxic_size(f" {word} ".encode()), 1)
        for word in words
    ]
    toxic_size, benign_size = (
        make_compressed_size_fn(dictionary, thorough=True)
        for dictionary in dictionaries[2:]
    )
    windows = (
        f" {' '.join(words[start : start + 16])} ".encode()
        for start in range(0, max(len(words) - 4, bool(words)), 12)
    )
    savings = [benign_size(window) - toxic_size(window) for window in windows]
    counts = [
        sum(ratio >= threshold for ratio in ratios)
        for threshold in toxicity.WORD_RATIO_THRESHOLDS
    ]
    counts += [
        sum(saving >= threshold for saving in savings)
        for threshold in toxicity.WINDOW_SAVINGS_THRESHOLDS
    ]
    count_caps = (1, 2, max(len(words) / 100, 1), max(len(words) / 50, 2))
    return 1 / (
        1
        + math.exp(
            -model.weights
            @ [1, *(min(count / cap, 1) for count in counts for cap in count_caps)]
        )
    )


def test_learns_toxic_phrase_of_benign_words_and_matches_reference_scores(spark):
    rows = [(doc_id, make_order_sensitive_text(doc_id)) for doc_id in range(800)] + [
        (-1, ""),
        (-2, "leave"),
        (-3, make_text(0)),
    ]
    df = documents(spark, rows)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    model = train_toxicity(df, table(spark, LABEL_SCHEMA, labels))
    scores = {
        row["doc_id"]: row["score"]
        for row in collect_checked_rows(score_toxicity(df, model))
    }
    flagged_ids = {doc_id for doc_id in range(500, 800) if scores[doc_id] >= 0.7}
    assert len(flagged_ids ^ set(range(500, 800, 5))) <= 6
    for doc_id, text in rows[-40:]:
        assert scores[doc_id] == pytest.approx(reference_score(model, text))


def test_empty_training_set_predicts_non_toxic(spark):
    model = train_toxicity(documents(spark, []), table(spark, LABEL_SCHEMA, []))
    assert collect_checked_rows(score_toxicity(documents(spark, []), model)) == []
    assert [
        row["score"] < 0.5
        for row in collect_checked_rows(
            score_toxicity(documents(spark, [(0, make_text(0))]), model)
        )
    ] == [True]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    scored_rows = (
        score_document_toxicity(spark, sample_dir).filter("held_out").collect()
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 2 * false_negatives and false_positives <= 1
