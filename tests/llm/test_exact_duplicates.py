"""Tests for exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit, lower, trim, xxhash64

from binderlake.llm import exact_duplicates
from binderlake.llm.exact_duplicates import (
    HASH_TABLE_BYTES,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    collect_checked_rows,
)
from tests.support import sort_rows

COLUMNS = ("doc_id", "text", "keep_id", "group_size", "kept")


def reference_groups(rows: list[tuple]) -> list[tuple]:
    """Return the expected :data:`COLUMNS` values for ``(doc_id, text)`` rows."""
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    keep_ids = {
        text: max((i for i in ids if i is not None), default=None)
        for text, ids in ids_by_text.items()
    }
    return sort_rows(
        (
            doc_id,
            text,
            keep_ids[text or ""],
            len(ids_by_text[text or ""]),
            doc_id == keep_ids[text or ""],
        )
        for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = Random(0)
    texts = [prose(rng.randrange(400), 30) for _ in range(900)] + [
        "a third of all rows"
    ] * 700
    texts += ["Case", "case", "case ", "é", "é", "x" * 5_000 + "a", "x" * 5_000 + "b"]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(5_000),
        (None, "nobody's"),
        (None, "nobody's"),
        (-(2**63), "ab" * 40_000),
    ]


def collect_duplicate_groups(
    spark, rows: list[tuple], table_bytes: int = HASH_TABLE_BYTES
) -> list[tuple]:
    df = documents(spark, rows, partitions=3).withColumn("kept", lit("replaced"))
    return sort_rows(
        tuple(map(row.get, COLUMNS))
        for row in collect_checked_rows(group_exact_duplicates(df, table_bytes))
    )


def test_groups_match_reference(spark, corpus):
    assert collect_duplicate_groups(spark, corpus) == reference_groups(corpus)


def test_overflowing_buckets_are_repartitioned_until_they_fit(
    spark, corpus, monkeypatch
):
    calls = []
    original_measured = exact_duplicates.measured
    monkeypatch.setattr(exact_duplicates, "bucket_count", lambda *_: 2)
    monkeypatch.setattr(
        exact_duplicates,
        "measured",
        lambda *args: calls.append(args) or original_measured(*args),
    )
    assert collect_duplicate_groups(
        spark, corpus, table_bytes=2_000
    ) == reference_groups(corpus)
    assert len(calls) > 3


@pytest.mark.parametrize("table_bytes", [HASH_TABLE_BYTES, 20_000])
def test_hash_collisions_do_not_merge_distinct_texts(
    spark, corpus, monkeypatch, table_bytes
):
    monkeypatch.setattr(
        exact_duplicates, "_text_hash", lambda text: xxhash64(length(text) % 3)
    )
    assert collect_duplicate_groups(spark, corpus, table_bytes) == reference_groups(
        corpus
    )


def test_partial_aggregation_emits_one_record_per_distinct_text():
    columns = {
        "text_hash": [7] * 500,
        "text": [b"copy" * 25] * 500,
        "keep_id": np.arange(500),
        "group_size": [1] * 500,
    }
    ((table, is_complete),) = exact_duplicates._build_hash_tables(
        iter([pa.record_batch(columns)] * 4), 1_000
    )
    assert is_complete and table.select(["keep_id", "group_size"]).to_pylist() == [
        {"keep_id": 499, "group_size": 2_000}
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_groups(spark, []) == []


def test_deduplicating_on_normalized_text_preserves_original_values(spark, corpus):
    df = documents(spark, corpus).withColumns(
        {name: lit("mine") for name in ("kept", "own", "bucket")}
    )
    actual = collect_checked_rows(
        drop_exact_duplicates(df, content=trim(lower("text")))
    )
    normalized = [(doc_id, (text or "").lower().strip(" ")) for doc_id, text in corpus]
    kept_keys = {
        (doc_id, text)
        for doc_id, text, *_, kept in reference_groups(normalized)
        if kept
    }
    expected = sort_rows(
        row for row, key in zip(corpus, normalized) if key in kept_keys
    )
    assert sort_rows((row["doc_id"], row["text"]) for row in actual) == expected
    assert list(actual[0]) == df.columns and {
        (row["kept"], row["own"]) for row in actual
    } == {("mine", "mine")}
