"""End-to-end tests for the corpus pipeline, with a document that exercises each stage."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpora import (
    edited,
    make_edge_case_rows,
    prose,
    collect_checked_rows,
    table,
)

SCHEMA = "doc_id long, text string, lang string"
CONFLICTING_COLUMNS = (
    "rejected",
    "score",
    "kept",
    "spans",
    "kept_text",
    "contaminated",
)
CLEAN_TEXTS = [prose(seed, 200) for seed in range(30)]
ITEM = prose("benchmark", 40)


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows: list[tuple]) -> list[dict]:
        docs_df = table(spark, SCHEMA, rows).withColumn(
            "n_chars", length("text").cast("long")
        )
        docs_df = docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        pq.write_table(
            pa.table({"item_id": [0], "text": [ITEM]}), tmp_path / "benchmark.parquet"
        )
        encoded_df = corpus_pipeline.run(spark, str(tmp_path))
        assert encoded_df.dtypes == [
            *docs_df.dtypes,
            ("token_ids", "array<int>"),
            ("n_tokens", "bigint"),
        ]
        return collect_checked_rows(encoded_df)

    return run_pipeline


def test_applies_every_stage_and_preserves_clean_documents(run):
    unique_text = prose("own", 100)
    rows = [
        *((doc_id, text, "north") for doc_id, text in enumerate(CLEAN_TEXTS)),
        (30, prose(0, 50, "wy xq zhi pph"), None),
        (31, edited(CLEAN_TEXTS[0], 0, 1), "north"),
        (32, f"{unique_text}\n{CLEAN_TEXTS[1][:400]}", None),
        (33, f"{prose('host', 100)} {ITEM}", "north"),
        (34, CLEAN_TEXTS[2][:300], "north"),
        *((doc_id, text, None) for doc_id, text in make_edge_case_rows(100)),
    ]
    actual = run(rows)
    valid_edge_cases = [
        (106, prose("long", 30_000)),
        (107, prose("twice", 40)),
        (107, prose("same id", 40)),
    ]
    expected = [
        *enumerate(CLEAN_TEXTS),
        (32, f"{unique_text}\n"),
        *valid_edge_cases,
        (None, prose("twice", 40)),
    ]
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    for row in actual:
        assert (
            row["n_chars"] == len(row["text"])
            and row["n_tokens"] == len(row["token_ids"]) > 0
        )
        assert all(row[name] == name for name in CONFLICTING_COLUMNS)


def test_empty_input_returns_no_rows(run):
    assert run([]) == []
