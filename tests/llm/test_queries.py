"""Tests for the queries on the smallest sample tables: output columns, one row per input row, and digests."""

from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path
from urllib.parse import urlsplit
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from binderlake.llm import queries
from tests.llm.test_collocations import reference_ranking
from tests.llm.test_exact_duplicates import reference_groups
from tests.llm.test_extraction import article_in
from tests.llm.test_near_duplicates import groups_by_brute_force
from tests.llm.test_repeats import spans_by_brute_force
from tests.support import rows_of


@pytest.fixture(scope="module")
def texts(small_dir) -> list[tuple]:
    return rows_of(pq.read_table(f"{small_dir}/documents.parquet"), "doc_id", "text")


def test_measures_repeated_passages(spark, small_dir, texts):
    expected = []
    for (doc_id, text), spans in spans_by_brute_force(texts, 50).items():
        kept_bytes = bytearray(content := text.encode())
        for span in reversed(spans):
            del kept_bytes[span["start"] : span["end"]]
        expected.append(
            (
                doc_id,
                len(content),
                len(content) - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert rows_of(queries.measure_repeated_passages(spark, small_dir)) == expected


def test_finds_near_duplicate_groups_without_broadcasts(
    spark, small_dir, texts, monkeypatch
):
    monkeypatch.setattr("binderlake.llm.near_duplicates.MAX_BROADCAST_ROWS", 0)
    groups = groups_by_brute_force(texts, 4)
    expected = [
        (doc_id, n_shingles, min_id, doc_id == min_id)
        for (doc_id, _), (n_shingles, min_id) in groups.items()
    ]
    assert rows_of(queries.find_near_duplicate_groups(spark, small_dir)) == expected


def test_detects_languages_of_held_out_documents(spark, small_dir):
    languages = dict(
        rows_of(pq.read_table(f"{small_dir}/documents.parquet"), "doc_id", "lang")
    )
    actual = rows_of(
        queries.detect_document_languages(spark, small_dir).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert [doc_id for doc_id, _ in actual] == [
        doc_id for doc_id in languages if crc32(b"%d" % doc_id) % 5 == 0
    ]
    assert (
        np.mean([languages[doc_id] == predicted for doc_id, predicted in actual]) > 0.95
    )


def test_computes_token_digests(spark, small_dir, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    expected = []
    for doc_id, text in texts:
        token_ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(token_ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert rows_of(queries.compute_token_digests(spark, small_dir)) == expected


def test_finds_top_collocations(spark, sample_dir):
    rows = rows_of(pq.read_table(f"{sample_dir}/documents.parquet"), "lang", "text")
    expected = reference_ranking(rows, 100, queries.PHRASES_PER_LANGUAGE)
    assert (
        expected
        and rows_of(queries.find_top_collocations(spark, sample_dir)) == expected
    )


def test_finds_exact_duplicate_groups(spark, small_dir, texts):
    groups = reference_groups(texts)
    expected = [
        (doc_id, *group, sha256(text.encode()).hexdigest())
        for doc_id, text, *group in groups
    ]
    assert rows_of(queries.find_exact_duplicate_groups(spark, small_dir)) == expected


def test_detects_benchmark_contamination(spark, small_dir, texts):
    items = pq.read_table(f"{small_dir}/benchmark.parquet")["text"].to_pylist()
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert (
        rows_of(
            queries.detect_benchmark_contamination(spark, small_dir),
            "doc_id",
            "contaminated",
        )
        == expected
    )


def test_classifies_page_urls(spark, small_dir):
    expected = []
    for page_id, url in rows_of(
        pq.read_table(f"{small_dir}/pages.parquet"), "page_id", "url"
    ):
        host, path = urlsplit(url).netloc.lower(), urlsplit(url).path
        matching_rules = [
            (host_suffix + path_prefix, verdict)
            for verdict, host_suffix, path_prefix in queries.URL_RULES
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                *max(
                    matching_rules,
                    key=lambda rule: len(rule[0]),
                    default=(None, "allow"),
                ),
            )
        )
    assert rows_of(queries.classify_page_urls(spark, small_dir)) == expected


def test_extracts_page_texts(spark, small_dir):
    pages = rows_of(
        pq.read_table(f"{small_dir}/pages.parquet"), "page_id", "url", "html"
    )
    expected = [
        (page_id, url, article_in(html), len(article_in(html)))
        for page_id, url, html in pages
    ]
    assert rows_of(queries.extract_page_texts(spark, small_dir)) == expected
