"""Test benchmark contamination detection: recall on injected items, false positives and SVD accuracy."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from binderlake.llm import latent
from binderlake.llm.contamination import (
    SearchConfig,
    common_subsequence_length,
    find_contamination,
)
from tests.llm.corpora import (
    documents,
    edited,
    make_edge_case_rows,
    prose,
    collect_checked_rows,
    table,
)

ITEM_SCHEMA = "item_id long, text string, answer string"


def collect_overlaps(df) -> dict[tuple[int, int], float]:
    rows = collect_checked_rows(df)
    return {
        (row["doc_id"], match["item_id"]): match["overlap"]
        for row in rows
        for match in row["matches"]
    }


def test_recall_of_copies_and_paraphrases_in_sample_corpus(spark, sample_dir):
    corpus = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    items = (
        pq.read_table(f"{sample_dir}/benchmark.parquet")
        .sort_by("item_id")["text"]
        .to_pylist()
    )
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in enumerate(corpus)
        for item_id, item in enumerate(items)
        if item in text
    }
    clean_texts = [
        text for doc_id, text in enumerate(corpus) if doc_id not in dict(exact_matches)
    ]
    injected_docs = [
        f"{context} {edited(item, 0, len(item.split()) // 5)} {context}"
        for item, context in zip(items, clean_texts)
    ]
    paraphrases = {(len(corpus) + item_id, item_id) for item_id in range(len(items))}

    benchmark_df = spark.read.parquet(f"{sample_dir}/benchmark.parquet")
    result_rows = collect_checked_rows(
        find_contamination(
            documents(spark, list(enumerate(corpus + injected_docs))), benchmark_df
        )
    )
    overlaps = {
        (row["doc_id"], match["item_id"]): match["overlap"]
        for row in result_rows
        for match in row["matches"]
    }
    assert exact_matches and exact_matches <= overlaps.keys()
    assert len(paraphrases & overlaps.keys()) >= 0.9 * len(paraphrases)
    assert all(
        overlap > 0.9 for pair, overlap in overlaps.items() if pair not in paraphrases
    )


def test_cosine_only_recall_against_brute_force_lcs(spark, sample_dir):
    rng = Random(0)
    tokenize = re.compile(r"[^\W_]+").findall
    corpus = [
        tokenize(text.lower())
        for text in pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    ]
    benchmark_df = spark.read.parquet(f"{sample_dir}/benchmark.parquet")
    items = {
        item_id: tokenize(text.lower()) for item_id, text in benchmark_df.collect()
    }
    injected_docs = []
    for item in list(items.values()) * 3:
        # Replace every fourth word so that no verbatim run is long enough for an exact n-gram lookup.
        context, offset = rng.choice([text for text in corpus if len(text) > 80])[
            :80
        ], rng.randrange(4)
        paraphrase = [
            rng.choice(context) if (i + offset) % 4 == 0 else word
            for i, word in enumerate(item)
        ]
        injected_docs.append(
            context[: rng.randrange(16, 32)] + paraphrase + context[-20:]
        )
    expected = {
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in product(
            enumerate(injected_docs), items.items()
        )
        if common_subsequence_length(item, text) >= 0.6 * len(item)
    }
    docs_df = documents(spark, list(enumerate(map(" ".join, injected_docs + corpus))))
    overlaps = collect_overlaps(
        find_contamination(docs_df, benchmark_df, SearchConfig(min_run=10_000))
    )
    assert len(expected) >= len(injected_docs) and len(
        expected & overlaps.keys()
    ) >= 0.95 * len(expected)
    assert (
        collect_overlaps(
            find_contamination(
                docs_df, benchmark_df, SearchConfig(min_run=10_000, block_bytes=15_000)
            )
        )
        == overlaps
    )


def test_handles_answers_small_blocks_and_edge_case_rows(spark):
    questions = [prose(f"question {i}", 30) for i in range(3)]
    half_reworded = edited(questions[1], 0, 14)
    benchmark_rows = [
        (0, questions[0], None),
        (1, questions[1], "Forty-two"),
        (None, questions[2], ""),
        (3, None, None),
    ]
    rows = [
        (1, f"{prose(1, 20_000)} {questions[0].upper().replace(' ', ' — ')}"),
        (2, f"{half_reworded} It is forty two."),
        (3, half_reworded),
        (None, questions[2]),
        *make_edge_case_rows(10),
    ]
    conflicting_df = documents(spark, rows).withColumn("matches", lit("old"))
    actual = collect_checked_rows(
        find_contamination(
            conflicting_df,
            table(spark, ITEM_SCHEMA, benchmark_rows * 2),
            SearchConfig(block_bytes=800),
        )
    )
    assert len(actual) == len(rows)
    item_ids_by_doc = {
        row["doc_id"]: [match["item_id"] for match in row["matches"]]
        for row in actual
        if row["contaminated"]
    }
    assert item_ids_by_doc == {1: [0], 2: [1], None: [None]}


def test_detects_paraphrases_that_replace_rarest_words(spark):
    # Each synthetic item has 20 common corpus words and 8 item-specific words, of which its paraphrase replaces 7.
    rng = np.random.default_rng(0)
    common_words = [f"common{i}" for i in range(600)]
    shared_words = [common_words[20 * i : 20 * i + 20] for i in range(10)]
    items = [
        " ".join([*words, *[f"own{i}a", f"own{i}b"] * 4])
        for i, words in enumerate(shared_words)
    ]
    paraphrases = [
        " ".join([*words, f"own{i}a", *["other"] * 7])
        for i, words in enumerate(shared_words)
    ]
    docs_df = documents(
        spark,
        list(
            enumerate(
                paraphrases
                + [" ".join(rng.choice(common_words, 200)) for _ in range(200)]
            )
        ),
    )
    benchmark_df = table(
        spark, ITEM_SCHEMA, [(item_id, item, "") for item_id, item in enumerate(items)]
    )
    assert collect_overlaps(find_contamination(docs_df, benchmark_df)) == {
        (i, i): 21 / 28 for i in range(10)
    }


@pytest.mark.parametrize(
    ("search", "reach"),
    [(SearchConfig(), 10), (SearchConfig(min_cosine=2), 7)],
    ids=["cosines", "none"],
)
def test_detects_items_in_repetitive_text_and_paraphrases_only_with_cosine_search(
    spark, search, reach
):
    # Synthetic items of 1 to 40 words, verbatim or with every third word replaced, padded with another item's word.
    items = [[f"item{size}word{i}" for i in range(size)] for size in (1, 2, 6, 15, 40)]
    paraphrases = [
        ["other" if i % 3 == 2 else word for i, word in enumerate(item)]
        for item in items
    ]
    texts = [
        " ".join(["for"] * 45 + words + ["for"] * 45) for words in items + paraphrases
    ]
    docs_df = documents(
        spark, list(enumerate(texts + [prose(seed, 400) for seed in range(100)]))
    )
    benchmark_rows = [
        (item_id, " ".join(item), "") for item_id, item in enumerate(items)
    ]
    benchmark_df = table(
        spark,
        ITEM_SCHEMA,
        [*benchmark_rows, (5, "for whom does it toll", ""), (6, "", "for")],
    )
    overlaps = collect_overlaps(find_contamination(docs_df, benchmark_df, search))
    assert overlaps.keys() == {(doc_id, doc_id % 5) for doc_id in range(reach)}
    assert all(overlaps[i, i] == 1 for i in range(5))


def test_long_verbatim_run_is_sufficient_for_match(spark):
    items = [[f"item{size}word{i}" for i in range(size)] for size in (56, 250)]
    runs = [items[0][:28], items[1][70:170], items[1][-13:], items[1][:12]]
    texts = [
        f"{prose(seed, 50)} {' '.join(run)} {prose(seed + 9, 50)}"
        for seed, run in enumerate(runs)
    ]
    split_run_texts = [" ".join(items[1][:10]), " ".join(items[1][10:20])]
    benchmark_df = table(
        spark,
        ITEM_SCHEMA,
        [(item_id, " ".join(item), "") for item_id, item in enumerate(items)],
    )
    overlaps = collect_overlaps(
        find_contamination(
            documents(spark, list(enumerate(texts + split_run_texts)), 1), benchmark_df
        )
    )
    assert overlaps == {(0, 0): 28 / 56, (1, 1): 100 / 250, (2, 1): 13 / 250}


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        collect_checked_rows(
            find_contamination(
                documents(spark, []), table(spark, ITEM_SCHEMA, [(1, "a question", "")])
            )
        )
        == []
    )
    (row,) = collect_checked_rows(
        find_contamination(
            documents(spark, [(1, "text")]), table(spark, ITEM_SCHEMA, [])
        )
    )
    assert (row["contaminated"], row["matches"]) == (False, [])


def test_latent_space_matches_exact_svd(spark):
    rng = np.random.default_rng(0)
    texts = [(rng.integers(1, 11, 70) + 10 * (i % 3)).tolist() for i in range(40)]
    packed_terms = pa.table(
        {"terms": [np.array(text, np.int32).tobytes() for text in texts]}
    )
    docs_df, queries_df = (
        spark.createDataFrame(subset).coalesce(2)
        for subset in (packed_terms[4:], packed_terms[:4])
    )
    weights, passages = latent.compute_idf(docs_df, queries_df, 31)
    actual = (
        latent.compute_term_vectors(
            docs_df, queries_df, passages, weights, rank=3, power_iterations=2
        )[1:]
        / weights[1:, None]
    )

    half_windows = np.array(
        [
            [np.isin(range(31), text[start : start + 16]) for start in range(0, 80, 16)]
            for text in texts
        ],
        int,
    )
    counts = half_windows[:, :-1] + half_windows[:, 1:]
    assert weights[1:] == pytest.approx(
        np.log(161 / (np.vstack(counts) > 0).sum(axis=0)[1:])
    )
    tfidf_matrices = [
        np.vstack(subset) * weights / np.sqrt(4 * len(subset))
        for subset in (counts[4:], counts[:4])
    ]
    exact_basis = np.linalg.svd(np.vstack(tfidf_matrices)[:, 1:]).Vh[:3]
    assert actual @ np.linalg.pinv(actual) == pytest.approx(
        exact_basis.T @ exact_basis, abs=0.01
    )


@given(*[st.lists(st.integers(0, 3), max_size=80)] * 2)
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    row = [0] * (len(second) + 1)
    for word in first:
        prev_row, row = row, [0]
        for i, other in enumerate(second):
            row.append(
                prev_row[i] + 1 if word == other else max(row[-1], prev_row[i + 1])
            )
    assert common_subsequence_length(first, second) == row[-1]
