"""Tests for fingerprints against a pure-Python reference and the Order MinHash collision probability."""

from __future__ import annotations

import re
import struct
from collections import Counter
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, transform

from binderlake.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpora import (
    documents,
    edited,
    make_edge_case_rows,
    prose,
    collect_checked_rows,
    table,
)


def collision_probability(*texts: str) -> float:
    """Return the Order MinHash collision probability of two texts.

    This is the probability that the two lowest-ranked occurrence-indexed 2-mers in their
    union appear in both texts in the same order.
    """

    def get_kmer_positions(text: str) -> dict[tuple, int]:
        counts, indexed_kmers = Counter(), []
        for kmer in pairwise(text.split()):
            counts[kmer] += 1
            indexed_kmers.append((kmer, counts[kmer]))
        return {kmer: position for position, kmer in enumerate(indexed_kmers)}

    left, right = map(get_kmer_positions, texts)
    concordant_pairs = sum(
        a < b
        for a, b in combinations([right[kmer] for kmer in left if kmer in right], 2)
    )
    return concordant_pairs / (len(left | right) * (len(left | right) - 1) / 2)


def spark_hash(*parts: bytes) -> int:
    """Return the upper 32 bits of Spark's ``xxhash64`` for the given byte-encoded values."""
    hash_value = reduce(
        lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42
    )
    return int(np.uint64(hash_value).view(np.int64)) >> 32


def ordered_minima(text: str, num_coordinates: int = 64) -> list[list[int]]:
    """Return the hashes of each coordinate's two lowest-ranked occurrence-indexed 2-mers, in text order."""
    counts, kmer_hashes, minima = Counter(), [], []
    for kmer in pairwise(text.encode().split()):
        counts[kmer] += 1
        kmer_hashes.append(
            spark_hash(
                struct.pack("<q", spark_hash(*kmer)), struct.pack("<i", counts[kmer])
            )
        )
    for offset in range(-(2**31), 2**31, 2**32 // num_coordinates):
        lowest_two = sorted(
            kmer_hashes, key=lambda kmer_hash: (kmer_hash - offset) % 2**32
        )[:2]
        minima.append(
            [kmer_hash % 2**32 for kmer_hash in kmer_hashes if kmer_hash in lowest_two]
        )
    return minima


def test_fingerprints_match_reference(spark):
    texts = [prose(1, 200), prose(2, 3), "to be or not to be " * 9]
    df = table(
        spark,
        "text string, minima array<array<long>>",
        [(text, ordered_minima(text)) for text in texts],
    )
    for row in collect_checked_rows(
        with_fingerprint(df).withColumn(
            "expected", transform("minima", lambda x: F.hash(x))
        )
    ):
        assert row["fingerprint"] == row["expected"]


def test_similarity_estimates_collision_probability(spark):
    text_pairs = [(prose(seed, 150), prose(seed + 100, 150)) for seed in range(20)]
    pairs_by_kind = {
        "edited": [(first, edited(first, 0, 15)) for first, _ in text_pairs],
        "moved": [
            (f"{first} {second}", f"{second} {first}") for first, second in text_pairs
        ],
        "repeated": [(first, f"{first} {first}") for first, _ in text_pairs],
        "unrelated": text_pairs,
    }
    rows = [(kind, *pair) for kind, pairs in pairs_by_kind.items() for pair in pairs]
    pairs_df = table(spark, "kind string, a string, b string", rows)
    fingerprints_df = with_fingerprint(with_fingerprint(pairs_df, "a", "a"), "b", "b")
    actual = dict(
        fingerprints_df.groupBy("kind")
        .agg(avg(fingerprint_similarity("a", "b")))
        .collect()
    )
    expected = {
        kind: np.mean([collision_probability(*pair) for pair in pairs])
        for kind, pairs in pairs_by_kind.items()
    }
    assert actual == pytest.approx(expected, abs=0.05)


def test_handles_edge_cases_without_shuffle_or_python_udfs(spark, capsys):
    fingerprints_df = with_fingerprint(
        documents(spark, make_edge_case_rows(0)).withColumn("fingerprint", lit("old"))
    )
    actual = collect_checked_rows(
        fingerprints_df.withColumn("fingerprint", fingerprint_to_hex("fingerprint"))
    )
    assert len(actual) == len(make_edge_case_rows(0))
    assert all(re.fullmatch("[0-9a-f]{512}", row["fingerprint"]) for row in actual)
    for left, right in combinations(actual, 2):
        same_words = (left["text"] or "").split() == (right["text"] or "").split()
        assert (left["fingerprint"] == right["fingerprint"]) == same_words
    assert collect_checked_rows(with_fingerprint(documents(spark, []))) == []
    fingerprints_df.explain(True)
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
