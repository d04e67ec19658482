"""Test BPE encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from binderlake.llm import bpe
from binderlake.llm.arrays import unpack
from binderlake.llm.queries import TOKENIZER_FILE, load_default_vocabulary
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    collect_checked_rows,
    table,
)

TEXT_FRAGMENTS = [
    *"'' \n\t\r\x1c\x85\xa0\N{EM SPACE}astdmS1½.-<é漢😀\N{COMBINING ACUTE ACCENT}",
    *("re", "ve", "ll", "  ", " the", "<|endoftext|>", "qj"),
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def test_encode_matches_reference_tokenizer_and_round_trips(
    spark, vocabulary, library, small_dir
):
    rng = Random(0)
    texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(5_000)
    ]
    texts += [
        "".join(
            f"{chr(code_point)}'s"
            for code_point in range(0, 0x110000, 53)
            if not 0xD800 <= code_point < 0xE000
        ),
        " " * 999,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(-20)]
    conflicting_df = documents(spark, rows).withColumn("token_ids", lit("old"))
    actual = collect_checked_rows(
        bpe.decode(bpe.encode(conflicting_df, vocabulary), vocabulary)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "")


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, library
):
    rng = Random(0)
    id_lists = [
        None,
        [],
        [None, -1, 10**6, 64],
        *(rng.choices([*range(300), 50_256], k=6) for _ in range(300)),
    ]
    for row in collect_checked_rows(
        bpe.decode(
            table(spark, "token_ids array<int>", list(zip(id_lists))), vocabulary
        )
    ):
        non_negative_ids = [
            token_id
            for token_id in row["token_ids"] or []
            if token_id is not None and token_id >= 0
        ]
        assert row["decoded"] == library.decode(
            non_negative_ids, skip_special_tokens=False
        )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        collect_checked_rows(
            bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary)
        )
        == []
    )


def test_splits_words_at_boundaries_no_token_spans(vocabulary):
    assert not any(b"qj" in token for token in vocabulary.token_bytes.to_pylist())
    assert bpe.find_fragment_starts(
        vocabulary, *unpack(pa.array(["iraqjet the"]))
    ).tolist() == [0, 4, 7, 11]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
