"""Queries that run each corpus operator on the full tables in a data directory and return easily comparable results."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from binderlake.llm import bpe
from binderlake.llm.collocations import mine_collocations, top_collocations
from binderlake.llm.contamination import find_contamination
from binderlake.llm.exact_duplicates import group_exact_duplicates
from binderlake.llm.extraction import extract_main_text, train_content_model
from binderlake.llm.frames import apply_in_blocks
from binderlake.llm.language import identify_language, train_language_models
from binderlake.llm.layouts import generate_pages
from binderlake.llm.licenses import scan_licenses
from binderlake.llm.near_duplicates import group_near_duplicates
from binderlake.llm.repeats import remove_duplicate_substrings
from binderlake.llm.toxicity import score_toxicity, train_toxicity
from binderlake.llm.urls import ALLOW, BLOCK, apply_url_rules
from binderlake.sources.literals import literal_table

TOKENIZER_FILE = "byte_bpe_50k.json"

TOXICITY_THRESHOLD = 0.7

PHRASES_PER_LANGUAGE = 2_000

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.load_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def detect_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses in each document, with the location and wording differences of each match."""
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "findings"
    )


def measure_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates 50-byte substrings of an earlier one, and hash the remainder."""
    num_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_duplicate_substrings(read(spark, data_dir, "documents")).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and largest fraction of an item's words matched."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    max_overlap = coalesce(array_max("matches.overlap"), lit(0.0))
    return contamination.select(
        "doc_id", "contaminated", max_overlap.alias("overlap"), "matches"
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` fold (one of three)."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = train_toxicity(documents, read(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``. URLs that match no rule are allowed."""
    rules = [dict(zip(("verdict", "host", "path"), rule)) for rule in URL_RULES]
    rules = literal_table(spark, rules, "verdict string, host string, path string")
    return apply_url_rules(read(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained without the ``held_out`` fold (one of five)."""
    documents = read(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    models = train_language_models(documents.filter(~col("held_out")))
    predictions = identify_language(documents, models)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    grouped = group_near_duplicates(read(spark, data_dir, "documents"), shingle_words=4)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page with a model trained on the built-in layouts."""
    extracted = extract_main_text(
        read(spark, data_dir, "pages"), train_content_model(generate_pages(spark))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def compute_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    round_trip = bpe.decode(
        bpe.encode(read(spark, data_dir, "documents"), vocabulary), vocabulary
    )
    return round_trip.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        apply_in_blocks(_hash_token_ids, col("token_ids"), "string").alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top collocations per language among phrases of two to five words that occur at least 100 times."""
    return top_collocations(
        mine_collocations(read(spark, data_dir, "documents")), PHRASES_PER_LANGUAGE
    )


def find_exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id, size and text digest of each document's exact-duplicate group."""
    digest = sha2(coalesce("text", lit("")), 256)
    grouped = group_exact_duplicates(
        read(spark, data_dir, "documents").withColumn("text_sha256", digest)
    )
    return grouped.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _hash_token_ids(token_ids: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(np.asarray(ids.values, "<u4")).hexdigest() for ids in token_ids]
    )
