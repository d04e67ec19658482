"""Corpus pipeline: language filtering, near-duplicate and substring deduplication, decontamination, tokenization.

Each stage takes the session, the previous stage's output and the data directory. Its result is
materialized as Parquet in the shared directory, so executor loss never requires recomputing more
than part of one stage. All stages except the last preserve the input columns, regardless of their
names. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from binderlake.llm import bpe
from binderlake.llm.contamination import find_contamination
from binderlake.llm.language import identify_language, train_language_models
from binderlake.llm.near_duplicates import drop_near_duplicates
from binderlake.llm.queries import load_default_vocabulary, read
from binderlake.llm.repeats import remove_duplicate_substrings
from binderlake.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by language models trained on the corpus, including null and empty texts.

    Documents without a ``lang`` label are excluded from training but still classified. If no
    document is labeled, every text containing a letter is kept.
    """
    identified_df = identify_language(
        _pack_documents(docs), train_language_models(docs)
    )
    return identified_df.filter(~col("rejected")).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest ID in each near-duplicate cluster. Rows with null IDs are not clustered."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in a document with a lower ID, and recompute ``n_chars``.

    Documents reduced to whitespace are dropped. Unaffected documents pass through, even if their text is null.
    """
    is_unchanged = size("spans") == 0
    deduped_doc = col("document").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        deduped_doc = deduped_doc.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    retained_df = remove_duplicate_substrings(_pack_documents(docs)).filter(
        is_unchanged | col("kept_text").rlike(r"\S")
    )
    return retained_df.select(
        when(is_unchanged, col("document")).otherwise(deduped_doc).alias("document")
    ).select("document.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match an item in the ``benchmark`` table. Null and empty texts never match."""
    flagged_df = find_contamination(
        _pack_documents(docs), read(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``token_ids`` and ``n_tokens`` columns. Null and empty texts produce no tokens."""
    return bpe.encode(docs, load_default_vocabulary()).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack each row into a ``document`` struct that output columns cannot overwrite."""
    return docs.select("doc_id", "text", struct("*").alias("document"))
