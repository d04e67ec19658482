"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman, 1998).

Spark counts the character 4-grams of all labelled texts and derives continuation counts for the
lower orders. Each language model is stored as a few sorted arrays of n-gram hashes. A text is assigned
the language with the lowest per-character cross-entropy, and is rejected if that value exceeds a
threshold calibrated on held-out texts of the language.

N-grams are never pruned. Models too large for one task are sharded, and each shard scores a subset of the 4-grams.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    pmod,
    sha2,
    shiftright,
    struct,
    xxhash64,
)

from binderlake.llm.arrays import (
    block_slices,
    to_list_array,
    mix64,
    lengths_to_offsets,
    sum_segments,
)
from binderlake.llm.frames import (
    Store,
    apply_in_batches,
    apply_in_blocks,
    temp_column_name,
    records,
    to_valid_utf8,
    with_struct_fields,
    working_tables,
)
from binderlake.operators.selection import union_all
from binderlake.sources.scratch import materialize

UNDETERMINED = "und"

# An n-gram is packed into 64 bits, 16 per character, with the last character in the lowest bits.
ORDER = 4
_SYMBOL_BITS = 16
_WORD_BOUNDARY = ord(" ")
_BIGRAM_MASK = (1 << 2 * _SYMBOL_BITS) - 1
_MIXING_PRIME = 40_507

_BLOCK_BYTES = 1 << 20

# Rejection thresholds are calibrated by k-fold cross-validation. One extra model is trained on all folds.
_FOLDS = 10
_COUNT_COLUMNS = [f"count_{held_out_fold}" for held_out_fold in range(_FOLDS + 1)]
# Minimum number of distinct held-out texts needed to estimate a language's cross-entropy distribution.
_MIN_CALIBRATION_TEXTS = 30
# Bits per character added to the held-out quantile, which a finite sample tends to underestimate.
_CALIBRATION_MARGIN = 0.5


@dataclass(frozen=True)
class HashArray:
    """A lookup table from n-gram to one value per model, sorted by n-gram hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> HashArray:
        hashes = mix64(ngrams)
        order = np.argsort(hashes)
        return cls(hashes[order], values[:, order].astype(np.float32, order="C"))

    def get(self, hashes: np.ndarray, held_out_fold: int, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(
            self.hashes[indices] == hashes, self.values[held_out_fold, indices], default
        )


@dataclass(frozen=True)
class CharacterModel:
    """Discounted conditional probabilities and backoff weights for each n-gram order."""

    shares: list[HashArray]
    backoffs: list[HashArray]

    def bits(self, ngrams: np.ndarray, held_out_fold: int) -> np.ndarray:
        """Return the surprisal of each 4-gram's last character, using the model trained without ``held_out_fold``."""
        probabilities = np.full(len(ngrams), 2.0**-_SYMBOL_BITS)
        for order, (discounted_probs, backoffs) in enumerate(
            zip(self.shares, self.backoffs), 1
        ):
            suffix = ngrams & np.uint64((1 << _SYMBOL_BITS * order) - 1)
            probabilities *= backoffs.get(
                mix64(suffix >> np.uint64(_SYMBOL_BITS)), held_out_fold, 1.0
            )
            probabilities += discounted_probs.get(mix64(suffix), held_out_fold, 0.0)
        return -np.log2(probabilities)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language cross-entropy thresholds, and broadcast shards with one model per language in the same order."""

    limits: dict[str, float]
    shards: list[Broadcast[list[CharacterModel]]]


def train_language_models(
    labelled_df: DataFrame,
    false_rejection_rate: float = 0.001,
    shard_ngrams: int = 500_000,
) -> LanguageModels:
    """Train one model per ``lang`` on the full ``text``. Rows with no label or no letters are ignored.

    Counts cover all rows, including duplicates. Each task holds about ``shard_ngrams`` n-grams. Larger
    models are sharded, which costs an extra pass over the texts per shard but does not affect the results.

    A language's rejection threshold is the cross-entropy exceeded by ``false_rejection_rate`` of its held-out
    texts, plus half a bit. For a language with fewer than about 30 distinct texts, it is instead the larger
    of that quantile and the cross-entropy of a uniform distribution over the language's alphabet.
    """
    texts = labelled_df.filter(col("lang").isNotNull()).select(
        "lang", to_valid_utf8("text").alias("text")
    )
    texts = texts.withColumn("fold", pmod(xxhash64("text"), lit(_FOLDS)))
    with working_tables(labelled_df.sparkSession) as store:
        counts = _kneser_ney_counts(texts, store)
        stats = {
            (row.lang, row.order): row
            for row in _compute_ngram_order_stats(counts).collect()
        }
        languages = sorted({language for language, _ in stats})
        num_shards = sum(row.grams for row in stats.values()) // shard_ngrams + 1
        shards = [
            _build_shard(counts, stats, languages, shard_id, num_shards)
            for shard_id in range(num_shards)
        ]

    cv_df = _predict_language(
        texts, col("fold"), LanguageModels(dict.fromkeys(languages, np.inf), shards)
    )
    quantile = percentile_approx("cross_entropy", 1 - false_rejection_rate, 100_000)
    # Duplicate texts have the same cross-entropy, so they are counted once.
    cv_stats = (
        cv_df.filter("lang = lang_pred")
        .groupBy("lang")
        .agg(quantile, approx_count_distinct("cross_entropy"))
    )
    limits = {
        language: math.log2(max(stats[language, 1].grams, 2)) for language in languages
    }
    for language, cutoff, num_distinct in cv_stats.collect():
        is_calibrated = num_distinct >= _MIN_CALIBRATION_TEXTS
        limits[language] = (
            cutoff + _CALIBRATION_MARGIN
            if is_calibrated
            else max(cutoff, limits[language])
        )
    return LanguageModels(limits, shards)


def identify_language(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` (bits per character) and ``rejected`` columns.

    The full ``text`` is lowercased and only its letters are used. The score is the posterior probability of the
    best language against the others and an unknown language whose cross-entropy equals the rejection threshold.
    A rejected text therefore scores below 0.5, but still reports its best language. Ties go to the first by name.

    A text that is null or has no letters is labelled ``und`` with score 0 and rejected. If there are no models,
    every text is ``und``, but only null or letterless texts are rejected. Duplicate rows are preserved, and empty
    input gives empty output. With a single shard, rows are scored without a shuffle.
    """
    return _predict_language(documents, lit(_FOLDS), models)


def _predict_language(
    documents: DataFrame, held_out_fold: Column, models: LanguageModels
) -> DataFrame:
    symbol_table = _symbol_table()
    text = to_valid_utf8("text")
    num_shards = len(models.shards)
    classify = partial(_select_language, models.limits)
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"

    def score_with_shard(
        shard_id: int, postprocess: Callable[[pa.Array], pa.Array], result_type: str
    ) -> Column:
        shard = models.shards[shard_id]

        def score_batch(texts: pa.Array, folds: pa.Array) -> pa.Array:
            return postprocess(
                _score_shard(shard, shard_id, num_shards, symbol_table, texts, folds)
            )

        return apply_in_batches(score_batch, result_type, text, held_out_fold)

    if num_shards == 1:
        return with_struct_fields(documents, score_with_shard(0, classify, schema))
    key_col = temp_column_name()
    total_col = temp_column_name()
    keyed_df = documents.withColumn(key_col, sha2(text, 256))
    shard_dfs = (
        keyed_df.select(
            key_col,
            lit(i).alias("shard"),
            score_with_shard(i, pa.array, "array<double>").alias("part"),
        )
        for i in range(num_shards)
    )
    sums = (F.sum(col("part")[i]) for i in range(len(models.limits) + 1))
    totals = (
        union_all(shard_dfs)
        .dropDuplicates([key_col, "shard"])
        .groupBy(key_col)
        .agg(array(*sums).alias(total_col))
    )
    # Materialize the totals so that Spark can split partitions skewed by heavily duplicated texts.
    scored_df = keyed_df.join(materialize(totals, "language-bits"), key_col, "left")
    return with_struct_fields(
        scored_df, apply_in_blocks(classify, col(total_col), schema)
    ).drop(key_col, total_col)


def _symbol_table() -> np.ndarray:
    """Map each code point to a 16-bit symbol. Letters above U+FFFF share symbols in the surrogate range."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    symbols = np.where(
        code_points >> _SYMBOL_BITS, 0xD800 + code_points % 0x800, code_points
    )
    is_letter = np.char.isalpha(code_points.view("<U1"))
    return np.where(is_letter, symbols, _WORD_BOUNDARY).astype("<u2")[
        : np.flatnonzero(is_letter)[-1] + 2
    ]


def _extract_ngrams(
    symbol_table: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-grams ending at each letter and word end, and each text's offset into that array."""
    lowercased = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    code_points = np.frombuffer(
        "".join(lowercased.to_pylist()).encode("utf-32-le"), "<u4"
    )
    symbols = symbol_table.take(code_points, mode="clip")
    keep_mask = symbols != _WORD_BOUNDARY
    keep_mask[1:] |= symbols[:-1] != _WORD_BOUNDARY
    lengths = np.add.reduceat(
        keep_mask,
        lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())[:-1],
        dtype=np.int32,
    )
    offsets = lengths_to_offsets(lengths)

    reversed_symbols = np.concatenate(
        [symbols[keep_mask][::-1], np.zeros(ORDER, "<u2")]
    )
    ngrams = np.ndarray(offsets[-1], "<u8", reversed_symbols, strides=(2,))[::-1].copy()
    for prefix_length in range(1, ORDER):
        indices = offsets[:-1][lengths >= prefix_length] + prefix_length - 1
        bits = _SYMBOL_BITS * prefix_length
        ngrams[indices] = ngrams[indices] & np.uint64((1 << bits) - 1) | np.uint64(
            _WORD_BOUNDARY << bits
        )
    return ngrams, offsets


def _count_ngrams(
    symbol_table: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            group = batch.filter(pc.equal(batch["lang"], language))
            for block in block_slices(group["text"], _BLOCK_BYTES):
                ngrams, offsets = _extract_ngrams(symbol_table, group["text"][block])
                encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
                bin_ids = encoded.indices.to_numpy() * _FOLDS + group["fold"][
                    block
                ].to_numpy().repeat(np.diff(offsets))
                fold_counts = (
                    np.bincount(bin_ids, minlength=len(encoded.dictionary) * _FOLDS)
                    .reshape(-1, _FOLDS)
                    .T
                )
                counts = dict(
                    zip(
                        _COUNT_COLUMNS,
                        [
                            *(fold_counts.sum(axis=0) - fold_counts),
                            fold_counts.sum(axis=0),
                        ],
                    )
                )
                key_columns = {
                    "lang": pa.repeat(language, len(encoded.dictionary)),
                    "gram": encoded.dictionary,
                }
                yield pa.record_batch(key_columns | counts)


def _kneser_ney_counts(texts: DataFrame, store: Store) -> DataFrame:
    """Return one row per ``lang, order, gram``, with a count column for each model.

    The highest order uses raw counts. Lower orders use continuation counts (distinct preceding characters).
    """
    schema = ", ".join(
        ["lang string", "gram long", *(f"{column} long" for column in _COUNT_COLUMNS)]
    )
    partial_counts = texts.mapInArrow(partial(_count_ngrams, _symbol_table()), schema)

    def aggregate_per_model(sql_template: str) -> Iterator[Column]:
        return (
            expr(f"{sql_template.format(column)} AS {column}")
            for column in _COUNT_COLUMNS
        )

    def suffix(order: int) -> Column:
        return (
            col("gram")
            if order == ORDER
            else col("gram").bitwiseAND((1 << _SYMBOL_BITS * order) - 1)
        )

    raw_counts = store(
        partial_counts.groupBy("lang", "gram").agg(*aggregate_per_model("sum({})"))
    )
    suffixes = [
        struct(
            lit(order).alias("order"),
            suffix(order).alias("gram"),
            suffix(order + 1).alias("extended"),
        )
        for order in range(1, ORDER)
    ]
    continuation_counts = (
        raw_counts.select("lang", *_COUNT_COLUMNS, inline(array(*suffixes)))
        .groupBy("lang", "order", "gram", "extended")
        .agg(*aggregate_per_model("max({})"))
        .groupBy("lang", "order", "gram")
        .agg(*aggregate_per_model("count_if({} > 0)"))
    )
    return raw_counts.withColumn("order", lit(ORDER)).unionByName(
        store(continuation_counts)
    )


def _compute_ngram_order_stats(counts: DataFrame) -> DataFrame:
    """Compute the number of n-grams (``grams``) and per-model ``discounts`` for each language and order."""
    discounts = (
        f"(1 + count_if({c} = 1)) / (3 + count_if({c} = 1) + 2 * count_if({c} = 2))"
        for c in _COUNT_COLUMNS
    )
    return counts.groupBy("lang", "order").agg(
        count("*").alias("grams"), array(*map(expr, discounts)).alias("discounts")
    )


def _build_shard(
    counts: DataFrame,
    stats: dict[tuple, Row],
    languages: list[str],
    shard_id: int,
    num_shards: int,
) -> Broadcast:
    """Build and broadcast one shard of the language models.

    4-grams are hash-partitioned by their two middle characters. Each shard includes all the lower orders it needs.
    """
    in_shard = (
        shiftright("gram", _SYMBOL_BITS).bitwiseAND(_BIGRAM_MASK)
        % _MIXING_PRIME
        % num_shards
        == shard_id
    )
    shard_counts = (
        counts.filter((col("order") <= 2) | in_shard).toArrow().sort_by("gram")
    )

    def build_model(language: str) -> CharacterModel:
        language_counts = shard_counts.filter(pc.field("lang") == language)
        discounted_probs = []
        backoffs = []
        for order in range(1, ORDER + 1):
            rows = language_counts.filter(pc.field("order") == order)
            ngrams = rows["gram"].to_numpy().view(np.uint64)
            freqs = np.array([rows[c] for c in _COUNT_COLUMNS])
            contexts, starts, context_ids = np.unique(
                ngrams >> _SYMBOL_BITS, return_index=True, return_inverse=True
            )
            discounted = np.maximum(freqs - np.c_[stats[language, order].discounts], 0)
            probs = (
                discounted
                / np.maximum(np.add.reduceat(freqs, starts, axis=1), 1)[:, context_ids]
            )
            discounted_probs.append(HashArray.of(ngrams, probs))
            backoffs.append(
                HashArray.of(
                    contexts,
                    np.maximum(1 - np.add.reduceat(probs, starts, axis=1), 1e-15),
                )
            )
        return CharacterModel(discounted_probs, backoffs)

    return counts.sparkSession.sparkContext.broadcast(
        [build_model(language) for language in languages]
    )


def _score_shard(
    shard: Broadcast,
    shard_id: int,
    num_shards: int,
    symbol_table: np.ndarray,
    texts: pa.Array,
    held_out_folds: pa.Array,
) -> pa.Array:
    """Return, for each text, the number of its 4-grams in this shard and their total surprisal per language."""
    measures = np.zeros((len(texts), 1 + len(shard.value)))
    folds = held_out_folds.to_numpy()
    for fold in np.unique(folds):
        rows = np.flatnonzero(folds == fold)
        fold_texts = texts.take(rows)
        for block in block_slices(fold_texts, _BLOCK_BYTES):
            ngrams, offsets = _extract_ngrams(symbol_table, fold_texts[block])
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams, indices = (
                encoded.dictionary.to_numpy(),
                encoded.indices.to_numpy().astype(np.intp),
            )
            in_shard = (
                unique_ngrams >> _SYMBOL_BITS & _BIGRAM_MASK
            ) % _MIXING_PRIME % num_shards == shard_id
            for column, bits in enumerate(
                [1.0, *(model.bits(unique_ngrams, fold) for model in shard.value)]
            ):
                measures[rows[block], column] = sum_segments(
                    (in_shard * bits).take(indices), offsets
                )
    return to_list_array(
        measures.ravel(), measures.shape[1] * np.arange(len(texts) + 1)
    )


def _select_language(limits: dict[str, float], measures: pa.Array) -> pa.Array:
    lengths, *bits = measures.flatten().to_numpy().reshape(len(measures), -1).T
    bits = np.array(bits or [0 * lengths])
    is_undetermined = (lengths == 0) | (not limits)
    best_index = np.where(is_undetermined, len(limits), bits.argmin(axis=0))
    min_bits = bits.min(axis=0)
    threshold = np.array([*limits.values(), np.inf])[best_index] * np.maximum(
        lengths, 1
    )
    return records(
        lang_pred=pa.array([*limits, UNDETERMINED]).take(best_index),
        score=np.where(
            is_undetermined,
            0.0,
            np.exp2(-np.logaddexp2.reduce([*(min_bits - bits), min_bits - threshold])),
        ),
        cross_entropy=pa.array(min_bits / np.maximum(lengths, 1), mask=is_undetermined),
        rejected=(lengths == 0) | (min_bits > threshold),
    )
