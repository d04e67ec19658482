"""Compression-based toxicity classifier that compares the size of text windows under two zstandard dictionaries.

Most of a toxic text is non-toxic, so dictionaries built from each class's most frequent strings would be
nearly identical. The toxic dictionary is therefore trained on the phrases that discriminate between the classes.

There are two window sizes, each with its own pair of dictionaries. Overlapping multi-word windows detect toxic
phrases, even those made of harmless words. Single-word windows detect insults that surrounding words would dilute.
The weights for the window counts at each toxicity level are calibrated on held-out texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count_if,
    desc,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from binderlake.llm import arrays
from binderlake.llm.compression import make_compressed_size_fn
from binderlake.llm.fitting import minimize, sigmoid
from binderlake.llm.frames import Store, apply_in_blocks, to_valid_utf8, working_tables
from binderlake.operators.selection import union_all

# Dictionaries are trained once per held-out fold, for calibration, and once on the full sample.
_NUM_FOLDS = 4

# Maximum number of words in a dictionary phrase.
_MAX_PHRASE_WORDS = 4
# A phrase is toxic if the log-likelihood ratio of its counts exceeds _MIN_EVIDENCE. The ratio compares
# toxic texts having _TOXIC_SHARE of its occurrences against the baseline share.
_MIN_EVIDENCE, _TOXIC_SHARE = 5.0, 0.9
# Long phrases are far more numerous, so more stand out by chance. Each extra word raises the threshold.
_EVIDENCE_PER_WORD = 2.0
# Each toxic text splits one vote among its toxic phrases. Phrases found only in duplicates of one text stay below this.
_MIN_VOTES = 0.1
# Size of the bitmap filter that restricts counting across all texts to phrases repeated in toxic texts.
_FILTER_BITS = 1 << 26
# Byte budget for the most frequent non-toxic phrases. A larger one would erode the savings from toxic phrases.
_COMMON_PHRASE_BYTES = 2_000

# Size and stride of multi-word windows. They overlap so that every phrase fits entirely in some window.
WINDOW_WORDS, WINDOW_STEP = 16, 12

# Toxicity level thresholds, comparing the compressed size under the non-toxic dictionary with the toxic one:
# a ratio for single words, and a difference in bytes for multi-word windows.
WORD_RATIO_THRESHOLDS = (1.2, 1.5, 1.9, 2.4)
WINDOW_SAVINGS_THRESHOLDS = (2, 4, 6, 9, 13)
# Per-task cache of word levels: the number of entries (about 40 MB) before it is cleared, and the longest cached word.
_REMEMBERED_WINDOWS = 400_000
_REMEMBERED_BYTES = 32


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the zstandard dictionaries for single words and multi-word windows."""

    toxic_words: bytes = b""
    ordinary_words: bytes = b""
    toxic_phrases: bytes = b""
    ordinary_phrases: bytes = b""


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the weights that map window count features to log odds."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 40_000,
    dictionary_entries: int = 2_000,
) -> ToxicityModel:
    """Train on the full texts of at most ``max_labelled`` of the ``labels`` (``doc_id, toxic``), sampled by hash.

    Label rows containing a null are ignored. Each id is used once, with its minimum text, and is toxic if
    any of its labels is. Near-duplicate texts are deduplicated. Without a toxic example, the model gives
    every text a low score.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    sampled_labels = labels_by_doc.agg(
        bool_or(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id")).limit(max_labelled)
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    with working_tables(documents.sparkSession) as store:
        sample = texts.groupBy("doc_id", "toxic").agg(
            F.min(to_valid_utf8("text")).alias("text")
        )
        fingerprinted = sample.withColumn(
            "original", apply_in_blocks(_min_phrase_hashes, col("text"), "long")
        )
        deduplicated = fingerprinted.groupBy("original", "toxic").agg(
            F.min("text").alias("text")
        )
        sample = store(
            deduplicated.withColumn("fold", pmod(F.hash("text"), lit(_NUM_FOLDS)))
        )
        *fold_dictionaries, final_dictionaries = _train_dictionaries(
            sample, dictionary_entries, store
        )
        held_out = union_all(
            sample.filter(col("fold") == fold).select(
                "toxic",
                apply_in_blocks(
                    partial(_extract_feature_lists, dictionaries, {}),
                    col("text"),
                    "array<double>",
                ).alias("features"),
            )
            for fold, dictionaries in enumerate(fold_dictionaries)
        )
        return ToxicityModel(final_dictionaries, _calibrate(held_out.toArrow()))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, based solely on all of that text's windows.

    A null or empty text gets the same score as any text with no toxic windows. Rows are scored independently,
    without a shuffle, so identical texts get the same score, duplicates are preserved and empty input gives empty output.
    """
    remembered: dict[bytes, int] = {}

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                (
                    _extract_features(model.dictionaries, remembered, texts)
                    * model.weights
                ).sum(axis=1)
            )
        )

    return documents.withColumn(
        "score", apply_in_blocks(score_batch, to_valid_utf8("text"), "double", 1 << 21)
    )


def _tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of all words with a space on each side, the space positions, and each text's word offsets."""
    data, starts, ends, offsets = arrays.split_normalized_words(texts)
    space_offsets = arrays.lengths_to_offsets(ends - starts + 1)
    word_bytes = np.append(
        data[arrays.concat_ranges(starts - 1, ends - starts + 1)], np.uint8(0)
    )
    word_bytes[space_offsets] = ord(" ")
    return word_bytes, space_offsets, offsets


def _iter_phrase_hashes(
    word_bytes: np.ndarray, space_offsets: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text index, first word index and hash of every phrase, for each phrase length from one word up."""
    text_ids = arrays.offsets_to_segment_ids(offsets)
    word_hashes = arrays.hash_segments(
        word_bytes, space_offsets[:-1], space_offsets[1:]
    )
    phrase_starts = np.arange(len(text_ids))
    hashes = np.zeros(len(text_ids), np.uint64)
    for word_offset in range(_MAX_PHRASE_WORDS):
        in_bounds = phrase_starts + word_offset < offsets[text_ids[phrase_starts] + 1]
        phrase_starts = phrase_starts[in_bounds]
        hashes = arrays.mix64(
            hashes[in_bounds] + word_hashes[phrase_starts + word_offset]
        )
        yield text_ids[phrase_starts], phrase_starts, hashes.view(np.int64)


def _min_phrase_hashes(texts: pa.Array) -> pa.Array:
    """Return the MinHash of each text's longest phrases, which near-duplicates usually share."""
    min_hashes = np.zeros(len(texts), np.int64)
    for text_ids, _, hashes in _iter_phrase_hashes(*_tokenize_texts(texts)):
        text_starts = np.flatnonzero(arrays.is_run_start(text_ids))
        min_hashes[text_ids[text_starts]] = np.minimum.reduceat(hashes, text_starts)
    return pa.array(min_hashes)


def _build_repeated_phrase_filter(texts: DataFrame) -> np.ndarray:
    """Build a bitmap filter with a bit set for each phrase that occurs more than once."""

    def hash_to_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch["text"][rows]
            for batch in batches
            for rows in arrays.block_slices(batch["text"])
        ):
            for *_, hashes in _iter_phrase_hashes(*_tokenize_texts(block)):
                yield pa.record_batch({"bit": hashes % _FILTER_BITS})

    repeated_bits = (
        texts.select("text")
        .mapInArrow(hash_to_bit_positions, "bit long")
        .groupBy("bit")
        .count()
        .filter("count > 1")
    )
    packed_bits = repeated_bits.groupBy(expr("bit DIV 64 AS place")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) bits")
    )
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    packed_table = packed_bits.toArrow()
    bitmap[packed_table["place"].to_numpy()] = packed_table["bits"].to_numpy()
    return bitmap


def _extract_phrase_occurrences(
    texts: DataFrame, phrase_filter: np.ndarray
) -> DataFrame:
    """Return ``original, toxic, fold, phrase, words`` for each text's distinct phrases that pass ``phrase_filter``."""

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows]
            for batch in batches
            for rows in arrays.block_slices(batch["text"])
        ):
            word_bytes, space_offsets, offsets = _tokenize_texts(block["text"])
            for num_words, (text_ids, phrase_starts, hashes) in enumerate(
                _iter_phrase_hashes(word_bytes, space_offsets, offsets), 1
            ):
                matches = np.flatnonzero(
                    phrase_filter[hashes % _FILTER_BITS // 64] >> hashes % 64 & 1
                )
                distinct = matches[
                    np.unique(hashes[matches] ^ text_ids[matches], return_index=True)[1]
                ]
                starts = space_offsets[phrase_starts[distinct]]
                lengths = (
                    space_offsets[phrase_starts[distinct] + num_words]
                    - space_offsets[phrase_starts[distinct]]
                )
                phrases = arrays.pack(
                    word_bytes[arrays.concat_ranges(starts, lengths)],
                    arrays.lengths_to_offsets(lengths),
                )
                source_rows = block.drop_columns("text").take(text_ids[distinct])
                yield source_rows.append_column("phrase", phrases).append_column(
                    "words", pa.repeat(num_words, len(distinct))
                )

    schema = "original long, toxic boolean, fold int, phrase binary, words long"
    return texts.select("original", "toxic", "fold", "text").mapInArrow(
        extract_occurrences, schema
    )


def _train_dictionaries(
    sample: DataFrame, max_entries: int, store: Store
) -> list[CompressionDictionaries]:
    """Train dictionaries with each fold held out, then on all folds, with at most ``max_entries`` per category."""
    length = octet_length("text")
    toxic_texts = sample.filter("toxic")
    byte_totals = sample.agg(F.sum(when(col("toxic"), length)), F.sum(length)).first()
    baseline_share = min(((byte_totals[0] or 0) + 1) / ((byte_totals[1] or 0) + 2), 0.5)
    phrase_filter = _build_repeated_phrase_filter(toxic_texts)

    def count_excluding_fold(fold: int) -> Column:
        is_training = col("fold") != fold
        return struct(
            count_if(is_training & col("toxic")),
            count_if(is_training & ~col("toxic")),
            lit(fold),
        )

    log_likelihood_ratio = col("in_toxic") * math.log(_TOXIC_SHARE / baseline_share)
    log_likelihood_ratio += col("in_ordinary") * math.log(
        (1 - _TOXIC_SHARE) / (1 - baseline_share)
    )
    classified_phrases = store(
        _extract_phrase_occurrences(sample, phrase_filter)
        .groupBy("phrase", "words")
        .agg(array(*map(count_excluding_fold, range(_NUM_FOLDS + 1))).alias("counts"))
        .select(
            "phrase",
            "words",
            inline("counts").alias("in_toxic", "in_ordinary", "left_out"),
        )
        .withColumn(
            "toxic",
            log_likelihood_ratio
            > _MIN_EVIDENCE + _EVIDENCE_PER_WORD * (col("words") - 1),
        )
        .filter(col("toxic") | (log_likelihood_ratio < 0) & (col("in_ordinary") > 1))
        .select(
            "left_out",
            "toxic",
            (col("words") == 1).alias("is_word"),
            "phrase",
            "in_ordinary",
            "in_toxic",
        )
    )

    dictionary_keys = ["left_out", "toxic", "is_word"]
    # Weight votes by count, so a phrase that only extends a more common one by an adjacent word gets little.
    weight = col("in_toxic") ** 2
    text_window = Window.partitionBy("left_out", "original")
    vote = when(col("is_word"), 1 / count_if("is_word").over(text_window))
    toxic_entries = (
        _extract_phrase_occurrences(toxic_texts, phrase_filter)
        .join(classified_phrases, ["phrase", "toxic"])
        .filter(col("fold") != col("left_out"))
        .withColumn("vote", vote.otherwise(weight / F.sum(weight).over(text_window)))
        .groupBy(*dictionary_keys, "phrase")
        .agg(F.round(F.sum("vote"), 9).alias("votes"))
        .filter(col("votes") >= _MIN_VOTES)
    )
    rank_window = Window.partitionBy(*dictionary_keys).orderBy(desc("votes"), "phrase")
    non_toxic_entries = classified_phrases.filter(~col("toxic")).drop("in_toxic")
    ranked = toxic_entries.union(non_toxic_entries).withColumn(
        "place", row_number().over(rank_window)
    )
    top_entries = sorted(
        ranked.filter(col("place") <= max_entries).collect(),
        key=lambda entry: -entry.place,
    )

    def get_phrases(*dictionary_key: object) -> list[bytes]:
        return [entry.phrase for entry in top_entries if entry[:3] == dictionary_key]

    categories = list(product((True, False), repeat=2))
    return [
        _build_dictionaries(*(get_phrases(fold, *category) for category in categories))
        for fold in range(_NUM_FOLDS + 1)
    ]


def _build_dictionaries(
    toxic_unigrams: list[bytes],
    toxic_ngrams: list[bytes],
    common_unigrams: list[bytes],
    common_ngrams: list[bytes],
) -> CompressionDictionaries:
    """Build dictionaries from toxic and non-toxic words and phrases, each sorted by ascending importance.

    Common phrases, and the individual harmless words of toxic phrases, occur in both classes. They are placed at the
    same distance from the end of both dictionaries so they cost the same under either. Common phrases containing such
    a word are excluded because they would reduce the savings from the toxic phrase.
    """
    toxic_words, toxic_phrases, ordinary_words = (
        b"".join(entries) + b" "
        for entries in (toxic_unigrams, toxic_ngrams, common_unigrams)
    )
    harmless_words = set(toxic_phrases.split()) - set(toxic_words.split())
    shared_prefix = b"".join(
        phrase for phrase in common_ngrams if harmless_words.isdisjoint(phrase.split())
    )[-_COMMON_PHRASE_BYTES:]
    shared_prefix += b"".join(b" %b \n" % word for word in sorted(harmless_words))
    return CompressionDictionaries(
        toxic_words,
        ordinary_words,
        shared_prefix + toxic_phrases,
        shared_prefix + b"\x01" * len(toxic_phrases),
    )


def _extract_features(
    dictionaries: CompressionDictionaries, remembered: dict[bytes, int], texts: pa.Array
) -> np.ndarray:
    """Build the feature matrix: an intercept, plus window counts for each window size and toxicity level.

    Each count is divided by four thresholds (one window, two, one per 100 words, one per 50 words) and capped at 1.
    """
    word_bytes, space_offsets, offsets = _tokenize_texts(texts)
    num_words = np.diff(offsets)
    num_windows = np.maximum(
        -((WINDOW_WORDS - WINDOW_STEP - num_words) // WINDOW_STEP), num_words > 0
    )
    window_starts = offsets[:-1].repeat(
        num_windows
    ) + WINDOW_STEP * arrays.concat_ranges(0, num_windows)
    window_ends = np.minimum(
        window_starts + WINDOW_WORDS, offsets[1:].repeat(num_windows)
    )
    word_levels = _word_toxicity_levels(
        dictionaries, remembered, arrays.pack(word_bytes, space_offsets)
    )
    window_levels = _window_toxicity_levels(
        dictionaries,
        word_bytes.tobytes(),
        space_offsets[window_starts],
        space_offsets[window_ends] + 1,
    )

    def count_by_level(
        levels: np.ndarray, bounds: np.ndarray, thresholds: tuple
    ) -> list[np.ndarray]:
        return [
            np.diff(np.searchsorted(np.flatnonzero(levels > level), bounds))
            for level in range(len(thresholds))
        ]

    counts = count_by_level(
        word_levels, offsets, WORD_RATIO_THRESHOLDS
    ) + count_by_level(
        window_levels, arrays.lengths_to_offsets(num_windows), WINDOW_SAVINGS_THRESHOLDS
    )
    count_thresholds = (
        1,
        2,
        np.maximum(num_words / 100, 1),
        np.maximum(num_words / 50, 2),
    )
    features = (
        np.minimum(count / threshold, 1)
        for count in counts
        for threshold in count_thresholds
    )
    return np.column_stack([np.ones(len(texts)), *features])


def _word_toxicity_levels(
    dictionaries: CompressionDictionaries, remembered: dict[bytes, int], words: pa.Array
) -> np.ndarray:
    toxic_size = make_compressed_size_fn(dictionaries.toxic_words, thorough=True)
    non_toxic_size = make_compressed_size_fn(dictionaries.ordinary_words, thorough=True)

    def compute_level(word: bytes) -> int:
        ratio = non_toxic_size(word + b" ") / max(toxic_size(word + b" "), 1)
        level = ratio > 1 and sum(
            ratio >= threshold for threshold in WORD_RATIO_THRESHOLDS
        )
        if len(word) <= _REMEMBERED_BYTES:
            remembered[word] = level
        return level

    if len(remembered) > _REMEMBERED_WINDOWS:
        remembered.clear()
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    levels = [
        remembered[word] if word in remembered else compute_level(word)
        for word in distinct_words
    ]
    return np.array(levels, np.int8)[encoded.indices.to_numpy()]


def _window_toxicity_levels(
    dictionaries: CompressionDictionaries,
    word_bytes: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    toxic_size = make_compressed_size_fn(dictionaries.toxic_phrases, thorough=True)
    non_toxic_size = make_compressed_size_fn(
        dictionaries.ordinary_phrases, thorough=True
    )
    windows = (
        word_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    return np.digitize(
        [non_toxic_size(window) - toxic_size(window) for window in windows],
        WINDOW_SAVINGS_THRESHOLDS,
    )


def _extract_feature_lists(
    dictionaries: CompressionDictionaries, remembered: dict[bytes, int], texts: pa.Array
) -> pa.Array:
    features = _extract_features(dictionaries, remembered, texts)
    return arrays.to_list_array(
        features.ravel(), features.shape[1] * np.arange(len(texts) + 1)
    )


def _calibrate(held_out: pa.Table) -> np.ndarray:
    """Fit a logistic regression on held-out features, adding the empty text as an extra non-toxic example."""
    empty_text_features = _extract_features(
        CompressionDictionaries(), {}, pa.array([""])
    )
    features = np.vstack([empty_text_features, *held_out["features"].to_numpy()])
    examples = np.column_stack(
        [np.append(False, held_out["toxic"].to_numpy()), features]
    )
    examples, counts = np.unique(examples, axis=0, return_counts=True)
    labels, features = examples[:, 0], examples[:, 1:]

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        return (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds),
            counts * (sigmoid(log_odds) - labels) @ features,
        )

    return minimize(compute_loss_and_gradient, features.shape[1], penalty=0.1)
