"""Collocation mining: find phrases that occur far more often than the frequencies of their parts predict.

The first pass finds the hashes of candidate frequent phrases (see ``frequent_keys``). The second pass counts only
those candidates, by exact text. Every subphrase of a frequent phrase is also frequent, so scoring reuses these counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    make_valid_utf8,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from binderlake.llm import arrays
from binderlake.llm.frames import Store, measured, to_valid_utf8, working_tables
from binderlake.llm.frequent_keys import KeySpace, find_candidate_keys
from binderlake.operators.joins import lookup_join
from binderlake.operators.selection import top_k_per_group
from binderlake.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"

# Maximum number of candidate keys to broadcast (32 MB). Larger sets are joined to the texts that contain them.
MAX_BROADCAST_KEYS = 4_000_000

# Text block size for counting phrases, and the approximate number of phrases one task aggregates or ranks.
_COUNTED_BYTES = 2 << 20
_MAX_BUFFERED_PHRASES = 600_000
_RANKED_PHRASES = 1_000_000
# A task emits a count for most frequent phrases regardless of its input size, so give it this much text per count.
_TEXT_BYTES_PER_COUNT = 1 << 10

_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IS_WORD_BYTE = ~_IS_SEGMENT_DELIMITER & ~np.isin(np.arange(256), list(b" \t"))

_COUNTS_SCHEMA = "lang string, phrase string, count bigint"


def mine_collocations(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    covered_percent: int = 100,
) -> DataFrame:
    """Score the phrases of 2 to ``max_words`` words that occur at least ``min_count`` times within a ``lang``.

    Returns ``lang, phrase, a, l, r, n, score``, where ``a`` is the phrase count and ``n`` is the language's total
    word count. Each two-way split has left and right counts ``l`` and ``r`` and the score
    ``floor(1000 * a * n / (l * r))``, computed exactly. The lowest-scoring split is used, with ties going to the
    first. A phrase is dropped if a longer frequent phrase containing it has at least ``covered_percent`` percent
    of its count. See :func:`frequent_phrases` for input handling.
    """
    counts = frequent_phrases(documents, min_count, max_words)
    words, a = split("phrase", " "), col("a")
    phrases = counts.filter(size(words) > 1).withColumnRenamed("count", "a")

    # Slot k is the first k words and slot -k is the rest. Slot 0 is the empty phrase, which has the total word count.
    def extract_part(slot: Column) -> Column:
        part_words = when(slot >= 0, F.slice(words, 1, slot)).otherwise(
            F.slice(words, 1 - slot, max_words)
        )
        return struct(slot.alias("slot"), array_join(part_words, " ").alias("part"))

    parts = phrases.select(
        "*", inline(transform(sequence(1 - size(words), size(words) - 1), extract_part))
    )
    part_counts = lookup_join(
        parts,
        counts.withColumnRenamed("phrase", "part"),
        ["lang", "part"],
        spread_by=["phrase"],
    )
    # Extending a phrase never increases its count, so any covered phrase is also covered by a one-word extension.
    is_covered = _to_decimal(a) * 100 >= _to_decimal(col("count")) * covered_percent
    covered = (
        part_counts.filter(is_covered)
        .select("lang", col("part").alias("phrase"))
        .distinct()
    )

    def score_split(k: Column) -> Column:
        left, right, n = (col("counts")[slot] for slot in (k, -k, 0))
        score = call_function(
            "div",
            _to_decimal(a) * 1000 * _to_decimal(n),
            _to_decimal(left) * _to_decimal(right),
        )
        return struct(
            score.alias("score"),
            k.alias("k"),
            left.alias("l"),
            right.alias("r"),
            n.alias("n"),
        )

    return (
        part_counts.groupBy("lang", "phrase")
        .agg(
            F.max(a).alias("a"),
            map_from_entries(collect_list(struct("slot", "count"))).alias("counts"),
        )
        .join(covered, ["lang", "phrase"], "left_anti")
        .withColumn(
            "weakest",
            array_min(transform(sequence(lit(1), size(words) - 1), score_split)),
        )
        .select(
            "lang",
            "phrase",
            "a",
            "weakest.l",
            "weakest.r",
            "weakest.n",
            "weakest.score",
        )
    )


def top_collocations(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` phrases per language with their ``rank``, by descending ``score`` and ``a``, then phrase.

    If there are too many phrases for one task to rank, they are first reduced to the top ``k`` per hash bucket.
    """
    order = [desc("score"), desc("a"), "phrase"]
    candidates, count = measured(
        lambda df: materialize(df, "collocations"), scored, F.count("*")
    )
    while (num_buckets := count // max(_RANKED_PHRASES, 2 * k)) > 1:
        bucketed = candidates.withColumn(
            "heat", pmod(xxhash64("phrase", lit(num_buckets)), lit(num_buckets))
        )
        candidates = top_k_per_group(bucketed, ["lang", "heat"], order, k)
        count = num_buckets * k
    other_cols = (column for column in scored.columns if column != "lang")
    return top_k_per_group(candidates, ["lang"], order, k).select(
        "lang", expr("bigint(position) AS rank"), *other_cols
    )


def frequent_phrases(
    documents: DataFrame, min_count: int = 100, max_words: int = 5
) -> DataFrame:
    """Return ``lang, phrase, count`` for phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    ASCII letters are lowercased. Words are separated by spaces and tabs, and phrases never cross a line break or
    any of ``.,;:!?``. Overlapping occurrences are counted. The count of the empty phrase is the total word count.

    Only ``text`` and ``lang`` are read. A null language defaults to ``und``, and null text is treated as empty. Texts
    are never truncated, duplicate rows are each counted, and empty input produces empty output.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("A phrase has at least one word and occurs at least once.")
    spark = documents.sparkSession
    lang = make_valid_utf8(coalesce("lang", lit(UNKNOWN_LANGUAGE)))
    texts = documents.select(
        lang.alias("lang"),
        xxhash64(lang).alias("lang_hash"),
        to_valid_utf8("text").alias("text"),
    )
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    key_space = KeySpace.for_mass(spark, total_bytes)

    def hash_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in arrays.block_slices(batch["text"]):
            yield from _hash_phrases(batch[block], max_words)

    with working_tables(spark) as store:
        candidates, num_keys = measured(
            store,
            find_candidate_keys(texts, hash_batch, key_space, min_count),
            F.count("*"),
        )
        if num_keys <= MAX_BROADCAST_KEYS:
            bytes_per_task = _TEXT_BYTES_PER_COUNT * (
                min(num_keys, _MAX_BUFFERED_PHRASES // 2) + 1
            )
            num_partitions = max(
                total_bytes // bytes_per_task, spark.sparkContext.defaultParallelism
            )
            partial_counts = _count_map_side(
                texts.coalesce(num_partitions), candidates, key_space, max_words
            )
        else:
            partial_counts = _count_in_chunks(
                texts,
                candidates,
                key_space,
                max_words,
                total_bytes // _COUNTED_BYTES + 1,
                store,
            )
        totals = partial_counts.groupBy("lang", "phrase").agg(
            F.sum("count").alias("count")
        )
        return materialize(totals.filter(col("count") >= min_count), "frequent-phrases")


def _count_map_side(
    texts: DataFrame, candidates: DataFrame, key_space: KeySpace, max_words: int
) -> DataFrame:
    broadcast_keys = texts.sparkSession.sparkContext.broadcast(
        np.sort(candidates.toArrow()["key"].to_numpy())
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[rows]
            for batch in batches
            for rows in arrays.block_slices(batch["text"], _COUNTED_BYTES)
        )
        return _combine_partial_counts(
            counts
            for block in blocks
            for counts in _count_phrases(
                block, broadcast_keys.value, key_space, max_words
            )
        )

    return texts.mapInArrow(count_partition, _COUNTS_SCHEMA)


def _combine_partial_counts(
    partial_counts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts across a task's blocks, flushing the buffer when it grows too large."""

    def sum_counts(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(batches).group_by(
            ["lang", "phrase"], use_threads=False
        )
        return (
            grouped.aggregate([("count", "sum")])
            .rename_columns({"count_sum": "count"})
            .to_batches()
        )

    buffer = []
    for counts in partial_counts:
        buffer.append(counts)
        if sum(map(len, buffer)) > _MAX_BUFFERED_PHRASES:
            buffer = sum_counts(buffer)
            if sum(map(len, buffer)) > _MAX_BUFFERED_PHRASES // 2:
                yield from buffer
                buffer = []
    if buffer:
        yield from sum_counts(buffer)


def _count_in_chunks(
    texts: DataFrame,
    candidates: DataFrame,
    key_space: KeySpace,
    max_words: int,
    num_chunks: int,
    store: Store,
) -> DataFrame:
    """Count phrases per chunk of texts, semi-joining each chunk's distinct keys against the candidate keys."""

    def extract_keys(chunk: pa.Table) -> pa.Table:
        (block,) = chunk.combine_chunks().to_batches()
        keys = np.unique(
            key_space.keys(np.concatenate(list(_hash_phrases(block, max_words))))
        )
        return pa.table({"chunk": pa.repeat(block["chunk"][0], len(keys)), "key": keys})

    def count_chunk(chunk: pa.Table, chunk_keys: pa.Table) -> pa.Table:
        (block,) = chunk.combine_chunks().to_batches()
        return pa.Table.from_batches(
            _count_phrases(
                block, np.sort(chunk_keys["key"].to_numpy()), key_space, max_words
            )
        )

    chunked = store(
        texts.withColumn(
            "chunk", pmod(xxhash64(monotonically_increasing_id()), lit(num_chunks))
        )
    )
    matched_keys = (
        chunked.groupBy("chunk")
        .applyInArrow(extract_keys, "chunk bigint, key bigint")
        .join(candidates, "key", "left_semi")
    )
    return (
        chunked.groupBy("chunk")
        .cogroup(matched_keys.groupBy("chunk"))
        .applyInArrow(count_chunk, _COUNTS_SCHEMA)
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all words, each word's text index, and a mask of whether the next word is in the same segment."""
    lines = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.binary()), b"", b"\n"
    )
    data, offsets = arrays.unpack(lines)
    in_word = _IS_WORD_BYTE.take(data)
    starts, ends = arrays.find_true_runs(in_word)
    same_segment = np.ones(len(starts) + 1, bool)
    same_segment[
        np.searchsorted(starts, np.flatnonzero(_IS_SEGMENT_DELIMITER.take(data)))
    ] = False
    words = arrays.pack(data[in_word], arrays.lengths_to_offsets(ends - starts))
    return (
        words,
        arrays.offsets_to_segment_ids(np.searchsorted(starts, offsets)),
        same_segment[1:],
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = arrays.unpack(words)
    return arrays.hash_segments(data, offsets[:-1], offsets[1:])


def _extend_phrase_hashes(
    phrase_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    return arrays.mix64(phrase_hashes * arrays.GOLDEN_RATIO + word_hashes)


def _hash_phrases(block: pa.RecordBatch, max_words: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all phrase occurrences, one array per phrase length, seeded with the language hash."""
    words, text_ids, has_next = _tokenize(block["text"])
    word_hashes = _hash_words(words)
    ends = np.arange(len(words))
    hashes = block["lang_hash"].to_numpy().view(np.uint64)[text_ids]
    for _ in range(max_words):
        hashes = _extend_phrase_hashes(hashes, word_hashes[ends])
        yield hashes
        can_extend = has_next[ends]
        hashes = hashes[can_extend]
        ends = ends[can_extend] + 1


def _count_phrases(
    block: pa.RecordBatch, wanted: np.ndarray, key_space: KeySpace, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield counts of the phrases whose keys are in ``wanted``, one batch per phrase length starting at 0.

    Each phrase is identified by its (prefix id, last word id) pair, so hash collisions cannot affect the counts.
    Only candidate phrases are extended.
    """
    words, text_ids, has_next = _tokenize(block["text"])
    encoded = words.dictionary_encode()
    languages = block["lang"].dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.string())
    word_ids = encoded.indices.to_numpy()
    word_hashes = _hash_words(vocabulary)
    first_text_ids = np.unique(languages.indices.to_numpy(), return_index=True)[1]

    langs = languages.dictionary
    phrases = pa.repeat("", len(languages.dictionary))
    hashes = block["lang_hash"].to_numpy().view(np.uint64)[first_text_ids]
    phrase_ids = languages.indices.to_numpy().astype(np.int64)[text_ids]
    ends = np.arange(len(words))
    yield pa.record_batch(
        {
            "lang": langs,
            "phrase": phrases,
            "count": np.bincount(phrase_ids, minlength=len(langs)),
        }
    )
    for separator in ["", *" " * (max_words - 1)]:
        pairs = pa.array(
            phrase_ids * len(vocabulary) + word_ids[ends]
        ).dictionary_encode()
        prefix_ids, last_word_ids = np.divmod(
            pairs.dictionary.to_numpy(), len(vocabulary)
        )
        hashes = _extend_phrase_hashes(hashes[prefix_ids], word_hashes[last_word_ids])
        phrase_ids = pairs.indices.to_numpy()
        is_candidate = arrays.isin_sorted(key_space.keys(hashes), wanted)
        prefix_ids = prefix_ids[is_candidate]
        last_word_ids = last_word_ids[is_candidate]
        hashes = hashes[is_candidate]
        langs = langs.take(prefix_ids)
        phrases = pc.binary_join_element_wise(
            phrases.take(prefix_ids), vocabulary.take(last_word_ids), separator
        )
        yield pa.record_batch(
            {
                "lang": langs,
                "phrase": phrases,
                "count": np.bincount(phrase_ids)[is_candidate],
            }
        )
        can_extend = is_candidate[phrase_ids] & has_next[ends]
        phrase_ids = (is_candidate.cumsum() - 1)[phrase_ids[can_extend]]
        ends = ends[can_extend] + 1


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19,0)")
