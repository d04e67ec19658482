"""Detect benchmark contamination: documents that contain a benchmark item, verbatim or paraphrased.

Corpus and benchmark passages are embedded in a shared latent semantic space (see ``latent``).
Paraphrases are found by comparing every corpus passage with the benchmark passages by cosine similarity.
An exact n-gram lookup also runs so that no verbatim copy is missed. A window around each similar passage
and each n-gram hit is aligned with the full item by longest common subsequence (LCS) and searched for
the item's answer. The corpus is tokenized once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from binderlake.llm import arrays, latent
from binderlake.llm.frames import (
    apply_in_blocks,
    measured,
    row_key,
    to_valid_utf8,
    with_findings,
    working_tables,
)
from binderlake.operators.selection import union_all
from binderlake.sources.scratch import materialize

# Number of trailing words used as the answer when an item has no explicit answer.
_CLOSING_WORDS = 3
# Common words align by chance, so a match must also cover this fraction of the item's total IDF weight.
# Words of an explicit answer count toward the threshold; the trailing words are already part of the item.
_MIN_WEIGHT_SHARE = 0.5
# The prefilter skips an item's lowest-IDF words while their total stays below this fraction of the required weight.
_LIGHT_SHARE = 0.8
# Word hashes are truncated to this many bits, which caps the vocabulary of any benchmark at 64 MB.
_WORD_BITS = 24
# Cosine similarities are computed in square tiles with this many passages per side.
_TILE_SIZE = 512
_WORDS_PER_STEP = 1 << 15

_MATCH_SCHEMA = "item_id long, overlap double, cosine double, answer_found boolean"


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for the contamination search.

    A passage is a candidate if its similarity is at least ``min_cosine`` in a ``rank``-dimensional space. A candidate
    covering half the item's IDF weight is confirmed if at least ``min_overlap`` of the item's words appear in order,
    or ``min_overlap_with_answer`` if the answer also appears. An exact match of ``min_run`` consecutive words, or of
    an entire shorter item, is sufficient on its own. Each task searches for about ``block_bytes`` of the benchmark.
    Splitting a larger benchmark adds tasks to the same job without changing the matches.
    """

    rank: int = 128
    power_iterations: int = 1
    min_cosine: float = 0.45
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    block_bytes: int = 2 << 20
    min_run: int = 13


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    words: list[int]
    answer: list[int]
    weights: dict[int, float]
    needed_weight: float

    @classmethod
    def of(
        cls, item_id: int | None, words: list[int], answer: list[int], idf: np.ndarray
    ) -> _BenchmarkItem:
        term_weights = dict(
            zip(
                words + answer,
                idf[latent.term_column_indices(np.array(words + answer))].tolist(),
            )
        )
        needed_weight = _MIN_WEIGHT_SHARE * sum(map(term_weights.get, set(words)))
        return cls(
            item_id,
            words,
            answer or words[-_CLOSING_WORDS:],
            term_weights,
            needed_weight,
        )


class _SeedIndex:
    """Exact-match index of the word n-grams in benchmark items."""

    def __init__(self, words_by_item: dict[int, list[int]], ngram_size: int):
        self._length = ngram_size
        ngram_counts = np.array(
            [len(words) - ngram_size + 1 for words in words_by_item.values()]
        )
        item_indices = np.repeat(list(words_by_item), ngram_counts)
        positions = arrays.concat_ranges(0, ngram_counts)
        starts = arrays.concat_ranges(
            arrays.lengths_to_offsets(ngram_counts + ngram_size - 1)[:-1], ngram_counts
        )
        hashes = self._hash(np.concatenate(list(words_by_item.values())))[starts]
        order = np.argsort(hashes)
        unique_hashes, self._firsts, self._counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self._hashes = pa.array(unique_hashes)
        self._numbers = item_indices[order]
        self._places = positions[order]

    def hits(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield n-gram hits in concatenated texts, in the format of :func:`_find_candidates` with a cosine of -inf."""
        for chunk_start in range(0, len(words) - self._length + 1, _WORDS_PER_STEP):
            hashes = self._hash(
                words[chunk_start : chunk_start + _WORDS_PER_STEP + self._length - 1]
            )
            ngram_ids = pc.index_in(hashes, self._hashes).fill_null(-1).to_numpy()
            hit_indices = np.flatnonzero(ngram_ids >= 0)
            for block_slice in arrays.block_slices_from_lengths(
                self._counts[ngram_ids[hit_indices]]
            ):
                hit_ngrams = ngram_ids[hit_indices[block_slice]]
                seeds = arrays.concat_ranges(
                    self._firsts[hit_ngrams], self._counts[hit_ngrams]
                )
                positions = (chunk_start + hit_indices[block_slice]).repeat(
                    self._counts[hit_ngrams]
                )
                rows = np.searchsorted(offsets, positions, side="right") - 1
                columns = np.stack(
                    [
                        rows,
                        self._numbers[seeds],
                        positions - offsets[rows] - self._places[seeds],
                    ]
                )
                columns = columns[:, np.lexsort(columns[::-1])]
                is_first = np.diff(columns, prepend=-1).any(axis=0)
                yield *columns[:, is_first], np.full(is_first.sum(), -np.inf)

    def _hash(self, words: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(words) - self._length + 1, np.uint64)
        for shift in range(self._length):
            hashes *= arrays.GOLDEN_RATIO
            hashes += words[shift : shift + len(hashes)].astype(np.uint64)
        return hashes


class _ItemWeights:
    """IDF weights of all items' words, stored as flat arrays for vectorized candidate filtering."""

    def __init__(self, items: list[_BenchmarkItem]):
        self._sizes = np.array([len(item.weights) for item in items])
        self._offsets = arrays.lengths_to_offsets(self._sizes)
        ranked_terms = [
            sorted(item.weights.items(), key=lambda entry: -entry[1]) for item in items
        ]
        terms, self._weights = map(np.array, zip(*chain.from_iterable(ranked_terms)))
        self._terms = terms << 32
        # Allow for floating-point error so that a different summation order cannot drop a match.
        self._needed = np.array([item.needed_weight for item in items]) * (1 - 1e-9)
        cumulative_weights = [
            weights[::-1].cumsum()
            for weights in np.split(self._weights, self._offsets[1:-1])
        ]
        low_idf_sums = [
            sums[sums < _LIGHT_SHARE * needed]
            for sums, needed in zip(cumulative_weights, self._needed)
        ]
        self._heavy_sizes = self._sizes - [len(sums) for sums in low_idf_sums]
        self._heavy_needed = self._needed - [
            sums.max(initial=0) for sums in low_idf_sums
        ]

    def suffice(
        self,
        words: np.ndarray,
        item_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the windows ``words[start:end]`` that meet their item's IDF weight threshold.

        High-IDF words are checked first. This usually shows that the remaining words could not reach the threshold.
        """
        mask = (
            self._held(words, self._heavy_sizes, item_indices, starts, ends)
            >= self._heavy_needed[item_indices]
        )
        remaining = item_indices[mask]
        mask[mask] = (
            self._held(words, self._sizes, remaining, starts[mask], ends[mask])
            >= self._needed[remaining]
        )
        return mask

    def _held(
        self,
        words: np.ndarray,
        top_k: np.ndarray,
        item_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        totals = np.zeros(len(item_indices))
        for chunk in arrays.block_slices_from_lengths(top_k[item_indices]):
            chunk_items = item_indices[chunk]
            start = starts[chunk]
            end = ends[chunk]
            positions = start.min() + np.flatnonzero(words[start.min() : end.max()])
            postings = np.append(
                np.sort(words[positions].astype(np.int64) << 32 | positions),
                np.iinfo(np.int64).max,
            )
            sizes = top_k[chunk_items]
            entries = arrays.concat_ranges(self._offsets[chunk_items], sizes)
            terms = self._terms[entries]
            in_window = postings[
                np.searchsorted(postings, terms | start.repeat(sizes))
            ] < (terms | end.repeat(sizes))
            totals[chunk] = arrays.sum_segments(
                self._weights[entries] * in_window, arrays.lengths_to_offsets(sizes)
            )
        return totals


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array of ``item_id, overlap, cosine, answer_found`` per item.

    ``benchmark`` requires ``item_id, text``; ``answer`` is optional. Words are case-insensitive alphanumeric
    sequences, and texts are searched in full. A text or item that is null or has no words never matches.
    Null and duplicate ids are preserved, duplicate rows get identical results, and either input may be empty.
    Matches are deduplicated per item id, keeping the highest overlap and breaking ties by highest cosine.
    """
    answer = to_valid_utf8("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        to_valid_utf8("text").alias("text"),
        answer.alias("answer"),
    )
    texts = documents.select(
        row_key().alias("key"), to_valid_utf8("text").alias("text")
    ).select("key.*", "text")
    findings = (
        _find_matches(items.distinct(), texts, search)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(
            F.max(struct("item_id", "overlap", "cosine", "answer_found")).alias("match")
        )
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_list("match")).alias("matches"))
    )

    def build_result(finding: Column) -> Column:
        matches = coalesce(
            finding["matches"], array().cast(f"array<struct<{_MATCH_SCHEMA}>>")
        )
        return struct(
            finding.isNotNull().alias("contaminated"), matches.alias("matches")
        )

    return with_findings(
        documents, materialize(findings, "contamination"), build_result
    )


def common_subsequence_length(first: list[int], second: list[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm that packs a dynamic programming row into an integer."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for word in second:
        matched = unmatched & position_masks.get(word, 0)
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(first) - unmatched.bit_count()


def _find_matches(
    items: DataFrame, texts: DataFrame, search: SearchConfig
) -> DataFrame:
    spark = texts.sparkSession
    schema = f"doc_id long, text_hash long, {_MATCH_SCHEMA}"
    words = apply_in_blocks(
        lambda batch: arrays.to_list_array(*_hash_words(batch)),
        concat_ws(" ", "text", "answer"),
        "array<int>",
    )
    vocabulary = (
        items.select(words.alias("word"))
        .select(explode("word"))
        .distinct()
        .toArrow()[0]
        .sort()
    )

    def encode(column: str) -> Column:
        return apply_in_blocks(
            partial(_encode_terms, vocabulary.combine_chunks()), col(column), "binary"
        )

    with working_tables(spark) as store:
        encoded_items = items.select(
            "item_id", encode("text").alias("terms"), encode("answer").alias("answer")
        )
        total_bytes = F.sum(length("terms") + length("answer") + 64)
        queries, total_bytes = measured(
            store, encoded_items.filter(length("terms") > 0), total_bytes
        )
        if not total_bytes:
            return spark.createDataFrame([], schema)
        corpus = store(
            texts.select("doc_id", "text_hash", encode("text").alias("terms"))
        )
        idf, passages = latent.compute_idf(corpus, queries, len(vocabulary) + 1)
        space = latent.compute_term_vectors(
            corpus, queries, passages, idf, search.rank, search.power_iterations
        )

        def scan_corpus(block: DataFrame) -> DataFrame:
            return corpus.mapInArrow(
                partial(
                    _scan_for_matches,
                    search,
                    space,
                    idf,
                    block.toArrow().sort_by("terms"),
                ),
                schema,
            )

        num_blocks = math.ceil(total_bytes / search.block_bytes)
        block_id = pmod(xxhash64(*queries.columns), lit(num_blocks))
        return materialize(
            union_all(
                scan_corpus(queries.filter(block_id == i)) for i in range(num_blocks)
            ),
            "matches",
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, starts, ends, offsets = arrays.split_normalized_words(texts)
    return (
        arrays.hash_segments(data, starts, ends) >> np.uint64(64 - _WORD_BITS)
    ).astype(np.int32), offsets


def _encode_terms(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    hashes, offsets = _hash_words(texts)
    return arrays.pack(
        pc.index_in(hashes, vocabulary).fill_null(-1).to_numpy() + 1, offsets
    )


def _scan_for_matches(
    search: SearchConfig,
    space: np.ndarray,
    idf: np.ndarray,
    block: pa.Table,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not len(block):
        return
    queries, answers = (
        latent.unpack_terms(block[name].combine_chunks())
        for name in ("terms", "answer")
    )
    items = [
        _BenchmarkItem.of(*row, idf)
        for row in zip(
            block["item_id"].to_pylist(), queries.to_pylist(), answers.to_pylist()
        )
    ]
    weights = _ItemWeights(items)
    item_lengths = np.array([len(item.words) for item in items])
    items_by_ngram_size = {}
    for item_index, item in enumerate(items):
        items_by_ngram_size.setdefault(min(len(item.words), search.min_run), {})[
            item_index
        ] = item.words
    seed_indexes = [_SeedIndex(group, n) for n, group in items_by_ngram_size.items()]
    item_passages = _embed_passages(queries, space)
    for batch in batches:
        texts = latent.unpack_terms(batch["terms"])
        words, offsets = texts.values.to_numpy(), arrays.list_offsets(texts)
        best_matches: dict[tuple[int, int], tuple[float, float, bool, int, int]] = {}
        semantic_candidates = _find_candidates(
            texts, item_passages, space, search.min_cosine
        )
        exact_candidates = chain.from_iterable(
            seed_index.hits(words, offsets) for seed_index in seed_indexes
        )
        for check_weight, candidates in (True, semantic_candidates), (
            False,
            exact_candidates,
        ):
            for text_indices, item_indices, item_starts, cosines in candidates:
                padding = 2 * latent.SEGMENT_WORDS + item_lengths[item_indices] // 4
                starts = offsets[text_indices] + np.maximum(item_starts - padding, 0)
                ends = np.minimum(
                    offsets[text_indices]
                    + item_starts
                    + item_lengths[item_indices]
                    + padding,
                    offsets[text_indices + 1],
                )
                selection = (
                    weights.suffice(words, item_indices, starts, ends)
                    if check_weight
                    else slice(None)
                )
                columns = text_indices, item_indices, starts, ends, cosines
                for row, item_index, start, end, cosine in zip(
                    *(column[selection].tolist() for column in columns)
                ):
                    if evidence := _confirm(
                        items[item_index], words[start:end].tolist(), search
                    ):
                        match = evidence[0], cosine, evidence[1], start, end
                        best_matches[row, item_index] = max(
                            match, best_matches.get((row, item_index), match)
                        )
        rows, matches = [], []
        for (row, item_index), (
            overlap,
            cosine,
            has_answer,
            start,
            end,
        ) in best_matches.items():
            if cosine == -math.inf:
                cosine = _max_cosine_similarity(
                    words[start:end].tolist(), items[item_index].words, space
                )
            rows.append(row)
            matches.append(
                (
                    items[item_index].item_id,
                    overlap,
                    round(min(cosine, 1.0), 3),
                    has_answer,
                )
            )
        if rows:
            types = {
                "item_id": pa.int64(),
                "overlap": pa.float64(),
                "cosine": pa.float64(),
                "answer_found": pa.bool_(),
            }
            match_columns = {
                name: pa.array(values, types[name])
                for name, values in zip(types, zip(*matches))
            }
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in ("doc_id", "text_hash")}
                | match_columns
            )


def _embed_passages(texts: pa.Array, space: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the normalized embedding, text index and word offset of each passage in a small set of texts."""
    parts = (
        (latent.l2_normalize(batch.times(space)), batch.text, batch.first_word)
        for batch in latent.iter_passages(texts)
    )
    return tuple(map(np.concatenate, zip(*parts)))


def _find_candidates(
    texts: pa.Array,
    item_passages: tuple[np.ndarray, ...],
    space: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield similar passage pairs as columns: text index, item index, estimated word offset of the item, cosine."""
    item_vectors, item_indices, item_offsets = item_passages
    for batch in latent.iter_passages(texts):
        vectors = latent.l2_normalize(batch.times(space))
        for row_start, col_start in product(
            range(0, len(vectors), _TILE_SIZE), range(0, len(item_vectors), _TILE_SIZE)
        ):
            tile = item_vectors[col_start : col_start + _TILE_SIZE]
            cosines = (vectors[row_start : row_start + _TILE_SIZE] @ tile.T).ravel()
            hits = np.flatnonzero(cosines >= min_cosine)
            rows = row_start + hits // len(tile)
            cols = col_start + hits % len(tile)
            yield batch.text[rows], item_indices[cols], batch.first_word[
                rows
            ] - item_offsets[cols], cosines[hits]


def _max_cosine_similarity(
    first: list[int], second: list[int], space: np.ndarray
) -> float:
    """Return the highest cosine similarity between the passages of two texts."""
    first_vectors, second_vectors = (
        _embed_passages(pa.array([words]), space)[0] for words in (first, second)
    )
    return float((first_vectors @ second_vectors.T).max())


def _ngrams(words: list[int], ngram_size: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[shift:] for shift in range(ngram_size)))


def _confirm(
    item: _BenchmarkItem, window: list[int], search: SearchConfig
) -> tuple[float, bool] | None:
    """Return ``(overlap, has_answer)`` if the window matches the item or shares a long n-gram with it, else None."""
    meets_min_weight = (
        sum(map(item.weights.get, item.weights.keys() & window)) >= item.needed_weight
    )
    overlap = common_subsequence_length(item.words, window) / len(item.words)
    has_answer = any(
        window[start : start + len(item.answer)] == item.answer
        for start in range(len(window))
    )
    min_overlap = search.min_overlap_with_answer if has_answer else search.min_overlap
    if meets_min_weight and overlap >= min_overlap:
        return overlap, has_answer
    has_shared_ngram = not set(_ngrams(item.words, search.min_run)).isdisjoint(
        _ngrams(window, search.min_run)
    )
    return (overlap, has_answer) if has_shared_ngram else None
