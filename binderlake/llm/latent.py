"""Latent semantic analysis of overlapping passages using a distributed randomized SVD.

A text is a list of term IDs, with 0 for out-of-vocabulary words. A corpus stores it in the binary
column ``terms``, which Spark transfers much faster than an array. The passages are the rows of a TF-IDF
matrix A that is never materialized: the SVD only needs products with A's Gram matrix, and each task
multiplies by its own rows (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011).
The data shuffled and collected scales with the vocabulary, not the corpus.

A term is counted at most once in each half of a passage, so that repeated words do not dominate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from binderlake.llm import arrays

# Words per segment. A passage spans two segments, and consecutive passages overlap by one.
SEGMENT_WORDS = 16

# Maximum number of matrix columns. With a larger vocabulary, multiple terms map to the same column.
MAX_COLUMNS = 1 << 15

# Maximum number of passage vectors a task holds in memory, and of vectors summed in one step.
_PASSAGES_PER_STEP = 1 << 13
_CACHED_VECTORS = 256
# Number of chunks that each task's partial result is split into for aggregation.
_SUM_PARTS = 32
_OVERSAMPLING = 8
_MAX_SHRINKAGE = 3


@dataclass(frozen=True)
class Passages:
    """A batch of passages: a ``segments`` matrix, plus each passage's first segment, text index and word offset."""

    segments: np.ndarray
    first_segment: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    def term_counts(self, num_terms: int) -> np.ndarray:
        """Count the passages containing each term. Index 0 holds the total number of passages."""
        term_ids = np.sort(
            np.hstack(
                [
                    self.segments[self.first_segment],
                    self.segments[self.first_segment + 1],
                ]
            )
        )
        counts = np.bincount(
            term_ids[np.diff(term_ids, prepend=0) > 0], minlength=num_terms
        )
        counts[0] = len(term_ids)
        return counts

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return the sum of the term vectors in each passage."""
        sums = np.zeros((len(self.segments), term_vectors.shape[1]), np.float32)
        # Zeros sort first within a segment. Batch segments by zero count so the vectorized sum can skip the zeros.
        zero_counts = (self.segments == 0).sum(axis=1, dtype=np.uint8)
        order = np.argsort(zero_counts, kind="stable")
        for start in range(0, len(sums), _CACHED_VECTORS):
            chunk = sums[start : start + _CACHED_VECTORS]
            rows = order[start : start + _CACHED_VECTORS]
            buffer = np.empty_like(chunk)
            for term_ids in self.segments[rows, zero_counts[rows[0]] :].T.astype(
                np.intp, order="C"
            ):
                chunk += term_vectors.take(term_ids, axis=0, out=buffer, mode="clip")
        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        return sums.take(inverse[self.first_segment], axis=0) + sums.take(
            inverse[self.first_segment + 1], axis=0
        )

    def gram_times(self, term_vectors: np.ndarray) -> np.ndarray:
        """Multiply by the Gram matrix: sum the passage vectors from :meth:`times` over each term's occurrences."""
        passage_vectors = np.zeros(
            (len(self.segments) + 1, term_vectors.shape[1]), np.float32
        )
        passage_vectors[self.first_segment + 1] = self.times(term_vectors)
        segment_sums = passage_vectors[:-1] + passage_vectors[1:]
        positions = np.flatnonzero(self.segments)
        postings = np.sort(
            self.segments.ravel()[positions].astype(np.int64) << 32
            | positions // SEGMENT_WORDS
        )
        run_starts = np.flatnonzero(arrays.is_run_start(postings >> 32))
        frequencies = np.diff(run_starts, append=len(postings))
        segment_ids = postings & 0xFFFFFFFF
        product = np.zeros_like(term_vectors)
        # Most terms are rare, so group them by frequency and sum each group in one vectorized step.
        for frequency in np.unique(frequencies):
            starts = run_starts[frequencies == frequency]
            vectors = segment_sums.take(
                segment_ids[starts[:, None] + np.arange(frequency)], axis=0, mode="clip"
            )
            product[postings[starts] >> 32] = np.ones(frequency, np.float32) @ vectors
        return product


def unpack_terms(packed: pa.Array) -> pa.Array:
    """Decode a corpus's binary ``terms`` column into lists of term IDs."""
    return arrays.to_list_array(*arrays.unpack(packed, np.int32))


def term_column_indices(term_ids: np.ndarray) -> np.ndarray:
    """Map each term ID to its matrix column. Only term 0 maps to column 0."""
    return np.fmod(term_ids - 1, MAX_COLUMNS - 1) + 1


def iter_passages(texts: pa.Array) -> Iterator[Passages]:
    """Split lists of term IDs into passages and yield them in bounded batches. A short text is one passage."""
    for block in arrays.block_slices(
        texts, SEGMENT_WORDS * _PASSAGES_PER_STEP * 3 // 4
    ):
        lengths = np.diff(arrays.list_offsets(texts[block]))
        offsets = arrays.lengths_to_offsets(
            np.maximum(-(-lengths // SEGMENT_WORDS), 2) * (lengths > 0)
        )
        segments = np.zeros((offsets[-1], SEGMENT_WORDS), np.int32)
        term_ids = pc.list_flatten(texts[block]).to_numpy()
        segments.ravel()[
            arrays.concat_ranges(offsets[:-1] * SEGMENT_WORDS, lengths)
        ] = term_column_indices(term_ids)
        segments.sort()
        segments[:, 1:] *= segments[:, 1:] != segments[:, :-1]
        segments.sort()
        text_ids = arrays.offsets_to_segment_ids(offsets)
        passage_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
        for i in range(0, len(passage_starts), _PASSAGES_PER_STEP):
            starts = passage_starts[i : i + _PASSAGES_PER_STEP]
            word_offsets = (starts - offsets[text_ids[starts]]) * SEGMENT_WORDS
            batch_segments = segments[starts[0] : starts[-1] + 2]
            yield Passages(
                batch_segments,
                starts - starts[0],
                block.start + text_ids[starts],
                word_offsets,
            )


def compute_idf(
    corpus: DataFrame, queries: DataFrame, vocab_size: int
) -> tuple[np.ndarray, tuple[int, int]]:
    """Return each matrix column's IDF over the corpus and query passages, and the passage count of each input."""
    num_cols = min(vocab_size, MAX_COLUMNS)
    per_side = _sum_over_passages(
        corpus,
        queries,
        lambda batch: batch.term_counts(num_cols),
        np.zeros(num_cols, np.int64),
    )
    counts = per_side.sum(axis=0)
    weights = np.log((counts[0] + 1) / np.maximum(counts, 1)).astype(np.float32)
    weights[0] = 0
    return weights, tuple(per_side[:, 0].tolist())


def compute_term_vectors(
    corpus: DataFrame,
    queries: DataFrame,
    sizes: tuple[int, int],
    weights: np.ndarray,
    rank: int,
    power_iterations: int,
) -> np.ndarray:
    """Compute each column's weighted coordinates along the top ``rank`` right singular vectors of the TF-IDF matrix.

    The matrix contains both corpus and query passages, scaled by their counts (``sizes``) to give both sides equal
    weight. Otherwise a large corpus would leave no dimensions for the features that distinguish the queries.
    The corpus is scanned ``power_iterations + 1`` times.

    Components with high variance across the whole corpus, such as those that only separate languages, are
    downweighted so that they do not dominate cosine similarity.
    """
    idf = weights[:, None]

    def multiply_gram(basis: np.ndarray, df: DataFrame = corpus) -> np.ndarray:
        weighted = idf * basis
        per_side = _sum_over_passages(
            df,
            queries,
            lambda batch: batch.gram_times(weighted),
            np.zeros_like(weighted),
        )
        return idf * sum(
            product / max(size, 1) for product, size in zip(per_side, sizes)
        )

    def multiply_query_gram(basis: np.ndarray) -> np.ndarray:
        return multiply_gram(basis, corpus.limit(0))

    shape = len(weights), min(rank + _OVERSAMPLING, len(weights))
    sketch = multiply_query_gram(
        np.random.default_rng(0).standard_normal(shape, np.float32)
    )
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(sketch).Q
        sketch = multiply_gram(basis)

    # The Nystrom approximation of the Gram matrix gives its eigenvectors without another pass over the data.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T.astype(float) @ sketch)
    is_stable = eigenvalues > 1e-6 * eigenvalues[-1]
    svd = np.linalg.svd(
        sketch @ (eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])),
        full_matrices=False,
    )
    components = svd.U[:, :rank].astype(np.float32)
    query_var = (components * multiply_query_gram(components)).sum(axis=0)
    variance_ratio = np.clip(
        (svd.S[:rank] ** 2 - query_var) * rank / query_var.sum(),
        0,
        _MAX_SHRINKAGE**2 - 1,
    )
    return (idf * components / np.sqrt(1 + variance_ratio)).astype(np.float32)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, so that dot products are cosine similarities. Zero rows are unchanged."""
    norms = np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1e-20))
    return vectors / norms[:, None]


def _sum_over_passages(
    corpus: DataFrame,
    queries: DataFrame,
    map_fn: Callable[[Passages], np.ndarray],
    zero_value: np.ndarray,
) -> np.ndarray:
    """Sum an array-valued function over all passages, separately for the corpus and the queries."""
    dtype = zero_value.dtype
    bounds = np.linspace(0, zero_value.size, _SUM_PARTS + 1).astype(int)

    def sum_partition(
        side: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            map_fn(passages)
            for batch in batches
            for passages in iter_passages(unpack_terms(batch["terms"]))
        )
        if np.ndim(total):
            part_ids = side * _SUM_PARTS + np.arange(_SUM_PARTS)
            yield pa.record_batch(
                {"part": part_ids, "sums": arrays.pack(total.ravel(), bounds)}
            )

    def merge_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            arrays.unpack(batch["sums"], dtype)[0].reshape(len(batch), -1)
            for batch in batches
        )
        total = sum(
            rows.sum(axis=0, dtype=np.promote_types(dtype, np.int64))
            for rows in partial_sums
        )
        yield pa.record_batch(
            {"part": [key[0].as_py()], "sums": [total.astype(dtype).tobytes()]}
        )

    schema = "part long, sums binary"
    totals = np.zeros((2, zero_value.size), dtype)
    corpus_sums, query_sums = (
        df.select("terms").mapInArrow(partial(sum_partition, side), schema)
        for side, df in enumerate((corpus, queries))
    )
    for part_id, sums in (
        corpus_sums.union(query_sums)
        .groupBy("part")
        .applyInArrow(merge_sums, schema)
        .collect()
    ):
        side, part = divmod(part_id, _SUM_PARTS)
        totals[side, bounds[part] : bounds[part + 1]] = np.frombuffer(sums, dtype)
    return totals.reshape(2, *zero_value.shape)
