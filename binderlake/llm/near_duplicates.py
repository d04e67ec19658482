"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Only the connected components are needed, not every edge, so buckets are never expanded into all pairs:

1. Exact duplicates collapse into one node. Nodes whose sketches agree in a band share a bucket.
2. Each node is verified against one other node, the most frequent center of its buckets. This is enough
   to connect a typical component (variants of one original), regardless of its size.
3. Buckets that still span several components go through exact prefix filtering. Two sets can only be
   similar if they share one of their rarest shingles (Xiao, Wang, Lin and Yu, "Efficient similarity joins
   for near duplicate detection", 2008), so common boilerplate alone does not make them candidates. Nodes
   outside a shingle's largest component probe that shingle for matches in waves of increasing size, so
   components are no longer compared once they merge.
4. Texts generated from one template have no rare shingles. If they would produce too many candidate pairs,
   they are sketched again with more and longer bands until few dissimilar texts share a bucket.

Every edge is verified on the two full shingle sets. One component may cover much of the corpus, so in a
large corpus the joins on potentially skewed keys (text, band, shingle, center and component) are salted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    pmod,
    row_number,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from binderlake.functions.core import sum_columns, varies
from binderlake.llm import arrays
from binderlake.llm.frames import (
    Store,
    apply_in_blocks,
    measured,
    temp_column_name,
    records,
    row_key,
    to_valid_utf8,
    with_struct_fields,
    with_findings,
    working_tables,
)
from binderlake.llm.sketches import (
    Banding,
    compute_band_keys,
    exact_shingles,
    hash_shingles,
    compute_sketches,
)
from binderlake.operators.graph import connected_components
from binderlake.operators.joins import lookup_join
from binderlake.sources.scratch import materialize

# Maximum number of narrow rows (a few numbers each) to broadcast, or to send to one task for a single join key.
MAX_BROADCAST_ROWS = 1_000_000

MISS_RATE = 1e-7

# Number of probe nodes per shingle in the first wave, and the growth factor for each later wave.
FIRST_WAVE, _WAVE_GROWTH = 128, 16

# Coordinates added per band at each step, and the approximate cost of one band for one node in candidate pairs.
_BAND_GROWTH, _PAIRS_PER_BAND = 4, 50
_BANDS_PER_SKETCH = 64

# A set's parity bitmap has one bit for each of 1,024 hash buckets, set if its element count is odd. The Hamming
# distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
_PARITY_WORDS = 16


@dataclass(frozen=True)
class _JoinStrategy:
    """Chooses a join strategy from ``rows``, a measured upper bound on the row count."""

    rows: int

    def small(self, table: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table of at most ``rows`` rows if that is within the broadcast limit."""
        return broadcast(table) if self.rows <= MAX_BROADCAST_ROWS else table

    def by_group(
        self, members: DataFrame, table: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        """Join on a key shared by up to ``rows`` members, salting if needed. Spark can't split skew if ``table`` aggregates on it."""
        if self.rows <= MAX_BROADCAST_ROWS:
            return members.join(table, on, how)
        return lookup_join(members, table, [on], how, spread_by=members.columns)


@dataclass(frozen=True)
class _CandidateBuckets:
    """Materialized output of :func:`_cross_component_shingles`, with its row count and node and pair estimates."""

    table: DataFrame
    rows: int
    nodes: int
    pairs: int
    most_outsiders: int

    @classmethod
    def among(
        cls, postings: DataFrame, row_count: int, components: DataFrame, store: Store
    ) -> _CandidateBuckets:
        table = store(
            _cross_component_shingles(postings, components, _JoinStrategy(row_count))
        )
        stats = table.agg(
            F.count("*"),
            approx_count_distinct("node"),
            F.sum("outsiders"),
            F.max("outsiders"),
        )
        return cls(table, *(value or 0 for value in stats.first()))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = MISS_RATE,
    first_wave: int = FIRST_WAVE,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component) and ``kept``.

    Two texts share an edge if their shingle sets (see ``sketches``) have a Jaccard similarity greater than
    or equal to ``threshold``. LSH misses an edge at the threshold with probability ``miss_rate``, and far
    less often at higher similarities. ``first_wave`` only affects performance, never the result.

    Rows with a null id, null text or no words have no edges and are kept. Duplicate rows get identical
    results, and rows that share only their id are evaluated separately. Texts are never truncated, and
    empty input produces empty output.
    """

    def build_result(finding: Column) -> Column:
        is_kept = finding["component_id"].eqNullSafe(col("doc_id"))
        return struct(
            *(finding[name].alias(name) for name in ("n_shingles", "component_id")),
            is_kept.alias("kept"),
        )

    return with_findings(
        documents,
        _find_groups(documents, shingle_words, threshold, miss_rate, first_wave),
        build_result,
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`group_near_duplicates` group, preserving the input columns.

    Rows with the same id and text are deduplicated to one row.
    """
    key_col, row_number_col, min_id_col = (temp_column_name() for _ in range(3))
    groups = _find_groups(documents, shingle_words, threshold, MISS_RATE, FIRST_WAVE)
    duplicates = groups.filter(col("component_id") < col("doc_id"))
    duplicates = duplicates.select(
        struct("doc_id", "text_hash").alias(key_col),
        col("component_id").alias(min_id_col),
    )
    # Spark partially deduplicates rows before the shuffle, and the join then reuses that shuffle.
    dedup_window = Window.partitionBy(key_col).orderBy(
        to_json(struct("*").dropFields("text"))
    )
    ranked = documents.withColumn(key_col, row_key()).withColumn(
        row_number_col, row_number().over(dedup_window)
    )
    joined = ranked.filter(col(row_number_col) == 1).join(duplicates, key_col, "left")
    return joined.filter(col(min_id_col).isNull()).drop(
        key_col, row_number_col, min_id_col
    )


def _find_groups(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    miss_rate: float,
    first_wave: int,
) -> DataFrame:
    """Return ``n_shingles, component_id`` for each ``doc_id, text_hash``."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    similarity = Fraction(str(threshold)).limit_denominator(10_000)
    banding = Banding.catching(threshold, miss_rate)
    texts = documents.select(
        row_key().alias("key"), to_valid_utf8("text").alias("text")
    ).select("key.*", "text")
    with working_tables(documents.sparkSession) as store:
        sketches, row_count = measured(
            store, _sketch_rows(texts, shingle_words, banding), F.count("*")
        )
        corpus_joins = _JoinStrategy(row_count)
        first_row = min_by(
            struct("node", "doc_id", "text_hash", "bands"), "doc_id"
        ).alias("row")
        nodes = store(
            sketches.dropna(subset="digest")
            .groupBy("digest")
            .agg(first_row)
            .select("digest", "row.*")
        )
        members, membership_count = measured(
            store, _find_bucket_members(nodes, corpus_joins), F.count("*")
        )
        # The membership count bounds the row count of every table of buckets or their nodes.
        bucket_joins = _JoinStrategy(membership_count)
        maybe_broadcast = bucket_joins.small
        candidate_keys = nodes.join(
            maybe_broadcast(members), "node", "left_semi"
        ).select("node", "doc_id", "text_hash")
        candidates = texts.join(
            maybe_broadcast(candidate_keys), ["doc_id", "text_hash"]
        ).select("node", "text")
        candidates = store(candidates.dropDuplicates(["node"]))

        center_pairs = store(_pair_with_bucket_centers(members, bucket_joins))
        edges = store(
            _verify_pairs(
                center_pairs, candidates, bucket_joins, shingle_words, similarity
            )
        )
        components = maybe_broadcast(store(connected_components(edges)))
        unresolved = _find_nodes_in_mixed_buckets(
            members, components, center_pairs, bucket_joins
        )
        shingle_sets = store(
            _build_shingle_sets(
                candidates.join(maybe_broadcast(unresolved), "node", "left_semi"),
                shingle_words,
            )
        )
        prefixes, prefix_count = measured(
            store,
            _prefix_shingles(shingle_sets, similarity, corpus_joins),
            F.count("*"),
        )
        for wave in (first_wave * _WAVE_GROWTH**wave_idx for wave_idx in count()):
            buckets = _CandidateBuckets.among(prefixes, prefix_count, components, store)
            while wave > first_wave:
                next_banding = Banding.of_length(
                    banding.rows + _BAND_GROWTH, threshold, miss_rate
                )
                if (
                    buckets.pairs
                    <= _PAIRS_PER_BAND * buckets.nodes * next_banding.bands
                    or next_banding.bands == banding.bands
                ):
                    break
                banding, candidate_sets = next_banding, shingle_sets.join(
                    buckets.table.select("node").distinct(), "node"
                )
                lsh_buckets = _CandidateBuckets.among(
                    *_lsh_band_rows(candidate_sets, banding, corpus_joins, store),
                    components,
                    store,
                )
                buckets = min(buckets, lsh_buckets, key=lambda option: option.pairs)
            prefixes, prefix_count = buckets.table, buckets.rows
            pairs = _pairs_across_groups(prefixes, similarity, wave, corpus_joins)
            pairs, pair_count = measured(store, pairs, F.count("*"))
            if pair_count:
                edges = edges.union(
                    store(
                        _verify_pairs(
                            pairs,
                            candidates,
                            _JoinStrategy(pair_count),
                            shingle_words,
                            similarity,
                        )
                    )
                )
                components = maybe_broadcast(store(connected_components(edges)))
            if buckets.most_outsiders <= wave:
                break
        return materialize(
            _assign_component_ids(
                sketches, nodes, components, corpus_joins, bucket_joins
            ),
            "groups",
        )


def _sketch_rows(texts: DataFrame, width: int, banding: Banding) -> DataFrame:
    """Compute each row's shingle count and band keys. Rows that can have edges also get a digest for exact deduplication."""
    sketch = apply_in_blocks(
        partial(_compute_block_sketches, width, banding),
        col("text"),
        "n_shingles long, bands array<long>",
    )
    digest = unhex(substring(sha2("text", 256), 1, 32))
    return with_struct_fields(texts, sketch).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        "bands",
        when((col("n_shingles") > 0) & col("doc_id").isNotNull(), digest).alias(
            "digest"
        ),
        monotonically_increasing_id().alias("node"),
    )


def _compute_block_sketches(width: int, banding: Banding, texts: pa.Array) -> pa.Array:
    hashes, offsets = hash_shingles(texts, width)
    keys = compute_band_keys(
        compute_sketches(hashes, offsets, banding.bands * banding.rows), banding
    )
    bands = arrays.to_list_array(
        keys.view(np.int64).ravel(), banding.bands * np.arange(len(texts) + 1)
    )
    return records(n_shingles=np.diff(offsets), bands=bands)


def _find_bucket_members(nodes: DataFrame, joins: _JoinStrategy) -> DataFrame:
    """Return ``band, node, bucket_size`` for buckets with more than one node."""
    members = nodes.select("node", explode("bands").alias("band"))
    buckets = (
        members.groupBy("band")
        .agg(F.count("*").alias("bucket_size"))
        .filter(col("bucket_size") > 1)
    )
    return joins.by_group(members, buckets, "band")


def _pair_with_bucket_centers(members: DataFrame, joins: _JoinStrategy) -> DataFrame:
    """Return at most one pair ``a < b`` per node. A bucket's center is the member with the largest total bucket size."""
    size_totals = members.groupBy("node").agg(F.sum("bucket_size").alias("reach"))
    center = F.max(struct("reach", "node"))["node"].alias("center")
    centers = members.join(joins.small(size_totals), "node").groupBy("band").agg(center)
    node_centers = joins.by_group(members, joins.small(centers), "band").filter(
        col("node") != col("center")
    )
    return _canonicalize_pairs(
        node_centers.groupBy("node").agg(mode("center", True).alias("center")),
        "node",
        "center",
    )


def _canonicalize_pairs(pairs: DataFrame, one: str, other: str) -> DataFrame:
    return pairs.select(least(one, other).alias("a"), greatest(one, other).alias("b"))


def _verify_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    joins: _JoinStrategy,
    width: int,
    similarity: Fraction,
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold. Input pairs must be distinct."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(4)(partial(exact_shingles, width=width))
        for batch in batches:
            is_similar = []
            for pair in batch["texts"]:
                left, right = map(get_shingles, pair.as_py())
                overlap = len(left & right)
                is_similar.append(
                    overlap >= similarity * (len(left) + len(right) - overlap)
                )
            yield batch.select(["a", "b"]).filter(is_similar)

    endpoints = pairs.withColumn("node", explode(array("a", "b")))
    pair_texts = collect_list(col("text").cast("binary")).alias("texts")
    with_texts = joins.by_group(joins.small(endpoints), texts, "node")
    return (
        with_texts.groupBy("a", "b")
        .agg(pair_texts)
        .mapInArrow(filter_similar_pairs, "a long, b long")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component``. An isolated node is its own component."""
    joined = df.drop("component").join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _find_nodes_in_mixed_buckets(
    members: DataFrame,
    components: DataFrame,
    checked_pairs: DataFrame,
    joins: _JoinStrategy,
) -> DataFrame:
    """Return the nodes in buckets that span several components, skipping two-node buckets already checked."""
    mixed_buckets = (
        _with_component(members, components)
        .groupBy("band", "bucket_size")
        .agg(
            F.min("node").alias("a"),
            F.max("node").alias("b"),
            varies("component").alias("mixed"),
        )
        .filter("mixed")
        .join(
            joins.small(checked_pairs.withColumn("bucket_size", lit(2))),
            ["a", "b", "bucket_size"],
            "left_anti",
        )
    )
    return joins.by_group(
        members, joins.small(mixed_buckets.select("band")), "band", "left_semi"
    ).select("node")


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def build_block_sets(block: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingles(block, width)
        parity = np.zeros(len(block) * _PARITY_WORDS, np.uint64)
        word_indices = arrays.offsets_to_segment_ids(offsets) * _PARITY_WORDS + (
            hashes % np.uint64(_PARITY_WORDS)
        ).view(np.int64)
        np.bitwise_xor.at(
            parity, word_indices, np.uint64(1) << (hashes >> np.uint64(58))
        )
        return records(
            size=np.diff(offsets),
            shingles=arrays.to_list_array(hashes.view(np.int64), offsets),
            parity=arrays.to_list_array(
                parity.view(np.int64), _PARITY_WORDS * np.arange(len(block) + 1)
            ),
        )

    shingle_sets = apply_in_blocks(
        build_block_sets,
        col("text"),
        "size long, shingles array<long>, parity array<long>",
    )
    return with_struct_fields(texts, shingle_sets).drop("text")


def _meets_similarity_threshold(
    overlap: Column, sizes: Column, similarity: Fraction
) -> Column:
    """Check the Jaccard threshold for two sets with combined size ``sizes`` and intersection size ``overlap``."""
    return (
        overlap * (similarity.numerator + similarity.denominator)
        >= sizes * similarity.numerator
    )


def _prefix_shingles(
    shingle_sets: DataFrame, similarity: Fraction, joins: _JoinStrategy
) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest one it shares with a similar set.

    ``remaining`` is the shingle's rank in its set by descending frequency, an upper bound on the overlap in that case.
    """
    postings = shingle_sets.select("node", "size", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("sets"), F.min("size").alias("smallest")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("sets"), "shingle")
    remaining = col("remaining")
    size = col("size")
    return (
        joins.by_group(postings, shingle_stats.filter(col("sets") > 1), "shingle")
        .withColumn("remaining", row_number().over(frequency_window).cast("long"))
        .filter(
            _meets_similarity_threshold(
                remaining, size + greatest(remaining, "smallest"), similarity
            )
        )
        .select("shingle", "node", "size", "remaining")
        .join(shingle_sets.select("node", "parity"), "node")
    )


def _lsh_band_rows(
    shingle_sets: DataFrame, banding: Banding, joins: _JoinStrategy, store: Store
) -> tuple[DataFrame, int]:
    """Re-sketch the sets and return shared band keys in the :func:`_prefix_shingles` schema, plus a row count bound."""
    chunk = Banding(_BANDS_PER_SKETCH, banding.rows)

    def compute_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in arrays.block_slices(batch["shingles"], 1 << 15)
        ):
            hashes = block["shingles"].flatten().to_numpy()
            offsets = arrays.list_offsets(block["shingles"])
            for first_band in range(0, banding.bands, chunk.bands):
                rehashed = arrays.mix64(
                    (hashes ^ (banding.rows << 32 | first_band)).view(np.uint64)
                )
                keys = compute_band_keys(
                    compute_sketches(rehashed, offsets, chunk.bands * chunk.rows), chunk
                ).view(np.int64)
                yield pa.record_batch(
                    {
                        "node": block["node"].to_numpy().repeat(chunk.bands),
                        "shingle": keys.ravel(),
                    }
                )

    num_partitions = shingle_sets.sparkSession.sparkContext.defaultParallelism
    banded = (
        shingle_sets.select("node", "shingles")
        .repartition(num_partitions, "node")
        .mapInArrow(compute_bands, "node long, shingle long")
    )
    postings, row_count = measured(store, banded, F.count("*"))
    shared_bands = postings.groupBy("shingle").count().filter(col("count") > 1)
    set_metadata = shingle_sets.select(
        "node", "size", col("size").alias("remaining"), "parity"
    )
    return (
        joins.by_group(postings, shared_bands, "shingle", "left_semi").join(
            set_metadata, "node"
        ),
        row_count,
    )


def _cross_component_shingles(
    prefixes: DataFrame, components: DataFrame, joins: _JoinStrategy
) -> DataFrame:
    """Keep shingles that span components, adding the most frequent one (``main``) and the node count outside it (``outsiders``)."""
    with_components = _with_component(prefixes.drop("main", "outsiders"), components)
    shingle_stats = (
        with_components.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "component"))["component"].alias("main"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    return joins.by_group(
        with_components,
        joins.small(shingle_stats.filter(col("outsiders") > 0)),
        "shingle",
    )


def _pairs_across_groups(
    contested: DataFrame, similarity: Fraction, wave: int, joins: _JoinStrategy
) -> DataFrame:
    """Generate candidate pairs for about ``wave`` nodes outside each shingle's main component (all, if at most ``wave``)."""
    in_wave = pmod(xxhash64("node"), ceil(col("outsiders") / wave)) == 0
    probes = contested.filter((col("component") != col("main")) & in_wave)
    probes = probes.select(
        "shingle",
        struct("node", "component", "size", "remaining", "parity").alias("seeker"),
    )
    probe = col("seeker")
    sizes = col("size") + col("seeker.size")
    hamming_distance = sum_columns(
        bit_count(col("parity")[word_idx].bitwiseXOR(probe["parity"][word_idx]))
        for word_idx in range(_PARITY_WORDS)
    )
    candidates = joins.by_group(contested, probes, "shingle").filter(
        (col("component") != probe["component"])
        & _meets_similarity_threshold(
            least("remaining", probe["remaining"]), sizes, similarity
        )
        & _meets_similarity_threshold(sizes - hamming_distance, 2 * sizes, similarity)
    )
    return _canonicalize_pairs(candidates, "node", "seeker.node").distinct()


def _assign_component_ids(
    sketches: DataFrame,
    nodes: DataFrame,
    components: DataFrame,
    corpus_joins: _JoinStrategy,
    bucket_joins: _JoinStrategy,
) -> DataFrame:
    min_doc_ids = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("doc_id").alias("name"))
    )
    with_components = _with_component(
        nodes.select("node", "digest", "doc_id"), components
    )
    digest_labels = bucket_joins.by_group(
        with_components, bucket_joins.small(min_doc_ids), "component", "left"
    )
    digest_labels = digest_labels.select(
        "digest", coalesce("name", "doc_id").alias("name")
    )
    labelled = corpus_joins.by_group(
        sketches.drop("bands"), digest_labels, "digest", "left"
    )
    component_id = coalesce("name", "doc_id").alias("component_id")
    return labelled.select("doc_id", "text_hash", "n_shingles", component_id).distinct()
