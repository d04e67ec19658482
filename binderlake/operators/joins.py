"""Skew-aware joins that salt hot keys and broadcast small key sets."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from binderlake.sources.literals import literal_table

# A salt bucket is the size of a shuffle partition, capped at this fraction of all rows.
MAX_SALT_BUCKET_FRACTION = 0.001
# A key with fewer rows than this never needs more than one task.
MIN_SLICE_ROWS = 500

# Maximum number of ids or names to broadcast (a few tens of megabytes).
MAX_BROADCAST_KEYS = 500_000

# Bloom filters use one 64-bit word per four keys, capped at this many words (about 64 MB).
_MAX_BLOOM_WORDS = 4_000_000

# Rows per :func:`compute_per_key` task: few enough to sort in memory, but enough to justify the task overhead.
_MAX_TASK_ROWS, _MIN_TASK_ROWS = 400_000, 20_000

# Enough sampled rows to estimate a key's row count to within about a tenth of a salt bucket.
_SAMPLED_ROWS_PER_SALT_BUCKET = 100


def hot_keys(
    rows: DataFrame, on: Sequence[str], total: int | None = None
) -> dict[int, int]:
    """Map the hash of each key that exceeds one salt bucket to the number of buckets it needs.

    The number of hot keys is bounded by the bucket count, regardless of input size. Key sizes are estimated from
    a sample of the key columns and affect only load balancing, never results. Pass ``total`` to skip the row count.
    """
    total = rows.count() if total is None else total
    bucket_size = _rows_per_salt_bucket(rows.sparkSession, total)
    if total <= bucket_size:
        return {}
    sample = rows.select(xxhash64(*on).alias("key")).sample(
        _SAMPLED_ROWS_PER_SALT_BUCKET / bucket_size, seed=0
    )
    hot = (
        sample.groupBy("key")
        .count()
        .filter(col("count") > _SAMPLED_ROWS_PER_SALT_BUCKET)
    )
    return {
        key_hash: math.ceil(count / _SAMPLED_ROWS_PER_SALT_BUCKET)
        for key_hash, count in hot.collect()
    }


def hot_keys_from_counts(
    counts: DataFrame, on: Sequence[str], weight: str, total: int
) -> dict[int, int]:
    """Compute :func:`hot_keys` without a scan, from each distinct key's row count (``weight``) out of ``total``."""
    bucket_size = _rows_per_salt_bucket(counts.sparkSession, total)
    hot = counts.filter(col(weight) > bucket_size).select(
        xxhash64(*on), ceil(col(weight) / bucket_size)
    )
    return dict(hot.collect())


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    keys_like: DataFrame | None = None,
    hot: dict[int, int] | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension``, salting hot keys. Supports inner, left, semi and anti joins.

    A hot key's fact rows are split across salt buckets, and only that key's dimension rows are replicated to each
    bucket. The salt is a hash of ``spread_by`` and the partition id, which spreads even exact duplicates.
    Unlike a random number or a row counter, it is deterministic across task retries.

    Unless ``hot`` is given, hot keys are detected by counting and sampling ``facts``, or ``keys_like``, an optional
    DataFrame with a similar key distribution.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched dimension rows of hot keys."
        )
    if hot is None:
        hot = hot_keys(facts if keys_like is None else keys_like, on)
    if not hot:
        return facts.join(dimension, list(on), how)

    hot_key_rows = [
        {"_hot_key": key_hash, "_slices": num_buckets}
        for key_hash, num_buckets in hot.items()
    ]
    hot_keys_df = broadcast(
        literal_table(
            facts.sparkSession, hot_key_rows, "_hot_key bigint, _slices bigint"
        )
    )
    # Cast before hashing: join keys may differ in type, but equal values need the same type to hash equally.
    is_hot = xxhash64(
        *(col(key).try_cast(facts.schema[key].dataType) for key in on)
    ) == col("_hot_key")
    num_buckets = coalesce("_slices", lit(1))
    salted_facts = facts.join(hot_keys_df, is_hot, "left").select(
        *facts.columns,
        pmod(xxhash64(*spread_by, spark_partition_id()), num_buckets).alias("_slice"),
    )
    replicated_dimension = dimension.join(hot_keys_df, is_hot, "left").select(
        *dimension.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_slice")
    )
    return salted_facts.join(replicated_dimension, [*on, "_slice"], how).drop("_slice")


def compute_per_key(
    rows: DataFrame,
    on: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    *,
    keys_like: DataFrame | None = None,
    total: int | None = None,
    when_hot: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply a ``transform`` whose aggregations and windows all group by at least the ``on`` columns.

    Non-skewed keys are repartitioned once into tasks of bounded size, and every step reuses that partitioning. Nothing
    is sorted before the shuffle, so a key's rows stay adjacent and compress well. Hot keys rely on the finer-grained
    shuffles of ``transform`` itself, or of ``when_hot``, an optional skew-friendly variant that must return the same rows.

    Eagerly counts and samples ``rows``, or ``keys_like``, an optional DataFrame with a similar key distribution. Pass
    ``total`` to skip the count; ``keys_like`` then only needs the rows that can make a key hot.
    """
    sizing_df = rows if keys_like is None else keys_like
    total = sizing_df.count() if total is None else total
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        total // _MAX_TASK_ROWS + 1, min(total // _MIN_TASK_ROWS, parallelism)
    )
    if not (hot := hot_keys(sizing_df, on, total)):
        return transform(rows.repartition(num_partitions, *on))
    is_hot = xxhash64(*on).isin(list(hot))
    non_skewed = transform(rows.filter(~is_hot).repartition(num_partitions, *on))
    return non_skewed.unionByName((when_hot or transform)(rows.filter(is_hot)))


def aggregate_for_keys(
    rows: DataFrame,
    agg_fn: Callable[[DataFrame], DataFrame],
    keys: DataFrame,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Apply ``agg_fn``, which groups by the columns of ``keys``, and return results for those keys only.

    Up to ``max_keys`` keys are broadcast as a pre-filter, so only matching rows are shuffled. Larger
    key sets are joined after aggregation, when there is no skew left.
    """
    distinct_keys = keys.distinct()
    if distinct_keys.count() <= max_keys:
        return agg_fn(rows.join(broadcast(distinct_keys), keys.columns, "left_semi"))
    return agg_fn(rows).join(distinct_keys, keys.columns, "left_semi")


def key_filter(
    keys: DataFrame,
    on: str,
    also: Column | None = None,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that drops rows whose ``on`` value is not in ``keys``, at scan time and without a shuffle.

    Up to ``max_keys`` key rows use a broadcast semi join, with ``also`` as an extra join condition.
    Larger key sets use a Bloom filter of bounded size. That allows false positives, so downstream
    steps must tolerate non-matching rows.
    """
    key_count, lower_bound, upper_bound = keys.agg(
        F.count("*"), F.min(on), F.max(on)
    ).first()
    if key_count <= max_keys:
        filter_df, condition = keys.withColumnRenamed(on, "_wanted"), col(on) == col(
            "_wanted"
        )
        condition = condition if also is None else condition & also
    else:
        word_index = pmod(xxhash64(on), lit(min(key_count // 4 + 1, _MAX_BLOOM_WORDS)))
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, hash({probe}, `{on}`) & 63)" for probe in range(4)
            )
        )
        filter_df = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        condition = (word_index == col("_word")) & (
            bitmask.bitwiseAND(bitwise_not("_bits")) == 0
        )
    return lambda rows: rows.filter(col(on).between(lower_bound, upper_bound)).join(
        broadcast(filter_df), condition, "left_semi"
    )


def _rows_per_salt_bucket(spark: SparkSession, total: int) -> float:
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        total * min(MAX_SALT_BUCKET_FRACTION, 1 / num_partitions), MIN_SLICE_ROWS
    )
