"""Balance rows across database connections regardless of data skew.

Reads use multi-column range bounds from a sorted sample, so a card with a third of all prices is further split
by date. Writes hash-partition rows by content and distribute duplicates round-robin across the connections.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

# Partition column values as SQL literals, with None for null.
PartitionBound = tuple[str | None, ...]

# Duplicates are restored in batches of this size to limit the length of the exploded arrays.
_COPIES_AT_A_TIME = 1 << 16


def range_conditions(
    columns: Sequence[str], sample: Sequence[PartitionBound], num_partitions: int
) -> list[str]:
    """Build up to ``num_partitions`` SQL predicates that split ``sample`` evenly. Every row matches exactly one.

    The sample must be in the database's sort order, nulls last; its values are never compared here. A stale
    sample makes the ranges less balanced but never drops rows.
    """
    bounds = dict.fromkeys(
        sample[i * len(sample) // num_partitions]
        for i in range(1, num_partitions)
        if sample
    )
    return [
        _range_predicate(columns, lower, upper)
        for lower, upper in pairwise([None, *bounds, None])
    ]


def deal_evenly(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition ``df`` into ``num_partitions`` of roughly equal size, even if many rows are exact duplicates.

    Partition assignment depends only on the rows' content, not on their order or input partitioning.
    A retried task therefore gets the same rows, even if its input has to be recomputed.
    """
    row_counts = (
        df.select(struct("*").alias("row"))
        .groupBy("row")
        .agg(count("*").alias("copies"))
    )
    salted = row_counts.withColumn(
        "turn", explode(sequence(lit(0), least("copies", lit(num_partitions)) - 1))
    )
    partitioned = salted.repartitionById(
        num_partitions,
        pmod(F.hash("row") + col("turn"), lit(num_partitions)).cast("int"),
    )
    num_copies = expr(f"(copies - turn + {num_partitions - 1}) DIV {num_partitions}")
    return (
        partitioned.select(
            "row",
            explode(sequence(num_copies, lit(1), lit(-_COPIES_AT_A_TIME))).alias(
                "left"
            ),
        )
        .select("row", explode(sequence(lit(1), least("left", lit(_COPIES_AT_A_TIME)))))
        .select("row.*")
    )


def _range_predicate(
    columns: Sequence[str], lower: PartitionBound | None, upper: PartitionBound | None
) -> str:
    conditions = [_lower_bound_predicate(columns, lower or ())]
    if upper:
        conditions.append(f"NOT {_lower_bound_predicate(columns, upper)}")
    if lower and upper and upper[0] is not None:
        # Logically redundant, but this form lets the database use an index.
        conditions.append(f"{columns[0]} BETWEEN {lower[0]} AND {upper[0]}")
    return " AND ".join(conditions)


def _lower_bound_predicate(columns: Sequence[str], bound: PartitionBound) -> str:
    """Build a SQL predicate for rows that sort at or after ``bound``. It never evaluates to null."""
    if not bound:
        return "(1 = 1)"
    column = columns[0]
    value = bound[0]
    tiebreaker = _lower_bound_predicate(columns[1:], bound[1:])
    if value is None:
        return f"({column} IS NULL AND {tiebreaker})"
    return f"({column} IS NULL OR {column} > {value} OR {column} = {value} AND {tiebreaker})"
