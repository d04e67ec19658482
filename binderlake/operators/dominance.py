"""Compute dominance between creatures without a pairwise self-join.

A creature dominates another if it has the same mana cost and colors, was printed later, and is at
least as good in both power and toughness and strictly better in one.

Creatures that share all five values form a *cell* and have the same results. All computation runs on
cells, whose cardinality is bounded by the stat and date ranges rather than by the number of
cards. The results are joined back to the cards at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_append,
    asc,
    coalesce,
    col,
    date_from_unix_date,
    dense_rank,
    desc,
    explode,
    lit,
    struct,
    transform,
    unix_date,
    when,
)

from binderlake.functions.core import nested_literal
from binderlake.functions.text import fill_default
from binderlake.operators.joins import lookup_join
from binderlake.operators.selection import union_all
from binderlake.sources.scratch import materialize

# Maximum cells and stat combinations for a peer group (same cost and colors) to be processed in a single task.
MAX_CELLS_PER_TASK = 1_000_000
_MAX_TASK_GRID_SIZE = 10_000_000

_PEER_KEYS = ("cmc", "colors")
_STAT_COLUMNS = ("power", "toughness")
_CELL_KEYS = (*_PEER_KEYS, *_STAT_COLUMNS, "day")
_LINK_FIELDS = {"generation": "integer", "previous_id": "string", "origin_id": "string"}

_STAT_BITS = 31
_CELLS_PER_BATCH = 4_096


def outclassed_by(creatures: DataFrame) -> DataFrame:
    """Return, for each creature, how many dominate it, the earliest of them, and the days until it was printed."""
    cards = _key_by_cell(creatures)
    cells = _aggregate_cells(cards).withColumn("first", struct("day", "lowest_id"))
    dominators = _aggregate_by_dominance(
        cells,
        _stat_ranges(cards, upward=True),
        {"cards": F.sum, "first": F.min},
        upward=True,
    )
    return lookup_join(
        cards, dominators, _CELL_KEYS, "left", spread_by=["card_id"]
    ).select(
        "card_id",
        date_from_unix_date("day").alias("print_date"),
        fill_default("cards", 0).alias("outclassed_by"),
        col("first.lowest_id").alias("first_better_id"),
        (col("first.day") - col("day")).alias("days_until"),
    )


def find_dominance_chains(
    creatures: DataFrame, task_cells: int = MAX_CELLS_PER_TASK
) -> DataFrame:
    """Find the longest dominance chain ending at each creature.

    ``generation`` is the chain's length, ``previous_id`` the creature's predecessor (ties go to the
    lowest id) and ``origin_id`` the chain's first card. A peer group with up to ``task_cells`` cells is
    processed by one task in a single date-ordered sweep. Larger groups are distributed across the cluster
    and take one pass per generation.
    """
    cards = _key_by_cell(creatures)
    cells = materialize(_aggregate_cells(cards), "cells")
    grid_size = approx_count_distinct("power") * approx_count_distinct("toughness")
    is_large_group = (F.count("*") > task_cells) | (grid_size > _MAX_TASK_GRID_SIZE)
    large_groups = (
        cells.groupBy(*_PEER_KEYS)
        .agg(is_large_group.alias("crowded"))
        .filter("crowded")
    )
    if large_groups.isEmpty():
        links = _link_in_tasks(cells)
    else:
        small_df, large_df = (
            lookup_join(cells, large_groups, _PEER_KEYS, how, spread_by=_CELL_KEYS)
            for how in ("left_anti", "left_semi")
        )
        links = _link_in_tasks(small_df).unionByName(_link_in_passes(large_df))
    return lookup_join(cards, links, _CELL_KEYS, "left", spread_by=["card_id"]).select(
        "card_id",
        fill_default("generation", 1).alias("generation"),
        "previous_id",
        coalesce("origin_id", "card_id").alias("origin_id"),
    )


def _key_by_cell(creatures: DataFrame) -> DataFrame:
    keyed = creatures.withColumns(
        {"colors": fill_default("colors", ""), "day": unix_date("print_date")}
    )
    return materialize(keyed.select("card_id", *_CELL_KEYS), "creatures")


def _aggregate_cells(cards: DataFrame) -> DataFrame:
    return cards.groupBy(*_CELL_KEYS).agg(
        F.count("*").alias("cards"), F.min("card_id").alias("lowest_id")
    )


def _aggregate_by_dominance(
    cells: DataFrame,
    ranges: DataFrame,
    aggregates: Mapping[str, Callable[[Column], Column]],
    *,
    upward: bool,
) -> DataFrame:
    """Aggregate columns over the cells that dominate each cell (``upward``), or over those it dominates.

    The condition "stat at least as high" is decomposed into a few disjoint ranges. Each cell contributes its
    values to the ranges containing its stats and queries the ranges beyond them. A running aggregate by date
    then answers all queries for a range pair at once. A cell with no matches gets nulls or no row.
    """
    is_contributor = col("offering")
    day_window = (
        Window.partitionBy(*_PEER_KEYS, "power_range", "toughness_range")
        .orderBy(desc("day") if upward else asc("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    running_aggs = {
        name: agg_fn(when(is_contributor, col(name))).over(day_window)
        for name, agg_fn in aggregates.items()
    }
    return (
        cells.join(ranges, [*_PEER_KEYS, *_STAT_COLUMNS])
        .withColumns(running_aggs)
        .filter(~is_contributor)
        .groupBy(*_CELL_KEYS)
        .agg(*(agg_fn(col(name)).alias(name) for name, agg_fn in aggregates.items()))
    )


def _stat_ranges(cells: DataFrame, *, upward: bool) -> DataFrame:
    """Map each stat pair to the range pairs it contributes to (``offering``) and those it queries."""
    peer_window = Window.partitionBy(*_PEER_KEYS)
    pairs = (
        cells.select(*_PEER_KEYS, *_STAT_COLUMNS)
        .distinct()
        .withColumn("offering", explode(lit([True, False])))
    )
    for stat in _STAT_COLUMNS:
        rank = (
            dense_rank()
            .over(peer_window.orderBy(asc(stat) if upward else desc(stat)))
            .cast("long")
            - 1
        )
        with_ranks = pairs.withColumn("rank", rank).withColumn(
            "top", F.max("rank").over(peer_window)
        )
        pairs = with_ranks.withColumn(f"{stat}_range", _ranges(col("rank"), col("top")))
    for stat in _STAT_COLUMNS:
        pairs = pairs.withColumn(f"{stat}_range", explode(f"{stat}_range"))
    any_stat_differs = (col("power_range") > 0) | (col("toughness_range") > 0)
    return pairs.filter(any_stat_differs).drop("rank", "top")


def _ranges(rank: Column, max_rank: Column) -> Column:
    """Return the dyadic ranges containing ``rank`` if ``offering``, else those covering ``rank`` to ``max_rank``.

    A negative value encodes a single rank. A positive value is the start of a range whose length is
    its lowest set bit. A higher and a lower rank match in exactly one range, determined by their
    most significant differing bit.
    """
    bits = nested_literal(
        [2**exponent for exponent in range(_STAT_BITS)], "array<bigint>"
    )
    containing = transform(
        F.filter(bits, lambda bit: rank.bitwiseAND(bit) > 0),
        lambda bit: rank - rank % bit,
    )
    above = transform(
        F.filter(bits, lambda bit: rank.bitwiseAND(bit) == 0),
        lambda bit: rank - rank % bit + bit,
    )
    range_starts = when(col("offering"), containing).otherwise(
        F.filter(above, lambda start: start <= max_rank)
    )
    return array_append(range_starts, -rank - 1)


def _link_in_passes(cells: DataFrame) -> DataFrame:
    """Compute chain links for cells past generation 1. Pass ``n`` finds all cells of generation ``n`` or later."""
    frontier = materialize(
        cells.select(*_CELL_KEYS, "lowest_id", col("lowest_id").alias("origin_id")),
        "generation",
    )
    ranges = materialize(_stat_ranges(frontier, upward=False), "stat-ranges")
    pass_results = []
    for generation in count(2):
        chains = frontier.withColumn(
            "line", struct(col("lowest_id").alias("previous_id"), "origin_id")
        )
        extended = _aggregate_by_dominance(
            chains, ranges, {"line": F.min}, upward=False
        ).filter(col("line").isNotNull())
        frontier = materialize(
            extended.join(frontier, list(_CELL_KEYS)).select(
                *_CELL_KEYS, "lowest_id", "line.*"
            ),
            "generation",
        )
        pass_results.append(frontier.withColumn("generation", lit(generation)))
        if frontier.isEmpty():
            final_links = (
                union_all(pass_results)
                .groupBy(*_CELL_KEYS)
                .agg(F.max(struct(*_LINK_FIELDS)).alias("link"))
            )
            return final_links.select(*_CELL_KEYS, "link.*")


def _link_in_tasks(cells: DataFrame) -> DataFrame:
    """Compute the same links as :func:`_link_in_passes` with one in-memory sweep per peer group."""
    schema = cells.select(*_CELL_KEYS).schema
    for name, data_type in _LINK_FIELDS.items():
        schema = schema.add(name, data_type)
    return cells.groupBy(*_PEER_KEYS).applyInArrow(_sweep_cells, schema)


def _sweep_cells(cells: pa.Table) -> pa.Table:
    """Sweep a peer group in date order, tracking the longest chain up to each stat pair in a 2D Fenwick tree.

    A chain is encoded as ``generation * len(cells) + index``, where ``index`` locates its last card in descending id order.
    """
    cells = cells.sort_by([("lowest_id", "descending")])
    (power, power_update_nodes, power_query_nodes), (
        toughness,
        toughness_update_nodes,
        toughness_query_nodes,
    ) = (_build_fenwick_axis(cells[stat].to_numpy()) for stat in _STAT_COLUMNS)
    tree = np.zeros(
        (len(power_update_nodes) + 1, len(toughness_update_nodes) + 1), np.int64
    )

    def prefix_max(power_ranks: np.ndarray, toughness_ranks: np.ndarray) -> np.ndarray:
        return tree[
            power_query_nodes[power_ranks, :, None],
            toughness_query_nodes[toughness_ranks, None],
        ].max(axis=(1, 2))

    previous_chains = np.zeros(len(cells), np.int64)
    origins = np.arange(len(cells))
    day_order = pc.sort_indices(cells["day"]).to_numpy().astype(np.int64)
    _, day_starts = np.unique(cells["day"].to_numpy()[day_order], return_index=True)
    for start, end in pairwise([*day_starts, len(cells)]):
        batches = [
            day_order[offset : min(offset + _CELLS_PER_BATCH, end)]
            for offset in range(start, end, _CELLS_PER_BATCH)
        ]
        # Cards printed on the same day cannot dominate each other, so run all queries before updating the tree.
        for batch in batches:
            lower_power_max = prefix_max(power[batch] - 1, toughness[batch])
            lower_toughness_max = prefix_max(power[batch], toughness[batch] - 1)
            previous_chains[batch] = np.maximum(lower_power_max, lower_toughness_max)
        for batch in batches:
            generations, predecessors = np.divmod(previous_chains[batch], len(cells))
            origins[batch] = np.where(generations > 0, origins[predecessors], batch)
            nodes = (
                power_update_nodes[power[batch], :, None],
                toughness_update_nodes[toughness[batch], None],
            )
            np.maximum.at(
                tree, nodes, ((generations + 1) * len(cells) + batch)[:, None, None]
            )

    generations, predecessors = np.divmod(previous_chains, len(cells))
    ids = cells["lowest_id"]
    links = [
        pa.array(generations + 1, pa.int32()),
        ids.take(predecessors),
        ids.take(origins),
    ]
    return pa.table(
        [*cells.select(_CELL_KEYS).columns, *links], [*_CELL_KEYS, *_LINK_FIELDS]
    ).filter(generations > 0)


def _build_fenwick_axis(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a stat's 1-based dense ranks, and the Fenwick tree update and prefix query nodes for each rank.

    Update rows are padded with a node past the end, which is never read, and query rows with 0, which is never written.
    """
    distinct, ranks = np.unique(stats, return_inverse=True)
    update_nodes = [np.arange(len(distinct) + 1)]
    query_nodes = [np.arange(len(distinct) + 1)]
    for _ in range(len(distinct).bit_length() - 1):
        update_nodes.append(
            np.minimum(
                update_nodes[-1] + (update_nodes[-1] & -update_nodes[-1]),
                len(distinct) + 1,
            )
        )
        query_nodes.append(query_nodes[-1] & query_nodes[-1] - 1)
    return ranks + 1, np.column_stack(update_nodes), np.column_stack(query_nodes)
