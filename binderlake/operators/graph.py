"""Connected components of an undirected graph."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from binderlake.operators.joins import lookup_join
from binderlake.sources.scratch import materialize

Node = str | int

# At or below this many edges, finishing in a single task is faster than further shuffles.
MAX_EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for edges ``a, b`` of strings or longs. Each component is labeled by one of its nodes.

    Each iteration merges every node into the neighbor with the lowest hash. This contracts the graph by a
    constant fraction regardless of topology, so long chains need only a logarithmic number of iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    merge_history = []
    for seed in count():
        if edges.count() <= max_task_edges:
            break
        merge_history.append(materialize(_find_merge_targets(edges, seed), "merges"))
        edges = materialize(_contract_edges(edges, merge_history[-1]), "edges")

    node_type = edges.schema["a"].dataType.simpleString()
    components = (
        edges.select("a", "b")
        .repartition(1)
        .mapInArrow(_union_find, f"node {node_type}, component {node_type}")
    )
    for merge_targets in reversed(merge_history):
        target_components = components.withColumnRenamed("node", "target")
        labeled = lookup_join(
            merge_targets, target_components, ["target"], "left", spread_by=["node"]
        )
        components = materialize(
            labeled.select("node", coalesce("component", "target").alias("component")),
            "parts",
        )
    return components


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str):
        return struct(
            xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(priority("a"), priority("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best")["node"].alias("target"))


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    a_mapped = lookup_join(
        edges, merge_targets.toDF("a", "new_a"), ["a"], spread_by=["b"]
    )
    both_mapped = lookup_join(
        a_mapped,
        merge_targets.toDF("b", "new_b"),
        ["b"],
        spread_by=["a"],
        keys_like=edges,
    )
    return (
        both_mapped.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[Node, Node] = {}

    def find_root(node: Node) -> Node:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "component": [find_root(node) for node in parents]}
        )
