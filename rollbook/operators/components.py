"""Connected components by local merging and randomized contraction.

In each iteration, every task reduces its edges to star graphs, each labeled by its smallest node.
Each node is then assigned to one of its stars using a hash seeded per iteration, and only edges
between different stars are retained. Randomization shrinks even a long chain by a constant factor
per iteration (Bögeholz, Brand and Todor, ICDE 2020). The algorithm stops when no edges remain.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import join_lookup
from rollbook.workspace import checkpoint_with_metric

# Number of edges a task merges at a time, which bounds its memory usage.
EDGES_PER_MERGE = 500_000


def build_shared_key_edges(node_keys: DataFrame, stored: bool = False) -> DataFrame:
    """Build edges ``(a, b)`` between the nodes in ``node_keys(node, key)`` that share a non-null key.

    Each node is linked to the smallest node with the same key, giving n - 1 edges instead of all pairs.
    ``node_keys`` is read twice, so materialize expensive keys first and set ``stored``.
    """
    node_keys = node_keys.filter("key IS NOT NULL")
    node_ranges = node_keys.groupBy("key").agg(
        F.min("node").alias("a"), F.max("node").alias("last")
    )
    shared_keys = node_ranges.filter("a != last").drop("last")
    return (
        join_lookup(node_keys, shared_keys, "key", stored=stored)
        .filter("a != node")
        .selectExpr("a", "node AS b")
    )


def update_component_roots(
    roots: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Merge edges ``(a, b)`` into the union-find array ``roots`` and return each node's smallest connected index."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compute_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Label each node in ``edges`` with the smallest node in its local component."""
    nodes = pc.unique(pa.chunked_array(edges["a"].chunks + edges["b"].chunks)).sort()
    a, b = (pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("a", "b"))
    roots = update_component_roots(np.arange(len(nodes)), a, b)
    return pa.record_batch({"node": nodes, "star": nodes.take(roots)})


def _merge_locally(edges: DataFrame) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    edges_per_merge = EDGES_PER_MERGE

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_merge:
                yield _compute_local_components(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _compute_local_components(pa.Table.from_batches(buffer))

    return edges.select("a", "b").mapInArrow(
        merge_partition, f"node {node_type}, star {node_type}"
    )


def _choose_representatives(edges: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Return each node's ``stars`` and representative (``head``), plus the number of edges between stars.

    A node belongs to at most one star per local merge, regardless of its degree.
    """
    ranked_star = F.struct(F.xxhash64(F.lit(seed), "star").alias("rank"), "star")
    representatives = (
        _merge_locally(edges.filter("a != b"))
        .groupBy("node")
        .agg(F.sort_array(F.collect_set(ranked_star))["star"].alias("stars"))
        .withColumn("head", F.col("stars")[0])
    )
    return checkpoint_with_metric(representatives, F.sum(F.size("stars") - 1))


def _contract_edges(representatives: DataFrame) -> DataFrame:
    relabeled = representatives.filter("node != head").select("node", "head")
    star_edges = representatives.selectExpr("head AS a", "explode(stars) AS star")
    return (
        with_component(star_edges, "star", relabeled, "b", stored=True)
        .filter("a != b")
        .select("a", "b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the string or integer nodes in ``edges(a, b)``.

    Each component is labeled by its smallest node. Nodes with no edge to another node are omitted.
    ``edges`` is evaluated once and merged within each partition, so it may be dense or contain duplicates.
    """
    mappings = []
    while True:
        representatives, n_cross_edges = _choose_representatives(
            edges, seed=len(mappings)
        )
        mappings.append(representatives.select("node", "head"))
        if not n_cross_edges:
            break
        edges = _contract_edges(representatives).coalesce(
            math.ceil(n_cross_edges / EDGES_PER_MERGE)
        )
    labels = mappings.pop().toDF("node", "component")
    for representatives in reversed(mappings):
        labels = with_component(
            representatives, "head", labels, "component", stored=True
        ).select("node", "component")
    return labels


def with_component(
    df: DataFrame, node: str, components: DataFrame, name: str, stored: bool = False
) -> DataFrame:
    """Add column ``name`` with the component of each row's ``node``. An isolated node is its own component."""
    labeled = join_lookup(df, components.toDF(node, name), node, "left", stored)
    return labeled.withColumn(name, F.coalesce(name, node))
