"""Connected components and tree roots, computed in a number of iterations logarithmic in the graph size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from tremorlake import schemas
from tremorlake.operators.joins import Lookup, lookup_join
from tremorlake.sources.scratch import materialize, materialize_iteration

EDGES_PER_TASK = 500_000

# The number of edges left after an iteration, and an upper bound on the broadcast size of its label mapping.
_ITERATION_METRICS_SQL = """struct(
    coalesce(sum(size(names) - 1), 0) AS links,
    count(1) * (80 + 2 * coalesce(max(octet_length(string(node))), 0)) AS bytes)"""


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node that an edge ``(a, b)`` connects to another node.

    Each component is labelled with its smallest node. Uses randomised contraction regardless of input size.
    Each iteration splits the edges into at least two range partitions of bounded size and labels components
    within each. If a node gets several labels, they are connected by edges in the next iteration. When no
    edges remain, the label mappings are composed in reverse order.
    """
    edges, num_edges = materialize_iteration(edges.where("a != b").select("a", "b"))
    mappings = []
    while num_edges or not mappings:
        local_labels = _label_range_partitions(edges, num_edges, seed=len(mappings))
        labels = local_labels.groupBy("node").agg(
            collect_set("component").alias("names")
        )
        labels, metrics = materialize_iteration(labels, _ITERATION_METRICS_SQL)
        mappings.append(
            Lookup(
                labels.selectExpr("node", "array_min(names) AS component"),
                metrics.bytes,
            )
        )
        edges = labels.selectExpr("array_min(names) AS a", "explode(names) AS b").where(
            "a != b"
        )
        num_edges = metrics.links

    resolved = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = resolved.rows.toDF("component", "final")
        final_labels = (
            Lookup(final_labels, resolved.size_bytes)
            if resolved.is_small
            else Lookup.of(final_labels)
        )
        relabelled = final_labels.join(mapping.rows, ["component"], "left")
        resolved = Lookup(
            relabelled.selectExpr("node", "coalesce(final, component) AS component"),
            mapping.size_bytes,
        )
    return resolved.rows


def find_tree_roots(nodes: DataFrame, order: str) -> DataFrame:
    """Return ``(node, parent, root, depth)`` for each ``(node, parent)`` row of a forest. Roots have a null parent.

    Uses pointer jumping: each iteration replaces a row's ancestor pointer with that ancestor's own pointer.
    The ``order`` column should sort children shortly after their parents. Paths within each sorted batch
    are then compressed without a further shuffle, so even very deep trees need few iterations.
    """
    node_type = nodes.schema["node"].dataType
    schema = schemas.struct(
        node=node_type,
        parent=node_type,
        root=node_type,
        depth=schemas.INT,
        done=schemas.BOOLEAN,
    )
    pointers = (
        materialize(nodes).orderBy(order).mapInArrow(_compress_paths_in_batches, schema)
    )
    while True:
        pointers, num_pending = materialize_iteration(pointers, "count_if(NOT done)")
        if not num_pending:
            return pointers.drop("done")
        ancestors = pointers.selectExpr(
            "node AS root",
            "root AS next_root",
            "depth AS next_depth",
            "done AS next_done",
        )
        updated = lookup_join(
            pointers.where("NOT done"), ancestors, ["root"]
        ).selectExpr(
            "node",
            "parent",
            "next_root AS root",
            "depth + next_depth AS depth",
            "next_done AS done",
        )
        pointers = pointers.where("done").unionByName(updated).hint("rebalance")


def _compress_paths_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parent_idx = pc.index_in(batch["parent"], batch["node"])
        ancestor_idx = pc.coalesce(parent_idx, np.arange(len(batch))).to_numpy()
        depth = np.array(parent_idx.is_valid(), np.int32)
        for _ in range(len(batch).bit_length()):
            ancestor_idx, depth = (
                ancestor_idx[ancestor_idx],
                depth + depth[ancestor_idx],
            )
        external_parent = batch["parent"].take(ancestor_idx)
        pointer = (
            pc.coalesce(external_parent, batch["node"].take(ancestor_idx)),
            depth + np.array(external_parent.is_valid()),
            external_parent.is_null(),
        )
        yield pa.record_batch(
            [batch["node"], batch["parent"], *pointer],
            ["node", "parent", "root", "depth", "done"],
        )


def min_reachable_nodes(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes ``0 .. num_nodes - 1`` in memory with the smallest node reachable via undirected edges ``(src, dst)``."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def _label_range_partitions(edges: DataFrame, num_edges: int, seed: int) -> DataFrame:
    """Range-partition the edges and label the components within each partition.

    Each edge is keyed by the endpoint with the greater hash, so neighbours are co-located regardless of
    their ids. The key is salted so that a high-degree node's edges can span several partitions.
    """
    num_ranges = max(1, math.ceil(num_edges / EDGES_PER_TASK))
    node_type = edges.schema["a"].dataType
    a_is_key = f"xxhash64({seed}, a) > xxhash64({seed}, b)"
    oriented = edges.selectExpr(
        f"if({a_is_key}, a, b) AS a", f"if({a_is_key}, b, a) AS b"
    ).distinct()
    partitioned = oriented.repartitionByRange(
        num_ranges + 1, "a", pmod(xxhash64("b"), lit(num_ranges))
    )
    return partitioned.mapInArrow(
        _label_components, schemas.struct(node=node_type, component=node_type)
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each connected component within one partition with its smallest node."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in "ab" for batch in batches]
    ).dictionary_encode()
    sort_indices = pc.sort_indices(endpoints.dictionary).to_numpy()
    nodes = endpoints.dictionary.take(sort_indices)
    src, dst = np.argsort(sort_indices)[endpoints.indices].reshape(2, -1)
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes.take(min_reachable_nodes(src, dst, len(nodes))),
        }
    )
