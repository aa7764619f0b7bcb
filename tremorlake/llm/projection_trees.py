"""Find near-duplicate embeddings using a forest of random-projection spill trees.

1. Deduplicate identical vectors, keeping the smallest id and using the duplicate count as a weight.
2. Precluster vectors within half the threshold angle of a centre (the ``team`` column). They are all linked,
   so they are counted without comparison. Centres come from a sample, which covers large near-duplicate groups.
3. In each tree, partition a label's vectors by random hyperplanes, assigning those near a plane to both sides.
   Oversized leaves are split further.
4. Filter candidates within leaf tiles using four-bit codes, so full vectors are shuffled only where they may match.
5. Verify candidates with exact cosine similarity. Each pair is counted only in its first shared leaf, so a tile
   can emit link counts and a spanning forest instead of pairs. The forests are merged into connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    collect_list,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from tremorlake.llm import codes
from tremorlake.llm.arrays import splitmix64
from tremorlake.llm.frames import checkpoint, checkpoint_with_metric
from tremorlake.llm.tiles import TILE_KEY, replicate_to_tiles, grow_leaves
from tremorlake.operators.graph import connected_components, min_reachable_nodes
from tremorlake.operators.joins import lookup_join

_VECTOR_KEY = ["vector_high", "vector_low"]
_DIRECTIONS = 4096
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class SpillForest:
    """Similarity threshold and spill tree parameters for near-duplicate search.

    A pair at exactly ``threshold`` is found with probability ``recall`` regardless of the data; more similar
    pairs are more likely to be found. ``spill`` is in standard deviations of a projection. ``centre_sample``
    caps the sample used to choose precluster centres; it affects cost but not which pairs count as links.
    """

    threshold: float = 0.93
    recall: float = 0.999
    spill: float = 0.15
    leaf_rows: int = 384
    tile_rows: int = 1024
    levels_per_split: int = 2
    max_splits: int = 3
    centre_sample: int = 2048
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    @property
    def shrinkage(self) -> float:
        """The expected ratio of parent node size to child node size."""
        return 1 / NormalDist().cdf(self.spill)

    def trees(self, initial_depth: int) -> int:
        """Return the number of trees needed to reach the target recall.

        A split separates a pair only if their jointly normal projections fall on opposite sides of the spill region.
        """
        normal = NormalDist()
        stddev = math.sqrt(1 - self.threshold**2)
        step = 0.002
        grid = np.arange(self.spill, 8, step)
        p_separated = (
            2
            * step
            * sum(
                normal.pdf(x) * normal.cdf(-(self.spill + self.threshold * x) / stddev)
                for x in grid
            )
        )
        p_missed = 1 - (1 - p_separated) ** (
            initial_depth + self.levels_per_split * self.max_splits
        )
        return (
            math.ceil(math.log(1 - self.recall) / math.log(p_missed)) if p_missed else 1
        )


def cluster_embeddings(
    vectors: DataFrame, forest: SpillForest = SpillForest()
) -> DataFrame:
    """Cluster ``(vec_id, embedding, label)`` rows by cosine similarity within each label.

    Two rows are linked if their similarity, computed in double precision, is at least the threshold.
    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in the connected component) and ``kept``. A row has no links if its id,
    label or vector is null, or its vector is empty, zero, or has a null or non-finite element. Rows with a
    null id get a null component and are kept. Vectors of different dimensions are never linked. Duplicate
    rows link to each other, and rows with the same id share a component. Other columns are ignored.
    Empty input gives an empty result.
    """
    is_valid_sql = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    keyed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        "xxhash64(label, array_size(embedding)) AS space",
        *(
            f"if({is_valid_sql}, xxhash64({seed}, label, embedding), NULL) AS {name}"
            for seed, name in enumerate(_VECTOR_KEY)
        ),
    )
    vector_groups = keyed_df.where("vector_high IS NOT NULL").groupBy(
        "space", *_VECTOR_KEY, "embedding"
    )
    points_df = vector_groups.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    points_df = checkpoint(
        points_df.withColumn("id", xxhash64("first_id", *_VECTOR_KEY))
    )
    points_df = checkpoint(
        _with_quantized_codes(_assign_preclusters(points_df, forest))
    )

    tile_assignments = collect_list(struct(*TILE_KEY, "block")).alias("places")
    candidates_df = points_df.join(
        _find_candidates(points_df, forest).groupBy("id").agg(tile_assignments), "id"
    )
    candidates_df = candidates_df.withColumn("leaves", array_distinct("places.node"))
    point_columns = "id", "first_id", "team", "space", "embedding", "copies", "leaves"
    tiles = candidates_df.selectExpr(*point_columns, "inline(places)").groupBy(
        "space", *TILE_KEY
    )
    links_df = checkpoint(
        tiles.applyInArrow(
            lambda tile: _compare_tile(tile, forest),
            "id long, links long, a long, b long",
        )
    )

    preclusters_df = checkpoint(
        points_df.groupBy("team").agg(
            F.sum("copies").alias("team_size"), F.min("first_id").alias("leader")
        )
    )
    link_counts_df = points_df.join(preclusters_df, "team").join(
        links_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    link_counts_df = checkpoint(
        link_counts_df.selectExpr(
            *_VECTOR_KEY, "leader", "team_size - 1 + coalesce(links, 0) AS n_links"
        )
    )
    rows_df = checkpoint(
        keyed_df.join(link_counts_df, _VECTOR_KEY, "left").select(
            "vec_id", "leader", "n_links"
        )
    )
    components_df = connected_components(
        links_df.select("a", "b").union(rows_df.select("vec_id", "leader"))
    )
    clustered_df = rows_df.join(
        components_df.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
    )
    return clustered_df.withColumn("kept", expr("vec_id <=> component_id"))


def _assign_preclusters(points_df: DataFrame, forest: SpillForest) -> DataFrame:
    """Set ``team`` to the id of the nearest centre within half the threshold angle, or else the point's own id."""
    half_angle_cosine = math.sqrt((1 + forest.threshold) / 2) + 1e-9
    sample = (
        points_df.orderBy("id")
        .limit(forest.centre_sample)
        .select("space", "id", "embedding")
        .toArrow()
    )
    centres = {}
    for space, rows in _batch_by_space(sample):
        unit_vectors = _unit_vectors(sample["embedding"].take(rows).combine_chunks())
        is_close = unit_vectors @ unit_vectors.T >= half_angle_cosine
        centre_rows = []
        for row in np.argsort(-is_close.sum(axis=1), kind="stable"):
            if is_close[row].sum() > 1 and not is_close[row, centre_rows].any():
                centre_rows.append(row)
        if centre_rows:
            centres[space] = (
                sample["id"].to_numpy()[rows[centre_rows]],
                unit_vectors[centre_rows],
            )

    @arrow_udf("long")
    def assign_precluster(
        spaces: pa.Array, ids: pa.Array, embeddings: pa.Array
    ) -> pa.Array:
        precluster_ids = ids.to_numpy().copy()
        for space, rows in _batch_by_space({"space": spaces}, _ROWS_PER_BATCH):
            if space in centres:
                centre_ids, centre_vectors = centres[space]
                cosines = _unit_vectors(embeddings.take(rows)) @ centre_vectors.T
                is_near_centre = cosines.max(axis=1) >= half_angle_cosine
                precluster_ids[rows[is_near_centre]] = centre_ids[
                    cosines.argmax(axis=1)[is_near_centre]
                ]
        return pa.array(precluster_ids)

    return points_df.withColumn("team", assign_precluster("space", "id", "embedding"))


def _with_quantized_codes(points_df: DataFrame) -> DataFrame:
    @arrow_udf("binary")
    def quantize(spaces: pa.Array, embeddings: pa.Array) -> pa.Array:
        groups = [
            rows for _, rows in _batch_by_space({"space": spaces}, _ROWS_PER_BATCH)
        ]
        encoded = pa.concat_arrays(
            [codes.encode(_unit_vectors(embeddings.take(rows))) for rows in groups]
        )
        return encoded.take(np.argsort(np.concatenate(groups)))

    return points_df.withColumn("code", quantize("space", "embedding"))


def _find_candidates(points_df: DataFrame, forest: SpillForest) -> DataFrame:
    """Return each point ``id``, tile and ``block`` where the quantized codes allow a link to another precluster."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        (left, right), precluster_ids = (
            _tile_block_indices(tile),
            tile["team"].to_numpy(),
        )
        is_candidate = codes.possible_links(
            tile["code"].combine_chunks(), left, right, forest.threshold
        )
        is_candidate &= precluster_ids[left, None] != precluster_ids[right]
        return tile.select(["id", *TILE_KEY, "block"]).take(
            np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
        )

    leaf_codes_df = _build_leaves(points_df, forest).join(
        points_df.select("id", "space", "code"), "id"
    )
    tiles = replicate_to_tiles(leaf_codes_df, forest.tile_rows).groupBy(
        "space", *TILE_KEY
    )
    return checkpoint(
        tiles.applyInArrow(
            filter_candidates, "id long, node long, low long, high long, block long"
        )
    )


def _build_leaves(points_df: DataFrame, forest: SpillForest) -> DataFrame:
    """Assign points to leaves in one pass, at a depth based on their label's size, then split oversized leaves."""
    depth = expr(
        f"greatest(1, ceil(log({forest.shrinkage}D, count(*) / {forest.leaf_rows}))) AS levels"
    )
    depths_df, max_depth = checkpoint_with_metric(
        points_df.groupBy("space").agg(depth), "coalesce(max(levels), 1)"
    )
    roots = expr(
        f"transform(sequence(1, {forest.trees(max_depth)}), tree -> xxhash64({forest.seed}, space, tree))"
    )

    def split_leaves(oversized_df: DataFrame) -> DataFrame:
        point_nodes_df = oversized_df.groupBy("id").agg(
            collect_list("node").alias("nodes")
        )
        return _descend(
            points_df.join(point_nodes_df, "id").withColumn(
                "levels", lit(forest.levels_per_split)
            ),
            forest,
        )

    members_df = _descend(
        lookup_join(points_df, depths_df, ["space"]).withColumn("nodes", roots), forest
    )
    return grow_leaves(members_df, split_leaves, forest.tile_rows, forest.max_splits)


def _descend(points_df: DataFrame, forest: SpillForest) -> DataFrame:
    """Return ``(node, id, team)`` for nodes ``levels`` below each point's ``nodes``. Node hashes select hyperplanes."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals = np.zeros((_DIRECTIONS, 0))
        for batch in batches:
            for _, indices in _batch_by_space(batch, _ROWS_PER_BATCH):
                chunk = batch.take(indices)
                unit_vectors = _unit_vectors(chunk["embedding"])
                if normals.shape[1] != unit_vectors.shape[1]:
                    normals = np.random.default_rng(forest.seed).standard_normal(
                        (_DIRECTIONS, unit_vectors.shape[1])
                    )
                rows = pc.list_parent_indices(chunk["nodes"]).to_numpy()
                nodes = chunk["nodes"].flatten().to_numpy().view(np.uint64)
                for _ in range(chunk["levels"][0].as_py()):
                    projections = np.einsum(
                        "ij,ij->i", unit_vectors[rows], normals[nodes % _DIRECTIONS]
                    )
                    below = projections <= forest.spill
                    above = projections >= -forest.spill
                    rows = np.concatenate([rows[below], rows[above]])
                    nodes = splitmix64(
                        np.concatenate([nodes[below] + 1, nodes[above] + 2])
                    )
                yield chunk.select(["id", "team"]).take(rows).add_column(
                    0, "node", pa.array(nodes.view(np.int64))
                )

    input_df = points_df.select("id", "team", "space", "embedding", "nodes", "levels")
    return input_df.mapInArrow(descend, "node long, id long, team long")


def _compare_tile(tile: pa.Table, forest: SpillForest) -> pa.Table:
    """Return the link count and one spanning forest edge ``(a, b)`` for each linked point in the tile."""
    tile = tile.combine_chunks().to_batches()[0]
    precluster_ids, copies, first_ids = (
        tile[name].to_numpy() for name in ("team", "copies", "first_id")
    )
    left, right = _tile_block_indices(tile)
    vectors = _scaled_vectors(tile["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    is_linked = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= forest.threshold
    )
    is_linked &= precluster_ids[left, None] != precluster_ids[right]
    if is_linked.any():
        is_linked &= ~_already_compared_mask(tile)[np.ix_(left, right)]
    a, b = np.nonzero(np.triu(is_linked) if np.array_equal(left, right) else is_linked)
    a, b = left[a], right[b]
    link_counts = (
        np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
    ).astype(np.int64)
    spanning_edges = {
        "a": first_ids,
        "b": first_ids[min_reachable_nodes(a, b, len(tile))],
    }
    return pa.table({"id": tile["id"], "links": link_counts} | spanning_edges).filter(
        link_counts > 0
    )


def _tile_block_indices(
    tile: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the two blocks a tile compares. They may be the same block."""
    block = tile["block"].to_numpy()
    return np.flatnonzero(block == tile["low"][0].as_py()), np.flatnonzero(
        block == tile["high"][0].as_py()
    )


def _already_compared_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask of the tile's point pairs that also share a leaf with a smaller id."""
    rows = pc.list_parent_indices(tile["leaves"]).to_numpy()
    leaves = tile["leaves"].flatten().to_numpy()
    unique_leaves, leaf_indices = np.unique(leaves, return_inverse=True)
    member_bitmaps = np.zeros((len(unique_leaves), math.ceil(len(tile) / 8)), np.uint8)
    np.bitwise_or.at(
        member_bitmaps, (leaf_indices, rows // 8), (0x80 >> (rows % 8)).astype(np.uint8)
    )
    member_bitmaps[unique_leaves >= tile["node"][0].as_py()] = 0
    compared_bitmaps = np.bitwise_or.reduceat(
        member_bitmaps[leaf_indices], np.searchsorted(rows, np.arange(len(tile)))
    )
    return np.unpackbits(compared_bitmaps, axis=1, count=len(tile)).view(bool)


def _batch_by_space(
    columns, batch_size: int | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each ``space`` (label and vector dimension) with its row indices, in batches of up to ``batch_size``."""
    spaces = columns["space"].to_numpy()
    order = np.argsort(spaces, kind="stable")
    unique_spaces, starts = np.unique(spaces[order], return_index=True)
    for space, rows in zip(unique_spaces.tolist(), np.split(order, starts[1:])):
        for batch_rows in np.array_split(
            rows, math.ceil(len(rows) / (batch_size or len(rows)))
        ):
            yield space, batch_rows


def _scaled_vectors(embeddings: pa.Array) -> np.ndarray:
    """Convert to float64 and scale each row by a power of two to avoid overflow or underflow when squaring."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = _scaled_vectors(embeddings)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
