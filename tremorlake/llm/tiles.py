"""Split oversized similarity tree nodes and generate candidate pairs within each leaf, in tiles of bounded size.

Each member of a node belongs to a group (``team``), and members of the same group need not be compared.
The node's largest group is its ``majority``; ``insiders`` counts its members and ``outsiders`` counts the
remaining, minority members. Every candidate pair includes a minority member, so a node with few of them is
cheap to process regardless of the size of its majority.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least, max_by

from tremorlake.llm.arrays import concat_ranges, run_start_mask
from tremorlake.llm.frames import checkpoint, checkpoint_with_metric

TILE_KEY = ("node", "low", "high")

_PAIRS_PER_BATCH = 2**15


def grow_leaves(
    members: DataFrame,
    split: Callable[[DataFrame], DataFrame],
    limit: int,
    max_depth: int,
) -> DataFrame:
    """Recursively ``split`` nodes with more than ``limit`` minority members, and return the members of the leaves.

    ``members`` has columns ``(node, id, team)``, and the result is joined to :func:`find_mixed_nodes`. A node
    that is still oversized after ``max_depth`` splits becomes a leaf anyway, since tiling keeps its tasks small.
    """
    leaves, is_oversized = [], f"outsiders > {limit}"
    while True:
        members = checkpoint(members)
        nodes, num_oversized = checkpoint_with_metric(
            find_mixed_nodes(members), f"count_if({is_oversized})"
        )
        members = members.join(nodes, "node")
        if not num_oversized or len(leaves) == max_depth:
            return reduce(DataFrame.unionByName, leaves, members)
        leaves.append(members.where(f"NOT {is_oversized}"))
        members = split(members.where(is_oversized).select("node", "id", "team"))


def find_mixed_nodes(members: DataFrame) -> DataFrame:
    """Aggregate ``(node, team)`` rows into ``(node, majority, insiders, outsiders)`` for nodes with multiple groups."""
    group_sizes = members.groupBy("node", "team").agg(count("*").alias("size"))
    nodes = group_sizes.groupBy("node").agg(
        max_by("team", "size").alias("majority"),
        F.max("size").alias("insiders"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
    )
    return nodes.where("outsiders > 0")


def replicate_to_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate members, already joined to :func:`find_mixed_nodes`, to their comparison tiles ``(node, low, high)``.

    A node's minority members and then its majority members are hash-partitioned by ``id`` into blocks of about
    ``block_rows`` rows. A tile compares the minority members in block ``low`` with the members of block ``high``.
    Every pair that includes a minority member is in exactly one tile. If the largest group makes up at most
    half of its node, separate blocks would save too little, so it is treated as part of the minority.
    """
    fallbacks = {
        "majority": "NULL",
        "insiders": "0",
        "outsiders": "outsiders + insiders",
    }
    members = members.withColumns(
        {
            n: expr(f"if(insiders > outsiders, {n}, {sql})")
            for n, sql in fallbacks.items()
        }
    )
    minority_blocks = f"ceil(outsiders / {block_rows})"
    majority_blocks = f"ceil(insiders / {block_rows})"
    block = f"if(team = majority, {minority_blocks} + pmod(xxhash64(id), {majority_blocks}), pmod(xxhash64(id), {minority_blocks}))"
    partner_blocks = f"sequence(0, {minority_blocks} + if(team = majority, 0, {majority_blocks}) - 1)"
    replicated = members.selectExpr(
        "*", f"{block} AS block", f"explode({partner_blocks}) AS partner"
    )
    tiled = replicated.where("block != partner OR outsiders > 1")
    tiled = tiled.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    return tiled.drop("partner", "majority", "insiders", "outsiders")


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile spans batches. Most tiles are tiny, so a batch contains many."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_starts(batch)[-1]
        pending = [batch.slice(last_tile_start)]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
    yield from pending


def iter_candidate_pairs(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield bounded batches of row index pairs from different groups. Rows must be sorted by tile and block."""
    block, low, high, group = (
        tiles[name].to_numpy() for name in ("block", "low", "high", "team")
    )
    rows = np.arange(len(tiles))
    starts = _tile_starts(tiles)
    sizes = np.diff(starts, append=len(tiles))
    high_block_start = np.repeat(starts + np.add.reduceat(block == low, starts), sizes)
    first_partner = np.where(low == high, rows + 1, high_block_start)
    pair_counts = np.where(
        block == low, np.repeat(starts + sizes, sizes) - first_partner, 0
    )
    for batch in np.split(
        rows, np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIRS_PER_BATCH)) + 1
    ):
        pairs = np.stack(
            [
                np.repeat(batch, pair_counts[batch]),
                concat_ranges(first_partner[batch], pair_counts[batch]),
            ]
        )
        yield pairs[:, group[pairs[0]] != group[pairs[1]]]


def _tile_starts(tiles: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(
        np.any([run_start_mask(tiles[name].to_numpy()) for name in TILE_KEY], axis=0)
    )
