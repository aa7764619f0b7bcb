"""Near-duplicate detection with a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Deduplicate identical shingle sets, using the document with the smallest id as the representative.
2. In each of several independent trees, assign every set to a node by hashing a few of its MinHash tokens.
3. Compare sets with their nodes' pivots (smallest ids). This merges any number of near duplicates into one
   cluster (the ``team`` column) with a linear number of comparisons. Later steps skip pairs within a cluster.
4. Recursively split nodes that are still oversized, using additional tokens.
5. Compare all pairs in each leaf by their sketches, then verify the candidates against the full sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr, first, row_number

from tremorlake.llm import shingles
from tremorlake.llm.arrays import split_batches
from tremorlake.llm.frames import select_id_and_text, pack_row, checkpoint, unpack_row
from tremorlake.llm.tiles import (
    TILE_KEY,
    replicate_to_tiles,
    grow_leaves,
    iter_candidate_pairs,
    rebatch_by_tile,
)
from tremorlake.operators.graph import connected_components
from tremorlake.operators.partitions import get_shuffle_partitions


@dataclass(frozen=True)
class ChosenPathConfig:
    """Match criteria and tree parameters for the chosen-path join.

    A pair at exactly ``threshold`` is found with probability ``recall``; recall is higher for more similar
    pairs. A node is compared exhaustively once at most ``node_limit`` members are outside its largest
    cluster or, regardless of size, once it has been split ``max_branchings`` times.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    root_tokens: int = 4
    branch_tokens: int = 3
    node_limit: int = 256
    max_branchings: int = 5
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words >= 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], recall in (0, 1), and shingle_words be at least 1"
            )

    @property
    def branches(self) -> int:
        """Number of children per node, chosen so that a matching pair shares at least 1.5 of them on average."""
        return math.ceil(1.5 / self.threshold**self.branch_tokens)

    @property
    def trees(self) -> int:
        collision_prob = 1.0
        for _ in range(self.max_branchings):
            collision_prob = (
                1
                - (1 - collision_prob * self.threshold**self.branch_tokens)
                ** self.branches
            )
        miss_prob = 1 - collision_prob * self.threshold**self.root_tokens
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_prob))
            if miss_prob
            else 1
        )

    @property
    def tokens(self) -> int:
        return max(64 * shingles.BIT_WORDS, self.trees * self.root_tokens)

    def first_nodes(self) -> Column:
        """Return a set's initial node in each tree. Each tree hashes a disjoint slice of the tokens."""
        root_bytes = self.root_tokens * shingles.TOKEN_BYTES
        tokens_sql = f"substring(tokens, 1 + tree * {root_bytes}, {root_bytes})"
        return expr(
            f"transform(sequence(0, {self.trees - 1}), tree -> xxhash64(tree, {tokens_sql}))"
        )

    def child_nodes(self) -> Column:
        """Return a member's child nodes. Token positions derive from the ``node`` hash, so all members share them."""
        size = shingles.TOKEN_BYTES
        tokens_sql = ", ".join(
            f"substring(tokens, 1 + {size} * int(pmod(xxhash64(node, branch, {step}), {self.tokens})), {size})"
            for step in range(self.branch_tokens)
        )
        return expr(
            f"transform(sequence(1, {self.branches}), branch -> xxhash64(node, branch, {tokens_sql}))"
        )


def cluster_near_duplicates(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` per input row.

    Documents match if the Jaccard similarity of their full-text shingle sets is at or above the threshold.
    Null or empty text never matches. Rows with a null id never match either; they have a null component and
    are kept. Rows that share an id are treated as one document with the matches of all their texts, and each
    row is returned. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(docs)
    signatures = checkpoint(_compute_signatures(texts, paths))
    eligible = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    signature_aggs = [
        first(name).alias(name) for name in ("n_shingles", "tokens", "bits", "parity")
    ]
    distinct_sets = checkpoint(
        eligible.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), count("*").alias("copies"), *signature_aggs
        )
    )
    exact_pairs = eligible.join(
        distinct_sets.where("copies > 1"), "fingerprint"
    ).selectExpr("doc_id AS a", "id AS b")

    assignments = distinct_sets.select("id", explode(paths.first_nodes()).alias("node"))
    pivots = (
        assignments.groupBy("node")
        .agg(F.min("id").alias("pivot"), count("*").alias("size"))
        .where("size > 1")
    )
    members = checkpoint(assignments.join(checkpoint(pivots.drop("size")), "node"))
    clusters = checkpoint(
        connected_components(_confirmed(_pivot_pairs(members), texts, paths))
    )

    members = members.join(clusters.toDF("id", "team"), "id", "left").selectExpr(
        "node", "id", "coalesce(team, id) team"
    )
    leaf_pairs = _confirmed(
        _leaf_candidate_pairs(
            _build_leaves(members, distinct_sets, paths), distinct_sets, paths
        ),
        texts,
        paths,
    )
    components = checkpoint(
        connected_components(leaf_pairs.union(exact_pairs).union(clusters))
    )
    labelled = signatures.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )
    return labelled.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep one input row per cluster from :func:`cluster_near_duplicates`, with all columns unchanged.

    The row with the smallest id is kept, with ties broken by ascending text.
    All rows with a null id are kept.
    """
    packed = docs.select(pack_row(), "doc_id")
    representatives = packed.join(
        cluster_near_duplicates(docs, paths).where("kept"), "doc_id", "left_semi"
    )
    ranked = representatives.withColumn(
        "number", row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    )
    return unpack_row(ranked.where("number = 1")).union(
        unpack_row(packed.where("doc_id IS NULL"))
    )


def _compute_signatures(texts: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            signatures = shingles.compute_signatures(
                batch["text"], paths.shingle_words, paths.tokens, paths.seed
            )
            yield pa.record_batch({"doc_id": batch["doc_id"]} | signatures)

    return texts.mapInArrow(
        compute_batch_signatures, f"doc_id long, {shingles.SIGNATURE_SCHEMA}"
    )


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each set with the pivots it collides with in multiple trees.

    A single collision may be due to chance, so those pairs are left to the sketch comparison.
    """
    collisions = members.where("id != pivot").groupBy("id", "pivot").count()
    return collisions.where("count > 1").selectExpr("id AS a", "pivot AS b")


def _build_leaves(
    members: DataFrame, distinct_sets: DataFrame, paths: ChosenPathConfig
) -> DataFrame:
    def split_nodes(oversized: DataFrame) -> DataFrame:
        with_tokens = oversized.join(distinct_sets.select("id", "tokens"), "id")
        return with_tokens.select(
            explode(paths.child_nodes()).alias("node"), "id", "team"
        )

    return grow_leaves(members, split_nodes, paths.node_limit, paths.max_branchings)


def _leaf_candidate_pairs(
    leaves: DataFrame, distinct_sets: DataFrame, paths: ChosenPathConfig
) -> DataFrame:
    """Return the distinct cross-cluster pairs that share a leaf and pass the sketch filter."""

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_tile(batches):
            sketches = shingles.Sketches.of(batch)
            ids = batch["id"].to_numpy()
            for pairs in iter_candidate_pairs(batch):
                a, b = ids[sketches.possible_links(pairs, paths.threshold)]
                yield pa.record_batch({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    with_sketches = leaves.join(
        distinct_sets.select("id", "n_shingles", "bits", "parity"), "id"
    )
    tiles = replicate_to_tiles(with_sketches, 4 * paths.node_limit).repartition(
        get_shuffle_partitions(distinct_sets), *TILE_KEY
    )
    return (
        tiles.sortWithinPartitions(*TILE_KEY, "block")
        .mapInArrow(compare_sketches, "a long, b long")
        .distinct()
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, paths: ChosenPathConfig
) -> DataFrame:
    """Return the pairs ``(a, b)`` whose exact Jaccard similarity meets the threshold, using integer arithmetic."""
    threshold = Fraction(paths.threshold).limit_denominator()

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "a_text", "b_text"):
            intersection, union = shingles.intersection_and_union_sizes(
                batch["a_text"], batch["b_text"], paths.shingle_words
            )
            is_match = (intersection > 0) & (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            yield batch.select(["a", "b"]).filter(is_match)

    with_texts = pairs.join(texts.toDF("a", "a_text"), "a").join(
        texts.toDF("b", "b_text"), "b"
    )
    return checkpoint(with_texts.mapInArrow(verify_pairs, "a long, b long"))
