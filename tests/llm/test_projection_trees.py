import numpy as np
import pytest

from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import min_reachable_ids, with_conflicting_columns
from tremorlake.llm import codes, queries
from tremorlake.llm.projection_trees import SpillForest, cluster_embeddings

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_clusters(vectors: list[tuple]) -> list[tuple]:
    ids, points, labels = map(np.array, zip(*vectors))
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = min_reachable_ids(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    return [
        (vec_id, n_links, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n_links in zip(roots, adjacency.sum(axis=1).tolist())
    ]


def vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= unit * (orthogonal @ unit)
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_embedding_dedup_query_matches_brute_force(spark, data_dir, table):
    vectors = [
        (row["vec_id"], row["embedding"], row["label"]) for row in table("embeddings")
    ]
    assert_rows_equal(
        queries.embedding_dedup(spark, data_dir), brute_force_clusters(vectors)
    )


@pytest.mark.parametrize("centre_sample", [0, 200])
def test_dense_clusters_chains_and_duplicates_match_brute_force(spark, centre_sample):
    rng = np.random.default_rng(1)
    points = list(rng.standard_normal((300, 24)))
    points += [vector_at_cosine(rng, points[0], 0.997) for _ in range(200)] + [
        vector_at_cosine(rng, points[0], 0.96) for _ in range(100)
    ]
    points += [points[1]] * 40 + [
        3 * points[1],
        vector_at_cosine(rng, points[1], 0.931),
        vector_at_cosine(rng, points[1], 0.929),
    ]
    for _ in range(30):
        points.append(vector_at_cosine(rng, points[-1], 0.94))
    vectors = [
        (int(n), point.tolist(), int(n % 7 == 0))
        for n, point in zip(rng.permutation(len(points)), points)
    ]
    forest = SpillForest(
        recall=1 - 1e-6,
        leaf_rows=60,
        tile_rows=80,
        max_splits=1,
        centre_sample=centre_sample,
    )
    assert_rows_equal(
        cluster_embeddings(spark.createDataFrame(vectors, SCHEMA), forest),
        brute_force_clusters(vectors),
    )


def test_deep_trees_meet_target_recall_at_threshold(spark):
    rng = np.random.default_rng(2)
    points = [
        vector
        for point in rng.standard_normal((1500, 64))
        for vector in (point, vector_at_cosine(rng, point, 0.9301))
    ]
    vectors_df = spark.createDataFrame(
        [(n, point.tolist(), 0) for n, point in enumerate(points)], SCHEMA
    )
    result_rows = rows(
        cluster_embeddings(
            vectors_df, SpillForest(recall=0.95, leaf_rows=40, max_splits=0)
        )
    )
    assert 0.94 <= np.mean([n_links for _, n_links, _, _ in result_rows]) <= 1
    assert all(
        component_id in (vec_id, vec_id - vec_id % 2)
        for vec_id, _, component_id, _ in result_rows
    )


@pytest.mark.parametrize("length", [2, 3, 64, 769])
@pytest.mark.parametrize("cosine", [0.5, 0.93, 0.999999])
def test_quantized_codes_have_no_false_negatives_at_threshold(length, cosine):
    rng = np.random.default_rng(length)
    points = np.vstack(
        [
            rng.standard_normal((200, length)),
            rng.standard_cauchy((200, length)),
            np.eye(length)[:2],
        ]
    )
    neighbors = [vector_at_cosine(rng, point, cosine) for point in points]
    encoded = codes.encode(
        np.vstack([points / np.linalg.norm(points, axis=1, keepdims=True), neighbors])
    )
    indices = np.arange(len(points))
    assert (
        codes.possible_links(encoded, indices, indices + len(points), cosine)
        .diagonal()
        .all()
    )


def test_quantized_codes_are_compact_and_prune_unrelated_vectors():
    points = np.random.default_rng(3).standard_normal((500, 64))
    indices = np.arange(500)
    encoded = codes.encode(points / np.linalg.norm(points, axis=1, keepdims=True))
    assert len(encoded[0].as_py()) == 36
    assert np.array_equal(
        codes.possible_links(encoded, indices, indices, 0.93), np.eye(500, dtype=bool)
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    singletons += [(None, [1.0, 1.0], 1)]
    near_duplicates = [
        (30, [1.0, 1.0], 1),
        (30, [1.0, 1.0], 1),
        (31, [1e-300, 1e-300], 1),
        (32, [1e300, 0.9e300], 1),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(singletons + near_duplicates, SCHEMA),
        "id",
        "space",
        "n_links",
    )
    expected = [(n, 0, n, True) for n, _, _ in singletons] + [
        (n, 3, 30, n == 30) for n, _, _ in near_duplicates
    ]
    assert_rows_equal(cluster_embeddings(vectors_df), expected)
    assert cluster_embeddings(vectors_df.limit(0)).count() == 0
