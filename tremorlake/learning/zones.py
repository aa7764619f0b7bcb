"""Source zones: k-means clustering of epicentres as unit vectors, unaffected by borders or the antimeridian."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from tremorlake.functions.projection import valid_position
from tremorlake.functions.sphere import AXES, cartesian_sql

Centroid = tuple[float, float, float]


def fit_zones(
    events: DataFrame, box_degrees: int = 45, tolerance: float = 0.01
) -> list[Centroid]:
    """Fit at most as many centroids as there are grid boxes, each within ``tolerance`` of its cluster mean.

    Centroids are initialised to the box means and every iteration reduces the sum of squared distances,
    so the loss never exceeds that of the grid. K-means first runs on the driver with one weighted point per
    one-degree cell (at most 64,800 rows), then iterates over the full set of events until convergence.
    """
    points = _unit_vectors(events)
    means = [avg(axis).alias(axis) for axis in AXES]
    cell_key = expr("least(floor(longitude) + 180, 359) AS east"), expr(
        "least(floor(latitude) + 90, 179) AS north"
    )
    cells = points.groupBy(*cell_key).agg(count("*").alias("weight"), *means).toArrow()
    if not len(cells):
        return []
    east, north, weights, *axes = map(
        np.array, cells.sort_by([("east", "ascending"), ("north", "ascending")])
    )
    box_ids = east // box_degrees * 180 + north // box_degrees
    max_clusters = math.ceil(360 / box_degrees) * math.ceil(180 / box_degrees)
    centroids = list(
        map(
            tuple,
            _run_kmeans(np.column_stack(axes), weights, box_ids, max_clusters).tolist(),
        )
    )
    while True:
        zone_means = (
            _with_zone(points, centroids).groupBy("zone_no").agg(*means).collect()
        )
        if all(
            math.dist(centroids[zone], mean) <= tolerance for zone, *mean in zone_means
        ):
            return centroids
        centroids = [tuple(mean) for _, *mean in sorted(zone_means)]


def assign_zones(events: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Return the index and coordinates of the nearest centroid for each event with a valid position."""
    centroids = centroids or [(0.0, 0.0, 0.0)]
    columns = [
        f"array({', '.join(f'{value}D' for value in values)})[zone_no] AS centre_{axis}"
        for axis, values in zip(AXES, zip(*centroids))
    ]
    return _with_zone(_unit_vectors(events), centroids).selectExpr(
        "event_id", "zone_no", *columns
    )


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, max_clusters: int
) -> np.ndarray:
    """Run Lloyd's algorithm from ``labels`` until convergence, seeding unused clusters with the highest-loss point."""
    loss = math.inf
    while True:
        centroids = np.array(
            [
                np.average(points[labels == k], 0, weights[labels == k])
                for k in np.unique(labels)
            ]
        )
        sq_distances = np.column_stack(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        labels, losses = sq_distances.argmin(axis=1), weights * sq_distances.min(axis=1)
        if losses.sum() >= loss * (1 - 1e-4):
            return centroids
        loss = losses.sum()
        if len(np.unique(labels)) < max_clusters:
            labels[losses.argmax()] = max_clusters


def _unit_vectors(events: DataFrame) -> DataFrame:
    return events.where(valid_position()).selectExpr(
        "*", *cartesian_sql("longitude", "latitude", radius=1.0)
    )


def _with_zone(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the nearest centroid's index as ``zone_no``. Squared distance is linear in a unit vector's coordinates."""
    sq_distances = (
        f"{math.hypot(x, y, z) ** 2}D - 2 * ({x}D * x + {y}D * y + {z}D * z)"
        for x, y, z in centroids
    )
    scored = points.selectExpr("*", f"array({', '.join(sq_distances)}) AS squared")
    return scored.selectExpr(
        "*", "int(array_position(squared, array_min(squared))) - 1 AS zone_no"
    ).drop("squared")
