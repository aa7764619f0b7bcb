"""Explode a boundary layer into rings, edges and vertices.

A *layer* has the columns ``feature_id``, any attributes, and ``geometry``. Spatial joins operate on its
*runs*, bounded sequences of consecutive edges, so that rows stay small even for very long boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorlake.functions.projection import mollweide_sql
from tremorlake.operators.partitions import repartition_by_keys

EDGES_PER_RUN = 128

RING_KEYS = ("feature_id", "polygon_no", "ring_no")


def feature_columns(layer: DataFrame) -> list[str]:
    """Return ``feature_id`` followed by the attribute column names."""
    return [
        "feature_id",
        *(name for name in layer.columns if name not in ("feature_id", "geometry")),
    ]


def vertices(layer: DataFrame) -> DataFrame:
    """Return one row per source vertex, numbered from 0 within its feature, polygon and ring."""
    exploded = _explode_rings(layer).selectExpr(
        "*", "posexplode(ring) AS (vertex_no, vertex)"
    )
    return exploded.select(
        *RING_KEYS, "vertex_no", *feature_columns(layer)[1:], "vertex.x", "vertex.y"
    )


def explode_vertex_runs(layer: DataFrame, projected: bool = False) -> DataFrame:
    """Return one row per run, with its feature columns, ``RING_KEYS`` and vertex coordinates ``xs``, ``ys``.

    Each run ends on the first vertex of the next. If ``projected`` is set, vertices are transformed to the
    Mollweide projection, and the edges between them remain straight.
    """
    columns = [*feature_columns(layer), *RING_KEYS[1:]]
    run_starts = (
        f"explode(sequence(1, greatest(size(ring) - 1, 1), {EDGES_PER_RUN})) AS head"
    )
    run = f"if(size(ring) = 1, concat(ring, ring), slice(ring, head, {EDGES_PER_RUN + 1})) AS run"
    runs = (
        _explode_rings(layer)
        .where("size(ring) > 0")
        .selectExpr("*", run_starts)
        .selectExpr(*columns, run)
    )
    if projected:
        projected_run = f"transform(run, v -> {mollweide_sql('v.x', 'v.y')}) AS run"
        runs = repartition_by_keys(runs, *RING_KEYS).selectExpr(*columns, projected_run)
    return runs.selectExpr(*columns, "run.x AS xs", "run.y AS ys")


def explode_edges(layer: DataFrame, projected: bool = False) -> DataFrame:
    """Return one row per edge ``(x1, y1, x2, y2)``, with its feature columns and ``RING_KEYS``."""
    exploded = explode_vertex_runs(layer, projected).selectExpr(
        "*", "explode(sequence(1, size(xs) - 1)) AS i"
    )
    endpoints = "xs[i - 1] AS x1", "ys[i - 1] AS y1", "xs[i] AS x2", "ys[i] AS y2"
    return exploded.selectExpr(*feature_columns(layer), *RING_KEYS[1:], *endpoints)


def feature_areas(layer: DataFrame) -> DataFrame:
    """Return ``(feature_id, area_km2)`` in the equal-area projection, subtracting holes from outer rings."""
    shoelace_area = expr("abs(sum((x1 + x2) * (y2 - y1))) / 2e6 AS area_km2")
    ring_areas = (
        explode_edges(layer, projected=True).groupBy(*RING_KEYS).agg(shoelace_area)
    )
    return ring_areas.groupBy("feature_id").agg(
        expr("sum(if(ring_no = 0, area_km2, -area_km2)) AS area_km2")
    )


def _explode_rings(layer: DataFrame) -> DataFrame:
    columns = feature_columns(layer)
    polygons = layer.selectExpr(
        *columns, "posexplode(geometry) AS (polygon_no, polygon)"
    )
    return polygons.selectExpr(
        *columns, "polygon_no", "posexplode(polygon) AS (ring_no, ring)"
    )
