"""Trace faults by fitting local principal curves to epicentres.

Events are aggregated to one weighted point per grid cube, so the data size after the first aggregation
is bounded by the Earth's surface area. A point with an elongated neighbourhood is projected onto the
local principal axis and becomes a *knot* of the curve. Aligned knots are connected into a fault,
so a fault can bend gradually but does not merge with one that crosses it.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, expr, sqrt, struct

from tremorlake.functions import sphere
from tremorlake.functions.sphere import AXES, prefixed_axes
from tremorlake.operators.graph import connected_components
from tremorlake.operators.joins import Lookup
from tremorlake.operators.spacetime import place_events, with_cubes_within
from tremorlake.sources.scratch import materialize

_NEAR = prefixed_axes("near")
_ALONG = prefixed_axes("along")
_NEAR_ALONG = prefixed_axes("near_along")
_NODE_BYTES = 104


@dataclass(frozen=True)
class FaultTracer:
    """Fits fault traces to epicentres. ``reach_km`` is the radius within which a fault is assumed straight."""

    cube_km: float = 50
    reach_km: float = 250
    # Minimum length-to-width ratio and minimum number of occupied cubes for a neighbourhood.
    min_elongation: float = 1.7
    min_cubes: int = 6
    max_turn_degrees: float = 20
    min_length_km: float = 200

    def trace(self, events: DataFrame) -> DataFrame:
        """Return the knots of all faults, each with ``fault_id``, position, unit direction and local ``width_km``."""
        knots = materialize(self._knots(events))
        edges = self._links(knots).selectExpr("node AS a", "near_node AS b")
        components = knots.join(connected_components(edges), "node")
        fault_window = Window.partitionBy("component")
        extent = (
            sum(
                (F.max(axis).over(fault_window) - F.min(axis).over(fault_window)) ** 2
                for axis in AXES
            )
            ** 0.5
        )
        candidates = components.withColumns(
            {"fault_id": F.min("node").over(fault_window), "extent": extent}
        )
        fault_knots = candidates.where(col("extent") >= self.min_length_km)
        return materialize(
            fault_knots.select("fault_id", "node", *AXES, *_ALONG, "width_km")
        )

    def assign(self, events: DataFrame, knots: DataFrame) -> DataFrame:
        """Return each event's ``fault_id``, its ``offset_km`` from the trace and its projection onto the trace.

        An event is matched to the nearest knot within ``cube_km`` along-track and three fault widths cross-track.
        Unmatched events get nulls.
        """
        radius = f"hypot({self.cube_km}D, 3 * width_km)"
        side = f"{2 * self.cube_km}D"
        exploded = with_cubes_within(knots, AXES, radius, side)
        by_cube = exploded.groupBy("cube").agg(
            collect_list(struct(*knots.columns)).alias("knots")
        )
        points = place_events(events, "event_id").selectExpr(
            "*", f"{sphere.cube_id_sql(AXES, side)} AS cube"
        )
        candidates = Lookup.of(by_cube, f"{_NODE_BYTES} * size(knots)").join(
            points, ["cube"], "left"
        )

        position = [f"knot.{axis}" for axis in AXES]
        direction = [f"knot.{axis}" for axis in _ALONG]
        along_track, cross_track = _along_and_cross_track_sql(position, direction, AXES)
        in_range = f"filter(knots, knot -> abs({along_track}) <= {self.cube_km} AND {cross_track} <= 3 * knot.width_km)"
        distances = f"transform({in_range}, knot -> struct({sphere.chord_sql(AXES, position)} AS km, knot))"
        nearest = f"array_min({distances}).knot AS knot"
        projected = [
            f"({start} + {along_track} * {component})"
            for start, component in zip(position, direction)
        ]
        return candidates.selectExpr("event_id", *AXES, nearest).selectExpr(
            "event_id",
            "knot.fault_id",
            f"{cross_track} AS offset_km",
            *_position_sql(projected, "trace_longitude", "trace_latitude"),
        )

    def polylines(self, knots: DataFrame) -> DataFrame:
        """Return each fault as polylines (strands) of numbered vertices, for plotting.

        Strand 0 is the shortest path between the fault's two farthest endpoints in the knot graph. Further strands
        cover the remainder, such as a branch or the other half of a ring. A fault has at most one knot per
        cube, so its size is bounded by the Earth's surface area rather than by the number of events.
        """
        edges = self._links(knots).select("fault_id", "node", "near_node", *AXES)
        schema = "fault_id long, strand_no int, vertex_no int, point array<double>"
        min_length_km = self.min_length_km
        vertices = edges.groupBy("fault_id").applyInArrow(
            lambda fault: _build_fault_polylines(fault, min_length_km), schema
        )
        position = _position_sql(
            [f"point[{axis}]" for axis in range(3)], "longitude", "latitude"
        )
        return vertices.selectExpr("fault_id", "strand_no", "vertex_no", *position)

    def _knots(self, events: DataFrame) -> DataFrame:
        # Weight by the square root of the count so that a hotspot, such as a quarry, does not dominate a nearby fault.
        cubes = place_events(events).groupBy(
            expr(f"{sphere.cube_id_sql(AXES, f'{self.cube_km}D')} AS node")
        )
        centroid = [avg(axis).alias(axis) for axis in AXES]
        points = materialize(cubes.agg(sqrt(count("*")).alias("weight"), *centroid))
        east = ("-sin(bearing)", "cos(bearing)", "0D")
        north = (
            "-sin(height) * cos(bearing)",
            "-sin(height) * sin(bearing)",
            "cos(height)",
        )
        with_angles = points.selectExpr(
            "*", "atan2(y, x) AS bearing", "atan2(z, hypot(x, y)) AS height"
        )
        offsets = [f"({near} - {axis})" for near, axis in zip(_NEAR, AXES)]
        neighbours = self._pairs(with_angles, points, self.reach_km).selectExpr(
            "*", f"{_dot_sql(offsets, east)} AS u", f"{_dot_sql(offsets, north)} AS v"
        )

        def mean_sql(value: str) -> str:
            return f"(sum(near_weight * {value}) / sum(near_weight))"

        moments = [f"{mean_sql(a)} AS {a}" for a in "uv"]
        moments += [
            f"{mean_sql(f'{a} * {b}')} - {mean_sql(a)} * {mean_sql(b)} AS {a}{b}"
            for a, b in ("uu", "vv", "uv")
        ]
        local_pca = (
            neighbours.groupBy(*with_angles.columns)
            .agg(count("*").alias("cubes"), *map(expr, moments))
            .selectExpr(
                "*",
                "atan2(2 * uv, uu - vv) / 2 AS angle",
                "sqrt(greatest(uu + vv + hypot(uu - vv, 2 * uv), 0) / 2) AS length_km",
                "sqrt(greatest(uu + vv - hypot(uu - vv, 2 * uv), 0) / 2) AS width_km",
                "v * cos(angle) - u * sin(angle) AS shift",
            )
        )
        elongated = local_pca.where(
            f"""cubes >= {self.min_cubes} AND length_km >= {self.min_elongation} * width_km
            AND abs(shift) <= {self.cube_km}"""
        )
        basis = list(zip(AXES, east, north))
        return elongated.selectExpr(
            "node",
            f"greatest(width_km, {self.cube_km / 4}D) AS width_km",
            *(
                f"{axis} + shift * (cos(angle) * {n} - sin(angle) * {e}) AS {axis}"
                for axis, e, n in basis
            ),
            *(
                f"cos(angle) * {e} + sin(angle) * {n} AS along_{axis}"
                for axis, e, n in basis
            ),
        )

    def _links(self, knots: DataFrame) -> DataFrame:
        """Return edges from each knot to its aligned neighbours (``near_`` columns), including self-loops."""
        _, cross_track = _along_and_cross_track_sql(AXES, _ALONG, _NEAR)
        is_parallel = f"abs({_dot_sql(_ALONG, _NEAR_ALONG)}) >= {math.cos(math.radians(self.max_turn_degrees))}D"
        pairs = self._pairs(knots, knots, self.reach_km * 0.6)
        return pairs.where(f"{is_parallel} AND {cross_track} <= {self.cube_km * 0.6}")

    @staticmethod
    def _pairs(points: DataFrame, candidates: DataFrame, radius_km: float) -> DataFrame:
        """Join points to candidates (``near_`` columns) within the radius. One point per cube limits the fan-out."""
        radius = f"{radius_km}D"
        prefixed = candidates.withColumnsRenamed(
            {name: f"near_{name}" for name in candidates.columns}
        )
        by_cube = prefixed.selectExpr(
            "*", f"{sphere.cube_id_sql(_NEAR, radius)} AS cube"
        )
        joined = with_cubes_within(points, AXES, radius, radius).join(by_cube, "cube")
        return joined.where(f"{sphere.chord_sql(AXES, _NEAR)} <= {radius}")


def _build_fault_polylines(fault: pa.Table, min_length_km: float) -> pa.Table:
    edges = fault.to_pylist()
    adjacency = defaultdict(dict)
    points = {edge["node"]: [edge[axis] for axis in AXES] for edge in edges}
    for a, b in ((edge["node"], edge["near_node"]) for edge in edges):
        adjacency[a][b] = adjacency[b][a] = math.dist(points[a], points[b])
    strands = enumerate(_extract_strands(adjacency, min_length_km))
    strand_nos, vertex_nos, knots = zip(
        *((n, *vertex) for n, strand in strands for vertex in enumerate(strand))
    )
    return pa.table(
        {
            "fault_id": pa.repeat(fault["fault_id"][0], len(knots)),
            "strand_no": pa.array(strand_nos, pa.int32()),
            "vertex_no": pa.array(vertex_nos, pa.int32()),
            "point": [points[knot] for knot in knots],
        }
    )


def _extract_strands(
    adjacency: dict[int, dict[int, float]], min_length_km: float
) -> Iterator[list[int]]:
    """Repeatedly yield the shortest path from the farthest node to the covered nodes, initially one endpoint."""

    def run_dijkstra(sources: list[int], paths: dict[int, tuple[float, int]]) -> int:
        """Update ``paths`` with each node's distance and next hop to the sources, and return the farthest node."""
        queue = sorted((0.0, node, node) for node in sources)
        while queue:
            distance_km, node, next_hop = heapq.heappop(queue)
            if node not in paths or distance_km < paths[node][0]:
                paths[node] = distance_km, next_hop
                for neighbour, edge_km in adjacency[node].items():
                    heapq.heappush(queue, (distance_km + edge_km, neighbour, node))
        return max(paths, key=lambda node: (paths[node][0], node))

    paths = {}
    farthest = run_dijkstra([run_dijkstra([min(adjacency)], {})], paths)
    while True:
        strand = [farthest]
        while (next_hop := paths[strand[-1]][1]) != strand[-1]:
            strand.append(next_hop)
        yield strand
        farthest = run_dijkstra(strand, paths)
        if paths[farthest][0] <= min_length_km:
            return


def _dot_sql(left: sphere.Point, right: sphere.Point) -> str:
    return f"({' + '.join(f'{a} * {b}' for a, b in zip(left, right))})"


def _along_and_cross_track_sql(
    start: sphere.Point, direction: sphere.Point, point: sphere.Point
) -> tuple[str, str]:
    """Return SQL for a point's along-track and cross-track distances relative to a line."""
    offsets = [f"({coordinate} - {origin})" for coordinate, origin in zip(point, start)]
    along_track = _dot_sql(offsets, direction)
    return (
        along_track,
        f"sqrt(abs({_dot_sql(offsets, offsets)} - pow({along_track}, 2)))",
    )


def _position_sql(point: sphere.Point, longitude: str, latitude: str) -> list[str]:
    x, y, z = point
    return [
        f"degrees(atan2({y}, {x})) AS {longitude}",
        f"degrees(atan2({z}, hypot({x}, {y}))) AS {latitude}",
    ]
