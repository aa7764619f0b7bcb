"""Swarm detection: clusters of events transitively linked by proximity in both space and time.

Events are bucketed into grid cells small enough that all events in a cell are linked. Connected
components then run on cells, with one edge per cell pair regardless of event count. Bounding boxes
resolve most cell pairs. Individual events are compared only for the remaining ambiguous pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id

from tremorlake.functions import sphere
from tremorlake.functions.sphere import AXES, prefixed_axes
from tremorlake.operators.graph import connected_components
from tremorlake.operators.joins import Lookup, lookup_join
from tremorlake.operators.spacetime import (
    CELL,
    CENTRE,
    Grid,
    WindowSearch,
    box_sql,
    open_windows,
    place_events,
)
from tremorlake.sources.scratch import materialize, materialize_with_metric

# Ratio of a cube's diagonal to its side: sqrt(3), rounded up.
_CUBE_DIAGONAL_FACTOR = 1.74


def find_swarms(
    events: DataFrame,
    radius_km: float = 20,
    max_gap_seconds: int = 3600,
    min_events: int = 3,
) -> DataFrame:
    """Return ``(event_id, swarm_id, swarm_size)`` per swarm event. ``swarm_id`` is the swarm's earliest event ID."""
    grid = Grid(radius_km / _CUBE_DIAGONAL_FACTOR, max_gap_seconds)
    cell_events = place_events(events, "event_id").selectExpr("*", *grid.cell_sql())
    cell_stats = cell_events.groupBy(*CELL).agg(
        expr("min(struct(t, event_id)) AS earliest"), *map(expr, box_sql())
    )
    cells = materialize(cell_stats.withColumn("node", monotonically_increasing_id()))

    pairs, ambiguous_count = materialize_with_metric(
        _candidate_cell_pairs(cells, grid, radius_km), "count_if(NOT sure)"
    )
    edges = pairs.where("sure").select("a", "b")
    if ambiguous_count:
        edges = edges.unionByName(
            _confirmed(pairs.where("NOT sure"), cell_events, grid, radius_km)
        )

    components = cells.join(connected_components(edges), "node", "left")
    candidates = components.where(f"component IS NOT NULL OR events >= {min_events}")
    members = materialize(
        candidates.select(
            *CELL, "events", "earliest", coalesce("component", "node").alias("swarm")
        )
    )
    swarms = members.groupBy("swarm").agg(
        expr("min(earliest).event_id AS swarm_id"), F.sum("events").alias("swarm_size")
    )
    by_cell = lookup_join(
        members.select(*CELL, "swarm"),
        swarms.where(f"swarm_size >= {min_events}"),
        ["swarm"],
    )
    return lookup_join(cell_events, by_cell, CELL).select(
        "event_id", "swarm_id", "swarm_size"
    )


def _candidate_cell_pairs(cells: DataFrame, grid: Grid, radius_km: float) -> DataFrame:
    """Return cell pairs ``a`` and ``b`` (the later) whose bounding boxes are in range; ``sure`` flags definite edges.

    The join key is a block with a fixed number of cells, which rules out hot keys.
    """
    blocks = Grid(16 * grid.side_km, 4 * grid.span_seconds)
    a, b = (
        cells.withColumnsRenamed({name: f"{prefix}_{name}" for name in cells.columns})
        for prefix in "ab"
    )
    a_windows = a.selectExpr(
        "*",
        *(f"a_min_{axis} AS {name}" for axis, name in zip(AXES, CENTRE)),
        f"{radius_km} + {sphere.chord_sql(prefixed_axes('a_min'), prefixed_axes('a_max'))} AS reach",
        "a_first_t AS after",
        f"a_last_t + {grid.span_seconds} AS until",
    )
    b_points = b.selectExpr(
        "*", "b_first_t AS t", *(f"b_min_{axis} AS {axis}" for axis in AXES)
    )
    joined = blocks.offers(a_windows).join(
        b_points.selectExpr("*", *blocks.cell_sql()).hint("merge"), list(CELL)
    )

    gaps = [
        f"greatest(a_min_{axis} - b_max_{axis}, b_min_{axis} - a_max_{axis}, 0D)"
        for axis in AXES
    ]
    spans = [
        f"greatest(a_max_{axis} - b_min_{axis}, b_max_{axis} - a_min_{axis})"
        for axis in AXES
    ]
    max_chord = sphere.arc_to_chord_sql(radius_km)
    return (
        joined.where("a_period < b_period OR a_period = b_period AND a_node < b_node")
        .where(f"b_first_t <= until AND {sphere.length_sql(gaps)} <= {max_chord}")
        .selectExpr(
            "a_node AS a",
            "b_node AS b",
            *(f"{prefix}_{name}" for prefix in "ab" for name in CELL),
            f"{sphere.length_sql(spans)} <= {max_chord} AS sure",
        )
    )


def _confirmed(
    pairs: DataFrame, cell_events: DataFrame, grid: Grid, radius_km: float
) -> DataFrame:
    """Return the cell pairs where at least one event in ``a`` is within range of an event in ``b``."""
    nodes = pairs.selectExpr(
        "stack(2, a_cube, a_period, a, b_cube, b_period, b) AS (cube, period, node)"
    ).distinct()
    # Deduplicate events with the same position and second, since they produce the same edges.
    events = materialize(
        lookup_join(cell_events, nodes, CELL).drop("event_id", *CELL).distinct()
    )
    max_gap_seconds = grid.span_seconds
    windows = open_windows(
        events,
        radius_km,
        f"t - {max_gap_seconds}",
        f"t + {max_gap_seconds}",
        "node AS a",
    )
    candidates = lookup_join(
        windows,
        pairs.selectExpr("a", "b", "b_cube AS cube", "b_period AS period"),
        ["a"],
    )

    def resolve_box_edges(box_candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_definite = expr("reaches_all AND (first_t > after OR last_t <= until)")
        edges = Lookup.of(box_candidates.where(is_definite).select("a", "b").distinct())
        return edges.rows, edges.join(
            box_candidates.where(~is_definite), ["a", "b"], "left_anti"
        )

    return WindowSearch(
        lambda matches: matches.select("a", "b"), resolve_box_edges
    ).run(events, candidates, grid)
