"""Detection of related events: duplicates, aftershocks, trigger chains and nearest neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from tremorlake.functions import sphere
from tremorlake.functions.text import list_items
from tremorlake.functions.times import SECONDS_PER_DAY
from tremorlake.operators.graph import connected_components, find_tree_roots
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.neighbours import join_nearest_earlier
from tremorlake.operators.spacetime import (
    CELL,
    CENTRE,
    Grid,
    best_windows,
    holds_sql,
    open_windows,
    place_events,
)
from tremorlake.sources.scratch import materialize

# Aftershock window radius and duration as functions of mainshock magnitude (Gardner and Knopoff, 1974).
AFTERSHOCK_RADIUS_KM = "pow(10, 0.1238D * magnitude + 0.983D)"
AFTERSHOCK_DAYS = "pow(10, if(magnitude >= 6.5, 0.032D * magnitude + 2.7389D, 0.5409D * magnitude - 0.547D))"

# Upper bound on the difference between any two timestamps.
_UNBOUNDED_WINDOW_SECONDS = 2e13


def cross_network_duplicates(
    events: DataFrame, radius_km: float = 100, seconds: int = 16
) -> DataFrame:
    """Find pairs of events from different networks that are close enough in space and time to be duplicates.

    The join key includes the network, and candidates are generated only for other networks in a cell.
    This avoids pairing a high-volume network's events with each other.
    """
    grid = Grid(4 * radius_km, 4 * seconds)
    points = place_events(events.where("network IS NOT NULL"), "event_id", "network")
    with_cells = points.selectExpr("*", *grid.cell_sql())
    source_columns = "event_id AS own_id", "network AS own_network", "t AS own_t"
    windows = open_windows(
        points, radius_km, f"t - {seconds + 1}", f"t + {seconds}", *source_columns
    )
    cell_networks = with_cells.select(*CELL, "network").distinct()
    candidates = lookup_join(grid.offers(windows), cell_networks, CELL).where(
        "own_network < network"
    )
    pairs = lookup_join(with_cells, candidates, [*CELL, "network"])
    return pairs.where(f"{holds_sql()} AND own_t - t <= {seconds}").selectExpr(
        "least(own_id, event_id) AS event_a",
        "greatest(own_id, event_id) AS event_b",
        "bigint(abs(t - own_t)) AS seconds_apart",
        f"{sphere.great_circle_sql(sphere.AXES, CENTRE)} AS distance_km",
    )


def decluster(events: DataFrame, min_magnitude: float = 5) -> DataFrame:
    """Flag events in an earlier, stronger event's window as aftershocks, with the strongest match as mainshock."""
    points = place_events(
        events.where("magnitude IS NOT NULL"), "event_id", "magnitude"
    )
    end_sql = f"t + least({AFTERSHOCK_DAYS} * {SECONDS_PER_DAY}, {_UNBOUNDED_WINDOW_SECONDS}D)"
    mainshocks = points.where(col("magnitude") >= min_magnitude)
    windows = open_windows(
        mainshocks,
        AFTERSHOCK_RADIUS_KM,
        "t",
        end_sql,
        "-magnitude AS weakness",
        "event_id AS main_id",
    )
    strongest = best_windows(
        points.drop("magnitude"), windows, ["weakness", "after", "main_id"]
    )
    return (
        points.join(strongest, "event_id", "left")
        .selectExpr(
            "event_id", "if(-weakness > magnitude, main_id, NULL) AS mainshock_id"
        )
        .selectExpr(
            "event_id", "mainshock_id IS NOT NULL AS is_aftershock", "mainshock_id"
        )
    )


def trigger_chains(
    events: DataFrame, min_magnitude: float = 4, radius_km: float = 50, days: float = 7
) -> DataFrame:
    """Link events of at least ``min_magnitude`` to their latest nearby predecessor and resolve each chain's root."""
    points = place_events(events.where(col("magnitude") >= min_magnitude), "event_id")
    seconds = days * SECONDS_PER_DAY
    windows = open_windows(
        points, radius_km, "t", f"t + {seconds}", "-t AS age", "event_id AS parent"
    )
    parents = best_windows(points, windows, ["age", "parent"])
    forest = points.join(parents, "event_id", "left").selectExpr(
        "event_id AS node", "parent", "t"
    )
    return find_tree_roots(forest, order="t").toDF(
        "event_id", "parent_id", "root_id", "generation"
    )


def nearest_past_events(
    events: DataFrame,
    min_magnitude: float = 6,
    min_past_magnitude: float = 5,
    count: int = 5,
) -> DataFrame:
    """For each large event, find the ``count`` nearest earlier strong events, with no distance limit."""
    query_points = place_events(
        events.where(col("magnitude") >= min_magnitude), "event_id"
    )
    candidates = place_events(
        events.where(col("magnitude") >= min_past_magnitude), "event_id", "magnitude"
    )
    neighbours = join_nearest_earlier(query_points, candidates, count)
    return neighbours.select(
        "event_id", "rank_no", "past_event_id", "past_magnitude", "distance_m"
    )


def associated_id_groups(reports: DataFrame) -> DataFrame:
    """Group event ids that are linked, directly or transitively, through their ``ids`` lists.

    The group id is the minimum event id. Ids that appear only in lists connect events but are not members.
    """
    valid_reports = reports.where("event_id IS NOT NULL")
    components = connected_components(
        valid_reports.select("event_id", explode(list_items("ids"))).toDF("a", "b")
    )
    labelled_nodes = (
        valid_reports.selectExpr("event_id AS node")
        .distinct()
        .join(components, "node", "left")
    )
    members = materialize(labelled_nodes.withColumnRenamed("node", "event_id"))
    aggregates = F.min("event_id").alias("group_id"), F.count("*").alias("group_size")
    groups = (
        members.where("component IS NOT NULL").groupBy("component").agg(*aggregates)
    )
    return lookup_join(members, groups, ["component"], "left").selectExpr(
        "event_id",
        "coalesce(group_id, event_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
