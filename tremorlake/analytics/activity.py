"""Seismic activity aggregated by location and time for dashboards and maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    desc,
    expr,
    lit,
    posexplode,
    struct,
    unix_date,
)

from tremorlake.functions.projection import valid_position
from tremorlake.functions.times import utc_date
from tremorlake.operators.graph import connected_components
from tremorlake.operators.keyed import first_per_key, top_per_key
from tremorlake.plans.models import Inputs
from tremorlake.sources.scratch import materialize_with_metric

PLACE_LEVELS = {"world": (), "country": ("country",), "region": ("country", "region")}
TIME_LEVELS = {"all": (), "year": ("year",), "month": ("year", "month")}


def daily_region_activity(star: Inputs) -> DataFrame:
    """Aggregate events per location and day from the fact table and its location and date dimensions.

    The fact table is pre-aggregated by its keys, so the joins process one row per location and day.
    Locations that share a key are deduplicated, keeping the first by country (nulls last), then region.
    """
    totals = (
        star["fact_table"]
        .groupBy("location_key", "date_key")
        .agg(
            F.count("*").alias("event_count"),
            F.max("magnitude").alias("max_magnitude"),
            expr("count_if(tsunami_flag = 1) AS tsunami_events"),
            expr("coalesce(sum(felt_reports), 0) AS felt_reports"),
        )
    )
    locations = first_per_key(
        star["location_dim"], ["location_key"], ["country IS NULL", "country", "region"]
    )
    dates = star["date_dim"].select("date_key", "full_date").distinct()
    enriched = totals.join(locations, "location_key").join(dates, "date_key")
    return enriched.select("country", "region", "full_date", *totals.columns[2:])


def activity_rollup(events: DataFrame) -> DataFrame:
    """Compute subtotals for every combination of place level and time level.

    Events are pre-aggregated at the finest grain before being expanded into the nine grouping sets.
    """
    keys = ("country", "region", "year", "month")
    pre_aggregated = events.groupBy(*keys, "network").agg(
        F.count("*").alias("events"),
        F.sum("depth").alias("depths"),
        F.max("magnitude").alias("strongest"),
    )
    grouping_sets = [
        [*place, *time]
        for place in PLACE_LEVELS.values()
        for time in TIME_LEVELS.values()
    ]
    totals = pre_aggregated.groupingSets(grouping_sets, *keys).agg(
        expr(
            f"array{tuple(PLACE_LEVELS)}[2 - grouping(country) - grouping(region)] AS place_level"
        ),
        expr(
            f"array{tuple(TIME_LEVELS)}[2 - grouping(year) - grouping(month)] AS time_level"
        ),
        F.sum("events").alias("event_count"),
        expr("sum(depths) / sum(events) AS mean_depth"),
        F.max("strongest").alias("max_magnitude"),
        count_distinct("network").alias("networks"),
    )
    return totals.select(
        "place_level",
        "time_level",
        *keys,
        "event_count",
        "mean_depth",
        "max_magnitude",
        "networks",
    )


def strongest_events(events: DataFrame, count: int = 5) -> DataFrame:
    """Return the top non-deleted events by magnitude per country and year, breaking ties by earliest time."""
    eligible = events.where("magnitude IS NOT NULL AND NOT status <=> 'deleted'")
    ranked = top_per_key(
        eligible,
        ["country", "year"],
        [desc("magnitude"), "event_time", "event_id"],
        count,
    )
    return ranked.select(
        "country",
        "year",
        "rank_no",
        "event_id",
        "magnitude",
        "event_time",
        "region",
        "title",
    )


def epicentre_grid(
    events: DataFrame, finest_degrees: float = 0.5, widths: Sequence[int] = (16, 4, 1)
) -> DataFrame:
    """Aggregate events per grid cell and zoom level. Cells are ``widths[zoom] * finest_degrees`` degrees wide."""
    base_cells = (
        map_cells(events, finest_degrees)
        .groupBy("cell_x", "cell_y")
        .agg(
            F.count("*").alias("events"),
            F.max("magnitude").alias("magnitude"),
            F.max("depth").alias("depth"),
        )
    )
    zoomed = base_cells.select(
        "*", posexplode(lit(list(widths))).alias("zoom", "width")
    )
    cell_columns = [
        expr(f"int(floor({axis} / width)) AS {axis}") for axis in ("cell_x", "cell_y")
    ]
    return zoomed.groupBy("zoom", *cell_columns).agg(
        F.sum("events").alias("event_count"),
        F.max("magnitude").alias("max_magnitude"),
        F.max("depth").alias("max_depth"),
    )


def map_cells(events: DataFrame, degrees: float) -> DataFrame:
    """Filter to valid positions and add ``cell_x`` and ``cell_y``. West and south cell edges are inclusive."""
    return events.where(valid_position()).selectExpr(
        "*",
        f"int(floor(longitude / {degrees}D)) AS cell_x",
        f"int(floor(latitude / {degrees}D)) AS cell_y",
    )


def activity_anomalies(
    events: DataFrame, days: int = 30, factor: int = 3, min_events: int = 5
) -> DataFrame:
    """Find days when a location's event count is at least ``factor`` times its daily mean over the prior ``days``."""
    daily = events.groupBy(
        "country", "region", utc_date("event_time").alias("full_date")
    ).agg(F.count("*").alias("event_count"), F.max("magnitude").alias("max_magnitude"))
    lookback_window = (
        Window.partitionBy("country", "region")
        .orderBy(unix_date("full_date"))
        .rangeBetween(-days, -1)
    )
    with_baseline = daily.withColumn(
        "prior_count", coalesce(F.sum("event_count").over(lookback_window), lit(0))
    )
    anomalies = with_baseline.where(
        f"event_count >= {min_events} AND event_count * {days} >= prior_count * {factor}"
    )
    return anomalies.select(
        "country", "region", "full_date", "event_count", "prior_count", "max_magnitude"
    )


def hotspot_zones(events: DataFrame, cells_per_degree: int = 2) -> DataFrame:
    """Cluster adjacent grid cells with at least the mean event count into zones, wrapping at the antimeridian.

    After the first aggregation, the row count is bounded by the grid size regardless of event volume.
    """
    grid_width = 360 * cells_per_degree
    wrapped = events.withColumn(
        "longitude", expr("if(longitude = 180, -180D, longitude)")
    )
    counts = (
        map_cells(wrapped, 1 / cells_per_degree)
        .groupBy("cell_x", "cell_y")
        .agg(F.count("*").alias("event_count"))
    )
    counts, (num_cells, total) = materialize_with_metric(
        counts, "array(count(1), coalesce(sum(event_count), 0))"
    )

    def cell_id_sql(dx: int, dy: int) -> str:
        return f"(cell_y + {dy}L) * {grid_width} + pmod(cell_x + {dx}, {grid_width})"

    dense = counts.where(f"event_count * {num_cells}L >= {total}L").selectExpr(
        "*", f"{cell_id_sql(0, 0)} AS node"
    )
    neighbours = ", ".join(
        cell_id_sql(*offset) for offset in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    edges = dense.selectExpr("node AS a", f"explode(array({neighbours})) AS b").join(
        dense.selectExpr("node AS b"), "b"
    )
    zone_window = Window.partitionBy(coalesce("component", "node"))
    min_cell = F.min(struct("cell_x", "cell_y")).over(zone_window)
    return dense.join(connected_components(edges), "node", "left").select(
        *counts.columns,
        min_cell["cell_x"].alias("zone_x"),
        min_cell["cell_y"].alias("zone_y"),
        F.count("*").over(zone_window).alias("zone_cells"),
        F.sum("event_count").over(zone_window).alias("zone_events"),
    )
