"""Spatial queries that join events to boundary layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tremorlake.functions import sphere
from tremorlake.functions.projection import valid_position
from tremorlake.operators import outlines
from tremorlake.operators.containment import ContainmentIndex
from tremorlake.operators.joins import Lookup
from tremorlake.operators.nearest import NearestIndex, TiledPoints
from tremorlake.operators.spacetime import place_events, with_cubes_within
from tremorlake.session import run_concurrently


def find_nearest_for_unmatched(
    points: DataFrame, layer: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return valid points that intersect no feature, with the ``nearest`` feature matching on the ``by`` columns."""

    def find_unmatched() -> TiledPoints:
        joined = ContainmentIndex.of_layer(layer).first_touching(
            points.where(valid_position()), "touched"
        )
        return TiledPoints.of(joined.where("touched IS NULL").drop("touched"))

    unmatched, index = run_concurrently(
        points.sparkSession, find_unmatched, lambda: NearestIndex.of_layer(layer, by)
    )
    return index.nearest(unmatched)


def count_layer_mismatches(
    reports: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Count reports that match only one layer, or that the two layers assign to different countries."""
    country_index, region_index = run_concurrently(
        reports.sparkSession,
        lambda: ContainmentIndex.of_layer(countries),
        lambda: ContainmentIndex.of_layer(regions.drop("region")),
    )
    geocoded = region_index.first_touching(
        country_index.first_touching(reports, "by_country"), "by_region"
    )
    mismatch_sql = """CASE
        WHEN by_country IS NOT NULL AND by_region IS NULL THEN 'no_region'
        WHEN by_country IS NULL AND by_region IS NOT NULL THEN 'no_country'
        WHEN NOT by_country.country <=> by_region.country THEN 'different_country' END"""
    # explode_outer blocks predicate pushdown of the filter below, which would run each containment test twice.
    classified = geocoded.selectExpr(
        f"explode_outer(array({mismatch_sql})) AS kind",
        "by_country.country",
        "by_region.country AS region_country",
        "report_id",
    )
    aggregates = count("*").alias("reports"), F.min("report_id").alias(
        "first_report_id"
    )
    return (
        classified.where("kind IS NOT NULL")
        .groupBy("kind", "country", "region_country")
        .agg(*aggregates)
    )


def countries_within_radius(
    events: DataFrame,
    countries: DataFrame,
    min_magnitude: float = 5,
    radius_km: float = 300,
) -> DataFrame:
    """For each strong event, find countries that contain it or have a vertex within the great-circle radius."""
    vertex_axes = sphere.prefixed_axes("vertex")
    cube_size = f"{radius_km}D"
    vertices = outlines.vertices(countries).selectExpr(
        "feature_id", "country", *sphere.cartesian_sql("x", "y", vertex_axes)
    )
    country_index, vertex_lookup = run_concurrently(
        events.sparkSession,
        lambda: ContainmentIndex.of_layer(countries),
        lambda: Lookup.of(
            vertices.selectExpr(
                "*", f"{sphere.cube_id_sql(vertex_axes, cube_size)} AS cube"
            )
        ),
    )
    strong = events.where(col("magnitude") >= min_magnitude)
    inside = country_index.touching(strong, "features").selectExpr(
        "event_id", "inline(features)", "0D AS distance_km"
    )
    max_chord = sphere.arc_to_chord_sql(radius_km)
    nearby = (
        vertex_lookup.join(
            with_cubes_within(
                place_events(strong, "event_id"), sphere.AXES, max_chord, cube_size
            ),
            ["cube"],
        )
        .where(f"{sphere.chord_sql(sphere.AXES, vertex_axes)} <= {max_chord}")
        .withColumn(
            "distance_km", expr(sphere.great_circle_sql(sphere.AXES, vertex_axes))
        )
        .select(inside.columns)
    )
    min_distance = F.min("distance_km").alias("distance_km")
    return (
        inside.unionByName(nearby)
        .groupBy("event_id", "feature_id", "country")
        .agg(min_distance)
    )


def event_density(events: DataFrame, layer: DataFrame) -> DataFrame:
    """Compute each feature's area and event density. Each event is assigned to the first feature it intersects."""
    geocoded = ContainmentIndex.of_layer(
        layer.select("feature_id", "geometry")
    ).first_touching(events, "feature")
    counts = geocoded.groupBy("feature.feature_id").agg(count("*").alias("event_count"))
    with_area = layer.drop("geometry").join(
        outlines.feature_areas(layer), "feature_id", "left"
    )
    with_counts = with_area.join(counts, "feature_id", "left").fillna(
        0, ["area_km2", "event_count"]
    )
    return with_counts.selectExpr(
        "*", "try_divide(event_count * 10000D, area_km2) AS per_10000_km2"
    )
