"""Queries that load the boundary layers and spatially join events to them."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.analytics import geography
from tremorlake.functions.projection import mollweide, valid_position
from tremorlake.operators import outlines
from tremorlake.operators.containment import ContainmentIndex
from tremorlake.operators.keyed import distinct_reports
from tremorlake.operators.raster import approximate_spatial_join
from tremorlake.plans.revisions import regeocode
from tremorlake.plans.warehouse import Warehouse
from tremorlake.queries.inputs import (
    stage_boundary_files,
    build_geocoder_from_files,
    build_geocoder_from_tables,
)
from tremorlake.sources import boundaries
from tremorlake.sources.dataset import read_table, read_tables

VALID_POSITION = "abs(longitude) <= 180 AND abs(latitude) <= 90"
_POSITIONS = f"(SELECT DISTINCT report_id, longitude, latitude FROM quake_reports WHERE {VALID_POSITION})"
# Find the layer features that contain each point (boundary included) by ray casting against every edge.
_POINT_IN_POLYGON_TEMPLATE = """(
    WITH polygons AS (
        SELECT feature_id, unnest(geometry) AS polygon, generate_subscripts(geometry, 1) AS polygon_no FROM {layer}),
    rings AS (SELECT feature_id, polygon_no, unnest(polygon) AS ring FROM polygons),
    ends AS (SELECT feature_id, polygon_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings),
    edges AS (SELECT feature_id, polygon_no, least(a, b) AS w, greatest(a, b) AS e FROM ends),
    sides AS (
        SELECT *, (e.x - w.x) * (latitude - w.y) - (e.y - w.y) * (longitude - w.x) AS side
        FROM {points} JOIN edges ON latitude BETWEEN least(w.y, e.y) AND greatest(w.y, e.y))
    SELECT DISTINCT report_id, feature_id FROM sides GROUP BY report_id, feature_id, polygon_no
    HAVING bool_or(side = 0 AND longitude BETWEEN w.x AND e.x)
        OR count(*) FILTER ((w.y > latitude) != (e.y > latitude) AND (side > 0) = (e.y > w.y)) % 2 = 1)"""
IN_COUNTRY = _POINT_IN_POLYGON_TEMPLATE.format(
    layer="country_shapes", points=_POSITIONS
)
IN_REGION = _POINT_IN_POLYGON_TEMPLATE.format(layer="region_shapes", points=_POSITIONS)


def _read_valid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    reports_df = read_table(spark, data_dir, "quake_reports")
    return distinct_reports(reports_df.where(valid_position()), "longitude", "latitude")


def load_regions_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the region layer from its GeoJSON file and return one row per vertex."""
    _, path = stage_boundary_files(spark, data_dir)
    return outlines.vertices(boundaries.read_geojson(spark, path))


def load_countries_shapefile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the country layer from its shapefile and return one row per vertex."""
    path, _ = stage_boundary_files(spark, data_dir)
    return outlines.vertices(boundaries.read_shapefile(spark, path))


def mollweide_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each report's position to Mollweide equal-area coordinates."""
    reports_df = distinct_reports(
        read_table(spark, data_dir, "quake_reports"), "longitude", "latitude"
    )
    return reports_df.withColumn("point", mollweide()).selectExpr(
        "report_id", "point.x AS x_m", "point.y AS y_m"
    )


def country_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of countries that intersect each reported position, and the first match."""
    index = ContainmentIndex.of_layer(read_table(spark, data_dir, "country_shapes"))
    return index.touching(
        _read_valid_positions(spark, data_dir), "features"
    ).selectExpr(
        "report_id", "size(features) AS matches", "inline_outer(slice(features, 1, 1))"
    )


COUNTRY_CONTAINING_SQL = f"""
WITH firsts AS (
    SELECT report_id, count(feature_id)::INT AS matches, min(feature_id) AS feature_id
    FROM {_POSITIONS} LEFT JOIN {IN_COUNTRY} USING (report_id) GROUP BY ALL)
SELECT report_id, matches, feature_id, country FROM firsts LEFT JOIN country_shapes USING (feature_id)
"""


def region_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all regions that intersect each reported position, flagging the first match as chosen."""
    index = ContainmentIndex.of_layer(read_table(spark, data_dir, "region_shapes"))
    matches_df = index.touching(_read_valid_positions(spark, data_dir), "features")
    return (
        matches_df.selectExpr("report_id", "posexplode_outer(features)")
        .where("pos IS NOT NULL")
        .selectExpr(
            "report_id",
            "col.feature_id",
            "col.country AS region_country",
            "col.region",
            "pos = 0 AS chosen",
        )
    )


REGION_CONTAINING_SQL = f"""
SELECT report_id, feature_id, country AS region_country, region,
       feature_id = min(feature_id) OVER (PARTITION BY report_id) AS chosen
FROM {IN_REGION} JOIN region_shapes USING (feature_id)
"""


def approx_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each reported position's country. Results may be wrong within 0.1 degrees of a border."""
    countries_df = read_table(spark, data_dir, "country_shapes")
    return approximate_spatial_join(
        _read_valid_positions(spark, data_dir), countries_df, "feature", 0.1
    ).select("report_id", "feature.*")


def nearest_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest country and its distance for each reported position outside all countries."""
    countries_df = read_table(spark, data_dir, "country_shapes")
    nearest_df = geography.find_nearest_for_unmatched(
        _read_valid_positions(spark, data_dir), countries_df
    )
    return nearest_df.select(
        "report_id", "nearest.feature_id", "nearest.country", "distance_m"
    )


def nearest_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored event outside all regions, find the nearest region in its stored country."""
    events_df, regions_df = read_tables(
        spark, data_dir, "stored_quakes", "region_shapes"
    )
    points_df = events_df.select("event_id", "country", "longitude", "latitude")
    nearest_df = geography.find_nearest_for_unmatched(
        points_df, regions_df, by=["country"]
    )
    return nearest_df.select(
        "event_id", "nearest.feature_id", "nearest.region", "distance_m"
    )


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a country and region to each report by containment, falling back to the nearest border."""
    reports_df = distinct_reports(
        read_table(spark, data_dir, "quake_reports"),
        "event_id",
        "longitude",
        "latitude",
    )
    return (
        build_geocoder_from_tables(spark, data_dir)
        .label(reports_df)
        .drop("longitude", "latitude")
    )


def layer_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports affected by each mismatch or coverage gap between the country and region layers."""
    layers = read_tables(spark, data_dir, "country_shapes", "region_shapes")
    return geography.count_layer_mismatches(
        _read_valid_positions(spark, data_dir), *layers
    )


LAYER_DISAGREEMENTS_SQL = f"""
WITH by_country AS (SELECT report_id, min(feature_id) AS country_id FROM {IN_COUNTRY} GROUP BY ALL),
by_region AS (SELECT report_id, min(feature_id) AS region_id FROM {IN_REGION} GROUP BY ALL)
SELECT CASE WHEN region_id IS NULL THEN 'no_region' WHEN country_id IS NULL THEN 'no_country'
            ELSE 'different_country' END AS kind,
       c.country, r.country AS region_country, count(*) AS reports, min(report_id) AS first_report_id
FROM by_country FULL JOIN by_region USING (report_id)
LEFT JOIN country_shapes c ON c.feature_id = country_id LEFT JOIN region_shapes r ON r.feature_id = region_id
WHERE country_id IS NULL OR region_id IS NULL OR c.country IS DISTINCT FROM r.country
GROUP BY ALL
"""


def regeocode_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw table using the newer boundary files and return the events whose labels changed."""
    events_df = read_table(spark, data_dir, "stored_quakes")
    return regeocode(
        events_df,
        build_geocoder_from_files(spark, data_dir),
        Warehouse.temporary(spark).raw,
    )


def countries_within_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries within 300 km of each event of magnitude 5 and above."""
    return geography.countries_within_radius(
        *read_tables(spark, data_dir, "stored_quakes", "country_shapes")
    )


def region_event_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute events per unit area for each region, including regions with no events."""
    return geography.event_density(
        *read_tables(spark, data_dir, "stored_quakes", "region_shapes")
    )
