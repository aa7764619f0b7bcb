import math
import random

import numpy as np
import pytest

from tests import naive, samples
from tests.compare import assert_rows_equal, records
from tests.samples import make_box, make_dataframe, make_ring, stored
from tremorlake import schemas
from tremorlake.analytics import geography
from tremorlake.functions.projection import mollweide
from tremorlake.operators import joins
from tremorlake.operators.containment import ContainmentIndex
from tremorlake.queries import geography as queries

POINT_SCHEMA = schemas.struct(
    point=schemas.INT, longitude=schemas.DOUBLE, latitude=schemas.DOUBLE
)
LABELLED_POSITIONS = {
    "plain containment": (1, 1, "A", "A-west"),
    "second polygon": (31, 1, "B", "B-isle"),
    "shared edge goes to the lowest id": (3, 2, "A", "A-west"),
    "the layers may disagree on a border": (10, 5, "A", "B-main"),
    "a hole's edge is inside": (4, 5, "A", "A-east"),
    "in a hole": (5, 5, "A", "A-east"),
    "offshore": (1, -2, "A", "A-west"),
    "own region beats a nearer foreign one": (9.5, 5, "A", "A-east"),
    "a region named nan is no region": (9, 9, "A", "A-east"),
    "country without regions": (-35, 5, "C", None),
    "nothing wraps at the date line": (179, 2, "É", "É-north"),
    "tie at a shared vertex": (172, 0, "É", "É-south"),
    "unnamed country": (85, 55, None, None),
    "a country named nan still finds its region": (-91, -55, None, "Far"),
    "off the globe": (181, 0, None, None),
    "no position": (None, 0, None, None),
}


def make_points(positions) -> list[dict]:
    return [
        {"point": point_id, "longitude": x, "latitude": y}
        for point_id, (x, y) in enumerate(positions)
    ]


def distinct(reports: list[dict]) -> list[dict]:
    return list({report["report_id"]: report for report in reports}.values())


@pytest.fixture(scope="module")
def jagged():
    """Return a layer of overlapping star polygons and edge-case geometries, along with query points.

    Coordinates are snapped to a coarse grid so that many points fall on polygon edges and cell boundaries.
    """
    rng = random.Random(2)

    def make_star(x, y, radius, num_vertices):
        polar_coords = [
            (rng.uniform(0.5, 1) * radius, 2 * math.pi * i / num_vertices)
            for i in range(num_vertices)
        ]
        return make_ring(
            *(
                (round(x + r * math.cos(a)), round(y + r * math.sin(a)))
                for r, a in polar_coords
            )
        )

    centres = [(rng.randrange(-25, 25), rng.randrange(-20, 20)) for _ in range(8)]
    shapes = [[[make_star(x, y, 12, 9), make_star(x, y, 3, 4)]] for x, y in centres]
    shapes += [
        [[make_star(90, 30, 50, 700)]],
        [[make_box(-180, -90, 180, -80)]],
        [[make_box(-170, 20, -100, 88)]],
        [],
        None,
    ]
    shapes += [[[make_ring((40, -30), (40, -30), (40, -30))]]]
    layer = [
        {"feature_id": 50 - n, "country": "abc"[n % 3], "geometry": shape}
        for n, shape in enumerate(shapes)
    ]
    positions = [
        (rng.randrange(-80, 80) / 2, rng.randrange(-64, 64) / 2) for _ in range(1500)
    ]
    positions += [
        (rng.randrange(-180, 181), rng.randrange(-90, 91)) for _ in range(1500)
    ]
    return layer, make_points([*positions, (180, -90), (-180, -80), (0, 90), (40, -30)])


@pytest.mark.parametrize(
    "cell_degrees, broadcast_bytes", [(1.0, joins.BROADCAST_BYTES), (2.5, 0), (64.0, 0)]
)
def test_containment_matches_ray_casting_at_any_cell_size(
    spark, jagged, monkeypatch, cell_degrees, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    features, points = jagged
    index = ContainmentIndex.of_layer(
        make_dataframe(spark, schemas.COUNTRY_LAYER, features), cell_degrees
    )
    matches_df = index.touching(
        make_dataframe(spark, POINT_SCHEMA, points), "features"
    ).select("point", "features.feature_id")
    layer = naive.Layer(features)
    assert_rows_equal(
        matches_df,
        [
            (point["point"], [f["feature_id"] for f in layer.touching(point)])
            for point in points
        ],
    )


def test_nearest_feature_is_null_for_layer_without_geometry(spark):
    layer_df = samples.countries(spark).where("geometry IS NULL")
    nearest_df = geography.find_nearest_for_unmatched(
        make_dataframe(spark, POINT_SCHEMA, make_points([(1, 1)])), layer_df
    )
    assert_rows_equal(
        nearest_df.select("point", "nearest", "distance_m"), [(0, None, None)]
    )


def test_projection_has_millimetre_accuracy_up_to_the_poles(spark):
    latitudes = [*range(90), 1e-9, 89.9, 89.99, 89.999, 90]
    points = make_points(
        (x, sign * y) for x in (-180, 33.3) for y in latitudes for sign in (1, -1)
    )
    projected_df = (
        make_dataframe(spark, POINT_SCHEMA, points)
        .withColumn("at", mollweide())
        .select("point", "at.*")
    )
    expected = [
        (p["point"], *naive.mollweide(p["longitude"], p["latitude"])) for p in points
    ]
    assert_rows_equal(projected_df, expected, tolerance=1e-3)


def test_radius_search_crosses_the_antimeridian(spark):
    events = [
        stored("east", longitude=179.5, latitude=5.0, magnitude=5.0),
        stored("inland", magnitude=6.0),
    ]
    events += [
        stored("weak", magnitude=4.9),
        stored("unrated"),
        stored("remote", latitude=-80.0, magnitude=7.0),
    ]
    matches_df = geography.countries_within_radius(
        make_dataframe(spark, schemas.RAW_EVENT, events), samples.countries(spark)
    )
    assert_rows_equal(
        matches_df,
        [
            ("east", 3, "D", naive.haversine_km(events[0], -180, 5)),
            ("inland", 0, "A", 0.0),
        ],
    )


def test_loaded_layers_match_reference_parsers(spark, data_dir, file_layers):
    assert_rows_equal(
        queries.load_countries_shapefile(spark, data_dir),
        file_layers[0].vertices(),
        tolerance=0,
    )
    assert_rows_equal(
        queries.load_regions_geojson(spark, data_dir),
        file_layers[1].vertices(),
        tolerance=0,
    )


def test_projected_reports(spark, data_dir, table):
    expected = [
        (
            row["report_id"],
            *(
                naive.mollweide(row["longitude"], row["latitude"])
                if naive.has_valid_position(row)
                else (None, None)
            ),
        )
        for row in distinct(table("quake_reports"))
    ]
    assert_rows_equal(
        queries.mollweide_points(spark, data_dir), expected, tolerance=1e-3
    )


def test_nearest_country_of_reports(spark, data_dir, table, table_layers):
    countries, expected = table_layers[0], []
    for row in distinct(table("quake_reports")):
        if naive.has_valid_position(row) and not countries.touching(row):
            feature, distance_m = countries.nearest(row)
            expected.append(
                (
                    row["report_id"],
                    feature["feature_id"],
                    feature["country"],
                    distance_m,
                )
            )
    assert_rows_equal(
        queries.nearest_country(spark, data_dir), expected, tolerance=1e-3
    )


def test_nearest_region_of_stored_events(spark, data_dir, table, table_layers):
    regions, expected = table_layers[1], []
    for row in table("stored_quakes"):
        if naive.has_valid_position(row) and not regions.touching(row):
            feature, distance_m = (
                ({}, None)
                if row["country"] is None
                else regions.nearest(row, row["country"])
            )
            expected.append(
                (
                    row["event_id"],
                    feature.get("feature_id"),
                    feature.get("region"),
                    distance_m,
                )
            )
    assert_rows_equal(queries.nearest_region(spark, data_dir), expected, tolerance=1e-3)


def test_geocoded_reports(spark, data_dir, table, table_layers):
    reports = distinct(table("quake_reports"))
    expected = [
        (row["report_id"], row["event_id"], *naive.geocode(row, *table_layers))
        for row in reports
    ]
    assert_rows_equal(queries.reverse_geocode(spark, data_dir), expected)


def test_regeocoding_returns_events_with_changed_country_or_region(
    spark, data_dir, table, file_layers
):
    events = table("stored_quakes")
    labels = [
        (
            row["event_id"],
            row["country"],
            row["region"],
            *naive.geocode(row, *file_layers),
        )
        for row in events
    ]
    assert_rows_equal(
        queries.regeocode_stored_events(spark, data_dir),
        [row for row in labels if row[1:3] != row[3:]],
    )


def test_countries_within_radius_of_stored_events(spark, data_dir, table, table_layers):
    countries, expected = table_layers[0], []
    feature_ids = countries.owner[countries.polygon]
    for row in table("stored_quakes"):
        if naive.has_valid_position(row) and (row["magnitude"] or 0) >= 5:
            distances_km = naive.haversine_km(row, *countries.degrees[:2])
            min_km_by_id = {
                fid: distances_km[feature_ids == fid].min()
                for fid in set(feature_ids[distances_km <= 300].tolist())
            }
            min_km_by_id |= {
                feature["feature_id"]: 0.0 for feature in countries.touching(row)
            }
            expected += [
                (row["event_id"], fid, countries.features[fid]["country"], min_km)
                for fid, min_km in min_km_by_id.items()
            ]
    assert_rows_equal(
        queries.countries_within_reach(spark, data_dir), expected, tolerance=1e-6
    )


def test_region_density(spark, data_dir, table, table_layers):
    def area_km2(vertices: list[dict]) -> float:
        x, y = naive.mollweide([v["x"] for v in vertices], [v["y"] for v in vertices])
        return (
            abs(
                np.dot(x[:-1] - x[0], y[1:] - y[0])
                - np.dot(x[1:] - x[0], y[:-1] - y[0])
            )
            / 2e6
        )

    regions, expected = table_layers[1], []
    event_region_ids = [
        f["feature_id"]
        for row in table("stored_quakes")
        if naive.has_valid_position(row)
        for f in regions.touching(row)[:1]
    ]
    for feature_id, feature in regions.features.items():
        area = float(
            sum(
                area_km2(exterior) - sum(map(area_km2, holes))
                for exterior, *holes in feature["geometry"] or ()
            )
        )
        event_count = event_region_ids.count(feature_id)
        density = event_count * 1e4 / area if area else None
        expected.append(
            (
                feature_id,
                feature["country"],
                feature["region"],
                area,
                event_count,
                density,
            )
        )
    assert_rows_equal(
        queries.region_event_density(spark, data_dir), expected, tolerance=1e-5
    )


def test_approximate_lookup_differs_from_exact_only_near_boundaries(
    spark, data_dir, table, table_layers
):
    countries = table_layers[0]
    approx_ids = {
        row["report_id"]: row["feature_id"]
        for row in records(queries.approx_country_lookup(spark, data_dir))
    }
    reports = [
        row for row in distinct(table("quake_reports")) if naive.has_valid_position(row)
    ]
    assert len(approx_ids) == len(reports)
    start = countries.degrees[0] + 1j * countries.degrees[1]
    end = countries.degrees[2] + 1j * countries.degrees[3]
    for row in reports:
        approx_id = approx_ids[row["report_id"]]
        exact_ids = [feature["feature_id"] for feature in countries.touching(row)]
        if approx_id != min(exact_ids, default=None):
            offset = complex(row["longitude"], row["latitude"]) - start
            edge_distances = abs(
                offset
                - np.clip((offset / (end - start + 1e-30)).real, 0, 1) * (end - start)
            )
            nearby_ids = countries.owner[
                countries.polygon[edge_distances <= 0.1]
            ].tolist()
            assert nearby_ids and approx_id in (None, *nearby_ids, *exact_ids)
