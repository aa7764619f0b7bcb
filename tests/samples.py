"""Builders for small test inputs. All events, locations and boundaries are synthetic."""

import json
import struct
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import naive
from tremorlake import schemas

DAY = date(2024, 1, 5)
NOON = datetime(2024, 1, 5, 12, tzinfo=timezone.utc)
NOON_MS = int(NOON.timestamp() * 1000)
DAY_MS = 86_400_000


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dict rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.struct(schema)))


def make_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), schemas.struct(schema)
    ).coalesce(2)


def noon_plus(**duration: float) -> datetime:
    return NOON + timedelta(**duration)


def record(event_id: str | None, **fields) -> dict:
    """Build a 28-field event record with valid defaults, overridden by `fields`."""
    required = {
        "event_time": NOON_MS,
        "updated_time": NOON_MS,
        "tsunami": 0,
        "significance": 1,
    }
    position = {"longitude": 1.0, "latitude": 1.0, "depth": 10.0}
    metadata = {
        "event_id": event_id,
        "network": "aa",
        "code": event_id,
        "status": "reviewed",
        "event_type": "earthquake",
    }
    return dict.fromkeys(schemas.EVENT.names) | required | position | metadata | fields


def make_report(
    report_id: int, event_id: str | None, received_at: datetime = NOON, **fields
) -> dict:
    return {"report_id": report_id, "received_at": received_at} | record(
        event_id, **fields
    )


def stored(event_id: str, event_time: datetime = NOON, **fields) -> dict:
    """Build a row for the raw events table."""
    date_parts = {
        part: getattr(event_time, part) for part in ("year", "month", "day", "hour")
    }
    timestamps = {"event_time": event_time, "updated_time": event_time}
    return (
        record(event_id)
        | timestamps
        | date_parts
        | {"country": "A", "region": "A-west"}
        | fields
    )


def feature(event: dict) -> dict:
    """Convert a record to a GeoJSON feature in the feed's format, omitting null properties."""
    properties = {
        key: event[name]
        for name, key in naive.PROPERTIES.items()
        if event[name] is not None
    }
    coordinates = [event["longitude"], event["latitude"], event["depth"]]
    return {
        "id": event["event_id"],
        "properties": properties,
        "geometry": {"coordinates": coordinates},
    }


def response(
    response_id: int, events: Iterable[dict] = (), day: date = DAY, **overrides
) -> dict:
    body = json.dumps(
        {"type": "FeatureCollection", "features": [feature(event) for event in events]}
    )
    window = {"window_start": day, "window_end": day + timedelta(days=1)}
    return (
        {
            "response_id": response_id,
            "fetched_at": NOON,
            "http_status": 200,
            "body": body,
        }
        | window
        | overrides
    )


def make_message(partition: int, offset: int, value: dict | bytes | None) -> dict:
    encoded = naive.encode(value) if isinstance(value, dict) else value
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "topic": "t",
        "produced_at": NOON,
        "msg_value": encoded,
    }


def manifest(batch_id: int, ranges: dict[int, tuple[int, int]] | str) -> dict:
    if not isinstance(ranges, str):
        ranges = json.dumps(
            {
                partition: {"start": start, "end": end}
                for partition, (start, end) in ranges.items()
            }
        )
    return {"batch_id": batch_id, "written_at": NOON, "manifest": ranges}


def make_ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"x": float(x), "y": float(y)} for x, y in (*vertices, vertices[0])]


def make_box(west: float, south: float, east: float, north: float) -> list[dict]:
    """Build a rectangular ring with clockwise winding order."""
    return make_ring((west, south), (west, north), (east, north), (east, south))


COUNTRIES = [
    {
        "feature_id": 0,
        "country": "A",
        "geometry": [[make_box(0, 0, 10, 10), make_box(4, 4, 6, 6)[::-1]]],
    },
    {
        "feature_id": 1,
        "country": "B",
        "geometry": [[make_box(10, 0, 20, 10)], [make_box(30, 0, 32, 2)]],
    },
    {"feature_id": 2, "country": "C", "geometry": [[make_box(-40, 0, -30, 10)]]},
    {"feature_id": 3, "country": "D", "geometry": [[make_box(-180, -5, -175, 5)]]},
    {"feature_id": 4, "country": "É", "geometry": [[make_box(165, -5, 170, 5)]]},
    {"feature_id": 5, "country": "Nowhere", "geometry": None},
    {"feature_id": 6, "country": None, "geometry": [[make_box(80, 50, 90, 60)]]},
    {"feature_id": 7, "country": "nan", "geometry": [[make_box(-100, -60, -90, -50)]]},
]
REGIONS = [
    {
        "feature_id": 0,
        "country": "A",
        "region": "A-west",
        "geometry": [[make_box(0, 0, 3, 10)]],
    },
    {
        "feature_id": 1,
        "country": "A",
        "region": "A-east",
        "geometry": [[make_box(3, 0, 8, 10)]],
    },
    {
        "feature_id": 2,
        "country": "B",
        "region": "B-main",
        "geometry": [[make_box(10, 0, 20, 10)]],
    },
    {
        "feature_id": 3,
        "country": "B",
        "region": "B-isle",
        "geometry": [[make_box(30, 0, 32, 2)], [make_box(33, 5, 34, 6)]],
    },
    {
        "feature_id": 4,
        "country": "D",
        "region": "D-all",
        "geometry": [[make_box(-180, -5, -175, 5)]],
    },
    {
        "feature_id": 5,
        "country": "É",
        "region": "É-south",
        "geometry": [[make_box(165, -5, 170, 0)]],
    },
    {
        "feature_id": 6,
        "country": "É",
        "region": "É-north",
        "geometry": [[make_box(165, 0, 170, 5)]],
    },
    {"feature_id": 7, "country": "C", "region": "C-lost", "geometry": None},
    {
        "feature_id": 8,
        "country": "nan",
        "region": "Far",
        "geometry": [[make_box(-100, -60, -95, -50)]],
    },
    {
        "feature_id": 9,
        "country": None,
        "region": "nan",
        "geometry": [[make_box(8, 8, 10, 10)]],
    },
]


def countries(spark: SparkSession) -> DataFrame:
    return make_dataframe(spark, schemas.COUNTRY_LAYER, COUNTRIES)


def regions(spark: SparkSession) -> DataFrame:
    return make_dataframe(spark, schemas.REGION_LAYER, REGIONS)


def boundary_files() -> dict[str, bytes]:
    """Serialize the sample countries as a shapefile and the sample regions as GeoJSON, keyed by file name."""
    shapes = [_encode_shape(country["geometry"]) for country in COUNTRIES]
    offsets = accumulate((8 + len(shape) for shape in shapes), initial=100)
    dbf_fields = struct.pack("11sc4xB15x", b"CODE", b"C", 3) + struct.pack(
        "11sc4xB15x", b"ADMIN", b"C", 12
    )
    dbf_records = b"".join(
        b" xyz" + (country["country"] or "").encode().ljust(12) for country in COUNTRIES
    )
    features = [
        {
            "properties": {"admin": region["country"], "name": region["region"]},
            "geometry": _to_geojson(region["geometry"]),
        }
        for region in REGIONS
    ]
    shx_records = [
        struct.pack(">2i", offset // 2, len(shape) // 2)
        for offset, shape in zip(offsets, shapes)
    ]
    shp_records = [
        struct.pack(">2i", record_no, len(shape) // 2) + shape
        for record_no, shape in enumerate(shapes, start=1)
    ]
    return {
        "countries.shp": bytes(100) + b"".join(shp_records),
        "countries.shx": bytes(100) + b"".join(shx_records),
        "countries.dbf": struct.pack("<B3xIHH20x", 3, len(COUNTRIES), 97, 16)
        + dbf_fields
        + b"\r"
        + dbf_records,
        "regions.geojson": json.dumps(
            {"type": "FeatureCollection", "features": features}, indent=1
        ).encode(),
    }


def write_boundary_files(output_dir: Path) -> tuple[str, str]:
    for name, content in boundary_files().items():
        (output_dir / name).write_bytes(content)
    return str(output_dir / "countries.shp"), str(output_dir / "regions.geojson")


def _encode_shape(geometry: list | None) -> bytes:
    if geometry is None:
        return struct.pack("<i", 0)
    rings = [ring for polygon in geometry for ring in polygon]
    *ring_offsets, num_vertices = accumulate(map(len, rings), initial=0)
    coords = [vertex[axis] for ring in rings for vertex in ring for axis in "xy"]
    return struct.pack(
        f"<i32x{2 + len(rings)}i{len(coords)}d",
        5,
        len(rings),
        num_vertices,
        *ring_offsets,
        *coords,
    )


def _to_geojson(geometry: list | None) -> dict | None:
    if geometry is None:
        return None
    polygons = [
        [[[vertex["x"], vertex["y"]] for vertex in ring] for ring in polygon]
        for polygon in geometry
    ]
    if len(polygons) == 1:
        return {"type": "Polygon", "coordinates": polygons[0]}
    return {"type": "MultiPolygon", "coordinates": polygons}
