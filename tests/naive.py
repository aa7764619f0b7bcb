"""Brute-force (row-by-row or pairwise) reference implementations that share no logic with the library."""

import hashlib
import io
import json
import math
import struct
from collections.abc import Hashable, Iterable
from datetime import date, datetime, timedelta, timezone

import numpy as np

from tremorlake import schemas
from tremorlake.functions.text import NULL_KEY_PART

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
PROPERTIES = {name: name for name in schemas.EVENT.names[1:-3]} | {
    "magnitude": "mag",
    "event_time": "time",
    "updated_time": "updated",
    "significance": "sig",
    "network": "net",
    "magnitude_type": "magType",
    "event_type": "type",
}


def encode(record: dict, schema_id: int = 7, schema=None) -> bytes:
    def encode_varint(number: int) -> bytes:
        zigzag = 2 * number if number >= 0 else -2 * number - 1
        varint_bytes = []
        while zigzag > 127:
            zigzag, low_bits = divmod(zigzag, 128)
            varint_bytes.append(low_bits + 128)
        return bytes([*varint_bytes, zigzag])

    encoded = struct.pack(">bi", 0, schema_id)
    for field in schema or schemas.RECORD_SCHEMAS.get(schema_id, schemas.EVENT):
        value = record.get(field.name)
        if field.nullable:
            encoded += encode_varint(int(value is not None))
        if isinstance(value, str):
            encoded += encode_varint(len(value.encode())) + value.encode()
        elif value is not None:
            encoded += (
                struct.pack("<d", value)
                if field.dataType == schemas.DOUBLE
                else encode_varint(value)
            )
    return encoded


def parse_schema_id(value: bytes | None) -> int | None:
    """Return the schema ID from a message's wire-format header, or None if the header is missing or invalid."""
    return (
        struct.unpack(">i", value[1:5])[0]
        if value and len(value) >= 5 and value[0] == 0
        else None
    )


def decode(value: bytes | None, schema=schemas.EVENT) -> dict | None:
    if parse_schema_id(value) is None:
        return None
    stream = io.BytesIO(value[5:])

    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(value) or len(chunk := stream.read(size)) < size:
            raise LookupError
        return chunk

    def read_varint() -> int:
        varint_bytes = [read_bytes(1)[0]]
        while varint_bytes[-1] > 127:
            varint_bytes.append(read_bytes(1)[0])
        zigzag = sum(
            (byte & 127) << 7 * index for index, byte in enumerate(varint_bytes)
        )
        return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2

    def read_field(field):
        if field.nullable and {0: True, 1: False}[read_varint()]:
            return None
        if field.dataType == schemas.STRING:
            return read_bytes(read_varint()).decode(errors="replace")
        return (
            struct.unpack("<d", read_bytes(8))[0]
            if field.dataType == schemas.DOUBLE
            else read_varint()
        )

    try:
        return {field.name: read_field(field) for field in schema}
    except LookupError:
        return None


def features(response: dict) -> list[dict] | None:
    """Flatten a response's GeoJSON features into records, or return None for a failed or malformed response."""
    try:
        raw_features = json.loads(response["body"])["features"]
    except (TypeError, ValueError, KeyError):
        return None
    if response["http_status"] != 200 or not isinstance(raw_features, list):
        return None
    records = []
    for feature in (feature or {} for feature in raw_features):
        position = [
            *((feature.get("geometry") or {}).get("coordinates") or []),
            None,
            None,
            None,
        ][:3]
        properties = [
            (feature.get("properties") or {}).get(key) for key in PROPERTIES.values()
        ]
        records.append(
            dict(zip(schemas.EVENT.names, [feature.get("id"), *properties, *position]))
        )
    return records


def expected_published_records(response: dict) -> dict[int, dict] | None:
    """Return the records a run should publish, keyed by index in the response, or None if the run should fail."""
    records = features(response)
    if records is None or any(
        record[name] is None for record in records for name in schemas.REQUIRED_FIELDS
    ):
        return None
    start_ms, end_ms = (
        (response[name] - date(1970, 1, 1)).days * 86_400_000
        for name in ("window_start", "window_end")
    )
    return {
        index: record
        for index, record in enumerate(records)
        if start_ms <= record["event_time"] < end_ms
    }


def over_limit(record: dict) -> bool:
    return any(
        len(record[name] or "") > limit for name, limit in schemas.TEXT_LIMITS.items()
    )


def expected_batches(
    messages: list[dict], manifests: list[dict]
) -> Iterable[tuple[int, str, list[dict | None]]]:
    """Yield each batch's ID, outcome and records, in load order."""
    sorted_messages = sorted(
        (row["msg_partition"], row["msg_offset"], row["msg_value"]) for row in messages
    )
    for row in sorted(manifests, key=lambda manifest: manifest["batch_id"]):
        try:
            offset_ranges = {
                int(key): range(r["start"], r["end"] + 1)
                for key, r in json.loads(row["manifest"]).items()
            }
        except (AttributeError, KeyError, TypeError, ValueError):
            yield row["batch_id"], "unreadable", []
            continue
        records = [
            decode(value)
            for partition, offset, value in sorted_messages
            if offset in offset_ranges.get(partition, ())
        ]
        if not records or None in records:
            yield row["batch_id"], "undecodable" if records else "empty", records
        else:
            yield row["batch_id"], (
                "over_limit" if any(map(over_limit, records)) else "loaded"
            ), records


def build_raw_row(record: dict, layers: tuple["Layer", "Layer"]) -> dict:
    timestamps = {
        name: EPOCH + timedelta(seconds=int(record[name] / 1000))
        for name in ("event_time", "updated_time")
    }
    date_parts = {
        part: getattr(timestamps["event_time"], part)
        for part in ("year", "month", "day", "hour")
    }
    return (
        record
        | timestamps
        | date_parts
        | dict(zip(("country", "region"), geocode(record, *layers)))
    )


def location_key(row: dict) -> str:
    parts = [
        NULL_KEY_PART if row[name] is None else row[name]
        for name in ("country", "region")
    ]
    return hashlib.md5("-".join(parts).encode()).hexdigest()


def fact_keys(row: dict) -> tuple:
    return f"{row['event_time']:%Y%m%d}", row["code"], location_key(row)


def has_valid_position(row: dict) -> bool:
    x, y = row["longitude"], row["latitude"]
    return x is not None and y is not None and abs(x) <= 180 and abs(y) <= 90


def mollweide(longitude, latitude) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Mollweide projection, solving for the auxiliary angle by bisection in extended precision."""
    pi = np.arccos(np.longdouble(-1))
    target = pi * np.sin(np.longdouble(latitude) * pi / 180)
    angle = 0 * target
    for step in range(2, 60):
        angle += np.sign(target - 2 * angle - np.sin(2 * angle)) * pi / 2**step
    angle = np.where(np.abs(latitude) == 90, np.sign(latitude) * pi / 2, angle)
    semi_minor_axis = math.sqrt(2) * 6378137
    return np.float64(
        semi_minor_axis * np.asarray(longitude) / 90 * np.cos(angle)
    ), np.float64(semi_minor_axis * np.sin(angle))


class Layer:
    """All edges of a boundary layer, in geographic and projected coordinates, for brute-force point lookups."""

    def __init__(self, features: list[dict]):
        self.features = {feature["feature_id"]: feature for feature in features}
        polygons = [
            (feature, polygon)
            for feature in features
            for polygon in feature["geometry"] or ()
        ]
        edges = np.array(
            [
                (polygon_id, a["x"], a["y"], b["x"], b["y"])
                for polygon_id, (_, polygon) in enumerate(polygons)
                for ring in polygon
                for a, b in zip(ring, ring[1:])
            ]
        ).T
        self.polygon = edges[0].astype(int)
        self.degrees = edges[1:].copy()
        self.metres = np.array([*mollweide(*edges[1:3]), *mollweide(*edges[3:])])
        self.owner = np.array([feature["feature_id"] for feature, _ in polygons])
        self.country = np.array([feature["country"] for feature, _ in polygons])

    def vertices(self) -> list[tuple]:
        rows = []
        for feature_id, feature in self.features.items():
            labels = [
                feature[name] for name in ("country", "region") if name in feature
            ]
            for polygon_no, polygon in enumerate(feature["geometry"] or ()):
                for ring_no, ring in enumerate(polygon):
                    rows += [
                        (feature_id, polygon_no, ring_no, n, *labels, v["x"], v["y"])
                        for n, v in enumerate(ring)
                    ]
        return rows

    def touching(self, row: dict) -> list[dict]:
        polygon_ids = self._holding(self.degrees, row["longitude"], row["latitude"])
        return [
            self.features[feature_id]
            for feature_id in sorted(set(self.owner[polygon_ids].tolist()))
        ]

    def nearest(
        self, row: dict, country: str | None = None
    ) -> tuple[dict, float | None]:
        """Return the nearest feature (within `country`, if given) and its distance, or ({}, None) if there is none."""
        x, y = mollweide(row["longitude"], row["latitude"])
        edge_filter = (
            slice(None) if country is None else (self.country == country)[self.polygon]
        )
        (x1, y1, x2, y2), polygon_ids = (
            self.metres[:, edge_filter],
            self.polygon[edge_filter],
        )
        if len(polygon_ids) == 0:
            return {}, None
        dx, dy, px, py = x2 - x1, y2 - y1, x - x1, y - y1
        edge_fraction = np.clip((px * dx + py * dy) / (dx * dx + dy * dy + 1e-30), 0, 1)
        distances_m = np.sqrt(
            (px - edge_fraction * dx) ** 2 + (py - edge_fraction * dy) ** 2
        )
        distances_m[np.isin(polygon_ids, self._holding(self.metres, x, y))] = 0
        return self.features[
            self.owner[polygon_ids[distances_m <= distances_m.min() + 0.001]].min()
        ], float(distances_m.min())

    def _holding(self, edges: np.ndarray, x: float, y: float) -> list[int]:
        candidate_edges = np.flatnonzero(
            (edges[1] >= y) & (edges[3] <= y) | (edges[1] <= y) & (edges[3] >= y)
        )
        inside, on_boundary = set(), set()
        for polygon_id, (x1, y1, x2, y2) in zip(
            self.polygon[candidate_edges].tolist(), edges[:, candidate_edges].T.tolist()
        ):
            if min(x1, x2) <= x <= max(x1, x2) and (x2 - x1) * (y - y1) == (y2 - y1) * (
                x - x1
            ):
                on_boundary.add(polygon_id)
            elif (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1):
                inside ^= {polygon_id}
        return list(inside | on_boundary)


def geocode(
    row: dict, countries: Layer, regions: Layer
) -> tuple[str | None, str | None]:
    if not has_valid_position(row):
        return None, None
    country = [*countries.touching(row), {}][0].get("country")
    if country is None:
        country = countries.nearest(row)[0].get("country")
    region = [*regions.touching(row), {}][0].get("region")
    if region in (None, "nan"):
        region = (
            None if country is None else regions.nearest(row, country)[0].get("region")
        )
    return None if country == "nan" else country, None if region == "nan" else region


def geojson_features(content: bytes) -> list[dict]:
    layer = []
    for feature_id, feature in enumerate(json.loads(content)["features"]):
        shape = feature["geometry"]
        properties = feature["properties"]
        polygons = shape and (
            [shape["coordinates"]]
            if shape["type"] == "Polygon"
            else shape["coordinates"]
        )
        geometry = polygons and [
            [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in p]
            for p in polygons
        ]
        labels = {"country": properties.get("admin"), "region": properties.get("name")}
        layer.append({"feature_id": feature_id, "geometry": geometry} | labels)
    return layer


def shapefile_features(shp: bytes, dbf: bytes) -> list[dict]:
    num_records, header_bytes, row_bytes = struct.unpack_from("<IHH", dbf, 4)
    columns = [
        (dbf[offset : offset + 11].rstrip(b"\0"), dbf[offset + 16])
        for offset in range(32, header_bytes - 1, 32)
    ]
    admin_index = [name for name, _ in columns].index(b"ADMIN")
    admin_offset = header_bytes + 1 + sum(width for _, width in columns[:admin_index])
    layer = []
    shp_offset = 100
    for feature_id in range(num_records):
        country = (
            dbf[admin_offset + feature_id * row_bytes :][: columns[admin_index][1]]
            .decode()
            .rstrip(" ")
            or None
        )
        shape = shp[
            shp_offset
            + 8 : shp_offset
            + 8
            + 2 * struct.unpack_from(">i", shp, shp_offset + 4)[0]
        ]
        shp_offset += 8 + len(shape)
        layer.append(
            {
                "feature_id": feature_id,
                "country": country,
                "geometry": _polygons(shape) if shape[0] else None,
            }
        )
    return layer


def _polygons(shape: bytes) -> list:
    num_rings, num_vertices = struct.unpack_from("<2i", shape, 36)
    ring_offsets = [*struct.unpack_from(f"<{num_rings}i", shape, 44), num_vertices]
    vertices = [
        {"x": x, "y": y}
        for x, y in struct.iter_unpack("<2d", shape[44 + 4 * num_rings :])
    ]
    polygons = []
    for ring in (
        vertices[start:end] for start, end in zip(ring_offsets, ring_offsets[1:])
    ):
        if sum(a["x"] * b["y"] - b["x"] * a["y"] for a, b in zip(ring, ring[1:])) < 0:
            polygons.append([])
        polygons[-1].append(ring)
    return polygons


def haversine_km(
    row: dict, longitudes: np.ndarray, latitudes: np.ndarray
) -> np.ndarray:
    x, y, xs, ys = map(
        np.radians, (row["longitude"], row["latitude"], longitudes, latitudes)
    )
    haversine = (
        np.sin((ys - y) / 2) ** 2 + np.cos(y) * np.cos(ys) * np.sin((xs - x) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def pairwise_distances(
    events: list[dict],
) -> Iterable[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield each event with its distances (km) and signed time differences (seconds) to all events."""
    xs, ys, ts = np.array(
        [(e["longitude"], e["latitude"], e["event_time"].timestamp()) for e in events]
    ).T
    for event, t in zip(events, ts):
        yield event, haversine_km(event, xs, ys), ts - t


def connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    component_by_node = {}
    for a, b in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
