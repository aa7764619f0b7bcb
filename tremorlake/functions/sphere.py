"""Spherical geometry in 3D Cartesian coordinates, which avoids special cases at the antimeridian and poles."""

from collections.abc import Sequence

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Grid cubes are indexed from an origin outside the globe, and the three axis indices are packed into one ID.
MIN_CUBE_SIDE_KM = 2**-7
_GRID_OFFSET_KM = 8192
_CUBE_BITS = 21

# Three SQL expressions, one for each axis.
Point = Sequence[str]


def prefixed_axes(prefix: str) -> Point:
    return [f"{prefix}_{axis}" for axis in AXES]


def cartesian_sql(
    longitude: str,
    latitude: str,
    aliases: Point = AXES,
    radius: float = EARTH_RADIUS_KM,
) -> list[str]:
    """Return select expressions that convert longitude and latitude to Cartesian coordinates."""
    lon_rad = f"radians({longitude})"
    lat_rad = f"radians({latitude})"
    components = (
        f"cos({lat_rad}) * cos({lon_rad})",
        f"cos({lat_rad}) * sin({lon_rad})",
        f"sin({lat_rad})",
    )
    return [
        f"{radius}D * {component} AS {alias}"
        for component, alias in zip(components, aliases)
    ]


def length_sql(components: Sequence[str]) -> str:
    """Return SQL for the Euclidean norm of a vector."""
    return f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"


def chord_sql(point_a: Point, point_b: Point) -> str:
    """Return SQL for the chord (straight-line) distance, which has the same ordering as great-circle distance."""
    return length_sql([f"{a} - {b}" for a, b in zip(point_a, point_b)])


def arc_to_chord_sql(arc_km: str | float) -> str:
    """Return SQL that converts a great-circle distance threshold to a chord distance threshold."""
    diameter = f"{2 * EARTH_RADIUS_KM}D"
    return f"if({arc_km} < pi() * {EARTH_RADIUS_KM}D, {diameter} * sin({arc_km} / {diameter}), {diameter} + 1)"


def great_circle_sql(point_a: Point, point_b: Point) -> str:
    """Return SQL for the great-circle distance in km, numerically stable even for antipodal points."""
    to_antipode = length_sql([f"{a} + {b}" for a, b in zip(point_a, point_b)])
    return f"({2 * EARTH_RADIUS_KM}D * atan2({chord_sql(point_a, point_b)}, {to_antipode}))"


def cube_id_sql(point: Point, side_km: str) -> str:
    """Return SQL for the ID of the grid cube containing a point. Cubes of half the side length nest exactly."""
    return _pack_indices_sql([_axis_index_sql(axis, side_km) for axis in point])


def cubes_within_sql(
    point: Point, radius_km: str, side_km: str
) -> tuple[list[str], str]:
    """Return per-axis ``explode`` expressions for the cubes within a radius of a point, and SQL for the cube ID."""
    index_columns = prefixed_axes("_step")
    generators = []
    for axis, index_column in zip(point, index_columns):
        low = _axis_index_sql(
            f"greatest({axis} - {radius_km}, -{EARTH_RADIUS_KM}D)", side_km
        )
        high = _axis_index_sql(
            f"least({axis} + {radius_km}, {EARTH_RADIUS_KM}D)", side_km
        )
        generators.append(f"explode(sequence({low}, {high})) AS {index_column}")
    return generators, _pack_indices_sql(index_columns)


def _axis_index_sql(coordinate: str, side_km: str) -> str:
    return f"floor(({coordinate} + {_GRID_OFFSET_KM}) / {side_km})"


def _pack_indices_sql(indices: Point) -> str:
    return f"({' + '.join(f'shiftleft({index}, {_CUBE_BITS * axis})' for axis, index in enumerate(indices))})"
