"""Coordinate validation and the equal-area projection used to measure distances to borders."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

MOLLWEIDE_RADIUS_M = 6378137.0

_HALF_HEIGHT_M = math.sqrt(2) * MOLLWEIDE_RADIUS_M
_EQUATOR_M_PER_DEGREE = 2 * _HALF_HEIGHT_M / 180
_NEWTON_STEPS = 4
# Below this angle the initial guess is already accurate to well under a millimetre.
_POLAR_ANGLE = 3e-4


def valid_position_sql(longitude: str, latitude: str) -> str:
    return f"coalesce(abs({longitude}) <= 180 AND abs({latitude}) <= 90, false)"


def valid_position(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """Return whether both coordinates are non-null and in range. The result is never null."""
    return expr(valid_position_sql(longitude, latitude))


def mollweide_sql(longitude: str, latitude: str) -> str:
    """Return SQL for the spherical Mollweide projection of a position, as an ``(x, y)`` struct in metres.

    The standard equation ``2t + sin 2t = pi sin(latitude)`` (Snyder, 1987) loses precision near the
    poles. Substituting ``u = pi - 2|t|`` gives ``u - sin u = m``, where ``m`` is computed from the distance
    to the pole without cancellation and ``cbrt(6m)`` is a close initial guess for Newton's method.
    """
    m = f"(2 * pi() * pow(sin(radians(90 - abs({latitude})) / 2), 2))"
    return f"""aggregate(
        array_repeat({m}, {_NEWTON_STEPS}),
        cbrt(6 * {m}),
        (u, m) -> if(u < {_POLAR_ANGLE}D, u, u - (u - sin(u) - m) / (1 - cos(u))),
        u -> named_struct(
            'x', {_EQUATOR_M_PER_DEGREE}D * {longitude} * sin(u / 2) + 0D,
            'y', {_HALF_HEIGHT_M}D * signum({latitude}) * cos(u / 2)))"""


def mollweide(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """Return the projected position ``(x, y)`` in metres, or null for an invalid position."""
    return when(
        valid_position(longitude, latitude), expr(mollweide_sql(longitude, latitude))
    )
