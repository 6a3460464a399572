"""Locations as 3D Cartesian coordinates, which need no special handling at the poles or the antimeridian."""

from pyspark.sql import Column
from pyspark.sql.functions import cos, radians, sin, struct

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def to_cartesian() -> Column:
    """Convert ``lat`` and ``lon`` to Earth-centred Cartesian coordinates in metres."""
    lat, lon = radians("lat"), radians("lon")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return struct(
        *(
            (EARTH_RADIUS_M * component).alias(axis)
            for axis, component in zip(AXES, unit_vector)
        )
    )
