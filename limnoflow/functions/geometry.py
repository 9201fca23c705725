"""Array-based 3D points, and cubic grid cells used as equi-join keys for proximity joins."""

from __future__ import annotations

import math
import operator
from functools import reduce
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, cos, floor, radians, sin, sqrt, when, xxhash64

EARTH_RADIUS_KM = 6371.0


def distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    deltas = [a[axis] - b[axis] for axis in range(3)]
    return sqrt(reduce(operator.add, [delta * delta for delta in deltas]))


def grid_cell_id(point: Column, cell_size: Column) -> Column:
    """Return the hashed ID of the grid cell containing a point. Collisions are rare."""
    return xxhash64(cell_size, *[floor(point[axis] / cell_size) for axis in range(3)])


def nearest_cells(point: Column, cell_size: Column) -> Column:
    """Return the IDs of the eight cells covering all points closer than ``cell_size / 2``."""
    min_corner = [floor(point[axis] / cell_size - 0.5) for axis in range(3)]
    axis_indices = [(lower, lower + 1) for lower in min_corner]
    return array(*[xxhash64(cell_size, *cell) for cell in product(*axis_indices)])


def forward_neighbor_cells(point: Column, cell_size: Column) -> Column:
    """Return the IDs of a point's cell and 13 of its 26 neighbours, so adjacent cells join once."""
    cell = [floor(point[axis] / cell_size) for axis in range(3)]
    offsets = [
        offset for offset in product((-1, 0, 1), repeat=3) if offset >= (0, 0, 0)
    ]
    return array(
        *[xxhash64(cell_size, *map(operator.add, cell, offset)) for offset in offsets]
    )


def to_ecef(latitude: Column, longitude: Column) -> Column:
    """Convert to Earth-centred (ECEF) coordinates in kilometres, or null if out of range.

    These coordinates need no special handling at the poles or the antimeridian.
    """
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = [
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    ]
    is_valid = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return when(
        is_valid, array(*[EARTH_RADIUS_KM * component for component in unit_vector])
    )


def chord_km(surface_km: float) -> float:
    """Convert the great-circle distance ``surface_km`` to a straight-line chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(surface_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
