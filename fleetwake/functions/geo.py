"""Geospatial expressions for coordinate validation, grid indexing and distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
MPS_TO_KMH = 3.6

# Three decimals give cells about 110 m tall.
GRID_DECIMALS = 3

# Exceeds the number of grid columns at up to five decimals, so cell ids never overflow into the next row.
ROW_STRIDE = 100_000_000

# Up to this magnitude, double precision easily distinguishes a coordinate from its nearest rounding tie.
_EXACT_GRID_RANGE = 1_000.0


def is_finite(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Return true if neither coordinate is NaN or infinite. Spark orders NaN above infinity."""
    return (F.abs(latitude) < math.inf) & (F.abs(longitude) < math.inf)


def is_valid_coordinate(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Return true if both coordinates are within their valid ranges."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def is_plausible_position(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Return true for valid coordinates other than (0, 0), which GPS receivers report when they have no fix."""
    return is_valid_coordinate(latitude, longitude) & (
        (F.abs(latitude) > 0) | (F.abs(longitude) > 0)
    )


def grid_index(degrees: Column | str, decimals: int = GRID_DECIMALS) -> Column:
    """Return the nearest grid row or column index for a valid coordinate, rounding half away from zero.

    The coordinate is compared with the double nearest to the decimal tie, so 43.0725 rounds up although its
    binary value is slightly lower. This matches ``round`` while avoiding its ``BigDecimal`` conversion.
    """
    scale = 10.0**decimals
    magnitude = F.abs(degrees)
    lower_index = F.floor(magnitude * scale)
    return (
        lower_index + (magnitude >= (lower_index + 0.5) / scale).cast("long")
    ) * F.signum(degrees).try_cast("long")


def grid_degrees(index: Column, decimals: int = GRID_DECIMALS) -> Column:
    """Return the centre of a grid row or column in degrees."""
    return index / 10.0**decimals


def encode_cell_id(row: Column, column: Column) -> Column:
    """Encode a grid row and column as a single cell id. Ids sort by row and then by column."""
    return row * ROW_STRIDE + column


def cell_centre(
    cell_id: Column, decimals: int = GRID_DECIMALS
) -> tuple[Column, Column]:
    """Decode a cell id into the latitude and longitude of the cell's centre."""
    row = F.floor(cell_id / ROW_STRIDE + 0.5)
    return grid_degrees(row, decimals), grid_degrees(
        cell_id - row * ROW_STRIDE, decimals
    )


def snap_to_grid(degrees: Column | str, decimals: int = GRID_DECIMALS) -> Column:
    """Round any double to its grid centre. NaN and infinities are preserved, and negative zero becomes zero."""
    centre = grid_degrees(grid_index(degrees, decimals), decimals)
    return F.when(F.abs(degrees) <= _EXACT_GRID_RANGE, centre).otherwise(
        F.round(degrees, decimals)
    )


def distance_m(
    lat_a: Column | str, lon_a: Column | str, lat_b: Column | str, lon_b: Column | str
) -> Column:
    """Return the great-circle distance between two points in metres, using the haversine formula."""
    lat_a_rad = F.radians(lat_a)
    lat_b_rad = F.radians(lat_b)
    sin_half_dlat = F.sin((lat_b_rad - lat_a_rad) / 2)
    sin_half_dlon = F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2)
    return chord_to_arc(
        2
        * EARTH_RADIUS_M
        * F.sqrt(
            sin_half_dlat * sin_half_dlat
            + F.cos(lat_a_rad) * F.cos(lat_b_rad) * sin_half_dlon * sin_half_dlon
        )
    )


def to_cartesian(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Convert a position to a struct of Earth-centred x, y and z coordinates in metres."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = EARTH_RADIUS_M * F.cos(lat_rad)
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_M * F.sin(lat_rad)).alias("z"),
    )


def chord_distance(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two Cartesian points in metres."""
    dx, dy, dz = (point_a[axis] - point_b[axis] for axis in "xyz")
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def arc_to_chord(arc_m: Column) -> Column:
    """Convert a great-circle distance to a chord length. At or past the antipode, the result exceeds the diameter."""
    diameter = 2 * EARTH_RADIUS_M
    return F.when(
        arc_m < math.pi * EARTH_RADIUS_M, diameter * F.sin(arc_m / diameter)
    ).otherwise(diameter + 1)


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    diameter = 2 * EARTH_RADIUS_M
    # For antipodal points, rounding error can push the sine slightly above 1.
    return diameter * F.nanvl(F.asin(chord_m / diameter), F.lit(math.pi / 2))
