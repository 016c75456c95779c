"""Geohash cells and great-circle distance as column expressions.

A 6-character geohash has 30 bits: 15 longitude bits and 15 latitude bits,
interleaved with a longitude bit first. Interleaving is done with base
conversion: the binary digits of a cell index, read as a base-4 number, are
the index with a zero bit inserted before every bit. The 30 bits are then
written in base 32 and mapped to the geohash alphabet. Each input appears
once in the expression, so the encoder stays small when the optimizer
inlines it into filters and aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adspark.functions.parse import parse_double, text

# The geohash base-32 alphabet, in digit order.
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"
# The digits that base conversion writes for 0-31, in the same order.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BITS = 15  # bits per axis in a 6-character cell
CELLS = 1 << BITS
EARTH_RADIUS_M = 6371000.0


def usable_position(lon: Column, lat: Column) -> Column:
    """In range and not the (0, 0) placeholder."""
    return lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0) & ~((lon == 0.0) & (lat == 0.0))


def parsed_position(lon_col: str = "long", lat_col: str = "lat") -> tuple[Column, Column]:
    """Longitude and latitude read from text; unreadable text reads as 0."""
    return parse_double(text(lon_col)), parse_double(text(lat_col))


def cell_index(value: Column, low: float, span: float) -> Column:
    """floor((value - low) / span * 2^15), capped at 2^15 - 1."""
    return F.least(F.floor((value - F.lit(low)) / F.lit(span) * F.lit(float(CELLS))), F.lit(CELLS - 1)).cast("long")


def spread_bits(v: Column) -> Column:
    """Moves bit i of ``v`` to bit 2i (binary digits read in base 4)."""
    return F.conv(F.bin(v), 4, 10).cast("long")


def encode_cell(x: Column, y: Column) -> Column:
    """Six geohash characters of 15-bit cell indices x (longitude) and y (latitude)."""
    bits = F.shiftleft(spread_bits(x), 1) + spread_bits(y)
    digits = F.conv(bits.cast("string"), 10, 32)
    return F.lpad(F.translate(digits, CONV_DIGITS, BASE32), 6, "0")


def geocell(lon: Column, lat: Column) -> Column:
    """The 6-character geohash of a usable position, else null."""
    x = cell_index(lon, -180.0, 360.0)
    y = cell_index(lat, -90.0, 180.0)
    return F.when(usable_position(lon, lat), encode_cell(x, y))


def with_geocell(df: DataFrame, lon: Column, lat: Column, out: str = "geohash") -> DataFrame:
    """Adds the 6-character geohash of (lon, lat) when usable, else null."""
    return df.withColumn(out, geocell(lon, lat))


def decode_cell(geohash: Column) -> tuple[Column, Column]:
    """Cell indices (x, y) of a 6-character geohash; null for any other text."""
    valid = geohash.rlike("^[" + BASE32 + "]{6}$")
    binary = F.lpad(F.conv(F.translate(geohash, BASE32, CONV_DIGITS), 32, 2), 30, "0")
    x = F.conv(F.regexp_replace(binary, "(.).", "$1"), 2, 10).cast("long")
    y = F.conv(F.regexp_replace(binary, ".(.)", "$1"), 2, 10).cast("long")
    return F.when(valid, x), F.when(valid, y)


def with_cell_centre(df: DataFrame, geohash: str = "geohash", lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Adds the centre (lon, lat) of each 6-character geohash; null for any other text."""
    x, y = decode_cell(F.col(geohash))
    c_lon, c_lat = cell_centre(x, y)
    return df.withColumns({lon: c_lon, lat: c_lat})


def cell_centre(x: Column, y: Column) -> tuple[Column, Column]:
    """Midpoint (lon, lat) of the cell's bounds."""
    lon = (x.cast("double") + 0.5) * (360.0 / CELLS) - 180.0
    lat = (y.cast("double") + 0.5) * (180.0 / CELLS) - 90.0
    return lon, lat


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def band_height_deg(radius_m: float, earth_radius_m: float = EARTH_RADIUS_M) -> float:
    """Height of a latitude band that is at least ``radius_m`` tall."""
    return math.degrees(radius_m / earth_radius_m) * 1.01
