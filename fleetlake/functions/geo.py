"""Geodesy on columns: great-circle distance, local ENU projection, grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8  # mean earth radius used for great-circle distance
WGS84_A = 6378137.0  # WGS84 semi-major axis, metres
WGS84_F = 1 / 298.257223563  # WGS84 flattening
WGS84_E2 = WGS84_F * (2 - WGS84_F)


def usable_position(lat: Column, lon: Column) -> Column:
    """Non-null, in range and not the 0/0 placeholder of a missing fix."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
        & ~((lat == 0.0) & (lon == 0.0))
    )


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _ecef(lat_deg, lon_deg, h):
    """Earth-centred coordinates; works for Columns and floats alike."""
    if isinstance(lat_deg, Column):
        lat, lon = F.radians(lat_deg), F.radians(lon_deg)
        sin, cos, sqrt = F.sin, F.cos, F.sqrt
    else:
        lat, lon = math.radians(lat_deg), math.radians(lon_deg)
        sin, cos, sqrt = math.sin, math.cos, math.sqrt
    n = WGS84_A / sqrt(1 - WGS84_E2 * sin(lat) * sin(lat))
    x = (n + h) * cos(lat) * cos(lon)
    y = (n + h) * cos(lat) * sin(lon)
    z = (n * (1 - WGS84_E2) + h) * sin(lat)
    return x, y, z


def enu_from_wgs84(lat: Column, lon: Column, height: Column, origin: tuple[float, float, float]) -> tuple[Column, Column, Column]:
    """East, north, up metres of a WGS84 point about ``origin`` = (lat, lon, height)."""
    lat0, lon0, h0 = origin
    x0, y0, z0 = _ecef(lat0, lon0, h0)
    x, y, z = _ecef(lat, lon, height)
    dx, dy, dz = x - F.lit(x0), y - F.lit(y0), z - F.lit(z0)
    sp, cp = math.sin(math.radians(lat0)), math.cos(math.radians(lat0))
    sl, cl = math.sin(math.radians(lon0)), math.cos(math.radians(lon0))
    east = -sl * dx + cl * dy
    north = -sp * cl * dx - sp * sl * dy + cp * dz
    up = cp * cl * dx + cp * sl * dy + sp * dz
    valid = lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    return tuple(F.when(valid, c) for c in (east, north, up))
