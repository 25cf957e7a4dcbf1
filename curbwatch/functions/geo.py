"""Point geometry as plain columns: x is longitude, y is latitude (degrees)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Continental envelope the heat maps are clipped to (degrees).
ENVELOPE_MIN_X = -126.790180
ENVELOPE_MAX_X = -64.630926
ENVELOPE_MIN_Y = 24.863836
ENVELOPE_MAX_Y = 50.0

# Spherical web-mercator radius in metres.
EARTH_RADIUS_M = 6378137.0

GRID_WIDTH = 256
GRID_HEIGHT = 256


def strictly_inside(x: Column, y: Column, envelope=(ENVELOPE_MIN_X, ENVELOPE_MIN_Y,
                                                     ENVELOPE_MAX_X, ENVELOPE_MAX_Y)) -> Column:
    """True strictly inside the envelope; the border and nulls are outside."""
    min_x, min_y, max_x, max_y = envelope
    return F.coalesce((x > min_x) & (x < max_x) & (y > min_y) & (y < max_y), F.lit(False))


def mercator_x(lon: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def cell_index(v: Column, lo: Column, hi: Column, cells: int) -> Column:
    """Grid cell of v on an axis from lo to hi split into `cells`; the maximum
    lands in the last cell and an axis of zero width maps to cell 0."""
    return F.when(hi > lo, F.least(F.lit(cells - 1),
                                   F.floor((v - lo) / (hi - lo) * F.lit(cells)).cast("int"))) \
        .otherwise(F.lit(0))


def point_wkt(x: Column, y: Column) -> Column:
    return F.concat(F.lit("POINT ("), x.cast("string"), F.lit(" "), y.cast("string"), F.lit(")"))


def envelope_wkt(min_x: Column, min_y: Column, max_x: Column, max_y: Column) -> Column:
    """Closed five-vertex ring of an envelope as a WKT polygon."""
    def v(x, y):
        return F.concat(x.cast("string"), F.lit(" "), y.cast("string"))
    return F.concat(F.lit("POLYGON (("), F.concat_ws(", ", v(min_x, min_y), v(min_x, max_y),
                                                     v(max_x, max_y), v(max_x, min_y),
                                                     v(min_x, min_y)), F.lit("))"))


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two points along a great circle."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), F.lit(2)) + \
        F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), F.lit(2))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
