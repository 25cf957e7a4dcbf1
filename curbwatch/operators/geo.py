"""Heat maps: clip, project, bin on a fixed grid, weight, colour and render.

The point table is scanned with filters and projections only; the one
shuffle is the cell count, whose partial aggregation absorbs a hot point
(a third of all points on one cell costs one partial row per partition).
Global extremes are one-row aggregates used as constants, not joins.
After the count, the data is bounded by the grid (at most 256 x 256 cells)
whatever the number of points.
"""

from __future__ import annotations

import base64
import struct
import sys
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbwatch.functions import geo
from curbwatch.functions.text import empty_to_null, parse_decimal, trim_white
from curbwatch.session import ship_module


def read_points(map_points: DataFrame) -> DataFrame:
    """Rows whose latitude and longitude texts are both present and non-empty."""
    return map_points.filter(empty_to_null(F.col("lat_text")).isNotNull()
                             & empty_to_null(F.col("lon_text")).isNotNull()) \
        .select("point_id", "lat_text", "lon_text")


def make_points(points: DataFrame) -> DataFrame:
    """Text to numbers, longitude first as x: trimmed decimal text, else null."""
    return points.select("point_id",
                         parse_decimal(trim_white(F.col("lon_text"))).alias("x"),
                         parse_decimal(trim_white(F.col("lat_text"))).alias("y"))


def clip_to_envelope(points: DataFrame, envelope=None) -> DataFrame:
    cond = geo.strictly_inside(F.col("x"), F.col("y")) if envelope is None else \
        geo.strictly_inside(F.col("x"), F.col("y"), envelope)
    return points.filter(cond)


def to_web_mercator(points: DataFrame) -> DataFrame:
    return points.select("point_id", geo.mercator_x(F.col("x")).alias("mx"),
                         geo.mercator_y(F.col("y")).alias("my"))


def bounding_box(points: DataFrame) -> DataFrame:
    """Envelope of the points and their number; no row without points."""
    return (points.agg(F.min("x").alias("min_x"), F.min("y").alias("min_y"),
                       F.max("x").alias("max_x"), F.max("y").alias("max_y"),
                       F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 0))


def pixelize(projected: DataFrame, width: int = geo.GRID_WIDTH, height: int = geo.GRID_HEIGHT) -> DataFrame:
    """Cell (px, py) of every projected point on a grid spanning their extent;
    py grows northwards.  The extent is one small aggregate, computed first
    and then used as constants by the pass that places the points."""
    b = projected.agg(F.min("mx").alias("lo_x"), F.max("mx").alias("hi_x"),
                      F.min("my").alias("lo_y"), F.max("my").alias("hi_y")).first()
    if b is None or b.lo_x is None:
        return projected.select("point_id", F.lit(0).alias("px"), F.lit(0).alias("py")).filter(F.lit(False))
    return projected.select("point_id",
                            geo.cell_index(F.col("mx"), F.lit(b.lo_x), F.lit(b.hi_x), width).alias("px"),
                            geo.cell_index(F.col("my"), F.lit(b.lo_y), F.lit(b.hi_y), height).alias("py"))


def pixel_weights(pixels: DataFrame) -> DataFrame:
    return pixels.groupBy("px", "py").agg(F.count(F.lit(1)).alias("weight"))


def max_pixel_weight(weights: DataFrame) -> DataFrame:
    return weights.agg(F.max("weight").alias("max_weight")).filter(F.col("max_weight").isNotNull())


def heatmap_pixels(weights: DataFrame) -> DataFrame:
    """Weight scaled to 0..255 against the heaviest cell (truncating)."""
    top = weights.select(F.max("weight")).scalar()
    return weights.select("px", "py", "weight",
                          F.floor(F.col("weight") * 255 / top).cast("int").alias("intensity"))


def points_as_wkt(points: DataFrame) -> DataFrame:
    return points.select("point_id", geo.point_wkt(F.col("x"), F.col("y")).alias("wkt"))


def boundary_as_wkt(box: DataFrame) -> DataFrame:
    return box.select(geo.envelope_wkt(F.col("min_x"), F.col("min_y"),
                                       F.col("max_x"), F.col("max_y")).alias("wkt"))


def colorize(cells: DataFrame) -> DataFrame:
    """RGBA colour of each occupied cell from its 0..255 intensity: yellow for
    the lightest cells through red for the heaviest, more opaque as it heats."""
    i = F.col("intensity")
    return cells.select("*",
                        F.lit(255).alias("red"), (F.lit(255) - i).alias("green"), F.lit(0).alias("blue"),
                        (F.lit(96) + F.floor(i * 159 / 255)).cast("int").alias("alpha"))


def encode_png(rgba: bytes, width: int, height: int, strategy: int = zlib.Z_DEFAULT_STRATEGY) -> bytes:
    """Minimal RGBA PNG: signature, IHDR, one zlib IDAT, IEND.  `strategy` is zlib's;
    it changes the time taken and the size, not the picture."""
    def chunk(tag: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + tag + data + struct.pack(">I", zlib.crc32(tag + data))
    rows = b"".join(b"\x00" + rgba[r * width * 4:(r + 1) * width * 4] for r in range(height))
    packer = zlib.compressobj(9, strategy=strategy)
    return (b"\x89PNG\r\n\x1a\n"
            + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0))
            + chunk(b"IDAT", packer.compress(rows) + packer.flush())
            + chunk(b"IEND", b""))


RENDER_SCHEMA = T.StructType([
    T.StructField("image_key", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("cells", T.LongType()),
    T.StructField("image_base64", T.StringType()),
])


def _render_group(width: int, height: int):
    def render(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        buf = bytearray(width * height * 4)
        for px, py, r, g, b, a in zip(cells["px"], cells["py"], cells["red"], cells["green"],
                                      cells["blue"], cells["alpha"]):
            o = ((height - 1 - int(py)) * width + int(px)) * 4
            buf[o:o + 4] = bytes((int(r), int(g), int(b), int(a)))
        png = base64.b64encode(encode_png(bytes(buf), width, height)).decode("ascii")
        return pd.DataFrame({"image_key": [key[0]], "width": [width], "height": [height],
                             "cells": [len(cells)], "image_base64": [png]})
    return render


def render_heatmap(coloured: DataFrame, box: DataFrame, width: int = geo.GRID_WIDTH,
                   height: int = geo.GRID_HEIGHT, image_key: str = "heatmap") -> DataFrame:
    """One PNG per image key from the coloured cells (see `colorize`), base64
    encoded, with the boundary polygon.  Each image holds at most width x
    height cells (the grid bounds it whatever the number of points), so it is
    packed in one grouped pandas task; several images render in parallel.
    Rows grow northwards in the grid and are flipped for the image."""
    ship_module(sys.modules[__name__])
    cells = coloured.select("px", "py", "red", "green", "blue", "alpha")
    images = (cells.withColumn("image_key", F.lit(image_key))
              .groupBy("image_key").applyInPandas(_render_group(width, height), RENDER_SCHEMA))
    return (images.select("image_key", "width", "height", "cells", "image_base64")
            .withColumn("boundary_wkt", boundary_as_wkt(box).select("wkt").scalar()))


def decode_png(data: bytes) -> tuple[int, int, bytes]:
    """(width, height, RGBA bytes) of a PNG written by `encode_png`."""
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    pos, width, height, idat = 8, 0, 0, b""
    while pos < len(data):
        (n,) = struct.unpack(">I", data[pos:pos + 4])
        tag, body = data[pos + 4:pos + 8], data[pos + 8:pos + 8 + n]
        if tag == b"IHDR":
            width, height = struct.unpack(">II", body[:8])
        elif tag == b"IDAT":
            idat += body
        pos += 12 + n
    raw = zlib.decompress(idat)
    stride = width * 4 + 1
    return width, height, b"".join(raw[r * stride + 1:(r + 1) * stride] for r in range(height))


def b64_png(s: str) -> bytes:
    return base64.b64decode(s)
