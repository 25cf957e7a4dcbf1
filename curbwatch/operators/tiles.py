"""Heat-map tiles for web maps, from the whole world to a street.

Points are counted per pixel of the deepest zoom first, so a spot that holds a third
of them is a few rows from then on.  A pixel of any other zoom is made of whole
pixels of the deepest, so its weight is their sum."""

from __future__ import annotations

import math
import sys
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbwatch.functions.geo import EARTH_RADIUS_M, mercator_y
from curbwatch.operators.geo import colorize, encode_png
from curbwatch.session import ship_module

MAX_ZOOM = 14
TILE = 256


def tile_pixels(points: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Pixels that hold points (x, y in degrees), at every zoom up to `max_zoom`, and
    how many.  Tiles and pixels are numbered from the north-west corner of the map."""
    side = F.lit(float(TILE << max_zoom))
    across = (F.col("x") + 180) / 360
    down = F.lit(0.5) - mercator_y(F.col("y")) / F.lit(2 * math.pi * EARTH_RADIUS_M)
    deepest = points.groupBy(F.floor(across * side).alias("col"), F.floor(down * side).alias("row")).agg(F.count(F.lit(1)).alias("weight"))
    levels = deepest.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"))
    up = F.lit(max_zoom) - F.col("zoom")
    pixels = (levels.groupBy("zoom", *[F.call_function("shiftright", F.col(c), up).alias(c) for c in ("col", "row")])
              .agg(F.sum("weight").alias("weight")))
    place = [f(F.col(c)).cast("int").alias(name) for f, names in (
        (lambda c: F.floor(c / TILE), ("tile_x", "tile_y")), (lambda c: F.pmod(c, F.lit(TILE)), ("px", "py"))) for c, name in zip(("col", "row"), names)]
    return pixels.select("zoom", *place, "weight")


@F.arrow_udf(T.BinaryType())
def _png(tiles: pa.Array) -> pa.Array:
    """Each tile is a list of its pixels: the place in the upper half, the colour in the lower.

    Tiles are single pixels on an empty ground, so runs are all there is to compress; to
    look for other repeats takes up to fifty times longer."""
    images = []
    for tile in tiles:
        pixels = tile.values.to_numpy()
        image = np.zeros(TILE * TILE, "<u4")
        image[pixels >> 32] = pixels & 0xFFFFFFFF
        images.append(encode_png(image.tobytes(), TILE, TILE, zlib.Z_RLE))
    return pa.array(images, pa.binary())


def tile_images(pixels: DataFrame) -> DataFrame:
    """One PNG per tile of `tile_pixels`.  The colour follows the logarithm of the
    weight, up to the heaviest pixel of the zoom, so neighbouring tiles agree and one
    crowded spot doesn't fade the rest.  A tile has at most 256 x 256 pixels."""
    ship_module(sys.modules[__name__])
    ship_module(sys.modules[encode_png.__module__])
    heaviest = F.broadcast(pixels.groupBy("zoom").agg(F.max("weight").alias("heaviest")))  # a row per zoom
    heat = F.floor(F.ln("weight") / F.greatest(F.ln("heaviest"), F.lit(1e-9)) * 255).cast("int")
    colours = colorize(pixels.join(heaviest, "zoom").withColumn("intensity", heat))
    packed = F.col("py").cast("long") * TILE + F.col("px")
    for part in ("alpha", "blue", "green", "red"):
        packed = packed * 256 + F.col(part)
    # Drawing takes far longer than the few bytes suggest, so partitions are not merged.
    tasks, tile = int(pixels.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["zoom", "tile_x", "tile_y"]
    return (colours.repartition(tasks, *tile).groupBy(*tile)
            .agg(F.collect_list(packed).alias("pixels")).select(*tile, _png("pixels").alias("png")))
