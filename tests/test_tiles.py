"""Tiles against placing every point at every zoom."""

import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from curbwatch.operators import tiles
from curbwatch.operators.geo import decode_png, encode_png
from curbwatch.plans import geo as plans


def test_every_zoom_counts_every_point(spark, odd):
    want = Counter()
    for p in plans.clip_to_envelope(spark, odd).collect():
        u = (p.x + 180) / 360
        v = 0.5 - 6378137 * math.log(math.tan(math.pi / 4 + math.radians(p.y) / 2)) / (2 * math.pi * 6378137)
        for zoom in range(15):
            column, row = (math.floor(c * 256 * 2 ** zoom) for c in (u, v))
            want[zoom, column // 256, row // 256, column % 256, row % 256] += 1
    got = plans.heatmap_tiles(spark, odd).collect()
    assert {tuple(r)[:5]: r.weight for r in got} == want and len(got) == len(want) > 0


def test_images_show_the_pixels(spark):
    # Made-up points: a crowded one and two single ones nearby.
    points = spark.createDataFrame([(-73.0, 41.0)] * 50 + [(-73.1, 41.0), (-73.0, 40.9)], "x double, y double")
    pixels = tiles.tile_pixels(points, 9)
    drawn = set()
    for r in tiles.tile_images(pixels).collect():
        width, height, rgba = decode_png(bytes(r.png))
        image = np.frombuffer(rgba, np.uint8).reshape(height, width, 4)
        assert (width, height) == (256, 256)
        drawn |= {(r.zoom, r.tile_x, r.tile_y, int(x), int(y), int(image[y, x, 1])) for y, x in zip(*np.nonzero(image[:, :, 3]))}
    weights = {tuple(p)[:5]: p.weight for p in pixels.collect()}
    assert {d[:5] for d in drawn} == set(weights)
    heaviest = {z: max(w for k, w in weights.items() if k[0] == z) for z in range(10)}
    assert all((green == 0) == (weights[tuple(place)] == heaviest[place[0]]) for *place, green in drawn)


def test_runs_are_enough_for_the_picture():
    random = np.random.default_rng(4)
    for pixels in (0, 1, 300, 60_000):
        image = np.zeros(256 * 256, "<u4")
        image[random.integers(0, image.size, pixels)] = random.integers(0, 1 << 32, pixels)
        usual, runs = encode_png(image.tobytes(), 256, 256), encode_png(image.tobytes(), 256, 256, zlib.Z_RLE)
        assert decode_png(runs) == decode_png(usual) == (256, 256, image.tobytes())
        assert len(runs) < 1.01 * len(usual)


def test_no_points(spark):
    none = spark.createDataFrame([], "x double, y double")
    assert tiles.tile_pixels(none).count() == 0 == tiles.tile_images(tiles.tile_pixels(none)).select(F.length("png")).count()
