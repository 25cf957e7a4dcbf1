"""Heat-map stages against a Python reference; the PNG is decoded and compared
with the cell intensities."""

import base64
import collections
import math
import re

from pyspark.sql import functions as F

from curbwatch.functions import geo as g
from curbwatch.operators import geo as ops
from curbwatch.plans import geo as plans
from tests import reference as ref

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _num(t):
    t = t.strip()
    return float(t) if NUMBER.fullmatch(t) else None


def _clipped(base):
    out = {}
    for r in ref.table(base, "map_points"):
        if not r["lat_text"] or not r["lon_text"]:
            continue
        x, y = _num(r["lon_text"]), _num(r["lat_text"])
        if x is None or y is None:
            continue
        if g.ENVELOPE_MIN_X < x < g.ENVELOPE_MAX_X and g.ENVELOPE_MIN_Y < y < g.ENVELOPE_MAX_Y:
            out[r["point_id"]] = (x, y)
    return out


def test_read_make_clip(spark, odd):
    raw = ref.table(odd, "map_points")
    assert plans.read_points(spark, odd).count() == sum(1 for r in raw if r["lat_text"] and r["lon_text"])
    got = {r.point_id: (r.x, r.y) for r in plans.clip_to_envelope(spark, odd).collect()}
    assert got == _clipped(odd)


def test_border_is_outside(spark):
    # made-up points: inside, on each border, and null
    pts = spark.createDataFrame([(1, -100.0, 30.0), (2, g.ENVELOPE_MIN_X, 30.0), (3, -100.0, 50.0),
                                 (4, None, 30.0)], "point_id long, x double, y double")
    assert [r.point_id for r in ops.clip_to_envelope(pts).collect()] == [1]


def test_pixels_and_weights(spark, odd):
    pts = _clipped(odd)
    R = g.EARTH_RADIUS_M
    proj = {k: (R * math.radians(x), R * math.log(math.tan(math.pi / 4 + math.radians(y) / 2)))
            for k, (x, y) in pts.items()}
    xs = [p[0] for p in proj.values()]
    ys = [p[1] for p in proj.values()]

    def cell(v, lo, hi):
        return 0 if hi <= lo else min(255, math.floor((v - lo) / (hi - lo) * 256))
    want = {k: (cell(x, min(xs), max(xs)), cell(y, min(ys), max(ys))) for k, (x, y) in proj.items()}
    got = {r.point_id: (r.px, r.py) for r in plans.pixelize(spark, odd).collect()}
    assert got == want
    weights = collections.Counter(want.values())
    got_w = {(r.px, r.py): r.weight for r in plans.pixel_weights(spark, odd).collect()}
    assert got_w == dict(weights)
    assert sum(got_w.values()) == len(pts)
    top = max(weights.values())
    assert plans.max_pixel_weight(spark, odd).first().max_weight == top
    got_i = {(r.px, r.py): r.intensity for r in plans.heatmap_pixels(spark, odd).collect()}
    assert got_i == {k: w * 255 // top for k, w in weights.items()}


def test_corners_and_single_point(spark):
    # made-up projected points: the minimum corner, the maximum corner
    two = spark.createDataFrame([(1, 0.0, 0.0), (2, 10.0, 5.0)], "point_id long, mx double, my double")
    assert {r.point_id: (r.px, r.py) for r in ops.pixelize(two).collect()} == {1: (0, 0), 2: (255, 255)}
    one = spark.createDataFrame([(1, 3.0, 4.0)], "point_id long, mx double, my double")
    assert [(r.px, r.py) for r in ops.pixelize(one).collect()] == [(0, 0)]


def test_wkt_reads_back(spark, odd):
    pts = _clipped(odd)
    for r in plans.points_as_wkt(spark, odd).collect():
        m = re.fullmatch(r"POINT \((\S+) (\S+)\)", r.wkt)
        assert (float(m.group(1)), float(m.group(2))) == pts[r.point_id]
    box = plans.bounding_box(spark, odd).first()
    xs = [p[0] for p in pts.values()]
    ys = [p[1] for p in pts.values()]
    assert (box.min_x, box.min_y, box.max_x, box.max_y, box.n) == (min(xs), min(ys), max(xs), max(ys), len(pts))
    wkt = plans.boundary_as_wkt(spark, odd).first().wkt
    ring = [tuple(map(float, v.split(" "))) for v in wkt[len("POLYGON (("):-2].split(", ")]
    assert ring == [(min(xs), min(ys)), (min(xs), max(ys)), (max(xs), max(ys)), (max(xs), min(ys)),
                    (min(xs), min(ys))]


def test_no_points_gives_no_box(spark):
    empty = spark.createDataFrame([], "point_id long, x double, y double")
    assert ops.bounding_box(empty).count() == 0
    assert ops.max_pixel_weight(spark.createDataFrame([], "px int, py int, weight long")).count() == 0


def test_render_decodes_to_the_cells(spark, odd):
    img = plans.heatmap_render(spark, odd).first()
    w, h, rgba = ops.decode_png(base64.b64decode(img.image_base64))
    assert (w, h) == (256, 256)
    cells = {(r.px, r.py): bytes((r.red, r.green, r.blue, r.alpha))
             for r in ops.colorize(plans.heatmap_pixels(spark, odd)).collect()}
    for py in range(256):
        for px in range(256):
            o = ((255 - py) * 256 + px) * 4
            assert rgba[o:o + 4] == cells.get((px, py), b"\x00\x00\x00\x00")
    colours = {v for v in cells.values()}
    assert (255, 0, 0, 255) in {tuple(c) for c in colours}
    assert img.boundary_wkt == plans.boundary_as_wkt(spark, odd).first().wkt


def test_pixel_clusters_on_data(spark, odd):
    got = plans.pixel_clusters(spark, odd)
    weights = plans.pixel_weights(spark, odd)
    assert got.count() == weights.count()
    total = got.groupBy("cluster_id").agg(F.first("cluster_weight").alias("w")).agg(F.sum("w")).first()[0]
    assert total == weights.agg(F.sum("weight")).first()[0]


def test_sql_views(spark, odd):
    got = {r.view_name: r.row_count for r in plans.sql_views(spark, odd).collect()}
    assert got["pointtable"] == len(_clipped(odd)) == got["pixels"] == got["wktpoint"]
    assert got["boundtable"] == 1 and got["images"] == 1
    assert spark.sql("SELECT sum(weight) FROM pixelaggregates").first()[0] == got["pointtable"]


def test_violation_heatmap_counts_lake_violations(spark, odd):
    from curbwatch.plans import lake
    img = plans.violation_heatmap(spark, odd).first()
    w, h, rgba = ops.decode_png(base64.b64decode(img.image_base64))
    assert (w, h) == (256, 256) and img.image_key == "violations"
    cur = lake.curated(spark, odd).filter(F.col("violation_id").isNotNull()).collect()
    inside = [(r.longitude, r.latitude) for r in cur
              if r.longitude is not None and r.latitude is not None
              and g.ENVELOPE_MIN_X < r.longitude < g.ENVELOPE_MAX_X and g.ENVELOPE_MIN_Y < r.latitude < g.ENVELOPE_MAX_Y]
    xs = [p[0] for p in inside]
    ys = [p[1] for p in inside]
    assert img.boundary_wkt.startswith(f"POLYGON (({min(xs)} {min(ys)}")
    occupied = sum(1 for i in range(0, len(rgba), 4) if rgba[i + 3] != 0)
    assert occupied == img.cells > 0
