"""Heat-map jobs over the map point file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators import clustering, tiles
from curbwatch.operators import geo as ops
from curbwatch.session import run_dir, shared_dir
from curbwatch.sources.tables import read_table, store


def points(spark: SparkSession, base: str) -> DataFrame:
    return ops.read_points(read_table(spark, base, "map_points", parallel=True))


def clipped(spark: SparkSession, base: str) -> DataFrame:
    return ops.clip_to_envelope(ops.make_points(points(spark, base)))


def projected(spark: SparkSession, base: str) -> DataFrame:
    return ops.to_web_mercator(clipped(spark, base))


def pixels(spark: SparkSession, base: str) -> DataFrame:
    return ops.pixelize(projected(spark, base))


def weights(spark: SparkSession, base: str) -> DataFrame:
    return ops.pixel_weights(pixels(spark, base))


def read_points(spark: SparkSession, base: str) -> DataFrame:
    return points(spark, base)


def make_points(spark: SparkSession, base: str) -> DataFrame:
    return ops.make_points(points(spark, base))


def clip_to_envelope(spark: SparkSession, base: str) -> DataFrame:
    return clipped(spark, base)


def to_web_mercator(spark: SparkSession, base: str) -> DataFrame:
    return projected(spark, base)


def bounding_box(spark: SparkSession, base: str) -> DataFrame:
    return ops.bounding_box(clipped(spark, base))


def pixelize(spark: SparkSession, base: str) -> DataFrame:
    return pixels(spark, base)


def pixel_weights(spark: SparkSession, base: str) -> DataFrame:
    return weights(spark, base)


def max_pixel_weight(spark: SparkSession, base: str) -> DataFrame:
    return ops.max_pixel_weight(weights(spark, base))


def heatmap_pixels(spark: SparkSession, base: str) -> DataFrame:
    return ops.heatmap_pixels(weights(spark, base))


def points_as_wkt(spark: SparkSession, base: str) -> DataFrame:
    return ops.points_as_wkt(clipped(spark, base))


def boundary_as_wkt(spark: SparkSession, base: str) -> DataFrame:
    return ops.boundary_as_wkt(bounding_box(spark, base))


def heatmap_render(spark: SparkSession, base: str) -> DataFrame:
    """The 256 x 256 heat map as base64 PNG with its boundary polygon.
    The small cell table is checkpointed so the points are scanned once for
    the cells; the boundary needs its own pass over the clipped points."""
    shared_dir(spark)
    cells = ops.colorize(ops.heatmap_pixels(weights(spark, base).checkpoint(eager=True)))
    return ops.render_heatmap(cells, bounding_box(spark, base))


def heatmap_tiles(spark: SparkSession, base: str, max_zoom: int = tiles.MAX_ZOOM) -> DataFrame:
    """Store the heat map for web maps: the pixels of every zoom, which are returned,
    and a table of one image per tile."""
    out = run_dir(spark, "heatmap_tiles")
    pixels = store(tiles.tile_pixels(clipped(spark, base), max_zoom), f"{out}/pixels")
    store(tiles.tile_images(pixels), f"{out}/images")
    return pixels


def pixel_clusters(spark: SparkSession, base: str) -> DataFrame:
    shared_dir(spark)
    return clustering.pixel_clusters(weights(spark, base))


VIEWS = ["pointtable", "boundtable", "pixels", "pixelaggregates", "images", "wktpoint"]


def sql_views(spark: SparkSession, base: str) -> DataFrame:
    """Register the heat-map stages as temporary views for SQL users and
    return each view's name and row count, computed through SQL."""
    c = clipped(spark, base)
    c.createOrReplaceTempView("pointtable")
    ops.bounding_box(c).createOrReplaceTempView("boundtable")
    px = ops.pixelize(ops.to_web_mercator(c))
    px.createOrReplaceTempView("pixels")
    spark.sql("SELECT px, py, count(*) AS weight FROM pixels GROUP BY px, py") \
        .createOrReplaceTempView("pixelaggregates")
    cells = ops.colorize(ops.heatmap_pixels(spark.table("pixelaggregates")))
    ops.render_heatmap(cells, spark.table("boundtable")).createOrReplaceTempView("images")
    ops.points_as_wkt(c).createOrReplaceTempView("wktpoint")
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}" for v in VIEWS))


def violation_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Heat map of the violation locations of both lake datasets (one row per
    de-duplicated observation with a violation id), rendered like the point
    file's map: clipped, projected, binned on the 256 x 256 grid."""
    from pyspark.sql import functions as F

    from curbwatch.plans.lake import curated
    shared_dir(spark)
    located = (curated(spark, base).filter(F.col("violation_id").isNotNull())
               .select(F.monotonically_increasing_id().alias("point_id"),
                       F.col("longitude").alias("x"), F.col("latitude").alias("y")))
    pts = ops.clip_to_envelope(located).checkpoint(eager=True)
    cells = ops.pixel_weights(ops.pixelize(ops.to_web_mercator(pts)))
    return ops.render_heatmap(ops.colorize(ops.heatmap_pixels(cells)), ops.bounding_box(pts),
                              image_key="violations")
