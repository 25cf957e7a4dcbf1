"""Reference SQL (DuckDB dialect) for the heat-map stages over `map_points`."""

# Point texts: both present and non-empty, trimmed of white space, strict
# decimal numbers; x is the longitude.  Clipped strictly inside the envelope.
CLIPPED_POINTS = r"""
WITH raw AS (
  SELECT point_id, lat_text, lon_text FROM map_points
  WHERE lat_text IS NOT NULL AND lat_text <> '' AND lon_text IS NOT NULL AND lon_text <> ''
), trimmed AS (
  SELECT point_id,
         trim(lon_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS lon_t,
         trim(lat_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS lat_t
  FROM raw
), made AS (
  SELECT point_id,
         CASE WHEN regexp_full_match(lon_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(lon_t AS DOUBLE) END AS x,
         CASE WHEN regexp_full_match(lat_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(lat_t AS DOUBLE) END AS y
  FROM trimmed
), clipped AS (
  SELECT point_id, x, y FROM made
  WHERE x > -126.790180 AND x < -64.630926 AND y > 24.863836 AND y < 50.0
), projected AS (
  SELECT point_id, 6378137.0 * radians(x) AS mx, 6378137.0 * ln(tan(pi() / 4 + radians(y) / 2)) AS my
  FROM clipped
), bounds AS (
  SELECT min(mx) AS lo_x, max(mx) AS hi_x, min(my) AS lo_y, max(my) AS hi_y FROM projected
), pixels AS (
  SELECT point_id,
         CAST(CASE WHEN hi_x > lo_x THEN least(255, floor((mx - lo_x) / (hi_x - lo_x) * 256)) ELSE 0 END AS INTEGER) AS px,
         CAST(CASE WHEN hi_y > lo_y THEN least(255, floor((my - lo_y) / (hi_y - lo_y) * 256)) ELSE 0 END AS INTEGER) AS py
  FROM projected, bounds
), weights AS (
  SELECT px, py, CAST(count(*) AS BIGINT) AS weight FROM pixels GROUP BY px, py
)
"""

READ_POINTS_SQL = CLIPPED_POINTS + "SELECT point_id, lat_text, lon_text FROM raw"
MAKE_POINTS_SQL = CLIPPED_POINTS + "SELECT point_id, x, y FROM made"
CLIP_TO_ENVELOPE_SQL = CLIPPED_POINTS + "SELECT point_id, x, y FROM clipped"
# The projection agrees with Spark to the last bit or so: Java and the C
# library round ln and tan differently in rare cases.
TO_WEB_MERCATOR_SQL = CLIPPED_POINTS + "SELECT point_id, mx, my FROM projected"
BOUNDING_BOX_SQL = CLIPPED_POINTS + """
SELECT min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y, CAST(count(*) AS BIGINT) AS n
FROM clipped HAVING count(*) > 0
"""
PIXELIZE_SQL = CLIPPED_POINTS + "SELECT point_id, px, py FROM pixels"
PIXEL_WEIGHTS_SQL = CLIPPED_POINTS + "SELECT px, py, weight FROM weights"
MAX_PIXEL_WEIGHT_SQL = CLIPPED_POINTS + "SELECT max(weight) AS max_weight FROM weights HAVING count(*) > 0"
HEATMAP_PIXELS_SQL = CLIPPED_POINTS + """
SELECT px, py, weight, CAST((weight * 255) // (SELECT max(weight) FROM weights) AS INTEGER) AS intensity
FROM weights
"""
