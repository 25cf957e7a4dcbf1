"""Reference SQL (DuckDB dialect) for the lake reports, over the `lake_lines`
table.  Tests run it next to the Spark jobs and compare the rows."""

# Lake lines typed as observations: one trailing CR removed, ';' split,
# empty fields null, strict integer and decimal parsing, the event time only
# for yyyy-MM-ddTH:mm[:ss] text naming a real date and time.
TYPED_OBSERVATIONS = r"""
WITH lines AS (
  SELECT line_id,
         CASE bucket WHEN 'drone-lake' THEN 'drones' WHEN 'ticket-lake' THEN 'tickets' END AS source,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
  FROM lake_lines
), f AS (
  SELECT line_id, source, string_split(l, ';') AS a FROM lines
), obs AS (
  SELECT line_id, source,
         nullif(a[1], '') AS drone_id,
         nullif(a[2], '') AS violation_id,
         nullif(a[3], '') AS image_id,
         CASE WHEN regexp_full_match(a[4], '[+-]?[0-9]+') THEN TRY_CAST(a[4] AS INTEGER) END AS violation_code,
         nullif(a[5], '') AS date,
         CASE WHEN regexp_full_match(a[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(a[6] AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(a[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(a[7] AS DOUBLE) END AS longitude
  FROM f
), dedup AS (
  SELECT DISTINCT source, drone_id, violation_id, image_id, violation_code, date, latitude, longitude FROM obs
), curated AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
                   AND substr(date, 1, 4) <> '0000'
              THEN TRY_CAST(substr(date, 1, 10) || ' ' ||
                            lpad(split_part(substr(date, 12), ':', 1), 2, '0') || ':' ||
                            split_part(substr(date, 12), ':', 2) || ':' ||
                            coalesce(nullif(split_part(substr(date, 12), ':', 3), ''), '00') AS TIMESTAMP)
         END AS event_ts
  FROM dedup
)
"""

ROW_TOTALS_SQL = TYPED_OBSERVATIONS + """
SELECT source, CAST(count(*) AS BIGINT) AS n FROM curated GROUP BY source
"""

VIOLATIONS_BY_CODE_SQL = TYPED_OBSERVATIONS + """
SELECT source, violation_code, CAST(count(*) AS BIGINT) AS n FROM curated
WHERE violation_code IS NOT NULL GROUP BY source, violation_code ORDER BY source, violation_code
"""

VIOLATIONS_BY_WEEKDAY_SQL = TYPED_OBSERVATIONS + """
SELECT source, strftime(event_ts, '%a') AS weekday, CAST(count(*) AS BIGINT) AS n FROM curated
WHERE violation_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
"""

VIOLATIONS_BY_HOUR_SQL = TYPED_OBSERVATIONS + """
SELECT source, strftime(event_ts, '%H') AS hour, CAST(count(*) AS BIGINT) AS n FROM curated
WHERE violation_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL ORDER BY source, hour
"""

DAY_TYPE_EXPR = """CASE WHEN isodow(event_ts) < 6 THEN 'Week day'
                        WHEN isodow(event_ts) >= 6 THEN 'Week-end day' END"""
DAY_PART_EXPR = """CASE WHEN hour(event_ts) BETWEEN 7 AND 20 THEN 'Day Time'
                        WHEN event_ts IS NOT NULL THEN 'NightTime' END"""

COUNTS_BY_DAY_TYPE_SQL = TYPED_OBSERVATIONS + f"""
SELECT source, {DAY_TYPE_EXPR} AS day_type, CAST(count(*) AS BIGINT) AS n FROM curated GROUP BY ALL
"""

COUNTS_BY_DAY_PART_SQL = TYPED_OBSERVATIONS + f"""
SELECT source, {DAY_PART_EXPR} AS day_part, CAST(count(*) AS BIGINT) AS n FROM curated GROUP BY ALL
"""

AVG_BY_DAY_TYPE_SQL = TYPED_OBSERVATIONS + f"""
, c AS (SELECT source, {DAY_TYPE_EXPR} AS day_type, CAST(count(*) AS BIGINT) AS n FROM curated GROUP BY ALL)
SELECT source, day_type, n,
       CAST(n // CASE WHEN day_type = 'Week day' THEN 5 ELSE 2 END AS BIGINT) AS avg_infractions
FROM c WHERE day_type IS NOT NULL OR source = 'tickets'
"""

AVG_BY_DAY_PART_SQL = TYPED_OBSERVATIONS + f"""
, c AS (SELECT source, {DAY_PART_EXPR} AS day_part, CAST(count(*) AS BIGINT) AS n FROM curated GROUP BY ALL)
SELECT source, day_part, n,
       CAST(n // CASE WHEN day_part = 'Day Time' THEN 14 ELSE 10 END AS BIGINT) AS avg_infractions
FROM c WHERE day_part IS NOT NULL OR source = 'tickets'
"""

WEEKDAY_RANKING_SQL = TYPED_OBSERVATIONS + """
, c AS (SELECT strftime(event_ts, '%a') AS weekday, CAST(count(*) AS BIGINT) AS n FROM curated
        WHERE source = 'drones' AND violation_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n, weekday) AS INTEGER) AS position, weekday, n
FROM c ORDER BY position
"""

CODE_DISTRIBUTION_SQL = TYPED_OBSERVATIONS + """
, c AS (SELECT violation_code, CAST(count(*) AS BIGINT) AS n FROM curated
        WHERE source = 'drones' AND violation_code IS NOT NULL GROUP BY ALL)
SELECT violation_code, n, n / sum(n) OVER () AS share FROM c
"""

WEEKDAY_HOUR_MATRIX_SQL = TYPED_OBSERVATIONS + """
SELECT source, CAST(isodow(event_ts) AS INTEGER) AS iso_weekday, CAST(hour(event_ts) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n
FROM curated WHERE violation_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
"""

CODE_BY_DAY_PART_SQL = TYPED_OBSERVATIONS + f"""
SELECT source, violation_code, {DAY_PART_EXPR} AS day_part, CAST(count(*) AS BIGINT) AS n
FROM curated WHERE violation_code IS NOT NULL GROUP BY ALL
"""

DAILY_VIOLATION_TREND_SQL = TYPED_OBSERVATIONS + """
SELECT source, CAST(event_ts AS DATE) AS day, violation_code, CAST(count(*) AS BIGINT) AS n
FROM curated WHERE violation_code IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
"""

DEDUPE_OBSERVATIONS_SQL = TYPED_OBSERVATIONS + """
SELECT source, drone_id, violation_id, image_id, violation_code, date, latitude, longitude FROM dedup
"""

CURATE_OBSERVATIONS_SQL = TYPED_OBSERVATIONS + """
SELECT source, drone_id, violation_id, image_id, violation_code, date, latitude, longitude, event_ts
FROM curated
"""

READ_OBSERVATIONS_SQL = TYPED_OBSERVATIONS + """
SELECT line_id, source, drone_id, violation_id, image_id, violation_code, date, latitude, longitude FROM obs
"""

PARSE_EVENT_TIMES_SQL = TYPED_OBSERVATIONS + """
SELECT date, event_ts FROM (SELECT DISTINCT date FROM obs WHERE date IS NOT NULL) d
LEFT JOIN (SELECT DISTINCT date, event_ts FROM curated) c USING (date)
"""

TIME_PARTS_SQL = TYPED_OBSERVATIONS + f"""
, d AS (SELECT DISTINCT date FROM obs WHERE date IS NOT NULL),
t AS (SELECT d.date, c.event_ts FROM d LEFT JOIN (SELECT DISTINCT date, event_ts FROM curated) c USING (date))
SELECT date, CAST(isodow(event_ts) AS INTEGER) AS iso_weekday, strftime(event_ts, '%a') AS weekday,
       strftime(event_ts, '%H') AS hour_label, {DAY_TYPE_EXPR} AS day_type, {DAY_PART_EXPR} AS day_part
FROM t
"""

READ_LAKE_GLOB_SQL = """
SELECT line_id,
       CASE bucket WHEN 'drone-lake' THEN 'drones' WHEN 'ticket-lake' THEN 'tickets' END AS source,
       TRY_CAST(split_part(object_key, '/', 1) AS INTEGER) AS year,
       TRY_CAST(split_part(object_key, '/', 2) AS INTEGER) AS month,
       TRY_CAST(split_part(object_key, '/', 3) AS INTEGER) AS day,
       TRY_CAST(split_part(object_key, '/', 4) AS INTEGER) AS hour,
       line
FROM lake_lines
"""

REPORT_SUITE_SQL = TYPED_OBSERVATIONS + f"""
SELECT source, 'row_totals' AS report, 'all' AS bucket, CAST(count(*) AS BIGINT) AS n FROM curated GROUP BY ALL
UNION ALL
SELECT source, 'by_code', CAST(violation_code AS VARCHAR), CAST(count(*) AS BIGINT) FROM curated
WHERE violation_code IS NOT NULL GROUP BY ALL
UNION ALL
SELECT source, 'by_weekday', strftime(event_ts, '%a'), CAST(count(*) AS BIGINT) FROM curated
WHERE violation_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
UNION ALL
SELECT source, 'by_hour', strftime(event_ts, '%H'), CAST(count(*) AS BIGINT) FROM curated
WHERE violation_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
UNION ALL
SELECT source, 'by_day_type', {DAY_TYPE_EXPR}, CAST(count(*) AS BIGINT) FROM curated GROUP BY ALL
UNION ALL
SELECT source, 'by_day_part', {DAY_PART_EXPR}, CAST(count(*) AS BIGINT) FROM curated GROUP BY ALL
"""
