"""Reference SQL (DuckDB dialect) for the code weight table."""

CUMULATIVE_WEIGHTS_SQL = """
WITH c AS (
  SELECT violation_code, CAST(weight AS BIGINT) AS weight,
         CAST(sum(weight) OVER (ORDER BY violation_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS hi,
         sum(weight) OVER () AS total
  FROM violation_codes
)
SELECT violation_code, weight, hi - weight AS lo, hi, (hi - weight) / total AS share_lo, hi / total AS share_hi
FROM c
"""
