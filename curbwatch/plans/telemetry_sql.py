"""Reference SQL (DuckDB dialect) for audits of the raw message log."""

# Copies of a record repeat the whole row; a resend is a second record id
# carrying byte-for-byte the same value.
DUPLICATE_DELIVERY_AUDIT_SQL = """
WITH per AS (
  SELECT topic_partition, record_id, count(*) AS copies, any_value(value) AS value
  FROM drone_messages GROUP BY topic_partition, record_id
)
SELECT topic_partition, CAST(sum(copies) AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS records,
       CAST(count_if(copies > 1) AS BIGINT) AS redelivered_records,
       CAST(count(value) - count(DISTINCT value) AS BIGINT) AS payload_resends
FROM per GROUP BY topic_partition
"""
