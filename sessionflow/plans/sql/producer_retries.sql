WITH rec AS (
  SELECT topic, kpartition, koffset, any_value(value) AS value, min(ingest_ts) AS ingest_ts
  FROM event_messages WHERE value IS NOT NULL GROUP BY topic, kpartition, koffset
)
SELECT topic, value, count(*) AS records, min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest
FROM rec GROUP BY topic, value HAVING count(*) >= 2
