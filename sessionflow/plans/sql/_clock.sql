clock AS (
  SELECT (max(epoch_us(ingest_ts)) // 5000000 + 1) * 5000 AS as_of FROM event_messages
)
