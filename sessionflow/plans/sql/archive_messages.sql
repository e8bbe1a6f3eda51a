WITH {{events}}
SELECT userId, sessionId, activityType, "timestamp",
  coalesce((SELECT max(seq) FROM event_archive), -1)
    + row_number() OVER (ORDER BY ingest_ts, topic, kpartition, koffset) AS seq,
  batchId
FROM ev
