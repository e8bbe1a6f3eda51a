WITH {{events}}
SELECT batchId, min("timestamp") AS startTime, sessionId, max("timestamp") AS endTime,
  CASE WHEN bool_or(activityType = 'end') THEN 'end' ELSE 'active' END AS status,
  first(userId ORDER BY "timestamp", ingest_ts, topic, kpartition, koffset) AS userId
FROM ev GROUP BY batchId, sessionId
