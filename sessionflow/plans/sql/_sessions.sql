{{events}},
{{clock}},
per_batch AS (
  SELECT sessionId, batchId, min("timestamp") AS lo, max("timestamp") AS hi,
    bool_or(activityType = 'end') AS ended,
    first(userId ORDER BY "timestamp", ingest_ts, topic, kpartition, koffset) AS userId
  FROM ev GROUP BY sessionId, batchId
),
sess AS (
  SELECT min(lo) AS startTime, sessionId, max(hi) AS endTime,
    CASE WHEN arg_max(ended, batchId) THEN 'marker'
         WHEN (SELECT as_of FROM clock) - max(hi) > 60000 THEN 'timeout'
         ELSE 'active' END AS reason,
    first(userId ORDER BY batchId DESC) AS userId
  FROM per_batch GROUP BY sessionId
)
