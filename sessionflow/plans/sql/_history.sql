{{events}},
per_batch AS (
  SELECT sessionId, batchId, min("timestamp") AS lo, max("timestamp") AS hi,
    bool_or(activityType = 'end') AS marker,
    first(userId ORDER BY "timestamp", ingest_ts, topic, kpartition, koffset) AS userId
  FROM ev GROUP BY sessionId, batchId
),
hist AS (
  SELECT batchId, sessionId,
    min(lo) OVER (PARTITION BY sessionId ORDER BY batchId ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS startTime,
    max(hi) OVER (PARTITION BY sessionId ORDER BY batchId ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS endTime,
    marker, userId,
    lead(batchId) OVER (PARTITION BY sessionId ORDER BY batchId) AS nextBatch,
    (batchId + 1) * 5000 AS clock
  FROM per_batch
)
