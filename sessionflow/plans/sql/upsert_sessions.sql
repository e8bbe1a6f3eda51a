WITH {{events}},
{{clock}},
new_batch AS (
  SELECT sessionId, batchId, min("timestamp") AS lo, max("timestamp") AS hi,
    bool_or(activityType = 'end') AS ended,
    first(userId ORDER BY "timestamp", ingest_ts, topic, kpartition, koffset) AS userId
  FROM ev GROUP BY sessionId, batchId
),
new_sess AS (
  SELECT sessionId, min(lo) AS lo, max(hi) AS hi, arg_max(ended, batchId) AS ended,
    first(userId ORDER BY batchId DESC) AS userId
  FROM new_batch GROUP BY sessionId
),
old AS (
  SELECT DISTINCT sessionId, least(startTime, endTime) AS lo, greatest(startTime, endTime) AS hi,
    status = 'end' AS ended, userId
  FROM session_snapshot
),
merged AS (
  SELECT coalesce(n.sessionId, o.sessionId) AS sessionId,
    least(coalesce(n.lo, o.lo), coalesce(o.lo, n.lo)) AS startTime,
    greatest(coalesce(n.hi, o.hi), coalesce(o.hi, n.hi)) AS endTime,
    CASE WHEN n.lo IS NOT NULL THEN n.ended ELSE o.ended END AS ended,
    CASE WHEN n.lo IS NOT NULL THEN n.userId ELSE o.userId END AS userId
  FROM new_sess n FULL OUTER JOIN old o ON n.sessionId IS NOT DISTINCT FROM o.sessionId
)
SELECT startTime, sessionId, endTime,
  CASE WHEN ended OR (SELECT as_of FROM clock) - endTime > 60000 THEN 'end' ELSE 'active' END AS status,
  userId
FROM merged
