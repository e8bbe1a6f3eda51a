WITH {{events}},
per_batch AS (SELECT sessionId, batchId, max("timestamp") AS bmax FROM ev GROUP BY sessionId, batchId),
seen AS (
  SELECT sessionId, batchId,
    max(bmax) OVER (PARTITION BY sessionId ORDER BY batchId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM per_batch
)
SELECT ev.topic, ev.kpartition, ev.koffset, ev.sessionId, ev.batchId, ev."timestamp",
  seen.seen - ev."timestamp" AS lateness_ms
FROM ev JOIN seen ON ev.sessionId IS NOT DISTINCT FROM seen.sessionId AND ev.batchId = seen.batchId
WHERE ev."timestamp" < seen.seen
