WITH {{events}},
per_batch AS (SELECT sessionId, batchId, bool_or(activityType = 'end') AS ended FROM ev GROUP BY sessionId, batchId),
flagged AS (
  SELECT sessionId, batchId, lag(ended) OVER (PARTITION BY sessionId ORDER BY batchId) AS prev_ended FROM per_batch
)
SELECT sessionId, count(*) AS reopenings, min(batchId) AS first_reopen_batch
FROM flagged WHERE prev_ended GROUP BY sessionId
