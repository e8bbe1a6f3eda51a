WITH {{history}},
batches AS (SELECT DISTINCT batchId FROM ev),
firsts AS (SELECT sessionId, min(batchId) AS b0 FROM per_batch GROUP BY sessionId),
-- After its batch a session stays as it is until its next batch; it is
-- active while the batch clock is within the timeout of its end.
states AS (
  SELECT batchId AS lo, coalesce(nextBatch - 1, 9223372036854775806) AS hi, endTime, marker FROM hist
)
SELECT b.batchId,
  (SELECT count(*) FROM firsts f WHERE f.b0 <= b.batchId) AS sessions,
  (SELECT count(*) FROM states s
     WHERE s.lo <= b.batchId AND b.batchId <= s.hi AND NOT s.marker
       AND (b.batchId + 1) * 5000 - s.endTime <= 60000) AS active
FROM batches b
