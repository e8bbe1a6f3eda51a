WITH {{history}},
{{clock}}
SELECT sessionId, userId, endTime, endTime + 60001 AS expiredAt
FROM hist
WHERE NOT marker AND clock - endTime <= 60000
  AND endTime + 60001 <= (SELECT as_of FROM clock)
  AND (nextBatch IS NULL OR nextBatch * 5000 >= endTime + 60001)
