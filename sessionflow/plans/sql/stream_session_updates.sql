WITH {{history}}
SELECT batchId, startTime, sessionId, endTime,
  CASE WHEN marker OR clock - endTime > 60000 THEN 'end' ELSE 'active' END AS status, userId
FROM hist
