WITH clock AS (SELECT max(greatest(startTime, endTime)) AS as_of FROM session_snapshot)
SELECT startTime, sessionId, endTime,
  CASE WHEN status = 'end' OR (SELECT as_of FROM clock) - greatest(startTime, endTime) > 60000
       THEN 'end' ELSE 'active' END AS status,
  userId
FROM session_snapshot
