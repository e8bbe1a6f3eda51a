WITH clock AS (SELECT max(greatest(startTime, endTime)) AS as_of FROM timeline_state)
SELECT startTime, sessionId, endTime,
  CASE WHEN status = 'end' OR (SELECT as_of FROM clock) - endTime > 60000 THEN 'end' ELSE 'active' END AS status,
  userId, activityDurationList
FROM timeline_state
