WITH {{sessions}}
SELECT startTime, sessionId, endTime, CASE WHEN reason = 'active' THEN 'active' ELSE 'end' END AS status, userId
FROM sess
