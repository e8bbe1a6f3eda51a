WITH {{intervals}}
SELECT activityType, endTime, sessionId, startTime, userId FROM iv
