WITH {{archive}}
SELECT activityType, endTime, sessionId, startTime, userId FROM arc_iv
