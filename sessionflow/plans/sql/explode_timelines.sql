SELECT a.activityType, a.endTime, a.sessionId, a.startTime, a.userId
FROM (SELECT unnest(activityDurationList) AS a FROM timeline_state)
