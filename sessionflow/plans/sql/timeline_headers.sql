SELECT startTime, sessionId, endTime, status, userId FROM timeline_state
