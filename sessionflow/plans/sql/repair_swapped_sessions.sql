SELECT least(startTime, endTime) AS startTime, sessionId, greatest(startTime, endTime) AS endTime,
  status, userId, startTime > endTime AS swapped
FROM session_snapshot
