WITH {{archive}},
lists AS (
  SELECT sessionId,
    list({'activityType': activityType, 'endTime': endTime, 'sessionId': sessionId,
          'startTime': startTime, 'userId': userId} ORDER BY pos) AS activityDurationList
  FROM arc_iv GROUP BY sessionId
)
SELECT s.startTime, s.sessionId, s.endTime, s.status, s.userId, l.activityDurationList
FROM arc_sess s JOIN lists l ON s.sessionId IS NOT DISTINCT FROM l.sessionId
