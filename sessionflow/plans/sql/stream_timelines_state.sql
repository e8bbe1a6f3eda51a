WITH {{sessions}},
{{run_cuts}},
lists AS (
  SELECT sessionId,
    list({'activityType': activityType, 'endTime': endTime, 'sessionId': sessionId,
          'startTime': startTime, 'userId': userId} ORDER BY pos) AS activityDurationList
  FROM iv GROUP BY sessionId
)
SELECT s.startTime, s.sessionId, s.endTime,
  CASE WHEN s.reason = 'active' THEN 'active' ELSE 'end' END AS status, s.userId, l.activityDurationList
FROM sess s JOIN lists l ON s.sessionId IS NOT DISTINCT FROM l.sessionId
