WITH bounds AS (
  SELECT *,
    least(startTime, list_min(list_transform(activityDurationList, lambda x: x.startTime))) AS s2,
    greatest(endTime, list_max(list_transform(activityDurationList, lambda x: x.endTime))) AS e2
  FROM timeline_state
)
SELECT s2 AS startTime, sessionId, e2 AS endTime, status, userId, activityDurationList,
  s2 <> startTime OR e2 <> endTime AS repaired
FROM bounds
