WITH {{intervals}}
SELECT activityType, count(*) AS intervals,
  count(DISTINCT sessionId) + max(CASE WHEN sessionId IS NULL THEN 1 ELSE 0 END) AS sessions,
  sum(endTime - startTime) AS total_ms
FROM iv GROUP BY activityType
