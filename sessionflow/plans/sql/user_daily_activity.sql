WITH {{events}}
SELECT userId, CAST(epoch_ms("timestamp") AS DATE) AS day,
  count(*) AS events, count(DISTINCT sessionId) AS sessions,
  min("timestamp") AS first_ts, max("timestamp") AS last_ts, count(DISTINCT activityType) AS types
FROM ev WHERE userId IS NOT NULL GROUP BY userId, day
