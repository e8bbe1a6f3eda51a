WITH {{events}}
SELECT CAST(epoch_ms("timestamp") AS DATE) AS day,
  count(DISTINCT userId) AS users, count(*) AS events
FROM ev WHERE userId IS NOT NULL GROUP BY day
