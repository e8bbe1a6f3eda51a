WITH {{events}}
SELECT topic, count(*) AS events, count(DISTINCT userId) AS users,
  min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM ev WHERE sessionId IS NULL GROUP BY topic
