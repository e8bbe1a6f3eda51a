WITH {{events}}
SELECT sessionId, count(DISTINCT userId) AS users, count(*) AS events,
  count(*) FILTER (WHERE userId IS NULL) AS null_user_events
FROM ev GROUP BY sessionId HAVING count(DISTINCT userId) >= 2
