WITH {{events}},
active AS (
  SELECT DISTINCT userId, date_trunc('week', epoch_ms("timestamp"))::DATE AS monday
  FROM (
    SELECT userId, "timestamp" FROM ev
    UNION ALL SELECT userId, "timestamp" FROM event_archive WHERE activityType IS NOT NULL
  )
  WHERE userId IS NOT NULL AND "timestamp" BETWEEN -62135596800000 AND 253402300799999
),
firsts AS (SELECT *, min(monday) OVER (PARTITION BY userId) AS first_week FROM active),
counts AS (SELECT first_week, (monday - first_week) // 7 AS week, count(*) AS users FROM firsts GROUP BY ALL)
SELECT first_week, week::INT AS week, users, users / max(users) OVER (PARTITION BY first_week) AS share FROM counts
