WITH {{sessions}}
SELECT userId, count(*) AS sessions, min(startTime) AS first_start, max(endTime) AS last_end,
  sum(endTime - startTime) AS total_ms, count(*) FILTER (WHERE reason <> 'active') AS ended
FROM sess WHERE userId IS NOT NULL GROUP BY userId
